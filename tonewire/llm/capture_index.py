"""Build a web archive index of all captures, ordered by URL and time, using an external merge sort.

Each task sorts its captures and stores them as a sorted run. The runs are then range-partitioned into partitions of
bounded size, and each partition merges its slice of every run with a loser tree. The sort key ends with the capture's
file path and offset, so even the history of a single hot URL is spread across many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
)

from tonewire.llm import arrays
from tonewire.operators.ordering import number_rows
from tonewire.sources.storage import scratch

_CAPTURE_COLUMNS = (
    "url",
    "captured_at",
    "page_id",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "path",
    "offset",
    "length",
)

# Capture groups: host, port (other than 80 or 443), path and query string.
_URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL into a SURT-style key that matches its common variants and sorts hosts by domain.

    ``https://www.News.example.org:443/a?z=1&b=2#top`` becomes ``org,example,news)/a?b=2&z=1``. Strings that are not
    URLs are only lowercased, and null becomes an empty string.
    """
    lower_url = lower(concat_ws("", url))
    host, port, path, query = (
        regexp_extract(lower_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    key = concat_ws("?", concat(reversed_host, port, lit(")/"), path), sorted_query)
    return when(lower_url.rlike(_URL_PATTERN), key).otherwise(lower_url)


def capture_index(records: DataFrame, range_captures: int = 100_000) -> DataFrame:
    """Sort records from ``read_archives`` by ``url_key``, time, file path and offset, and assign row numbers.

    Returns the capture columns without the payload, plus ``url_key`` and a consecutive 1-based ``position``. Other
    columns are ignored. No records are dropped. Nulls in the sort key are treated as empty or 0, and records with
    equal keys are adjacent. Each task merges about ``range_captures`` records.
    """
    spark = records.sparkSession
    sort_key = struct(
        url_key("url").alias("url_key"),
        coalesce(unix_micros("captured_at"), lit(0)).alias("time"),
        coalesce("path", lit("")).alias("path"),
        coalesce("offset", lit(0)).alias("offset"),
    )
    locally_sorted = records.select(
        sort_key.alias("key"), *_CAPTURE_COLUMNS
    ).sortWithinPartitions("key.url_key", "key")
    with scratch(spark) as materialize:
        runs = materialize(
            locally_sorted.withColumns(
                {"run": spark_partition_id(), "place": monotonically_increasing_id()}
            )
        )
        num_partitions = max(
            math.ceil(runs.count() / range_captures),
            spark.sparkContext.defaultParallelism,
        )
        merged = runs.repartitionByRange(num_partitions, "key").mapInArrow(
            _merge_range, runs.schema
        )
        return number_rows(merged.select("key.url_key", *_CAPTURE_COLUMNS), "position")


def capture_histories(index: DataFrame) -> DataFrame:
    """Return the first position, capture count, and first and last capture time for each ``url_key`` in an index."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        count("*").alias("captures"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def loser_tree_merge(keys: Sequence, offsets: Sequence[int]) -> Iterator[int]:
    """Yield the indices of ``keys`` in sorted order with a k-way merge of the sorted runs given by ``offsets``.

    Each internal node stores the run that lost the comparison at that node. After the winning run advances, only
    the comparisons on its path to the root are repeated, one per level.
    """
    heads = list(offsets[:-1])
    ends = offsets[1:]
    num_runs = len(offsets) - 1

    def precedes(run_a: int, run_b: int) -> bool:
        return heads[run_a] < ends[run_a] and (
            heads[run_b] == ends[run_b] or keys[heads[run_a]] < keys[heads[run_b]]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else 0
    for _ in range(offsets[-1]):
        yield heads[winner]
        heads[winner] += 1
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        captures = pa.Table.from_batches(input_batches).sort_by("place")
        keys = list(zip(*(field.to_pylist() for field in captures["key"].flatten())))
        order = loser_tree_merge(
            keys, arrays.run_offsets(captures["run"].to_numpy()).tolist()
        )
        yield from captures.take(np.fromiter(order, np.int64)).to_batches()
