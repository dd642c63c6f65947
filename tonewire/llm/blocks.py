"""Corpus-wide aggregations and lookups on hashed keys, for jobs with about one key per word of the corpus.

One Spark row per key would make the shuffle many times larger than the text. Instead, documents are grouped into
blocks of a few megabytes, and each block sends its distinct keys as one packed row per hash range. Replies are
packed in the same order and omit the keys, which the block recomputes. Even a key that occurs in every document
is sent only once per block.

With millions of blocks, each packed row would hold a single key, and the range of a hot key would receive a row from
every block. Fan-out is therefore capped at a few thousand ranges per block. Above that, relays each merge the rows
of that many blocks, act as blocks themselves to forward them to finer ranges, and route the replies back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire import settings
from tonewire.llm import arrays

# Takes the keys that the block sent and returns their results as a flat array.
KeyLookup = Callable[[np.ndarray], np.ndarray]
FinishFn = Callable[[pa.Table, KeyLookup], pa.Table]

# Returns a block's keys and one row of weights per key.
WeightedKeysFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

BLOCK_BYTES = "spark.tonewire.blockBytes"
FAN_OUT = "spark.tonewire.fanOut"

# A small corpus still gets one block per shuffle partition, as long as the blocks are at least this large.
_MIN_BLOCK_BYTES = 1 << 17

_REQUEST_SCHEMA = "range bigint, sender bigint, keys binary, weights binary"
_REPLY_SCHEMA = "sender bigint, range bigint, answers binary"


def block_bytes(spark: SparkSession) -> int:
    """Return the target block size in bytes of text."""
    return int(spark.conf.get(BLOCK_BYTES, str(4 << 20)))


def fan_out(spark: SparkSession) -> int:
    """Return the maximum number of groups that a block sends packed rows to."""
    return max(int(spark.conf.get(FAN_OUT, "8192")), 2)


def block_count(docs: DataFrame) -> int:
    """Compute the number of blocks from the total text size."""
    total_bytes = text_bytes(docs)
    spark = docs.sparkSession
    min_blocks = math.ceil(total_bytes / block_bytes(spark))
    return max(
        min_blocks,
        min(settings.get_shuffle_partitions(spark), total_bytes // _MIN_BLOCK_BYTES),
        1,
    )


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def assign_block(num_blocks: int, *key: Column | str) -> Column:
    """Hash a row's key to a ``block``. It depends only on the row, so it is deterministic across task retries."""
    return pmod(xxhash64(*key), lit(num_blocks)).alias("block")


def split_into_blocks(
    docs: DataFrame, num_blocks: int, added_ddl: str
) -> tuple[DataFrame, StructType]:
    """Return the documents as ``(block, row)``, and an output schema of ``row`` plus the ``added_ddl`` columns."""
    added_schema = StructType.fromDDL(added_ddl)
    typed_docs = docs.drop(*added_schema.names).withColumn(
        "text", col("text").cast("string")
    )
    rows = typed_docs.select(
        assign_block(num_blocks, "doc_id", "text"), struct("*").alias("row")
    )
    return rows, StructType([rows.schema["row"], *added_schema]).toNullable()


def append_columns(
    schema: StructType, rows: pa.Array, *added: np.ndarray | pa.Array
) -> pa.Table:
    """Append columns to a block's rows and cast to the schema returned by ``split_into_blocks``."""
    return pa.table([rows, *added], schema.names).cast(to_arrow_schema(schema))


def with_totals(
    rows: DataFrame,
    num_blocks: int,
    get_weighted_keys: WeightedKeysFn,
    finish: FinishFn,
    schema: StructType | str,
    key_type: type = np.uint32,
) -> DataFrame:
    """Apply ``finish`` to each ``block`` of rows, with a lookup of the corpus-wide totals for its keys.

    Totals saturate at 2**32 - 1. Within a range, keys are sent as ``key_type``. With 32 bits, one key in a few thousand
    collides and includes another's weights. Collisions never undercount, and all blocks see the same total for a key.
    """

    def aggregate_weights(requests: pa.Table) -> pa.Table:
        keys, weights, offsets = _unpack_requests(requests, key_type)
        _, inverse = arrays.distinct(keys * arrays.GOLDEN_GAMMA)
        return _build_replies(
            requests, _sum_weights(inverse, weights)[inverse], offsets
        )

    def resolve(requests: DataFrame) -> DataFrame:
        return requests.groupBy("range").applyInArrow(aggregate_weights, _REPLY_SCHEMA)

    return _KeyExchange(num_blocks, resolve, key_type, np.uint32).run(
        rows, get_weighted_keys, finish, schema
    )


def with_values(
    rows: DataFrame,
    num_blocks: int,
    get_keys: Callable[[pa.Table], np.ndarray],
    values: DataFrame,
    finish: FinishFn,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``finish`` to each ``block`` of rows, with a lookup of its keys in a ``(key, value)`` table.

    Keys are compared on all 64 bits. Missing keys default to 0.
    """

    def get_unweighted_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = get_keys(table)
        return keys, np.zeros((len(keys), 0))

    def lookup_values(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
        keys, offsets = arrays.unpack(requests["keys"], np.int64)
        indices = arrays.index_in(keys, lookup_table["key"].to_numpy())
        return _build_replies(
            requests, np.append(lookup_table["value"].to_numpy(), 0)[indices], offsets
        )

    def resolve(requests: DataFrame) -> DataFrame:
        range_id = shiftrightunsigned(shiftrightunsigned("key", 32) * num_blocks, 32)
        lookup_df = values.toDF("key", "value").withColumn("range", range_id)
        return (
            requests.groupBy("range")
            .cogroup(lookup_df.groupBy("range"))
            .applyInArrow(lookup_values, _REPLY_SCHEMA)
        )

    return _KeyExchange(num_blocks, resolve, np.uint64, np.int64).run(
        rows, get_unweighted_keys, finish, schema
    )


@dataclass(frozen=True)
class _KeyExchange:
    """Shuffles keys into ``ranges`` hash ranges, applies ``resolve``, and routes the replies back to each block."""

    ranges: int
    resolve: Callable[[DataFrame], DataFrame]
    key_type: type
    answer_type: type

    def run(
        self,
        rows: DataFrame,
        get_weighted_keys: WeightedKeysFn,
        finish: FinishFn,
        schema: StructType | str,
        input_ranges: int = 1,
    ) -> DataFrame:
        """Exchange keys and apply ``finish`` to blocks that are each confined to one of ``input_ranges`` hash ranges."""
        num_ranges = min(input_ranges * fan_out(rows.sparkSession), self.ranges)
        key_type = self.key_type if num_ranges == self.ranges else np.uint64
        answer_type = self.answer_type

        def build_requests(block: tuple, table: pa.Table) -> pa.Table:
            keys, weights = get_weighted_keys(table)
            keys, inverse = arrays.distinct(keys)
            return _partition_by_range(
                block,
                keys,
                num_ranges,
                keys=keys.astype(key_type),
                weights=_sum_weights(inverse, weights),
            )

        def get_relay_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return _unpack_requests(requests, key_type)[:2]

        def build_relay_replies(requests: pa.Table, lookup: KeyLookup) -> pa.Table:
            keys, offsets = arrays.unpack(requests["keys"], key_type)
            return _build_replies(
                requests,
                lookup(keys).astype(answer_type).reshape(len(keys), -1),
                offsets,
            )

        requests = rows.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA)
        if num_ranges == self.ranges:
            replies = self.resolve(requests)
        else:
            relays_per_range = math.ceil(self.ranges / num_ranges)
            relayed = requests.withColumn(
                "block",
                col("range") * relays_per_range + col("sender") % relays_per_range,
            )
            replies = self.run(
                relayed, get_relay_keys, build_relay_replies, _REPLY_SCHEMA, num_ranges
            )
        return _answered(rows, replies, answer_type, finish, schema)


def _partition_by_range(
    block: tuple, sorted_keys: np.ndarray, num_ranges: int, **columns: np.ndarray
) -> pa.Table:
    range_ids = arrays.hash_range(sorted_keys, num_ranges)
    offsets = arrays.run_offsets(range_ids)
    packed = {name: arrays.pack(values, offsets) for name, values in columns.items()}
    return pa.table(
        {
            "range": range_ids[offsets[:-1]],
            "sender": pa.repeat(block[0], len(offsets) - 1),
            **packed,
        }
    )


def _unpack_requests(
    requests: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack requests into keys, weights and per-request offsets."""
    keys, offsets = arrays.unpack(requests["keys"], key_type)
    return (
        keys,
        arrays.unpack(requests["weights"], np.uint32)[0].reshape(len(keys), -1),
        offsets,
    )


def _sum_weights(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sums = np.empty((places.max(initial=-1) + 1, weights.shape[1]), np.uint32)
    for i, column in enumerate(weights.T):
        sums[:, i] = np.minimum(np.bincount(places, column), np.iinfo(np.uint32).max)
    return sums


def _build_replies(
    requests: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["sender", "range"]).append_column(
        "answers", arrays.pack(results, offsets)
    )


def _answered(
    rows: DataFrame,
    replies: DataFrame,
    dtype: type,
    finish: FinishFn,
    schema: StructType | str,
) -> DataFrame:
    def finish_block(table: pa.Table, block_replies: pa.Table) -> pa.Table:
        def lookup(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = arrays.distinct(keys)
            results, _ = arrays.unpack(block_replies.sort_by("range")["answers"], dtype)
            return (
                results.reshape(
                    len(unique_keys), len(results) // max(len(unique_keys), 1)
                )[inverse]
                .astype(np.int64)
                .ravel()
            )

        return finish(table, lookup)

    return (
        rows.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(finish_block, schema)
    )
