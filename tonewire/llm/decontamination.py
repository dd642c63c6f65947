"""Benchmark decontamination: find the words in each document that are covered by a benchmark n-gram.

The n-grams are matched with the Wu-Manber algorithm, using the benchmark vocabulary as the alphabet. Documents are
searched within their existing partitions and are never materialized.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from tonewire.llm import arrays
from tonewire.llm.blocks import assign_block
from tonewire.llm.tasks import (
    Columns,
    compute_text_metrics,
    broadcast_model,
    with_struct_fields,
)
from tonewire.llm.words import PUNCTUATION_TABLE, TokenizedTexts
from tonewire.operators.joins import lookup
from tonewire.sources.storage import scratch, stage

_MATCHES_SCHEMA = "n_words bigint, hits array<bigint>, items array<string>"
_OUTPUT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")

# The search is vectorized over many cursors per batch, each of which scans this many words.
_LANE_WORDS = 128


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Search each document's ``text`` for n-grams from a benchmark's ``(item_id, text)`` rows.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Adds or replaces ``n_words``,
    ``n_hit`` (number of words covered by a match), ``hit_spans`` (those words as half-open ranges of word
    indices), ``item_ids`` (the distinct matched items, as sorted strings) and ``contaminated``.

    Null and empty texts have no words and match nothing. An item with a null id still matches but is not listed.
    Every row is kept and evaluated independently, regardless of length. An empty benchmark flags no rows.

    At most about ``shard_bytes`` of the benchmark is collected and broadcast at once. A larger benchmark is
    sharded, which does not affect the result. Each shard costs one extra scan of the texts and is then released.
    Only the matches are materialized, keyed by text digest, and they are merged and joined back once.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)

    rows = docs.drop(*_OUTPUT_COLUMNS).select(struct("*").alias("row"))
    if num_shards == 1:
        results = _search(
            rows,
            broadcast_model(
                docs.sparkSession, _BenchmarkIndex(items.toArrow(), window)
            ),
        )
    else:
        results = _search_by_shards(rows, items, num_shards, window)
    return results.select(
        "row",
        "n_words",
        size("hits").cast("bigint").alias("n_hit"),
        _collapse_to_ranges(col("hits")).alias("hit_spans"),
        col("items").alias("item_ids"),
        (size("hits") > 0).alias("contaminated"),
    ).select("row.*", *_OUTPUT_COLUMNS)


def _search(rows: DataFrame, shard: Broadcast) -> DataFrame:
    """Match each ``row`` against one benchmark shard, adding ``n_words`` and the sorted ``hits`` and ``items``."""
    results = with_struct_fields(
        rows,
        compute_text_metrics(
            lambda texts: shard.value.search(texts), _MATCHES_SCHEMA, "row.text"
        ),
        _MATCHES_SCHEMA,
    )
    return results.withColumn("items", sort_array(array_distinct("items")))


def _search_by_shards(
    rows: DataFrame, items: DataFrame, num_shards: int, window: int
) -> DataFrame:
    """Run ``_search`` per shard and merge the results, for a benchmark that is too large to broadcast at once."""
    spark = rows.sparkSession
    items = stage(items.select("*", assign_block(num_shards, "item_id", "text")))
    digest = unhex(sha2(col("row.text").cast("string"), 256)).alias("digest")
    shard_matches = []
    with scratch(spark) as materialize:
        for shard_id in range(num_shards):
            shard = broadcast_model(
                spark,
                _BenchmarkIndex(
                    items.filter(col("block") == shard_id).toArrow(), window
                ),
            )
            matched = _search(rows, shard).filter(size("hits") > 0)
            shard_matches.append(
                materialize(matched.select(digest, "hits", "items").distinct())
            )
            shard.destroy()
        agg_exprs = {
            name: sort_array(array_distinct(flatten(collect_list(name))))
            for name in ("hits", "items")
        }
        merged = stage(
            reduce(DataFrame.union, shard_matches)
            .groupBy("digest")
            .agg(*agg_exprs.values())
            .toDF("digest", *agg_exprs)
        )
    word_counts = compute_text_metrics(
        lambda texts: {"n": TokenizedTexts.of(texts, PUNCTUATION_TABLE).counts},
        "n bigint",
        "row.text",
    )
    joined = lookup(rows.select("row", digest), merged, "digest", "left").withColumn(
        "n_words", word_counts["n"]
    )
    return joined.withColumns({name: coalesce(name, array()) for name in agg_exprs})


def _collapse_to_ranges(hits: Column) -> Column:
    """Collapse a sorted integer array into half-open ranges of consecutive values."""
    run_starts = F.filter(hits, lambda hit, i: ~get(hits, i - 1).eqNullSafe(hit - 1))
    run_ends = F.filter(hits, lambda hit, i: ~get(hits, i + 1).eqNullSafe(hit + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


class _BenchmarkIndex:
    """N-gram index of benchmark items. Each pattern length has its own matcher so short items do not cap all shifts."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts.of(items["text"], PUNCTUATION_TABLE)
        encoded = pc.dictionary_encode(words.spellings())
        self.alphabet = encoded.dictionary
        self.item_ids = arrays.whole(items["item_id"])
        symbols = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts, window)
        self.matchers = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = arrays.ranges(words.offsets[item_indices], ngram_counts)
            self.matchers.append(
                WuManber(symbols, starts, length, np.repeat(item_indices, ngram_counts))
            )

    def search(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, PUNCTUATION_TABLE)
        symbols = arrays.index_in(words.spellings(), self.alphabet)
        is_hit = np.zeros(len(symbols), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for matcher in self.matchers:
            starts, patterns = matcher.occurrences(symbols)
            text_indices = arrays.find_parent_indices(words.offsets, starts)
            in_bounds = starts + matcher.length <= words.offsets[text_indices + 1]
            is_hit[starts[in_bounds, None] + np.arange(matcher.length)] = True
            text_indices, patterns = np.divmod(
                np.unique(text_indices[in_bounds] << 32 | patterns[in_bounds]), 1 << 32
            )
            item_indices, counts = matcher.owners_of(patterns)
            text_item_pairs.append(np.repeat(text_indices, counts) << 32 | item_indices)
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        matched_ids = self.item_ids.take(item_indices)
        item_offsets = np.searchsorted(
            text_indices[np.asarray(matched_ids.is_valid())], np.arange(len(texts) + 1)
        )
        hits = np.flatnonzero(is_hit)
        relative_hits = (
            hits - words.offsets[arrays.find_parent_indices(words.offsets, hits)]
        )
        return {
            "n_words": words.counts,
            "hits": pa.ListArray.from_arrays(
                np.searchsorted(hits, words.offsets), relative_hits
            ),
            "items": pa.ListArray.from_arrays(item_offsets, matched_ids.drop_null()),
        }


class WuManber:
    """Multi-pattern matcher for fixed-length patterns: the ``length`` symbols beginning at each of ``starts``.

    The shift table maps the block of symbols ending at a cursor to how far the cursor can advance without skipping
    a match. On a zero shift, candidate patterns are looked up by the hashes of the suffix and prefix blocks and
    then verified symbol by symbol.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, length: int, owners: np.ndarray
    ) -> None:
        self.symbols = symbols
        self.length = length
        self.block = min(3, (length + 1) // 2)
        keys = self._bucket_keys(symbols, starts)
        columns = [symbols[starts + offset] for offset in range(length)]
        order = np.lexsort([*columns, keys])
        self.owners = owners[order]
        self.owner_offsets = arrays.run_offsets(*(column[order] for column in columns))
        patterns = order[self.owner_offsets[:-1]]
        self.keys = keys[patterns]
        self.starts = starts[patterns]

        self.shifts = np.full(
            16 * len(symbols), min(length - self.block + 1, 255), np.uint8
        )
        for distance in reversed(range(min(length - self.block + 1, 255))):
            self.shifts[self._slots(symbols, self.starts + length - 1 - distance)] = (
                distance
            )

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        starts = self.stops(symbols) - self.length + 1
        keys = self._bucket_keys(symbols, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        starts = np.repeat(starts, counts)
        patterns = arrays.ranges(bucket_starts, counts)
        for offset in range(self.length):
            is_match = (
                symbols[starts + offset] == self.symbols[self.starts[patterns] + offset]
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def owners_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened owners of the given patterns and the number of owners per pattern."""
        owner_starts = self.owner_offsets[patterns]
        counts = self.owner_offsets[patterns + 1] - owner_starts
        return self.owners[arrays.ranges(owner_starts, counts)], counts

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = hashes * arrays.GOLDEN_GAMMA + symbols[ends - offset].astype(
                np.uint64
            )
        return arrays.mix64(hashes)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return arrays.hash_range(self._block_hashes(symbols, ends), len(self.shifts))

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(symbols, starts + self.length - 1)
        return (
            suffix_hashes << 32
            | self._block_hashes(symbols, starts + self.block - 1) >> 32
        )
