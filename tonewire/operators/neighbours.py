"""Nearest-neighbour search by cosine similarity, without materializing all document pairs."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tonewire.functions.kernels import (
    ROUNDING,
    best_matches,
    better_matches,
    cosines,
    encoded,
    flat,
    pack,
    unpack,
)
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import top_per_group
from tonewire.settings import session_settings
from tonewire.sources.storage import checkpoint, scratch, settle, stage

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "id string, other_id string, similarity double"
_EMPTY_MATCHES = pa.schema(
    {"id": pa.string(), "other_id": pa.string(), "similarity": pa.float64()}
).empty_table()

# Number of query rows per matrix multiplication.
_CHUNK_ROWS = 128

# An approximate pass replicates each vector once per indexed word. This caps indexed words per vector times total
# non-zero entries, except that at least one word is always indexed.
_QUICK_CELLS = 1 << 22

# Target non-zero entries per block in the exact pass. Query blocks may be smaller, to keep all cores busy.
_BLOCK_CELLS = 1_500_000
_LEAST_BLOCK_CELLS = 50_000

# Number of storage partitions for the exact pass's tiles. A block is only read with blocks of the same partition.
_SHELVES = 32

# Serialized blocks are large, so write one block per file and process one pair per task and Arrow batch.
_ONE_BLOCK_PER_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "1"}
_ONE_PAIR_PER_TASK_CONF = {
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@dataclass(frozen=True)
class NeighbourSearch:
    """Exact top-``k`` cosine search over sparse unit vectors, with a positive ``minimum`` similarity.

    Approximate passes first generate candidates. Each vector is indexed by its ``heavy_words`` highest-weighted
    words and by half as many LSH bands: small sets of its words sampled by weighted MinHash. Each bucket is compared
    with its ``block_size`` highest-weighted members, so the comparisons per pass are linear in the number of vectors.
    The word and band counts double, for up to ``max_passes`` passes, until a random sample of ``probes`` queries
    reaches the target ``recall``. Every index entry replicates the vector, so a large corpus is indexed by fewer
    words, down to one per vector.

    An exact pass then compares every pair whose cosine upper bound could beat those candidates. The approximate
    passes therefore affect only the remaining work and how ties are broken. The exact pass writes the vectors in
    blocks and reads them in pairs. Disk usage is linear in the number of vectors and task memory is bounded, but
    runtime grows with the number of block pairs.
    """

    k: int = 5
    minimum: float = 0.3
    recall: float = 0.95
    probes: int = 400
    block_size: int = 256
    heavy_words: int = 12
    max_passes: int = 9

    def run(self, vectors: DataFrame, key: str) -> DataFrame:
        """Return ``(key, neighbour, similarity)`` for rows of ``(key, words, weights)``.

        Words must be sorted by descending weight. Identical vectors are deduplicated before the search.
        """
        documents = stage(vectors.withColumn("id", _fingerprint()))
        distinct = _prepare_vectors(
            documents.dropDuplicates(["id"]).withColumn("time", lit(0))
        )
        return self._share_among_copies(
            self._search(distinct, distinct, 0), documents.select(key, "id"), key
        )

    def among_recent(
        self, queries: DataFrame, items: DataFrame, max_age: int
    ) -> DataFrame:
        """Return ``(id, other_id, similarity)``: each query's matches among items in ``[time - max_age, time]``.

        Both inputs have columns ``(id, time, words, weights)``. Ids are strings and must not overlap between them.
        """
        return self._search(
            _prepare_vectors(queries),
            self._outer_copies(_prepare_vectors(items), max_age),
            max_age,
        )

    def _outer_copies(self, items: DataFrame, max_age: int) -> DataFrame:
        """Keep the first and last ``k`` duplicates of each vector per period, with their original ids and times.

        A query's window is one period long, so it covers the start or end of every period it overlaps. If it
        contains a dropped duplicate, it therefore also contains ``k`` retained ones with the same similarity.
        """
        fingerprints = settle(
            items.select(
                "id",
                "time",
                _fingerprint().alias("vector"),
                _time_bucket(max_age).alias("period"),
            )
        )
        orders = ["time", "id"], [desc("time"), "id"]
        earliest, latest = (
            top_per_group(fingerprints, ["vector", "period"], order, self.k)
            for order in orders
        )
        return stage(
            items.dropDuplicates(["id", "time"]).join(
                earliest.union(latest), ["id", "time"], "semi"
            )
        )

    def _search(self, queries: DataFrame, items: DataFrame, max_age: int) -> DataFrame:
        candidates = self._quick_matches(queries, items, max_age)
        with scratch(queries.sparkSession) as write_temp:
            pairs = _block_pairs(
                *self._exact_tiles(candidates, queries, items, max_age), write_temp
            )
            exact_matches = pairs.mapInArrow(
                _make_block_matcher(self.k, max_age), _MATCH_SCHEMA
            )
            with session_settings(queries.sparkSession, _ONE_PAIR_PER_TASK_CONF):
                return settle(self._best(candidates.union(exact_matches)))

    def _quick_matches(
        self, queries: DataFrame, items: DataFrame, max_age: int
    ) -> DataFrame:
        match = _make_matcher(self.k, self.minimum, max_age)
        (nnz,) = (
            (queries if items is queries else queries.union(items))
            .agg(F.sum(size("words")))
            .first()
        )
        max_depth = max(_QUICK_CELLS // (nnz or 1), 1)
        ground_truth = (
            self._probe(queries, items, match) if self.heavy_words < max_depth else []
        )

        candidates = queries.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        for depth in (
            min(self.heavy_words << pass_index, max_depth)
            for pass_index in range(self.max_passes)
        ):
            query_index = checkpoint(
                _build_inverted_index(queries, depth, depth // 2, max_age, periods=1)
            )
            item_index = (
                query_index
                if items is queries
                else checkpoint(
                    _build_inverted_index(items, depth, depth // 2, max_age, periods=2)
                )
            )
            sides = (
                side.join(vectors, "id")
                for side, vectors in zip(
                    self._tiles(query_index, item_index), (queries, items)
                )
            )
            left, right = (side.toDF(*side.columns).groupBy("tile") for side in sides)
            candidates = settle(
                self._best(
                    candidates.union(
                        left.cogroup(right).applyInArrow(match, _MATCH_SCHEMA)
                    )
                )
            )
            if depth == max_depth or self._misses(candidates, ground_truth) <= (
                1 - self.recall
            ) * len(ground_truth):
                break
            log.info("Neighbours are still missing after filing under %d words.", depth)
        return candidates

    def _probe(
        self, queries: DataFrame, items: DataFrame, match: Callable
    ) -> list[Row]:
        """Collect the exact matches for a sample of queries, at most ``probes * k`` rows."""
        sample = queries.orderBy(xxhash64("id")).limit(self.probes).toArrow()
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from match(broadcast_sample.value, pa.table(batch)).to_batches()

        ground_truth = self._best(
            items.mapInArrow(match_partition, _MATCH_SCHEMA)
        ).collect()
        broadcast_sample.destroy()
        return ground_truth

    def _tiles(
        self, query_index: DataFrame, item_index: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Build tiles for an approximate pass, pairing each bucket's queries with its highest-weighted items."""
        top_items = top_per_group(
            item_index,
            ["file"],
            [desc("weight"), xxhash64("file", "id")],
            self.block_size,
        )
        return self._deal(
            query_index.select("id", "file"),
            top_items.select("id", "file"),
            2 * max(self.block_size, 64),
        )

    def _exact_tiles(
        self, candidates: DataFrame, queries: DataFrame, items: DataFrame, max_age: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(tile, id, at, words, weights)`` for the queries and items of the exact pass.

        A query's tile contains all items in its time window. Queries also have ``bar``, the similarity threshold
        an item must meet to improve on ``candidates``.
        """
        match_stats = candidates.groupBy("id").agg(
            count("*").alias("matches"), F.min("similarity").alias("worst")
        )
        thresholds = match_stats.filter(col("matches") == self.k).select(
            "id", (col("worst") + ROUNDING).alias("bar")
        )
        with_threshold = queries.join(thresholds, "id", "left").fillna(
            {"bar": self.minimum}
        )
        period = _time_bucket(max_age)
        vector_cols = ("id", col("time").alias("at"), "words", "weights")
        periods = explode(sequence(period, period + min(max_age, 1)))
        return with_threshold.select(
            period.alias("tile"), *vector_cols, "bar"
        ), items.select(periods.alias("tile"), *vector_cols)

    def _deal(
        self, query_index: DataFrame, item_index: DataFrame, entries_per_tile: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(tile, id)`` for queries and items, splitting large buckets by query and combining small ones."""
        entries = query_index.select("id", "file", lit(True).alias("asks")).union(
            item_index.select("id", "file", lit(False))
        )
        bucket_sizes = entries.groupBy("file").agg(
            count_if("asks").alias("queries"),
            count_if(~col("asks")).alias("items"),
            (F.min(xxhash64("id")) < F.max(xxhash64("id"))).alias("has_two"),
        )
        buckets = bucket_sizes.filter("has_two AND queries > 0 AND items > 0")
        buckets = checkpoint(
            buckets.withColumn("blocks", ceil(col("queries") / self.block_size))
        )
        (num_entries,) = buckets.agg(F.sum(expr("queries + blocks * items"))).first()
        num_tiles = math.ceil((num_entries or 1) / entries_per_tile)

        def assign_tile(block: Column) -> Column:
            return pmod(xxhash64("file", block), lit(num_tiles)).alias("tile")

        queries = lookup(query_index, buckets.select("file", "blocks"), "file")
        blocks = buckets.select(
            "file", explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        )
        items = lookup(blocks, item_index, "file", small=False)
        query_block = pmod(xxhash64("id"), col("blocks"))
        return (
            queries.select(assign_tile(query_block), "id").distinct(),
            items.select(assign_tile(col("block")), "id").distinct(),
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        deduplicated = matches.groupBy("id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )
        return top_per_group(
            deduplicated, ["id"], [desc("similarity"), "other_id"], self.k
        ).drop("place")

    @staticmethod
    def _misses(candidates: DataFrame, ground_truth: list[Row]) -> int:
        """Count the ground-truth matches that were neither retrieved nor replaced by an equally similar match."""
        expected = defaultdict(list)
        for match in ground_truth:
            expected[match.id].append(match.similarity)
        retrieved = candidates.filter(col("id").isin(list(expected))).collect()
        return len(ground_truth) - sum(
            match.similarity >= min(expected[match.id]) - 1e-9 for match in retrieved
        )

    def _share_among_copies(
        self, matches: DataFrame, documents: DataFrame, key: str
    ) -> DataFrame:
        """Expand vector matches to document matches. Documents with the same vector are each other's best matches.

        Any ``k + 1`` duplicates can represent the rest, which bounds the candidates per vector regardless of how
        many documents share it.
        """
        representatives = checkpoint(
            top_per_group(documents, ["id"], [key], self.k + 1).select("id", key)
        )
        duplicate_matches = representatives.select(
            "id", lit(1.0).alias("similarity"), col(key).alias("neighbour")
        )
        other_matches = lookup(
            matches, representatives.toDF("other_id", "neighbour"), "other_id"
        ).drop("other_id")
        ranked = sort_array(collect_list(struct("similarity", "neighbour")), asc=False)
        candidates = (
            duplicate_matches.unionByName(other_matches)
            .groupBy("id")
            .agg(F.slice(ranked, 1, self.k + 1).alias("ranked"))
        )
        without_self = F.filter(
            "ranked", lambda candidate: candidate["neighbour"] != col(key)
        )
        neighbours = lookup(documents, checkpoint(candidates), "id").select(
            key, inline(F.slice(without_self, 1, self.k))
        )
        return neighbours.select(key, "neighbour", "similarity")


def find_dense_neighbours(
    queries: DataFrame, items: DataFrame, k: int, tile_rows: int = 8192
) -> DataFrame:
    """Return each query's exact ``k`` nearest items as ``(id, place, other_id, similarity)``.

    Both inputs have columns ``(id, vector)``; zero vectors are ignored. Intended for a small query set rather than
    a full corpus: each block of about ``tile_rows`` queries is compared with every item block, and each task keeps
    its local top ``k``.
    """
    queries, items = (
        df.filter(exists("vector", lambda value: value != 0)) for df in (queries, items)
    )
    num_blocks = {
        "row": queries.count() // tile_rows + 1,
        "column": items.count() // tile_rows + 1,
    }

    def group_by_tile(df: DataFrame, split_axis: str, replicate_axis: str):
        bucketed = df.select(
            "id", "vector", pmod(F.hash("id"), lit(num_blocks[split_axis]))
        ).toDF("id", "vector", split_axis)
        replicated = bucketed.withColumn(
            replicate_axis,
            explode(sequence(lit(0), lit(num_blocks[replicate_axis] - 1))),
        )
        return replicated.groupBy("row", "column")

    def normalize(table: pa.Table) -> np.ndarray:
        matrix = flat(table["vector"]).reshape(len(table), -1)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def match(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        results = [_EMPTY_MATCHES]
        if len(item_block):
            item_ids = item_block["id"].combine_chunks()
            item_matrix = normalize(item_block).T
            for chunk in query_block.to_batches(_CHUNK_ROWS):
                results.append(
                    pa.table(
                        best_matches(
                            normalize(chunk) @ item_matrix,
                            chunk["id"],
                            item_ids,
                            k,
                            -2.0,
                        )
                    )
                )
        return pa.concat_tables(results)

    tiles = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(items, "column", "row")
    )
    top_matches = top_per_group(
        tiles.applyInArrow(match, _MATCH_SCHEMA),
        ["id"],
        [desc("similarity"), "other_id"],
        k,
    )
    return top_matches.select("id", "place", "other_id", "similarity")


def _fingerprint() -> Column:
    return concat_ws(":", xxhash64("words", "weights"), xxhash64("weights", "words"))


def _time_bucket(max_age: int) -> Column:
    return floor(col("time") / (max_age + 1))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    hashes = transform("words", lambda word: xxhash64(word)).alias("words")
    return stage(vectors.select("id", col("time").cast("bigint"), hashes, "weights"))


def _build_inverted_index(
    vectors: DataFrame, words: int, num_bands: int, max_age: int, periods: int
) -> DataFrame:
    """Return index entries ``(id, file, weight)``, where ``file`` is the bucket key.

    Buckets are scoped to time periods of ``max_age``. Each vector is indexed in ``periods`` consecutive periods,
    starting with its own.
    """
    features = arrays_zip("words", "weights")

    def hash_band(band_index: Column) -> Column:
        """Hash two to five words sampled by weighted MinHash, which favours higher weights."""

        def with_sampling_key(feature: Column) -> Column:
            uniform = (
                pmod(
                    xxhash64(feature["words"], band_index, lit(num_bands)), lit(1 << 40)
                )
                + 1
            ) / (1 << 40)
            return struct(
                (-F.log(uniform) / feature["weights"] ** 2).alias("time"),
                feature.alias("cell"),
            )

        sampled = F.slice(
            sort_array(transform(features, with_sampling_key)), 1, band_index % 4 + 2
        )["cell"]
        return struct(
            xxhash64(sort_array(sampled["words"])), array_min(sampled["weights"])
        )

    band_keys = transform(
        F.slice(sequence(lit(0), lit(num_bands)), 1, num_bands), hash_band
    )
    keys = concat(
        F.slice(features, 1, words),
        band_keys.cast("array<struct<words: bigint, weights: double>>"),
    )
    first_period = _time_bucket(max_age)
    with_period = vectors.withColumn(
        "period", explode(sequence(first_period, first_period + periods - 1))
    )
    entries = with_period.select("id", "period", inline(keys).alias("key", "weight"))
    return entries.select("id", xxhash64("key", "period").alias("file"), "weight")


def _block_pairs(
    queries: DataFrame, items: DataFrame, write_temp: Callable[..., DataFrame]
) -> DataFrame:
    """Return ``(queries, items)``: the cross join of serialized query and item blocks within each tile.

    Pairs are read lazily from the stored blocks and are never shuffled or written.
    """
    spark = queries.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    query_sizes, item_sizes = (
        df.groupBy("tile").agg(F.sum(size("words"))) for df in (queries, items)
    )
    sizes = query_sizes.toDF("tile", "queries").join(
        item_sizes.toDF("tile", "items"), "tile"
    )
    sizes = settle(sizes.withColumn("shelf", pmod("tile", lit(_SHELVES))))
    partitions, query_nnz = sizes.agg(collect_set("shelf"), F.sum("queries")).first()

    def serialize_block(group_key: tuple, vectors: pa.Table) -> pa.Table:
        vectors = (
            vectors.drop_columns(["shelf", "tile", "block"])
            .rename_columns({"at": "time"})
            .sort_by("id")
        )
        vectors = vectors.drop_columns("words").append_column(
            "words", encoded(vectors["words"])
        )
        return pa.table(
            {"shelf": [group_key[0]], "tile": [group_key[1]], "vectors": pack(vectors)}
        )

    def write_blocks(df: DataFrame, name: str, nnz_per_block: int) -> DataFrame:
        block_counts = sizes.select(
            "tile", "shelf", ceil(col(name) / nnz_per_block).alias("blocks")
        )
        (num_blocks,) = block_counts.agg(F.sum("blocks")).first()
        bucketed = (
            lookup(df, block_counts, "tile")
            .withColumn("block", pmod(xxhash64("id"), "blocks"))
            .drop("blocks")
        )
        grouped = bucketed.repartition(
            2 * (num_blocks or 1), "shelf", "tile", "block"
        ).groupBy("shelf", "tile", "block")
        with session_settings(spark, _ONE_BLOCK_PER_FILE_CONF):
            blocks = write_temp(
                grouped.applyInArrow(
                    serialize_block, "shelf bigint, tile bigint, vectors binary"
                ),
                "shelf",
            )
        return blocks.withColumnRenamed("vectors", name)

    left = write_blocks(
        queries,
        "queries",
        min(max((query_nnz or 0) // num_cores, _LEAST_BLOCK_CELLS), _BLOCK_CELLS),
    )
    right = write_blocks(items, "items", _BLOCK_CELLS)
    partition_filters = (col("shelf") == partition for partition in partitions or [0])
    pairs = (
        left.filter(predicate).join(
            right.filter(predicate).hint("shuffle_replicate_nl"), "tile"
        )
        for predicate in partition_filters
    )
    return reduce(DataFrame.union, (df.select("queries", "items") for df in pairs))


def _make_matcher(
    k: int, minimum: float, max_age: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that returns each query's top ``k`` matches in a table of items."""

    def match(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not len(queries) or not len(items):
            return _EMPTY_MATCHES
        (left,), (right,) = (
            table.sort_by("id").combine_chunks().to_batches()
            for table in (queries, items)
        )
        ages = left["time"].to_numpy()[:, None] - right["time"].to_numpy()
        scores = np.where(
            (ages >= 0) & (ages <= max_age), cosines(left, right), -np.inf
        )
        return pa.table(best_matches(scores, left["id"], right["id"], k, minimum))

    return match


def _make_block_matcher(
    k: int, max_age: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the exact pass's block matcher, which scores only pairs that could meet the query's threshold."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, items in zip(batch["queries"], batch["items"]):
                yield from better_matches(
                    unpack(queries), unpack(items), max_age, k
                ).to_batches()

    return match
