"""Approximate nearest neighbour search by inner product, implemented as a join on multiprobe p-stable LSH buckets.

Vectors are grouped into bands by norm. Each band has its own hash tables, whose buckets are hash-partitioned into
cells of a few thousand vectors. A query is replicated once to each cell containing a bucket it probes and is scored
exactly against those buckets; the top candidates from all tables are then merged. To handle skew, a cell with too
many vectors or queries is split into tiles, so a hot bucket is searched in full across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    get,
    hypot,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tonewire.llm import arrays
from tonewire.llm.stable_hashing import NormBandedLSH, PStableLSH
from tonewire.operators.joins import fits_broadcast, lookup
from tonewire.operators.ordering import top_per_group
from tonewire.sources.storage import scratch, stage

# These structs sort by inner product descending, with ties broken by id ascending.
_TOP_K_SCHEMA = (
    "query_id bigint, best array<struct<negated_score: double, vec_id: bigint>>"
)
_PROBE_BATCH_SIZE = 256

# Bands with at most this many vectors use a single bucket.
_SMALL_BAND_VECTORS = 64


@dataclass(frozen=True)
class SearchPlan:
    """Tuning parameters for the LSH search.

    Each band's bucket width is tuned to reach ``recall`` on ``sample_queries`` sampled queries. Its number of
    projections is then chosen to minimize their candidates among ``sample_vectors`` sampled corpus vectors.
    """

    tables: int = 8
    probes: int = 64
    recall: float = 0.95
    sample_queries: int = 200
    sample_vectors: int = 1000
    tile_rows: int = 16_384


class _NormBand(NamedTuple):
    size: int
    largest_norm: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` vectors by inner product.

    Both inputs are ``(vec_id, embedding)`` rows; other columns are ignored. Scores are exact, in double precision.
    Ties go to the smaller id, and a query never matches its own id. Every vector is indexed. The index is tuned on
    the exact neighbours of a bounded query sample. A query with fewer than ``k`` candidates falls back to brute
    force, so it only gets fewer rows if ``vectors`` is too small.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded. The result is empty
    if either input is empty.
    """
    with scratch(vectors.sparkSession) as stage_temp:
        # Among identical vectors, only the first k can be returned, plus one in case a self-match is excluded.
        stored = stage_temp(
            top_per_group(
                _clean_vectors(vectors), ["vector"], ["vec_id"], k + 1
            ).select(*_banded_vector_columns())
        )
        valid_queries = stage_temp(_clean_vectors(queries))
        bands, dimensions = _collect_band_statistics(stored, valid_queries)
        sample = stage_temp(
            valid_queries.orderBy(xxhash64("vec_id")).limit(plan.sample_queries)
        )
        ground_truth = _explode_ranked_matches(
            _search_brute_force(stored, sample, bands, dimensions, k, plan.tile_rows)
        )
        index = _fitted(stored, sample, ground_truth, bands, dimensions, k, plan)

        matches = _search(stored, valid_queries, index, bands, plan.tile_rows).filter(
            F.size("best") == k
        )
        fallback_queries = stage_temp(
            valid_queries.join(
                matches.select(col("query_id").alias("vec_id")), "vec_id", "left_anti"
            )
        )
        if not fallback_queries.isEmpty():
            matches = matches.union(
                _search_brute_force(
                    stored, fallback_queries, bands, dimensions, k, plan.tile_rows
                )
            )
    return _explode_ranked_matches(matches)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tile_rows: int = 16_384
) -> DataFrame:
    """Run a tiled brute-force version of ``find_nearest_neighbours``, for measuring recall on a query sample."""
    stored = _clean_vectors(vectors).select(*_banded_vector_columns())
    valid_queries = _clean_vectors(queries)
    return _explode_ranked_matches(
        _search_brute_force(
            stored,
            valid_queries,
            *_collect_band_statistics(stored, valid_queries),
            k,
            tile_rows,
        )
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    valid_rows = (
        rows.filter(is_valid)
        .select(col("vec_id").cast("bigint"), vector.alias("vector"))
        .dropna()
    )
    return valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))


def _banded_vector_columns() -> tuple[Column | str, ...]:
    """Return the id, vector and norm band columns. Norms within a band differ by at most a factor of sqrt(2)."""
    return (
        "vec_id",
        "vector",
        F.round(2 * least(log2(_norm()), lit(1024))).cast("int").alias("band"),
    )


def _collect_band_statistics(
    stored: DataFrame, queries: DataFrame
) -> tuple[dict[int, _NormBand], int]:
    """Collect per-band statistics and the maximum vector dimension. Doubles allow only a few thousand bands."""
    combined = stored.select("band", "vector").unionByName(
        queries.select("vector"), allowMissingColumns=True
    )
    stats = (
        combined.groupBy("band")
        .agg(count("*"), F.max(_norm()), F.max(F.size("vector")))
        .collect()
    )
    bands = {
        band: _NormBand(size, largest_norm)
        for band, size, largest_norm, _ in stats
        if band is not None
    }
    return bands, max((row[-1] for row in stats), default=1)


def _fitted(
    stored: DataFrame,
    sample: DataFrame,
    truth: DataFrame,
    bands: dict,
    dimensions: int,
    k: int,
    plan: SearchPlan,
) -> NormBandedLSH:
    """Fit each band's hash tables. Only the sampled queries, their neighbours and the sampled vectors are collected."""
    query_sample = sample.toArrow()
    truth_table = stored.join(broadcast(truth), "vec_id").toArrow()
    vector_sample = (
        stored.orderBy(xxhash64("vec_id")).limit(plan.sample_vectors).toArrow()
    )
    queries, neighbours, landmarks = (
        _to_matrix(table, dimensions)
        for table in (query_sample, truth_table, vector_sample)
    )
    query_indices = arrays.index_in(
        truth_table["query_id"].to_numpy(), query_sample["vec_id"].to_numpy()
    )
    neighbour_bands = truth_table["band"].to_numpy()

    def fit_band(band: int) -> PStableLSH:
        (size, largest_norm), in_band = bands[band], neighbour_bands == band
        if size <= _SMALL_BAND_VECTORS:
            return _build_single_bucket_lsh(dimensions, largest_norm)
        # Split half of the miss budget evenly across bands, to avoid a wide search in bands with few neighbours.
        recall = (
            1
            - (1 - plan.recall)
            * (1 + len(in_band) / max(in_band.sum() * len(set(neighbour_bands)), 1))
            / 2
        )
        min_projections = max(round(math.log2(size)) - 2, 4)
        trials = (
            PStableLSH.draw(
                dimensions, largest_norm, plan.tables, min_projections + n, plan.probes
            )
            for n in (0, 4, 8)
        )
        tuned = (
            trial.tuned(queries, query_indices[in_band], neighbours[in_band], recall)
            for trial in trials
        )
        return min(
            tuned,
            key=lambda trial: trial.cost(
                queries, landmarks[vector_sample["band"].to_numpy() == band]
            ),
        )

    return NormBandedLSH({band: fit_band(band) for band in bands}, landmarks, k)


def _build_single_bucket_lsh(dimensions: int, largest_norm: float) -> PStableLSH:
    return PStableLSH.draw(dimensions, largest_norm, tables=1, projections=0, probes=1)


def _search_brute_force(
    stored: DataFrame,
    queries: DataFrame,
    bands: dict,
    dimensions: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Search exhaustively by putting all vectors in one band with a single bucket."""
    single_band = _NormBand(sum(band.size for band in bands.values()), math.inf)
    index = NormBandedLSH(
        {0: _build_single_bucket_lsh(dimensions, single_band.largest_norm)},
        np.zeros((0, dimensions)),
        k,
    )
    return _search(
        stored.withColumn("band", lit(0)), queries, index, {0: single_band}, tile_rows
    )


def _search(
    stored: DataFrame,
    queries: DataFrame,
    index: NormBandedLSH,
    bands: dict,
    tile_rows: int,
) -> DataFrame:
    """Return ``(query_id, best)`` with the top ``k`` vectors from the buckets that each query probes."""
    cell_counts = {
        band_id: math.ceil(2 * band.size / tile_rows) for band_id, band in bands.items()
    }
    dimensions, k = index.landmarks.shape[1], index.k

    def replicate_to_cells(
        batch: pa.RecordBatch, band: int, row_indices: np.ndarray, buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Copy each selected row once per cell that its buckets map to, attaching that cell's buckets."""
        buckets, table_ids = (
            np.sort(buckets, axis=2),
            np.arange(buckets.shape[1])[:, None],
        )
        cell_ids = (
            (band << 48)
            + table_ids * cell_counts[band]
            + arrays.hash_range(buckets, cell_counts[band])
        ).ravel()
        repeated_indices = np.repeat(row_indices, buckets[0].size)
        offsets = arrays.run_offsets(repeated_indices, cell_ids)
        replicated = batch.select(["vec_id", "vector"]).take(
            repeated_indices[offsets[:-1]]
        )
        replicated = replicated.append_column("cell", pa.array(cell_ids[offsets[:-1]]))
        return replicated.append_column(
            "buckets", arrays.pack(buckets.ravel(), offsets)
        )

    def index_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_probe_batches(batches):
            for assignment in index.buckets(
                _to_matrix(batch, dimensions), batch["band"].to_numpy()
            ):
                yield replicate_to_cells(batch, *assignment)

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_probe_batches(batches):
            for assignment in index.probed_buckets(_to_matrix(batch, dimensions)):
                yield replicate_to_cells(batch, *assignment)

    def rerank(indexed: pa.Table, probes: pa.Table) -> pa.Table:
        return _rerank(indexed, probes, dimensions, k)

    with scratch(stored.sparkSession) as stage_temp:
        indexed, probes = (
            stage_temp(
                df.mapInArrow(
                    map_fn,
                    f"vec_id bigint, vector {df.dtypes[1][1]}, cell bigint, buckets binary",
                )
            )
            for df, map_fn in ((stored, index_vectors), (queries, generate_probes))
        )
        indexed, probes = (
            df.groupBy("cell", "row", "column")
            for df in _assign_tiles(indexed, probes, tile_rows)
        )
        by_query = (
            indexed.cogroup(probes)
            .applyInArrow(rerank, _TOP_K_SCHEMA)
            .groupBy("query_id")
        )
        merged = sort_array(flatten(collect_set("best")))
        deduplicated = F.filter(
            "merged", lambda candidate, i: ~candidate.eqNullSafe(get("merged", i - 1))
        )
        return stage(
            by_query.agg(merged.alias("merged")).select(
                "query_id", F.slice(deduplicated, 1, k).alias("best")
            )
        )


def _assign_tiles(
    indexed: DataFrame, probes: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's vectors into tile rows and its queries into tile columns, so each pair shares one tile."""
    combined = indexed.select("cell", lit(True).alias("is_filed")).union(
        probes.select("cell", lit(False))
    )
    num_rows, num_columns = (
        ceil(count_if(side) / tile_rows) for side in (col("is_filed"), ~col("is_filed"))
    )
    grid_sizes = combined.groupBy("cell").agg(
        num_rows.alias("row"), num_columns.alias("column")
    )
    grid_sizes = stage(grid_sizes.filter((col("row") > 0) & (col("column") > 0)))
    can_broadcast = fits_broadcast(grid_sizes)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup(df, grid_sizes, "cell", small=can_broadcast).withColumn(
            salt_col, pmod(xxhash64("vec_id"), col(salt_col))
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    return salt_and_replicate(indexed, "row", "column"), salt_and_replicate(
        probes, "column", "row"
    )


def _rerank(indexed: pa.Table, probes: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Score each query in a tile against the vectors in its probed buckets and keep the top ``k``."""
    buckets, _ = arrays.unpack(indexed["buckets"], np.uint64)
    order = np.argsort(buckets)
    buckets = buckets[order]
    ids = indexed["vec_id"].to_numpy()[order]
    vectors = _to_matrix(indexed, dimensions)[order]
    probed_buckets, offsets = arrays.unpack(probes["buckets"], np.uint64)
    bucket_starts = np.searchsorted(buckets, probed_buckets)
    bucket_sizes = (
        np.searchsorted(buckets, probed_buckets, side="right") - bucket_starts
    )

    best_scores = [np.zeros(0)]
    best_ids = [np.zeros(0, np.int64)]
    query_ids = probes["vec_id"].to_numpy()
    queries = _to_matrix(probes, dimensions)
    for query_id, query, start, end in zip(query_ids, queries, offsets, offsets[1:]):
        candidates = arrays.ranges(bucket_starts[start:end], bucket_sizes[start:end])
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        negated_scores = -np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        if len(negated_scores) > k:
            in_top_k = negated_scores <= np.partition(negated_scores, k - 1)[k - 1]
            candidates = candidates[in_top_k]
            negated_scores = negated_scores[in_top_k]
        best_indices = np.lexsort([ids[candidates], negated_scores])[:k]
        best_scores.append(negated_scores[best_indices])
        best_ids.append(ids[candidates[best_indices]])
    match_offsets = np.cumsum([len(match_ids) for match_ids in best_ids])
    matches = arrays.struct_lists(
        match_offsets,
        negated_score=np.concatenate(best_scores),
        vec_id=np.concatenate(best_ids),
    )
    return pa.table({"query_id": probes["vec_id"], "best": matches})


def _explode_ranked_matches(matches: DataFrame) -> DataFrame:
    return matches.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - col("col.negated_score")).alias("score"),
    )


def _split_probe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[i : i + _PROBE_BATCH_SIZE]
        for batch in batches
        for i in range(0, len(batch), _PROBE_BATCH_SIZE)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    vectors = arrays.whole(rows["vector"])
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
