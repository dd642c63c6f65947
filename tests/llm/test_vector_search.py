from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpora import with_conflicting_columns
from tests.support import data_dir, rows
from tonewire.llm import vector_search
from tonewire.llm.queries import embedding_neighbours
from tonewire.llm.stable_hashing import PStableLSH
from tonewire.llm.vector_search import (
    SearchPlan,
    find_exact_neighbours,
    find_nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result_df, vectors, query_ids, k):
    """Validate a search result and return its recall@k. Vector IDs must be row indices into ``vectors``."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(rows(result_df)):
        assert rank == len(results_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
        results_by_query[query_id].append((-score, vec_id))
    assert list(results_by_query) == list(query_ids)
    for query_id, retrieved in results_by_query.items():
        assert retrieved == sorted(set(retrieved)) and len(retrieved) == k
        exact_ranking = [
            other_id
            for other_id in np.argsort(
                -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
            )
            if other_id != query_id
        ]
        hits += len({vec_id for _, vec_id in retrieved} & set(exact_ranking[:k]))
    return hits / (k * len(results_by_query))


def generate_clustered_vectors(size):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 24))[rng.integers(40, size=size)] + 0.4 * rng.normal(
        size=(size, 24)
    )
    return (
        (points * rng.uniform(0.7, 1.3, (size, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


def test_recall_with_unequal_norms_duplicate_vectors_and_small_tiles(spark):
    vectors = generate_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, SearchPlan(sample_queries=100, tile_rows=200)
    )
    assert recall(result_df, vectors, range(0, 1500, 5), 10) >= 0.9
    assert (
        recall(
            find_exact_neighbours(vectors_df, queries_df, 10, tile_rows=200),
            vectors,
            range(0, 1500, 5),
            10,
        )
        == 1
    )


def test_lsh_probes_are_ordered_by_hit_rate_and_prune_candidates():
    vectors = generate_clustered_vectors(4000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:100]
    query_indices = np.repeat(np.arange(100), 10)
    neighbours = vectors[np.argsort(-queries @ vectors.T, axis=1)[:, 1:11].ravel()]
    lsh = PStableLSH.draw(24, 1.0, tables=8, projections=10, probes=32).tuned(
        queries, query_indices, neighbours, 0.95
    )
    probes = lsh.probed_buckets(queries)
    hit_counts = (
        (probes[query_indices] == lsh.buckets(neighbours)[:, :, None])
        .sum(axis=(0, 1))
        .reshape(4, 8)
        .sum(axis=1)
    )
    assert list(hit_counts) == sorted(hit_counts, reverse=True) and hit_counts[-1] > 0
    assert (
        np.mean(
            [
                np.isin(lsh.buckets(vectors), query_probes).any(axis=1).mean()
                for query_probes in probes[:20]
            ]
        )
        < 0.1
    )


def test_norm_outlier_preserves_candidate_pruning_and_held_out_recall(
    spark, monkeypatch
):
    vectors = generate_clustered_vectors(20_000)
    fitted_models = []
    original_fit = vector_search._fitted
    vectors[7] *= 10
    monkeypatch.setattr(
        vector_search,
        "_fitted",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    held_out_ids = sorted(
        row.vec_id
        for row in queries_df.orderBy(xxhash64("vec_id")).offset(200).collect()
    )
    result_df = find_nearest_neighbours(vectors_df, queries_df, 10)
    assert (
        recall(
            result_df.filter(col("query_id").isin(held_out_ids)),
            vectors,
            held_out_ids,
            10,
        )
        >= 0.9
    )

    bands = np.rint(2 * np.log2(np.linalg.norm(vectors, axis=1))).astype(int)
    buckets_by_band = {
        band: buckets for band, _, buckets in fitted_models[0].buckets(vectors, bands)
    }
    probes = fitted_models[0].probed_buckets(vectors[held_out_ids[:20]])
    num_candidates = sum(
        np.isin(buckets_by_band[band], query_probes).any(axis=(1, 2)).sum()
        for band, _, buckets in probes
        for query_probes in buckets
    )
    assert num_candidates < 0.1 * 20 * len(vectors)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0, 3.0]),
        (4, [-2.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTORS_SCHEMA),
        "score",
        "rank",
        "query_id",
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert sorted(rows(result_df)) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_vectors_or_queries_return_no_rows(spark):
    queries_df = spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA)
    assert find_nearest_neighbours(queries_df.limit(0), queries_df).collect() == []
    vectors_df = spark.createDataFrame(
        enumerate(generate_clustered_vectors(300).tolist()), VECTORS_SCHEMA
    )
    assert find_nearest_neighbours(vectors_df, queries_df.limit(0)).collect() == []


def test_embedding_neighbours_query_meets_recall_target(spark):
    embedding_rows = sorted(
        rows(spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet"))
    )
    vectors = np.array([row[1] for row in embedding_rows])
    result_df = embedding_neighbours(spark, data_dir("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result_df, vectors, range(0, len(vectors), 20), 20) >= 0.9
