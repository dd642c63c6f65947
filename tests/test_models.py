"""Tests that trained models recover known structure from synthetic data and that their saved output is reusable."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    count_distinct,
    flatten,
    lit,
    sequence,
    substring_index,
    transform,
    when,
)

from tests import guarantees
from tests.archives import lexicon_rows, write_archive
from tests.support import assert_same_rows, rows
from tonewire import Archive
from tonewire.models import sentiment, topics
from tonewire.models.linear import fit_logistic
from tonewire.operators import matrix as word_matrix
from tonewire.operators import neighbours
from tonewire.operators.matrix import WordMatrix, compute_truncated_svd
from tonewire.operators.neighbours import NeighbourSearch, find_dense_neighbours

SUBJECTS = ("sea", "law", "art", "gym")
WORD_SUFFIXES = ["".join(letters) for letters in product("abcde", repeat=2)]


def generate_unique_words() -> Iterator[str]:
    return ("x" + "".join(letters) for letters in product(ascii_lowercase, repeat=4))


def news(texts: list[str | None]) -> list[dict]:
    return [
        {"response_no": n, "articles": [{"url": f"u{n:04d}", "content": text}]}
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a synthetic four-subject archive. Document n has subject n % 4, which is used as its word prefix."""
    rng = random.Random(0)

    def generate_text(doc_id: int, length: int) -> str:
        return " ".join(
            [
                "the",
                *(
                    SUBJECTS[doc_id % 4] + suffix
                    for suffix in rng.choices(WORD_SUFFIXES, k=length)
                ),
            ]
        )

    return write_archive(
        tmp_path_factory.mktemp("planted"),
        news_responses=news([*(generate_text(n, 30) for n in range(200)), None, "123"]),
        tweets=[
            {"row_no": n, "tweet_id": n, "text": generate_text(n, 8)}
            for n in range(400)
        ],
        search_terms=[
            {"term_pos": n, "term": term}
            for n, term in enumerate(["Seaab", "lawaa lawbb", "absent", None])
        ],
        positive_lexicon=lexicon_rows(["artcc", ""]),
        negative_lexicon=lexicon_rows(["gymaa-gymee"]),
    )


def cluster_purity(assignments: list[tuple[str, int]]) -> float:
    """Return the fraction of articles whose subject is the most common one in their cluster."""
    subject_counts = defaultdict(Counter)
    for url, cluster_id in assignments:
        subject_counts[cluster_id][int(url[1:]) % 4] += 1
    return sum(max(counts.values()) for counts in subject_counts.values()) / len(
        assignments
    )


def test_topic_model_recovers_known_subjects(spark, planted, tmp_path):
    mixtures_df = topics.news_topics(spark, planted, str(tmp_path)).filter(
        "url < 'u0200'"
    )
    dominant_topic_by_url = {
        url: topic for url, topic, *_ in rows(mixtures_df.orderBy("share"))
    }
    assert cluster_purity(list(dominant_topic_by_url.items())) > 0.95
    assert (
        spark.read.parquet(f"{tmp_path}/topic_words").filter("word = 'the'").isEmpty()
    )


def sum_word_weights(matrix: WordMatrix):
    """Return a model whose state is the total weight of each word."""
    return matrix.sweep(
        matrix.random_model(1),
        lambda state: state,
        lambda docs, _state: (docs.transposed_times(np.ones((docs.height, 1))), 0.0),
        lambda _state, sums: (sums, np.zeros(0)),
    )[0]


def create_uniform_matrix(spark, num_rows: int, word_expr: str):
    words_expr = f"transform(sequence(1, 100), n -> string({word_expr})) AS words"
    return spark.range(num_rows).selectExpr(
        "id", words_expr, "array_repeat(1D, 100) AS weights"
    )


def test_common_word_is_replicated_once_per_core_in_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with WordMatrix(create_uniform_matrix(spark, 16_000, "n"), "id") as matrix:
        model = sum_word_weights(matrix)
    assert set(rows(model.select(F.size("readers")))) == {(2,)}
    assert (
        rows(matrix.word_vectors(model, lambda sums: sums).select("vector"))
        == [([16_000],)] * 100
    )


def test_task_processes_block_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with WordMatrix(create_uniform_matrix(spark, 10_000, "n"), "id") as matrix:
        model = matrix.random_model(1)
        batch_sizes_df = matrix.describe_rows(
            model, np.exp, lambda docs, _: np.full((docs.height, 1), docs.weights.sum())
        )
    assert rows(
        batch_sizes_df.agg(count_distinct("id"), F.max(col("vector")[0]) <= 200_000)
    ) == [(10_000, True)]


def test_random_model_initialisation_needs_no_extra_python_worker(spark, capsys):
    with WordMatrix(create_uniform_matrix(spark, 10, "n"), "id") as matrix:
        model = matrix.random_model(2)
    model.explain()
    assert "Arrow" not in capsys.readouterr().out
    initial_vectors = [
        vector
        for _, vector in sorted(rows(matrix.word_vectors(model, lambda state: state)))
    ]
    assert initial_vectors == np.random.default_rng(0).normal(size=(100, 2)).tolist()


def test_document_blocks_shrink_when_vocabulary_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(word_matrix, "_READER_WORDS", 3000)
    with WordMatrix(create_uniform_matrix(spark, 150, "100 * id + n"), "id") as matrix:
        model = sum_word_weights(matrix)
    assert max(rows(model.select(array_max(flatten("slots"))))) < (4500,)
    assert (
        rows(matrix.word_vectors(model, lambda sums: sums).select("vector"))
        == [([1],)] * 15_000
    )


def test_truncated_svd_raises_when_not_converged(spark, planted):
    with WordMatrix(
        Archive(spark, planted).news_corpus().unit_vectors(), "url"
    ) as matrix:
        with pytest.raises(RuntimeError, match="not converged"):
            compute_truncated_svd(matrix, 4, max_sweeps=1)


def test_topic_model_separates_two_equally_frequent_subjects(spark, tmp_path):
    texts = [
        " ".join(SUBJECTS[n % 2] + suffix for suffix in WORD_SUFFIXES[:8] * (1 + n % 3))
        for n in range(40)
    ]
    shares = sorted(
        rows(
            topics.news_topics(
                spark, write_archive(tmp_path, news_responses=news(texts)), sweeps=5
            )
        )
    )
    mixtures = np.array([share for _, _, share, _ in shares]).reshape(40, 12)
    assert not set(mixtures[0::2].argmax(axis=1)) & set(mixtures[1::2].argmax(axis=1))
    assert np.minimum(mixtures[0], mixtures[1]).sum() < 0.3


def generate_mixed_duplicates(group_size: int) -> list[dict]:
    """Generate news responses with equal numbers of near-duplicates, short texts and exact duplicates."""
    rng = random.Random(1)
    near_duplicates = [
        " ".join(["storm"] * 9 + rng.sample(WORD_SUFFIXES, 12))
        for _ in range(group_size)
    ]
    short_texts = [" ".join(rng.sample(WORD_SUFFIXES, 4)) for _ in range(group_size)]
    return news([*near_duplicates, *short_texts, *["one exact copy"] * group_size])


def test_search_expands_until_recall_target_is_met_on_near_duplicates(
    spark, tmp_path, caplog
):
    archive_dir = write_archive(tmp_path, news_responses=generate_mixed_duplicates(120))
    vectors_df = Archive(spark, archive_dir).news_corpus().unit_vectors()
    with caplog.at_level("INFO", "tonewire"):
        actual = rows(
            NeighbourSearch(block_size=4, heavy_words=1).run(vectors_df, "url")
        )
    assert "still missing" in caplog.text
    assert guarantees.neighbour_recall(actual, archive_dir) >= 0.95


def test_comparisons_per_pass_scale_linearly_with_near_duplicates(
    spark, tmp_path, monkeypatch
):
    pair_counts = []
    make_tiles = NeighbourSearch._tiles

    def count_pairs(search, *args):
        left_sizes, right_sizes = (
            dict(rows(df.groupBy("tile").count())) for df in make_tiles(search, *args)
        )
        pair_counts.append(
            sum(size * right_sizes[tile] for tile, size in left_sizes.items())
        )
        return make_tiles(search, *args)

    monkeypatch.setattr(NeighbourSearch, "_tiles", count_pairs)
    for size in (600, 1200):
        archive_dir = write_archive(
            tmp_path / str(size), news_responses=generate_mixed_duplicates(size)
        )
        NeighbourSearch(block_size=32, recall=0).run(
            Archive(spark, archive_dir).news_corpus().unit_vectors(), "url"
        )
    assert pair_counts[1] < 2.4 * pair_counts[0]


def test_rare_neighbours_missed_by_probes_are_found_via_low_weight_words(
    spark, tmp_path
):
    unique_words = generate_unique_words()
    texts = [" ".join(next(unique_words) for _ in range(14)) for _ in range(300)]
    for i in range(0, 10, 2):
        shared_text = " ".join(next(unique_words) for _ in range(12))
        texts[i : i + 2] = [f"{text} {shared_text}" for text in texts[i : i + 2]]
    archive_dir = write_archive(tmp_path, news_responses=news(texts))
    actual = rows(
        NeighbourSearch(probes=3).run(
            Archive(spark, archive_dir).news_corpus().unit_vectors(), "url"
        )
    )
    assert len(actual) == 10 and guarantees.neighbour_recall(actual, archive_dir) == 1


def create_sparse_vectors_df(
    spark, matrix: np.ndarray, id_prefix: str = "", times: np.ndarray | None = None
):
    records = []
    for i, row in enumerate(matrix):
        nonzero_indices = np.argsort(-row)[: np.count_nonzero(row)]
        time = 0 if times is None else int(times[i])
        records.append(
            (
                f"{id_prefix}{i}",
                time,
                [f"w{j}" for j in nonzero_indices],
                row[nonzero_indices].tolist(),
            )
        )
    return spark.createDataFrame(
        records, "id string, time bigint, words array<string>, weights array<double>"
    )


def generate_overlapping_vectors(rng: np.random.Generator, size: int) -> np.ndarray:
    """Generate unit vectors over a small vocabulary, so each word appears in about a third of them."""
    matrix = rng.random((size, 30)) * (rng.random((size, 30)).argsort(axis=1) < 10)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_search_finds_neighbours_beyond_top_weighted_postings(spark, either_route):
    matrix = generate_overlapping_vectors(np.random.default_rng(0), 200)
    cosines = matrix @ matrix.T - np.eye(len(matrix))
    vectors_df = create_sparse_vectors_df(spark, matrix).withColumnRenamed("id", "key")
    actual = rows(NeighbourSearch(block_size=8, probes=0).run(vectors_df, "key"))
    top_pairs = [
        (i, j)
        for i, top_indices in enumerate(np.argsort(-cosines)[:, :5])
        for j in top_indices
    ]
    assert_same_rows(
        actual, [(str(i), str(j), float(cosines[i, j])) for i, j in top_pairs]
    )


def test_large_corpus_search_is_exact_with_one_vector_copy_per_side(spark, monkeypatch):
    row_counts = []

    def make_spy(make_tiles):
        def count_tile_rows(search, *args):
            tiles = make_tiles(search, *args)
            row_counts.extend(df.count() for df in tiles)
            return tiles

        return count_tile_rows

    for name in ("_tiles", "_exact_tiles"):
        monkeypatch.setattr(
            NeighbourSearch, name, make_spy(getattr(NeighbourSearch, name))
        )
    for limit in ("_QUICK_CELLS", "_BLOCK_CELLS"):
        monkeypatch.setattr(neighbours, limit, 2000, raising=False)
    matrix = generate_overlapping_vectors(np.random.default_rng(1), 600)
    cosines = matrix @ matrix.T - np.eye(len(matrix))
    actual = rows(
        NeighbourSearch().run(
            create_sparse_vectors_df(spark, matrix).withColumnRenamed("id", "key"),
            "key",
        )
    )
    top_pairs = [
        (i, j)
        for i, top_indices in enumerate(np.argsort(-cosines)[:, :5])
        for j in top_indices
    ]
    assert_same_rows(
        actual, [(str(i), str(j), float(cosines[i, j])) for i, j in top_pairs]
    )
    assert len(row_counts) == 4 and max(row_counts) == 600


def test_later_items_and_duplicates_do_not_displace_neighbours_in_time_window(spark):
    rng = np.random.default_rng(0)
    queries = generate_overlapping_vectors(rng, 150)
    query_times = rng.integers(100, 150, 150)
    duplicates = np.repeat(queries[:3], 40, axis=0)
    items = np.vstack(
        [
            generate_overlapping_vectors(rng, 20),
            duplicates,
            generate_overlapping_vectors(rng, 600),
        ]
    )
    item_times = np.concatenate(
        [rng.integers(0, 150, 140), rng.integers(150, 200, 600)]
    )
    ages = query_times[:, None] - item_times
    cosines = queries @ items.T * ((ages >= 0) & (ages <= 99))
    dfs = create_sparse_vectors_df(
        spark, queries, "q", query_times
    ), create_sparse_vectors_df(spark, items, "", item_times)
    actual = rows(
        NeighbourSearch(k=2, minimum=0.1, block_size=8, probes=0).among_recent(*dfs, 99)
    )
    assert len({row[:2] for row in actual}) == len(actual)
    assert all(
        cosine == pytest.approx(cosines[int(query[1:]), int(item)])
        for query, item, cosine in actual
    )
    expected = [
        (f"q{i}", cosine)
        for i, top_k in enumerate(np.sort(cosines)[:, -2:].tolist())
        for cosine in top_k
    ]
    assert_same_rows([(query, cosine) for query, _, cosine in actual], expected)


def test_queries_across_periods_are_stored_once_and_search_all_blocks_in_window(
    spark, monkeypatch
):
    row_counts = []
    make_tiles = NeighbourSearch._exact_tiles

    def count_tile_rows(search, *args):
        row_counts.extend(df.count() for df in make_tiles(search, *args))
        return make_tiles(search, *args)

    monkeypatch.setattr(NeighbourSearch, "_exact_tiles", count_tile_rows)
    for limit, value in {
        "_QUICK_CELLS": 1,
        "_BLOCK_CELLS": 3000,
        "_SHELVES": 2,
    }.items():
        monkeypatch.setattr(neighbours, limit, value, raising=False)
    rng = np.random.default_rng(2)
    queries = generate_overlapping_vectors(rng, 1000)
    items = generate_overlapping_vectors(rng, 1000)
    query_times, item_times = rng.integers(-200, 200, (2, 1000))
    ages = query_times[:, None] - item_times
    max_cosines = (
        (queries @ items.T * ((ages >= 0) & (ages <= 99))).max(axis=1).tolist()
    )
    dfs = create_sparse_vectors_df(
        spark, queries, "q", query_times
    ), create_sparse_vectors_df(spark, items, "", item_times)
    actual = rows(
        NeighbourSearch(k=1, minimum=0.1).among_recent(*dfs, 99).drop("other_id")
    )
    assert_same_rows(
        actual,
        [(f"q{i}", cosine) for i, cosine in enumerate(max_cosines) if cosine >= 0.1],
    )
    assert row_counts == [1000, 2000]


def test_dense_neighbours_are_exact_across_multiple_tiles(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 5))
    records = [(str(n), vector.tolist()) for n, vector in enumerate(vectors)]
    vectors_df = spark.createDataFrame(records, "id string, vector array<double>")
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = dict(
        rows(
            find_dense_neighbours(vectors_df, vectors_df, k=1, tile_rows=25).select(
                "id", "other_id"
            )
        )
    )
    assert actual == {
        str(i): str(j)
        for i, j in enumerate(np.argsort(normalised @ normalised.T, axis=1)[:, -2])
    }


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    tweets = [
        {"row_no": n, "tweet_id": n, "text": ["sunny day", "rainy day", None][n % 3]}
        for n in range(90)
    ]

    def evaluate(name: str, test_label: str | None) -> tuple[list, float]:
        true_labels = {n: ["Positive", "Negative", "Neutral"][n % 3] for n in range(90)}
        labels = [
            {"tweet_id": n, "label": label if n % 5 else test_label or label}
            for n, label in true_labels.items()
        ]
        archive_dir = write_archive(tmp_path / name, tweets=tweets, tweet_labels=labels)
        predictions = sorted(
            rows(
                sentiment.trained_sentiment_classifier(spark, archive_dir, archive_dir)
            )
        )
        return (
            predictions,
            spark.read.parquet(f"{archive_dir}/classifier_accuracy")
            .first()
            .model_accuracy,
        )

    (preds, accuracy), (corrupted_preds, corrupted_accuracy) = evaluate(
        "honest", None
    ), evaluate("falsified", "Negative")
    assert preds == corrupted_preds
    assert (accuracy, corrupted_accuracy) == (1.0, pytest.approx(1 / 3))


def test_fit_logistic_learns_all_weights_for_high_dimensional_sparse_features(spark):
    unique_features = transform(
        sequence(lit(1), lit(1000)), lambda n: concat_ws("-", "id", n)
    )
    train_df = spark.range(300).withColumns(
        {"label": (col("id") % 2).cast("string"), "features": unique_features}
    )
    weights_df = fit_logistic(train_df, penalty=1.0, tolerance=1e-2).weights
    is_odd = substring_index("feature", "-", 1).cast("int") % 2 == 1
    assert (
        weights_df.filter(when(is_odd, 1).otherwise(-1) * col("weights")[1] > 0).count()
        == 300_000
    )


def test_weights_are_null_when_only_one_label_occurs(spark, tmp_path):
    tweets = [{"row_no": n, "tweet_id": n, "text": "Sunny sunny"} for n in range(6)]
    labels = [{"tweet_id": n, "label": "Positive"} for n in range(6)]
    archive_dir = write_archive(tmp_path, tweets=tweets, tweet_labels=labels)
    assert rows(sentiment.learned_word_weights(spark, archive_dir)) == [
        ("sunny", 6, None)
    ]
