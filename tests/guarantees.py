"""Brute-force checks for jobs with no SQL definition because their results are approximate, learned or non-unique.

Each check runs one job on an archive directory, asserts the job's guaranteed bounds, and returns its row count.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
from pyspark.sql import SparkSession

from tests.support import assert_same_rows, connect_duckdb, rows
from tonewire import JOBS
from tonewire.catalog import compose_sql, read_sql
from tonewire.sources.storage import make_unique_path

WEEK = timedelta(weeks=1)


def run_reference_sql(archive_dir: str, dependencies: str, query: str) -> list[tuple]:
    """Run a DuckDB query composed with the shared SQL steps named in ``dependencies``."""
    with connect_duckdb(archive_dir) as connection:
        return connection.sql(
            compose_sql(f"-- uses: {dependencies}\n{query}", read_sql("tonewire"))
        ).fetchall()


def unit_vectors(archive_dir: str) -> tuple[dict[str, int], dict[str, int], np.ndarray]:
    """Return the URL-to-row index, the word-to-column index, and the dense L2-normalized TF-IDF matrix."""
    entries = run_reference_sql(
        archive_dir, "word_weights", "SELECT url, word, weight FROM word_weights"
    )
    url_index = {
        url: i
        for i, url in enumerate(
            sorted({url for url, _, weight in entries if weight > 0})
        )
    }
    word_index = {
        word: i for i, word in enumerate(sorted({word for _, word, _ in entries}))
    }
    matrix = np.zeros((len(url_index), len(word_index)))
    for url, word, weight in entries:
        if url in url_index:
            matrix[url_index[url], word_index[word]] = weight
    return url_index, word_index, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def approx_term_audience(spark: SparkSession, archive_dir: str) -> int:
    query = """
        SELECT term, polarity, count(*), count(DISTINCT user_id)
        FROM labelled JOIN terms ON contains(clean, term) WHERE user_id IS NOT NULL GROUP BY ALL
    """
    expected = {
        row[:3]: row[3]
        for row in run_reference_sql(archive_dir, "labelled, terms", query)
    }
    actual = {
        row[:3]: row[3]
        for row in rows(JOBS["approx_term_audience"](spark, archive_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(abs(actual[key] - n) <= max(2, 0.2 * n) for key, n in expected.items())
    assert sum(
        abs(actual[key] - n) <= max(2, 0.05 * n) for key, n in expected.items()
    ) >= 0.95 * len(expected)
    return len(actual)


def approx_frequent_words(spark: SparkSession, archive_dir: str) -> int:
    query = """
        SELECT polarity, token, count(*), sum(count(*)) OVER (PARTITION BY polarity)
        FROM (SELECT polarity, unnest(tokens) AS token FROM labelled) GROUP BY polarity, token
    """
    expected = {
        row[:2]: row[2:] for row in run_reference_sql(archive_dir, "labelled", query)
    }
    actual = {
        row[:2]: row[2:]
        for row in rows(JOBS["approx_frequent_words"](spark, archive_dir))
    }
    assert {
        key for key, (n, total) in expected.items() if n >= total / 500
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        n, expected_total = expected[key]
        assert (
            total == expected_total
            and n >= total / 1000
            and abs(estimate - n) <= total / 1000
        )
    return len(actual)


def approx_density_quantiles(spark: SparkSession, archive_dir: str) -> int:
    expected = dict(
        run_reference_sql(
            archive_dir,
            "term_hits",
            "SELECT term, list(density ORDER BY density) FROM term_hits GROUP BY 1",
        )
    )
    actual = rows(JOBS["approx_density_quantiles"](spark, archive_dir))
    assert {term: n for term, n, *_ in actual} == {
        term: len(densities) for term, densities in expected.items()
    }
    for term, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in expected[term][
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )
    return len(actual)


def approx_document_frequency(spark: SparkSession, archive_dir: str) -> int:
    document_words = run_reference_sql(
        archive_dir, "sightings", "SELECT unnest(list_distinct(words)) FROM sightings"
    )
    expected = Counter(word for (word,) in document_words)
    query_words = run_reference_sql(
        archive_dir,
        "terms",
        "SELECT DISTINCT unnest(regexp_extract_all(term, '[a-z]+')) FROM terms",
    )
    actual = rows(JOBS["approx_document_frequency"](spark, archive_dir))
    assert sorted(row[:1] for row in actual) == sorted(query_words)
    assert all(
        total == expected.total() and estimate >= expected[word]
        for word, estimate, total in actual
    )
    assert sum(
        estimate - expected[word] <= total / 50_000 for word, estimate, total in actual
    ) >= 0.99 * len(actual)
    return len(actual)


def sampled_polarity_shares(spark: SparkSession, archive_dir: str) -> int:
    expected = Counter(
        dict(
            run_reference_sql(
                archive_dir,
                "labelled",
                "SELECT polarity, count(*) FROM labelled GROUP BY 1",
            )
        )
    )
    actual = rows(JOBS["sampled_polarity_shares"](spark, archive_dir))
    sample_size = sum(count for _, count, _ in actual)
    assert sorted(label for label, *_ in actual) == ["Negative", "Neutral", "Positive"]
    assert abs(sample_size - expected.total() / 10) <= 1.5 * math.sqrt(expected.total())
    for label, count, share in actual:
        assert share == (count / sample_size if sample_size else None)
        assert not sample_size or abs(
            share - expected[label] / expected.total()
        ) <= 2.5 / math.sqrt(sample_size)
    return len(actual)


def neighbour_recall(pairs: list[tuple], archive_dir: str) -> float:
    """Assert that all pairs are valid, and return their recall against the exact nearest neighbours."""
    url_index, _, matrix = unit_vectors(archive_dir)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    assert len({row[:2] for row in pairs}) == len(pairs)
    similarities_by_url = defaultdict(list)
    for url, neighbour_url, similarity in pairs:
        assert similarity >= 0.3 and math.isclose(
            similarity, cosines[url_index[url], url_index[neighbour_url]], abs_tol=1e-9
        )
        similarities_by_url[url].append(similarity)
    n_expected = n_hits = 0
    for url, i in url_index.items():
        top_k = [cosine for cosine in np.sort(cosines[i])[-5:] if cosine >= 0.3]
        assert len(similarities_by_url[url]) <= len(top_k)
        n_expected += len(top_k)
        n_hits += sum(
            similarity >= top_k[0] - 1e-9 for similarity in similarities_by_url[url]
        )
    return n_hits / n_expected if n_expected else 1.0


def trained_sentiment_classifier(spark: SparkSession, archive_dir: str) -> int:
    query = """
        SELECT tweet_id, text, label, coalesce(polarity, 'Neutral')
        FROM last_deliveries LEFT JOIN agreed USING (tweet_id)
    """
    expected = sorted(run_reference_sql(archive_dir, "last_deliveries, agreed", query))
    actual = sorted(rows(JOBS["trained_sentiment_classifier"](spark, archive_dir)))
    splits = [
        "unlabelled" if label is None else "train" if tweet_id % 5 else "test"
        for tweet_id, _, label, _ in expected
    ]
    assert [row[:2] for row in actual] == [
        (row[0], split) for row, split in zip(expected, splits)
    ]
    train_labels = {row[2] for row, split in zip(expected, splits) if split == "train"}
    assert {predicted for *_, predicted in actual} <= (train_labels or {None})
    assert len(
        {(row[1], prediction[2]) for row, prediction in zip(expected, actual)}
    ) == len({row[1] for row in expected})
    accuracy_gains = [
        (prediction[2] == row[2]) - (row[3] == row[2])
        for row, prediction in zip(expected, actual)
        if prediction[1] == "test"
    ]
    if len(accuracy_gains) >= 100:
        assert np.mean(accuracy_gains) >= (
            0.02 if len(accuracy_gains) >= 1000 else -0.05
        )
    return len(actual)


def learned_word_weights(spark: SparkSession, archive_dir: str) -> int:
    query = """
        SELECT list_distinct(words), label = 'Positive' FROM last_deliveries JOIN agreed USING (tweet_id)
        WHERE label IN ('Positive', 'Negative')
    """
    examples = run_reference_sql(archive_dir, "last_deliveries, agreed", query)
    counts = Counter(word for words, _ in examples for word in words)
    actual = sorted(rows(JOBS["learned_word_weights"](spark, archive_dir)))
    assert [row[:2] for row in actual] == sorted(
        item for item in counts.items() if item[1] >= 5
    )
    if len({is_positive for _, is_positive in examples}) < 2:
        assert all(weight is None for *_, weight in actual)
        return len(actual)
    x = np.array(
        [
            [word in word_set for word, *_ in actual] + [1]
            for word_set in (set(words) for words, _ in examples)
        ],
        float,
    )
    y = np.array([is_positive for _, is_positive in examples], float)
    l2_penalty = np.array([2 * 0.0005] * len(actual) + [0])
    weights = np.zeros(len(actual) + 1)
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (probabilities * (1 - probabilities))) @ x / len(y) + np.diag(
            l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - y) / len(y) + l2_penalty * weights
        )
    np.testing.assert_allclose(
        [weight for *_, weight in actual], weights[:-1], atol=0.005
    )
    return len(actual)


def news_topics(spark: SparkSession, archive_dir: str) -> int:
    actual = rows(JOBS["news_topics"](spark, archive_dir))
    shares_by_url = defaultdict(list)
    for url, _, share, _ in actual:
        shares_by_url[url].append(share)
    assert shares_by_url.keys() == {
        url
        for (url,) in run_reference_sql(
            archive_dir, "last_sightings", "SELECT url FROM last_sightings"
        )
    }
    assert all(
        len(mixture) == 12 and math.isclose(sum(mixture), 1)
        for mixture in shares_by_url.values()
    )
    return len(actual)


def weekly_audiences(archive_dir: str) -> tuple[dict[tuple[str, date], set[int]], date]:
    """Return the distinct user IDs per (topic, week), and the latest week in the data."""
    week_expr = "date_trunc('week', created_at)::DATE"
    predicate = "user_id IS NOT NULL AND created_at IS NOT NULL"
    query = f"""
        SELECT topic, {week_expr}, list(user_id) FROM deliveries JOIN search_terms ON contains(clean, lower(trim(term, ' ')))
        WHERE {predicate} AND topic IS NOT NULL AND trim(term, ' ') <> '' GROUP BY ALL
    """
    ((last_week,),) = run_reference_sql(
        archive_dir,
        "deliveries",
        f"SELECT max({week_expr}) FROM deliveries WHERE {predicate}",
    )
    return (
        defaultdict(
            set,
            {
                row[:2]: set(row[2])
                for row in run_reference_sql(archive_dir, "deliveries", query)
            },
        ),
        last_week,
    )


def topic_audience_churn(spark: SparkSession, archive_dir: str) -> int:
    """Check weekly churn. The test audiences are within sketch capacity, so the estimates must be exact."""
    (audiences, last_week), expected = weekly_audiences(archive_dir), []
    for topic, week in {
        (topic, min(week + offset * WEEK, last_week))
        for topic, week in audiences
        for offset in (0, 1)
    }:
        current = audiences[topic, week]
        previous = audiences[topic, week - WEEK]
        expected.append(
            (
                topic,
                week,
                len(current),
                len(current & previous),
                len(current - previous),
                len(previous - current),
            )
        )
    assert_same_rows(rows(JOBS["topic_audience_churn"](spark, archive_dir)), expected)
    return len(expected)


def topic_audience_retention(spark: SparkSession, archive_dir: str) -> int:
    (audiences, last_week), expected = weekly_audiences(archive_dir), []
    for topic, week in list(audiences):
        cohort = audiences[topic, week] - audiences[topic, week - WEEK]
        for offset in range(1, min(8, (last_week - week) // WEEK) + 1):
            expected.append(
                (
                    topic,
                    week,
                    len(cohort),
                    offset,
                    len(cohort & audiences[topic, week + offset * WEEK]),
                )
            )
    assert_same_rows(
        rows(JOBS["topic_audience_retention"](spark, archive_dir)), expected
    )
    return len(expected)


def split_edit_script(script: list[str]) -> tuple[list[str], list[str]]:
    """Reconstruct the old and new word sequences from an edit script."""
    return [edit[1:] for edit in script if edit[0] in "=-"], [
        edit[1:] for edit in script if edit[0] in "=+"
    ]


def assert_shortest_edits(script: list[str], old: list[str], new: list[str]) -> None:
    """Assert that the edit script turns ``old`` into ``new`` and preserves a longest common subsequence (LCS)."""
    lcs_lengths = np.zeros(len(new) + 1, int)
    new_array = np.array(new, object)
    for word in old:
        lcs_lengths[1:] = np.maximum.accumulate(
            np.maximum(lcs_lengths[1:], lcs_lengths[:-1] + (new_array == word))
        )
    assert (
        split_edit_script(script) == (old, new)
        and len(script) == len(old) + len(new) - lcs_lengths[-1]
    )


def article_corrections(spark: SparkSession, archive_dir: str) -> int:
    query = """
        SELECT url, response_no, struct_pack(title, description, content) FROM sightings WHERE url IS NOT NULL
        ORDER BY fetched_at NULLS FIRST, response_no, pos
    """
    versions, changes = defaultdict(list), {}
    for url, response_no, new in run_reference_sql(archive_dir, "sightings", query):
        if versions[url][-1:] != [new]:
            old = versions[url][-1] if versions[url] else new
            versions[url].append(new)
            for field in (field for field in new if old[field] != new[field]):
                changes[url, len(versions[url]), field, response_no] = (
                    old[field],
                    new[field],
                )
    actual = rows(JOBS["article_corrections"](spark, archive_dir))
    assert sorted(row[:4] for row in actual) == sorted(changes)
    for *key, n_removed, n_added, edits in actual:
        script, old, new = (
            re.findall(r"\S+", text or "", re.ASCII)
            for text in (edits, *changes[tuple(key)])
        )
        assert_shortest_edits(script, old, new)
        assert [n_removed, n_added] == [
            sum(edit[0] == op for edit in script) for op in "-+"
        ]
    return len(actual)
