"""Quality classifier tests using synthetic low-quality texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support import data_dir, rows
from tonewire.llm.examples import labelled_examples
from tonewire.llm.quality import (
    GaussianDiscriminant,
    QualityClassifier,
    document_statistics,
)
from tonewire.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    labels = (rng.random(500) < 0.7).astype(int)
    features = (
        rng.normal(size=(500, 3))
        @ rng.normal(size=(3, 3))
        * np.where(labels, 1, 4)[:, None]
    )
    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled_covariance = np.average(
        class_covariances, axis=0, weights=np.bincount(labels)
    )
    densities = []
    for label in (0, 1):
        covariance = 0.99 * (
            0.95 * class_covariances[label] + 0.05 * pooled_covariance
        ) + 0.01 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (sum(labels == label) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    actual = GaussianDiscriminant.fit(
        features, labels, pooling=0.05, diagonal=0.01
    ).probabilities(features)
    assert actual == pytest.approx(densities[1] / sum(densities))
    assert np.mean((actual >= 0.5) == labels) > 0.9


def test_statistics_use_full_text_and_are_independent_of_batch():
    texts = [*EDGE_CASE_TEXTS, "la", "la la", "ab " * 50_000 + "#"]
    batch_stats = document_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert np.array_equal(
        batch_stats,
        np.vstack(
            [document_statistics(pa.array([text], pa.string())) for text in texts]
        ),
    )
    assert not np.array_equal(
        batch_stats[-1], document_statistics(pa.array(["ab " * 50_000 + "a"]))[0]
    )


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "Hi hi, (No. 7)!\n# a b c A b c é?",
        generate_prose(random.Random(0), 300),
    ],
)
def test_statistics_match_reference_implementation(text):
    text_bytes = (text or "").encode()
    words = [word.encode() for word in split(text)]
    char_patterns = (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.!?]",
        rb"""[,;:'"()-]""",
        rb"\n",
        rb"""[^A-Za-z0-9\x80-\xff.!?,;:'"()\s-]""",
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    word_feature_counts = (
        sum(len(word) <= 3 for word in words),
        sum(word[-1] in b".!?" for word in words),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        len(trigrams) - len(set(trigrams)),
    )
    ratios = [
        len(re.findall(pattern, text_bytes)) / (len(text_bytes) or 1)
        for pattern in char_patterns
    ]
    ratios += [count / (len(words) or 1) for count in word_feature_counts]
    length_features = np.log1p(sum(map(len, words)) / (len(words) or 1)), np.log(
        (len(words) + 1) / (len(words) + 100)
    )
    assert document_statistics(pa.array([text], pa.string()))[0] == pytest.approx(
        [*np.arcsin(np.sqrt(ratios)), *length_features]
    )


def test_classifier_detects_low_quality_text_and_scores_edge_cases(spark):
    rng = random.Random(0)
    transforms = [
        str,
        str,
        str.upper,
        str,
        lambda text: text.replace(" ", "### "),
        str,
        lambda text: text[:9] * 60,
    ]
    docs = [
        (doc_id, transforms[doc_id % 7](generate_prose(rng, rng.randint(40, 300))))
        for doc_id in range(420)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(transforms[doc_id % 7] is str)) for doc_id in range(280)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, docs + 2 * [(None, text) for text in EDGE_CASE_TEXTS]
        ),
        "score",
        "quality",
    )
    classifier = QualityClassifier.train(docs_df, labels_df)
    actual = rows(
        classifier.score(docs_df).select("doc_id", "score", "predicted", "quality")
    )
    assert [row[-1] for row in actual] == ["extra"] * docs_df.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted, _ in actual
    )
    assert (
        np.mean(
            [
                row[2] == (transforms[row[0] % 7] is str)
                for row in actual
                if (row[0] or 0) >= 280
            ]
        )
        > 0.98
    )
    assert classifier.score(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "Fine."), (2, None)])
    scored_df = QualityClassifier.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [actual for actual, in rows(scored_df.select("score"))] == pytest.approx(
        [score, score]
    )


def test_labelled_examples_handle_invalid_and_conflicting_labels_and_respect_limit(
    spark,
):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 2),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    assert set(
        rows(labelled_examples(docs_df, labels_df, "quality", 2).drop("fold"))
    ) == {(1, "b", 1), (2, None, 0)}
    assert labelled_examples(docs_df, labels_df, "quality", 1).count() == 1


def test_query_is_accurate_on_held_out_documents(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    held_out_df = (
        quality_scores(spark, data_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(rows(held_out_df.groupBy("quality").avg("predicted")))
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.1
