"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows
from tonewire.llm.dirichlet import shrunk_log_odds
from tonewire.llm.examples import with_duplicate_weights
from tonewire.llm.queries import toxicity_scores
from tonewire.llm.toxicity import Calibration, ToxicityModel, find_maximal_segments
from tonewire.llm.words import TokenizedTexts
from tonewire.sources.storage import stage

INSULTS = ["blargh", "snërk", "fwump", "grolt", "zibble"]
BENIGN_TEXT = "harmless words of a toxic text that has many near copies"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores, start, end):
    """Find the shortest highest-scoring segment, then recurse on both sides of it."""
    spans = [
        (-sum(scores[i:j]), j - i, i)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    negated_score, length, segment_start = min(spans, default=(0, 0, 0))
    if negated_score >= 0:
        return []
    segment_end = segment_start + length
    return [
        *brute_force_maximal_segments(scores, start, segment_start),
        (segment_start, segment_end - 1),
        *brute_force_maximal_segments(scores, segment_end, end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=22))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == brute_force_maximal_segments(scores, 0, len(scores))


def test_calibration_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 5000, 20_000)
    max_scores = (rng.gumbel(size=len(lengths)) + np.log(0.001 * lengths)) / 0.5
    labels = np.zeros(len(lengths), int)
    weights = np.ones(len(lengths))
    calibration = Calibration.fit(
        np.flatnonzero(max_scores > 0),
        max_scores[max_scores > 0],
        lengths,
        labels,
        weights,
    )
    assert calibration.decay == pytest.approx(
        0.5, rel=0.06
    ) and calibration.rate == pytest.approx(0.001, rel=0.1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [
        rng.sample(INSULTS, 3 if doc_id % 5 == 0 else int(doc_id % 17 == 0))
        for doc_id in range(400)
    ]
    docs = [
        (
            doc_id,
            " ".join([generate_prose(rng, 80), *doc_insults, generate_prose(rng, 20)]),
        )
        for doc_id, doc_insults in enumerate(insults)
    ]
    docs += [
        (doc_id, f"{docs[0][1]} {BENIGN_TEXT} {doc_id}")
        for doc_id in range(400, 600, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
        (5, 1),
    ]
    return ToxicityModel.train(
        with_conflicting_columns(
            create_documents_df(spark, [*docs, docs[0], (3, None)]), "toxic"
        ),
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA), "text"),
        max_examples=350,
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(1)
    first = "Blargh, snërk ta FWUMP grolt"
    second = "zibble grolt snërk blargh"
    text = " ".join(
        [
            generate_prose(rng, 3000),
            first,
            generate_prose(rng, 9000),
            "grolt",
            generate_prose(rng, 9000),
            second,
        ]
    )
    ((predicted, passages),) = rows(
        model.score(create_documents_df(spark, [(1, text)])).select(
            "predicted", "passages"
        )
    )
    assert predicted == 1
    # A passage can include adjacent words that correlate with the toxic label by chance.
    for expected, passage in zip((first, second), passages, strict=True):
        actual = text.encode()[passage["start"] : passage["end"]].decode()
        assert expected in actual and len(actual) < 2 * len(expected)


def test_scores_and_passages_match_brute_force(spark, model):
    rng = random.Random(3)
    calibration = model.calibration
    score_by_hash = dict(
        zip(model.word_scores.words.tolist(), model.word_scores.scores.tolist())
    )
    texts = [
        " ".join(rng.choices([*INSULTS, generate_prose(rng, 20), "unseen"], k=i % 6))
        for i in range(40)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        hashes = (
            TokenizedTexts.of(pa.array(split(text, r"\w+"), pa.string()))
            .hashes()
            .tolist()
        )
        scores = [
            score_by_hash.get(word_hash, float(model.word_scores.scores[-1]))
            for word_hash in hashes
        ]
        totals = [
            sum(scores[first : last + 1])
            for first, last in brute_force_maximal_segments(scores, 0, len(scores))
        ]
        e_values = [
            (1 + calibration.rate * len(scores)) * math.exp(-calibration.decay * total)
            for total in totals
        ]
        evidence = math.log(1 - sum(math.log(min(e_value, 1)) for e_value in e_values))
        significant = [
            total
            for total, e_value in zip(totals, e_values)
            if math.exp(-e_value) > 0.95
        ]
        expected.append(
            (
                doc_id,
                1
                / (1 + math.exp(-calibration.slope * evidence - calibration.intercept)),
                significant,
            )
        )
    actual_df = model.score(create_documents_df(spark, list(enumerate(texts)))).select(
        "doc_id", "score", "passages.log_odds"
    )
    assert_same_rows(rows(actual_df), expected)


def test_detects_runs_of_mild_words_that_also_occur_in_benign_texts(spark):
    rng = random.Random(4)
    mild_words = [f"mild{i}" for i in range(300)]

    def generate_text(is_toxic):
        words = generate_prose(rng, 150).split()
        for insertion in (
            [" ".join(rng.sample(mild_words, 20))]
            if is_toxic
            else rng.sample(mild_words, 4)
        ):
            words.insert(rng.randrange(len(words)), insertion)
        return " ".join(words)

    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 4 == 0)) for doc_id in range(1500)]
    )
    labels_df = spark.range(1200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    scored_df = ToxicityModel.train(docs_df, labels_df).score(
        docs_df.filter("doc_id >= 1200")
    )
    positive_rates = dict(
        rows(scored_df.groupBy(scored_df.doc_id % 4 == 0).avg("predicted"))
    )
    assert positive_rates[True] > 0.95 and positive_rates[False] < 0.01


def test_log_odds_shrink_toward_empirical_prior():
    neutral_counts = np.random.default_rng(0).poisson([9, 1], (20_000, 2))
    *neutral_scores, frequent_score, rare_score, singleton_score, unseen_score = (
        shrunk_log_odds(np.vstack([neutral_counts, [[0, 40], [0, 3], [0, 1]]]))
    )
    assert (
        frequent_score > 5 > 2 > rare_score > 0.1 > singleton_score > unseen_score
        and np.std(neutral_scores) < 0.05
    )


def test_only_verified_near_duplicates_share_weight(spark):
    original = generate_prose(random.Random(50), 200)
    texts = [
        original,
        original,
        f"{original} more",
        *(f"{original} {generate_prose(random.Random(n), 90)}" for n in range(9)),
    ]
    input_rows = [(n, text, 1, n % 5) for n, text in enumerate([*texts, None, ""])] + [
        (99, original, 0, 4)
    ]
    examples_df = spark.createDataFrame(
        input_rows, "doc_id bigint, text string, label int, fold int"
    )
    actual = sorted(
        rows(
            with_duplicate_weights(examples_df, stage).select(
                "doc_id", "fold", "weight"
            )
        )
    )
    assert actual == [
        (n, 0, 1 / 3) if n < 3 else (n, fold, 1.0) for n, _, _, fold in input_rows
    ]


def test_edge_case_and_long_benign_texts_are_not_flagged(spark, model):
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                BENIGN_TEXT,
                generate_prose(random.Random(2), 30_000) + " grolt",
            ]
        ),
        *[(None, None)] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, docs), "score", "passages"
    )
    actual = rows(
        model.score(docs_df).select("score", "predicted", "passages", "`a.b`")
    )
    assert len(actual) == len(docs) and all(
        0 <= row[0] < 0.2 and row[1:] == (0, [], "extra") for row in actual
    )
    assert model.score(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 1), (2, 1)], 3 / 4)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "blargh blargh"), (2, "blargh fine")])
    scored_df = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [actual for actual, in rows(scored_df.select("score"))] == pytest.approx(
        [score, score], abs=0.01
    )


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, data_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(rows(held_out_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
