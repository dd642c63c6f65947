from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    SMALL_BLOCK_CONF,
    EDGE_CASE_TEXTS,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    rows,
)
from tonewire.catalog import read_sql
from tonewire.llm import collocations
from tonewire.llm.blocks import FAN_OUT
from tonewire.llm.collocations import find_collocations
from tonewire.llm.pair_tiles import Tiling, count_cells, frequent_pairs
from tonewire.llm.queries import leading_collocations
from tonewire.settings import session_settings

TEXTS_SCHEMA = "lang string, text string"


def iter_ngrams(words, max_size):
    return (
        tuple(words[i : i + size])
        for size in range(1, max_size + 1)
        for i in range(len(words) - size + 1)
    )


def brute_force_collocations(docs, max_words, min_count, top_k):
    counts_by_lang = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(split(segment), max_words)
            )
    for lang, counts in counts_by_lang.items():
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subsumed = {
            ngram
            for parent in candidates
            for ngram in iter_ngrams(parent, len(parent) - 1)
            if 2 * counts[parent] >= counts[ngram]
        }
        scored = []
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for phrase in set(candidates) - subsumed:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, left_count, right_count = min(
                (10**6 * counts[phrase] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (
                    -score,
                    -counts[phrase],
                    " ".join(phrase).encode(),
                    left_count,
                    right_count,
                )
            )
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -count, left_count, right_count, n_words, -score


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(1, 10**12)), min_size=1))
def test_dense_and_sparse_tile_counts_match(entries):
    (cells, counts), expected = np.array(entries).T, Counter()
    for cell, count in entries:
        expected[cell] += count
    for n_slots in (8, 10**9):
        assert list(zip(*count_cells(cells, n_slots, counts))) == sorted(
            expected.items()
        )
        assert list(zip(*count_cells(cells, n_slots))) == sorted(Counter(cells).items())


def test_tiling_round_trips_ids_beyond_32_bits():
    tiling = Tiling(10**10)
    ids = np.array([1, 255, 256, 10**10, 2**32, 1279, 1280, 10**10], np.uint64)
    actual = [tiling.ids_at(int(tile), cell) for tile, cell in zip(*tiling.locate(ids))]
    assert actual == list(zip(ids, ids[1:]))


@pytest.mark.parametrize("fan_out", ["8192", "3"])
def test_pair_counts_are_exact_across_stripes_and_multi_hop_shuffles(spark, fan_out):
    rng = np.random.default_rng(0)
    tiling = Tiling(70_000)
    sequences = [
        np.append((70_000 ** rng.random(6000)).astype(int) - 1, 0) for _ in range(9)
    ]
    sequences += [np.array([1] * 9000 + [0]), *sequences[:2]]
    records = [
        (row["ids"][0], row["tile_pairs"][0].tolist())
        for row in map(tiling.stored, sequences)
    ]
    counts = Counter(
        pair
        for ids in sequences
        for pair in zip(ids.tolist(), ids[1:].tolist())
        if all(pair)
    )
    with session_settings(spark, {**SMALL_BLOCK_CONF, FAN_OUT: fan_out}):
        actual = rows(
            frequent_pairs(
                spark.createDataFrame(records, "ids binary, tile_pairs array<bigint>"),
                tiling,
                2,
            )
        )
    assert sorted(actual) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 2
    )


def test_collocations_match_hand_computed_example(spark):
    text = "New York City. new york city, NEW\tyork! new car; new car\nold car"
    result_df = find_collocations(
        spark.createDataFrame([(None, text)], TEXTS_SCHEMA), min_count=2
    )
    # "new york city" (2) subsumes "new york" (3) and "york city" (2). Its weakest split is new (5) | york city (2).
    assert sorted(rows(result_df)) == [
        ("und", 1, "new york city", 2, 5, 2, 14, 400_000),
        ("und", 2, "new car", 2, 5, 3, 14, 266_666),
    ]


@pytest.mark.parametrize(
    "max_words, routes",
    [(2, {}), (3, SMALL_BLOCK_CONF), (4, NO_BROADCAST_CONF | {FAN_OUT: "2"})],
)
def test_collocations_match_brute_force(spark, max_words, routes):
    rng = random.Random(max_words)
    docs = [
        (
            rng.choice(["en", "en", "fr", "e n", "", "und", None]),
            generate_prose(rng, 300, 3000),
        )
        for _ in range(60)
    ]
    docs += [
        ("odd", text) for text in [*EDGE_CASE_TEXTS, "￿ a", "😀 a", "a\x0bb c\x0cd"]
    ] * 3 + docs[:1] * 30
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, TEXTS_SCHEMA),
        "rank",
        "phrase",
        "n",
        "count",
        "words",
        "id",
    )
    with session_settings(spark, routes):
        actual = rows(find_collocations(docs_df, max_words, min_count=3, top=150))
    assert_same_rows(actual, list(brute_force_collocations(docs, max_words, 3, 150)))


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 - 1
    left_count = 10**13
    right_count = 10**13 + 7
    schema = (
        "words array<string>, count bigint, heads array<bigint>, tails array<bigint>"
    )
    phrase_df = spark.createDataFrame(
        [(["a", "b"], count, [left_count, count], [right_count, count])], schema
    )
    assert (
        phrase_df.select(collocations._score_weakest_split(3)).first().score
        == 10**6 * count * count // (left_count * right_count)
        == 999_999
    )


def test_returns_all_phrases_unranked_when_top_is_none(spark):
    result_df = find_collocations(
        spark.createDataFrame([("en", "a b, c d")], TEXTS_SCHEMA),
        2,
        min_count=1,
        top=None,
    )
    assert sorted(rows(result_df)) == [
        ("en", phrase, 1, 1, 1, 4, 10**6) for phrase in ("a b", "c d")
    ]


@pytest.mark.parametrize("docs", [[], [("en", None), ("en", "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, docs):
    assert find_collocations(spark.createDataFrame(docs, TEXTS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.01")
    result_df = leading_collocations(spark, sf_dir)
    assert (
        assert_matches_sql(
            result_df, "leading_collocations", sf_dir, lambda: read_sql("tonewire.llm")
        )
        > 1000
    )
