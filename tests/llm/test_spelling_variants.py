"""Spelling variant tests using synthetic misspellings."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tonewire.llm import arrays
from tonewire.llm.spelling_variants import (
    group_spellings,
    find_one_edit_pairs,
    generate_edit_neighbourhoods,
    extract_word_occurrences,
)


def generate_single_edits(word, alphabet):
    edits = product(range(len(word) + 1), (0, 1), [*alphabet, word[:0]])
    return {
        word[:i] + letter + word[i + n_deleted :] for i, n_deleted, letter in edits
    } - {word}


def brute_force_variants(words):
    counts = {
        word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5
    }
    alphabet = set("".join(counts))
    neighbours = {}
    preferred_forms = {}
    for word, n in counts.items():
        neighbours[word] = sorted(
            generate_single_edits(word, alphabet) & counts.keys(),
            key=lambda neighbour: (-counts[neighbour], neighbour),
        )
        preferred_forms[word] = (
            neighbours[word][0]
            if neighbours[word] and counts[neighbours[word][0]] >= 5 * n
            else None
        )
    for word, n in counts.items():
        root = word
        while preferred_forms[root]:
            root = preferred_forms[root]
        yield word, preferred_forms[word], root, n, len(neighbours[word]), counts.get(
            preferred_forms[word]
        )


def create_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=6).map(tuple), min_size=1, max_size=3)
)
def test_neighbourhood_contains_each_word_within_one_edit_exactly_once(words):
    def hash_word(word):
        return (
            sum(
                symbol * int(arrays.GOLDEN_GAMMA) ** position
                for position, symbol in enumerate(word, 1)
            )
            % 2**64
        )

    symbols = np.array(sum(words, ()), np.uint8)
    offsets = arrays.lengths_to_offsets([len(word) for word in words])
    actual = [
        pair
        for keys, neighbour_keys in generate_edit_neighbourhoods(symbols, offsets, 3)
        for pair in zip(keys.tolist(), neighbour_keys.tolist())
    ]
    expected_pairs = (
        (word, neighbour)
        for word in words
        for neighbour in {word} | generate_single_edits(word, [(1,), (2,), (3,)])
    )
    assert sorted(actual) == sorted(
        (hash_word(word), hash_word(neighbour)) for word, neighbour in expected_pairs
    )


def test_splitting_oversized_buckets_preserves_all_pairs(spark, either_route):
    rng, alphabet = random.Random(0), "acesbé日😀"
    # The first four letters all collide in a two-symbol reduced alphabet; "a" and "s" still collide with nine symbols.
    words = {
        "".join(letters) for size in (3, 4) for letters in product("aces", repeat=size)
    }
    words |= {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(700)}
    actual = rows(
        find_one_edit_pairs(create_words_df(spark, [*words, None]), symbols=2, crowd=8)
    )
    assert sorted(actual) == sorted(
        (word, neighbour)
        for word in words
        for neighbour in generate_single_edits(word, alphabet) & words
    )


def test_spelling_groups_match_hand_computed_example(spark):
    counts = {
        "receive": 125,
        "recieve": 7,
        "receve": 25,
        "receva": 5,
        "recevo": 25,
        "harbour": 24,
        "harbor": 5,
    }
    words = [*Counter(counts | {"recive": 4, "short": 9}).elements(), None]
    assert sorted(rows(group_spellings(create_words_df(spark, words)))) == [
        ("harbor", None, "harbor", 5, 1, None),
        ("harbour", None, "harbour", 24, 1, None),
        ("receive", None, "receive", 125, 1, None),
        ("receva", "receve", "receive", 5, 2, 25),
        ("receve", "receive", "receive", 25, 4, 125),
        ("recevo", None, "recevo", 25, 2, None),
        ("recieve", None, "recieve", 7, 1, None),
    ]


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 2000, 30_000) for _ in range(40)] + [
        *EDGE_CASE_TEXTS[:6],
        "ÉTÉtAne étéTane×1 naïveté-ÿ",
    ] * 5
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "word",
        "n",
        "form",
    )
    occurrences_df = with_conflicting_columns(
        extract_word_occurrences(docs_df), "n", "form", "root", "other", "reduced"
    )
    expected = list(
        brute_force_variants(
            word for text in texts for word in split(text, "[a-zÀ-ÿ]+")
        )
    )
    assert_same_rows(rows(group_spellings(occurrences_df)), expected)
    assert any(form for _, form, *_ in expected)


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 5000
    actual = rows(
        find_one_edit_pairs(
            create_words_df(spark, [long_word, long_word[:-1], long_word[:-3] + "x"])
        )
    )
    assert sorted(actual) == [(long_word[:-1], long_word), (long_word, long_word[:-1])]


def test_empty_input(spark):
    assert (
        group_spellings(
            extract_word_occurrences(create_documents_df(spark, []))
        ).collect()
        == []
    )
