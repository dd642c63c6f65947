"""Tests for word counts and positions against a plain Python reference."""

from __future__ import annotations

import random
from collections import Counter

from tonewire.functions.arrays import count_occurrences, word_positions


def test_word_counts_and_positions_match_python_reference(spark):
    rng = random.Random(0)
    word_lists = [
        None,
        ["la"] * 3000,
        *(rng.choices(["", "a", "A", "a b", "é"], k=length) for length in range(40)),
    ]
    words_df = spark.createDataFrame(
        [(words,) for words in word_lists], "words array<string>"
    )
    (_, *null_results), *actual = words_df.select(
        "words", count_occurrences("words"), word_positions("words")
    ).collect()
    assert null_results == [None, None] and len(actual) == len(word_lists) - 1
    for words, word_counts, positions in actual:
        assert word_counts == sorted(Counter(words).items())
        assert positions == [
            (word, [i for i, other in enumerate(words) if other == word])
            for word, _ in word_counts
        ]
