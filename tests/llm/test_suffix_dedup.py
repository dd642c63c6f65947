from __future__ import annotations

import math
import random
import re
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    SMALL_BLOCK_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    edited,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows
from tonewire.llm.deep_shallow import sort_suffixes
from tonewire.llm.queries import repeated_passages
from tonewire.llm.suffix_dedup import remove_duplicate_substrings
from tonewire.settings import session_settings


def brute_force_dedup(docs, length):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_doc_ids = {}
    for doc_id, text in sorted(texts):
        for offset in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[offset : offset + length], doc_id)
    for (original_id, _), (doc_id, text) in zip(docs, texts):
        keep_mask = bytearray(b"\x01" * len(text))
        for offset in range(len(text) - length + 1):
            if first_doc_ids[text[offset : offset + length]] < doc_id:
                keep_mask[offset : offset + length] = bytes(length)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x00+", keep_mask)
        ]
        yield original_id, len(text), keep_mask.count(0), spans, bytes(
            compress(text, keep_mask)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 12])),
    st.integers(1, 90),
    st.integers(1, 30),
)
def test_sort_suffixes_sorts_and_groups_equal_suffixes(parts, depth, shallow_depth):
    text = b"".join(parts)
    starts = np.arange(len(text))
    data = np.frombuffer(text + b"\x07" * 8, np.uint8)
    lengths = np.minimum(len(text) - starts, depth)
    order, run_offsets = sort_suffixes(
        data, starts, lengths, np.array([0, len(text)]), shallow_depth
    )
    expected = sorted(text[offset : offset + depth] for offset in starts)
    assert [text[offset : offset + depth] for offset in order] == expected and sorted(
        order
    ) == list(starts)
    assert np.diff(run_offsets).tolist() == [
        len(list(group)) for _, group in groupby(expected)
    ]


@pytest.mark.parametrize("length, hot_pieces", [(50, 4096), (50, 2), (8, 20), (33, 1)])
def test_substring_dedup_matches_brute_force(spark, length, hot_pieces):
    rng = random.Random(length)
    passages = [generate_prose(rng, num_words) for num_words in (6, 9, 12, 30, 200)]
    texts = [
        " ".join(rng.choice([*passages, generate_prose(rng, 20, 6)]) for _ in range(4))
        for _ in range(60)
    ]
    texts += (
        [edited(rng, passages[-1], 3) for _ in range(20)]
        + [passages[3]] * 40
        + 2 * EDGE_CASE_TEXTS
    )
    texts += [
        variant
        for text in (generate_prose(rng, 100) for _ in range(20))
        for variant in (text, edited(rng, text, 2))
    ]
    docs = [
        *zip(rng.sample(range(-50, 1000), len(texts)), texts),
        (None, texts[3]),
        *[(None, "z" * 70)] * 2,
    ]
    docs += [docs[0], (docs[1][0], texts[2]), (2000, "\x00" * 60), (2001, "\x00" * 49)]
    with session_settings(spark, SMALL_BLOCK_CONF):
        actual = rows(
            remove_duplicate_substrings(
                create_documents_df(spark, docs), length, hot_pieces=hot_pieces
            ).drop("text")
        )
    assert_same_rows(actual, list(brute_force_dedup(docs, length)))


def test_whole_characters_respects_utf8_boundaries_and_preserves_extra_columns(spark):
    shared = "0123456789" * 5
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, f"aé{shared}è"), (2, f"bĩ{shared}êc")]),
        "kept",
        "n_bytes",
    )
    byte_level_df, char_level_df = (
        remove_duplicate_substrings(docs_df, whole_characters=flag).filter("doc_id = 2")
        for flag in (False, True)
    )
    assert rows(byte_level_df.select("n_removed", "kept")) == [(52, b"b\xc4\xaac")]
    assert rows(char_level_df.select("n_removed", "kept", "row", "block", "`a.b`")) == [
        (54, b"bc", "extra", "extra", "extra")
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
    assert rows(
        remove_duplicate_substrings(create_documents_df(spark, [(1, None)]))
    ) == [(1, None, 0, 0, [], b"")]


def test_repeated_passages_query_matches_brute_force(spark):
    expected = [
        (doc_id, num_bytes, num_removed, len(spans), corpora.sha256(deduplicated))
        for doc_id, num_bytes, num_removed, spans, deduplicated in brute_force_dedup(
            corpora.load_generated_documents(spark, "sf0.001"), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(rows(repeated_passages(spark, data_dir("sf0.001"))), expected)
