from __future__ import annotations

import base64
import os
import random
import re
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_generated_documents,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows
from tonewire.llm import prefix_encoder
from tonewire.llm.bpe import Tokenizer, encode_documents
from tonewire.llm.prefix_encoder import PrefixEncoder
from tonewire.llm.queries import VOCABULARY_FILE, load_tokenizer, token_round_trip
from tonewire.llm.split_pattern import compile_split_pattern

FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "é",
    "日本",
    "😀",
    "12",
    "!",
    " ",
    "\x1c",
    "<|endoftext|>",
    "ing",
]


def make_tiktoken_encoder(ranks):
    (pattern,) = re.findall(
        'PATTERN = r"""(.+)"""',
        Path(os.environ["TOKENIZER_DIR"], "README.md").read_text(),
    )
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_text(encoder, text):
    return encoder.encode(pa.array(compile_split_pattern().findall(text), pa.string()))[
        0
    ].tolist()


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def true_ids(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, true_ids, text):
    assert encode_text(encoder, text) == true_ids(text)


@pytest.mark.parametrize("seed", range(5))
def test_handles_arbitrary_merge_order_and_full_caches(monkeypatch, seed):
    monkeypatch.setattr(prefix_encoder, "_REMEMBERED", 50)
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 70))) + "," for _ in range(200)
    ).replace(", a", ",a")
    assert encode_text(PrefixEncoder(ranks), text) == make_tiktoken_encoder(ranks)(text)


def test_prefix_table_covers_every_prefix_and_extends_incrementally(encoder, true_ids):
    word = "internationalisationesses"
    prefix_table = encoder.extend(
        encoder.extend([encoder.start], word[:9].encode()), word.encode()
    )
    assert prefix_table[1:] == [
        true_ids(word[: end + 1])[-1] for end in range(len(word))
    ]
    assert encoder.extend(prefix_table[:6], b"interest") == encoder.extend(
        [encoder.start], b"interest"
    )


def test_edge_case_documents_round_trip(spark, tokenizer, true_ids):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "again"), (None, "again")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, docs), "token_ids", "n_tokens"
    )
    encoded_df = encode_documents(docs_df, tokenizer)
    actual = rows(
        encoded_df.select(
            "doc_id", "token_ids", "n_tokens", tokenizer.decode("token_ids"), "`a.b`"
        )
    )
    texts = [(doc_id, text or "") for doc_id, text in docs]
    assert_same_rows(
        actual,
        [
            (doc_id, true_ids(text), len(true_ids(text)), text.encode(), "extra")
            for doc_id, text in texts
        ],
    )
    assert encode_documents(docs_df.limit(0), tokenizer).collect() == []


def test_pretokenization_matches_tiktoken_for_every_code_point(
    spark, tokenizer, true_ids
):
    # A symbol is grouped with the following apostrophe; after a letter or digit, the apostrophe starts the 's suffix.
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "'s ".join([*characters[start : start + 4096], ""])
        for start in range(0, len(characters), 4096)
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, list(enumerate(texts))).repartition(8), tokenizer
    )
    actual = (
        encoded_df.select("doc_id", "token_ids")
        .toArrow()
        .sort_by("doc_id")["token_ids"]
    )
    assert [
        text[0]
        for text, ids in zip(texts, actual, strict=True)
        if ids.values.tolist() != true_ids(text)
    ] == []


def test_decode_handles_unknown_and_null_ids(spark, tokenizer, true_ids):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([-1, None, 10**6, *true_ids("a")],)], "ids array<int>"
    ).coalesce(1)
    assert rows(ids_df.select(tokenizer.decode("ids"))) == [
        (b"",),
        (b"",),
        (("�" * 3 + "a").encode(),),
    ]


def test_edit_and_append_match_full_reencoding(spark, tokenizer, true_ids):
    rng, edits = random.Random(0), []
    for _ in range(3000):
        text, new_text = (
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
            for max_fragments in (14, 2)
        )
        edits.append((text, *sorted(rng.choices(range(len(text) + 2), k=2)), new_text))
    edits_df = spark.createDataFrame(
        edits, "text string, start int, end int, new string"
    )
    update_columns = tokenizer.edit(
        "token_ids", "start", "end", "new"
    ), tokenizer.append("token_ids", "new")
    encoded_df = encode_documents(edits_df, tokenizer).drop("n_tokens")
    for text, start, end, new_text, ids, edited_ids, appended_ids in rows(
        encoded_df.select("*", *update_columns)
    ):
        assert ids == true_ids(text)
        assert edited_ids == true_ids(text[:start] + new_text + text[end:])
        assert appended_ids == true_ids(text + new_text)


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(spark, {b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, true_ids):
    encoded_docs = [
        (doc_id, true_ids(text), text)
        for doc_id, text in load_generated_documents(spark, "sf0.01")
    ]
    expected = [
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(text.encode()))
        for doc_id, ids, text in encoded_docs
    ]
    assert_same_rows(rows(token_round_trip(spark, data_dir("sf0.01"))), expected)
