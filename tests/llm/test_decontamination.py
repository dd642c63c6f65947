from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark import Broadcast

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, data_dir, rows
from tonewire.catalog import read_sql
from tonewire.llm.decontamination import WuManber, find_contamination
from tonewire.llm.queries import benchmark_contamination
from tonewire.sources import storage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window):
    words = split(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text, WORD_PATTERN)
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in (
            i
            for i in range(len(words) - size + 1)
            if tuple(words[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("window, shard_bytes", [(10, 1 << 20), (4, 300)])
def test_contamination_matches_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)
    items = [
        (item_id, generate_prose(rng, rng.choice([2, 3, 7, 10, 30]), 12))
        for item_id in range(14)
    ]
    items += [
        (100, None),
        (101, "?!"),
        (None, "x"),
        (102, "la " * 12),
        (103, items[0][1]),
        items[1],
        (2, "日本語"),
    ]
    texts = [
        f"{generate_prose(rng, 200, 12)} {rng.choice(items[:14])[1].upper()}-{generate_prose(rng, 3)}"
        for _ in range(40)
    ]
    docs = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (1, texts[1])]
    result_df = find_contamination(
        create_documents_df(spark, docs),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window,
        shard_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in docs
    ]
    assert_same_rows(
        rows(
            result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        ),
        expected,
    )


def test_sharded_scan_releases_broadcasts_and_does_not_persist_document_text(
    spark, monkeypatch
):
    stored_rows = []
    destroy_calls = []
    original_write = storage._write_and_read
    original_destroy = Broadcast.destroy

    def spy_write(table, path, partition_by=None):
        written_df = original_write(table, path, partition_by)
        stored_rows.extend(written_df.collect())
        return written_df

    monkeypatch.setattr(storage, "_write_and_read", spy_write)
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    benchmark_df = spark.createDataFrame(
        [(item_id, f"item {item_id:03d}") for item_id in range(10)], BENCHMARK_SCHEMA
    )
    docs_df = create_documents_df(
        spark, [(1, "unlisted item 003 item 008"), (2, "unlisted")]
    )
    result_df = find_contamination(docs_df, benchmark_df, shard_bytes=20).select(
        "n_words", "n_hit", "item_ids"
    )
    assert sorted(rows(result_df)) == [(1, 0, []), (5, 4, ["3", "8"])]
    assert (
        len(destroy_calls) == 5 and stored_rows and "unlisted" not in str(stored_rows)
    )


def test_spans_merge_overlapping_windows_within_document_boundaries(spark):
    docs_df = create_documents_df(
        spark, [(1, "z A_b c, d z b c d z a"), (2, "b c")]
    ).coalesce(1)
    benchmark_df = spark.createDataFrame(
        [(9, "a b c d"), (10, "B c d")], BENCHMARK_SCHEMA
    )
    result_df = find_contamination(
        with_conflicting_columns(docs_df, "n_hit"),
        with_conflicting_columns(benchmark_df),
        window=3,
    )
    assert rows(
        result_df.select("doc_id", "n_hit", "hit_spans", "item_ids", "hits", "`a.b`")
    ) == [
        (
            1,
            7,
            [{"start": 1, "end": 5}, {"start": 6, "end": 9}],
            ["10", "9"],
            "extra",
            "extra",
        ),
        (2, 0, [], [], "extra", "extra"),
    ]


def test_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    benchmark_df = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert rows(
        find_contamination(docs_df, benchmark_df.limit(0)).select(
            "n_words", "contaminated"
        )
    ) == [(2, False)]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_shift_table_skips_most_positions():
    patterns = np.arange(100)
    matcher = WuManber(patterns, np.arange(91), 10, np.zeros(91, int))
    text = np.concatenate(
        [np.random.default_rng(0).integers(100, size=20_000), patterns[5:15]]
    )
    assert len(matcher.stops(text)) < len(text) / 50
    assert matcher.occurrences(text)[0].tolist() == [20_000]


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    result_df = benchmark_contamination(spark, input_dir)
    assert_matches_sql(
        result_df,
        "benchmark_contamination",
        input_dir,
        lambda: read_sql("tonewire.llm"),
    )
    assert not result_df.filter("contaminated").isEmpty()
