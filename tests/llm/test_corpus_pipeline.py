"""Corpus pipeline tests on a synthetic corpus with one injected test case per stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows
from tonewire.llm.queries import load_tokenizer

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected output text by document ID."""
    rng = random.Random(0)
    input_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {
        doc_id: generate_prose(rng, rng.randint(80, 200)) for doc_id in range(100)
    }
    low_quality_texts = {
        doc_id: generate_prose(rng, 100).upper().replace(" ", "!! ")
        for doc_id in range(100, 131)
    }
    benchmark_text = generate_prose(rng, 20)
    prefix = generate_prose(rng, 70) + " X"
    suffix = "X " + generate_prose(rng, 70)
    injected_texts = {
        200: clean_texts[1],
        201: edited(rng, clean_texts[2], 1),
        202: prefix + clean_texts[3][:200] + suffix,
    }
    injected_texts[203] = f"{generate_prose(rng, 90)} {benchmark_text}"
    docs = [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in (clean_texts | low_quality_texts | injected_texts).items()
    ]
    tables = {
        "documents": spark.createDataFrame([*docs, docs[5]], DOCUMENTS_SCHEMA),
        "labels": spark.createDataFrame(
            [(n, int(n < 100)) for n in range(130)], "doc_id bigint, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir), clean_texts | {202: prefix + suffix}


def test_pipeline_removes_only_injected_cases(spark, corpus):
    input_dir, expected = corpus
    decoded_df = corpus_pipeline.run(spark, input_dir).select(
        "doc_id", load_tokenizer(spark).decode("token_ids")
    )
    assert sorted(rows(decoded_df)) == [
        (doc_id, text.encode()) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, name, apply_stage):
    input_dir, texts = corpus
    edge_case_rows = [
        (300 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = spark.createDataFrame(
        [
            *edge_case_rows,
            *edge_case_rows,
            (None,) * 5,
            (0, texts[0], None, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    result_df = apply_stage(
        spark,
        with_conflicting_columns(
            docs_df, "predicted", "kept", "contaminated", "n_tokens"
        ),
        input_dir,
    )
    actual = rows(result_df)
    output_counts = Counter(row[0] for row in actual if row[0])
    input_counts = Counter(2 * [row[0] for row in edge_case_rows])
    if name == "quality_classifier":
        assert (
            set(output_counts.values()) <= {2}
            and output_counts[300] == output_counts[301]
        )
    else:
        assert output_counts == (
            Counter(input_counts.keys()) if name == "jaccard_join" else input_counts
        )
        assert None in (row[0] for row in actual)
    if name != "byte_bpe":
        assert set(actual) <= set(rows(docs_df))
        assert (
            result_df.dtypes == docs_df.dtypes
            and (0, texts[0], None, None, None) in actual
        )
    assert apply_stage(spark, docs_df.limit(0), input_dir).collect() == []


def test_passage_removal_recomputes_length_and_drops_emptied_documents(spark):
    passage = "é" * 30
    docs = [
        (n, text, "fr", "a", 0)
        for n, text in enumerate([passage, passage, passage + "è!"])
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.createDataFrame(docs, DOCUMENTS_SCHEMA), ""
    )
    assert sorted(rows(result_df)) == [
        (0, passage, "fr", "a", 0),
        (2, "!", "fr", "a", 1),
    ]
