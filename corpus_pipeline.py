"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the ``labels`` and
``benchmark`` tables. Every stage except the last returns only the ``documents`` columns. All stages process the
full text, treat null text as empty, preserve nulls in other columns, and return empty output for empty input.
Only the second stage removes duplicate rows; the others process each duplicate identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tonewire.llm.bpe import encode_documents
from tonewire.llm.decontamination import find_contamination
from tonewire.llm.jaccard import drop_near_duplicates
from tonewire.llm.queries import (
    load_tokenizer,
    read_repartitioned,
    read_table,
    train_quality_classifier,
)
from tonewire.llm.suffix_dedup import remove_duplicate_substrings
from tonewire.sources.storage import make_rolling_stager

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. If there are no labels, keep all documents."""
    scored_df = train_quality_classifier(docs, sf_dir).score(docs, threshold=0.3)
    return scored_df.filter(col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID per group. Identical rows are kept once."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, similarity=0.75
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document, respecting character boundaries, and recompute ``n_chars``.

    Documents with no text removed are unchanged; documents with all their text removed are dropped.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), min_bytes=50, whole_characters=True
    )
    is_modified = col("n_removed") > 0
    remaining_text = col("kept").cast("string")
    updates = {"text": remaining_text, "n_chars": length(remaining_text)}
    updated_df = deduped_df.withColumns(
        {
            name: when(is_modified, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
    return updated_df.filter(~is_modified | (col("n_removed") < col("n_bytes"))).select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return encode_documents(docs.select(*DOCUMENT_COLUMNS), load_tokenizer(spark)).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is staged as Parquet in the shared directory, read back, and deleted once the next is written.
    """
    docs = read_repartitioned(spark, sf_dir, "documents", "doc_id")
    materialize = make_rolling_stager(spark)
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
