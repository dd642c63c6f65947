"""Entry points that run each operator with its production settings on a directory of Parquet tables.

Every query takes ``(spark, data_dir)``. Texts and ids are reported as SHA-256 digests so that runs are easy to
compare; the underlying operators return the full texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    crc32,
    inline,
    lit,
    sha2,
    size,
    to_json,
)

from tonewire.llm.bpe import Tokenizer
from tonewire.llm.capture_index import capture_index
from tonewire.llm.chat import format_chats
from tonewire.llm.collocations import find_collocations
from tonewire.llm.decontamination import find_contamination
from tonewire.llm.jaccard import similarity_groups
from tonewire.llm.language_model import LanguageModel
from tonewire.llm.mixing import mix_sources
from tonewire.llm.quality import QualityClassifier
from tonewire.llm.suffix_dedup import remove_duplicate_substrings
from tonewire.llm.toxicity import ToxicityModel
from tonewire.llm.vector_search import find_nearest_neighbours
from tonewire.llm.warc import read_archives, write_archives
from tonewire.operators.ordering import number_rows
from tonewire.sources.storage import is_smaller_than, resolve_output_dir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Scanning a table below this size with fewer files than cores produces too few tasks.
_SMALL_TABLE_BYTES = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table for narrow transformations, repartitioning by ``key`` if it would otherwise leave cores idle."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = is_smaller_than(
        spark, f"{data_dir}/{name}.parquet", files=parallelism, size=_SMALL_TABLE_BYTES
    )
    return df.repartition(parallelism, key) if is_small else df


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on ``labels.quality``, holding out one fifth of the ids."""
    return QualityClassifier.train(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out(5, 0)),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by ``benchmark`` 10-grams, and which items match."""
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return similarity_groups(
        read_table(spark, data_dir, "documents"), shingle_words=5, similarity=0.75
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and summarise the result per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal ``conversations`` as ChatML, with the character spans to train on as JSON."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", to_json("trained_spans"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    checksums = tokenizer.checksums(tokenizer.encode("text"))
    return read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", inline(array(checksums))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC files into ``<output_dir>/warc``, read them back and return their capture index."""
    pages = read_repartitioned(spark, data_dir, "pages", "page_id")
    manifest = write_archives(
        pages, f"{resolve_output_dir(spark, output_dir)}/warc", min_revisit_bytes=100
    )
    index = capture_index(read_archives(manifest, payloads=False))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of them, and under a unigram baseline."""
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text", _is_held_out(10, 0)
    )
    model = LanguageModel.train(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 other vectors by inner product for every twentieth id in ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels.toxic``, holding out one third of the ids."""
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
    model = ToxicityModel.train(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    )
    n_passages = size("passages").cast("bigint").alias("n_passages")
    return model.score(docs, threshold=0.7).select(
        "doc_id", _is_held_out(3, 1), "score", "predicted", n_passages
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on ``labels.quality``, holding out one fifth of the ids."""
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
    scored = train_quality_classifier(docs, data_dir).score(docs, threshold=0.3)
    return scored.select("doc_id", _is_held_out(5, 0), "score", "predicted")


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations for each language in ``documents``."""
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id")
    return find_collocations(
        docs, max_words=3, min_count=10, nested_share=0.5, top=2000
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture with source weights 1, 2, 3, 1, ... in name order."""
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id")
    sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    weights = number_rows(sources, "place", start=0).select(
        "source", (col("place") % 3 + 1).alias("weight")
    )
    usage = mix_sources(docs, weights, budget=1.0, max_epochs=3).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows where ``crc32(doc_id) % n_folds == fold``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
