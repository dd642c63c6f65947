"""Jobs that compute approximate results from mergeable sketches or samples, within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import POLARITIES
from tonewire.functions.text import words
from tonewire.operators.articles import article_words, with_clean_text
from tonewire.operators.count_min import CountMinSketch
from tonewire.operators.relevance import build_postings
from tonewire.operators.tweets import label_mentions
from tonewire.settings import get_shuffle_partitions
from tonewire.sources.storage import resolve_output_dir, write_table

_HASH_RANGE = 1 << 30


@job
def approx_term_audience(
    spark: SparkSession, data_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Estimate how many distinct accounts mention each watchlist term, by polarity, with HyperLogLog++."""
    archive = Archive(spark, data_dir)
    tweets_with_author = archive.tweets().filter(col("user_id").isNotNull())
    mentions = label_mentions(
        tweets_with_author, archive.lexicon(), archive.watchlist()
    )
    return mentions.groupBy("term", "polarity").agg(
        count("*").alias("tweet_count"),
        approx_count_distinct("user_id", relative_error).alias("authors"),
    )


@job
def approx_frequent_words(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find each polarity's most frequent tokens with a top-k sketch, without counting the full vocabulary.

    Includes every token with a relative frequency of at least ``1 / one_in`` within a polarity, and none below
    half that frequency. The threshold is midway between the two, and the sketch error is well below that margin.
    """
    tokens = (
        Archive(spark, data_dir)
        .labelled_tweets()
        .select("polarity", explode("tokens").alias("token"))
    )
    # Merge sketches in two stages so that no single task receives the sketches of all other tasks.
    sketch = call_function("approx_top_k_accumulate", col("token"), lit(24 * one_in))
    shards = (
        tokens.withColumn("shard", spark_partition_id() % get_shuffle_partitions(spark))
        .groupBy("polarity", "shard")
        .agg(sketch.alias("sketch"), count("*").alias("tokens"))
    )
    merged = call_function("approx_top_k_combine", col("sketch"))
    top_tokens = call_function("approx_top_k_estimate", merged, lit(2 * one_in))
    summaries = shards.groupBy("polarity").agg(
        top_tokens.alias("leaders"), F.sum("tokens").alias("total_tokens")
    )
    estimates = summaries.select(
        "polarity", inline("leaders").alias("token", "occurrences"), "total_tokens"
    )
    return estimates.filter(col("occurrences") >= col("total_tokens") * 0.75 / one_in)


@job
def approx_density_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate each watchlist term's p50, p90 and p99 density, with relative rank error at most ``1 / accuracy``."""
    archive = Archive(spark, data_dir)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "density", [percentile / 100 for percentile in percentiles], accuracy
    )
    summaries = (
        build_postings(with_clean_text(archive.articles()), archive.watchlist())
        .groupBy("term")
        .agg(count("*").alias("document_frequency"), quantiles.alias("quantiles"))
    )
    percentile_cols = (
        col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return summaries.select("term", "document_frequency", *percentile_cols)


@job
def approx_document_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fixed-size count-min sketch of all words' document frequencies and query it for the watchlist words."""
    archive = Archive(spark, data_dir)
    sketch = CountMinSketch()
    pairs = archive.articles().select(
        explode(array_distinct(article_words())).alias("word")
    )
    sketch_table = write_table(
        sketch.summarise(pairs, "word"),
        resolve_output_dir(spark, output_dir),
        "word_summary",
    )
    query_words = (
        archive.table("search_terms")
        .select(explode(words("term")).alias("word"))
        .distinct()
    )
    return sketch.estimate(sketch_table, query_words, "word").toDF(
        "word", "document_frequency", "total_pairs"
    )


@job
def sampled_polarity_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the overall polarity shares by scoring a random fraction of the tweets.

    Sampling uses a hash of the archive position, so it does not depend on how the table is partitioned.
    The filter runs at the scan, and tweets outside the sample are never tokenized.
    """
    sample_hash = pmod(xxhash64(lit(seed), "row_no"), lit(_HASH_RANGE))
    sample = (
        Archive(spark, data_dir)
        .labelled_tweets()
        .filter(sample_hash < fraction * _HASH_RANGE)
    )
    counts = sample.agg(
        count("*").alias("size"),
        *(count_if(col("polarity") == label).alias(label) for label in POLARITIES),
    )
    shares = counts.unpivot("size", list(POLARITIES), "polarity", "sampled")
    return shares.select(
        "polarity", "sampled", try_divide("sampled", "size").alias("estimated_share")
    )
