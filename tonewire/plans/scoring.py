"""Jobs that clean, tokenize and label individual texts using the default or alternative scoring rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    col,
    count,
    inline,
    lower,
    size,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions import text as T
from tonewire.functions.arrays import count_occurrences
from tonewire.functions.scores import polarity
from tonewire.operators import sentiment
from tonewire.operators.articles import ARTICLE_KEY, article_words
from tonewire.operators.lexicon import SIDES, Lexicon
from tonewire.operators.sentiment import (
    CONVENTIONAL_RULES,
    DEFAULT_RULES,
    Rules,
    is_usable,
)

# Default word lists for scoring plain-text documents.
DOCUMENT_POSITIVE = (
    "best",
    "lean",
    "work",
    "thing",
    "than",
    "elle",
    "eren",
    "well-known",
)
DOCUMENT_NEGATIVE = ("worthless", "thin", "then", "ment", "eren")

# Rule variants that each enable a single scoring option.
OPTIONS = {
    "strip_urls": Rules(strip_urls=True),
    "keyword": Rules(retweet="keyword"),
    "lowercase": Rules(lowercase=True),
    "occurrences": Rules(count="occurrences"),
}


@job
def tweet_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token within each usable tweet. Counts are computed per row, without a shuffle."""
    tweets = Archive(spark, data_dir).tweets().filter(is_usable())
    return tweets.select(
        "row_no",
        inline(count_occurrences(DEFAULT_RULES.tokens("text"))).alias("token", "n"),
    )


@job
def strip_links_and_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links, the RT marker and non-letters from tweets, preserving words with a capital R or T."""
    tweets = Archive(spark, data_dir).tweets()
    words = when(
        col("text").isNotNull(), T.split_words(T.clean_text(T.strip_links("text")))
    )
    return tweets.withColumn("words", words).select(
        "row_no",
        array_join(array_remove("words", "RT"), " ").alias("clean_text"),
        array_size(T.links("text")).cast("bigint").alias("link_count"),
        array_contains("words", "RT").alias("had_marker"),
    )


@job
def unicode_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language, keeping accents and non-Latin scripts, to show what ASCII cleaning loses."""
    tweet_word_counts = (
        Archive(spark, data_dir)
        .tweets()
        .select("lang", inline(count_occurrences(T.unicode_words("text"))))
    )
    counts = tweet_word_counts.groupBy("lang", "word").agg(
        F.sum("n").alias("occurrences"), count("*").alias("tweet_count")
    )
    return counts.withColumn("is_ascii", ~col("word").rlike("[^a-z]"))


@job
def conventional_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label tweets with links removed, RT dropped only as a keyword, text lowercased and every occurrence counted."""
    archive = Archive(spark, data_dir)
    scored = sentiment.score_posts(
        archive.tweets().filter(is_usable()), archive.lexicon(), CONVENTIONAL_RULES
    )
    return scored.select("row_no", "positive_count", "negative_count", "polarity")


@job
def sentiment_option_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many labels each scoring option would change. Tweets without tokens get the string ``"None"``."""
    archive = Archive(spark, data_dir)
    variants = {"default_polarity": DEFAULT_RULES, **OPTIONS}
    labelled = sentiment.score_variants(
        archive.tweets().filter(is_usable()), archive.lexicon(), variants
    )
    label_counts = labelled.groupBy(*variants).count().fillna("None")
    return (
        label_counts.unpivot(
            ["default_polarity", "count"], list(OPTIONS), "variant", "variant_polarity"
        )
        .groupBy("variant", "default_polarity", "variant_polarity")
        .agg(F.sum("count").alias("tweet_count"))
    )


@job
def negation_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label tweets, inverting the polarity of sentiment words that follow "not", "no" or "never"."""
    archive = Archive(spark, data_dir)
    scored = sentiment.score_with_negation(_tweet_words(archive), archive.lexicon())
    return scored.select(
        "row_no", "score", "negated_words", polarity(col("score")).alias("polarity")
    )


@job
def phrase_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label tweets, also matching the hyphenated and multi-word lexicon entries that no single token can match."""
    archive = Archive(spark, data_dir)
    scored = sentiment.score_phrases(_tweet_words(archive), archive.lexicon())
    return scored.select(
        "row_no", "positive_count", "negative_count", _polarity_of_counts()
    )


@job
def polarity_as_of_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tweet using the lexicon as of its creation time, to reproduce past reports."""
    archive = Archive(spark, data_dir)
    dated_tweets = archive.tweets().filter(
        col("created_at").isNotNull() & T.has_tokens("text")
    )
    tokenized = dated_tweets.withColumn("tokens", DEFAULT_RULES.tokens("text"))
    edits = archive.table("lexicon_edits")
    counts = sentiment.score_as_of(
        tokenized, archive.lexicon(), edits, key="row_no", at="created_at"
    )
    return counts.select("*", _polarity_of_counts())


@job
def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score news articles with the lexicon, labelling the headline and the full article separately."""
    archive = Archive(spark, data_dir)
    articles = (
        archive.articles().filter(~col("is_null")).withColumn("tokens", article_words())
    )
    scored = sentiment.score_tokens(articles, archive.lexicon()).withColumn(
        "headline", T.words("title")
    )
    title_positive_count, title_negative_count = (
        size(array_intersect("headline", f"{side}_words")) for side in SIDES
    )
    title_polarity = polarity(
        title_positive_count - title_negative_count, "headline"
    ).alias("title_polarity")
    return scored.select(
        *ARTICLE_KEY, "positive_count", "negative_count", "polarity", title_polarity
    )


@job
def document_sentiment_by_source(
    spark: SparkSession,
    data_dir: str,
    positive: Sequence[str] = DOCUMENT_POSITIVE,
    negative: Sequence[str] = DOCUMENT_NEGATIVE,
) -> DataFrame:
    """Score long plain-text documents with the given word lists, and count the labels per source."""
    documents = Archive(spark, data_dir).table("documents").filter(is_usable())
    scored = sentiment.score_posts(
        documents, Lexicon.from_words(spark, positive, negative)
    )
    return scored.groupBy("source", "polarity").agg(count("*").alias("document_count"))


def _tweet_words(archive: Archive) -> DataFrame:
    """Return ``(row_no, words)`` for tweet records that contain at least one word."""
    with_letters = archive.tweets().filter(lower("text").rlike("[a-z]"))
    return with_letters.select("row_no", T.words("text").alias("words"))


def _polarity_of_counts() -> Column:
    return polarity(col("positive_count") - col("negative_count")).alias("polarity")
