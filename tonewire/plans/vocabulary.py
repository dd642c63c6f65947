"""Jobs over the full news vocabulary, not just watchlist terms: keywords, phrases and misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    substring_index,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import bigrams, count_occurrences
from tonewire.functions.scores import idf
from tonewire.functions.text import words
from tonewire.operators.articles import TEXT_FIELDS, article_words
from tonewire.operators.joins import lookup
from tonewire.operators.tweets import get_latest_tweets
from tonewire.operators.typos import find_typo_matches
from tonewire.operators.watchlist import clean_term
from tonewire.sources.storage import checkpoint, stage


@job
def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occurrence count, document frequency and exact IDF of every word in the news."""
    archive = Archive(spark, data_dir)
    counts_df = (
        archive.articles()
        .select(inline(count_occurrences(article_words())))
        .groupBy("word")
        .agg(F.sum("n").alias("occurrences"), count("*").alias("document_frequency"))
    )
    return counts_df.withColumn(
        "idf", idf(lit(archive.article_count()), col("document_frequency"), exact=True)
    )


@job
def article_keywords(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top keywords by TF-IDF for each distinct article."""
    tf_idf = col("weight") / col("length")
    keywords_df = Archive(spark, data_dir).news_corpus().keywords(tf_idf, top)
    return keywords_df.select("url", "place", "word", tf_idf.alias("tf_idf"))


@job
def phrase_candidates(
    spark: SparkSession, data_dir: str, min_articles: int = 3
) -> DataFrame:
    """Score bigrams as watchlist candidates by lift, the ratio of observed to expected frequency."""
    article_bigrams = concat(*(bigrams(words(field)) for field in TEXT_FIELDS))
    counts_df = (
        Archive(spark, data_dir)
        .distinct_articles()
        .select(inline(count_occurrences(article_bigrams)))
        .groupBy("word")
        .agg(F.sum("n").alias("occurrences"), count("*").alias("document_frequency"))
    )
    bigrams_df = checkpoint(
        counts_df.select(
            substring_index("word", " ", 1).alias("first_word"),
            substring_index("word", " ", -1).alias("second_word"),
            "occurrences",
            "document_frequency",
        )
    )
    candidates_df = bigrams_df.filter(col("document_frequency") >= min_articles)
    for word_col, marginal_col in (
        ("first_word", "starting"),
        ("second_word", "ending"),
    ):
        marginals_df = checkpoint(
            bigrams_df.groupBy(word_col).agg(F.sum("occurrences").alias(marginal_col))
        )
        candidates_df = lookup(candidates_df, marginals_df, word_col)
    total = bigrams_df.agg(F.sum("occurrences")).scalar()
    lift = (col("occurrences") / col("starting")) * (total / col("ending"))
    return candidates_df.select(*bigrams_df.columns, lift.alias("lift"))


@job
def near_miss_spellings(
    spark: SparkSession, data_dir: str, min_letters: int = 5
) -> DataFrame:
    """Find words in tweets and news that are one typo away from a lexicon entry or watchlist term.

    Exact matching misses these words. Only entries made up of at least ``min_letters`` letters (a-z, case-insensitive)
    are compared. Each match includes the number of deduplicated tweets and articles containing the word.
    ``is_listed`` flags words that are themselves in the lexicon or watchlist, and so are probably not typos.
    """
    archive = Archive(spark, data_dir)
    raw_terms_df = (
        archive.lexicon()
        .entries.select("word")
        .union(archive.table("search_terms").select("term"))
    )
    terms_df = checkpoint(
        raw_terms_df.select(clean_term("word").alias("word")).distinct()
    )
    entries_df = terms_df.filter(
        col("word").rlike(rf"^[a-z]{{{min_letters:d},}}\z")
    ).toDF("entry")

    tweets_df = get_latest_tweets(archive.tweets(), "text").select(
        lit(True).alias("is_tweet"), words("text").alias("words")
    )
    documents_df = tweets_df.union(
        archive.distinct_articles().select(lit(False), article_words())
    )
    by_word = documents_df.select(
        "is_tweet", explode(array_distinct("words")).alias("word")
    ).groupBy("word")
    count_exprs = count_if("is_tweet").alias("tweet_count"), count_if(
        ~col("is_tweet")
    ).alias("article_count")
    matches_df = find_typo_matches(stage(by_word.agg(*count_exprs)), entries_df)
    flagged_df = lookup(
        matches_df, terms_df.withColumn("is_listed", lit(True)), "word", "left"
    )
    return flagged_df.fillna(False).select(*matches_df.columns, "is_listed")
