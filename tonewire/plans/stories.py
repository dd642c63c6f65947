"""Cluster news articles into stories, compute their time intervals and match them to tweet bursts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.time import HOUR, MINUTE, SECOND
from tonewire.operators.articles import get_latest_articles
from tonewire.operators.bursts import find_hashtag_bursts
from tonewire.operators.corpus import Corpus
from tonewire.operators.graphs import connected_components
from tonewire.operators.intervals import overlap_join
from tonewire.operators.joins import lookup
from tonewire.sources.storage import checkpoint, scratch


@job
def story_groups(
    spark: SparkSession, data_dir: str, keywords: int = 5, shared: int = 3
) -> DataFrame:
    """Cluster articles into stories, transitively linking those that share TF-IDF keywords (3 of 5 by default)."""
    return find_stories(Archive(spark, data_dir).news_corpus(), keywords, shared)


@job
def hashtag_story_overlaps(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30, afterlife_hours: int = 24
) -> DataFrame:
    """Join each hashtag burst to the news stories that mention the tag and overlap it in time.

    A story runs from its first article until ``afterlife_hours`` after its last. ``naming_articles`` counts the
    story's articles, including undated ones, that contain the tag as a word. Unmatched bursts and stories are dropped.
    """
    archive = Archive(spark, data_dir)
    corpus = archive.news_corpus()
    with scratch(spark) as materialize:
        bursts = materialize(
            find_hashtag_bursts(
                archive.tweets(), archive.lexicon(), gap_minutes * MINUTE
            )
        )
        story_articles = materialize(find_stories(corpus).select("url", "story_url"))
        publish_times = get_latest_articles(
            archive.articles("url", "published_at"), "published_at"
        ).dropna()
        story_intervals = (
            story_articles.join(publish_times, "url")
            .groupBy("story_url")
            .agg(
                F.min("published_at").alias("story_start"),
                timestamp_micros(
                    unix_micros(F.max("published_at")) + afterlife_hours * HOUR
                ).alias("story_end"),
            )
        )
        words = corpus.counts().select("url", col("word").alias("hashtag"))
        mentions = lookup(
            words,
            materialize(bursts.select("hashtag").distinct()),
            "hashtag",
            "left_semi",
        ).join(story_articles, "url")
        article_counts = mentions.groupBy("story_url", "hashtag").agg(
            count("*").alias("naming_articles")
        )
        stories = lookup(article_counts, materialize(story_intervals), "story_url")
        pairs = overlap_join(
            bursts,
            stories,
            "hashtag",
            ("first_at", "last_at"),
            ("story_start", "story_end"),
        )
    overlap_micros = unix_micros(least("last_at", "story_end")) - unix_micros(
        greatest("first_at", "story_start")
    )
    return pairs.select(
        *("hashtag", "first_at", "story_url", "last_at", "tweet_count", "mean_score"),
        *("story_start", "story_end", "naming_articles"),
        call_function("div", overlap_micros, lit(SECOND)).alias("overlap_seconds"),
    )


def find_stories(corpus: Corpus, keywords: int = 5, shared: int = 3) -> DataFrame:
    """Return ``(url, story_url, story_size)`` for every article in a corpus. A story's ID is its minimum URL.

    With the defaults, two articles share three keywords exactly when they have a keyword triple in common. Each
    article is linked to the minimum URL for each of its triples. This gives the same connected components as
    linking all pairs, with at most ten edges per article regardless of story size.
    """
    sorted_keywords = sort_array(collect_list("word")).alias("keywords")
    articles = checkpoint(
        corpus.keywords(col("weight"), keywords).groupBy("url").agg(sorted_keywords)
    )
    signature_cols = (
        when(
            size("keywords") > indices[-1],
            concat_ws(" ", *(get("keywords", i) for i in indices)),
        )
        for indices in combinations(range(keywords), shared)
    )
    signatures = articles.select(
        "url", explode(array(*signature_cols)).alias("signature")
    ).dropna()
    signature_stats = signatures.groupBy("signature").agg(
        F.min("url").alias("first_url"), count("*").alias("articles")
    )
    representatives = checkpoint(
        signature_stats.filter(col("articles") > 1).drop("articles")
    )
    components = connected_components(
        lookup(signatures, representatives, "signature").select("url", "first_url")
    )

    non_root_articles = components.toDF("url", "story_url")
    story_sizes = checkpoint(
        non_root_articles.groupBy("story_url").agg((count("*") + 1).alias("story_size"))
    )
    assignments = (
        corpus.keys()
        .join(non_root_articles, "url", "left")
        .withColumn("story_url", coalesce("story_url", "url"))
    )
    return (
        lookup(assignments, story_sizes, "story_url", "left")
        .fillna(1)
        .select("url", "story_url", "story_size")
    )
