"""Graph analysis jobs: retweet reach, reply threads and author influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import POLARITY_COLUMNS, polarity, polarity_counts
from tonewire.operators.graphs import find_roots, page_rank
from tonewire.operators.joins import lookup
from tonewire.operators.tweets import get_latest_scores, get_latest_tweets
from tonewire.sources.storage import checkpoint


@job
def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retweet counts and follower reach for each retweeted tweet, along with its polarity."""
    archive = Archive(spark, data_dir)
    tweets = get_latest_tweets(
        archive.tweets(), "retweeted_id", "user_id", "author.followers_count"
    )
    retweets_by_user = (
        tweets.filter(col("retweeted_id").isNotNull())
        .groupBy("retweeted_id", "user_id")
        .agg(count("*").alias("retweets"), F.max("followers_count").alias("followers"))
    )
    followers = when(col("user_id").isNotNull(), col("followers"))
    reach = retweets_by_user.groupBy("retweeted_id").agg(
        F.sum("retweets").alias("retweets"),
        count("user_id").alias("retweeters"),
        coalesce(F.sum(followers), lit(0)).alias("follower_reach"),
    )
    originals = get_latest_scores(archive.tweets(), archive.lexicon()).select(
        col("tweet_id").alias("retweeted_id"), polarity(col("score")).alias("polarity")
    )
    return reach.join(originals, "retweeted_id", "left")


@job
def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group replies by thread root, and compare the root tweet's polarity with that of its replies.

    A reply joins a thread only if its parent is a known tweet with a smaller id, which prevents cycles.
    """
    archive = Archive(spark, data_dir)
    tweets = checkpoint(
        get_latest_scores(archive.tweets(), archive.lexicon(), "in_reply_to_id")
    )
    replies = tweets.filter(col("in_reply_to_id") < col("tweet_id")).select(
        col("tweet_id").alias("node"), col("in_reply_to_id").alias("parent"), "score"
    )
    valid_replies = lookup(
        replies, tweets.select(col("tweet_id").alias("parent")), "parent", "semi"
    )
    threads = (
        find_roots(valid_replies)
        .join(replies, "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            count("*").alias("replies"),
            F.max("depth").cast("int").alias("max_depth"),
            *polarity_counts(),
        )
    )
    root_polarities = tweets.select(
        col("tweet_id").alias("root_id"), polarity(col("score")).alias("root_polarity")
    )
    return threads.join(root_polarities, "root_id").select(
        "root_id", "replies", "max_depth", "root_polarity", *POLARITY_COLUMNS
    )


@job
def author_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each user's PageRank in the retweet graph, along with the mean sentiment score of their tweets."""
    archive = Archive(spark, data_dir)
    tweets = get_latest_tweets(archive.tweets(), "user_id", "retweeted_user_id")
    retweets = tweets.filter(col("user_id") != col("retweeted_user_id"))
    edges = (
        retweets.groupBy("user_id", "retweeted_user_id")
        .count()
        .toDF("source", "target", "weight")
    )
    scored = get_latest_scores(archive.tweets(), archive.lexicon(), "user_id")
    mean_scores = scored.groupBy("user_id").agg(avg("score").alias("mean_score"))
    return (
        page_rank(edges, iterations)
        .toDF("user_id", "influence")
        .join(mean_scores, "user_id", "left")
    )
