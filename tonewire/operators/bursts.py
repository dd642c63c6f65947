"""Sessionize hashtag activity into bursts, in which consecutive tweets are at most ``gap_micros`` apart.

Tweets are pre-aggregated into time slots as long as the gap, so a slot never contains a session boundary. Even a
hot hashtag then has only one row per slot, and only these rows need to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, lit, unix_micros

from tonewire.functions.text import hashtags
from tonewire.functions.time import period_number, utc_day
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.sentiment import label_posts


def find_hashtag_bursts(
    tweets: DataFrame, lexicon: Lexicon, gap_micros: int
) -> DataFrame:
    """Return ``(hashtag, first_at, last_at, tweet_count, mean_score)`` for each burst.

    Only tweets with a timestamp and at least one token are included.
    """
    return with_mean_score(
        sessionize_intervals(
            aggregate_hashtag_slots(tweets, lexicon, gap_micros),
            ["hashtag"],
            gap_micros,
        )
    )


def aggregate_hashtag_slots(
    tweets: DataFrame, lexicon: Lexicon, gap_micros: int
) -> DataFrame:
    """Aggregate tweets into one interval per ``day``, ``hashtag`` and ``slot``."""
    ts = col("created_at")
    posts = label_posts(
        tweets.filter(ts.isNotNull() & col("text").contains("#")), lexicon
    )
    intervals = posts.withColumn("hashtag", explode(hashtags("text"))).withColumns(
        {
            "day": utc_day(ts),
            "slot": period_number(ts, gap_micros),
            "first_at": ts,
            "last_at": ts,
            "tweet_count": lit(1),
        }
    )
    return aggregate_intervals(intervals, "day", "hashtag", "slot")


def aggregate_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge intervals into one per key, summing their tweet counts and scores."""
    return intervals.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("tweet_count").alias("tweet_count"),
        F.sum("score").alias("score"),
    )


def sessionize_intervals(
    intervals: DataFrame, keys: list[str], gap_micros: int
) -> DataFrame:
    """Merge each key's non-overlapping intervals into sessions wherever they are at most ``gap_micros`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    idle_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    flagged = intervals.withColumn("after_break", idle_micros > gap_micros)
    return aggregate_intervals(
        flagged.withColumn("burst", count_if("after_break").over(window)),
        *keys,
        "burst",
    ).drop("burst")


def with_mean_score(bursts: DataFrame) -> DataFrame:
    """Replace the summed ``score`` with ``mean_score``."""
    return bursts.withColumn("mean_score", col("score") / col("tweet_count")).drop(
        "score"
    )
