"""Live tables built from the tweet stream.

Each ``live_*`` function sets up a table for any streaming DataFrame. The jobs run them over all available
files in an archive directory. Rerunning a job with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, unix_micros, window

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import POLARITIES, POLARITY_COLUMNS, polarity
from tonewire.functions.time import DAY, MINUTE, utc_day, utc_hour
from tonewire.operators import bursts
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.ordering import get_latest_records
from tonewire.operators.sentiment import label_posts, score_or_null, score_posts
from tonewire.operators.tweets import label_mentions
from tonewire.operators.watchlist import Watchlist
from tonewire.sources import feeds
from tonewire.sources.loads import LoadLog, MergedTable
from tonewire.sources.storage import resolve_output_dir
from tonewire.streaming.live import (
    LiveTable,
    for_each_batch,
    upsert_by_day,
    upsert_by_key,
)


def live_labels(lines: DataFrame, lexicon: Lexicon, output_dir: str) -> LiveTable:
    """Maintain ``tweet_sentiment``: a label for each raw ``(line_no, line)`` containing a tweet with at least one token."""
    schema = "line_no bigint, tweet_id bigint, score bigint, polarity string"
    labels = LoadLog(lines.sparkSession, f"{output_dir}/tweet_sentiment", schema)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        posts = feeds.parse_lines(batch_df, feeds.POST_SCHEMA).select(
            "line_no", col("record.id").alias("tweet_id"), "record.text"
        )
        labels.append(
            batch_id,
            label_posts(posts, lexicon).select(
                "line_no", "tweet_id", "score", "polarity"
            ),
        )

    writer = for_each_batch(
        lines.select("line_no", "line"), output_dir, "tweet_sentiment", write_batch
    )
    return LiveTable(writer, labels.read)


def live_hourly_polarity(
    tweets: DataFrame, lexicon: Lexicon, output_dir: str
) -> LiveTable:
    """Maintain ``hourly_polarity``: polarity counts per creation hour and language. Only affected days are rewritten."""

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        flags = (
            (col("polarity") == label).cast("bigint").alias(label.lower())
            for label in POLARITIES
        )
        time_columns = utc_hour("created_at").alias("hour_start"), utc_day(
            "created_at"
        ).alias("day")
        return merge_counts(
            label_posts(batch_df, lexicon).select(*time_columns, "lang", *flags)
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "lang", "day").agg(
            *(F.sum(name).alias(name) for name in POLARITY_COLUMNS)
        )

    schema = "hour_start timestamp, lang string, positive bigint, negative bigint, neutral bigint, day date"
    return upsert_by_day(
        _select_dated_tweets(tweets, "lang"),
        output_dir,
        "hourly_polarity",
        prepare_batch,
        schema,
        merge_counts,
    )


def live_current_tweets(
    tweets: DataFrame, lexicon: Lexicon, output_dir: str
) -> LiveTable:
    """Maintain ``current_tweets``: the label of each tweet's latest version, regardless of arrival order."""
    columns = ("tweet_id", "row_no", "retweet_count")

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return score_posts(batch_df, lexicon).select(
            *columns, score_or_null(), lit(1).alias("deliveries")
        )

    def merge_versions(versions: DataFrame) -> DataFrame:
        return get_latest_records(
            versions, ["tweet_id"], ["row_no"], F.sum("deliveries").alias("deliveries")
        )

    def format_output(latest_tweets: DataFrame) -> DataFrame:
        return latest_tweets.select(
            *columns, polarity(col("score")).alias("polarity"), "deliveries"
        )

    schema = "tweet_id bigint, row_no bigint, retweet_count bigint, score bigint, deliveries bigint"
    return upsert_by_key(
        tweets.select(*columns, "text"),
        output_dir,
        "current_tweets",
        prepare_batch,
        schema,
        merge_versions,
        format_output,
    )


def live_term_alerts(
    tweets: DataFrame,
    lexicon: Lexicon,
    watchlist: Watchlist,
    output_dir: str,
    window_hours: int = 6,
    min_tweets: int = 5,
) -> LiveTable:
    """Maintain ``term_alerts``: windows, sliding by one hour, in which most tweets about a term are negative.

    Late tweets can raise or withdraw an alert. Only the days affected by a batch are rewritten.
    """

    def sum_counts(counts: DataFrame, *keys) -> DataFrame:
        return counts.groupBy("term", *keys).agg(
            *(F.sum(name).alias(name) for name in ("tweet_count", "negative"))
        )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        hourly = (
            label_mentions(batch_df, lexicon, watchlist)
            .groupBy("term", utc_hour("created_at").alias("hour_start"))
            .agg(
                count("*").alias("tweet_count"),
                count_if(col("score") < 0).alias("negative"),
            )
        )
        windows = hourly.withColumn(
            "window_start",
            window("hour_start", f"{window_hours} hours", "1 hour")["start"],
        )
        return sum_counts(windows, "window_start").withColumn(
            "day", utc_day("window_start")
        )

    def compute_alerts(counts: DataFrame) -> DataFrame:
        tweet_count = col("tweet_count")
        return sum_counts(counts, "window_start", "day").filter(
            (tweet_count >= min_tweets) & (2 * col("negative") > tweet_count)
        )

    schema = "term string, window_start timestamp, tweet_count bigint, negative bigint, day date"
    return upsert_by_day(
        _select_dated_tweets(tweets),
        output_dir,
        "term_alerts",
        prepare_batch,
        schema,
        compute_alerts,
    )


def live_hashtag_bursts(
    tweets: DataFrame, lexicon: Lexicon, output_dir: str, gap_minutes: int = 30
) -> LiveTable:
    """Maintain ``hashtag_bursts``: sessions of hashtag activity with no gap longer than ``gap_minutes``.

    A late tweet that bridges a gap merges the adjacent bursts. Bursts are partitioned by day, so a batch
    rewrites only the affected days. The few bursts near midnight are merged across days at read time.
    """
    spark = tweets.sparkSession
    table_name = "hashtag_bursts"
    gap_micros = gap_minutes * MINUTE
    schema = "hashtag string, first_at timestamp, last_at timestamp, tweet_count bigint, score bigint"

    def sessionize_by_day(slots: DataFrame) -> DataFrame:
        start, end = (
            pmod(unix_micros(name), lit(DAY)) for name in ("first_at", "last_at")
        )
        sessions = bursts.sessionize_intervals(
            bursts.aggregate_intervals(slots, "day", "hashtag", "slot"),
            ["day", "hashtag"],
            gap_micros,
        )
        return sessions.withColumn(
            "near_midnight", (start < gap_micros) | (end >= DAY - gap_micros)
        )

    daily_table = MergedTable(
        spark,
        output_dir,
        table_name,
        f"{schema}, slot bigint, day date",
        sessionize_by_day,
        "day",
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        daily_table.apply(
            batch_id, bursts.aggregate_hashtag_slots(batch_df, lexicon, gap_micros)
        )

    def read_bursts() -> DataFrame:
        intraday_bursts = (
            daily_table.read()
            .filter(~col("near_midnight"))
            .drop("day", "near_midnight")
        )
        boundary_bursts = bursts.sessionize_intervals(
            daily_table.read().filter("near_midnight"), ["hashtag"], gap_micros
        )
        return bursts.with_mean_score(intraday_bursts.unionByName(boundary_bursts))

    hashtag_tweets = _select_dated_tweets(tweets).filter(col("text").contains("#"))
    return LiveTable(
        for_each_batch(hashtag_tweets, output_dir, table_name, write_batch), read_bursts
    )


@job
def stream_tweet_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label raw JSON tweets as their lines arrive, and append them to a table."""
    archive = Archive(spark, data_dir, streaming=True)
    return live_labels(
        archive.table("tweet_lines"),
        archive.lexicon(),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


@job
def stream_hourly_polarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running polarity counts per creation hour and language."""
    archive = Archive(spark, data_dir, streaming=True)
    return live_hourly_polarity(
        archive.tweets(), archive.lexicon(), resolve_output_dir(spark, output_dir)
    ).catch_up()


@job
def stream_current_tweets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest label for each tweet, handling duplicate, late and edited tweets."""
    archive = Archive(spark, data_dir, streaming=True)
    return live_current_tweets(
        archive.tweets(), archive.lexicon(), resolve_output_dir(spark, output_dir)
    ).catch_up()


@job
def stream_term_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when most tweets about a watchlist term in a six-hour sliding window are negative."""
    archive = Archive(spark, data_dir, streaming=True)
    resolved_dir = resolve_output_dir(spark, output_dir)
    return live_term_alerts(
        archive.tweets(), archive.lexicon(), archive.watchlist(), resolved_dir
    ).catch_up()


@job
def stream_hashtag_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track bursts of activity for each hashtag, with their duration and sentiment."""
    archive = Archive(spark, data_dir, streaming=True)
    return live_hashtag_bursts(
        archive.tweets(), archive.lexicon(), resolve_output_dir(spark, output_dir)
    ).catch_up()


def _select_dated_tweets(tweets: DataFrame, *columns: str) -> DataFrame:
    """Drop undated tweets and prune columns early, since pushdown does not reach the source from ``foreachBatch``."""
    return tweets.filter(col("created_at").isNotNull()).select(
        "created_at", "text", *columns
    )
