"""Detect texts posted by many accounts within one hour, using watermark-based state eviction.

A tweet is on time if it is collected within the allowed delay after its creation. Once collection time has advanced
far enough past an hour, no more on-time tweets can arrive for it, and Spark evicts that hour's accounts and counts
from the state store. This lets the stream run indefinitely. Late rows go to a separate table and are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    timestamp_micros,
    trim,
    unhex,
    unix_micros,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import evaluate_once
from tonewire.functions.text import strip_links
from tonewire.functions.time import HOUR, MINUTE, utc_day, utc_hour
from tonewire.operators.joins import lookup
from tonewire.sources.loads import LoadLog, MergedTable
from tonewire.sources.storage import resolve_output_dir, scratch
from tonewire.streaming.live import LiveTable, for_each_batch, with_state_store

_TABLE_NAME = "copied_texts"
_GROUPS_SCHEMA = """
    wording string, hour_start timestamp, accounts bigint, tweet_count bigint, first_at timestamp, late_rows bigint,
    day date
"""
_DELIVERY_COLUMNS = (
    "row_no",
    "tweet_id",
    "user_id",
    "created_at",
    "collected_at",
    "text",
)
_LATE_TWEETS_SCHEMA = """
    row_no bigint, tweet_id bigint, user_id bigint, created_at timestamp, collected_at timestamp, text string,
    wording string, hour_start timestamp, reason string, day date
"""


@job
def stream_copied_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag texts posted by several accounts within one hour, and write late tweets to the ``late_tweets`` table.

    By default a run processes all new files in one batch, so file order does not matter. If files were written in
    collection order, set ``files_per_batch`` to process a large backlog while holding only a few hours of state.
    """
    archive = Archive(spark, data_dir, streaming=True, files_per_batch=files_per_batch)
    return live_copied_texts(
        archive.tweets(), resolve_output_dir(spark, output_dir)
    ).catch_up()


def live_copied_texts(
    tweets: DataFrame,
    output_dir: str,
    min_accounts: int = 3,
    delay_minutes: int = 60,
    disorder_minutes: int = 10,
) -> LiveTable:
    """Maintain ``copied_texts``: each ``wording`` and UTC creation hour with at least ``min_accounts`` on-time authors.

    A row is late if ``collected_at`` is null or more than ``delay_minutes`` after ``created_at``. ``accounts``,
    ``tweet_count`` and ``first_at`` aggregate a group's on-time rows, and ``late_rows`` counts the rest whenever they
    arrive. A group is emitted as soon as it qualifies. Rows with no creation time, account or normalized text are
    ignored. Batches may overlap by ``disorder_minutes`` of collection time without affecting the result; a row that
    is further out of order and arrives after its hour has closed also counts as late.
    """
    spark = tweets.sparkSession
    posts = _prepare_posts(tweets, delay_minutes * MINUTE)
    # The global watermark is the minimum of these two, so a bad creation or collection time alone cannot close an hour.
    collected = posts.withWatermark("collected_at", f"{disorder_minutes} minutes").drop(
        "closes_at"
    )
    totals = _compute_running_totals(
        posts.filter(col("reason").isNull()).withWatermark("closes_at", "0 seconds")
    )

    def merge_groups(groups: DataFrame) -> DataFrame:
        merged = groups.groupBy("wording", "hour_start", "day").agg(
            *(F.max(name).alias(name) for name in ("accounts", "tweet_count")),
            F.min("first_at").alias("first_at"),
            coalesce(F.sum("late_rows"), lit(0)).alias("late_rows"),
        )
        return merged.filter(col("accounts") >= min_accounts)

    flagged_table = MergedTable(
        spark, output_dir, _TABLE_NAME, _GROUPS_SCHEMA, merge_groups, "day"
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            batch_df = materialize(batch_df.withColumn("day", utc_day("hour_start")))
            # An empty batch only evicts state, so there is nothing to write.
            if batch_df.isEmpty():
                return
            updates = batch_df.filter(col("accounts").isNotNull())
            late_posts = _get_late_posts(
                batch_df.filter(col("accounts").isNull()),
                materialize(updates.select("hour_start").distinct()),
            )
            get_late_tweets_log(spark, output_dir).append(batch_id, late_posts)
            late_counts = late_posts.groupBy("wording", "hour_start", "day").agg(
                count("*").alias("late_rows")
            )
            qualified = updates.filter(col("accounts") >= min_accounts).select(
                *totals.columns, "day"
            )
            flagged_table.apply(
                batch_id, qualified.unionByName(late_counts, allowMissingColumns=True)
            )

    writer = for_each_batch(
        totals.unionByName(collected, allowMissingColumns=True),
        output_dir,
        _TABLE_NAME,
        write_batch,
    )
    return with_state_store(
        spark,
        LiveTable(
            writer.outputMode("update"), lambda: flagged_table.read().drop("day")
        ),
    )


def get_late_tweets_log(spark: SparkSession, output_dir: str) -> LoadLog:
    """Return the late-row log of ``live_copied_texts``, by creation day. ``reason`` is undated, delayed or hour_closed."""
    return LoadLog(spark, f"{output_dir}/late_tweets", _LATE_TWEETS_SCHEMA, "day")


def normalize_text(text: Column | str) -> Column:
    """Normalize text for duplicate detection: strip the retweet prefix and links, and collapse whitespace."""
    without_prefix = regexp_replace(text, "^RT @[A-Za-z0-9_]+:", " ")
    return trim(regexp_replace(strip_links(without_prefix), r"\s+", " "))


def _prepare_posts(tweets: DataFrame, max_delay_micros: int) -> DataFrame:
    """Filter to eligible rows, adding the closing time of their hour and, for late rows, the ``reason``."""
    normalized = tweets.dropna(subset=["created_at", "user_id"]).select(
        *_DELIVERY_COLUMNS, evaluate_once(wording=normalize_text("text"))
    )
    delay_micros = unix_micros("collected_at") - unix_micros("created_at")
    return normalized.filter(col("wording") != "").withColumns(
        {
            "hour_start": utc_hour("created_at"),
            "closes_at": timestamp_micros(
                unix_micros(utc_hour("created_at")) + HOUR + max_delay_micros
            ),
            "reason": when(delay_micros.isNull(), "undated").when(
                delay_micros > max_delay_micros, "delayed"
            ),
        }
    )


def _compute_running_totals(on_time_posts: DataFrame) -> DataFrame:
    """Compute running totals for each group that appears in a batch while its hour is still open.

    Each account and tweet in a group has its own state key, which spreads a viral text across tasks and avoids skew.
    """
    members = posexplode(array("user_id", "tweet_id", "row_no")).alias("kind", "member")
    exploded = on_time_posts.select(
        "closes_at", "hour_start", "wording", "created_at", members
    )
    hashed = exploded.withColumn("digest", unhex(sha2("wording", 256)))
    deduplicated = hashed.dropDuplicates(["closes_at", "digest", "kind", "member"])
    totals = deduplicated.groupBy("closes_at", "wording", "hour_start").agg(
        count_if(col("kind") == 0).alias("accounts"),
        count_if(col("kind") == 1).alias("tweet_count"),
        F.min("created_at").alias("first_at"),
    )
    return totals.drop("closes_at")


def _get_late_posts(posts: DataFrame, open_hours: DataFrame) -> DataFrame:
    """Return the batch's posts excluded from the totals. Any row accepted into state updates a total for its hour."""
    joined = lookup(
        posts, open_hours.withColumn("is_open", lit(True)), "hour_start", "left"
    )
    reason = coalesce("reason", when(col("is_open").isNull(), "hour_closed")).alias(
        "reason"
    )
    return joined.select(
        *_DELIVERY_COLUMNS, "wording", "hour_start", reason, "day"
    ).dropna(subset="reason")
