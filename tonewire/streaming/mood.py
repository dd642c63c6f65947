"""Streaming change point detection on the hourly sentiment of watchlist terms.

Two streams are chained. The first scores tweets and pre-aggregates them by term and hour, so even a term mentioned
in a third of all tweets produces one row per batch. The second keeps each term's hourly counts (24 bytes per hour)
and change points in Spark's state store, and recomputes change points starting from the period that new counts fall
into. Late tweets are therefore always included.

A change point is provisional while its hour may still be incomplete. An event-time timeout confirms it once the
watermark passes that hour, even if the term is never mentioned again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    signum,
    struct,
    timestamp_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.cusum import ChangePoint, CusumDetector
from tonewire.functions.time import HOUR, period_number
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.ordering import get_latest_records
from tonewire.operators.tweets import label_mentions
from tonewire.operators.watchlist import Watchlist
from tonewire.sources.loads import LoadLog
from tonewire.sources.storage import resolve_output_dir
from tonewire.streaming.live import (
    LiveTable,
    for_each_batch,
    upsert_by_key,
    with_state_store,
)

_TERM_HOURS_SCHEMA = "term string, batch bigint, hours array<struct<hour: bigint, tweets: bigint, net: bigint>>, clock timestamp"
_CHANGE_SCHEMA = (
    "hour bigint, direction string, strength double, baseline double, first_hour bigint"
)
_STATE_SCHEMA = f"revision bigint, last_batch bigint, hours binary, changes array<struct<{_CHANGE_SCHEMA}>>, settled_ms bigint"
_REVISIONS_SCHEMA = f"term string, {_CHANGE_SCHEMA}, status string, revision bigint"
_HOUR_MS = HOUR // 1000


@job
def stream_mood_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect change points in the hourly sentiment of each watchlist term as tweets arrive."""
    archive = Archive(spark, data_dir, streaming=True)
    resolved_dir = resolve_output_dir(spark, output_dir)
    live_term_hours(
        archive.tweets(), archive.lexicon(), archive.watchlist(), resolved_dir
    ).catch_up()
    return live_mood_changes(spark, resolved_dir).catch_up().drop("status")


def live_term_hours(
    tweets: DataFrame, lexicon: Lexicon, watchlist: Watchlist, output_dir: str
) -> LiveTable:
    """Maintain ``term_hours``: ``tweets`` and ``net`` (positive minus negative) counts per term and UTC creation hour."""
    term_hours_log = _get_term_hours_log(tweets.sparkSession, output_dir)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        mentions = label_mentions(batch_df, lexicon, watchlist)
        hourly = mentions.groupBy(
            "term", period_number("created_at", HOUR).alias("hour")
        ).agg(
            count("*").alias("tweets"),
            F.sum(signum("score").cast("bigint")).alias("net"),
            F.max(least("created_at", "collected_at")).alias("clock"),
        )
        hours = collect_list(struct("hour", "tweets", "net")).alias("hours")
        by_term = hourly.groupBy("term").agg(hours, F.max("clock").alias("clock"))
        term_hours_log.append(
            batch_id, by_term.withColumn("batch", lit(batch_id).cast("bigint"))
        )

    def read_hourly_totals() -> DataFrame:
        hourly = term_hours_log.read().select("term", inline("hours"))
        by_hour = hourly.groupBy(
            "term", timestamp_micros(col("hour") * HOUR).alias("hour_start")
        )
        return by_hour.agg(*(F.sum(name).alias(name) for name in ("tweets", "net")))

    dated_tweets = tweets.where(col("created_at").isNotNull()).select(
        "created_at", "collected_at", "text"
    )
    return LiveTable(
        for_each_batch(dated_tweets, output_dir, "term_hours", write_batch),
        read_hourly_totals,
    )


def live_mood_changes(
    spark: SparkSession,
    output_dir: str,
    detector: CusumDetector = CusumDetector(),
    watermark_hours: int = 2,
) -> LiveTable:
    """Maintain ``mood_changes``: change points in the counts that ``live_term_hours`` writes to the same directory.

    Each row has the ``term``, the change's ``hour_start``, ``direction`` and ``strength``, and the ``baseline`` and
    ``period_start`` of the period it ends. Its ``status`` goes from provisional to confirmed once any term has tweets
    from more than ``watermark_hours`` after that hour. Late tweets can still revise or withdraw a confirmed change.
    """
    # Emit each row twice: with its event time to advance the watermark, and with null so it is never dropped as late.
    batches = (
        _get_term_hours_log(spark, output_dir)
        .stream()
        .withColumn("clock", explode(array("clock", lit(None))))
    )
    by_term = batches.withWatermark("clock", f"{watermark_hours} hours").groupBy("term")
    revisions = by_term.applyInPandasWithState(
        _make_change_tracker(detector),
        _REVISIONS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def get_latest_revisions(df: DataFrame) -> DataFrame:
        return get_latest_records(df, ["term", "hour"], ["revision"])

    def format_output(changes: DataFrame) -> DataFrame:
        hour, first_hour = (
            timestamp_micros(col(name) * HOUR) for name in ("hour", "first_hour")
        )
        time_columns = hour.alias("hour_start"), first_hour.alias("period_start")
        active_changes = changes.where(col("status") != "withdrawn")
        return active_changes.select(
            "term",
            time_columns[0],
            "direction",
            "strength",
            "baseline",
            time_columns[1],
            "status",
        )

    table = upsert_by_key(
        revisions,
        output_dir,
        "mood_changes",
        lambda df: df,
        _REVISIONS_SCHEMA,
        get_latest_revisions,
        format_output,
    )
    return with_state_store(spark, table)


def _get_term_hours_log(spark: SparkSession, output_dir: str) -> LoadLog:
    return LoadLog(spark, f"{output_dir}/term_hours", _TERM_HOURS_SCHEMA)


def _make_change_tracker(
    detector: CusumDetector,
) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build a state function that emits a term's new, updated and withdrawn change points on new data or a timeout."""

    def build_status_rows(
        changes: list[ChangePoint], watermark_ms: int
    ) -> dict[int, tuple]:
        return {
            change.hour: (
                *change,
                (
                    "confirmed"
                    if (change.hour + 1) * _HOUR_MS < watermark_ms
                    else "provisional"
                ),
            )
            for change in changes
        }

    def update_state(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        revision, last_batch_id, packed_counts, stored_changes, watermark_ms = (
            state.getOption or (0, -1, b"", [], 0)
        )
        hourly_counts, changes = np.frombuffer(packed_counts, np.int64).reshape(
            -1, 3
        ), [ChangePoint(*change) for change in stored_changes]
        previous_rows = build_status_rows(changes, watermark_ms)

        # The upstream query may replay a batch after a restart, so deduplicate by batch ID.
        new_batches = {
            row.batch: row.hours
            for pdf in pdf_iter
            if len(pdf)
            for row in pdf.itertuples()
        }
        new_batches = {
            batch_id: counts
            for batch_id, counts in new_batches.items()
            if batch_id > last_batch_id
        }
        if new_batches:
            new_counts = np.array(
                [
                    (row["hour"], row["tweets"], row["net"])
                    for counts in new_batches.values()
                    for row in counts
                ]
            )
            (hourly_counts, changes), last_batch_id = detector.revise(
                hourly_counts, changes, new_counts
            ), int(max(new_batches))

        watermark_ms = state.getCurrentWatermarkMs()
        current_rows = build_status_rows(changes, watermark_ms)
        state.update(
            (
                revision + 1,
                last_batch_id,
                hourly_counts.tobytes(),
                [tuple(change) for change in changes],
                watermark_ms,
            )
        )
        if provisional_hours := [
            hour for hour, row in current_rows.items() if row[-1] == "provisional"
        ]:
            state.setTimeoutTimestamp(max((min(provisional_hours) + 1) * _HOUR_MS, 1))

        withdrawn = [
            (*row[:-1], "withdrawn")
            for hour, row in previous_rows.items()
            if hour not in current_rows
        ]
        if revised := withdrawn + [
            row for hour, row in current_rows.items() if previous_rows.get(hour) != row
        ]:
            columns = ["term", *ChangePoint._fields, "status", "revision"]
            yield pd.DataFrame(
                [(*key, *row, revision) for row in revised], columns=columns
            )

    return update_state
