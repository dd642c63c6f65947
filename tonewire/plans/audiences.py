"""Weekly audience churn and retention for each watchlist topic, estimated from stored theta sketches.

A theta sketch retains the smallest hashes of a set of accounts. Unlike distinct counts, sketches support
intersection, difference and union, so a query only needs the sketches of the weeks it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    sequence,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.text import normalize_text
from tonewire.functions.time import utc_week
from tonewire.operators.joins import lookup
from tonewire.operators.watchlist import Watchlist, clean_term
from tonewire.sources.loads import MergedTable, backfill_loads
from tonewire.sources.storage import resolve_output_dir


class AudienceStore:
    """The ``topic_audiences`` table: a sketch of the accounts that mention each ``topic``, per ``week_start``.

    A sketch holds ``2**precision`` hashes of 8 bytes and is exact up to that many accounts. Beyond that, the standard
    error is at most about ``2**(-precision / 2)`` of the union of the audiences involved: 0.8% by default.
    The null topic represents all accounts. Duplicate tweets and load order do not affect the result.
    """

    def __init__(self, spark: SparkSession, store_dir: str, precision: int = 14):
        def merge(sketches: DataFrame) -> DataFrame:
            return sketches.groupBy("topic", "week_start").agg(
                theta_union_agg("sketch", precision).alias("sketch")
            )

        schema = "topic string, sketch binary, week_start date"
        self._table = MergedTable(
            spark, store_dir, "topic_audiences", schema, merge, "week_start"
        )
        self._precision = precision

    def load(self, load_id: int, tweets: DataFrame, search_terms: DataFrame) -> None:
        """Merge in tweets that have a user ID and timestamp, rewriting only the affected weeks (Monday start, UTC)."""
        entries = search_terms.filter(col("topic").isNotNull())
        posts = tweets.dropna(subset=["user_id", "created_at"]).select(
            "row_no", "user_id", "created_at", "text"
        )
        tagged = (
            Watchlist(entries)
            .find(posts, normalize_text("text"))
            .withColumn("week_start", utc_week("created_at"))
        )
        term_or_null = explode(array_append("terms", lit(None).cast("string"))).alias(
            "term"
        )
        topics = entries.select(clean_term("term").alias("term"), "topic")
        mentions = lookup(
            tagged.select("row_no", "user_id", "week_start", term_or_null),
            topics,
            "term",
            "left",
        )
        sketch = theta_sketch_agg("user_id", self._precision).alias("sketch")
        self._table.apply(load_id, mentions.groupBy("topic", "week_start").agg(sketch))

    def backfill(self, archive: Archive) -> AudienceStore:
        """Replace all existing loads with the tweets of an archive."""
        for load_id, tweets in backfill_loads(
            archive.tweets(), "row_no", 1, self._table.loads
        ):
            self.load(load_id, tweets, archive.table("search_terms"))
        return self

    def sketches(self) -> DataFrame:
        """Read the stored sketch table."""
        return self._table.read()

    def churn(self) -> DataFrame:
        """Return week-over-week audience churn as ``(topic, week_start, accounts, kept, won, lost)``.

        A topic whose mentions stop gets one more row with all accounts lost, unless the data ends before that week.
        """
        weeks = self._audiences("now").join(
            self._audiences("before", weeks_on=1), ["topic", "week_start"], "full"
        )
        current, previous = col("now"), col("before")
        return weeks.filter(self._has_begun("week_start")).select(
            "topic",
            "week_start",
            _estimate_cardinality(current).alias("accounts"),
            _estimate_cardinality(theta_intersection(current, previous)).alias("kept"),
            _estimate_cardinality(_sketch_difference(current, previous)).alias("won"),
            _estimate_cardinality(_sketch_difference(previous, current)).alias("lost"),
        )

    def retention(self, weeks: int = 8) -> DataFrame:
        """Return retention of each week's acquired accounts as ``(topic, week_start, won, weeks_later, active)``.

        Each cohort has a row for each of the next ``weeks`` weeks, up to the latest week with any tweets.
        """
        joined = self._audiences("now").join(
            self._audiences("before", weeks_on=1), ["topic", "week_start"], "left"
        )
        cohorts = joined.select(
            "topic",
            col("week_start").alias("won_in"),
            _sketch_difference(col("now"), col("before")).alias("cohort"),
            explode(sequence(lit(1), lit(weeks), lit(1))).alias("weeks_later"),
        ).withColumn("week_start", date_add("won_in", 7 * col("weeks_later")))
        cohort_activity = cohorts.join(
            self._audiences("later"), ["topic", "week_start"], "left"
        )
        return cohort_activity.filter(self._has_begun("week_start")).select(
            "topic",
            col("won_in").alias("week_start"),
            _estimate_cardinality(col("cohort")).alias("won"),
            "weeks_later",
            _estimate_cardinality(theta_intersection("cohort", "later")).alias(
                "active"
            ),
        )

    def _audiences(self, alias: str, weeks_on: int = 0) -> DataFrame:
        week = date_add("week_start", 7 * weeks_on).alias("week_start")
        return (
            self.sketches()
            .filter(col("topic").isNotNull())
            .select("topic", week, col("sketch").alias(alias))
        )

    def _has_begun(self, week_col: str) -> Column:
        return col(week_col) <= self.sketches().agg(F.max("week_start")).scalar()


def _estimate_cardinality(sketch: Column) -> Column:
    return coalesce(theta_sketch_estimate(sketch), lit(0))


def _sketch_difference(sketch: Column, other: Column) -> Column:
    return coalesce(theta_difference(sketch, other), sketch)


@job
def topic_audience_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the weekly number of retained, acquired and churned accounts for each watchlist topic."""
    return (
        AudienceStore(spark, resolve_output_dir(spark, output_dir))
        .backfill(Archive(spark, data_dir))
        .churn()
    )


@job
def topic_audience_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many accounts in a topic's weekly acquisition cohort mention it again in each following week."""
    return (
        AudienceStore(spark, resolve_output_dir(spark, output_dir))
        .backfill(Archive(spark, data_dir))
        .retention()
    )
