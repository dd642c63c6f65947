"""Incrementally loaded tables.

Each class manages one table and has a ``load`` step that a scheduler calls as data arrives. Retry a failed load
by rerunning it with the same id. The jobs at the end backfill these tables from a full archive, overwriting
data from earlier loads.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from tonewire.archive import ARTICLE_FIELDS, Archive
from tonewire.catalog import job
from tonewire.functions.scores import POLARITIES, idf, polarity
from tonewire.functions.time import utc_day
from tonewire.operators.articles import ARTICLE_KEY, flatten_articles, with_clean_text
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.ordering import get_latest_records
from tonewire.operators.relevance import ALL_DOCUMENTS_TERM, match_terms
from tonewire.operators.sentiment import score_or_null, score_posts
from tonewire.operators.tweets import get_latest_scores
from tonewire.operators.watchlist import Watchlist
from tonewire.sources import feeds
from tonewire.sources.loads import KeyedTable, LoadLog, MergedTable, backfill_loads
from tonewire.sources.storage import resolve_output_dir

# Approximate maximum number of tweet id ranges per load. The ranges are used to skip non-overlapping earlier loads.
_ID_RANGES_PER_LOAD = 32


class TweetTable:
    """``merged_tweets``: one scored row per tweet, from the archive and from later JSON dumps.

    Dump records take precedence over archive records, and later lines over earlier ones. Delete notices are
    retained in the load log as tombstones, so a deleted tweet is never reinserted.
    """

    _CHANGES = """
        tweet_id bigint, from_dump boolean, sequence bigint, retweet_count bigint, score bigint,
        deleted boolean, dump_only boolean
    """

    def __init__(self, spark: SparkSession, output_dir: str, lexicon: Lexicon):
        self._lexicon = lexicon
        self._table = KeyedTable(
            spark, f"{output_dir}/merged_tweets", self._CHANGES, self._combine
        )
        self.loads = self._table.loads

    def load_archive(self, load_id: int, raw_tweets: DataFrame) -> None:
        """Upsert rows from the ``tweets`` table."""
        changes = raw_tweets.withColumns(
            {"sequence": col("row_no"), "deleted": lit(False)}
        )
        self._apply(load_id, changes, from_dump=False)

    def load_dump(self, load_id: int, lines: DataFrame) -> None:
        """Merge raw ``(line_no, line)`` rows, skipping lines that are neither tweets nor delete notices."""
        record = col("record")
        upsert = struct(record["id"].alias("tweet_id"), lit(False).alias("deleted"))
        tombstone = struct(
            record["delete"]["status"]["id"].alias("tweet_id"),
            lit(True).alias("deleted"),
        )
        changes = feeds.parse_lines(lines, feeds.TWEET_SCHEMA).select(
            col("line_no").alias("sequence"),
            "record.text",
            "record.retweet_count",
            inline(array(upsert, tombstone)),
        )
        self._apply(
            load_id, changes.filter(col("tweet_id").isNotNull()), from_dump=True
        )

    def read(self) -> DataFrame:
        """Return ``(tweet_id, origin, retweet_count, polarity)``; origin is ``archive``, ``dump`` or ``both``."""
        origin = (
            when(col("dump_only"), "dump")
            .when(col("from_dump"), "both")
            .otherwise("archive")
        )
        label = polarity(col("score")).alias("polarity")
        active_tweets = self._table.read().filter(~col("deleted"))
        return active_tweets.select(
            "tweet_id", origin.alias("origin"), "retweet_count", label
        )

    def _apply(self, load_id: int, changes: DataFrame, from_dump: bool) -> None:
        scored = score_posts(changes, self._lexicon).withColumn(
            "from_dump", lit(from_dump)
        )
        updates = scored.select(
            "tweet_id",
            "from_dump",
            "sequence",
            "retweet_count",
            score_or_null(),
            "deleted",
        )
        self._table.apply(load_id, updates.withColumn("dump_only", col("from_dump")))

    @staticmethod
    def _combine(changes: DataFrame) -> DataFrame:
        flags = bool_or("deleted").alias("deleted"), bool_and("dump_only").alias(
            "dump_only"
        )
        return get_latest_records(
            changes, ["tweet_id"], ["from_dump", "sequence"], *flags
        )


class ArticleTable:
    """``current_articles``: the latest fetched version of each article URL, with its fetch history.

    Articles without a URL are quarantined in ``articles_without_url``.
    """

    _FIELDS = ("source_name", "published_at", "title", "description", "content")
    _SIGHTINGS = """
        url string, source_name string, published_at timestamp, title string, description string,
        content string, response_no bigint, pos int, fetched_at timestamp
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{self._SIGHTINGS}, first_fetched_at timestamp, sightings bigint"
        self._table = KeyedTable(
            spark, f"{output_dir}/current_articles", schema, self._combine
        )
        self.loads = self._table.loads
        self.set_aside = LoadLog(
            spark, f"{output_dir}/articles_without_url", self._SIGHTINGS
        )

    def load(self, load_id: int, responses: DataFrame) -> None:
        """Upsert rows from ``news_responses``. Loads may arrive in any order but must not share a response."""
        articles = (
            flatten_articles(responses)
            .filter(~col("is_null"))
            .withColumn("source_name", col("source.name"))
        )
        versions = articles.select("url", *self._FIELDS, *ARTICLE_KEY, "fetched_at")
        self.set_aside.append(load_id, versions.filter(col("url").isNull()))
        history_cols = {"first_fetched_at": col("fetched_at"), "sightings": lit(1)}
        self._table.apply(
            load_id, versions.filter(col("url").isNotNull()).withColumns(history_cols)
        )

    def read(self) -> DataFrame:
        """Return one row per ``url``."""
        history_cols = (
            "first_fetched_at",
            col("fetched_at").alias("last_fetched_at"),
            "sightings",
        )
        return self._table.read().select("url", *self._FIELDS, *history_cols)

    @staticmethod
    def _combine(versions: DataFrame) -> DataFrame:
        history_aggs = F.min("first_fetched_at").alias("first_fetched_at"), F.sum(
            "sightings"
        ).alias("sightings")
        return get_latest_records(
            versions, ["url"], ["fetched_at", *ARTICLE_KEY], *history_aggs
        )


class IdfHistory:
    """``idf_history``: each watchlist term's document frequency and IDF as of each fetch day.

    A load stores only its own counts per day and term, so earlier articles are never rescanned.
    """

    _COUNTS = "load_day date, term string, documents bigint"

    def __init__(self, spark: SparkSession, output_dir: str, watchlist: Watchlist):
        self._watchlist = watchlist
        self._table = KeyedTable(
            spark, f"{output_dir}/idf_history", self._COUNTS, self._combine
        )
        self.loads = self._table.loads

    def load(self, load_id: int, responses: DataFrame) -> None:
        """Add document counts from ``news_responses`` rows, skipping those with a null ``fetched_at``."""
        dated = responses.filter(col("fetched_at").isNotNull()).withColumn(
            "load_day", utc_day("fetched_at")
        )
        matches = match_terms(with_clean_text(flatten_articles(dated)), self._watchlist)
        # Compute totals from the responses so that days with only empty responses still appear in the history.
        totals = dated.select(
            "load_day",
            lit(ALL_DOCUMENTS_TERM),
            coalesce(array_size("articles"), lit(0)),
        )
        counts = matches.select("load_day", "term", lit(1).alias("documents")).union(
            totals
        )
        self._table.apply(load_id, counts)

    def read(self) -> DataFrame:
        """Return ``(load_day, term, total_documents, document_frequency, idf)`` with cumulative counts.

        Every term gets a row for every day. The collected calendar and each term's window hold one entry per day.
        """
        daily_counts = self._table.read()
        day_total = struct("load_day", col("documents").alias("fetched"))
        calendar = (
            daily_counts.filter(col("term") == ALL_DOCUMENTS_TERM)
            .agg(collect_list(day_total))
            .scalar()
        )
        term_days = (
            self._watchlist.terms()
            .withColumn("days", calendar)
            .select("term", inline("days"))
        )
        cumulative_window = Window.partitionBy("term").orderBy("load_day")
        history = term_days.join(daily_counts, ["load_day", "term"], "left").select(
            "load_day",
            "term",
            F.sum("fetched").over(cumulative_window).alias("total_documents"),
            F.sum(coalesce("documents", lit(0)))
            .over(cumulative_window)
            .alias("document_frequency"),
        )
        return history.withColumn(
            "idf", idf(col("total_documents"), col("document_frequency"))
        )

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("load_day", "term").agg(
            F.sum("documents").alias("documents")
        )


class DailyPolarity:
    """``daily_polarity``: daily polarity counts over the latest version of each tweet, partitioned by day.

    A load adds its tweets to the daily counts and subtracts the versions they supersede. Only affected partitions
    are rewritten, and only earlier loads with overlapping tweet id ranges are scanned for previous versions.
    """

    _VERSIONS = (
        "tweet_id bigint, row_no bigint, score bigint, tweet_day date, is_late boolean"
    )
    _COUNTS = ("positive", "negative", "neutral", "late_tweets")

    def __init__(self, spark: SparkSession, output_dir: str, lexicon: Lexicon):
        self._lexicon, self.loads = lexicon, LoadLog(
            spark, f"{output_dir}/tweet_versions", self._VERSIONS
        )
        range_schema = "load bigint, first bigint, last bigint"
        self._spans = KeyedTable(
            spark,
            f"{output_dir}/tweet_version_spans",
            range_schema,
            lambda df: df.coalesce(1),
        )
        change_schema = ", ".join(
            [*(f"{name} bigint" for name in self._COUNTS), "tweet_day date"]
        )
        self._table = MergedTable(
            spark,
            output_dir,
            "daily_polarity",
            change_schema,
            self._add_up,
            "tweet_day",
        )

    def load(self, load_id: int, raw_tweets: DataFrame) -> None:
        """Load rows from the ``tweets`` table. An out-of-order load also recomputes the deltas of later loads."""
        day = utc_day("created_at")
        is_late = (utc_day("collected_at") > day).alias("is_late")
        scored = get_latest_scores(
            raw_tweets, self._lexicon, day.alias("tweet_day"), is_late
        )
        self.loads.append(load_id, scored.sortWithinPartitions("tweet_id"))
        self._spans.apply(
            load_id,
            _compute_id_ranges(self.loads.read_loads([load_id])).selectExpr(
                f"{load_id:d}L AS load", "*"
            ),
        )
        for stored_load_id in self.loads.load_ids():
            if stored_load_id >= load_id:
                self._table.apply(stored_load_id, self._changes(stored_load_id))

    def read(self) -> DataFrame:
        """Return one row per day. ``late_tweets`` counts tweets collected after the day they were created."""
        return self._table.read()

    def _changes(self, load_id: int) -> DataFrame:
        """Compute a load's daily count deltas relative to the loads with smaller ids."""
        id_ranges = self._spans.read()
        load_ranges = id_ranges.filter(col("load") == load_id).collect()

        def overlaps(low: str, high: str) -> Column:
            return reduce(
                or_,
                (
                    (col(low) <= row.last) & (col(high) >= row.first)
                    for row in load_ranges
                ),
                lit(False),
            )

        overlapping_loads = (
            id_ranges.filter((col("load") < load_id) & overlaps("first", "last"))
            .select("load")
            .distinct()
        )
        existing = self.loads.read_loads(
            load for (load,) in overlapping_loads.collect()
        ).filter(overlaps("tweet_id", "tweet_id"))
        incoming = self.loads.read_loads([load_id])
        before = get_latest_records(
            existing.join(incoming, "tweet_id", "semi"), ["tweet_id"], ["row_no"]
        )
        after = get_latest_records(
            before.unionByName(incoming), ["tweet_id"], ["row_no"]
        )
        deltas = after.withColumn("sign", lit(1)).unionByName(
            before.withColumn("sign", lit(-1))
        )
        flags = (
            *(polarity(col("score")) == label for label in POLARITIES),
            col("is_late"),
        )
        sums = (
            F.sum(when(flag, col("sign")).otherwise(0)).alias(name)
            for flag, name in zip(flags, self._COUNTS)
        )
        return (
            deltas.dropna(subset=["tweet_day", "score"]).groupBy("tweet_day").agg(*sums)
        )

    def _add_up(self, changes: DataFrame) -> DataFrame:
        totals = changes.groupBy("tweet_day").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
        return totals.filter("positive + negative + neutral > 0")


def _compute_id_ranges(versions: DataFrame) -> DataFrame:
    """Return a few tight ``(first, last)`` ranges covering the tweet ids at any scale. Outliers get their own range."""
    bounds = F.min("tweet_id").alias("first"), F.max("tweet_id").alias("last")
    min_id, max_id = versions.agg(*bounds).first()
    shift = (
        0 if min_id is None else ((max_id - min_id) // _ID_RANGES_PER_LOAD).bit_length()
    )
    return (
        versions.groupBy(shiftright("tweet_id", shift))
        .agg(*bounds)
        .select("first", "last")
    )


@job
def merge_tweet_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the scored archive, then merge the raw dump's inserts, updates and deletes into it."""
    archive = Archive(spark, data_dir)
    table = TweetTable(spark, resolve_output_dir(spark, output_dir), archive.lexicon())
    table.load_archive(0, archive.tweets())
    table.load_dump(1, archive.table("tweet_lines"))
    return table.read()


@job
def upsert_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Backfill the latest version of each article URL in batches."""
    table = ArticleTable(spark, resolve_output_dir(spark, output_dir))
    responses = Archive(spark, data_dir).responses(*ARTICLE_FIELDS)
    for load_id, batch in backfill_loads(responses, "response_no", loads, table.loads):
        table.load(load_id, batch)
    return table.read()


@job
def incremental_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Backfill the daily document frequency and IDF history of the watchlist terms in batches."""
    archive = Archive(spark, data_dir)
    history = IdfHistory(
        spark, resolve_output_dir(spark, output_dir), archive.watchlist()
    )
    for load_id, batch in backfill_loads(
        archive.responses(), "response_no", loads, history.loads
    ):
        history.load(load_id, batch)
    return history.read()


@job
def refresh_daily_polarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Backfill daily polarity counts in batches, correcting earlier days for late-arriving and edited tweets."""
    archive = Archive(spark, data_dir)
    table = DailyPolarity(
        spark, resolve_output_dir(spark, output_dir), archive.lexicon()
    )
    for load_id, batch in backfill_loads(
        archive.tweets(), "row_no", loads, table.loads
    ):
        table.load(load_id, batch)
    return table.read()
