"""Jobs that ingest and validate raw feeds and lexicon files, and export articles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    length,
    lit,
    posexplode_outer,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.text import has_tokens, is_blank
from tonewire.operators.articles import ARTICLE_KEY, TEXT_FIELDS, flatten_articles
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.ordering import number_rows
from tonewire.operators.sentiment import DEFAULT_RULES, is_usable
from tonewire.sources import feeds
from tonewire.sources.files import read_csv, read_lines, write_csv
from tonewire.sources.storage import (
    resolve_output_dir,
    require_inputs,
    stage,
    write_table,
)


def ingest_raw_folders(
    spark: SparkSession, tweets_path: str, news_path: str, output_dir: str
) -> DataFrame:
    """Ingest the tweet and news JSON Lines directories and return a per-line reconciliation report.

    Writes the archive tables ``tweet_lines`` and ``news_lines``, the ``line_verdicts`` from ``validate_input_files``,
    and the tables from ``ingest_tweet_files`` and ``ingest_news_files`` to ``output_dir``. A rerun overwrites
    them all. The report gives each line's number within its file and feed, its length, its ``outcome`` (blank,
    malformed, no_record or loaded) and its ``stored_rows``. The last two are derived from the written tables.
    """
    require_inputs(spark, tweets=tweets_path, news=news_path)
    feed_lines = [
        write_table(
            read_numbered_lines(spark, path), output_dir, f"{table}.parquet"
        ).withColumn("feed", lit(feed))
        for feed, table, path in (
            ("tweets", "tweet_lines", tweets_path),
            ("news", "news_lines", news_path),
        )
    ]
    write_table(validate_input_files(spark, output_dir), output_dir, "line_verdicts")
    ingested_tables = [
        ingest(spark, output_dir, output_dir)
        for ingest in (ingest_tweet_files, ingest_news_files)
    ]

    def reconcile_lines(
        lines: DataFrame, ingested: DataFrame, quarantine_table: str
    ) -> DataFrame:
        reasons = spark.read.schema("line_no bigint, reason string").parquet(
            f"{output_dir}/{quarantine_table}"
        )
        line_results = (
            reasons.select("line_no", "reason")
            .dropna()
            .unionByName(ingested.groupBy("line_no").count(), True)
        )
        reason = col("reason")
        outcome = when(reason.isNull(), "loaded").when(
            reason.isin("blank", "malformed"), reason
        )
        lines_with_length = lines.withColumn(
            "line_length", length("line").cast("bigint")
        )
        return lines_with_length.join(line_results, "line_no", "left").select(
            "feed",
            "file_name",
            "file_line",
            col("line_no").alias("feed_line"),
            "line_length",
            outcome.otherwise("no_record").alias("outcome"),
            coalesce("count", lit(0)).alias("stored_rows"),
        )

    return reduce(
        DataFrame.union,
        map(
            reconcile_lines,
            feed_lines,
            ingested_tables,
            ("ingested_tweets", "set_aside_news"),
        ),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, file_name, line, file_line)``. Both numbers are 1-based, in file name order."""
    # The reader returns the path as a URI, where "+" is literal. Escape it so that it is not decoded as a space.
    file_name = url_decode(
        replace(substring_index("position.file", "/", -1), lit("+"), lit("%2B"))
    )
    lines = stage(read_lines(spark, path).withColumn("file_name", file_name)).orderBy(
        "file_name", "position"
    )
    numbered = number_rows(
        lines.select("position.file", "file_name", "line"), "line_no"
    )
    file_offsets = stage(numbered.groupBy("file").agg(F.min("line_no").alias("first")))
    return lookup(numbered, file_offsets, "file").selectExpr(
        "line_no", "file_name", "line", "line_no - first + 1 file_line"
    )


@job
def ingest_tweet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw tweet lines into a typed table, quarantining lines that contain no tweet.

    Tweets go to ``ingested_tweets/outcome=kept``. Rejected lines go to ``outcome=set_aside`` with their
    file name, line number, text and reason. A single write produces both partitions, so each line is parsed
    once and their row counts always add up to the input count.
    """
    parsed = feeds.parse_lines(
        Archive(spark, data_dir).table("tweet_lines"), feeds.TWEET_SCHEMA
    )
    is_tweet = col("record.id").isNotNull()
    tweet_cols = {
        "tweet_id": col("record.id"),
        "created_at": feeds.tweet_time("record.created_at"),
        "user_id": col("record.user.id"),
        "screen_name": col("record.user.screen_name"),
        "lang": col("record.lang"),
        "text": col("record.text"),
        "retweeted_id": col("record.retweeted_status.id"),
        "retweet_count": col("record.retweet_count"),
    }
    classified = parsed.select(
        "file_name",
        "line_no",
        *(when(is_tweet, value).alias(name) for name, value in tweet_cols.items()),
        when(~is_tweet, col("line")).alias("line"),
        feeds.parse_failure_reason().when(~is_tweet, "no_id").alias("reason"),
        when(is_tweet, "kept").otherwise("set_aside").alias("outcome"),
    )
    stored = write_table(
        classified, resolve_output_dir(spark, output_dir), "ingested_tweets", "outcome"
    )
    return stored.filter(col("outcome") == "kept").select("line_no", *tweet_cols)


@job
def ingest_news_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw news lines into the flat table ``ingested_articles``, numbered from 0 in input order.

    Unparseable lines and responses without an ``articles`` array are quarantined in ``set_aside_news`` with a
    reason. Lines are sorted before parsing so that the sort's sampling pass does not parse any JSON.
    """
    lines = Archive(spark, data_dir).table("news_lines").orderBy("line_no")
    is_missing_articles = col("record.articles").isNull()
    responses = feeds.parse_lines(lines, feeds.NEWS_SCHEMA).select(
        "file_name",
        "line_no",
        when(is_missing_articles, col("line")).alias("line"),
        feeds.parse_failure_reason()
        .when(is_missing_articles, "no_list")
        .alias("reason"),
        "record.articles",
    )
    exploded = responses.select(
        "*", posexplode_outer("articles").alias("pos", "article")
    ).drop("articles")
    numbered = number_rows(exploded, "doc_id", start=0, where=col("pos").isNotNull())

    output_path = resolve_output_dir(spark, output_dir)
    rejected = numbered.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    write_table(rejected, output_path, "set_aside_news")
    articles = numbered.filter(col("pos").isNotNull()).select(
        "doc_id",
        "line_no",
        "pos",
        col("article").isNull().alias("is_null"),
        col("article.source.name").alias("source_name"),
        "article.url",
        feeds.news_time("article.publishedAt").alias("published_at"),
        "article.title",
        "article.description",
        "article.content",
    )
    return write_table(articles, output_path, "ingested_articles")


@job
def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected lines in each input file, by rejection reason."""
    archive = Archive(spark, data_dir)

    def validate_feed(feed: str, table: str, schema: str, status: Column) -> DataFrame:
        parsed = feeds.parse_lines(archive.table(table), schema)
        return parsed.select(
            lit(feed).alias("feed"), "file_name", status.alias("verdict"), "line_no"
        )

    text = col("record.text")
    articles = col("record.articles")
    tweet_status = (
        feeds.parse_failure_reason()
        .when(text.isNull(), "no_text")
        .when(~is_usable(text), "too_short")
        .when(~has_tokens(text), "no_tokens")
        .otherwise("ok")
    )
    news_status = (
        feeds.parse_failure_reason()
        .when(articles.isNull(), "no_list")
        .when(size(articles) == 0, "empty_list")
        .when(exists(articles, lambda article: article.isNull()), "null_article")
        .otherwise("ok")
    )
    tweets = validate_feed("tweets", "tweet_lines", feeds.POST_SCHEMA, tweet_status)
    news = validate_feed("news", "news_lines", feeds.NEWS_TEXT_SCHEMA, news_status)
    return (
        tweets.unionByName(news)
        .groupBy("feed", "file_name", "verdict")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


@job
def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweet records and articles in each input before filtering, for report reconciliation.

    Malformed tweet lines count as records, but blank lines do not.
    """
    archive = Archive(spark, data_dir)
    responses = feeds.parse_lines(
        archive.table("news_lines"), feeds.NEWS_TEXT_SCHEMA
    ).select("record.articles")
    inputs = {
        "tweets": archive.tweets(),
        "tweet_lines": archive.table("tweet_lines").filter(~is_blank("line")),
        "news_responses": archive.articles("published_at"),
        "news_lines": flatten_articles(responses),
    }
    row_count = count("*").alias("total_documents")
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("input"), row_count) for name, df in inputs.items()),
    )


def load_lexicon(
    spark: SparkSession, positive_path: str, negative_path: str, output_dir: str
) -> DataFrame:
    """Load the positive and negative word lists into the ``lexicon`` table, which shows conflicts and duplicates.

    ``matchable`` is false for an entry that tokenization would alter, because no token can ever equal it.
    """
    require_inputs(spark, positive_words=positive_path, negative_words=negative_path)
    words = Lexicon.from_files(spark, positive_path, negative_path).table()
    validated = words.withColumn(
        "matchable", DEFAULT_RULES.tokens("word") == array("word")
    )
    return write_table(validated, output_dir, "lexicon")


@job
def export_articles_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all articles as CSV to the ``articles_csv`` directory, then read back and return the exported rows."""
    articles = (
        Archive(spark, data_dir)
        .articles()
        .filter(~col("is_null"))
        .select(*ARTICLE_KEY, *TEXT_FIELDS)
    )
    path = write_csv(articles, resolve_output_dir(spark, output_dir), "articles_csv")
    return read_csv(spark, path, articles.schema)
