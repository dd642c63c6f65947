"""Parsers for the two raw JSON Lines feeds: tweets and news responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    try_to_timestamp,
    when,
)

from tonewire.functions.arrays import evaluate_once
from tonewire.functions.text import is_blank
from tonewire.sources.files import read_lines

POST_TEXT_SCHEMA = "text: string"
POST_SCHEMA = "id: bigint, text: string"
TWEET_SCHEMA = """
    id: bigint, text: string, created_at: string, lang: string, retweet_count: bigint,
    user: struct<id: bigint, screen_name: string>,
    retweeted_status: struct<id: bigint>,
    delete: struct<status: struct<id: bigint>>
"""
NEWS_TEXT_SCHEMA = (
    "articles: array<struct<title: string, description: string, content: string>>"
)
NEWS_SCHEMA = """articles: array<struct<
    source: struct<name: string>, url: string, publishedAt: string,
    title: string, description: string, content: string
>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Feed timestamp formats, e.g. "Fri Mar 01 15:35:50 +0000 2024" and "2024-03-22T18:18:36Z".
_TWEET_TIMESTAMP_PATTERN = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
_NEWS_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\z"


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse ``line`` into a ``record`` column, which is null unless the line is exactly one complete JSON object.

    Spark's parser stops after the first value and returns partial results for malformed input. Wrapping the
    line in an array, followed by a sentinel, forces it to consume the whole line. Truncated lines, trailing text
    and concatenated objects are then all treated as malformed and never produce a partial record.
    """
    envelope = concat(lit('{"items":['), col("line"), lit(',{"_end_of_line":true}]}'))
    envelope_schema = (
        f"items array<struct<{schema}, _end_of_line: boolean>>, damaged string"
    )
    payload = get("record.items", 0)
    sentinel = get("record.items", 1)
    record = when(
        sentinel["_end_of_line"] & col("record.damaged").isNull(),
        payload.dropFields("_end_of_line"),
    )
    return lines_df.select(
        "*",
        evaluate_once(
            record=from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
        ),
    ).withColumn("record", record)


def parse_failure_reason() -> Column:
    """Return the reason a line failed to parse. Chain ``when`` calls to add more reasons."""
    return when(is_blank("line"), "blank").when(col("record").isNull(), "malformed")


def tweet_time(text: Column | str) -> Column:
    """Parse a tweet timestamp, returning null if it does not match the feed's format."""
    return try_to_timestamp(
        regexp_extract(text, _TWEET_TIMESTAMP_PATTERN, 1),
        lit("MMM dd HH:mm:ss xx yyyy"),
    )


def news_time(text: Column | str) -> Column:
    """Parse an article timestamp, returning null if it does not match the feed's format."""
    return try_to_timestamp(
        regexp_extract(text, _NEWS_TIMESTAMP_PATTERN, 1), lit("yyyy-MM-dd'T'HH:mm:ssX")
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read tweet files as ``(position, text)``, one row per non-blank line. Malformed lines have null ``text``."""
    lines_df = read_lines(spark, path).filter(~is_blank("line"))
    return parse_lines(lines_df, POST_TEXT_SCHEMA).select("position", "record.text")


def read_news(spark: SparkSession, path: str) -> DataFrame:
    """Read news files as ``(position, articles)``, one row per line. Unparseable lines have null ``articles``."""
    return parse_lines(read_lines(spark, path), NEWS_TEXT_SCHEMA).select(
        "position", "record.articles"
    )
