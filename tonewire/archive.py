"""Readers for the Parquet input tables: tweets, news responses, word lists and labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode

from tonewire.functions.text import words
from tonewire.operators.articles import (
    TEXT_FIELDS,
    article_words,
    get_latest_articles,
    flatten_articles,
)
from tonewire.operators.corpus import Corpus
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.sentiment import label_posts
from tonewire.operators.watchlist import Watchlist
from tonewire.sources.storage import is_smaller_than, require_inputs

_LINES_SCHEMA = "line_no bigint, file_name string, line string"

# Read schemas, limited to the columns the jobs use. The first column of each text table is its unique key.
SCHEMAS = {
    "tweets": """
        row_no bigint, tweet_id bigint, created_at timestamp, collected_at timestamp, user_id bigint,
        author struct<screen_name: string, location: string, followers_count: bigint>,
        text string, lang string, in_reply_to_id bigint, retweeted_id bigint, retweeted_user_id bigint,
        retweet_count bigint
    """,
    "tweet_lines": _LINES_SCHEMA,
    "news_lines": _LINES_SCHEMA,
    "documents": "doc_id bigint, text string, source string",
    "tweet_labels": "tweet_id bigint, rater string, label string",
    "positive_lexicon": "line string",
    "negative_lexicon": "line string",
    "lexicon_edits": "edit_no bigint, edited_at timestamp, side string, word string, added boolean",
    "search_terms": "term_pos bigint, term string, topic string",
}

# The struct fields of each element of news_responses.articles.
ARTICLE_FIELDS = {
    "source": "struct<name: string>",
    "url": "string",
    "published_at": "timestamp",
    "title": "string",
    "description": "string",
    "content": "string",
}

_TEXT_TABLES = ("tweets", "tweet_lines", "news_responses", "news_lines", "documents")

# A text table below this size, with fewer files than cores, gets too few input partitions.
_SMALL_TABLE_BYTES = 256 << 20


@dataclass(frozen=True)
class Archive:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with explicit schemas.

    With ``streaming``, tweets and news are read as file streams, limited to ``files_per_batch`` files per
    micro-batch if set. Word lists are always read once, as static snapshots.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False
    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return self._read(name, SCHEMAS[name])

    def tweets(self) -> DataFrame:
        """Return one row per tweet delivery, without deduplication."""
        return self.table("tweets")

    def labelled_tweets(self) -> DataFrame:
        """Return the tweet deliveries with at least one token, scored with the archive's lexicon."""
        return label_posts(self.tweets(), self.lexicon())

    def responses(self, *fields: str) -> DataFrame:
        """Read news responses with only the given article fields (the text fields by default).

        Spark cannot prune nested columns through ``explode`` when several are selected, so the read schema does it.
        """
        article_schema = ", ".join(
            f"{field}: {ARTICLE_FIELDS[field]}" for field in fields or TEXT_FIELDS
        )
        schema = f"response_no bigint, fetched_at timestamp, articles array<struct<{article_schema}>>"
        return self._read("news_responses", schema)

    def articles(self, *fields: str) -> DataFrame:
        """Explode the responses into one row per article, including nulls and duplicates."""
        return flatten_articles(self.responses(*fields))

    def distinct_articles(self) -> DataFrame:
        """Return ``url`` and the text fields of the latest record for each URL."""
        return get_latest_articles(self.articles("url", *TEXT_FIELDS), *TEXT_FIELDS)

    def news_corpus(self) -> Corpus:
        """Build a corpus of tokenized, deduplicated articles, keyed by ``url``."""
        return Corpus(
            self.distinct_articles().select("url", article_words().alias("words")),
            "url",
        )

    def article_count(self) -> int:
        """Return the row count of ``articles`` without scanning any text columns."""
        (count,) = (
            self.responses("published_at").agg(F.sum(array_size("articles"))).first()
        )
        return count or 0

    def lexicon(self) -> Lexicon:
        """Load the positive and negative word lists, with no edits applied."""
        return Lexicon.from_lines(
            self.table("positive_lexicon"), self.table("negative_lexicon")
        )

    def watchlist(self) -> Watchlist:
        """Load the watchlist of search words and phrases."""
        return Watchlist(self.table("search_terms"))

    def topic_words(self) -> DataFrame:
        """Return the distinct ``(topic, word)`` pairs from the tokenized watchlist terms."""
        terms_df = self.table("search_terms").filter(col("topic").isNotNull())
        return terms_df.select("topic", explode(words("term")).alias("word")).distinct()

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        require_inputs(self.spark, **{name: path})
        if name not in _TEXT_TABLES:
            return self.spark.read.schema(schema).parquet(path)
        if self.streaming:
            reader = self.spark.readStream.schema(schema)
            if self.files_per_batch:
                reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
            # A file stream requires a directory or glob. This glob matches both single-file and directory tables.
            df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        else:
            df = self.spark.read.schema(schema).parquet(path)
        cores = self.spark.sparkContext.defaultParallelism
        if is_smaller_than(self.spark, path, files=cores, size=_SMALL_TABLE_BYTES):
            return df.repartition(cores, df.columns[0])
        return df
