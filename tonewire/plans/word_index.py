"""A positional inverted index of news articles, with index-only search."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    posexplode,
    size,
    split,
    substring,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import word_positions
from tonewire.operators.articles import ARTICLE_KEY, article_words
from tonewire.operators.joins import lookup
from tonewire.operators.watchlist import Watchlist
from tonewire.sources.storage import (
    checkpoint,
    resolve_output_dir,
    read_table,
    write_table,
)


class WordIndex:
    """The ``word_index`` table, which stores the 0-based positions of each word in each article.

    The table is partitioned by first character and each file covers a narrow sorted range of words, so a word lookup
    skips nearly all data. The sort key includes the article key, which spreads frequent words across many files.
    """

    _SCHEMA = (
        "word string, response_no bigint, pos int, positions array<int>, initial string"
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir

    def build(self, articles_df: DataFrame) -> None:
        """Index every word in the articles, overwriting any existing index."""
        postings_df = articles_df.select(
            *ARTICLE_KEY, inline(word_positions(article_words()))
        )
        index_df = checkpoint(postings_df).withColumn(
            "initial", substring("word", 1, 1)
        )
        write_table(
            index_df.orderBy("initial", "word", *ARTICLE_KEY),
            self._folder,
            "word_index",
            "initial",
        )

    def read(self, words: Collection[str] | None = None) -> DataFrame:
        """Return ``(word, response_no, pos, positions)`` for the given lowercase words, or all words by default."""
        postings_df = read_table(
            self._spark, f"{self._folder}/word_index", self._SCHEMA
        )
        if words is not None:
            initials = sorted({word[:1] for word in words})
            postings_df = postings_df.filter(
                col("initial").isin(initials) & col("word").isin(list(words))
            )
        return postings_df.drop("initial")

    def search(self, watchlist: Watchlist) -> DataFrame:
        """Return ``(term, response_no, pos, word_no)`` for every exact phrase match of a watchlist term.

        Each token hit gives a candidate start position: its position minus its offset in the term. A term
        matches when all of its tokens give the same start position.
        """
        terms_df = watchlist.terms().withColumn("parts", split("term", " "))
        tokens_df = terms_df.select(
            "term",
            size("parts").alias("length"),
            posexplode("parts").alias("offset", "word"),
        )
        hits_df = lookup(self.read(), checkpoint(tokens_df), "word").withColumn(
            "position", explode("positions")
        )
        candidates_df = hits_df.groupBy(
            "term", "length", *ARTICLE_KEY, expr("position - offset AS word_no")
        ).count()
        return candidates_df.filter(col("count") == col("length")).drop(
            "count", "length"
        )


@job
def positional_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the inverted index of the news and return its rows, with positions as a comma-separated string."""
    return (
        _build_index(Archive(spark, data_dir), output_dir)
        .read()
        .select(
            "word",
            *ARTICLE_KEY,
            size("positions").cast("bigint").alias("frequency"),
            array_join(col("positions").cast("array<string>"), ",").alias(
                "word_positions"
            ),
        )
    )


@job
def indexed_term_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the inverted index, then count mentions and articles per watchlist term using only the index."""
    archive = Archive(spark, data_dir)
    mentions_df = _build_index(archive, output_dir).search(archive.watchlist())
    return mentions_df.groupBy("term").agg(
        count("*").alias("mentions"),
        count_distinct(*ARTICLE_KEY).alias("document_frequency"),
    )


def _build_index(archive: Archive, output_dir: str | None) -> WordIndex:
    index = WordIndex(archive.spark, resolve_output_dir(archive.spark, output_dir))
    index.build(archive.articles())
    return index
