"""Extract articles and their text from news responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, posexplode, when

from tonewire.functions.text import normalize_text, words
from tonewire.operators.ordering import get_latest_records

# An article's text fields, in concatenation order.
TEXT_FIELDS = ("content", "description", "title")

# Composite key that identifies an article in the archive and defines its input order.
ARTICLE_KEY = ("response_no", "pos")


def flatten_articles(responses: DataFrame) -> DataFrame:
    """Explode each response's ``articles`` into one row per element. A null or empty array produces no rows.

    The output has the response's other columns, followed by the 0-based ``pos``, an ``is_null`` flag for null
    elements, and the article's fields.
    """
    other_cols = [column for column in responses.columns if column != "articles"]
    exploded = responses.select(
        *other_cols, posexplode("articles").alias("pos", "article")
    )
    return exploded.select(
        *other_cols, "pos", col("article").isNull().alias("is_null"), "article.*"
    )


def article_text(null_text: str | None = "null") -> Column:
    """Concatenate the text fields with spaces, or return null for a null article.

    The reports treat a null field as the literal word ``null``. Pass ``null_text=None`` to skip null fields.
    """
    fields = (coalesce(field, lit(null_text)) for field in TEXT_FIELDS)
    return when(~col("is_null"), concat_ws(" ", *fields))


def with_clean_text(articles: DataFrame, null_text: str | None = "null") -> DataFrame:
    """Add ``clean``, the normalized article text used for term matching."""
    return articles.withColumn("clean", normalize_text(article_text(null_text)))


def article_words() -> Column:
    """Tokenize the non-null text fields into lower-case words, preserving their order."""
    return words(concat_ws(" ", *TEXT_FIELDS))


def get_latest_articles(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``url`` and the given columns from the latest record for each non-null URL."""
    records = articles.filter(col("url").isNotNull()).select(
        "url", *ARTICLE_KEY, *columns
    )
    return get_latest_records(records, ["url"], ARTICLE_KEY).drop(*ARTICLE_KEY)
