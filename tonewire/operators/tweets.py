"""Deduplicate tweet deliveries, extract mentions and links, and derive labels from human annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, size

from tonewire.functions.text import links, normalize_text
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.ordering import get_latest_records
from tonewire.operators.sentiment import label_posts, score_or_null, score_posts
from tonewire.operators.watchlist import Watchlist


def get_latest_tweets(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``tweet_id``, ``row_no`` and the given columns from each tweet's latest delivery."""
    return get_latest_records(
        deliveries.select("tweet_id", "row_no", *columns), ["tweet_id"], ["row_no"]
    )


def get_latest_scores(
    deliveries: DataFrame, lexicon: Lexicon, *columns: Column | str
) -> DataFrame:
    """Like ``get_latest_tweets``, but add a ``score`` that is null for tweets with no tokens.

    Scoring runs before deduplication: scoring the few superseded deliveries is cheaper than shuffling all the text.
    """
    return get_latest_tweets(
        score_posts(deliveries, lexicon), score_or_null(), *columns
    )


def label_mentions(
    deliveries: DataFrame, lexicon: Lexicon, watchlist: Watchlist
) -> DataFrame:
    """Return one scored row per delivery and ``term`` found in its normalized text.

    Deliveries with no tokens or no matching terms are dropped before scoring.
    """
    matched = watchlist.find(deliveries, normalize_text("text")).filter(
        size("terms") > 0
    )
    return (
        label_posts(matched, lexicon).withColumn("term", explode("terms")).drop("terms")
    )


def label_links(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one scored row per delivery and distinct ``url`` in its text, dropping deliveries with no tokens."""
    labelled = label_posts(deliveries.filter(col("text").contains("http")), lexicon)
    return labelled.withColumn("url", explode(array_distinct(links("text"))))


def get_unanimous_labels(judgements: DataFrame) -> DataFrame:
    """Return ``(tweet_id, label)`` for tweets on which all raters agree, ignoring null labels."""
    label_bounds = judgements.groupBy("tweet_id").agg(
        F.min("label").alias("label"), F.max("label").alias("last")
    )
    return label_bounds.filter(col("label") == col("last")).drop("last")


def is_held_out(id_col: str = "tweet_id") -> Column:
    """Return whether a labelled tweet is in the fixed 20% test split, which is never used for training."""
    return col(id_col) % 5 == 0
