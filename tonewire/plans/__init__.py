"""Batch jobs. Apart from the file reports, each takes ``(spark, data_dir)`` and returns a DataFrame."""

from tonewire.plans import (
    attention,
    audiences,
    corrections,
    estimates,
    feed_profile,
    incremental,
    ingest,
    lexicon_review,
    networks,
    raters,
    reports,
    score_store,
    scoring,
    search,
    stories,
    terms,
    trends,
    vocabulary,
    word_index,
)

__all__ = [
    "attention",
    "audiences",
    "corrections",
    "estimates",
    "feed_profile",
    "incremental",
    "ingest",
    "lexicon_review",
    "networks",
    "raters",
    "reports",
    "score_store",
    "scoring",
    "search",
    "stories",
    "terms",
    "trends",
    "vocabulary",
    "word_index",
]
