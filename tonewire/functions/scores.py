"""Expressions for polarity and inverse document frequency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    log10,
    size,
    try_divide,
    try_mod,
    when,
)

POSITIVE, NEGATIVE, NEUTRAL = POLARITIES = ("Positive", "Negative", "Neutral")
POLARITY_COLUMNS = [label.lower() for label in POLARITIES]


def polarity(score: Column, words: Column | str | None = None) -> Column:
    """Return the polarity label for a score, or null if ``words`` is given and empty."""
    label = (
        when(score > 0, POSITIVE).when(score < 0, NEGATIVE).when(score == 0, NEUTRAL)
    )
    return label if words is None else when(size(words) > 0, label)


def polarity_counts(score_col: str = "score") -> list[Column]:
    """Return the ``positive``, ``negative`` and ``neutral`` aggregates, which count rows by the sign of their score."""
    score = col(score_col)
    conditions = (score > 0, score < 0, score == 0)
    return [
        count_if(condition).alias(name)
        for name, condition in zip(POLARITY_COLUMNS, conditions)
    ]


def document_ratio(total_docs: Column, doc_freq: Column, exact: bool = False) -> Column:
    """Return ``total_docs / doc_freq``, truncated to a whole number unless ``exact``, or null if ``doc_freq`` is 0."""
    if exact:
        return try_divide(total_docs, doc_freq)
    return try_divide(total_docs - try_mod(total_docs, doc_freq), doc_freq)


def idf(total_docs: Column, doc_freq: Column, exact: bool = False) -> Column:
    """Return the base-10 logarithm of the document ratio, truncated to two decimals unless ``exact``."""
    log_ratio = log10(document_ratio(total_docs, doc_freq, exact))
    return log_ratio if exact else floor(log_ratio * 100) / 100


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimals so that floating-point error does not affect ties or thresholds."""
    return F.round(score, 9)
