"""Column expressions for text cleaning, tokenization and counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)

# Patterns for word separators, retweet markers, URLs and hashtags. The "class" marker matches from any
# capital R or T to the end of its word; the "keyword" marker matches only the word RT.
NON_LETTERS = "[^A-Za-z]+"
RETWEET_MARKERS = {"class": r"[RT][^\s]+", "keyword": r"\bRT\b"}
LINK_PATTERN = r"https?://\S+"
HASHTAG_PATTERN = "#([A-Za-z0-9_]+)"

# Matches the first letter of a word that the "class" marker does not remove entirely.
_TOKEN_START = "(?<![A-Za-z])(?:[A-QSU-Za-z]|[RT](?![A-Za-z]))"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return ~coalesce(regexp_like(text, lit(r"\S")), lit(False))


def links(text: Column | str) -> Column:
    """Extract all URLs from the text, including duplicates."""
    return regexp_extract_all(text, lit(LINK_PATTERN), 0)


def strip_links(text: Column | str) -> Column:
    """Replace each URL with a space."""
    return regexp_replace(text, LINK_PATTERN, " ")


def hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags, lowercased and without the leading ``#``."""
    tags = regexp_extract_all(text, lit(HASHTAG_PATTERN), 1)
    return array_distinct(transform(tags, lambda tag: lower(tag)))


def clean_text(text: Column | str, separators: str = NON_LETTERS) -> Column:
    """Replace each run of separators with a single space. The result is not trimmed."""
    return regexp_replace(text, separators, " ")


def strip_retweet(cleaned_text: Column | str, marker: str = "class") -> Column:
    """Replace each retweet marker in cleaned text with a space."""
    return regexp_replace(cleaned_text, RETWEET_MARKERS[marker], " ")


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII letters and single spaces for term matching."""
    return clean_text(lower(text))


def split_words(cleaned_text: Column | str) -> Column:
    """Split cleaned text on spaces. Null text returns an empty array."""
    return array_remove(split(coalesce(cleaned_text, lit("")), " "), "")


def words(text: Column | str) -> Column:
    """Tokenize raw text into lowercase runs of ASCII letters. Null text returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit("[a-z]+"), 0)


def unicode_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda word: lower(word)
    )


def has_tokens(text: Column | str) -> Column:
    """Check whether a post has at least one token under the default rules.

    The match stops at the first token, so this can filter a scan without tokenizing the text twice.
    """
    return regexp_like(text, lit(_TOKEN_START))


def word_count(cleaned_text: Column | str, exact: bool = False) -> Column:
    """Count the words in cleaned text.

    By default a leading space counts as an extra word, as in the reports; ``exact`` counts actual words only.
    """
    trimmed = trim(cleaned_text) if exact else rtrim(cleaned_text)
    return (
        when(trimmed == "", 0)
        .otherwise(occurrences(trimmed, lit(" ")) + 1)
        .cast("bigint")
    )


def occurrences(text: Column | str, substring: Column | str) -> Column:
    """Count non-overlapping occurrences of a non-empty substring, scanning left to right."""
    removed_bytes = octet_length(text) - octet_length(replace(text, substring, lit("")))
    return (removed_bytes / octet_length(substring)).cast("bigint")


def pad_words(cleaned_text: Column | str) -> Column:
    """Pad every word in cleaned text with its own leading and trailing space.

    A substring search for a padded term in padded text matches whole words only, and adjacent
    matches do not overlap on a shared space.
    """
    return concat(lit(" "), replace(cleaned_text, lit(" "), lit("  ")), lit(" "))
