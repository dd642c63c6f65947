"""Multi-pattern text search against a watchlist of words and phrases."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    contains,
    explode,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
)

from tonewire.functions.arrays import literal_array, evaluate_once
from tonewire.functions.text import pad_words, split_words
from tonewire.operators.joins import aggregate_lookup_matches, lookup, collect_if_small
from tonewire.sources.storage import checkpoint

# Up to this many terms, a per-term substring search in the JVM is faster than an Arrow UDF.
_SMALL_WATCHLIST_TERMS = 32

# Maximum length of the byte n-grams used as join keys when the watchlist is too large to inline.
_NGRAM_BYTES = 8


def clean_term(term: Column | str) -> Column:
    """Trim and lowercase a search term, with no other normalization."""
    return lower(trim(term))


class Watchlist:
    """Search terms, given as rows of a non-null ``term_pos`` and a ``term``. Null and blank terms are dropped.

    The search strategy depends on the list size: a substring test per term for small lists, one Aho-Corasick
    pass per text up to ``spark.tonewire.inlineEntries`` terms, and an equi-join beyond that. None of them
    cross joins texts with terms.
    """

    def __init__(self, entries: DataFrame):
        cleaned = entries.select(
            col("term_pos").cast("bigint"), clean_term("term").alias("term")
        )
        self.entries = cleaned.filter(col("term") != "")

    @classmethod
    def from_terms(cls, spark: SparkSession, terms: Iterable[str]) -> Watchlist:
        """Build a watchlist from Python strings. A blank term is a caller error and raises ``ValueError``."""
        terms = list(terms)
        if not all(term and term.strip(" ") for term in terms):
            raise ValueError(f"Search terms must not be blank: {terms!r}")
        columns = {
            "term_pos": pa.array(range(len(terms)), pa.int64()),
            "term": pa.array(terms, pa.string()),
        }
        return cls(spark.createDataFrame(pa.table(columns)))

    @property
    def is_inline(self) -> bool:
        """Whether the terms are inlined, so that searching is a projection with no join."""
        return self._inline_terms is not None

    def terms(self) -> DataFrame:
        """Return ``(term, term_pos)`` for each distinct term, keeping its first position in the list."""
        return self.entries.groupBy("term").agg(F.min("term_pos").alias("term_pos"))

    def find(
        self, df: DataFrame, clean_text: Column, whole_words: bool = False
    ) -> DataFrame:
        """Add ``terms``: the distinct terms found in ``clean_text``. Null text yields an empty array."""
        text = pad_words(clean_text) if whole_words else clean_text
        text_df = df.withColumn("_text", coalesce(text, lit("")))
        if not self.is_inline:
            text_df = self._with_candidates(text_df, whole_words)
            matches = _filter_contained_terms(
                coalesce("_candidates", array()), whole_words
            )
        elif len(self._inline_terms) <= _SMALL_WATCHLIST_TERMS:
            text_df = text_df.select(*df.columns, evaluate_once(_text=col("_text")))
            matches = _filter_contained_terms(
                literal_array(self._inline_terms, "string"), whole_words
            )
        else:
            matches = _make_automaton_udf(self._inline_terms, whole_words)("_text")
        return text_df.select(*df.columns, evaluate_once(terms=matches))

    @cached_property
    def _inline_terms(self) -> list[str] | None:
        entries = collect_if_small(self.entries.select("term"))
        return None if entries is None else sorted({term for (term,) in entries})

    def _with_candidates(self, text_df: DataFrame, whole_words: bool) -> DataFrame:
        """Add ``_candidates``: the terms whose anchor (longest word) equals or is a substring of a word in the text."""
        words = split_words("_text")
        by_length = transform(
            split("term", " "), lambda part: struct(length(part), part.alias("part"))
        )
        anchors = self.terms().select(
            "term", array_max(by_length)["part"].alias("anchor")
        )
        if not whole_words:
            anchors = _expand_anchors(
                text_df.select(explode(words).alias("word")).distinct(), anchors
            )
        return aggregate_lookup_matches(
            text_df,
            words,
            checkpoint(anchors),
            "anchor",
            _candidates=collect_set("term"),
        )


def _expand_anchors(vocabulary: DataFrame, anchors: DataFrame) -> DataFrame:
    """Replace each term's ``anchor`` with every vocabulary word that contains it.

    Words are split into byte n-grams and joined to the anchor prefixes, once per distinct word rather than per text.
    """
    prefixes = anchors.withColumn(
        "piece", substring(col("anchor").cast("binary"), 1, _NGRAM_BYTES)
    )
    (lengths,) = prefixes.agg(collect_set(length("piece"))).first()
    ngrams = (
        checkpoint(vocabulary)
        .withColumn("length", explode(literal_array(lengths, "int")))
        .withColumn("at", explode(sequence(lit(1), octet_length("word"))))
        .filter(col("at") + col("length") - 1 <= octet_length("word"))
        .select(
            "word", substr(col("word").cast("binary"), "at", "length").alias("piece")
        )
    )
    matches = lookup(ngrams, prefixes, "piece").filter(contains("word", "anchor"))
    return matches.select("term", col("word").alias("anchor")).distinct()


def _filter_contained_terms(terms: Column, whole_words: bool) -> Column:
    return F.filter(
        terms, lambda term: contains("_text", pad_words(term) if whole_words else term)
    )


def _make_automaton_udf(terms: Sequence[str], whole_words: bool):
    """Build an Aho-Corasick Arrow UDF whose search cost depends on text length, not on the number of terms."""
    term_by_pattern = {
        f" {term.replace(' ', '  ')} " if whole_words else term: term for term in terms
    }

    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, term in term_by_pattern.items():
            automaton.add_word(pattern, term)
        automaton.make_automaton()
        for texts in batches:
            matches = [
                sorted({term for _, term in automaton.iter(text)})
                for text in texts.to_pylist()
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    return find_terms
