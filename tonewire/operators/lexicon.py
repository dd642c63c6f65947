"""Sentiment lexicon for matching texts against positive and negative word lists."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tonewire.functions.arrays import evaluate_once
from tonewire.operators.joins import aggregate_lookup_matches, collect_if_small
from tonewire.operators.ordering import get_latest_records
from tonewire.sources.files import read_word_list

SIDES = ("positive", "negative")

_LINE_SCHEMA = StructType().add("line", "string")


class Lexicon:
    """A sentiment lexicon, stored in ``entries`` as ``(side, word)`` rows that may contain duplicates.

    Matching is exact, and a word listed on both sides counts for both. A typical lexicon is inlined
    in the query plan as two hash sets, so matching needs no shuffle and works on streams. A lexicon that
    exceeds ``spark.tonewire.inlineEntries`` falls back to a join, with the same results.
    """

    def __init__(self, entries: DataFrame):
        trimmed_df = entries.select("side", trim("word").alias("word"))
        self.entries = trimmed_df.filter(col("word") != "")

    @classmethod
    def from_lines(cls, positive: DataFrame, negative: DataFrame) -> Lexicon:
        """Build a lexicon from two DataFrames with a ``line`` column, trimming lines and dropping blank ones."""
        positive_entries, negative_entries = (
            lines.select(lit(side).alias("side"), col("line").alias("word"))
            for side, lines in zip(SIDES, (positive, negative))
        )
        return cls(positive_entries.unionByName(negative_entries))

    @classmethod
    def from_files(
        cls, spark: SparkSession, positive_path: str, negative_path: str
    ) -> Lexicon:
        """Load a lexicon from two text files, or directories of text files, with one word per line."""
        return cls.from_lines(
            read_word_list(spark, positive_path), read_word_list(spark, negative_path)
        )

    @classmethod
    def from_words(
        cls, spark: SparkSession, positive: Iterable[str], negative: Iterable[str]
    ) -> Lexicon:
        """Build a lexicon from two Python iterables of words."""
        tables = (pa.table({"line": list(words)}) for words in (positive, negative))
        return cls.from_lines(
            *(spark.createDataFrame(table, _LINE_SCHEMA) for table in tables)
        )

    @property
    def is_inline(self) -> bool:
        """Whether the lexicon is inlined in the query plan, making matching a plain projection."""
        return self._inline_sets is not None

    def table(self) -> DataFrame:
        """Return one row per distinct word: ``(word, is_positive, is_negative, line_count)``."""
        side_flags = (
            bool_or(col("side") == side).alias(f"is_{side}") for side in SIDES
        )
        return self.entries.groupBy("word").agg(
            *side_flags, count("*").alias("line_count")
        )

    def match(self, df: DataFrame, words_col: str) -> DataFrame:
        """Add ``positive_words`` and ``negative_words``: the elements of the array ``words_col`` matching each side.

        Order and duplicates are preserved.
        """
        return self._apply(df, words_col, "filter", "words")

    def mark(self, df: DataFrame, words_col: str) -> DataFrame:
        """Add ``positive_marks`` and ``negative_marks``: one boolean per element of the array ``words_col``."""
        return self._apply(df, words_col, "transform", "marks")

    def edited(self, edits: DataFrame) -> Lexicon:
        """Return a new lexicon with an edit log of ``(edit_no, edited_at, side, word, added)`` applied."""
        latest_edits = get_latest_records(
            self._history(edits), ["side", "word"], ["edited_at", "edit_no"]
        )
        return Lexicon(latest_edits.filter("added"))

    def validity(self, edits: DataFrame) -> DataFrame:
        """Return the validity periods of each entry as ``(side, word, valid_from, valid_until)``.

        Periods for the same side and word never overlap. ``valid_until`` is exclusive, and a null bound is unbounded.
        """
        window = Window.partitionBy("side", "word").orderBy("edited_at")
        states = get_latest_records(
            self._history(edits), ["side", "word", "edited_at"], ["edit_no"]
        )
        changes = states.withColumn("was_in", lag("added", default=False).over(window))
        periods = changes.filter(col("added") != col("was_in")).withColumn(
            "valid_until", lead("edited_at").over(window)
        )
        return periods.filter("added").select(
            "side", "word", col("edited_at").alias("valid_from"), "valid_until"
        )

    def _history(self, edits: DataFrame) -> DataFrame:
        """Union the valid edits with the current entries, treated as initial additions with a null timestamp."""
        initial_entries = self.entries.withColumns(
            {"edit_no": lit(0).cast("bigint"), "added": lit(True)}
        )
        valid_edits = edits.withColumn("word", trim("word")).filter(
            col("side").isin(*SIDES) & (col("word") != "")
        )
        return valid_edits.unionByName(initial_entries, allowMissingColumns=True)

    @cached_property
    def _inline_sets(self) -> dict[str, str] | None:
        """Each side's words as a list of SQL literals, or None if the lexicon is too large to inline.

        Passing a single string to the JVM is much faster than calling ``isin``.
        """
        entries = collect_if_small(self.entries)
        if entries is None:
            return None
        words_by_side = {
            side: sorted({word for entry_side, word in entries if entry_side == side})
            for side in SIDES
        }
        return {
            side: ",".join(map(_quote_sql_string, words_by_side[side]))
            for side in SIDES
        }

    def _apply(
        self, df: DataFrame, words_col: str, array_fn: str, suffix: str
    ) -> DataFrame:
        """Apply a higher-order array function to ``words_col`` once per side, with a membership test as its lambda."""
        if self.is_inline:
            source_df = df
            predicates = {
                side: f"w IN ({literals})" if literals else "false"
                for side, literals in self._inline_sets.items()
            }
        else:
            aggregates = {f"_{side}": _collect_side_words(side) for side in SIDES}
            source_df = aggregate_lookup_matches(
                df, col(words_col), self.entries.distinct(), "word", **aggregates
            )
            predicates = {
                side: f"coalesce(array_contains(_{side}, w), false)" for side in SIDES
            }
        new_columns = {
            f"{side}_{suffix}": expr(
                f"{array_fn}(`{words_col}`, w -> {predicates[side]})"
            )
            for side in SIDES
        }
        return source_df.select(*df.columns, evaluate_once(**new_columns))


def _collect_side_words(side: str) -> Column:
    return collect_list(when(col("side") == side, col("word")))


def _quote_sql_string(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
