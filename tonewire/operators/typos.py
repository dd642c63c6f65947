"""Find words that are one edit away from the entries of a list, using an equi-join on wildcard patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    overlay,
    reverse,
    sequence,
    substr,
    when,
)

from tonewire.operators.joins import lookup
from tonewire.sources.storage import stage

# Represents any single character in a pattern. Words never contain it.
_WILDCARD = " "


def find_typo_matches(vocabulary: DataFrame, entries: DataFrame) -> DataFrame:
    """Match vocabulary rows, which must be unique by ``word``, to each ``entry`` that is one edit away.

    An edit is an insertion, deletion, substitution or adjacent transposition. Entries are indexed by their single-edit
    patterns, with a wildcard for the new character. Each word probes the index as is and with a wildcard at each
    position. Matches are exact and need no verification, and the probe count is independent of alphabet and list size.
    """
    entry = col("entry")
    word = col("word")
    pos = col("at")
    wildcard = lit(_WILDCARD)
    transposed = reverse(substr(entry, pos, lit(2)))
    edits = (wildcard, 0), (wildcard, 1), (lit(""), 1), (transposed, 2)
    patterns = explode(
        array(
            *(
                overlay(entry, replacement, pos, lit(length))
                for replacement, length in edits
            )
        )
    )
    entry_positions = entries.select(
        "entry", _explode_positions(1, F.length(entry) + 1)
    )
    pattern_index = stage(
        entry_positions.select(patterns.alias("pattern"), "entry").distinct()
    )

    candidates = vocabulary.filter(
        F.length(word) <= pattern_index.agg(F.max(F.length("pattern"))).scalar()
    )
    pattern = when(pos == 0, word).otherwise(overlay(word, wildcard, pos, lit(1)))
    probes = (
        candidates.select("*", _explode_positions(0, F.length(word)))
        .withColumn("pattern", pattern)
        .drop("at")
    )
    return (
        lookup(probes, pattern_index, "pattern")
        .filter(word != entry)
        .select("entry", *vocabulary.columns)
        .distinct()
    )


def _explode_positions(first: int, last: Column) -> Column:
    return explode(sequence(lit(first), last)).alias("at")
