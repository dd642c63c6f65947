"""Column expressions over word arrays, for per-document processing without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(**columns: Column) -> Column:
    """Expand to the named columns, each computed exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which repeats
    expensive parsing or matching. It never pushes a filter below the generator that produces the column.
    """
    return inline(
        F.array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it inside nested lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(
    array: Column | str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the 0-based positions where ``predicate(element, position)`` is true."""
    positions = transform(
        array, lambda element, pos: when(predicate(element, pos), pos).otherwise(-1)
    )
    return array_remove(positions, -1)


def slice_array(array: Column | str, start: Column, stop: Column) -> Column:
    """Return the elements in the 0-based range ``[start, stop)``, clamped to the array bounds.

    Inside a lambda, ``slice`` copies the whole array on each call. This reads only the elements it returns.
    """
    first = greatest(start, lit(0))
    last = least(stop, size(array)) - 1
    elements = transform(sequence(first, last), lambda pos: get(array, pos))
    return when(first <= last, elements).otherwise(F.array())


def count_occurrences(words: Column | str) -> Column:
    """Count the occurrences of each distinct word, as ``array<struct<word, n>>`` sorted by word."""

    def count_runs(sorted_words: Column) -> Column:
        return _map_runs(
            sorted_words,
            lambda start, stop: struct(
                get(sorted_words, stop - 1).alias("word"),
                (stop - start).cast("bigint").alias("n"),
            ),
        )

    return bind(sort_array(words), count_runs)


def word_positions(words: Column | str) -> Column:
    """Return each distinct word with its ascending 0-based positions, as ``array<struct<word, positions>>``."""

    def group_by_word(sorted_entries: Column) -> Column:
        return _map_runs(
            sorted_entries,
            lambda start, stop: struct(
                sorted_entries[start]["word"].alias("word"),
                slice_array(sorted_entries, start, stop)["at"].alias("positions"),
            ),
            key=lambda entry: entry["word"],
        )

    entries = transform(
        words, lambda word, pos: struct(word.alias("word"), pos.alias("at"))
    )
    return bind(sort_array(entries), group_by_word)


def ngram_at(words: Column | str, word: Column, pos: Column, length: int) -> Column:
    """Join ``length`` words with spaces, starting with ``word`` at ``pos``. Return null if too few words remain."""
    suffix_parts = (
        part
        for offset in range(1, length)
        for part in (lit(" "), get(words, pos + offset))
    )
    return concat(word, *suffix_parts)


def bigrams(words: Column) -> Column:
    """Return each pair of consecutive words, joined by a space."""
    pairs = bind(
        words,
        lambda tokens: transform(
            tokens, lambda word, pos: ngram_at(tokens, word, pos, 2)
        ),
    )
    return array_compact(pairs)


def _map_runs(
    sorted_array: Column,
    map_fn: Callable[[Column, Column], Column],
    key: Callable[[Column], Column] = lambda element: element,
) -> Column:
    """Apply ``map_fn(start, stop)`` to each run of equal keys in a sorted array."""

    def mark_run_end(element: Column, pos: Column) -> Column:
        return when(
            key(element).eqNullSafe(key(get(sorted_array, pos + 1))), 0
        ).otherwise(pos + 1)

    def apply_to_runs(stops: Column) -> Column:
        return transform(
            stops,
            lambda stop, run_index: map_fn(
                coalesce(get(stops, run_index - 1), lit(0)), stop
            ),
        )

    return bind(array_remove(transform(sorted_array, mark_run_end), 0), apply_to_runs)
