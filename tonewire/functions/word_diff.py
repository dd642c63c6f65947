"""A UDTF that computes word-level diffs of a record's text fields."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_EDITS_SCHEMA = pa.schema(
    {
        "field": pa.string(),
        "words_removed": pa.int64(),
        "words_added": pa.int64(),
        "edits": pa.string(),
    }
)

# Myers' algorithm is quadratic in the edit distance, so above this limit the texts are split in two first.
_FEW_EDITS = 64
_STRIP_WORDS = 8192


def field_edits(pairs: DataFrame) -> DataFrame:
    """Replace ``old`` and ``new``, two structs of strings, with one row per changed ``field``.

    ``edits`` is a shortest edit script that marks each word as unchanged (=), removed (-) or added (+), with counts in
    ``words_removed`` and ``words_added``. Words are split on ASCII whitespace. A null string has no words but differs
    from an empty string, and a null struct is treated as having all null fields.
    """
    return make_edits_udtf(pairs.drop("old", "new").schema)(pairs.asTable())


def make_edits_udtf(passthrough_schema: StructType) -> UserDefinedTableFunction:
    """Build the ``field_edits`` UDTF for the given passthrough columns. It can be registered for use in SQL."""
    names = passthrough_schema.names

    @arrow_udtf(
        returnType=StructType(
            [*passthrough_schema, *from_arrow_schema(_EDITS_SCHEMA)]
        ).toNullable()
    )
    class FieldEdits:
        def eval(self, pairs: pa.RecordBatch) -> Iterator[pa.Table]:
            row_indices, diffs = [], []
            for row_index, (old, new) in enumerate(zip(pairs["old"], pairs["new"])):
                old, new = old.as_py() or {}, new.as_py() or {}
                for field in (
                    field for field in old | new if old.get(field) != new.get(field)
                ):
                    old_words, new_words = (
                        _WORD_PATTERN.findall(record.get(field) or "")
                        for record in (old, new)
                    )
                    script = edit_script(old_words, new_words)
                    row = (
                        field,
                        len(script) - len(new_words),
                        len(script) - len(old_words),
                        " ".join(script),
                    )
                    row_indices.append(row_index)
                    diffs.append(dict(zip(_EDITS_SCHEMA.names, row)))
            passthrough = pairs.select(names).take(pa.array(row_indices, pa.int64()))
            yield pa.table(
                [
                    *passthrough.columns,
                    *pa.Table.from_pylist(diffs, _EDITS_SCHEMA).columns,
                ],
                [*names, *_EDITS_SCHEMA.names],
            )

    return FieldEdits


def edit_script(old: list[str], new: list[str]) -> list[str]:
    """Return a shortest edit script from ``old`` to ``new``. Unchanged words form a longest common subsequence (LCS)."""
    if set(old).isdisjoint(new):
        return [f"-{word}" for word in old] + [f"+{word}" for word in new]
    if len(old) == 1:
        match_index = new.index(old[0])
        return [("=" if i == match_index else "+") + word for i, word in enumerate(new)]
    if script := _myers_diff(old, new):
        return script
    # Hirschberg's algorithm: halve the old text and split the new text where the combined LCS length is largest.
    mid = len(old) // 2
    prefix_lcs = _lcs_lengths(old[:mid], new)
    suffix_lcs = _lcs_lengths(old[mid:][::-1], new[::-1])
    split = max(range(len(new) + 1), key=lambda i: prefix_lcs[i] + suffix_lcs[-1 - i])
    return edit_script(old[:mid], new[:split]) + edit_script(old[mid:], new[split:])


def _myers_diff(old: list[str], new: list[str]) -> list[str] | None:
    """Run Myers' greedy diff, tracking the furthest-reaching path per diagonal. Return None above the edit limit."""
    paths = {0: (0, ())}
    for _ in range(_FEW_EDITS + 1):
        next_paths = {}
        for diagonal, (start, hunks) in paths.items():
            old_pos = start
            limit = min(len(old), len(new) + diagonal)
            while old_pos < limit and old[old_pos] == new[old_pos - diagonal]:
                old_pos += 1
            hunks, new_pos = (*hunks, ("=", old, start, old_pos)), old_pos - diagonal
            if old_pos == len(old) and new_pos == len(new):
                return [
                    op + word for op, words, lo, hi in hunks for word in words[lo:hi]
                ]
            if (
                old_pos < len(old)
                and next_paths.get(diagonal + 1, (-1,))[0] < old_pos + 1
            ):
                next_paths[diagonal + 1] = old_pos + 1, (
                    *hunks,
                    ("-", old, old_pos, old_pos + 1),
                )
            if new_pos < len(new) and next_paths.get(diagonal - 1, (-1,))[0] < old_pos:
                next_paths[diagonal - 1] = old_pos, (
                    *hunks,
                    ("+", new, new_pos, new_pos + 1),
                )
        paths = next_paths
    return None


def _lcs_lengths(old: list[str], new: list[str]) -> list[int]:
    """Return the LCS length of ``old`` and each prefix of ``new``, using bit-parallel dynamic programming."""
    carries, increments = [0] * len(old), []
    for start in range(0, len(new), _STRIP_WORDS):
        strip, match_masks = new[start : start + _STRIP_WORDS], defaultdict(int)
        for i, word in enumerate(strip):
            match_masks[word] |= 1 << i
        row = full_mask = (1 << len(strip)) - 1
        for i, word in enumerate(old):
            matched = row & match_masks.get(word, 0)
            total = row + matched + carries[i]
            row, carries[i] = (total | row - matched) & full_mask, total >> len(strip)
        increments += (bit == "0" for bit in reversed(f"{row:0{len(strip)}b}"))
    return list(accumulate(increments, initial=0))
