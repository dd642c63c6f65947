"""Spelling variant grouping: find words at edit distance 1 and map rare variants to their canonical form.

Characters are hashed to a small alphabet. This keeps the full one-edit neighbourhood of a reduced word small
regardless of the original alphabet, and every single edit of the word reduces to a member of that neighbourhood.
Neighbourhoods are joined to the reduced vocabulary, and the candidate pairs are verified on the original words.

Many words can share a reduced word, forming a hot bucket. Hot buckets are never cross-joined. Their words are
rehashed with a larger alphabet until no hot bucket remains, which bounds the number of candidates per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tonewire.llm import arrays
from tonewire.llm.tasks import (
    Columns,
    compute_text_metrics,
    iter_text_batches,
    with_struct_fields,
)
from tonewire.operators.graphs import find_roots
from tonewire.operators.joins import lookup
from tonewire.sources.storage import scratch, stage

# Regex character class contents: the ASCII letters and the Latin-1 block from À to ÿ.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REDUCED_WORD_SCHEMA = "reduced binary, key bigint"

# A reduced word's key is a polynomial hash with an odd base, so it can be updated in constant time per edit.
_HASH_BASE = arrays.GOLDEN_GAMMA
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lower-cased."""
    tokens = regexp_extract_all(
        col("text").cast("string"), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    is_ascii = length("run") == octet_length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Group spelling variants, returning ``(word, form, root, n, n_near, form_n)`` from one ``word`` per occurrence.

    Only words with at least ``min_length`` code points and ``n >= min_count`` occurrences are included. ``n_near``
    counts a word's neighbours at Levenshtein distance 1, measured in code points. The most frequent neighbour (ties
    broken by code point order) is its ``form`` if it occurs ``form_n >= ratio * n`` times; otherwise both are null.
    ``root`` is the end of the chain of ``form`` links, or the word itself if it has no form.

    Null words are skipped, duplicate rows are counted, other columns are ignored, and empty input returns no
    rows. Words of any length are compared in full.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variant, or following the forms might never end."
        )
    word = col("word").cast("string")
    counts = (
        occurrences.filter(length(word) >= min_length)
        .groupBy(word.alias("word"))
        .agg(count("*").alias("n"))
    )
    with scratch(occurrences.sparkSession) as persist:
        vocabulary = persist(counts.filter(col("n") >= min_count))
        pairs = find_one_edit_pairs(vocabulary).join(
            vocabulary.toDF("other", "other_n"), "other"
        )
        most_frequent = F.min(struct(-col("other_n"), "other", "other_n")).alias("best")
        stats = vocabulary.join(
            pairs.groupBy("word").agg(count("*").alias("n_near"), most_frequent),
            "word",
            "left",
        )
        form = when(col("best.other_n") >= ratio * col("n"), col("best"))
        forms = persist(
            stats.withColumns(
                {"form": form["other"], "form_n": form["other_n"]}
            ).fillna(0, ["n_near"])
        )
        roots = find_roots(forms.select("word", "form").dropna().toDF("node", "parent"))
        joined = forms.join(roots, col("word") == col("node"), "left")
        return stage(
            joined.select(
                "word",
                "form",
                coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def find_one_edit_pairs(
    vocabulary: DataFrame, symbols: int = 6, crowd: int = 128
) -> DataFrame:
    """Return ``(word, other)`` for all pairs of distinct ``word`` values at edit distance 1, in both directions.

    ``symbols`` is the size of the reduced alphabet, and a reduced word shared by more than ``crowd`` words is a hot
    bucket. Both only affect performance: more symbols mean larger neighbourhoods but fewer false positives.
    """
    if symbols < 2 or crowd < 1:
        raise ValueError(
            "Telling words apart takes at least two symbols, and room for one word."
        )
    words = vocabulary.select("word").dropna()
    pair_dfs = []
    with scratch(vocabulary.sparkSession) as persist:
        while not pair_dfs or not words.isEmpty():
            pairs, words = _find_pairs_outside_hot_buckets(
                words, symbols, crowd, persist
            )
            pair_dfs.append(pairs)
            symbols = 4 * symbols + 1
        return stage(reduce(DataFrame.union, pair_dfs).distinct())


def _find_pairs_outside_hot_buckets(
    words: DataFrame,
    symbols: int,
    crowd: int,
    persist: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the one-edit pairs with at least one word outside the hot buckets, and the words in hot buckets."""
    hashed = persist(
        with_struct_fields(words, _reduce_alphabet(symbols), _REDUCED_WORD_SCHEMA)
    )
    reduced = persist(
        hashed.groupBy("reduced", "key").agg((count("*") > crowd).alias("in_crowd"))
    )
    flagged = lookup(
        hashed, reduced.filter("in_crowd").drop("key"), "reduced", "left"
    ).fillna(False)
    buckets = persist(
        flagged.filter("NOT in_crowd")
        .groupBy(col("key").alias("near"))
        .agg(collect_list("word"))
    )

    def generate_neighbours(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in (
            chunk for batch in batches for chunk in iter_text_batches(batch["reduced"])
        ):
            for keys, edited in generate_edit_neighbourhoods(
                *arrays.unpack(packed, np.min_scalar_type(symbols)), symbols
            ):
                yield pa.record_batch(
                    {"key": keys.view(np.int64), "near": edited.view(np.int64)}
                )

    neighbours = reduced.select("reduced").mapInArrow(
        generate_neighbours, "key bigint, near bigint"
    )
    matches = lookup(neighbours, buckets.toDF("near", "others"), "near").drop("near")
    candidates = lookup(
        flagged.drop("reduced"), matches, "key", small=False
    ).withColumn("other", explode("others"))
    pairs = candidates.filter(levenshtein("word", "other", 1) == 1)
    # Words in hot buckets are excluded from the lookup side, so they emit their pairs in both directions.
    swapped = struct(col("other").alias("word"), col("word").alias("other"))
    directed_pairs = F.slice(
        array(struct("word", "other"), swapped), 1, col("in_crowd").cast("int") + 1
    )
    return pairs.select(inline(directed_pairs)), flagged.filter("in_crowd").select(
        "word"
    )


def generate_edit_neighbourhoods(
    reduced: np.ndarray, offsets: np.ndarray, symbols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each word's key with the key of every word within one edit, over the alphabet 1 to ``symbols``.

    To avoid duplicates, only the first of a run of equal symbols is deleted, and that symbol is only inserted before it.
    """
    # A trailing 0 sentinel leaves the key unchanged and provides an insertion point after the last symbol.
    reduced, offsets = np.insert(reduced, offsets[1:], 0), offsets + np.arange(
        len(offsets)
    )
    powers = _positional_powers(offsets)
    word_ids = arrays.owners(offsets)
    terms = reduced * powers
    prefix_sums = np.cumsum(terms) - terms
    prefixes = prefix_sums - prefix_sums[offsets[word_ids]]
    keys = arrays.list_sums(terms, offsets)[word_ids]
    suffixes = keys - prefixes
    is_symbol = reduced != 0
    previous = np.roll(reduced, 1)

    def iter_edits() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield ~is_symbol, keys
        yield is_symbol & (reduced != previous), prefixes + (
            suffixes - terms
        ) * _HASH_BASE_INVERSE
        for symbol in range(1, symbols + 1):
            yield is_symbol & (reduced != symbol), keys - terms + powers * symbol
            yield previous != symbol, prefixes + powers * symbol + suffixes * _HASH_BASE

    return ((keys[mask], edited[mask]) for mask, edited in iter_edits())


def _reduce_alphabet(symbols: int) -> Column:
    """Hash each code point of ``word`` to one of ``symbols`` values, returning the reduced word and its key."""

    def reduce_batch(words: pa.Array) -> Columns:
        code_points = np.frombuffer(
            arrays.unpack(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = arrays.lengths_to_offsets(
            pc.utf8_length(words.cast(pa.string())).to_numpy()
        )
        reduced = (code_points % symbols + 1).astype(np.min_scalar_type(symbols))
        keys = arrays.list_sums(reduced * _positional_powers(offsets), offsets)
        return {"reduced": arrays.pack(reduced, offsets), "key": keys.view(np.int64)}

    return compute_text_metrics(
        reduce_batch, _REDUCED_WORD_SCHEMA, make_valid_utf8("word")
    )


def _positional_powers(offsets: np.ndarray) -> np.ndarray:
    """Return the hash base raised to each symbol's 1-based position within its word."""
    lengths = np.diff(offsets)
    return np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE))[
        arrays.ranges(0, lengths)
    ]
