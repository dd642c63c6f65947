"""Collocation mining: extract strongly associated word n-grams for each language.

Texts are tokenized once and stored as sequences of word frequency ranks. ``pair_tiles`` counts adjacent rank pairs.
The frequent pairs are then ranked and the sequences are re-encoded with those ranks, so each counting pass yields
phrases that are one word longer. An infrequent word or phrase cannot be part of a frequent longer one, so it is
replaced by a gap and the counts stay exact. Words are compared by exact spelling, and the vocabulary does not have
to fit in a single process.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tonewire.llm import arrays
from tonewire.llm.blocks import KeyLookup, block_bytes, with_values
from tonewire.llm.pair_tiles import Tiling, frequent_pairs, pair_starts
from tonewire.llm.tasks import iter_text_batches
from tonewire.llm.words import TokenizedTexts, build_normalization_table
from tonewire.operators.joins import fits_broadcast, lookup
from tonewire.operators.ordering import number_rows, top_per_group
from tonewire.settings import get_shuffle_partitions
from tonewire.sources.storage import scratch, stage

MaterializeFn = Callable[[DataFrame], DataFrame]

# Phrases never span these delimiters. Along with space and tab, they also separate words.
_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_DELIMITER_FOLDING = build_normalization_table(b"[ \t" + _DELIMITERS + b"]")
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS))

_ENCODED_SCHEMA = (
    "lang binary, n bigint, words array<binary>, counts array<bigint>, codes binary"
)
_SEQUENCES_SCHEMA = "block bigint, ids binary, tile_pairs array<bigint>"
_SCORE_SCALE = 1_000_000
_TOP_K_FAN_IN = 8


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_share: float = 0.5,
    top: int | None = 2000,
) -> DataFrame:
    """Return the ``top`` phrases per language in ``(lang, text)`` rows as ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces and
    tabs. A candidate is 2 to ``max_words`` consecutive words of a segment that occur ``a >= min_count`` times,
    overlaps included, among the language's ``n`` words. Splitting it in two gives parts that occur ``l`` and ``r``
    times and the exact ``score`` floor(1000000 * a * a / (l * r)). The lowest-scoring split is used, the first on
    ties. A candidate is dropped if a longer one contains it and occurs at least ``nested_share`` times as often.

    Phrases are ranked by score descending, ``a`` descending, then phrase bytes. With ``top=None`` all phrases are
    returned, without ``rank``. A null language becomes ``und``, and null text has no words. Duplicate rows are all
    counted, other columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase needs at least two words and one occurrence.")
    threshold = Fraction(nested_share).limit_denominator(10_000)
    with scratch(docs.sparkSession) as materialize:
        encoded = materialize(_encode_blocks(docs))
        phrases = _frequent_phrases(encoded, max_words, min_count, materialize)
        is_nested = (
            col("extended") * threshold.denominator
            >= col("count") * threshold.numerator
        )
        scored = phrases.filter(~is_nested.eqNullSafe(True)).select(
            "lang",
            array_join("words", " ").alias("phrase"),
            col("count").alias("a"),
            _score_weakest_split(max_words),
        )
        if top is not None:
            scored = _select_top_phrases(scored, top)
        with_totals = lookup(
            scored,
            materialize(encoded.groupBy("lang").agg(F.sum("n").alias("n"))),
            "lang",
        )
        rank_cols = [] if top is None else [col("place").cast("bigint").alias("rank")]
        return stage(
            with_totals.select(
                col("lang").cast("string"),
                *rank_cols,
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
        )


def _select_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Return the top phrases per language, ranked in ``place``. Runs in stages so no task ranks a whole language."""
    order_by = [desc("score"), desc("a"), "phrase"]
    num_buckets = get_shuffle_partitions(scored.sparkSession)
    while num_buckets > 1:
        salted = scored.withColumn("heat", pmod(xxhash64("phrase"), lit(num_buckets)))
        scored = top_per_group(salted, ["lang", "heat"], order_by, top)
        num_buckets = math.ceil(num_buckets / _TOP_K_FAN_IN)
    return top_per_group(scored, ["lang"], order_by, top)


def _encode_blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode texts into single-language blocks of distinct ``words`` and 1-based ``codes``.

    Code 0 marks a segment boundary.
    """
    block_size = block_bytes(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = pc.dictionary_encode(batch["lang"])
            for lang_index, row_indices in arrays.iter_group_indices(
                languages.indices.to_numpy()
            ):
                for texts in iter_text_batches(
                    batch["text"].take(row_indices), block_size
                ):
                    yield pa.record_batch(
                        {
                            "lang": languages.dictionary.slice(lang_index, 1),
                            **_dictionary_encode_words(texts),
                        }
                    )

    lang_col = (
        coalesce(col("lang").cast("string"), lit("und")).cast("binary").alias("lang")
    )
    blocks = docs.select(
        lang_col, col("text").cast("string").cast("binary")
    ).mapInArrow(encode_batches, _ENCODED_SCHEMA)
    return blocks.withColumn("block", monotonically_increasing_id())


def _dictionary_encode_words(texts: pa.Array) -> dict:
    words, (text_bytes, offsets) = TokenizedTexts.of(
        texts, _DELIMITER_FOLDING
    ), arrays.unpack(texts)
    delimiter_positions = np.flatnonzero(_IS_DELIMITER[text_bytes])
    boundaries = np.concatenate(
        [
            delimiter_positions
            + arrays.find_parent_indices(offsets, delimiter_positions)
            + 1,
            words.text_starts,
        ]
    )
    encoded = pc.dictionary_encode(words.spellings())
    codes = encoded.indices.to_numpy()
    return {
        "n": [len(codes)],
        "words": pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        ),
        "counts": [np.bincount(codes)],
        "codes": [
            np.insert(codes + 1, np.searchsorted(words.starts, boundaries), 0).tobytes()
        ],
    }


def _frequent_phrases(
    encoded: DataFrame, max_words: int, min_count: int, materialize: MaterializeFn
) -> DataFrame:
    """Return ``(lang, words, count, heads, tails, extended)`` for every candidate phrase.

    ``heads`` and ``tails`` hold the counts of its prefixes and suffixes, shortest first. ``extended`` is the highest
    count among candidates that extend it by one word, which is also an upper bound for any longer extension.
    """
    # Words contain no spaces, so this join key is unique per (word, lang).
    word_key = concat("word", lit(b" "), "lang").alias("entry")
    exploded = encoded.select(
        "block", "lang", posexplode("words").alias("code", "word"), "counts"
    )
    word_counts = exploded.groupBy("lang", "word").agg(
        F.sum(col("counts")[col("code")]).alias("count")
    )
    vocabulary = _rank_by_count(
        materialize(word_counts.filter(col("count") >= min_count)), materialize
    )
    tiling = Tiling(vocabulary.count())
    ranks = lookup(
        exploded.select("block", "code", word_key),
        vocabulary.select(word_key, "id"),
        "entry",
    )
    sequences = materialize(_words_as_ranks(encoded, ranks, tiling))

    count_cols = (array("count").alias(name) for name in ("heads", "tails"))
    subphrases = vocabulary.select(
        "id", "lang", array(col("word").cast("string")).alias("words"), *count_cols
    )
    phrase_dfs = []
    pairs = materialize(frequent_pairs(sequences, tiling, min_count))
    for _ in range(2, max_words):
        ranked = _rank_by_count(pairs, materialize)
        next_tiling = Tiling(pairs.count())
        sequences = materialize(_pairs_as_ranks(sequences, tiling, ranked, next_tiling))
        tiling = next_tiling
        subphrases = materialize(_merge_phrase_pairs(ranked, subphrases))
        pairs = materialize(frequent_pairs(sequences, tiling, min_count))
        extensions = pairs.select(explode(array("left", "right")).alias("id"), "count")
        phrase_dfs.append(
            subphrases.join(
                extensions.groupBy("id").agg(F.max("count").alias("extended")),
                "id",
                "left",
            ).drop("id")
        )
    longest = _merge_phrase_pairs(pairs, subphrases).withColumn(
        "extended", lit(None).cast("bigint")
    )
    return reduce(DataFrame.unionByName, phrase_dfs, longest)


def _rank_by_count(counts: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Add ``id``, the rank by descending ``count``.

    Ties are broken by hash so that adjacent tokens do not cluster on the diagonal of the pair matrix.
    """
    return materialize(
        number_rows(
            counts.orderBy(desc("count"), xxhash64(*counts.columns), *counts.columns),
            "id",
        )
    )


def _words_as_ranks(encoded: DataFrame, ranks: DataFrame, tiling: Tiling) -> DataFrame:
    """Replace each block-local code with its ``id`` in ``ranks``, or with a gap (0) if it has none."""

    def recode(block: pa.Table, block_ranks: pa.Table) -> pa.Table:
        codes, _ = arrays.unpack(block["codes"], np.int32)
        code_to_id = np.zeros(codes.max() + 1, tiling.id_type)
        code_to_id[block_ranks["code"].to_numpy() + 1] = block_ranks["id"].to_numpy()
        return pa.table({"block": block["block"], **tiling.stored(code_to_id[codes])})

    ranks_by_block = ranks.select(col("block").alias("owner"), "code", "id").groupBy(
        "owner"
    )
    return (
        encoded.select("block", "codes")
        .groupBy("block")
        .cogroup(ranks_by_block)
        .applyInArrow(recode, _SEQUENCES_SCHEMA)
    )


def _pairs_as_ranks(
    sequences: DataFrame, tiling: Tiling, pairs: DataFrame, next_tiling: Tiling
) -> DataFrame:
    """Replace each id with the ``id`` of the frequent pair starting there, or with a gap (0) if there is none."""
    if tiling.ranks >> 32:
        raise ValueError(
            "Over 2**32 phrases of one length cannot be extended by two words: raise min_count."
        )

    def get_block_keys(block: pa.Table) -> np.ndarray:
        ids, _ = arrays.unpack(block["ids"], tiling.id_type)
        starts = pair_starts(ids)
        return _pair_keys(ids[starts], ids[starts + 1])

    def recode(block: pa.Table, lookup_ranks: KeyLookup) -> pa.Table:
        ids, _ = arrays.unpack(block["ids"], tiling.id_type)
        ranks = np.zeros(len(ids), next_tiling.id_type)
        ranks[pair_starts(ids)] = lookup_ranks(get_block_keys(block))
        return pa.table({"block": block["block"], **next_tiling.stored(ranks)})

    @arrow_udf("bigint")
    def key(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_pair_keys(left.to_numpy(), right.to_numpy()).view(np.int64))

    (num_pairs,) = (
        sequences.select(explode("tile_pairs").alias("pairs"))
        .agg(F.sum("pairs"))
        .first()
    )
    num_ranges = 4 * (num_pairs or 0) // block_bytes(sequences.sparkSession) + 1
    ranks = pairs.select(key("left", "right"), "id")
    return with_values(
        sequences.select("block", "ids"),
        num_ranges,
        get_block_keys,
        ranks,
        recode,
        _SEQUENCES_SCHEMA,
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed, collision-free key for each pair."""
    return arrays.mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))


def _merge_phrase_pairs(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Merge each pair of n-grams, which overlap in all but one word, into an (n + 1)-gram."""
    can_broadcast = fits_broadcast(subphrases)
    count_array = array("count")
    prefixes = subphrases.select(col("id").alias("left"), "lang", "words", "heads")
    suffixes = subphrases.select(
        col("id").alias("right"), F.slice("words", -1, 1).alias("last"), "tails"
    )
    joined = lookup(
        lookup(pairs, prefixes, "left", small=can_broadcast),
        suffixes,
        "right",
        small=can_broadcast,
    )
    merged_cols = {
        "words": concat("words", "last"),
        "heads": concat("heads", count_array),
        "tails": concat("tails", count_array),
    }
    return joined.withColumns(merged_cols).drop("left", "right", "last")


def _score_weakest_split(max_words: int) -> Column:
    """Expand to the ``score``, ``l`` and ``r`` of a phrase's lowest-scoring split. Products use 38-digit decimals."""

    def score_split(split_at: int) -> Column:
        left_count = get("heads", split_at - 1)
        right_count = get("tails", size("words") - split_at - 1)
        a = col("count").cast("decimal(19, 0)")
        left_decimal = left_count.cast("decimal(19, 0)")
        score = call_function("div", a * a * _SCORE_SCALE, left_decimal * right_count)
        fields = (
            score.alias("score"),
            lit(split_at).alias("after"),
            left_count.alias("l"),
            right_count.alias("r"),
        )
        return when(size("words") > split_at, struct(*fields))

    return inline(array(array_min(array(*map(score_split, range(1, max_words))))))
