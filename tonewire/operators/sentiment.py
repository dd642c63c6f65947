"""Lexicon-based sentiment analysis: tokenize, match, score and label posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    lower,
    map_from_entries,
    split,
    struct,
    transform,
    when,
)

from tonewire.functions import text as T
from tonewire.functions.arrays import (
    bind,
    indices,
    ngram_at,
    evaluate_once,
    slice_array,
    count_occurrences,
)
from tonewire.functions.scores import polarity
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import SIDES, Lexicon
from tonewire.sources.storage import checkpoint

# Words that invert the polarity of the words that follow.
NEGATORS = ("not", "no", "never")


@dataclass(frozen=True)
class Rules:
    """Tokenization and counting options. The defaults match the CSV sentiment report.

    Attributes:
        strip_urls: Remove URLs before tokenizing.
        separators: Regex that matches token separators.
        retweet: ``"class"`` removes everything from an uppercase R or T to the end of the word, so both ``RT``
            and ``Trust`` are dropped. ``"keyword"`` removes only the word ``RT``.
        lowercase: Lowercase the tokens after cleaning.
        count: Whether a word counts once per post or once per occurrence.
    """

    strip_urls: bool = False
    separators: str = T.NON_LETTERS
    retweet: Literal["class", "keyword"] = "class"
    lowercase: bool = False
    count: Literal["distinct", "occurrences"] = "distinct"

    def __post_init__(self):
        if self.retweet not in T.RETWEET_MARKERS:
            raise ValueError(
                f"retweet must be 'class' or 'keyword', not {self.retweet!r}"
            )
        if self.count not in ("distinct", "occurrences"):
            raise ValueError(
                f"count must be 'distinct' or 'occurrences', not {self.count!r}"
            )

    def tokens(self, text: Column | str) -> Column:
        """Tokenize raw text, preserving order and duplicates. Null text yields no tokens."""
        source = T.strip_links(text) if self.strip_urls else text
        cleaned = T.strip_retweet(T.clean_text(source, self.separators), self.retweet)
        return T.split_words(lower(cleaned) if self.lowercase else cleaned)

    def size(self, matches: Column | str) -> Column:
        """Count the matched words in an array according to the ``count`` option."""
        return F.size(
            array_distinct(matches) if self.count == "distinct" else matches
        ).cast("bigint")


DEFAULT_RULES = Rules()
CONVENTIONAL_RULES = Rules(
    strip_urls=True, retweet="keyword", lowercase=True, count="occurrences"
)


def is_usable(text: Column | str = "text", min_length: int = 2) -> Column:
    """Return whether a post's text is long enough to be scored."""
    return F.length(text) >= min_length


def bag_of_words(tokens: Column | str) -> Column:
    """Return a map from each token to its number of occurrences."""
    return map_from_entries(count_occurrences(tokens))


def score_tokens(
    df: DataFrame, lexicon: Lexicon, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the ``tokens`` array of each row.

    Adds ``positive_words`` and ``negative_words`` (including duplicates), ``positive_count``, ``negative_count``,
    their difference ``score``, and ``polarity``, which is null when there are no tokens.
    """
    with_counts = lexicon.match(df, "tokens").withColumns(
        {f"{side}_count": rules.size(f"{side}_words") for side in SIDES}
    )
    scored = with_counts.withColumn(
        "score", col("positive_count") - col("negative_count")
    )
    return scored.withColumn("polarity", polarity(col("score"), "tokens"))


def score_posts(
    posts: DataFrame, lexicon: Lexicon, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Tokenize and score ``text``, keeping all rows. See ``score_tokens`` for the added columns."""
    return score_tokens(
        posts.withColumn("tokens", rules.tokens("text")), lexicon, rules
    )


def label_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score and label posts using the default rules, dropping those with no tokens."""
    return score_posts(posts.filter(T.has_tokens("text")), lexicon)


def score_or_null() -> Column:
    """Return ``score``, or null if there are no tokens. Only this column needs shuffling to derive the label."""
    return when(F.size("tokens") > 0, col("score")).alias("score")


def score_variants(
    posts: DataFrame, lexicon: Lexicon, variants: Mapping[str, Rules]
) -> DataFrame:
    """Add one polarity column per named rule set, using a single lexicon lookup for all of them."""
    tokenizers = list(
        dict.fromkeys(replace(rules, count="distinct") for rules in variants.values())
    )
    tokenized = posts.select(
        "*",
        evaluate_once(_versions=array(*(rules.tokens("text") for rules in tokenizers))),
    )
    marked = lexicon.mark(
        tokenized.withColumn("_pooled", flatten("_versions")), "_pooled"
    )

    def compute_polarity(rules: Rules) -> Column:
        tokenizer_index = tokenizers.index(replace(rules, count="distinct"))
        tokens = col("_versions")[tokenizer_index]
        offset = sum(F.size(col("_versions")[i]) for i in range(tokenizer_index))

        def count_matches(side: str) -> Column:
            return rules.size(
                F.filter(tokens, lambda _token, at: col(f"{side}_marks")[at + offset])
            )

        return bind(
            count_matches("positive") - count_matches("negative"),
            lambda score: polarity(score, tokens),
        )

    return marked.select(
        *posts.columns,
        *(compute_polarity(rules).alias(name) for name, rules in variants.items()),
    )


def score_with_negation(
    df: DataFrame,
    lexicon: Lexicon,
    negators: Sequence[str] = NEGATORS,
    window_size: int = 2,
) -> DataFrame:
    """Score each occurrence in the ``words`` array, inverting those up to ``window_size`` words after a negator.

    Adds ``score`` and ``negated_words``. Words listed as both positive and negative are ignored.
    """

    def score_word(at: Column) -> Column:
        is_negated = arrays_overlap(
            slice_array("words", at - window_size, at), array(*map(lit, negators))
        )
        value = when(col("positive_marks")[at] != is_negated, 1).otherwise(-1)
        return struct(value.alias("value"), is_negated.alias("is_negated"))

    sentiment_indices = indices(
        "positive_marks",
        lambda is_positive, at: is_positive != col("negative_marks")[at],
    )
    scored = lexicon.mark(df, "words").select(
        *df.columns, evaluate_once(_moods=transform(sentiment_indices, score_word))
    )
    return scored.select(
        *df.columns,
        aggregate("_moods.value", lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "score"
        ),
        F.size(array_remove("_moods.is_negated", False))
        .cast("bigint")
        .alias("negated_words"),
    )


def score_phrases(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the distinct single- and multi-word lexicon entries in the ``words`` array.

    Entries are normalized to lowercase words, so ``Well-known`` matches ``well known``. Matches contained in a
    longer match are ignored. Adds ``positive_count`` and ``negative_count``.
    """
    phrase_lexicon = Lexicon(
        lexicon.entries.withColumn("word", T.normalize_text("word"))
    )
    (entry_lengths,) = phrase_lexicon.entries.agg(
        collect_set(F.size(split("word", " ")))
    ).first()
    lengths = sorted({1, *entry_lengths})
    ngrams_per_word = len(lengths)

    def build_ngrams(word: Column, at: Column) -> Column:
        return array(*(ngram_at("words", word, at, length) for length in lengths))

    def get_max_match_length(_word: Column, at: Column) -> Column:
        ngram_indices = (at * ngrams_per_word + i for i in range(ngrams_per_word))
        match_flags = (
            col("positive_marks")[i] | col("negative_marks")[i] for i in ngram_indices
        )
        return greatest(
            lit(0),
            *(when(is_match, length) for is_match, length in zip(match_flags, lengths)),
        )

    def find_maximal_matches(match_lengths: Column) -> Column:
        def is_maximal(length: Column, at: Column) -> Column:
            overlaps = (
                get(match_lengths, at - lag) - lag for lag in range(1, lengths[-1])
            )
            return length > array_max(array(lit(0), *overlaps))

        def get_ngram_index(at: Column) -> Column:
            return (
                at * ngrams_per_word
                + array_position(lit(lengths), match_lengths[at]).cast("int")
                - 1
            )

        return transform(indices(match_lengths, is_maximal), get_ngram_index)

    def count_matches(side: str) -> Column:
        match_indices = F.filter("_kept", lambda i: col(f"{side}_marks")[i])
        entries = transform(match_indices, lambda i: col("_stretches")[i])
        return DEFAULT_RULES.size(entries).alias(f"{side}_count")

    marked = phrase_lexicon.mark(
        df.withColumn("_stretches", flatten(transform("words", build_ngrams))),
        "_stretches",
    )
    matched = marked.select(
        "*",
        evaluate_once(
            _kept=bind(transform("words", get_max_match_length), find_maximal_matches)
        ),
    )
    return matched.select(*df.columns, *map(count_matches, SIDES))


def score_as_of(
    df: DataFrame, lexicon: Lexicon, edits: DataFrame, key: str, at: str
) -> DataFrame:
    """Count each row's distinct ``tokens`` that match the lexicon as of the row's timestamp ``at``.

    Returns ``(key, positive_count, negative_count)``. Each word's validity periods are collected into one row, so
    the join does not fan out, and matches are aggregated in the same task that exploded the tokens.
    """
    tokens = df.select(key, at, explode_outer(array_distinct("tokens")).alias("word"))
    periods = collect_list(struct("side", "valid_from", "valid_until")).alias("periods")
    periods_by_word = checkpoint(lexicon.validity(edits).groupBy("word").agg(periods))

    def is_active(period: Column) -> Column:
        has_started = period["valid_from"].isNull() | (period["valid_from"] <= col(at))
        return has_started & (
            period["valid_until"].isNull() | (col(at) < period["valid_until"])
        )

    matched = lookup(tokens, periods_by_word, "word", "left").withColumn(
        "sides", F.filter("periods", is_active)["side"]
    )
    return matched.groupBy(key).agg(
        *(count_if(array_contains("sides", s)).alias(f"{s}_count") for s in SIDES)
    )
