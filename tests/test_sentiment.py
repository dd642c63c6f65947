"""Test the sentiment scoring rules against hand-computed results."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.archives import timestamp_at, write_archive
from tests.support import rows
from tonewire import JOBS, Lexicon, Rules, score_posts
from tonewire.functions.text import has_tokens, words
from tonewire.operators import sentiment
from tonewire.plans.reports import sentiment_report

POSITIVE_WORDS = "good great love nice work trust top well well-known envious".split()
NEGATIVE_WORDS = "bad awful envious".split()

# Synthetic posts.
POSTS = [
    "RT @bob: good good bad day",
    "I love this, great work!",
    "awful and bad but nice",
    "Good GREAT Trust",
    "not good",
    "well-known top10 café https://t.example/x1",
    "12345 !!!",
    "a",
    None,
    "",
    "RT",
    "envious CAT",
    "\U0001f600",
]


def create_posts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture
def lexicon(spark):
    return Lexicon.from_words(spark, POSITIVE_WORDS, NEGATIVE_WORDS)


def test_report_lists_usable_posts_in_order(spark, lexicon, either_route):
    report = sentiment_report(
        create_posts_df(spark, POSTS).repartition(5), lexicon, order_by="doc_id"
    )
    null_row = (None,) * 5
    assert report.records_read == 13
    assert rows(report.rows) == [
        (1, "bad bob day good", "[good]", "[bad]", "Neutral"),
        (2, "I great love this work", "[great, love, work]", None, "Positive"),
        (3, "and awful bad but nice", "[nice]", "[awful, bad]", "Negative"),
        (4, "G Good", None, None, "Neutral"),
        (5, "good not", "[good]", None, "Positive"),
        (6, "caf example https known t top well x", "[top, well]", None, "Positive"),
        null_row,
        null_row,
        (7, "CAT envious", "[envious]", "[envious]", "Neutral"),
    ]


@pytest.mark.parametrize(
    ("text", "rules", "expected"),
    [
        ("good good bad", Rules(), (1, 1, "Neutral")),
        ("good good bad", Rules(count="occurrences"), (2, 1, "Positive")),
        ("Good GREAT Trust", Rules(lowercase=True), (1, 0, "Positive")),
        (
            "RT Good GREAT Trust",
            Rules(retweet="keyword", lowercase=True),
            (3, 0, "Positive"),
        ),
        ("https://x.example/bad", Rules(), (0, 1, "Negative")),
        ("https://x.example/bad", Rules(strip_urls=True), (0, 0, None)),
        ("bad-ish well-known", Rules(separators="[^A-Za-z-]+"), (1, 0, "Positive")),
    ],
)
def test_each_option_changes_one_rule(spark, lexicon, text, rules, expected):
    scored_df = score_posts(create_posts_df(spark, [text]), lexicon, rules)
    assert rows(scored_df.select("positive_count", "negative_count", "polarity")) == [
        expected
    ]


@pytest.mark.parametrize("options", [{"retweet": "word"}, {"count": "all"}])
def test_rules_reject_invalid_option_values(options):
    with pytest.raises(ValueError, match="must be"):
        Rules(**options)


def test_large_equal_counts_score_as_neutral(spark):
    stems = ["".join(letters) for letters in product("abcdef", repeat=3)]
    positive = [f"p{stem}" for stem in stems]
    negative = [f"n{stem}" for stem in stems]
    scored_df = score_posts(
        create_posts_df(spark, [" ".join(positive + negative)]),
        Lexicon.from_words(spark, positive, negative),
    )
    assert rows(scored_df.select("positive_count", "polarity")) == [(216, "Neutral")]


def test_entries_with_quotes_and_backslashes_match_literally(spark, either_route):
    entries = ["it's", "back\\slash", "${env:X}", "\\u0041", "50\\%", "'"]
    tokens_df = spark.createDataFrame(
        [([*entries, "A", "its"],)], "tokens array<string>"
    )
    matched_df = Lexicon.from_words(spark, entries, []).match(tokens_df, "tokens")
    assert rows(matched_df.select("positive_words", "negative_words")) == [
        (entries, [])
    ]


def test_tokens_bag_of_words_and_has_tokens_match_reference_on_short_texts(spark):
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("aRTZ é", repeat=length)
    ]
    tokens = Rules().tokens("text")
    result_df = create_posts_df(spark, texts).select(
        "text", tokens, sentiment.bag_of_words(tokens), has_tokens("text")
    )
    for text, actual_tokens, token_counts, has_any_token in rows(result_df):
        expected = [
            token
            for word in re.findall("[A-Za-z]+", text)
            if (token := re.split("[RT].", word)[0])
        ]
        assert (actual_tokens, dict(token_counts), has_any_token) == (
            expected,
            Counter(expected),
            bool(expected),
        )


def test_negation_scope_is_two_words_and_double_negation_does_not_cancel(
    spark, lexicon
):
    texts = [
        "NOT good",
        "not. very good",
        "not so very good",
        "no never bad",
        "not envious",
        "good not",
    ]
    scored_df = sentiment.score_with_negation(
        create_posts_df(spark, texts).withColumn("words", words("text")), lexicon
    )
    assert rows(scored_df.select("score", "negated_words")) == [
        (-1, 1),
        (-1, 1),
        (1, 0),
        (1, 1),
        (0, 0),
        (1, 0),
    ]


def test_phrase_suppresses_only_fully_contained_matches(spark):
    lexicon = Lexicon.from_words(
        spark, ["Not-so-bad", "well", "bad luck charm"], ["bad", "so bad", "well worn"]
    )
    texts = [
        "not so bad",
        "not so bad, bad",
        "not so bad luck charm",
        "well-worn",
        "so so",
    ]
    scored_df = sentiment.score_phrases(
        create_posts_df(spark, texts).withColumn("words", words("text")), lexicon
    )
    assert rows(scored_df.select("positive_count", "negative_count")) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (0, 1),
        (0, 0),
    ]


def test_score_as_of_is_inclusive_and_last_edit_wins_timestamp_ties(spark, lexicon):
    edits_df = spark.createDataFrame(
        [
            (2, timestamp_at(10), " good", False),
            (1, timestamp_at(10), "good", True),
            (0, timestamp_at(20), "good", True),
        ],
        "edit_no bigint, edited_at timestamp, word string, added boolean",
    ).withColumn("side", lit("positive"))
    posts_df = spark.createDataFrame(
        [(minute, timestamp_at(minute), ["good"]) for minute in (9, 10, 19, 20)],
        "id int, at timestamp, tokens array<string>",
    )
    counts_df = sentiment.score_as_of(posts_df, lexicon, edits_df, key="id", at="at")
    assert sorted(rows(counts_df)) == [(9, 1, 0), (10, 0, 0), (19, 0, 0), (20, 1, 0)]


def test_single_letter_tweet_is_excluded_from_bag_of_words_but_rescored(
    spark, tmp_path
):
    tweets = [
        {"row_no": 1, "tweet_id": 1, "text": "a"},
        {"row_no": 2, "tweet_id": 2, "text": "a!"},
    ]
    edits = [
        {
            "edit_no": 1,
            "edited_at": timestamp_at(0),
            "side": "positive",
            "word": "a",
            "added": True,
        }
    ]
    input_dir = write_archive(tmp_path, tweets=tweets, lexicon_edits=edits)
    assert rows(JOBS["tweet_bag_of_words"](spark, input_dir)) == [(2, "a", 1)]
    assert sorted(rows(JOBS["rescore_after_lexicon_edits"](spark, input_dir))) == [
        (1, 1, "Neutral", "Positive"),
        (2, 2, "Neutral", "Positive"),
    ]


def test_polarity_filter_does_not_repeat_tokenization(spark, lexicon):
    negative_df = (
        score_posts(create_posts_df(spark, POSTS), lexicon)
        .filter(col("polarity") == "Negative")
        .select("doc_id")
    )
    assert (
        negative_df._jdf.queryExecution().optimizedPlan().toString().count("filter(")
        == 2
    )
