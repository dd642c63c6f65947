"""Test term matching and term statistics against hand-computed results."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import rows
from tonewire import Watchlist
from tonewire.functions.scores import idf
from tonewire.functions.text import normalize_text, word_count
from tonewire.operators import relevance
from tonewire.operators.articles import ARTICLE_KEY, flatten_articles, with_clean_text

# Synthetic responses. Each article is (title, content, description).
RESPONSES = [
    [
        ("Weather", "Rain in Halifax", "Cold day"),
        ("Markets", "Businesses grow", "agribusiness too"),
        ("Trade", '"Canada signs a deal"', "Canada and Canada trade more goods"),
    ],
    [],
    [
        ("Canada", None, "O Canada"),
        ("Campus", "Visit Dalhousie", "University of Canada"),
        None,
        ("Canada wins", "Canada", "again"),
    ],
    None,
]


@pytest.fixture
def articles(spark):
    schema = "response_no bigint, articles array<struct<title: string, content: string, description: string>>"
    return with_clean_text(
        flatten_articles(spark.createDataFrame(list(enumerate(RESPONSES)), schema))
    )


@pytest.fixture
def watchlist(spark):
    return Watchlist.from_terms(
        spark, ["Canada", "Dalhousie University", "Business", "Toronto", " CANADA"]
    )


def test_statistics_use_integer_division_and_keep_unmatched_terms(articles, watchlist):
    stats_df = relevance.compute_term_statistics(articles, watchlist)
    assert sorted(
        rows(
            stats_df.select(
                "term_pos",
                "term",
                "total_documents",
                "document_frequency",
                "ratio",
                "idf",
            )
        )
    ) == [
        (0, "canada", 7, 4, 1.0, 0.0),
        (1, "dalhousie university", 7, 1, 7.0, 0.84),
        (2, "business", 7, 1, 7.0, 0.84),
        (3, "toronto", 7, 0, None, None),
    ]


def test_postings_count_substrings_null_fields_and_a_leading_quote(articles, watchlist):
    postings_df = relevance.build_postings(articles, watchlist).select(
        "term", "title", "frequency", "total_words"
    )
    assert sorted(rows(postings_df)) == [
        ("business", "Markets", 2, 5),
        ("canada", "Campus", 1, 6),
        ("canada", "Canada", 2, 4),
        ("canada", "Canada wins", 2, 4),
        ("canada", "Trade", 3, 12),
        ("dalhousie university", "Campus", 1, 6),
    ]


@pytest.mark.parametrize(
    ("by", "title"), [("density", "Canada"), ("frequency", "Trade")]
)
def test_top_documents_breaks_ties_by_document_order(articles, watchlist, by, title):
    top_df = relevance.top_documents(
        relevance.build_postings(articles, watchlist), ARTICLE_KEY, by=by
    )
    assert rows(top_df.filter("term = 'canada'").select("title")) == [(title,)]


def test_long_posting_lists_are_paginated(articles, watchlist, either_route):
    numbered_df = relevance.number_matches(
        relevance.build_postings(articles, watchlist), ARTICLE_KEY
    )
    nested_df = relevance.nest_postings(
        numbered_df, relevance.compute_term_statistics(articles, watchlist), page_size=3
    )
    assert sorted(
        rows(
            nested_df.select(
                "term", "page", "postings.article_number", "postings.title"
            )
        )
    ) == [
        ("business", 0, [1], ["Markets"]),
        ("canada", 0, [1, 2, 3], ["Trade", "Canada", "Campus"]),
        ("canada", 1, [4], ["Canada wins"]),
        ("dalhousie university", 0, [1], ["Campus"]),
        ("toronto", 0, [], []),
    ]


@pytest.mark.parametrize("term", ["", "  ", None])
def test_from_terms_rejects_blank_terms(spark, term):
    with pytest.raises(ValueError, match="blank"):
        Watchlist.from_terms(spark, ["fine", term])


def test_word_count_in_default_and_exact_modes(spark):
    texts_df = spark.createDataFrame(
        [("123",), ("",), ('"a b"',), ("a b.",), (None,)], "text string"
    )
    counts_df = texts_df.select(
        word_count(normalize_text("text")),
        word_count(normalize_text("text"), exact=True),
    )
    assert rows(counts_df) == [(0, 0), (0, 0), (3, 2), (2, 2), (None, None)]


def test_idf_is_exact_at_powers_of_ten(spark):
    totals_df = spark.createDataFrame(
        [(10**power,) for power in range(13)], "total bigint"
    )
    assert rows(totals_df.select(idf(col("total"), lit(1)))) == [
        (float(power),) for power in range(13)
    ]


@pytest.mark.parametrize("whole_words", [False, True])
@pytest.mark.parametrize("term_count", [6, 150])
def test_all_search_strategies_match_regex_reference(
    spark, either_route, whole_words, term_count
):
    rng = random.Random(term_count)

    def make_phrase(max_words: int) -> str:
        return " ".join(
            "".join(rng.choices("ab", k=rng.randint(1, 3)))
            for _ in range(rng.randint(1, max_words))
        )

    texts = {make_phrase(30) for _ in range(60)}
    terms = {make_phrase(4) for _ in range(term_count)}
    boundary = r"\b" if whole_words else ""
    expected = {
        (text, term, len(re.findall(boundary + term + boundary, text)))
        for text in texts
        for term in terms
    }
    docs_df = spark.createDataFrame(
        [(text, text) for text in [*texts, "", None]], "text string, clean string"
    )
    postings_df = relevance.build_postings(
        docs_df, Watchlist.from_terms(spark, terms), whole_words
    )
    assert sorted(rows(postings_df.select("text", "term", "frequency"))) == sorted(
        row for row in expected if row[2]
    )


def test_finds_terms_at_end_of_long_text(spark, either_route):
    filler = " ".join(map("".join, product("abcdefgh", repeat=5)))
    docs_df = spark.createDataFrame([(f"{filler} last ferryboat",)], "clean string")
    postings_df = relevance.build_postings(
        docs_df, Watchlist.from_terms(spark, ["st ferry", "boat", "absent"])
    )
    assert sorted(rows(postings_df.select("term", "frequency", "total_words"))) == [
        ("boat", 1, 8**5 + 2),
        ("st ferry", 1, 8**5 + 2),
    ]
