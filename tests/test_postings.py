"""Test numbering and pagination of long posting lists against a plain Python sort."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, data_dir, rows
from tonewire.operators import relevance
from tonewire.operators.ordering import number_in_groups
from tonewire.plans.terms import term_postings
from tonewire.sources.storage import checkpoint

KEY_COLUMNS = ["response_no", "pos"]
SCHEMA = "term string, response_no bigint, pos int"


@pytest.fixture(scope="module")
def matches():
    """Return shuffled matches for a common, a bursty and a rare term over sparsely numbered articles."""
    articles = [(number**5 - 10**9, pos) for number in range(1000) for pos in range(3)]
    articles_by_term = {
        "common": articles,
        "burst": articles[900:1800],
        "rare": articles[::700],
    }
    postings = [
        (term, *article)
        for term, term_articles in articles_by_term.items()
        for article in term_articles
    ]
    return random.Random(0).sample(postings, len(postings))


def expected_numbered_postings(matches):
    by_term = groupby(sorted(matches), lambda match: match[0])
    return [
        (*match, number)
        for _, group in by_term
        for number, match in enumerate(group, 1)
    ]


def build_nested_postings(spark, matches):
    matches_df = checkpoint(spark.createDataFrame(matches, SCHEMA))
    numbered_df = relevance.number_matches(matches_df, KEY_COLUMNS, volume_rows=250)
    return numbered_df, relevance.nest_postings(
        numbered_df, relevance.document_frequency(matches_df), page_size=100
    )


def test_long_posting_lists_split_into_balanced_volumes_and_preserve_order(
    spark, matches, either_route
):
    numbered_df, paged_df = build_nested_postings(spark, matches)
    volume_sizes = Counter(rows(numbered_df.select("term", "volume")))
    assert max(volume_sizes.values()) < 2 * 250 and ("rare", 1) not in volume_sizes

    pages = sorted(rows(paged_df), key=lambda row: row[:2])
    assert len({row[:2] for row in pages}) == len(pages) and all(
        0 < len(row[-1]) <= 100 for row in pages
    )
    assert {row[0]: row[2] for row in pages} == Counter(match[0] for match in matches)
    flattened = [
        (term, p["response_no"], p["pos"], p["article_number"])
        for term, *_, page in pages
        for p in page
    ]
    assert flattened == expected_numbered_postings(matches)


def test_postings_are_shuffled_once(spark, matches, capsys):
    build_nested_postings(spark, matches)[1].explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan
    )


def test_number_in_groups_handles_null_keys_and_empty_input(spark):
    df = spark.createDataFrame(
        [(None, 5, 0), (None, None, 1), (None, 9, 2), (None, 5, 3), ("a", None, 4)],
        SCHEMA,
    )
    numbered_df = number_in_groups(
        df.withColumn("volume", lit("clash")),
        "term",
        KEY_COLUMNS,
        "number",
        volume_rows=1,
    )
    assert dict(rows(numbered_df.select("pos", "number"))) == {
        1: 1,
        0: 2,
        3: 3,
        2: 4,
        4: 1,
    }
    assert (
        rows(
            number_in_groups(df.limit(0), "term", KEY_COLUMNS, "number", volume_rows=1)
        )
        == []
    )


def test_rerun_overwrites_stored_postings(spark, awkward, tmp_path):
    for input_dir in (awkward, data_dir("sf0.001")):
        assert (
            assert_matches_sql(
                term_postings(spark, input_dir, str(tmp_path)),
                "term_postings",
                input_dir,
            )
            > 0
        )
