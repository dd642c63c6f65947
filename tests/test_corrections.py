"""Versions of articles and their word differences. All articles are made up for the tests."""

from __future__ import annotations

import random
from itertools import groupby
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.archives import timestamp_at, write_archive
from tests.guarantees import assert_shortest_edits, split_edit_script
from tests.support import NO_BROADCAST_CONF, assert_same_rows, rows
from tonewire.functions import word_diff
from tonewire.functions.word_diff import edit_script, make_edits_udtf
from tonewire.operators.ordering import find_run_starts
from tonewire.plans.corrections import article_corrections
from tonewire.settings import session_settings

WORD_LIST_STRATEGY = st.lists(st.sampled_from(["a", "b", "c", "-d", "+"]), max_size=25)


@settings(deadline=None, database=None, max_examples=500)
@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY, st.sampled_from([0, 3, 64]))
def test_edits_are_shortest_by_the_greedy_search_and_by_cutting(old, new, few_edits):
    with patch.multiple(word_diff, _FEW_EDITS=few_edits, _STRIP_WORDS=4):
        assert_shortest_edits(edit_script(old, new), old, new)


def test_long_texts_that_are_nearly_equal_or_unrelated():
    draws = random.Random(0)
    old = [f"w{int(5000 ** draws.random())}" for _ in range(300_000)]
    new = ["first", *old[1:200_000], *old[200_001:], "last"]
    script = edit_script(old, new)
    assert split_edit_script(script) == (old, new) and len(script) == len(old) + 2
    assert split_edit_script(edit_script(old[:9000], old[-9000:])) == (
        old[:9000],
        old[-9000:],
    )


def test_runs_are_numbered_across_the_slices_of_a_hot_group(spark):
    draws = random.Random(0)
    groups = {
        "hot": sum(
            (
                [draws.choice(["x", "y", None])] * draws.choice([1, 2, 90])
                for _ in range(40)
            ),
            [],
        )
    }
    groups |= {f"g{number}": draws.choices("xy", k=3) for number in range(40)} | {
        "same": ["x"] * 700
    }
    expected = []
    for group, values in groups.items():
        starts = [
            next(run)
            for _, run in groupby(enumerate(values), key=lambda placed: placed[1])
        ]
        expected += [
            (group, n, value, values[n - 1] if n else None, run)
            for run, (n, value) in enumerate(starts, 1)
        ]
    listed = [
        (group, *placed)
        for group, values in groups.items()
        for placed in enumerate(values)
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        found = find_run_starts(
            spark.createDataFrame(listed, "group string, n int, value string"),
            "group",
            ["n"],
            "value",
        )
        assert_same_rows(rows(found), expected)


def test_a_case_worked_by_hand(spark, tmp_path):
    first = {"url": "a", "title": "Two hurt in crash", "content": None}
    second = {"url": "a", "title": "Three  hurt in\ncrash today", "content": ""}
    moved = [{"url": "b", "title": "x"}, {"url": "b", "content": "x"}]
    news = [
        {
            "response_no": 1,
            "fetched_at": timestamp_at(9),
            "articles": [second, None, first, {"title": "no address"}],
        },
        {
            "response_no": 2,
            "fetched_at": timestamp_at(5),
            "articles": [first, second, *moved],
        },
        {
            "response_no": 3,
            "fetched_at": None,
            "articles": [first, {"url": "c", "title": "never changed"}],
        },
    ]
    assert sorted(
        rows(article_corrections(spark, write_archive(tmp_path, news_responses=news)))
    ) == [
        ("a", 2, "content", 2, 0, 0, ""),
        ("a", 2, "title", 2, 1, 2, "-Two +Three =hurt =in =crash +today"),
        ("a", 3, "content", 1, 0, 0, ""),
        ("a", 3, "title", 1, 2, 1, "-Three +Two =hurt =in =crash -today"),
        ("b", 2, "content", 2, 0, 1, "+x"),
        ("b", 2, "title", 2, 1, 0, "-x"),
    ]


def test_the_table_function_can_be_called_from_sql(spark):
    pairs = spark.sql(
        "SELECT 7 AS id, named_struct('body', 'a b') AS old, named_struct('body', 'b c') AS new"
    )
    spark.udtf.register("field_edits", make_edits_udtf(pairs.select("id").schema))
    assert rows(
        spark.sql("SELECT * FROM field_edits(TABLE({pairs}))", pairs=pairs)
    ) == [(7, "body", 1, 1, "-a =b +c")]
