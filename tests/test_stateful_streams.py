"""Test the streaming queries that use Spark's state store. All tweets are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.archives import append_table_file, timestamp_at, lexicon_rows, write_archive
from tests.support import assert_matches_sql, dying_before_commit, rows
from tonewire import Archive
from tonewire.functions.cusum import ChangePoint, CusumDetector
from tonewire.settings import SHUFFLE_PARTITIONS, session_settings
from tonewire.streaming.copies import (
    get_late_tweets_log,
    live_copied_texts,
    stream_copied_texts,
)
from tonewire.streaming.mood import live_mood_changes, live_term_hours

ID_COUNTER = count()
LOOKUP_TABLES = {
    "positive_lexicon": lexicon_rows(["good"]),
    "negative_lexicon": lexicon_rows(["bad"]),
    "search_terms": [{"term_pos": 0, "term": "Ferry"}, {"term_pos": 1, "term": "fog"}],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


def make_post(text, minute, user=1, delay=0, **overrides):
    post_id = next(ID_COUNTER)
    collected_at = None if delay is None else timestamp_at(minute + delay)
    timestamps = {"created_at": timestamp_at(minute), "collected_at": collected_at}
    return {
        "row_no": post_id,
        "tweet_id": post_id,
        "user_id": user,
        "text": text,
        **timestamps,
        **overrides,
    }


def test_copied_text_detection_handles_restarts_and_all_late_data_cases(
    spark, tmp_path
):
    first_batch = [
        make_post("RT @a_1: buy  now https://x.example/1", 5, user=1, tweet_id=-1),
        make_post("buy\tnow", 6, user=2),
        make_post("buy now", 7, user=3, delay=None),
        make_post("Buy now", 8, user=4),
        make_post("a wrong clock closes no hour", 10**6, delay=9 - 10**6),
    ]
    input_dir = write_archive(tmp_path / "in", tweets=first_batch)
    output_dir = f"{tmp_path}/out"
    assert rows(stream_copied_texts(spark, input_dir, output_dir)) == []

    duplicate = make_post("buy now", 5, user=1, delay=30, tweet_id=-1)
    at_max_delay = make_post("buy now", 2, user=5, delay=60)
    append_table_file(
        input_dir,
        "tweets",
        [
            duplicate,
            at_max_delay,
            make_post("buy now", 1, user=6, delay=60.001),
            make_post("later", 300),
        ],
    )
    flagged = ("buy now", datetime(2024, 3, 1), 3, 3, datetime(2024, 3, 1, 0, 2))
    assert rows(stream_copied_texts(spark, input_dir, output_dir)) == [(*flagged, 2)]

    append_table_file(input_dir, "tweets", [make_post("buy now", 9, user=7)])
    assert rows(stream_copied_texts(spark, input_dir, output_dir)) == [(*flagged, 3)]
    late_df = get_late_tweets_log(spark, output_dir).read().select("user_id", "reason")
    assert sorted(rows(late_df)) == [(3, "undated"), (6, "delayed"), (7, "hour_closed")]


def test_state_stays_bounded_over_many_batches(spark, tmp_path):
    rng = random.Random(0)
    input_dir = write_archive(tmp_path / "in")
    posts = [
        make_post(
            f"text {rng.randrange(4)}",
            minute,
            rng.randrange(9),
            rng.choice([0, 0, 1, 45, 60, 200]),
        )
        for minute in range(0, 3600, 2)
    ]
    posts.sort(key=lambda row: row["collected_at"])
    live_table = live_copied_texts(
        Archive(spark, input_dir, streaming=True).tweets(),
        f"{tmp_path}/out",
        disorder_minutes=0,
    )
    query = live_table.follow("50 milliseconds")
    state_sizes = []
    try:
        for start in range(0, len(posts), 360):
            append_table_file(input_dir, "tweets", posts[start : start + 360])
            query.processAllAvailable()
            state_sizes.append(
                sum(
                    operator["numRowsTotal"]
                    for operator in query.lastProgress["stateOperators"]
                )
            )
    finally:
        query.stop()
    # Only two of the 60 hourly windows are open at once, each with 30 rows and their tweet, account and group state.
    assert 0 < max(state_sizes) <= 2 * (3 * 30 + 4)
    assert assert_matches_sql(live_table.read(), "stream_copied_texts", input_dir) > 100
    delays = [
        (row["collected_at"] - row["created_at"]).total_seconds() for row in posts
    ]
    assert get_late_tweets_log(spark, f"{tmp_path}/out").read().count() == sum(
        delay > 3600 for delay in delays
    )


def test_cusum_matches_hand_computed_change_points():
    # Four positive tweets are 2 and 4/3 standard errors above the baselines of 0 and 1/3: CUSUM = 1.5 + 0.83.
    hourly_counts = [
        (0, 4, 2),
        (1, 4, -2),
        (5, 4, 4),
        (6, 4, 4),
        (7, 1, 1),
        (8, 1, 1),
        (9, 9, -3),
    ]
    changes = list(CusumDetector(warm_up=2, threshold=2).changes(hourly_counts))
    assert changes == [
        ChangePoint(6, "up", pytest.approx(7 / 3), 1 / 3, 0),
        ChangePoint(9, "down", 3.5, 1.0, 7),
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 25), st.just(3), st.integers(-3, 3)), min_size=1
        ),
        max_size=6,
    )
)
def test_out_of_order_cusum_updates_match_sequential_run(batches):
    cusum = CusumDetector(warm_up=2, threshold=1)
    hourly_counts = np.zeros((0, 3), int)
    changes = []
    totals = {}
    for batch in batches:
        hourly_counts, changes = cusum.revise(hourly_counts, changes, np.array(batch))
        for hour, *counts in batch:
            totals[hour] = np.add(totals.get(hour, 0), counts)
    assert changes == list(
        cusum.changes((hour, *totals[hour]) for hour in sorted(totals))
    )


def test_change_point_is_confirmed_on_timeout_and_retracted_by_late_tweets(
    spark, tmp_path, monkeypatch
):
    neutral_posts = [make_post("the ferry", 60 * hour) for hour in range(24)]
    input_dir = write_archive(
        tmp_path / "in",
        tweets=neutral_posts + [make_post("bad ferry", 1440) for _ in range(25)],
        **LOOKUP_TABLES,
    )
    archive = Archive(spark, input_dir, streaming=True)
    output_dir = f"{tmp_path}/out"

    def count_tweets():
        return live_term_hours(
            archive.tweets(), archive.lexicon(), archive.watchlist(), output_dir
        ).catch_up()

    def detect_changes():
        return rows(live_mood_changes(spark, output_dir).catch_up())

    expected_change = (
        "ferry",
        datetime(2024, 3, 2),
        "down",
        4.5,
        0.0,
        datetime(2024, 3, 1),
    )
    for step in (count_tweets, detect_changes):
        with dying_before_commit(monkeypatch), pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            step()
    assert detect_changes() == [(*expected_change, "provisional")]

    # The upstream query replays its uncommitted batch, and no new tweets mention "ferry".
    append_table_file(input_dir, "tweets", [make_post("fog", 1440 + 60 + 121)])
    assert rows(count_tweets().groupBy().sum("tweets", "net")) == [(50, -25)]
    assert detect_changes() == [(*expected_change, "confirmed")]

    append_table_file(
        input_dir,
        "tweets",
        [make_post("good ferry", 1441, delay=9000) for _ in range(3)],
    )
    count_tweets()
    assert detect_changes() == []
