"""Check that live tables match their batch equivalents after multiple micro-batches, a restart and a batch replay."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.archives import (
    JOBS_REQUIRING_EVENTS,
    append_table_file,
    timestamp_at,
    awkward_tables,
    eventful_tables,
    lexicon_rows,
    write_archive,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    dying_before_commit,
    rows,
)
from tonewire import JOBS, Archive
from tonewire.settings import session_settings
from tonewire.streaming import tweets

FEEDS = ("tweets", "tweet_lines", "news_responses")


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_failure_before_commit_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    tables = (eventful_tables if name in JOBS_REQUIRING_EVENTS else awkward_tables)(
        seed=1, size=400
    )
    for feed in FEEDS:
        random.Random(0).shuffle(tables[feed])
    batches = {feed: (tables[feed][::2], tables[feed][1::2]) for feed in FEEDS}
    if name == "stream_copied_texts":
        # This job's watermark requires collection-time order. The split falls within the hour with the copied texts.
        first_batch = [
            row
            for row in tables["tweets"]
            if row["collected_at"] and row["collected_at"] < timestamp_at(40)
        ]
        batches["tweets"] = first_batch, [
            row for row in tables["tweets"] if row not in first_batch
        ]
    input_dir = write_archive(
        tmp_path / "in", **{**tables, **{feed: batches[feed][0] for feed in FEEDS}}
    )
    with dying_before_commit(monkeypatch), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        JOBS[name](spark, input_dir, f"{tmp_path}/out")
    for feed in FEEDS:
        append_table_file(input_dir, feed, batches[feed][1])
    assert (
        assert_matches_sql(
            JOBS[name](spark, input_dir, f"{tmp_path}/out"), name, input_dir
        )
        > 0
    )


def test_totals_are_preserved_when_lexicon_exceeds_inline_limit(spark, tmp_path):
    tables = awkward_tables(size=100)
    input_dir = write_archive(
        tmp_path / "in", **tables | {"tweets": tables["tweets"][:50]}
    )
    tweets.stream_hourly_polarity(spark, input_dir, f"{tmp_path}/out")
    append_table_file(input_dir, "tweets", tables["tweets"][50:])
    with session_settings(spark, NO_BROADCAST_CONF):
        totals_df = tweets.stream_hourly_polarity(spark, input_dir, f"{tmp_path}/out")
    assert assert_matches_sql(totals_df, "stream_hourly_polarity", input_dir) > 0


def test_late_tweet_merges_two_bursts(spark, tmp_path):
    def make_hashtag_tweets(*minutes):
        return [
            {
                "row_no": int(m),
                "tweet_id": 1,
                "created_at": timestamp_at(m),
                "text": "#Ferry",
            }
            for m in minutes
        ]

    input_dir = write_archive(tmp_path / "in", tweets=make_hashtag_tweets(0, 60, 90.5))
    assert (
        tweets.stream_hashtag_bursts(spark, input_dir, f"{tmp_path}/out").count() == 3
    )
    append_table_file(input_dir, "tweets", make_hashtag_tweets(30))
    bursts_df = tweets.stream_hashtag_bursts(
        spark, input_dir, f"{tmp_path}/out"
    ).select("last_at", "tweet_count")
    assert sorted(rows(bursts_df)) == [
        (datetime(2024, 3, 1, 1), 3),
        (datetime(2024, 3, 1, 1, 30, 30), 1),
    ]


def test_running_stream_retracts_alert_when_late_tweets_change_sentiment(
    spark, tmp_path
):
    def make_five_tweets(text):
        return [
            {"row_no": n, "tweet_id": n, "created_at": timestamp_at(70), "text": text}
            for n in range(5)
        ]

    lookup_tables = {
        "negative_lexicon": lexicon_rows(["bad"]),
        "search_terms": [{"term_pos": 0, "term": "Ferry"}],
    }
    input_dir = write_archive(
        tmp_path / "in", tweets=make_five_tweets("bad ferry"), **lookup_tables
    )
    archive = Archive(spark, input_dir, streaming=True, files_per_batch=1)
    alerts = tweets.live_term_alerts(
        archive.tweets(), archive.lexicon(), archive.watchlist(), f"{tmp_path}/out"
    )
    query = alerts.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert alerts.read().count() == 6
        append_table_file(input_dir, "tweets", make_five_tweets("the ferry"))
        query.processAllAvailable()
        assert alerts.read().count() == 0
    finally:
        query.stop()
