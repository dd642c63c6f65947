"""Tests for the interval overlap join and matching hashtag bursts to news stories. All test data is synthetic."""

from __future__ import annotations

import random
import re
from datetime import datetime

from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.archives import timestamp_at, lexicon_rows, write_archive
from tests.support import NO_BROADCAST_CONF, assert_same_rows, rows
from tonewire.operators import intervals
from tonewire.operators.intervals import overlap_join
from tonewire.operators.joins import skew_join
from tonewire.plans.stories import hashtag_story_overlaps
from tonewire.settings import session_settings


def run_overlap_join(spark, left_rows, right_rows):
    left_df = spark.createDataFrame(left_rows, "key string, start bigint, end bigint")
    right_df = spark.createDataFrame(
        right_rows, "key string, opens bigint, closes bigint"
    )
    return overlap_join(left_df, right_df, "key", ("start", "end"), ("opens", "closes"))


def test_overlap_join_matches_brute_force_without_nested_loop_join(
    spark, either_route, capsys
):
    rng = random.Random(0)

    def generate_intervals():
        starts = (rng.randrange(-80, 80) for _ in range(250))
        lengths = [0, 0, 1, 7, 8, 9, 63, 64, 600]
        base_rows = [
            (rng.choice("aaab"), start, start + rng.choice(lengths)) for start in starts
        ]
        return [
            *base_rows,
            *base_rows[:3],
            ("a", -(2**63), 2**63 - 1),
            ("b", 70, 10**15),
        ]

    left = generate_intervals()
    right = generate_intervals()
    invalid = [(None, 0, 9), ("a", None, 9), ("a", 0, None), ("a", 9, 0)]
    result_df = run_overlap_join(spark, left + invalid, right + invalid)
    expected = [
        (*a, *b[1:])
        for a in left
        for b in right
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]
    assert_same_rows(rows(result_df), expected)
    result_df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)
    assert (
        run_overlap_join(spark, left, []).collect()
        == run_overlap_join(spark, [], right).collect()
        == []
    )


def test_candidate_count_is_proportional_to_overlaps_for_single_join_key(
    spark, monkeypatch
):
    candidate_dfs = []
    monkeypatch.setattr(
        intervals,
        "skew_join",
        lambda *args: candidate_dfs.append(skew_join(*args)) or candidate_dfs[0],
    )
    left = [("hot", 10 * n, 10 * n + 3) for n in range(3000)] + [("hot", 0, 10**12)]
    overlap_count = run_overlap_join(
        spark, left, [("hot", 10 * n + 3, 10 * n + 5) for n in range(3000)]
    ).count()
    assert overlap_count == 6000 and candidate_dfs[0].count() < 2 * overlap_count


def test_skew_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df = spark.range(600).select(
        greatest(col("id") - 399, lit(0)).alias("key"), "id"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = skew_join(left_df, left_df.toDF("key", "other"), "key")
        partition_sizes = [
            count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert (
        sum(partition_sizes) == 400 * 400 + 200
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_hashtag_story_overlaps_match_hand_computed_result(spark, tmp_path):
    def make_article(url, title, minute):
        return {
            "url": url,
            "title": title,
            "published_at": None if minute is None else timestamp_at(minute),
        }

    articles = [
        make_article("b", "Ferry sinks off harbour", 60),
        make_article("a", "ferry sinks off harbour", None),
        make_article("c", "boat sinks off harbour", 120),
        make_article("d", "undated ferry tale", None),
        make_article("e", "weather stays dry", 0),
    ]
    texts = {
        0: "#ferry",
        40: "#Ferry",
        60.51: "bad #FERRY #ferry",
        70: "#ferry2",
        1560: "#ferry",
        1600: "#ferry #dry",
    }
    tweets = [
        {"row_no": int(m), "tweet_id": 1, "created_at": timestamp_at(m), "text": text}
        for m, text in texts.items()
    ]
    responses = [{"response_no": 0, "articles": articles}]
    archive_dir = write_archive(
        tmp_path,
        tweets=tweets,
        news_responses=responses,
        negative_lexicon=lexicon_rows(["bad"]),
    )
    story_start = datetime(2024, 3, 1, 1)
    story_end = datetime(2024, 3, 2, 2)
    burst_start = datetime(2024, 3, 1, 0, 40)
    burst_end = datetime(2024, 3, 1, 1, 0, 30, 600_000)
    assert sorted(rows(hashtag_story_overlaps(spark, archive_dir))) == [
        ("ferry", burst_start, "a", burst_end, 2, -0.5, story_start, story_end, 2, 30),
        ("ferry", story_end, "a", story_end, 1, 0.0, story_start, story_end, 2, 0),
    ]
