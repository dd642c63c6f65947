"""Tests for weekly audiences computed from stored sketches. All tweets are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.archives import timestamp_at, write_archive
from tests.support import rows
from tonewire import Archive
from tonewire.plans.audiences import AudienceStore

TERMS = [
    (0, "Ferry", "boats"),
    (1, "port", "boats"),
    (2, "port", "wine"),
    (3, "fog", None),
]
FEB_26 = date(2024, 2, 26)
MAR_4 = date(2024, 3, 4)
MAR_11 = date(2024, 3, 11)


def test_churn_and_retention_match_hand_computed_values(spark, tmp_path):
    monday_minute = 3 * 1440
    posts = [
        (1, 0, "ferry"),
        (2, monday_minute - 0.001, "ferry port"),
        (2, monday_minute, "ferry"),
        (3, monday_minute, "FERRY"),
    ]
    posts += [(None, monday_minute, "port"), (4, monday_minute + 7 * 1440, "fog")]
    tweets = [
        {
            "row_no": n,
            "tweet_id": n,
            "user_id": user_id,
            "created_at": timestamp_at(minute),
            "text": text,
        }
        for n, (user_id, minute, text) in enumerate(posts)
    ]
    terms = [dict(zip(("term_pos", "term", "topic"), term)) for term in TERMS]
    archive = Archive(
        spark, write_archive(tmp_path / "in", tweets=tweets, search_terms=terms)
    )
    store = AudienceStore(spark, f"{tmp_path}/out").backfill(archive)
    assert sorted(rows(store.churn())) == [
        ("boats", FEB_26, 2, 0, 2, 0),
        ("boats", MAR_4, 2, 1, 1, 1),
        ("boats", MAR_11, 0, 0, 0, 2),
        ("wine", FEB_26, 1, 0, 1, 0),
        ("wine", MAR_4, 0, 0, 0, 1),
    ]
    expected_retention = [
        ("boats", FEB_26, 2, 1, 1),
        ("boats", FEB_26, 2, 2, 0),
        ("boats", MAR_4, 1, 1, 0),
    ]
    assert (
        sorted(rows(store.retention().filter("topic = 'boats'"))) == expected_retention
    )
    assert all("/out/topic_audiences/" in path for path in store.churn().inputFiles())


def test_bounded_sketches_estimate_large_audiences_for_full_and_incremental_loads(
    spark, tmp_path
):
    def create_tweets_df(start_id, end_id, minute):
        columns = {
            "user_id": col("row_no"),
            "created_at": lit(timestamp_at(minute)),
            "text": lit("ferry"),
        }
        return spark.range(start_id, end_id).toDF("row_no").withColumns(columns)

    terms_df = spark.createDataFrame(
        TERMS, "term_pos bigint, term string, topic string"
    )
    tweets_df = create_tweets_df(0, 200_000, 0).union(
        create_tweets_df(150_000, 300_000, 7 * 1440)
    )
    full_store, incremental_store = (
        AudienceStore(spark, f"{tmp_path}/{name}") for name in ("at_once", "in_parts")
    )
    full_store.load(0, tweets_df, terms_df)
    for load_id, predicate in enumerate(("user_id % 3 > 0", "user_id % 3 < 2")):
        incremental_store.load(load_id, tweets_df.filter(predicate), terms_df)

    churn_rows = sorted(rows(full_store.churn()))
    assert churn_rows[1][2:] == pytest.approx(
        (150_000, 50_000, 100_000, 150_000), abs=0.02 * 300_000
    )
    assert sorted(rows(incremental_store.churn())) == churn_rows
    assert (
        max(
            len(sketch)
            for (sketch,) in rows(incremental_store.sketches().select("sketch"))
        )
        <= 8 * 2**14 + 32
    )
