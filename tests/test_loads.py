"""Tests that stored tables remain correct after out-of-order, duplicate or interrupted incremental loads."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, sha2, xxhash64

from tests.archives import timestamp_at, awkward_tables, lexicon_rows, write_archive
from tests.support import assert_matches_sql, rows
from tonewire import JOBS, Archive
from tonewire.archive import ARTICLE_FIELDS
from tonewire.plans import incremental, score_store
from tonewire.sources import loads, storage


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def split_into_unordered_loads(df, column):
    """Hash-partition the rows into three loads and return them out of order, with one load duplicated."""
    return [
        (load_id, df.filter(pmod(xxhash64(column), lit(3)) == load_id))
        for load_id in (2, 0, 2, 1)
    ]


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_article_loads_are_idempotent_and_order_independent(spark, awkward, tmp_path):
    archive = Archive(spark, awkward)
    table = incremental.ArticleTable(spark, str(tmp_path))
    for load in split_into_unordered_loads(
        archive.responses(*ARTICLE_FIELDS), "response_no"
    ):
        table.load(*load)
    assert_matches_sql(table.read(), "upsert_articles", awkward)
    assert (
        table.set_aside.read().count()
        == archive.articles("url").filter("url IS NULL AND NOT is_null").count()
        > 0
    )


def test_idf_history_loads_are_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    archive = Archive(spark, awkward)
    history = incremental.IdfHistory(spark, str(tmp_path), archive.watchlist())
    for load in split_into_unordered_loads(archive.responses(), "response_no"):
        history.load(*load)
    assert_matches_sql(history.read(), "incremental_idf", awkward)


def test_daily_polarity_loads_are_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    archive = Archive(spark, awkward)
    table = incremental.DailyPolarity(spark, str(tmp_path), archive.lexicon())
    for load in split_into_unordered_loads(archive.tweets(), "row_no"):
        table.load(*load)
    assert_matches_sql(table.read(), "refresh_daily_polarity", awkward)


def test_tweet_update_clears_old_date_partition_without_rewriting_others(
    spark, tmp_path
):
    tweets = [
        {"row_no": 1, "tweet_id": 1, "created_at": timestamp_at(0), "text": "good"},
        {"row_no": 2, "tweet_id": 2, "created_at": timestamp_at(1440), "text": "good"},
        {
            "row_no": 3,
            "tweet_id": 1,
            "created_at": timestamp_at(2880),
            "collected_at": timestamp_at(4320),
            "text": "plain",
        },
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path / "in", tweets=tweets, positive_lexicon=lexicon_rows(["good"])
        ),
    )
    table = incremental.DailyPolarity(spark, str(tmp_path), archive.lexicon())
    table.load(0, archive.tweets().filter("row_no < 3"))
    unaffected_files = list_parquet_files(
        tmp_path / "daily_polarity" / "tweet_day=2024-03-02"
    )
    table.load(1, archive.tweets().filter("row_no = 3"))
    assert sorted(rows(table.read())) == [
        (date(2024, 3, 2), 1, 0, 0, 0),
        (date(2024, 3, 3), 0, 0, 1, 1),
    ]
    assert unaffected_files and unaffected_files <= list_parquet_files(
        tmp_path / "daily_polarity"
    )


def test_small_load_does_not_read_or_modify_unrelated_partitions(spark, tmp_path):
    def make_tweet(row_no: int, day: int, text: str) -> dict:
        tweet_id = 10**12 + 1000 * day + row_no % 50
        return {
            "row_no": row_no,
            "tweet_id": tweet_id,
            "created_at": timestamp_at(1440 * day),
            "text": text,
        }

    tweets = [make_tweet(n, n // 50, "good") for n in range(200)] + [
        make_tweet(200, 0, "plain"),
        make_tweet(201, 4, "good"),
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path / "in", tweets=tweets, positive_lexicon=lexicon_rows(["good"])
        ),
    )
    table = incremental.DailyPolarity(spark, str(tmp_path), archive.lexicon())
    for load_id in range(4):
        table.load(load_id, archive.tweets().filter(f"row_no div 50 = {load_id}"))
    patterns = (
        "tweet_versions/load_id=[123]",
        "daily_polarity*/tweet_day=2024-03-0[234]",
    )
    unrelated_files = {
        file: file.read_bytes()
        for glob in patterns
        for file in tmp_path.glob(f"{glob}/**/*.parquet")
    }
    for file in unrelated_files:
        file.write_bytes(b"damaged on purpose, so that reading fails")
    table.load(4, archive.tweets().filter("row_no >= 200"))
    for file, original_bytes in unrelated_files.items():
        assert file.read_bytes().startswith(b"damaged")
        file.write_bytes(original_bytes)
    assert len(unrelated_files) >= 9
    assert [row[1:4] for row in sorted(rows(table.read()))] == [
        (49, 0, 1),
        *[(50, 0, 0)] * 3,
        (1, 0, 0),
    ]


def test_keyed_table_snapshots_less_often_as_it_grows_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    def apply_load(load_id: int, n: int = 1):
        keys_df = spark.range(1000 * load_id, 1000 * load_id + 1100)
        table.apply(
            load_id,
            keys_df.select(
                sha2(col("id").cast("string"), 256).alias("key"), lit(n).alias("n")
            ),
        )

    table = loads.KeyedTable(spark, str(tmp_path), "key string, n bigint", sum_by_key)
    snapshot_markers = set()
    for load_id in range(12):
        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(loads, "write_note", stop)
            apply_load(load_id)
        apply_load(load_id)
        snapshot_markers.add(storage.read_text_file(spark, f"{tmp_path}/_snapshot"))
    assert 3 <= len(snapshot_markers) <= 4
    assert table.read().agg(count("*"), F.sum("n")).first() == (12_100, 13_200)
    apply_load(0, n=3)
    assert table.read().agg(count("*"), F.sum("n")).first() == (12_100, 15_400)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_articles",
        "incremental_idf",
        "refresh_daily_polarity",
        "merge_tweet_dump",
    ],
)
def test_backfill_with_new_data_into_existing_output_matches_fresh_run(
    spark, tmp_path, name
):
    tables = awkward_tables(size=200)
    feed_keys = {"tweets": "row_no", "news_responses": "response_no"}
    initial_feeds = {
        feed: [row for row in tables[feed] if row[key] < 0]
        for feed, key in feed_keys.items()
    }
    options = {} if name == "merge_tweet_dump" else {"loads": 3}
    JOBS[name](
        spark,
        write_archive(tmp_path / "early", **tables | initial_feeds),
        f"{tmp_path}/out",
        **options,
    )
    full_archive_dir = write_archive(tmp_path / "grown", **tables)
    assert (
        assert_matches_sql(
            JOBS[name](spark, full_archive_dir, f"{tmp_path}/out"),
            name,
            full_archive_dir,
        )
        > 0
    )


def test_interrupted_merge_completes_on_retry(spark, awkward, tmp_path, monkeypatch):
    archive = Archive(spark, awkward)
    table = incremental.TweetTable(spark, str(tmp_path), archive.lexicon())
    table.load_archive(0, archive.tweets())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            loads,
            "write_table",
            lambda *args: stop(storage.write_table(args[0].limit(3), *args[1:])),
        )
        table.load_dump(1, archive.table("tweet_lines"))
    table.load_dump(1, archive.table("tweet_lines"))
    table.load_dump(2, archive.table("tweet_lines"))
    assert_matches_sql(table.read(), "merge_tweet_dump", awkward)


def test_deleted_tweet_is_not_reinserted_by_later_dump(spark, awkward, tmp_path):
    table = incremental.TweetTable(
        spark, str(tmp_path), Archive(spark, awkward).lexicon()
    )
    changes = [
        {"id": 5, "text": "good"},
        {"delete": {"status": {"id": 5}}},
        {"id": 5, "text": "bad"},
    ]
    row_counts = []
    for load_id, change in enumerate(changes):
        table.load_dump(
            load_id,
            spark.createDataFrame(
                [(load_id, json.dumps(change))], "line_no bigint, line string"
            ),
        )
        row_counts.append(table.read().count())
    assert row_counts == [1, 0, 0]


def test_incremental_rescoring_matches_full_rebuild_after_crash(
    spark, awkward, tmp_path, monkeypatch
):
    archive = Archive(spark, awkward)
    edits_df = archive.table("lexicon_edits")
    store, rebuilt_store = (
        score_store.ScoreStore(spark, f"{tmp_path}/{name}")
        for name in ("edited", "fresh")
    )
    store.build(archive.tweets(), archive.lexicon())
    original_files = list_parquet_files(tmp_path / "edited" / "scored_tweets")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(score_store, "write_note", stop)
        store.apply_edits(edits_df)
    assert_matches_sql(
        store.apply_edits(edits_df), "rescore_after_lexicon_edits", awkward
    )
    rebuilt_store.build(archive.tweets(), archive.lexicon().edited(edits_df))
    assert sorted(rows(store.scores())) == sorted(rows(rebuilt_store.scores()))
    assert store.apply_edits(edits_df).isEmpty()
    assert original_files == list_parquet_files(tmp_path / "edited" / "scored_tweets")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,2048]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_dir_is_read_from_session_config():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/run"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert storage.make_unique_path(session, "stage").startswith(
        "hdfs:///shared/tonewire/stage-"
    )
