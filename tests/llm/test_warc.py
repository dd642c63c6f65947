"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows
from tonewire.llm.capture_index import (
    capture_histories,
    capture_index,
    loser_tree_merge,
    url_key,
)
from tonewire.llm.queries import archived_pages
from tonewire.llm.warc import read_archives, resolve_revisits, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched timestamp"
NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def expected_records(pages):
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        original_id = min(
            (other[0] for other in pages if other[2] == html and other[0] is not None),
            default=None,
        )
        type_and_reference = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        yield page_id, len(payload), sha256(payload), *type_and_reference, payload


def test_warc_round_trip_preserves_all_pages(spark, tmp_path, either_route):
    warc_like_text = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
    )
    texts = [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50, warc_like_text] * 2 + [
        generate_prose(random.Random(0), 99)
    ] * 30
    pages = [
        (50 - i, f"http://a.example/{i}", text, None) for i, text in enumerate(texts)
    ]
    pages += [
        (None, None, warc_like_text, NOON),
        (None, "http://b.example/a b\r\nX: 1", "y" * 200, NOON),
        pages[-1],
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload", "original"
    )
    manifest_df = write_archives(
        pages_df, f"file://{tmp_path}/web archive", "fetched", file_bytes=2000
    )
    records_df = resolve_revisits(read_archives(manifest_df))

    actual = rows(
        records_df.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
        )
    )
    assert_same_rows(actual, list(expected_records(pages)))
    assert sum(count for count, in rows(manifest_df.select("records"))) == len(pages)
    assert sorted(
        rows(records_df.filter("page_id IS NULL").select("url", "captured_at"))
    ) == [
        ("about:blank", NOON.replace(tzinfo=None)),
        ("http://b.example/a%20b%0D%0AX:%201", NOON.replace(tzinfo=None)),
    ]
    for path, offset, length, record_type in rows(
        records_df.select("path", "offset", "length", "record_type")
    ):
        gzip_member = Path(path.removeprefix("file:")).read_bytes()[
            offset : offset + length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\n".encode()
        )


def test_capture_index_is_sorted_across_runs_and_range_partitions(spark, tmp_path):
    rng = random.Random(1)
    urls = [
        "http://hot.example/",
        "https://www.HOT.example:443#top",
        *(f"http://s{n}.example/é" for n in range(4)),
    ]
    pages = [
        (n, rng.choice(urls), f"page {n}", NOON + timedelta(hours=rng.randrange(40)))
        for n in range(300)
    ]
    records_df = read_archives(
        write_archives(
            spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path), "fetched"
        )
    )
    index_df = capture_index(
        with_conflicting_columns(records_df, "url_key"), range_captures=25
    )

    actual = sorted(
        rows(index_df.select("position", "url_key", "captured_at", "path", "offset"))
    )
    assert [row[0] for row in actual] == list(range(1, 301))
    assert [row[1:] for row in actual] == sorted(row[1:] for row in actual)
    hot_key_count = sum("hot" in page[1].lower() for page in pages)
    assert min(rows(capture_histories(index_df)))[:3] == (
        "example,hot)/",
        1,
        hot_key_count,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    keys = [key for run in runs for key in run]
    order = list(loser_tree_merge(keys, list(accumulate(map(len, runs), initial=0))))
    assert sorted(order) == list(range(len(keys))) and [
        keys[i] for i in order
    ] == sorted(keys)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://me@www.News.example.org:443/a?z=1&b=2#top": "org,example,news)/a?b=2&z=1",
        "http://example.org:8080": "org,example:8080)/",
        "No Address": "no address",
        None: "",
    }
    assert (
        dict(
            rows(
                spark.createDataFrame(zip(expected_keys), "url string").select(
                    "url", url_key("url")
                )
            )
        )
        == expected_keys
    )


def test_empty_input_produces_empty_manifest_and_index(spark, tmp_path):
    manifest_df = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert (
        manifest_df.collect()
        == capture_index(read_archives(manifest_df)).collect()
        == []
    )


def test_rerun_overwrites_manifest(spark, tmp_path):
    for html in ("first", "second"):
        manifest_df = write_archives(
            spark.createDataFrame([(1, None, html, None)], PAGES_SCHEMA), str(tmp_path)
        )
    assert rows(read_archives(manifest_df).select("payload")) == [(b"second",)]


def test_path_without_scheme_does_not_fall_back_to_local_filesystem(spark, tmp_path):
    hadoop_conf, (mount_point, target_dir) = spark._jsc.hadoopConfiguration(), (
        tmp_path / "mount",
        tmp_path / "behind",
    )
    target_dir.mkdir()
    default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.shared.link.{mount_point}", target_dir.as_uri()
    )
    hadoop_conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        with pytest.raises(ValueError, match=f"viewfs://shared{mount_point}/warc"):
            write_archives(
                spark.createDataFrame([(1, None, "page", None)], PAGES_SCHEMA),
                f"{mount_point}/warc",
            )
    finally:
        hadoop_conf.set("fs.defaultFS", default_fs)
    assert list(tmp_path.rglob("*")) == [target_dir]


def test_truncated_file_raises(spark, tmp_path):
    # Deliberately truncate the gzip stream.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\n" * 50)[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(
            spark.createDataFrame([(f"{tmp_path}/cut.warc.gz",)], "path string")
        ).collect()


def test_archived_pages_query_returns_all_pages(spark):
    pages = rows(spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet"))
    actual = [row[:5] for row in rows(archived_pages(spark, data_dir("sf0.01")))]
    assert_same_rows(actual, [record[:5] for record in expected_records(pages)])
