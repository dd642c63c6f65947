"""Tests for feed schema discovery. All feed lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest

from tests.archives import write_archive
from tests.support import assert_same_rows, rows
from tonewire import cli
from tonewire.plans.feed_profile import feed_schema_drift, feed_schema_profile

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
EDGE_CASE_LINES = [
    '{"a": {"gone": 1}, "\\u0061": [[], [null, {"": true}]]}',
    '{"a.b": 1, "a": {"b": 2e400, "B": 0.0001, "b c": 123456789012345678901234567890123456789012}}',
    ' {"quoted": "}]\\" [{ \\\\", "é\\n😀": {"deep": [1]}}\t',
    '{"n":' * 60 + "[]" + "}" * 60,
    json.dumps({"long": '\\"' * 50_000}),
    *(
        '{"a": 1} tail',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        '{"a": 01}',
        '{"a": 1,}',
        "[{}]",
        "7",
        "",
        None,
    ),
]


def walk_json(value, path="$"):
    children = (
        [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
    )
    if isinstance(value, dict):
        children = [(f"{path}.{key}", item) for key, item in value.items()]
    for child_path, item in children:
        yield child_path, JSON_TYPES.get(type(item), "number")
        yield from walk_json(item, child_path)


def random_json_value(rng, depth):
    members = {
        rng.choice("abc"): random_json_value(rng, depth - 1)
        for _ in range(rng.randrange(3) if depth else 0)
    }
    return rng.choice(
        [members, members, list(members.values()), None, False, -1.5, "x"]
    )


def make_feed_rows(*files):
    file_lines = [
        (f"file{file_index}", line)
        for file_index, lines in enumerate(files)
        for line in lines
    ]
    return [
        {"line_no": 10 * i, "file_name": name, "line": line}
        for i, (name, line) in enumerate(file_lines)
    ]


def test_profile_counts_match_python_json_reference(spark, tmp_path, either_route):
    rng = random.Random(0)
    feed_rows = make_feed_rows(
        EDGE_CASE_LINES,
        [json.dumps({"top": random_json_value(rng, 7)}) for _ in range(300)],
        EDGE_CASE_LINES * 2,
    )
    value_counts = Counter()
    line_numbers = defaultdict(set)
    for row in feed_rows:
        try:
            parsed = json.loads(row["line"] or "")
        except ValueError:
            continue
        for field in walk_json(parsed) if isinstance(parsed, dict) else ():
            value_counts[row["file_name"], field] += 1
            line_numbers[row["file_name"], field].add(row["line_no"])
    expected = [
        (file, *field, value_counts[file, field], len(field_lines), min(field_lines))
        for (file, field), field_lines in line_numbers.items()
    ]
    profile_df = feed_schema_profile(
        spark, write_archive(tmp_path, tweet_lines=feed_rows)
    )
    assert_same_rows(rows(profile_df.drop("feed", "novelty", "is_used")), expected)


def test_schema_drift_reports_added_removed_and_retyped_fields(spark, tmp_path):
    tweets = make_feed_rows(
        ['{"id": 1, "text": "a", "geo": null, "lang": 1}', '{"lang": "en"}'],
        ['{"id": "2", "text": null, "title": "b"}'],
        ['{"id": "3", "text": "c", "title": "d"}'],
    )
    archive_dir = write_archive(
        tmp_path / "in",
        tweet_lines=tweets,
        news_lines=make_feed_rows(['{"articles": [{"title": "e"}]}']),
    )
    profile_df = feed_schema_profile(spark, archive_dir, f"{tmp_path}/out").filter(
        "file_name > 'file0' AND novelty != 'known'"
    )
    assert sorted(
        rows(profile_df.select("file_name", "path", "json_type", "novelty"))
    ) == [
        ("file1", "$.id", "string", "new_type"),
        ("file1", "$.text", "null", "new_type"),
        ("file1", "$.title", "string", "new_path"),
    ]
    assert sorted(rows(feed_schema_drift(spark, archive_dir, f"{tmp_path}/out"))) == [
        ("news", "$.articles", "array", 1, 0, "file0", "file0", "stable", True),
        ("news", "$.articles[]", "object", 1, 0, "file0", "file0", "stable", True),
        (
            "news",
            "$.articles[].title",
            "string",
            1,
            0,
            "file0",
            "file0",
            "stable",
            True,
        ),
        ("tweets", "$.geo", "", 1, 1, "file0", "file0", "gone", False),
        ("tweets", "$.id", "number,string", 3, 0, "file0", "file2", "retyped", False),
        ("tweets", "$.lang", "number,string", 2, 0, "file0", "file0", "mixed", False),
        ("tweets", "$.text", "string", 3, 1, "file0", "file2", "stable", True),
        ("tweets", "$.title", "string", 2, 0, "file1", "file2", "added", False),
    ]


def test_profile_command_profiles_raw_files(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name, line in {
        "monday": '{"text": "a"}',
        "tuesday": '{"text": {"full": "b"}}',
    }.items():
        (tmp_path / "raw" / name).write_text(line)
    drift_df = cli.run_command(
        ["profile", f"--tweets={tmp_path}/raw", f"--output={tmp_path}/out"], spark
    )
    assert rows(drift_df.select("path", "status")) == [
        ("$.text", "retyped"),
        ("$.text.full", "added"),
    ]
    with pytest.raises(SystemExit):
        cli.run_command(["profile", f"--output={tmp_path}/out"], spark)
