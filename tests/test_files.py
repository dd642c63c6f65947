"""Tests for raw file ingestion and CSV report output. All feed lines, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from tests.support import rows
from tonewire import JOBS, cli
from tonewire.plans import ingest, reports
from tonewire.settings import session_settings
from tonewire.sources import feeds
from tonewire.sources.files import read_csv, read_lines, write_csv

TOP_ARTICLE = {
    "title": 'He said "Canada"',
    "content": " canada,\r\ncanada\\",
    "description": None,
}


@pytest.fixture
def inputs(tmp_path) -> dict[str, str]:
    article = {
        "title": "Canada and more",
        "content": "Business as usual",
        "description": "none",
    }
    files = {
        "tweets": [
            '{"text": "good day"}',
            '{"text": "cut',
            "",
            '{"text": "!!"}',
            '{"text": "bad, so bad"}',
        ],
        "news": map(
            json.dumps,
            [
                {"articles": [article, None]},
                {"status": "error"},
                {"articles": [{}, TOP_ARTICLE]},
            ],
        ),
        "positive": ["good", "", " good ", "well-known", "Top"],
        "negative": ["bad", "good-ish", "Top"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    return {name: str(tmp_path / name) for name in files}


def records(report: Path) -> list[list[str]]:
    """Read a CSV report without Spark, returning the header and then the rows of all part files in filename order."""
    parts = []
    for path in sorted(report.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def test_write_all_reports_overwrites_partial_output_and_keeps_unrelated_files(
    spark, inputs, tmp_path, caplog
):
    output_dir = tmp_path / "out"
    (output_dir / "sentiment_report" / "_temporary").mkdir(parents=True)
    (output_dir / "sentiment_report" / "part-stale.csv").write_text("half a rep")
    (output_dir / "notes.txt").write_text("mine")

    with caplog.at_level("INFO", "tonewire"):
        summary_df = reports.write_all_reports(spark, *inputs.values(), str(output_dir))

    assert rows(summary_df.select("report", "row_count")) == list(
        zip(reports.REPORTS, [3, 5, 2, 1])
    )
    assert "Read 4 tweet records" in caplog.text
    assert (output_dir / "notes.txt").read_text() == "mine"
    assert records(output_dir / "sentiment_report") == [
        ["tweetNumber", "tweet", "positiveWords", "negativeWords", "polarity"],
        ["1", "day good", "[good]", "", "Positive"],
        ["", "", "", "", ""],
        ["2", "bad so", "", "[bad]", "Negative"],
    ]
    assert records(output_dir / "idf_report")[1:] == [
        ["4", "canada", "2", "2.0", "0.3"],
        ["4", "halifax", "0", "", ""],
        ["4", "university", "0", "", ""],
        ["4", "dalhousie university", "0", "", ""],
        ["4", "business", "1", "4.0", "0.6"],
    ]
    assert records(output_dir / "frequency_report")[1:] == [
        ["1", "1.0", "7.0"],
        ["2", "3.0", "7.0"],
    ]
    assert records(output_dir / "top_article_report")[1:] == [
        [TOP_ARTICLE["content"], "", TOP_ARTICLE["title"]]
    ]
    assert [
        len(list((output_dir / name).glob("*.csv")))
        for name in ("idf_report", "top_article_report")
    ] == [1, 1]


@pytest.mark.parametrize(
    ("term", "summary"),
    [
        (
            "CANADA",
            (4, 2, 3 / 7, 2, TOP_ARTICLE["content"], None, TOP_ARTICLE["title"]),
        ),
        ("Toronto", (4, 0, *[None] * 5)),
    ],
)
def test_news_summary_includes_top_article_when_term_matches(
    spark, inputs, tmp_path, term, summary
):
    assert rows(
        reports.write_news_reports(
            spark, inputs["news"], str(tmp_path), focus_term=term
        )
    ) == [summary]
    assert len(records(tmp_path / "top_article_report")) == 1 + (summary[1] > 0)
    assert len(records(tmp_path / "idf_report")) == 1 + len(reports.REPORT_TERMS)


def test_news_job_parses_each_line_once(spark, inputs, tmp_path, monkeypatch):
    line_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            line_counter.add(len(batch))
            yield batch

    def read_lines_spy(*args):
        lines_df = read_lines(*args)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(feeds, "read_lines", read_lines_spy)
    reports.write_news_reports(spark, inputs["news"], str(tmp_path)).collect()
    assert line_counter.value == 3


def test_cli_runs_each_report_job_separately_and_prints_summary(
    spark, inputs, tmp_path, capsys
):
    def run_job(job: str, *input_names: str) -> str:
        path_args = (f"--{name}={inputs[name]}" for name in input_names)
        assert (
            cli.main(
                ["reports", f"--job={job}", *path_args, f"--output={tmp_path}/out"]
            )
            == 0
        )
        return " ".join(capsys.readouterr().out.split())

    assert "records_read | 4" in run_job("tweets", "tweets", "positive", "negative")
    tweet_report_files = set((tmp_path / "out").glob("*/*.csv"))
    assert {file.parent.name for file in tweet_report_files} == {"sentiment_report"}
    stdout = run_job("news", "news")
    assert (
        f"max_density | {3 / 7} article_number | 2" in stdout
        and TOP_ARTICLE["title"] in stdout
    )
    assert tweet_report_files < set((tmp_path / "out").glob("*/*.csv"))
    with pytest.raises(SystemExit):
        run_job("both", "news")


def test_ingest_loads_raw_files_and_picks_up_new_files_on_rerun(
    spark, inputs, tmp_path
):
    feed_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    feed_dir.mkdir()
    (feed_dir / "b+é 1%.json").write_text(
        '{"id": 7, "text": "é"}\n\n{"limit": {}}\n', encoding="utf-8"
    )
    assert (
        cli.main(
            [
                "ingest",
                f"--tweets={feed_dir}",
                f"--news={inputs['news']}",
                f"--output={output_dir}",
            ]
        )
        == 0
    )
    (feed_dir / "a.json").write_text('{"id": 8\n')
    audit_rows = sorted(
        rows(
            ingest.ingest_raw_folders(spark, str(feed_dir), inputs["news"], output_dir)
        )
    )
    assert [row[-2:] for row in audit_rows[:3]] == [
        ("loaded", 2),
        ("no_record", 0),
        ("loaded", 2),
    ]
    assert [row[1:] for row in audit_rows[3:]] == [
        ("a.json", 1, 1, 8, "malformed", 0),
        ("b+é 1%.json", 1, 2, 22, "loaded", 1),
        ("b+é 1%.json", 2, 3, 0, "blank", 0),
        ("b+é 1%.json", 3, 4, 13, "no_record", 0),
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/ingested_tweets/outcome=kept").select(
            "tweet_id", "text"
        )
    ) == [(7, "é")]
    assert (
        spark.read.parquet(f"{output_dir}/line_verdicts")
        .groupBy()
        .sum("line_count")
        .first()[0]
        == 7
    )


def test_load_lexicon_trims_and_validates_words(spark, inputs, tmp_path):
    assert sorted(
        rows(
            ingest.load_lexicon(
                spark, inputs["positive"], inputs["negative"], str(tmp_path)
            )
        )
    ) == [
        ("Top", True, True, 2, False),
        ("bad", False, True, 1, True),
        ("good", True, False, 2, True),
        ("good-ish", False, True, 1, False),
        ("well-known", True, False, 1, False),
    ]


def test_line_positions_follow_input_order_across_files_and_splits(spark, tmp_path):
    expected = []
    for name, num_lines in (("a", 30), ("b", 900), ("c", 1), ("d", 400)):
        lines = [f"{name}{i}" for i in range(num_lines)]
        (tmp_path / name).write_text("\n".join(lines))
        expected += lines
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "10",
    }
    with session_settings(spark, small_split_conf):
        actual = rows(
            read_lines(spark, str(tmp_path)).orderBy("position").select("line")
        )
    assert [line for (line,) in actual] == expected


def test_parse_lines_accepts_only_single_valid_json_objects(spark):
    valid = ['{"id": 1}', ' {"x": [1, {}], "id": 1} ', '{"\\u0069d": 1}']
    malformed = [
        '{"id": 1',
        '{"id": 1,}',
        '{"id": 1}}',
        '{"id": 1} x',
        '{"id": 1},{"id": 1}',
        '[{"id": 1}]',
    ]
    other_invalid = [
        "{'id': 1}",
        '{"id": 1, "x": NaN}',
        '{"id": 1}],"x":[{}',
        "null",
        "1",
        "",
        None,
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in valid + malformed + other_invalid], "line string"
    )
    parsed_df = feeds.parse_lines(lines_df, feeds.POST_SCHEMA).filter(
        "record IS NOT NULL"
    )
    assert rows(parsed_df.select("line", "record.id")) == [(line, 1) for line in valid]


@pytest.mark.parametrize(
    ("parse", "text", "instant"),
    [
        (
            feeds.tweet_time,
            "Fri Mar 01 15:35:50 +0000 2024",
            datetime(2024, 3, 1, 15, 35, 50),
        ),
        (
            feeds.tweet_time,
            "Fri Mar 01 15:35:50 +0130 2024",
            datetime(2024, 3, 1, 14, 5, 50),
        ),
        (feeds.tweet_time, "Fri Feb 30 15:35:50 +0000 2024", None),
        (feeds.tweet_time, "Mar 01 15:35:50 +0000 2024", None),
        (feeds.news_time, "2024-03-22T18:18:36Z", datetime(2024, 3, 22, 18, 18, 36)),
        (feeds.news_time, "2024-03-22 18:18:36", None),
    ],
)
def test_parses_feed_timestamps(spark, parse, text, instant):
    assert rows(
        spark.createDataFrame([(text,)], "time string").select(parse("time"))
    ) == [(instant,)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(',"\\\r\n \t#é\x00', repeat=length)
    ]
    expected = [(text, i, text) for i, text in enumerate([*texts, None])]
    df = spark.createDataFrame(expected, "first string, number int, last string")
    round_trip_df = read_csv(spark, write_csv(df, str(tmp_path), "export"), df.schema)
    assert rows(round_trip_df.orderBy("number")) == expected


def test_valid_and_rejected_tweet_counts_match_input_after_rerun(
    spark, awkward, tmp_path
):
    for _ in range(2):
        valid_df = ingest.ingest_tweet_files(spark, awkward, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/ingested_tweets/outcome=set_aside")
    assert (
        valid_df.count() + rejected_df.count()
        == spark.read.parquet(f"{awkward}/tweet_lines.parquet").count()
    )
    assert {reason for (reason,) in rows(rejected_df.select("reason"))} == {
        "blank",
        "malformed",
        "no_id",
    }


def test_news_lines_without_articles_are_rejected_with_reason(spark, awkward, tmp_path):
    ingest.ingest_news_files(spark, awkward, str(tmp_path))
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/set_aside_news").groupBy("reason").count()
    )
    validation_df = ingest.validate_input_files(spark, awkward).filter(
        "feed = 'news' AND verdict IN ('blank', 'malformed', 'no_list')"
    )
    assert sorted(rows(reason_counts_df)) == sorted(
        rows(validation_df.groupBy("verdict").sum("line_count"))
    )


def test_cli_reports_all_missing_inputs_and_writes_no_output(
    spark, inputs, tmp_path, capsys
):
    paths = {
        **inputs,
        "news": f"{tmp_path}/*.absent",
        "negative": f"{tmp_path}/gone",
        "output": f"{tmp_path}/out",
    }
    assert (
        cli.main(["reports", *(f"--{name}={path}" for name, path in paths.items())])
        == 1
    )
    assert (
        f"Missing input: news ({paths['news']}), negative_words ({paths['negative']})"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_jobs(spark, awkward, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert (
        cli.main(
            ["run", "export_articles_csv", "--data", awkward, "--output", str(tmp_path)]
        )
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "articles_csv",
        "export_articles_csv_result",
    }


def test_single_file_option_overwrites_part_files_and_preserves_row_order(
    spark, inputs, tmp_path
):
    Path(inputs["tweets"]).write_text(
        "\n".join(
            json.dumps({"text": "good day" if n % 3 else "!!"}) for n in range(90)
        )
    )
    Path(inputs["news"]).write_text(
        "\n".join([json.dumps({"articles": [TOP_ARTICLE] * 3})] * 20)
    )
    command = [
        "reports",
        *(f"--{name}={path}" for name, path in inputs.items()),
        f"--output={tmp_path}/out",
    ]
    report_dirs = [tmp_path / "out" / report for report in reports.REPORTS]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cli.run_command(command, spark)
        multi_file_records = list(map(records, report_dirs))
        assert [
            len(list(report_dir.glob("*.csv"))) > 1 for report_dir in report_dirs
        ] == [True, False, True, False]
        cli.run_command([*command, "--single-file"], spark)
    assert [len(list(report_dir.glob("*.csv"))) for report_dir in report_dirs] == [
        1,
        1,
        1,
        1,
    ]
    assert list(map(records, report_dirs)) == multi_file_records
    records_df = reports.read_report_records(
        spark, f"{tmp_path}/out", [reports.SENTIMENT, reports.TOP_ARTICLE]
    )
    assert sorted(rows(records_df.filter("record_no < 3").drop("file_count"))) == [
        (
            "sentiment_report",
            0,
            "tweetNumber,tweet,positiveWords,negativeWords,polarity",
        ),
        ("sentiment_report", 1, None),
        ("sentiment_report", 2, "1"),
        ("top_article_report", 0, "content,description,title"),
        ("top_article_report", 1, None),
    ]


def test_empty_single_file_report_includes_header(spark, inputs, tmp_path):
    for feed in ("tweets", "news"):
        Path(inputs[feed]).write_text("")
    reports.write_all_reports(
        spark, *inputs.values(), f"{tmp_path}/out", single_file=True
    )
    records_df = reports.read_report_records(spark, f"{tmp_path}/out").drop("record_id")
    idf_rows = [(reports.IDF, record_no, 1) for record_no in range(1, 6)]
    assert sorted(rows(records_df)) == sorted(
        [*idf_rows, *((report, 0, 1) for report in reports.REPORTS)]
    )
