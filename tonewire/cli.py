"""Command-line interface: write CSV reports from raw files, ingest or profile them, or run a job on an archive."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonewire.catalog import JOBS
from tonewire.operators.sentiment import CONVENTIONAL_RULES, DEFAULT_RULES
from tonewire.plans.feed_profile import profile_raw_folders, summarize_schema_drift
from tonewire.plans.ingest import ingest_raw_folders
from tonewire.plans.reports import FOCUS_TERM, REPORT_TERMS, run_report_jobs
from tonewire.session import build_session
from tonewire.sources.storage import checkpoint, write_table

# Required inputs for each report job.
_INPUTS = {"tweets": ("tweets", "positive", "negative"), "news": ("news",)}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tonewire").setLevel(logging.INFO)
    try:
        run_command(argv)
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def run_command(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> DataFrame | None:
    """Run one command in the given Spark session or a new one, then show and return its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job_fn in sorted(JOBS.items()):
            print(f"{name}: {inspect.getdoc(job_fn).splitlines()[0]}")
        return None
    if options.command == "reports":
        required_inputs = (
            name
            for job, names in _INPUTS.items()
            if options.job in (job, "both")
            for name in names
        )
        if missing := [
            f"--{name}" for name in required_inputs if not getattr(options, name)
        ]:
            parser.error(f"--job {options.job} needs {', '.join(missing)}")
    if options.command == "profile" and not (options.tweets or options.news):
        parser.error("profile needs --tweets, --news or both")
    result_df = options.run(spark or build_session(options.master), options)
    result_df.show(
        **(
            {"truncate": False, "vertical": True}
            if options.command == "reports"
            else {"truncate": 100}
        )
    )
    return result_df


def _write_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rules = CONVENTIONAL_RULES if options.conventional else DEFAULT_RULES
    tweet_inputs = (
        None
        if options.job == "news"
        else (options.tweets, options.positive, options.negative)
    )
    news_path = None if options.job == "tweets" else options.news
    report_args = rules, options.terms, options.focus, options.single_file
    return checkpoint(
        run_report_jobs(spark, options.output, tweet_inputs, news_path, *report_args)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines_df = ingest_raw_folders(spark, options.tweets, options.news, options.output)
    return lines_df.groupBy("feed", "outcome").count().orderBy("feed", "outcome")


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths = {
        feed: path for feed in ("tweets", "news") if (path := getattr(options, feed))
    }
    drift_df = write_table(
        summarize_schema_drift(profile_raw_folders(spark, options.output, **paths)),
        options.output,
        "feed_drift",
    )
    return drift_df.orderBy(
        drift_df.status == "stable", ~drift_df.is_used, "feed", "path"
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_fn = JOBS[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job_fn).parameters
    result_df = job_fn(
        spark,
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    return write_table(result_df, options.output, f"{options.job}_result")


def _parse_term(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("a term must not be blank")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonewire", description="Sentiment and term relevance on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    reports = commands.add_parser(
        "reports", help="write the CSV reports from raw files"
    )
    reports.add_argument(
        "--job", choices=[*_INPUTS, "both"], default="both", help="the job to run"
    )
    reports.add_argument("--tweets", help="JSON-lines tweets: a file, folder or glob")
    reports.add_argument(
        "--news", help="JSON-lines news responses: a file, folder or glob"
    )
    reports.add_argument("--positive", help="positive words, one per line")
    reports.add_argument("--negative", help="negative words, one per line")
    reports.add_argument(
        "--output", required=True, help="folder in which each report gets a folder"
    )
    reports.add_argument(
        "--terms",
        nargs="+",
        type=_parse_term,
        default=REPORT_TERMS,
        help="terms of the IDF report",
    )
    reports.add_argument(
        "--focus",
        type=_parse_term,
        default=FOCUS_TERM,
        help="term of the other two news reports",
    )
    reports.add_argument(
        "--conventional",
        action="store_true",
        help="drop links, fold case and count repeats",
    )
    reports.add_argument(
        "--single-file",
        action="store_true",
        help="write each report as exactly one file",
    )
    reports.set_defaults(run=_write_reports)

    ingest = commands.add_parser(
        "ingest", help="load raw files into numbered lines and typed tables"
    )
    ingest.add_argument(
        "--tweets", required=True, help="JSON-lines tweets: a file, folder or glob"
    )
    ingest.add_argument(
        "--news",
        required=True,
        help="JSON-lines news responses: a file, folder or glob",
    )
    ingest.add_argument("--output", required=True, help="folder for the tables")
    ingest.set_defaults(run=_ingest)

    profile = commands.add_parser(
        "profile", help="find the fields of raw files, and those that changed"
    )
    profile.add_argument("--tweets", help="JSON-lines tweets: a file, folder or glob")
    profile.add_argument(
        "--news", help="JSON-lines news responses: a file, folder or glob"
    )
    profile.add_argument(
        "--output",
        required=True,
        help="folder for the tables feed_profile and feed_drift",
    )
    profile.set_defaults(run=_profile)

    run = commands.add_parser("run", help="run a job on an archive of Parquet tables")
    run.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="a name from 'tonewire list'"
    )
    run.add_argument("--data", required=True, help="the archive folder")
    run.add_argument(
        "--output", required=True, help="folder for the job's tables and <job>_result"
    )
    run.set_defaults(run=_run_job)
    return parser
