"""Schema profiling and drift detection for the raw feeds.

The reports read a few declared fields and ignore the rest, so they do not detect added, renamed or retyped
fields. These jobs discover every field in the data and report where it changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import count_occurrences
from tonewire.functions.json_paths import (
    ALLOW_DUPLICATE_KEYS_CONF,
    declared_paths,
    typed_paths,
)
from tonewire.operators.joins import lookup
from tonewire.plans.ingest import read_numbered_lines
from tonewire.settings import session_settings
from tonewire.sources.feeds import NEWS_TEXT_SCHEMA, POST_TEXT_SCHEMA
from tonewire.sources.storage import (
    resolve_output_dir,
    require_inputs,
    scratch,
    stage,
    write_table,
)

# The schema that the reports use to read each feed.
_REPORT_SCHEMAS = {"tweets": POST_TEXT_SCHEMA, "news": NEWS_TEXT_SCHEMA}


@job
def feed_schema_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover every JSON path and type in each file of the two raw feeds, and store them as ``feed_profile``."""
    archive = Archive(spark, data_dir)
    feeds = {
        "tweets": archive.table("tweet_lines"),
        "news": archive.table("news_lines"),
    }
    return write_profile(feeds, resolve_output_dir(spark, output_dir))


@job
def feed_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each raw feed field was added, removed or retyped, and whether the reports read it."""
    return summarize_schema_drift(feed_schema_profile(spark, data_dir, output_dir))


def profile_raw_folders(
    spark: SparkSession, output_dir: str, **paths: str
) -> DataFrame:
    """Run ``write_profile`` on JSON Lines files. Each keyword names a feed, such as ``tweets`` or ``news``."""
    require_inputs(spark, **paths)
    return write_profile(
        {feed: read_numbered_lines(spark, path) for feed, path in paths.items()},
        output_dir,
    )


def write_profile(feeds: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Profile each feed's ``(file_name, line_no, line)`` rows and overwrite the ``feed_profile`` table.

    The table has one row per ``feed``, ``file_name``, ``path`` and ``json_type``, with ``value_count``,
    ``line_count`` and ``first_line_no``. ``novelty`` compares against the feed's earlier files in name order: new_path
    if none has the path, new_type if none has it with this type, else known. ``is_used`` flags paths the reports read.
    Only lines that are a single complete JSON object are profiled; the parser's nesting limit is 1000 levels.
    """
    if not feeds:
        raise ValueError("Give at least one feed.")
    feed_dfs = (
        df.select(lit(feed).alias("feed"), "file_name", "line_no", "line")
        for feed, df in feeds.items()
    )
    lines = reduce(DataFrame.union, feed_dfs)
    with session_settings(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF), scratch(
        lines.sparkSession
    ) as persist:
        counts = persist(
            _count_json_paths(lines).withColumn(
                "field", struct("feed", "path", "json_type")
            )
        )
        first_seen = counts.groupBy("field").agg(F.min("file_name").alias("type_since"))
        path_since = F.min("type_since").over(
            Window.partitionBy("field.feed", "field.path")
        )
        with_first_seen = lookup(
            counts, persist(first_seen.withColumn("path_since", path_since)), "field"
        )

        file = col("file_name")
        novelty = when(file == col("path_since"), "new_path").when(
            file == col("type_since"), "new_type"
        )
        schemas = {
            feed: StructType.fromDDL(f"struct<{fields}>")
            for feed, fields in _REPORT_SCHEMAS.items()
        }
        used_paths = [
            f"{feed} {path}"
            for feed, schema in schemas.items()
            for path in declared_paths(schema)
        ]
        profile = with_first_seen.select(
            *counts.drop("field").columns,
            novelty.otherwise("known").alias("novelty"),
            concat_ws(" ", "feed", "path").isin(used_paths).alias("is_used"),
        )
        return write_table(profile, output_dir, "feed_profile")


def summarize_schema_drift(profile: DataFrame) -> DataFrame:
    """Aggregate a stored profile to one row per ``feed`` and ``path``, with its ``json_types``, counts and file range.

    Nulls are counted in ``null_count`` rather than treated as a type. ``status`` is the first that applies: retyped,
    if one type first appears in a later file than another; mixed, if there were several types from the start; gone,
    if the path is missing from the feed's last file; added, if it is missing from the first file; otherwise stable.
    """
    file_range = F.min("file_name").alias("first_file"), F.max("file_name").alias(
        "last_file"
    )
    by_type = profile.groupBy("feed", "path", "is_used", "json_type").agg(
        F.sum("value_count").alias("n"), *file_range
    )
    is_null = col("json_type") == "null"
    type_first_seen = when(~is_null, col("first_file"))
    by_path = by_type.groupBy("feed", "path", "is_used").agg(
        sort_array(collect_list(when(~is_null, col("json_type")))).alias("types"),
        F.sum("n").alias("value_count"),
        F.sum(when(is_null, col("n")).otherwise(0)).alias("null_count"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        (F.min(type_first_seen) < F.max(type_first_seen)).alias("is_retyped"),
    )
    status = (
        when(col("is_retyped"), "retyped")
        .when(size("types") > 1, "mixed")
        .when(col("last_file") < col("feed_last"), "gone")
        .when(col("first_file") > col("feed_first"), "added")
    )
    feed_file_ranges = stage(
        profile.groupBy("feed").agg(*file_range).toDF("feed", "feed_first", "feed_last")
    )
    return lookup(by_path, feed_file_ranges, "feed").select(
        "feed",
        "path",
        array_join("types", ",").alias("json_types"),
        "value_count",
        "null_count",
        "first_file",
        "last_file",
        status.otherwise("stable").alias("status"),
        "is_used",
    )


def _count_json_paths(lines: DataFrame) -> DataFrame:
    """Count paths within each line first, so line counts need no distinct and only partial sums are shuffled."""
    per_line = lines.select(
        "feed",
        "file_name",
        "line_no",
        inline(count_occurrences(typed_paths(col("line")))),
    )
    counts = per_line.groupBy("feed", "file_name", "word").agg(
        F.sum("n").alias("value_count"),
        count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
    )
    type_and_path = split("word", " ", 2)
    path = type_and_path[1].alias("path")
    json_type = type_and_path[0].alias("json_type")
    return counts.select(
        "feed",
        "file_name",
        path,
        json_type,
        "value_count",
        "line_count",
        "first_line_no",
    )
