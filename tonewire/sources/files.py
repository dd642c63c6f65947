"""Line-oriented input files and CSV output files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tonewire.sources.storage import stage

# RFC 4180 CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved. Setting
# lineSep explicitly stops the parser from normalizing a CR or CRLF inside a field.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(position, line)``.

    ``position`` is unique and sorts in input order: by file path, then by position within the file. Each file
    block is read sequentially by one task, so a monotonically increasing ID orders the lines within the block.
    """
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        position.alias("position"), col("value").alias("line")
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one entry per line as ``(line)``."""
    return spark.read.text(path).toDF("line")


def write_csv(
    df: DataFrame, base_dir: str, name: str, single_file: bool = False
) -> str:
    """Write CSV files to ``base_dir/name``, overwriting existing output, and return the path.

    Each partition becomes one file with a header, so sort order is preserved in file name order. With
    ``single_file``, rows are still computed and sorted in parallel, then written in that order by a single task.
    """
    path = f"{base_dir}/{name}"
    if single_file:
        df = to_single_sorted_partition(
            df.withColumn("_place", monotonically_increasing_id()), ["_place"]
        ).drop("_place")
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
    return path


def to_single_sorted_partition(
    df: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a small DataFrame into one optionally sorted partition. Upstream stages still run in parallel."""
    repartitioned_df = df.repartition(1)
    return (
        repartitioned_df.sortWithinPartitions(*order_by)
        if order_by
        else repartitioned_df
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``write_csv`` output. Empty strings are read as null; without a schema, all columns are strings."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``(file, record_no, fields)``, one row per record. Each file's header is record 0."""
    records_df = spark.read.options(**CSV_DIALECT).csv(
        path, header=False, multiLine=True, mode="FAILFAST"
    )
    # Records may span lines, so one task reads each file in full and its generated IDs are consecutive.
    indexed_df = records_df.select(
        "_metadata.file_path", monotonically_increasing_id(), array(*records_df.columns)
    )
    indexed_df = stage(indexed_df.toDF("file", "place", "fields"))
    offsets_df = indexed_df.groupBy("file").agg(F.min("place").alias("first"))
    return indexed_df.join(offsets_df, "file").selectExpr(
        "file", "place - first AS record_no", "fields"
    )
