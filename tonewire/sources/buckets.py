"""Parquet tables bucketed and sorted by a key, so joins and aggregations on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. This module stores the bucket spec in a sidecar file and registers
the table only while writing or opening it, so any later session can use the table without a metastore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonewire.sources.storage import qualify_path, read_text_file, write_note

# Lets sort-merge joins reuse the sort order within buckets instead of sorting again.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def write_bucketed(
    df: DataFrame, base_dir: str, name: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Overwrite the table ``base_dir/name`` with one sorted file per bucket and read it back.

    Two tables join without a shuffle if they have the same key type and bucket count.
    """
    spark = df.sparkSession
    path = qualify_path(spark, f"{base_dir}/{name}")
    writer = (
        df.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    with _temporary_table_name(spark) as temp_table:
        writer.saveAsTable(
            temp_table, "parquet", "overwrite", path=path, maxRecordsPerFile=0
        )
    schema_ddl = df.schema.toNullable().toDDL()
    write_note(
        spark,
        f"{path}/_layout",
        json.dumps({"columns": schema_ddl, "key": bucket_key, "buckets": num_buckets}),
    )
    return read_bucketed(spark, base_dir, name)


def read_bucketed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` in any session. A partially written table is treated as missing."""
    spec = _read_bucket_spec(spark, base_dir, name)
    location = (
        qualify_path(spark, f"{base_dir}/{name}")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_table_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({spec['columns']}) USING parquet CLUSTERED BY (`{spec['key']}`) "
            f"SORTED BY (`{spec['key']}`) INTO {spec['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(temp_table)


def get_bucket_count(spark: SparkSession, base_dir: str, name: str) -> int:
    """Return the table's bucket count, which another table must match to join it without a shuffle."""
    return _read_bucket_spec(spark, base_dir, name)["buckets"]


def _read_bucket_spec(spark: SparkSession, base_dir: str, name: str) -> dict:
    if not (spec_json := read_text_file(spark, f"{base_dir}/{name}/_layout")):
        raise FileNotFoundError(f"Missing input: {name} ({base_dir}/{name})")
    return json.loads(spec_json)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    temp_table = f"tonewire_{uuid.uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
