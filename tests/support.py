"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tonewire import settings
from tonewire.catalog import sql_definitions

# Disable list inlining and broadcast joins regardless of input size.
NO_BROADCAST_CONF = {
    settings.INLINE_ENTRIES: "0",
    settings.BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    """Return the path of the generated archive for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(archive_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``archive_dir``."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    df: DataFrame, query_name: str, archive_dir: str | Path, definitions=sql_definitions
) -> int:
    """Assert that the schema and rows match the SQL definition ``query_name``; return the row count."""
    with connect_duckdb(archive_dir) as connection:
        expected = connection.sql(definitions()[query_name])
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} against {expected.types}"
        actual = rows(df)
        assert_same_rows(actual, expected.fetchall())
    return len(actual)


@contextmanager
def dying_before_commit(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Make streams configured in this context fail after writing their first micro-batch, before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, write_then_fail)

    with monkeypatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        yield


_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
