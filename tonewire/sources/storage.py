"""File system helpers and shared storage for intermediate results.

Intermediate results are written to ``spark.checkpoint.dir``, never to executor-local disk,
so jobs survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonewire.settings import session_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can read and write."
            )
        shared_dir = tempfile.mkdtemp(prefix="tonewire-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tonewire/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new unique path for the job's output tables."""
    return output_dir or make_unique_path(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately clean up its shuffle files so they do not accumulate across steps."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(rows.select("*"))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table that is deleted when the application exits.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    return _stage_to_path(rows, make_unique_path(rows.sparkSession, "stage"))


def make_rolling_stager(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``stage`` function that deletes the previous staging table after writing each new one."""
    paths: list[str] = []

    def stage_next(rows: DataFrame) -> DataFrame:
        paths.append(make_unique_path(spark, "stage"))
        staged_df = _stage_to_path(rows, paths[-1])
        while len(paths) > 1:
            fs, hadoop_path = _get_fs_and_path(spark, paths.pop(0))
            fs.delete(hadoop_path, True)
        return staged_df

    return stage_next


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``stage`` function for a job's temporary tables, which are deleted when the context exits.

    Staging a table with ``partition_by`` enables partition pruning on that column.
    """
    scratch_dir = make_unique_path(spark, "scratch")
    try:
        yield lambda rows, partition_by=None: _write_and_read(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", partition_by
        )
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, base_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the Parquet table ``base_dir/name``, overwriting any existing data, and read it back."""
    path = f"{base_dir}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partitions: Iterable[str] | None = None,
) -> DataFrame:
    """Read a Parquet table, or only the given partition directories. Missing paths are treated as empty."""
    requested_dirs = (
        [path]
        if partitions is None
        else (f"{path}/{partition}" for partition in partitions)
    )
    existing_dirs = [
        directory for directory in requested_dirs if exists(spark, directory)
    ]
    if not existing_dirs:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_dirs)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Paths without a scheme resolve against the default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path)
    return statuses is not None and len(statuses) > 0


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, glob)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``, which must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a single-line text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(f"{text}\n".encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_note``, returning an empty string if it is missing or truncated."""
    if not exists(spark, path):
        return ""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode().rpartition("\n")[0]


def require_inputs(spark: SparkSession, **paths: str) -> None:
    """Fail fast with a ``FileNotFoundError`` listing all missing inputs, if there are any."""
    missing = [
        f"{name} ({path})" for name, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def is_smaller_than(spark: SparkSession, path: str, files: int, size: int) -> bool:
    """Return whether the path has fewer than ``files`` non-empty files and ``size`` bytes. Stops at either limit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_iter = fs.listFiles(hadoop_path, True)
    while files > 0 and size > 0 and file_iter.hasNext():
        file_size = file_iter.next().getLen()
        files = files - (file_size > 0)
        size = size - file_size
    return files > 0 and size > 0


def _stage_to_path(rows: DataFrame, path: str) -> DataFrame:
    staged_df = _write_and_read(rows, path)
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return staged_df


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back. This truncates the lineage, so shuffle files are cleaned up immediately."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage that Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
