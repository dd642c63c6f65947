"""Incrementally loaded Parquet tables that tolerate interrupted and repeated loads.

Each load's rows are stored under its ID, and all other state can be recomputed from them. Loads are therefore
idempotent: a rerun repairs partial writes without double counting. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tonewire.sources.storage import (
    glob_paths,
    read_text_file,
    read_table,
    get_size_bytes,
    write_note,
    write_table,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadLog:
    """A log of loads keyed by load ID. Appending the same ID again overwrites that load's rows.

    With ``partition_by``, each partition has one subdirectory per load, so reading selected partitions avoids
    listing files in the others, regardless of how long the history is.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def append(self, load_id: int, rows: DataFrame) -> list[str]:
        """Write a load and return the partitions affected by this or any previous run of it."""
        if self.partition_by is None:
            write_table(rows, self.path, f"load_id={load_id:d}")
            return []
        load_df = rows.withColumn("load_id", lit(load_id))
        written_partitions = _overwrite_partitions(
            load_df, self.path, self.partition_by, "load_id"
        )
        load_dirs = glob_paths(
            self.spark, f"{self.path}/{self.partition_by}=*/load_id={load_id:d}"
        )
        affected_partitions = {
            load_dir.split("/")[-2].partition("=")[2] for load_dir in load_dirs
        }
        for stale_partition in affected_partitions - written_partitions:
            empty_df = rows.drop(self.partition_by).limit(0)
            write_table(
                empty_df,
                f"{self.path}/{self.partition_by}={stale_partition}",
                f"load_id={load_id:d}",
            )
        return sorted(affected_partitions)

    def load_ids(self) -> list[int]:
        """Return the recorded load IDs in ascending order."""
        partition_glob = f"/{self.partition_by}=*" if self.partition_by else ""
        load_dirs = glob_paths(self.spark, f"{self.path}{partition_glob}/load_id=*")
        return sorted({int(load_dir.rpartition("=")[2]) for load_dir in load_dirs})

    def read_loads(self, load_ids: Iterable[int]) -> DataFrame:
        """Read the given loads from an unpartitioned log without listing the files of other loads."""
        load_dirs = [f"load_id={load_id:d}" for load_id in load_ids]
        return read_table(
            self.spark, self.path, f"{self.schema}, load_id bigint", load_dirs
        ).drop("load_id")

    def read(
        self, partitions: Collection | None = None, loads: Column | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered by ``partitions`` and by ``loads``, a predicate on ``load_id``."""
        partition_dirs = (
            None
            if partitions is None
            else [f"{self.partition_by}={value}" for value in partitions]
        )
        df = read_table(
            self.spark, self.path, f"{self.schema}, load_id bigint", partition_dirs
        )
        return (df if loads is None else df.filter(loads)).drop("load_id")

    def stream(self) -> DataFrame:
        """Read an unpartitioned log as a stream. Rerunning a load may deliver its rows again."""
        reader = self.spark.readStream.schema(self.schema).option(
            "ignoreMissingFiles", True
        )
        return reader.parquet(f"{self.path}/load_id=*")


class MergedTable:
    """A time-partitioned table at ``folder/name`` that materializes ``merge`` over all ``loads`` so far.

    ``schema`` is the schema of a load. ``partition_by`` must be a column of both the loads and the result. Each
    load reads and rewrites only the affected partitions, so ``merge`` must never combine rows across partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        merge: Transform,
        partition_by: str,
    ):
        self._folder = folder
        self._name = name
        self._merge = merge
        self.loads = LoadLog(spark, f"{folder}/{name}_loads", schema, partition_by)

    def apply(self, load_id: int, rows: DataFrame) -> None:
        """Append a load and recompute the affected partitions."""
        affected_partitions = self.loads.append(load_id, rows)
        merged_df = self._merge(self.loads.read(affected_partitions))
        overwrite_partitions(
            merged_df,
            self._folder,
            self._name,
            self.loads.partition_by,
            affected_partitions,
        )

    def read(self) -> DataFrame:
        """Read the materialized table."""
        schema = self._merge(self.loads.read(partitions=[])).schema
        return read_table(
            self.loads.spark, f"{self._folder}/{self._name}", schema
        ).select(*schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key, stored under ``path`` as a snapshot plus subsequent ``loads``.

    ``combine`` must reduce rows to one per key, preserve ``schema`` and give the same result however the rows were
    batched. A load writes only its own rows. Pending loads are compacted into a new snapshot once they are as large as
    the current one, so total compaction cost is proportional to the data loaded. Snapshots alternate between two
    directories, and a pointer file identifies the active one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Transform):
        self._spark = spark
        self._path = path
        self._combine = combine
        self.loads = LoadLog(spark, f"{path}/loads", schema)

    def apply(self, load_id: int, rows: DataFrame) -> None:
        """Append a load. An ID at or below the snapshot's last load ID invalidates it until the next compaction."""
        snapshot, last_id, pending_ids = self._state()
        # Exclude the latest load from the snapshot, since it is the one retried after a failure.
        prior_ids = [pending_id for pending_id in pending_ids if pending_id < load_id]
        if snapshot and load_id <= last_id:
            write_note(self._spark, f"{self._path}/_snapshot", "")
        elif len(prior_ids) > 1 and self._bytes(
            f"loads/load_id={n}" for n in prior_ids
        ) >= self._bytes([snapshot]):
            next_snapshot = "snapshot_b" if snapshot == "snapshot_a" else "snapshot_a"
            write_table(self._combined(snapshot, prior_ids), self._path, next_snapshot)
            write_note(
                self._spark,
                f"{self._path}/_snapshot",
                f"{next_snapshot} {prior_ids[-1]}",
            )
        self.loads.append(load_id, self._combine(rows))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot, _, pending_ids = self._state()
        return self._combined(snapshot, pending_ids)

    def _state(self) -> tuple[str, int, list[int]]:
        """Return the active snapshot name (empty if none), its last load ID and the uncompacted load IDs."""
        snapshot, _, last_id = read_text_file(
            self._spark, f"{self._path}/_snapshot"
        ).partition(" ")
        pending_ids = [
            load_id
            for load_id in self.loads.load_ids()
            if not snapshot or load_id > int(last_id)
        ]
        return snapshot, int(last_id or 0), pending_ids

    def _combined(self, snapshot: str, load_ids: list[int]) -> DataFrame:
        df = self.loads.read_loads(load_ids)
        if snapshot:
            df = df.unionByName(
                read_table(self._spark, f"{self._path}/{snapshot}", self.loads.schema)
            )
        return self._combine(df) if snapshot or len(load_ids) > 1 else df

    def _bytes(self, subdirs: Iterable[str]) -> int:
        return sum(
            get_size_bytes(self._spark, f"{self._path}/{subdir}")
            for subdir in subdirs
            if subdir
        )


def overwrite_partitions(
    rows: DataFrame, folder: str, name: str, column: str, partition_values: Collection
) -> None:
    """Overwrite the given partitions of a table with ``rows``, leaving other partitions untouched."""
    written_partitions = (
        _overwrite_partitions(rows, f"{folder}/{name}", column)
        if partition_values
        else set()
    )
    # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
    for stale_partition in set(map(str, partition_values)) - written_partitions:
        write_table(
            rows.drop(column).limit(0),
            f"{folder}/{name}",
            f"{column}={stale_partition}",
        )


def backfill_loads(
    rows: DataFrame, sequence_col: str, loads: int, log: LoadLog
) -> Iterator[tuple[int, DataFrame]]:
    """Split a full archive into loads numbered from 0, using equal-width ranges of the arrival sequence number.

    The backfill replaces the entire log: any other load ID already recorded is yielded with an empty DataFrame.
    """
    min_seq, max_seq = rows.agg(F.min(sequence_col), F.max(sequence_col)).first()
    starts = (
        range(0)
        if min_seq is None
        else range(min_seq, max_seq + 1, (max_seq - min_seq) // loads + 1)
    )
    for load_id in reversed(log.load_ids()):
        if load_id not in range(len(starts)):
            yield load_id, rows.limit(0)
    for load_id, start in enumerate(starts):
        yield load_id, rows.filter(
            col(sequence_col).between(start, min(start + starts.step - 1, max_seq))
        )


def _overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> set[str]:
    """Write with dynamic partition overwrite and return the values written for the first partition column."""
    observation = Observation()
    writer = rows.observe(
        observation, collect_set(columns[0]).alias("values")
    ).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(
        path
    )
    return set(map(str, observation.get["values"]))
