"""Persistent tables maintained by Structured Streaming queries.

Late rows are never dropped. Most tables therefore use no watermark and keep all their state in Parquet tables,
where each batch is added as a numbered load. The rest are configured using ``with_state_store``.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewire.settings import session_settings
from tonewire.sources.loads import KeyedTable, MergedTable, Transform

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a function to ``read`` its output table.

    The checkpoint is stored next to the table, so a restarted stream resumes where it stopped.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    start_settings: Callable[[], AbstractContextManager] = nullcontext

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Update the table on a processing-time trigger until the returned query is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: object) -> StreamingQuery:
        with self.start_settings():
            return self.writer.trigger(**trigger).start()


def with_state_store(spark: SparkSession, table: LiveTable) -> LiveTable:
    """Configure a stream to use the minimum of its watermarks and store state in RocksDB instead of on the heap.

    Each batch's state changelog is written to the checkpoint, so the state survives executor loss.
    """
    settings = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY).endswith(
        ".HDFSBackedStateStoreProvider"
    ):
        settings |= _ROCKSDB_CONF
    return replace(table, start_settings=lambda: session_settings(spark, settings))


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    table_name: str,
    write_batch: Callable[[int, DataFrame], object],
) -> DataStreamWriter:
    """Pass each batch to ``write_batch(batch_id, batch_df)``, which must be idempotent if the last batch is replayed."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_id, batch_df)

    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/{table_name}_progress"
    ).foreachBatch(handle_batch)


def upsert_by_day(
    stream: DataFrame,
    output_dir: str,
    table_name: str,
    prepare_batch: Transform,
    schema: str,
    merge: Transform,
) -> LiveTable:
    """Upsert a stream into a ``MergedTable``. ``prepare_batch`` converts a batch to a load whose last column is ``day``."""
    table = MergedTable(
        stream.sparkSession, output_dir, table_name, schema, merge, "day"
    )
    writer = for_each_batch(
        stream,
        output_dir,
        table_name,
        lambda batch_id, df: table.apply(batch_id, prepare_batch(df)),
    )
    return LiveTable(writer, lambda: table.read().drop("day"))


def upsert_by_key(
    stream: DataFrame,
    output_dir: str,
    table_name: str,
    prepare_batch: Transform,
    schema: str,
    merge: Transform,
    format_output: Transform = lambda df: df,
) -> LiveTable:
    """Upsert a stream into a ``KeyedTable``. ``prepare_batch`` converts a batch to a load; ``format_output`` runs on read."""
    table = KeyedTable(stream.sparkSession, f"{output_dir}/{table_name}", schema, merge)
    writer = for_each_batch(
        stream,
        output_dir,
        table_name,
        lambda batch_id, df: table.apply(batch_id, prepare_batch(df)),
    )
    return LiveTable(writer, lambda: format_output(table.read()))
