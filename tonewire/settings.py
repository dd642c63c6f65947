"""Spark configuration read by the library, including its inlining and broadcast thresholds."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

INLINE_ENTRIES = "spark.tonewire.inlineEntries"
BROADCAST_BYTES = "spark.tonewire.broadcastBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_max_inline_entries(spark: SparkSession) -> int:
    """Return the maximum number of word list or watchlist entries to inline in tasks. Longer lists are joined."""
    return int(spark.conf.get(INLINE_ENTRIES, "50000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes. Larger tables use a salted shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
