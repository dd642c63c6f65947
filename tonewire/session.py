"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Iterative jobs cycle through more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # With isolation enabled, each cloned session (e.g. for a streaming query) recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": False,
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    master: str | None = None, conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``conf`` overriding the defaults."""
    builder = SparkSession.builder.appName("tonewire").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
