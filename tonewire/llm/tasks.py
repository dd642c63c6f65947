"""Helpers for running NumPy code over a DataFrame's text column in batches of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.types import StructType

from tonewire.llm import arrays

Columns = Mapping[str, np.ndarray | pa.Array]

# Intermediate arrays use tens of bytes per byte of text, so limit the batch size to bound memory usage.
_BATCH_BYTES = 1 << 20


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = _BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split a column into batches of whole texts, releasing unused Arrow memory after each batch."""
    offsets = arrays.lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    for batch in arrays.batch_slices(offsets, batch_bytes):
        yield arrays.whole(texts[batch])
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def compute_text_metrics(
    batch_fn: Callable[[pa.Array], Columns], schema: str, text: Column | str = "text"
) -> Column:
    """Apply ``batch_fn`` to batches of texts and return a struct column with the fields in ``schema``."""

    @arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(batch_fn(batch)).to_struct_array()
                for batch in iter_text_batches(texts)
            ]
        )

    return metrics_udf(
        (col(text) if isinstance(text, str) else text).cast("string").cast("binary")
    )


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Append the fields of a struct, replacing columns of the same names.

    Unnesting keeps the optimizer from copying a costly struct into every filter and field that uses it.
    """
    return df.drop(*StructType.fromDDL(schema).names).select("*", inline(array(struct)))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickledModel(model))


class _PickledModel:
    def __init__(self, model: object) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
