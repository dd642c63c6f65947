"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame of counters."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64


@dataclass(frozen=True)
class CountMinSketch:
    """Counts items in ``depth`` layers of ``width`` counters, stored as ``(counter, count)`` rows.

    The sketch never underestimates. With T items counted, it overestimates by more than ``e * T`` with probability
    at most ``(1 / (e * width)) ** depth``. Unlike Spark's binary sketch, it is built, merged and queried with
    ordinary aggregations and joins, so no single task has to collect all the partial sketches.
    """

    width: int = 1 << 18
    depth: int = 5

    def summarise(self, items: DataFrame, column: str) -> DataFrame:
        """Build a sketch, counting one item per row. The result has at most ``width * depth`` rows."""
        return items.select(self._counters(column)).groupBy("counter").count()

    def merge(self, *sketches: DataFrame) -> DataFrame:
        """Merge the sketches of several batches. The result equals a sketch built from all of their items."""
        return (
            reduce(DataFrame.unionByName, sketches)
            .groupBy("counter")
            .agg(F.sum("count").alias("count"))
        )

    def estimate(self, sketch: DataFrame, items: DataFrame, column: str) -> DataFrame:
        """Return ``(column, estimate, total)`` for each distinct item; ``total`` is the number of items counted."""
        item_counts = items.select(column, self._counters(column)).join(
            sketch, "counter", "left"
        )
        estimates = item_counts.groupBy(column).agg(
            F.min(coalesce("count", lit(0))).alias("estimate")
        )
        first_layer = sketch.filter(col("counter") < self.width)
        return estimates.withColumn(
            "total", first_layer.agg(coalesce(F.sum("count"), lit(0))).scalar()
        )

    def _counters(self, column: str) -> Column:
        buckets = (
            pmod(xxhash64(lit(layer), column), lit(self.width)) + layer * self.width
            for layer in range(self.depth)
        )
        return explode(array(*buckets)).alias("counter")
