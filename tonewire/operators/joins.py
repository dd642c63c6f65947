"""Skew-resistant joins that use broadcasting or salting so that no hot key ends up in a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tonewire import settings
from tonewire.sources.storage import checkpoint

# Hot keys are detected among the most frequent keys in a sample of the rows.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 10_000

# Hot keys are split into salt buckets this many times smaller than a partition, so that hashing spreads them evenly.
_PIECES_PER_PARTITION = 32


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect a word list if it is small enough to inline in tasks, otherwise return None.

    The row count must be within the inline entry limit, and each row within its share of the broadcast limit.
    """
    max_rows = settings.get_max_inline_entries(table.sparkSession)
    row_fits = _estimate_row_bytes(
        table
    ) * max_rows <= settings.get_max_broadcast_bytes(table.sparkSession)
    rows = [
        row
        for (row,) in table.coalesce(1)
        .limit(max_rows + 1)
        .select(when(row_fits, struct("*")))
        .collect()
    ]
    return rows if len(rows) <= max_rows and None not in rows else None


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the broadcast limit."""
    (total_bytes,) = table.agg(F.sum(_estimate_row_bytes(table))).first()
    return (total_bytes or 0) <= settings.get_max_broadcast_bytes(table.sparkSession)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to the lookup ``table``, handling skewed join keys in ``facts``.

    The table is broadcast if it fits; otherwise the hot keys are salted. The size check and hot key detection both
    scan their input, so pass a stored or checkpointed table, and set ``small`` if its size is already known.
    ``how`` must be an inner, left, semi or anti join. Identical rows get the same salt, so ``facts`` should include
    a column that distinguishes rows with the same key.
    """
    if fits_broadcast(table) if small is None else small:
        return facts.join(broadcast(table), on, how)
    salting = _SaltingPlan.measure(facts, on)
    return salting.join(salting.scatter(facts), table, how)


def skew_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join two stored tables that may both be skewed on the join key.

    ``right`` is broadcast if it fits. Otherwise each hot key is spread over a grid of tasks: each side is salted
    according to its own frequency of that key, and replicated across all salts of the other side.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), on)
    salting_plans = {
        "_left_salt": _SaltingPlan.measure(left, on),
        "_right_salt": _SaltingPlan.measure(right, on),
    }

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted_df = (
            salting_plans[salt_col].scatter(rows).withColumnRenamed("_salt", salt_col)
        )
        return salted_df.withColumn(
            other_salt_col,
            explode(sequence(lit(0), salting_plans[other_salt_col].salts - 1)),
        )

    salted_right = salt_and_replicate(right, *reversed(salting_plans)).hint("merge")
    return (
        salt_and_replicate(left, *salting_plans)
        .join(salted_right, [on, *salting_plans])
        .drop(*salting_plans)
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, like: DataFrame, on: str, then_group_by: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeated inner ``lookup`` joins of ``facts`` to tables the size of ``like``.

    The facts are partitioned once and cached, which saves one shuffle per iteration. They are partitioned by the
    salted join key or, if the tables are broadcast, by ``then_group_by``, whose groups must all be small.
    """
    num_partitions = settings.get_shuffle_partitions(facts.sparkSession)
    salting = None if fits_broadcast(like) else _SaltingPlan.measure(facts, on)
    prepared_df = facts
    if salting is not None:
        prepared_df = (
            salting.scatter(facts)
            .repartition(num_partitions, on, "_salt")
            .sortWithinPartitions(on, "_salt")
        )
    elif then_group_by is not None:
        prepared_df = facts.repartition(
            num_partitions, then_group_by
        ).sortWithinPartitions(then_group_by)

    def join(table: DataFrame) -> DataFrame:
        if salting is None:
            return prepared_df.join(broadcast(table), on)
        return salting.join(prepared_df, table, "inner")

    prepared_df.persist().count()
    try:
        yield join
    finally:
        prepared_df.unpersist()


def aggregate_lookup_matches(
    rows: DataFrame, probes: Column, table: DataFrame, on: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over the ``table`` rows whose key is in each row's ``probes`` array.

    Rows without a match get nulls. This is the shuffle-join fallback for lists too large to inline in tasks.
    """
    keyed_df = checkpoint(rows.withColumn("_row", monotonically_increasing_id()))
    probe_df = keyed_df.select("_row", explode(array_distinct(probes)).alias(on))
    matches_by_row = lookup(probe_df, table, on).groupBy("_row")
    aggregated_df = matches_by_row.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return keyed_df.join(aggregated_df, "_row", "left").drop("_row")


@dataclass(frozen=True)
class _SaltingPlan:
    """Splits each hot key of a fact table into ``salts`` buckets, based on the key's share of the rows."""

    on: str
    salts: Column

    @classmethod
    def measure(cls, facts: DataFrame, on: str) -> _SaltingPlan:
        """Build a plan from sampled key frequencies. Sampling affects only the partitioning, never the result."""
        counts = (
            facts.select(xxhash64(on).alias("key"))
            .sample(_SAMPLE_FRACTION, seed=0)
            .rollup("key")
            .count()
        )
        top_counts = dict(
            counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
        )
        rows_per_salt = top_counts.pop(None, 0) / (
            settings.get_shuffle_partitions(facts.sparkSession) * _PIECES_PER_PARTITION
        )
        keys_by_salt_count = defaultdict(list)
        for key, count in top_counts.items():
            if count >= 2 * rows_per_salt:
                keys_by_salt_count[
                    2 ** math.ceil(math.log2(count / rows_per_salt))
                ].append(f"{key}L")
        salts = lit(1)
        for salt_count, keys in keys_by_salt_count.items():
            salts = when(
                F.expr(f"xxhash64(`{on}`) IN ({', '.join(keys)})"), salt_count
            ).otherwise(salts)
        return cls(on, salts)

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Add a deterministic ``_salt`` from the row's values, so a retried task sends rows to the same partitions."""
        return facts.withColumn(
            "_salt", pmod(xxhash64(*facts.columns), self.salts).cast("int")
        )

    def join(self, salted_df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        replicated_df = table.withColumn(
            "_salt", explode(sequence(lit(0), self.salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.on, "_salt"], how
        ).drop("_salt")


def _estimate_row_bytes(table: DataFrame) -> Column:
    return sum(
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        ),
        lit(16),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    slot_bytes = lit(8).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(total_bytes, slot_bytes)
    return slot_bytes
