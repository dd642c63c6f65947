"""Order-dependent operations that avoid moving a whole table or skewed group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from tonewire.functions.arrays import literal_array
from tonewire.operators.joins import lookup
from tonewire.settings import get_shuffle_partitions
from tonewire.sources.storage import checkpoint, stage

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, which must break all ties. Nulls sort first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    ``extra_aggs`` are computed over all versions of a key and replace columns of the same name.
    """
    grouped = df.groupBy(*key)
    excluded_cols = grouped.agg(*extra_aggs).columns if extra_aggs else key
    version = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return grouped.agg(
        *(max_by(c, version).alias(c) for c in df.columns if c not in excluded_cols),
        *extra_aggs,
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def number_rows(
    sorted_df: DataFrame, output_col: str, start: int = 1, where: Column | None = None
) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame, preserving its order.

    Rows are numbered within each partition and offset by the row count of the preceding partitions. Rows that
    fail ``where`` stay in position, get null and do not consume a number. Sorting samples its input, so stage an
    expensive input before ``orderBy``.
    """
    # The id increments only when evaluated, i.e. for rows that satisfy the condition.
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed = checkpoint(
        sorted_df.withColumns(
            {
                output_col: row_index if where is None else when(where, row_index),
                "_slice": spark_partition_id(),
            }
        )
    )
    (offset,) = _compute_partition_offsets(indexed, [count(output_col)])
    return indexed.withColumn(output_col, col(output_col) + offset + start).drop(
        "_slice"
    )


def number_in_groups(
    staged_df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    volume_rows: int,
) -> DataFrame:
    """Add 1-based row numbers per group by ``order_by``, whose first column must be numeric. Nulls sort first.

    Rows are shuffled once and not materialized again. An initial pass counts each group's rows per quantile bucket
    and merges a large group's buckets into chunks of about ``volume_rows``. Each chunk is numbered in its own task,
    offset by the preceding rows. The result has the 0-based chunk index in ``volume`` and is partitioned by group and
    ``volume``, so aggregating within those keys needs no further shuffle.
    """
    join_key = struct(group_col, "_stretch").alias("_cell")
    bucketed = _with_quantile_bucket(staged_df, order_by[0])
    group_window = Window.partitionBy(group_col)
    buckets = (
        bucketed.groupBy(group_col, "_stretch")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_stretch")) - col("_rows"),
        )
        .withColumn(
            "volume",
            dense_rank().over(group_window.orderBy(expr(f"_before div {volume_rows}")))
            - 1,
        )
        .withColumn(
            "_before", F.min("_before").over(Window.partitionBy(group_col, "volume"))
        )
    )
    offsets = checkpoint(
        buckets.filter(col("volume") > 0).select(join_key, "volume", "_before")
    )
    input_cols = [column for column in staged_df.columns if column != "volume"]
    chunked = lookup(
        bucketed.select(*input_cols, join_key), offsets, "_cell", "left"
    ).fillna(0, ["volume", "_before"])
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "volume").orderBy(*order_by)
    )
    return chunked.withColumn(output_col, col("_before") + row_number).drop(
        "_cell", "_before"
    )


def running_totals(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace integer ``columns`` with their cumulative sums, including the current row."""
    partitioned = checkpoint(_with_range_partition_id(df, order_by))
    offsets = _compute_partition_offsets(
        partitioned, [F.sum(column) for column in columns]
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        column: F.sum(column).over(window) + offset
        for column, offset in zip(columns, offsets)
    }
    return partitioned.withColumns(totals).drop("_slice")


def count_changes(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``changes`` per group: the number of times ``value_col`` differs between consecutive rows.

    Large groups are range-partitioned and counted in parallel. Only each partition's first and last values are
    then compared, to count changes at partition boundaries.
    """
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    partition_stats = (
        _with_range_partition_id(df, [group_col, *order_by])
        .withColumns(
            {
                "_previous": lag(value_col).over(partition_window),
                "_step": F.row_number().over(partition_window),
            }
        )
        .groupBy(group_col, "_slice")
        .agg(
            count_if(col(value_col) != col("_previous")).alias("inside"),
            min_by(value_col, "_step").alias("opening"),
            max_by(value_col, "_step").alias("closing"),
        )
    )
    is_boundary_change = col("opening") != lag("closing").over(
        Window.partitionBy(group_col).orderBy("_slice")
    )
    changes = F.sum("inside") + count_if("at_cut")
    return (
        partition_stats.withColumn("at_cut", is_boundary_change)
        .groupBy(group_col)
        .agg(changes.alias("changes"))
    )


def find_run_starts(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each run of equal ``value_col`` values within a group.

    Adds the ``previous`` value and a 1-based ``run`` number. ``group_col`` must not be null. Large groups are
    range-partitioned and processed in parallel. Only each partition's first and last values are then compared, to
    merge runs that cross a partition boundary and offset the run numbers.
    """
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    row_number = F.row_number().over(partition_window)
    numbered = _with_range_partition_id(df, [group_col, *order_by]).withColumns(
        {"previous": lag(value_col).over(partition_window), "_step": row_number}
    )
    is_partition_start = col("_step") == 1
    run_starts = stage(
        numbered.filter(
            is_partition_start | ~col(value_col).eqNullSafe(col("previous"))
        ).withColumn("_step", row_number)
    )

    boundary_aggs = min_by(value_col, "_step").alias("_opening"), max_by(
        value_col, "_step"
    ).alias("_closing")
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    partition_stats = run_starts.groupBy(group_col, "_slice").agg(
        count("*").alias("_runs"), *boundary_aggs
    )
    boundaries = (
        partition_stats.withColumns(
            {
                "_carried": lag("_closing").over(group_window),
                "_ahead": lag("_runs").over(group_window),
            }
        )
        .filter(col("_ahead").isNotNull())
        .withColumn("_goes_on", col("_opening").eqNullSafe(col("_carried")))
        .withColumn(
            "_before",
            F.sum(col("_ahead") - col("_goes_on").cast("int")).over(group_window),
        )
        .select(group_col, "_slice", "_carried", "_goes_on", "_before")
    )
    joined = run_starts.join(boundaries, [group_col, "_slice"], "left").filter(
        ~(is_partition_start & col("_goes_on").eqNullSafe(True))
    )
    previous = (
        when(is_partition_start, col("_carried"))
        .otherwise(col("previous"))
        .alias("previous")
    )
    return joined.select(
        *df.columns, previous, (coalesce("_before", lit(0)) + col("_step")).alias("run")
    )


def trailing_sums(
    df: DataFrame, period_index: Column, max_lag: int, min_lag: int, **sums: Column
) -> DataFrame:
    """Add rolling sums from ``max_lag`` to ``min_lag`` periods back, where 0 is the current period.

    ``period_index`` numbers the periods, e.g. days since the epoch. Periods are grouped into blocks, and each
    row is replicated into the next block as lookback data, so no window spans the whole table.
    """
    block = floor(period_index / max_lag)
    window = (
        Window.partitionBy("_block")
        .orderBy(period_index)
        .rangeBetween(-max_lag, -min_lag)
    )
    return (
        df.withColumn("_block", explode(array(block, block + 1)))
        .withColumns({name: F.sum(value).over(window) for name, value in sums.items()})
        .filter(col("_block") == block)
        .drop("_block")
    )


def _with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition into ranges of roughly equal size and add the partition id as ``_slice``."""
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def _with_quantile_bucket(staged_df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_stretch``, the quantile bucket of a numeric column, using a few buckets per shuffle partition.

    Unlike a range partition id, the bucket is derived from the row's value by binary search and needs no shuffle.
    """
    levels = (4 * get_shuffle_partitions(staged_df.sparkSession) - 1).bit_length()
    probabilities = [i / (1 << levels) for i in range(1, 1 << levels)]
    lower_bounds = literal_array(
        staged_df.approxQuantile(order_col, probabilities, probabilities[0] / 16),
        "double",
    )
    bucketed = staged_df.withColumn("_stretch", lit(0))
    for level in reversed(range(levels)):
        midpoint = col("_stretch") + (1 << level)
        next_bucket = when(
            try_element_at(lower_bounds, midpoint) <= col(order_col), midpoint
        )
        bucketed = bucketed.withColumn("_stretch", coalesce(next_bucket, "_stretch"))
    return bucketed


def _compute_partition_offsets(
    partitioned: DataFrame, aggregates: Sequence[Column]
) -> list[Column]:
    """Return each aggregate's total over all preceding partitions. Collects one row per partition to the driver."""
    totals_by_id = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_slice").agg(*aggregates).collect()
    }
    partition_totals = [
        totals_by_id.get(i, [0] * len(aggregates))
        for i in range(max(totals_by_id, default=0) + 1)
    ]
    return [
        literal_array(
            accumulate((total or 0 for total in totals), initial=0), "bigint"
        )[col("_slice")]
        for totals in zip(*partition_totals)
    ]
