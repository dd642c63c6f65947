"""Interval overlap join, implemented as an equi-join on time bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from tonewire.functions.arrays import literal_array
from tonewire.operators.joins import skew_join
from tonewire.sources.storage import stage

# Bin width grows by a factor of 2**3 from one scale to the next.
_SCALE_BITS = 3


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_span: tuple[str, str],
    right_span: tuple[str, str],
) -> DataFrame:
    """Join rows that match on the join key ``on`` and whose intervals overlap, with inclusive bounds.

    Each span names the start and end columns, which hold timestamps or integers. Rows with a null bound, a null join
    key, or an end before their start never match. Apart from ``on``, the tables must not share a column name.

    Two intervals overlap if one starts inside the other. Each interval is therefore indexed in the bins it covers
    (at most nine) at a scale chosen from its length, and each start probes its bin at every scale in use. Each pair
    matches exactly once, no bin is wider than the interval indexed in it, and long intervals cost no more than
    short ones.
    """
    left_df = _with_bin_scale(left, on, left_span)
    right_df = _with_bin_scale(right, on, right_span)
    candidates = skew_join(
        _explode_to_bins(left_df, right_df, "left", "right"),
        _explode_to_bins(right_df, left_df, "right", "left"),
        "bin",
    )
    right_starts_inside = col("right.start").between(col("left.start"), col("left.end"))
    left_starts_inside = (col("left.start") > col("right.start")) & (
        col("left.start") <= col("right.end")
    )
    matches = candidates.filter(
        when(col("bin.holder") == "left", right_starts_inside).otherwise(
            left_starts_inside
        )
    )
    return matches.select(col("bin.key").alias(on), "left.row.*", "right.row.*")


def _with_bin_scale(rows: DataFrame, on: str, span: tuple[str, str]) -> DataFrame:
    """Stage the valid intervals as ``(key, start, end, scale, row)``, where the bin width is ``2**scale``."""
    start, end = (
        (
            unix_micros(name)
            if rows.schema[name].dataType == TimestampType()
            else col(name).cast("bigint")
        )
        for name in span
    )
    length = greatest(end.cast("decimal(20, 0)") - start, lit(1))
    scale = (floor(log2(length) / _SCALE_BITS) * _SCALE_BITS).cast("int")
    valid_df = rows.filter(col(on).isNotNull() & (start <= end))
    payload = struct(*(name for name in rows.columns if name != on))
    return stage(
        valid_df.select(on, start, end, scale, payload).toDF(
            "key", "start", "end", "scale", "row"
        )
    )


def _explode_to_bins(
    df: DataFrame, other_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Explode each interval into one row per ``bin`` it covers and per bin of the other side containing its start."""

    def build_bin_key(indexed_side: str, scale: Column, bin_index: Column) -> Column:
        return struct(
            "key",
            lit(indexed_side).alias("holder"),
            scale.alias("scale"),
            bin_index.alias("number"),
        )

    def get_bin_index(bound_col: str, scale: Column) -> Column:
        return call_function("shiftright", col(bound_col), scale)

    row_scale = col("scale")
    other_scales = literal_array(other_df.agg(collect_set("scale")).first()[0], "int")
    bin_indices = sequence(
        get_bin_index("start", row_scale), get_bin_index("end", row_scale)
    )
    covered_bins = transform(
        bin_indices, lambda bin_index: build_bin_key(side, row_scale, bin_index)
    )
    probe_bins = transform(
        other_scales,
        lambda scale: build_bin_key(other_side, scale, get_bin_index("start", scale)),
    )
    return df.select(
        explode(concat(covered_bins, probe_bins)).alias("bin"),
        struct("start", "end", "row").alias(side),
    )
