"""Tests comparing ordering, join and graph operators with plain Python reference results on skewed inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    repeat,
    spark_partition_id,
)

from tests.support import NO_BROADCAST_CONF, rows
from tonewire import settings
from tonewire.operators import graphs, joins, ordering
from tonewire.operators.count_min import CountMinSketch
from tonewire.settings import session_settings
from tonewire.sources.storage import checkpoint, exists, make_rolling_stager


@pytest.fixture
def many_partitions(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.mark.parametrize("code_generation", ["true", "false"])
def test_row_numbers_are_consecutive_and_skipped_rows_stay_in_order(
    spark, many_partitions, code_generation
):
    keys = sorted(random.Random(0).sample(range(-(10**17), 10**17), 500))
    row_numbers = iter(range(1, 501))
    with session_settings(spark, {"spark.sql.codegen.wholeStage": code_generation}):
        sorted_df = spark.createDataFrame(
            [(key,) for key in keys[::-1]], "key bigint"
        ).orderBy("key")
        actual = rows(
            ordering.number_rows(sorted_df, "number", where=col("key") % 3 != 0)
        )
    assert actual == [(key, next(row_numbers) if key % 3 else None) for key in keys]


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    values = random.Random(1).choices(range(-5, 6), k=400)
    df = spark.createDataFrame(
        list(enumerate(values)), "step int, value bigint"
    ).repartition(3)
    assert sorted(rows(ordering.running_totals(df, ["step"], ["value"]))) == list(
        enumerate(accumulate(values))
    )


def test_count_changes_handles_groups_spanning_multiple_partitions(
    spark, many_partitions
):
    rng = random.Random(2)
    events = [
        (rng.choice([0, 1, 1, 1, 2]), rng.choice([None, 7]), step, rng.random() < 0.5)
        for step in range(900)
    ]
    df = spark.createDataFrame(events, "user int, time int, step int, mood boolean")
    events.sort(key=lambda event: (event[0], event[1] is not None, event[2]))
    expected = Counter(
        a[0] for a, b in pairwise(events) if a[0] == b[0] and a[3] != b[3]
    )
    assert (
        dict(rows(ordering.count_changes(df, "user", ["time", "step"], "mood")))
        == expected
    )


def test_trailing_sums_skip_missing_periods(spark):
    periods = random.Random(3).sample(range(-30, 30), 25)
    df = spark.createDataFrame([(period,) for period in periods], "period bigint")
    actual = dict(rows(ordering.trailing_sums(df, col("period"), 4, 1, earlier=lit(1))))
    assert actual == {
        period: sum(period - 4 <= other < period for other in periods) or None
        for period in periods
    }


def test_get_latest_records_preserves_nulls(spark):
    history = [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None)]
    versions_df = spark.createDataFrame(history, "id int, t int, n int, v string")
    assert rows(
        ordering.get_latest_records(
            versions_df, ["id"], ["t", "n"], count("*").alias("seen")
        )
    ) == [(1, 5, 2, None, 3)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, either_route, how):
    fact_df = spark.range(300).select(
        "id", expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 40 END").alias("key")
    )
    dim_df = spark.range(50).select(
        (col("id") % 25).alias("key"), col("id").alias("value")
    )
    assert Counter(rows(joins.lookup(fact_df, dim_df, "key", how))) == Counter(
        rows(fact_df.join(dim_df, "key", how))
    )


def test_lookup_distributes_skewed_key_across_partitions(spark, many_partitions):
    fact_df = spark.range(30_000).select(
        "id", expr("if(id % 4 = 0, id, 1)").alias("key")
    )
    joined_df = joins.lookup(fact_df, spark.range(30_000).toDF("key"), "key")
    partition_sizes = Counter(rows(joined_df.select(spark_partition_id())))
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 4
    )


def test_fits_broadcast_measures_bytes_not_rows(spark):
    with session_settings(spark, {settings.BROADCAST_BYTES: "10000"}):
        assert joins.fits_broadcast(spark.range(100))
        assert not joins.fits_broadcast(
            spark.range(1).select(array(repeat(lit("x"), 20_000)).alias("texts"))
        )


def test_find_roots_handles_long_chain_and_star_graph(spark):
    chain = [(node, node - 1) for node in range(1, 700)]
    star = [(node, -1) for node in range(1000, 1400)]
    actual = rows(
        graphs.find_roots(
            spark.createDataFrame(chain + star, "node bigint, parent bigint")
        )
    )
    assert sorted(actual) == [(node, 0, node) for node, _ in chain] + [
        (node, -1, 1) for node, _ in star
    ]


def test_connected_components_handles_paths_with_random_node_ids(spark):
    nodes = random.Random(4).sample(range(1000), 90)
    paths = [nodes[:70], nodes[70:88], nodes[88:]]
    edges = [*(edge for path in paths for edge in pairwise(path)), (2000, 2000)]
    actual = dict(
        rows(
            graphs.connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            )
        )
    )
    assert actual == {
        node: min(path) for path in paths for node in path if node != min(path)
    }


def test_contract_edges_avoids_skew_in_both_joins_on_star_graph(
    spark, many_partitions, monkeypatch
):
    max_partition_sizes = []

    def lookup_spy(*args):
        joined_df = joins.lookup(*args)
        max_partition_sizes.append(
            max(Counter(rows(joined_df.select(spark_partition_id()))).values())
        )
        return joined_df

    monkeypatch.setattr(graphs, "lookup", lookup_spy)
    star_edges_df = checkpoint(
        spark.range(1, 30_001).selectExpr("id AS high", "0L AS low")
    )
    graphs.contract_edges(star_edges_df, star_edges_df.toDF("node", "root"))
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 30_000 / 4


def test_collect_if_small_returns_none_for_oversized_values(spark):
    assert joins.collect_if_small(spark.range(2)) == [(0,), (1,)]
    assert (
        joins.collect_if_small(
            spark.range(2).select(repeat(lit("x"), 20_000).alias("word"))
        )
        is None
    )


def test_merged_sketches_match_single_sketch_and_never_undercount(spark):
    sketch = CountMinSketch(width=64, depth=3)
    items_df = spark.range(3000).select("id", expr("string(id % 500)").alias("item"))
    partial_dfs = (
        sketch.summarise(items_df.filter(condition), "item")
        for condition in ("id < 1000", "id >= 1000")
    )
    merged_df = sketch.merge(*partial_dfs)
    assert sorted(rows(merged_df)) == sorted(rows(sketch.summarise(items_df, "item")))
    assert merged_df.count() <= 64 * 3
    assert all(
        n >= 6 and total == 3000
        for _, n, total in rows(sketch.estimate(merged_df, items_df, "item"))
    )


def test_rolling_stager_deletes_previously_staged_files(spark):
    stage = make_rolling_stager(spark)
    first_df = stage(spark.range(3))
    files = first_df.inputFiles()
    assert sorted(rows(stage(first_df.filter("id > 0")))) == [(1,), (2,)]
    assert files and not any(exists(spark, path) for path in files)
