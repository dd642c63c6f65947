"""Iterative graph algorithms built on joins and aggregations. Each iteration is checkpointed to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from tonewire.operators.joins import fits_broadcast, lookup, repeated_lookup
from tonewire.sources.storage import checkpoint, stage, make_rolling_stager


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest of ``(node, parent)`` rows to ``(node, root, depth)``. Root nodes have no row.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations.
    """
    stage_iteration = make_rolling_stager(parents.sparkSession)
    paths = stage_iteration(
        parents.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("bigint").alias("depth"),
            lit(False).alias("done"),
        )
    )
    can_broadcast = fits_broadcast(paths)
    has_unresolved = True
    while has_unresolved:
        next_hops = paths.toDF("root", "next_root", "next_depth", "next_done")
        extended = lookup(
            paths.filter(~col("done")), next_hops, "root", "left", can_broadcast
        ).select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
            coalesce("next_done", lit(True)).alias("done"),
        )
        metrics = Observation()
        updated_paths = extended.unionByName(paths.filter("done"))
        paths = stage_iteration(
            updated_paths.observe(metrics, count_if(~col("done")).alias("unfinished"))
        )
        has_unresolved = metrics.get["unfinished"] > 0
    return paths.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges; a component's ID is its smallest node.

    That smallest node has no row. Each iteration links every node to its smallest lower neighbour and
    contracts the resulting trees, which at least halves the unresolved nodes every two iterations.
    """
    remaining = _canonicalize_edges(edges)
    parents = remaining.limit(0).toDF("node", "parent")
    while not remaining.isEmpty():
        roots = find_roots(
            remaining.groupBy("high").agg(F.min("low")).toDF("node", "parent")
        ).drop("depth")
        parents = parents.union(roots)
        remaining = _canonicalize_edges(contract_edges(remaining, roots))
    return find_roots(parents).select("node", col("root").alias("component"))


def contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace both endpoints of distinct ``(high, low)`` edges with their root from ``(node, root)``, if any.

    The original endpoints are retained through both joins to keep the rows distinct, which salting relies on.
    """
    can_broadcast = fits_broadcast(roots)
    for endpoint in ("high", "low"):
        edges = lookup(
            edges,
            roots.toDF(endpoint, f"{endpoint}_root"),
            endpoint,
            "left",
            can_broadcast,
        )
    return edges.select(
        *(
            coalesce(f"{endpoint}_root", endpoint).alias(endpoint)
            for endpoint in ("high", "low")
        )
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return ``(node, rank)`` after a fixed number of PageRank iterations over ``(source, target, weight)`` edges.

    Ranks start uniform and always sum to 1: the rank of a dangling node is redistributed evenly to all nodes.
    """
    edges = checkpoint(edges)
    endpoints = (
        edges.select("source", "weight")
        .union(edges.select("target", lit(0)))
        .toDF("node", "weight")
    )
    nodes = checkpoint(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    n_nodes, n_dangling = nodes.agg(
        count("*"), count_if(col("out_weight") == 0)
    ).first()
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", lit(1 / n_nodes))
    dangling_mass = n_dangling / n_nodes

    # A zero-weight self-loop on every node carries the node and its outgoing weight into the next iteration.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0L AS weight", "out_weight"
    )
    links = edges.unionByName(self_loops, allowMissingColumns=True)
    rank_per_weight = coalesce(try_divide("rank", "out_weight"), lit(0.0)).alias(
        "per_weight"
    )
    inflow_aggs = (
        F.max("out_weight").alias("out_weight"),
        F.sum(expr("weight * per_weight")).alias("inflow"),
    )
    dangling_mass_agg = F.sum(when(col("out_weight") == 0, col("rank"))).alias(
        "unplaced"
    )

    with repeated_lookup(links, ranks, "source") as join_links:
        for _ in range(iterations):
            source_ranks = ranks.select(col("node").alias("source"), rank_per_weight)
            inflows = join_links(source_ranks).groupBy("target").agg(*inflow_aggs)
            rank = (1 - damping + damping * dangling_mass) / n_nodes + damping * col(
                "inflow"
            )
            metrics = Observation()
            ranks = inflows.select("target", "out_weight", rank).toDF(
                "node", "out_weight", "rank"
            )
            ranks = checkpoint(ranks.observe(metrics, dangling_mass_agg))
            dangling_mass = metrics.get["unplaced"] or 0.0
    return ranks.select("node", "rank")


def propagate_labels(
    memberships: DataFrame, seeds: DataFrame, start: float, iterations: int
) -> DataFrame:
    """Propagate the fixed values of ``(node, value)`` seeds through distinct ``(group, node)`` memberships.

    Each iteration sets every group to the mean of its nodes, then every non-seed node to the mean of its
    groups. A node may belong to any number of groups, but each group must be small, such as the words
    of one text. Returns ``(node, is_seed, groups, value)``, where ``groups`` counts the node's groups.
    """
    memberships = checkpoint(memberships)
    seeded = (
        memberships.groupBy("node")
        .agg(count("*").alias("groups"))
        .join(seeds, "node", "left")
    )
    nodes = checkpoint(
        seeded.withColumnRenamed("value", "seed").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    links = lookup(memberships, nodes.select("node", "id", "seed"), "node").drop("node")
    values = nodes.select("id", coalesce("seed", lit(start)).alias("value"))

    with repeated_lookup(links, values, "id", then_group_by="group") as join_links:
        for _ in range(iterations):
            averaged = join_links(values).withColumn(
                "mean", avg("value").over(Window.partitionBy("group"))
            )
            values = checkpoint(
                averaged.groupBy("id").agg(
                    coalesce(F.max("seed"), avg("mean")).alias("value")
                )
            )
    return nodes.join(values, "id").select(
        "node", col("seed").isNotNull().alias("is_seed"), "groups", "value"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return the edges as ``(high, low)``, with duplicates and self-loops removed."""
    endpoints = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    return stage(endpoints.filter(col("high") != col("low")).distinct())
