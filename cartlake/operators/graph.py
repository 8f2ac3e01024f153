"""Iterative graph algorithms built from joins and aggregations, without collecting any node's adjacency list."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from cartlake.operators.joins import lookup_join
from cartlake.operators.skew import HotKeys, hot_keys
from cartlake.session import settings, get_shuffle_partitions
from cartlake.workspace import pin, pin_as_table

# The conjugate gradient error may rise for a few iterations, but never for this many.
_MAX_STALLED_ITERATIONS = 30
# Bounds on edges per task: fewer do not justify a task, and more are split even if tasks then outnumber cores.
_FEW_SPOKES, _MANY_SPOKES = 50_000, 1_000_000

_Repartitioner = Callable[[DataFrame], DataFrame]
"""Joins a value per node, or per basket (`hub`), to all its incident edges."""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that edges (`a`, `b`) connect to a smaller node with the smallest node of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten even long
    chains in a number of iterations that is logarithmic in their length.
    """
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented_edges = pin_as_table(
        oriented_edges.where(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = pin_as_table(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def encode_basket_items(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return integer-encoded (`basket`, `item`) rows for multi-item baskets, and a mapping from `item` to its `name`.

    The long original IDs are then shuffled only here, rather than in every downstream step.
    """
    basket_ids = _with_unique_id(
        basket_items.groupBy("basket").count().where(col("count") > 1).select("basket"),
        "hub",
    )
    with_basket_ids = pin_as_table(
        lookup_join(basket_items, basket_ids, "basket", "inner").select("hub", "item")
    )
    item_ids = _with_unique_id(with_basket_ids.select("item").distinct(), "node")
    encoded = pin_as_table(
        lookup_join(with_basket_ids, item_ids, "item", "inner")
        .select("hub", "node")
        .toDF("basket", "item")
    )
    return encoded, item_ids.toDF("name", "item")


def basket_pagerank(
    basket_items: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of each `item` that has a neighbor, weighting edges by shared basket count.

    `basket_items` holds distinct (`basket`, `item`) rows. Scores propagate from items to baskets and back, so each
    iteration is linear in the row count and item-item edges are never materialized. Every score has a relative
    error of at most `tolerance`.
    """
    # Per-basket and per-item sums are shuffled on every iteration, so encode both keys as integers.
    sizes = (
        basket_items.groupBy("basket")
        .agg((count("*") - 1).alias("others"))
        .where(col("others") > 0)
    )
    with_sizes = lookup_join(
        basket_items, _with_unique_id(sizes, "hub"), "basket", "inner"
    )
    items = _with_unique_id(
        with_sizes.groupBy("item").agg(
            F.sum("others").alias("weight"), count("*").alias("hubs")
        ),
        "node",
    )
    edges = pin_as_table(
        lookup_join(with_sizes, items, "item", "inner").select("hub", "node")
    )

    spark = basket_items.sparkSession
    num_edges = edges.count()
    num_tasks = max(
        min(num_edges // _FEW_SPOKES, spark.sparkContext.defaultParallelism),
        num_edges // _MANY_SPOKES,
        1,
    )
    # A checkpoint preserves its output partitioning only if it was planned without AQE.
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(
            min(num_tasks, get_shuffle_partitions(spark))
        ),
    }
    with settings(spark, fixed_partition_conf):
        edge_joiners = [
            _partition_edges(edges, hot)
            for hot in hot_keys(edges, "node", "hub").values()
        ]
        scores = _solve_pagerank(*edge_joiners, items.drop("item"), damping, tolerance)
    return items.join(scores, "node").select(
        "item", (col("score") / items.count()).alias("score")
    )


def _min_neighbors(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbor, if it has one."""
    joined = lookup_join(edges, _min_neighbors(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    joined = lookup_join(edges, _min_neighbors(edges, "high"), "high", "inner")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("links")
    )
    return nodes.where((col("points_down") == 1) & (col("links") > 1)).isEmpty()


def _with_unique_id(df: DataFrame, name: str) -> DataFrame:
    return pin_as_table(df.withColumn(name, monotonically_increasing_id()))


def _partition_edges(edges: DataFrame, hot: HotKeys) -> _Repartitioner:
    """Partition the edges once by one endpoint and return a join function. Hot keys use a broadcast join instead."""
    join_key = hot.column
    regular_edges, *hot_parts = (part for part, _ in hot.parts(edges))
    partitioned = pin(
        regular_edges.repartition(join_key).sortWithinPartitions(join_key)
    )

    def join_to_edges(values: DataFrame) -> DataFrame:
        joined = partitioned.join(values, join_key)
        return (
            joined.union(
                hot_parts[0].join(broadcast(hot.join(values, "left_semi")), join_key)
            )
            if hot
            else joined
        )

    return join_to_edges


def _solve_pagerank(
    join_on_node: _Repartitioner,
    join_on_hub: _Repartitioner,
    nodes: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve `score - damping * inflow(score) = 1 - damping`, which gives scores with a mean of 1.

    The graph is undirected, so the conjugate gradient method applies and converges much faster than power
    iteration. The variant of Chronopoulos and Gear (1989) needs only one global aggregation per iteration.
    """
    score, residual, residual_matvec, direction, direction_matvec = map(
        col, ("score", "residual", "response", "step", "effect")
    )
    zeros = dict.fromkeys(["score", "step", "effect"], lit(0.0))
    state = nodes.withColumns({**zeros, "residual": lit(1 - damping)})
    inner_products = [
        F.sum(residual * value / col("weight")) for value in (residual, residual_matvec)
    ]
    prev_error = math.inf
    alpha = 1.0
    best_error = math.inf
    stall_count = 0
    while stall_count < _MAX_STALLED_ITERATIONS:
        state = pin_as_table(
            _with_residual_matvec(
                join_on_node, join_on_hub, state.drop("response"), damping
            )
        )
        error, curvature, max_residual = state.agg(
            *inner_products, zeroifnull(F.max(F.abs(residual)))
        ).first()
        # A residual of at most `tolerance` times the teleport term bounds the scores' relative error by `tolerance`.
        if max_residual <= (1 - damping) * tolerance:
            return state.select("node", "score")
        if not (math.isfinite(error) and curvature > 0):
            break
        best_error, stall_count = (
            (error, 0) if error < best_error else (best_error, stall_count + 1)
        )
        beta = error / prev_error
        prev_error = error
        alpha = error / (curvature - beta * error / alpha)
        state = state.withColumns(
            {
                "step": residual + beta * direction,
                "effect": residual_matvec + beta * direction_matvec,
            }
        )
        state = state.withColumns(
            {
                "score": score + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
    raise ArithmeticError(
        f"PageRank does not converge: its residual stays at {max_residual}"
    )


def _with_residual_matvec(
    join_on_node: _Repartitioner,
    join_on_hub: _Repartitioner,
    state: DataFrame,
    damping: float,
) -> DataFrame:
    """Add `residual - damping * inflow(residual)` as `response`, summing contributions by basket and then by node."""
    contribution = col("residual") / col("weight")
    messages = join_on_node(state.select("node", contribution.alias("offer")))
    basket_sums = messages.groupBy("hub").agg(F.sum("offer").alias("pot"))
    node_sums = (
        join_on_hub(basket_sums).groupBy("node").agg(F.sum("pot").alias("taken"))
    )
    # Each basket sum includes the node's own contribution. Subtract it, because the graph has no self-loops.
    inflow = col("taken") - col("hubs") * contribution
    return (
        state.join(node_sums, "node")
        .withColumn("response", col("residual") - damping * inflow)
        .drop("taken")
    )
