"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Each iteration uses a join to find the shard that holds most of each linked document's neighbors. Quotas per shard
pair then admit as many of these moves as capacity allows, largest edge-cut reduction first. Unlinked documents have
no preferred shard and fill the remaining capacity.
"""

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    md5,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.batches import sanitize_text
from cartlake.llm.corpus import deduplicate_by_doc_id
from cartlake.operators.joins import lookup_join
from cartlake.operators.running import running_count, running_sum, with_window_measures
from cartlake.workspace import Store, scratch_tables

# Flows for all shard pairs are collected on the driver, which limits the number of shards.
MAX_SHARDS = 1024

# Documents above this fraction of the mean shard weight are assigned first, so lighter ones can even out the skew.
_HEAVY_SHARE = 0.01

Flows = Mapping[tuple[int, int], int]
"""Total weight moved, keyed by (source shard, target shard)."""


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each document `a` to the document `b` with the same text and the smallest id. Null text counts as empty."""
    digests = documents.select("doc_id", unhex(md5(sanitize_text())).alias("digest"))
    canonical_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("b"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, canonical_ids.where(col("copies") > 1), "digest", "inner"
    )
    return duplicates.select(col("doc_id").alias("a"), "b").where(col("a") != col("b"))


def assign_shards(
    weights: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_iterations: int = 10,
    slack: float = 0.01,
) -> DataFrame:
    """Assign each `doc_id` in `weights` a zero-based `shard` and a `slot`, its zero-based position in that shard.

    Balances total `weight` across shards as closely as individual documents allow, while keeping the number of
    cross-shard `links` (`a`, `b`) low. No move takes a shard above `1 + slack` times the mean weight, so a group larger
    than a shard is split. With unit weights and no slack, shard sizes differ by at most one. Ties are broken by id
    hashes, so the result does not depend on partitioning.

    Rows with a null id and extra columns are ignored. Duplicate ids use their maximum weight, and weights that are
    null or below 1 are treated as 1. Links are deduplicated; self-links and links to unknown ids are ignored.
    Empty input returns an empty result.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {num_shards}")
    with scratch_tables(weights.sparkSession) as materialize:
        directed_edges = links.where(col("a") != col("b")).select(
            col("a").alias("doc_id"), col("b").alias("neighbor")
        )
        reverse_edge = struct(
            col("neighbor").alias("doc_id"), col("doc_id").alias("neighbor")
        )
        both_directions = array(struct("doc_id", "neighbor"), reverse_edge)
        edges = materialize(directed_edges.select(inline(both_directions)).distinct())
        nodes = materialize(_build_nodes(weights, edges))
        mean_load = nodes.agg(zeroifnull(F.sum("weight"))).first()[0] / num_shards

        assigned, loads = _fill_least_loaded_shards(
            nodes.where(col("degree") > 0), np.zeros(num_shards, np.int64), materialize
        )
        capacity = math.ceil(mean_load * (1 + slack))
        for _ in range(max_iterations):
            moves, flows = _select_moves_within_quotas(
                _propose_moves(edges, assigned, materialize),
                np.maximum(capacity - loads, 0),
                materialize,
            )
            if not flows:
                break
            with_targets = assigned.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            assigned = materialize(
                with_targets.withColumn("shard", coalesce("target", "shard")).drop(
                    "target"
                )
            )
            loads = loads + _compute_net_inflow(flows, num_shards)

        is_heavy = col("weight") > _HEAVY_SHARE * mean_load
        for weight_filter in (is_heavy, ~is_heavy):
            newly_assigned, loads = _fill_least_loaded_shards(
                nodes.where((col("degree") == 0) & weight_filter), loads, materialize
            )
            assigned = assigned.unionByName(newly_assigned)
        numbered = with_window_measures(
            assigned, ["shard"], ["neighborhood", "doc_id"], slot=running_count()
        )
        return numbered.select("doc_id", "shard", (col("slot") - 1).alias("slot"))


def count_cut_links(assignment: DataFrame, links: DataFrame) -> int:
    """Count the links whose endpoints are in different shards."""
    for endpoint in ("a", "b"):
        endpoint_shards = assignment.select(
            col("doc_id").alias(endpoint), col("shard").alias(f"shard_{endpoint}")
        )
        links = lookup_join(links, endpoint_shards, endpoint, "inner")
    return links.where(col("shard_a") != col("shard_b")).count()


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet dataset partitioned by `shard`. Files read by name are in `slot` order."""
    assigned = (
        deduplicate_by_doc_id(documents)
        .drop("shard", "slot")
        .join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_nodes(weights: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document with its `degree` and the min-hash of its `neighborhood`, which nearby documents share."""
    weight = greatest(F.max("weight").cast("long"), lit(1)).alias("weight")
    node_weights = (
        weights.where(col("doc_id").isNotNull()).groupBy("doc_id").agg(weight)
    )
    neighbor_stats = edges.groupBy("doc_id").agg(
        count("*").alias("degree"), F.min(xxhash64("neighbor")).alias("least")
    )
    return node_weights.join(neighbor_stats, "doc_id", "left").select(
        "doc_id",
        "weight",
        zeroifnull("degree").alias("degree"),
        least("least", xxhash64("doc_id")).alias("neighborhood"),
    )


def _fill_least_loaded_shards(
    nodes: DataFrame, loads: np.ndarray, materialize: Store
) -> tuple[DataFrame, np.ndarray]:
    """Assign documents to shards by water-filling in neighborhood order. Return the assignment and updated loads."""
    total_weight = nodes.agg(F.sum("weight")).first()[0]
    if total_weight is None:
        return nodes.limit(0).withColumn("shard", lit(0)), loads
    target_load = np.min(
        (np.cumsum(np.sort(loads)) + total_weight) / np.arange(1, len(loads) + 1)
    )
    boundaries = np.cumsum(np.maximum(target_load - loads, 0))[:-1].round(6)
    cumulative = with_window_measures(
        nodes, [], ["neighborhood", "doc_id"], end=running_sum("weight")
    )
    midpoint = col("end") - col("weight") / 2
    crossed_boundaries = F.filter(
        lit(boundaries.tolist()).cast("array<double>"),
        lambda boundary: boundary <= midpoint,
    )
    assigned = materialize(
        cumulative.withColumn("shard", size(crossed_boundaries)).drop("end")
    )
    added_loads = dict(assigned.groupBy("shard").agg(F.sum("weight")).collect())
    return assigned, loads + [added_loads.get(shard, 0) for shard in range(len(loads))]


def _propose_moves(
    edges: DataFrame, assigned: DataFrame, materialize: Store
) -> DataFrame:
    """Return the documents whose move would reduce the edge cut, with their `target` shard and `gain`."""
    neighbor_shards = assigned.select(
        col("doc_id").alias("neighbor"), col("shard").alias("target")
    )
    grouped_edges = lookup_join(edges, neighbor_shards, "neighbor", "inner").groupBy(
        "doc_id", "target"
    )
    candidates = grouped_edges.agg(
        count("*").alias("links"), F.max(xxhash64("neighbor")).alias("magnet")
    )
    best_targets = (
        candidates.join(assigned, "doc_id")
        .groupBy("doc_id", "shard", "weight", "degree")
        .agg(
            F.max(struct("links", "magnet", "target")).alias("best"),
            F.sum(when(col("target") == col("shard"), col("links")).otherwise(0)).alias(
                "kept"
            ),
        )
    )
    gain = (col("best.links") - col("kept")).alias("gain")
    proposals = best_targets.select(
        "doc_id", "shard", "weight", "degree", "best.target", "best.magnet", gain
    )
    proposals = materialize(proposals.where(col("gain") > 0))

    # Neighbors moving to each other's shards would only swap places, so defer the one with the higher degree.
    move_order = struct("degree", "doc_id")
    neighbor_moves = proposals.select(
        col("doc_id").alias("neighbor"),
        col("shard").alias("target"),
        move_order.alias("their_turn"),
    )
    conflicts = lookup_join(
        lookup_join(edges, proposals, "doc_id", "inner"),
        neighbor_moves,
        ["neighbor", "target"],
        "inner",
    )
    deferred = (
        conflicts.where(col("their_turn") < move_order).select("doc_id").distinct()
    )
    return materialize(proposals.join(deferred, "doc_id", "left_anti"))


def _select_moves_within_quotas(
    proposals: DataFrame, free_capacity: np.ndarray, materialize: Store
) -> tuple[DataFrame, Flows]:
    """Select proposed moves so that no shard's net inflow exceeds its `free_capacity`.

    Documents are indivisible, so a quota may be underused, overflowing a shard that relied on that outflow. Quotas
    are therefore recomputed from the accepted moves until every shard fits.
    """
    accepted, flows, ranked = proposals, _aggregate_flows(proposals), None
    while (_compute_net_inflow(flows, len(free_capacity)) > free_capacity).any():
        if ranked is None:
            with_loss = proposals.withColumn("loss", -col("gain"))
            order_by = ["loss", "magnet", "doc_id"]
            ranked = materialize(
                with_window_measures(
                    with_loss, ["shard", "target"], order_by, end=running_sum("weight")
                )
            )
        rows = [
            (*pair, quota)
            for pair, quota in _compute_quotas(flows, free_capacity).items()
        ]
        quotas = proposals.sparkSession.createDataFrame(
            rows, "shard int, target int, quota long"
        )
        accepted = ranked.join(broadcast(quotas), ["shard", "target"]).where(
            col("end") <= col("quota")
        )
        flows = _aggregate_flows(accepted)
    return accepted, flows


def _aggregate_flows(moves: DataFrame) -> Flows:
    rows = moves.groupBy("shard", "target").sum("weight").collect()
    return {(shard, target): weight for shard, target, weight in rows}


def _compute_net_inflow(flows: Flows, num_shards: int) -> np.ndarray:
    net_inflow = np.zeros(num_shards, np.int64)
    for (shard, target), weight in flows.items():
        net_inflow[shard] -= weight
        net_inflow[target] += weight
    return net_inflow


def _compute_quotas(flows: Flows, free_capacity: np.ndarray) -> Flows:
    """Allow offsetting flows in full, and split each target's free capacity proportionally among the excess flows."""
    offsetting = {
        (shard, target): min(weight, flows.get((target, shard), 0))
        for (shard, target), weight in flows.items()
    }
    demand = Counter()
    for pair, weight in flows.items():
        demand[pair[1]] += weight - offsetting[pair]
    allocated = {
        target: min(int(free_capacity[target]), requested)
        for target, requested in demand.items()
    }
    return {
        pair: offsetting[pair]
        + (weight - offsetting[pair]) * allocated[pair[1]] // max(demand[pair[1]], 1)
        for pair, weight in flows.items()
    }
