"""Exact item co-occurrence in baskets, without generating all item pairs for very large baskets.

Every function takes a DataFrame of distinct, non-null (`basket`, `item`) rows. The input is read several
times, so it should be materialized first.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.operators.joins import lookup_join
from cartlake.workspace import pin_as_table

_TILE_ITEMS = 256


def find_recurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least two baskets, with the shared count in `baskets`.

    Of any two shared baskets, the smaller cannot be either item's largest. Each item is therefore removed from its
    largest basket before pairing, which empties the largest basket overall and shrinks the next largest. This misses
    at most one shared basket per pair, the smaller of the two items' largest baskets, which a lookup join recovers.
    """
    with_largest = lookup_join(
        basket_items, _find_largest_baskets(basket_items), "item", "inner"
    )
    pruned_items = pin_as_table(
        with_largest.where(col("basket") != col("largest.basket"))
    )
    pairs = (
        _generate_tiled_pairs(pruned_items, pruned_items)
        .where(col("a.item") < col("b.item"))
        .groupBy("a", "b")
        .agg(count("*").alias("baskets"))
    )
    a_is_smaller = col("a.largest") <= col("b.largest")
    probes = pairs.select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        "baskets",
        least("a.largest", "b.largest")["basket"].alias("basket"),
        when(a_is_smaller, col("b.item")).otherwise(col("a.item")).alias("item"),
    )
    joined = lookup_join(
        probes, basket_items.withColumn("missed", lit(1)), ["basket", "item"]
    )
    pair_counts = joined.select(
        "item_a", "item_b", (col("baskets") + zeroifnull("missed")).alias("baskets")
    )
    return pair_counts.where(col("baskets") >= 2)


def count_neighbors(basket_items: DataFrame, mask_bits: int = 20) -> DataFrame:
    """Return each `item` with its `neighbor_count`, the number of other items it shares a basket with.

    Items are paired directly only in baskets that fit in one tile. For oversized baskets, items that belong to the same
    set of them form a group (`kind`), and groups are paired instead. The `mask_bits` largest baskets need no pairing:
    membership is encoded as a bitmask (`giants`), and neighbors are derived from at most 2 ** `mask_bits` per-mask counts.
    """
    oversized = pin_as_table(
        _compute_basket_sizes(basket_items).where(col("size") > _TILE_ITEMS)
    )
    small_baskets = lookup_join(basket_items, oversized, "basket", "left_anti")
    direct_pairs = (
        small_baskets.join(small_baskets.toDF("basket", "other"), "basket")
        .select("item", "other")
        .distinct()
    )
    if oversized.isEmpty():
        return direct_pairs.groupBy("item").agg(
            (count("*") - 1).alias("neighbor_count")
        )

    large_baskets = lookup_join(
        basket_items,
        oversized.select(
            "basket", _large_basket_bit(oversized, mask_bits).alias("bit")
        ),
        "basket",
        "inner",
    )
    basket_set_hash = bit_xor(xxhash64("basket")).alias("kind")
    items = pin_as_table(
        large_baskets.groupBy("item").agg(
            basket_set_hash, bit_or("bit").alias("giants")
        )
    )
    groups = pin_as_table(items.groupBy("kind", "giants").count())
    unmasked = (
        lookup_join(large_baskets.where(col("bit") == 0), items, "item", "inner")
        .select("basket", "kind")
        .distinct()
    )
    unmasked = pin_as_table(
        lookup_join(unmasked, groups, "kind", "inner").withColumnRenamed("kind", "item")
    )
    disjoint_pairs = _generate_tiled_pairs(unmasked, unmasked).where(
        col("a.giants").bitwiseAND(col("b.giants")) == 0
    )
    group_pairs = pin_as_table(
        disjoint_pairs.select("a.item", "b.item", "b.count")
        .toDF("kind", "other_kind", "count")
        .distinct()
    )

    mask_counts = lookup_join(
        groups.drop("count"), _count_items_by_basket_mask(groups), "giants"
    ).select("kind", "count")
    group_totals = (
        mask_counts.union(group_pairs.drop("other_kind"))
        .groupBy("kind")
        .agg(F.sum("count").alias("count"))
    )
    pairs = lookup_join(
        lookup_join(direct_pairs, items, "item"),
        items.toDF("other", "other_kind", "other_giants"),
        "other",
    )
    candidate_pairs = pairs.where(
        zeroifnull(col("giants").bitwiseAND(col("other_giants"))) == 0
    )
    extra_counts = lookup_join(
        candidate_pairs, group_pairs, ["kind", "other_kind"], "left_anti"
    ).select("item", lit(1))
    partial_counts = (
        lookup_join(items, group_totals, "kind")
        .select("item", "count")
        .union(extra_counts)
    )
    return partial_counts.groupBy("item").agg(
        (F.sum("count") - 1).alias("neighbor_count")
    )


def find_recurring_links(basket_items: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as `find_recurring_pairs`, but possibly far fewer of them.

    Two items that share two baskets form a 4-cycle in the bipartite item-basket graph. Following Chiba and
    Nishizeki (1985), each cycle is found from its highest-degree node via two-hop paths to lower-ranked nodes.
    When that node is a basket, all items it shares with another basket are linked to the smallest of them,
    so the cost stays linear in basket size even when two very large baskets overlap.
    """

    def rank_nodes(node_type: str) -> DataFrame:
        node = struct(
            count("*").alias("degree"),
            lit(node_type).alias("kind"),
            col(node_type).alias("name"),
        )
        return (
            basket_items.groupBy(node_type)
            .agg(node.alias(f"{node_type}_node"))
            .where(col(f"{node_type}_node.degree") >= 2)
        )

    edges = pin_as_table(
        lookup_join(
            lookup_join(basket_items, rank_nodes("basket"), "basket", "inner"),
            rank_nodes("item"),
            "item",
            "inner",
        )
    )

    def find_two_hop_paths(end: str, middle: str) -> DataFrame:
        first_hops = edges.where(col(f"{end}_node") > col(f"{middle}_node"))
        paths = first_hops.select(middle, col(f"{end}_node").alias("start")).join(
            edges.select(middle, col(f"{end}_node").alias("end")), middle
        )
        return paths.where(col("start") > col("end")).select(
            col("start.name").alias("a"), col("end.name").alias("b"), middle
        )

    item_pairs = (
        find_two_hop_paths("item", "basket")
        .groupBy("a", "b")
        .count()
        .where(col("count") >= 2)
    )
    shared_items = find_two_hop_paths("basket", "item")
    overlaps = shared_items.groupBy("a", "b").agg(
        F.min("item").alias("first"), count("*").alias("count")
    )
    overlap_edges = lookup_join(
        shared_items, overlaps.where(col("count") >= 2), ["a", "b"], "inner"
    )
    return item_pairs.select("a", "b").union(overlap_edges.select("item", "first"))


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _find_largest_baskets(basket_items: DataFrame) -> DataFrame:
    """Return each item with the size and ID of its `largest` basket."""
    with_sizes = lookup_join(
        basket_items, _compute_basket_sizes(basket_items), "basket", "inner"
    )
    return pin_as_table(
        with_sizes.groupBy("item").agg(F.max(struct("size", "basket")).alias("largest"))
    )


def _large_basket_bit(oversized: DataFrame, mask_bits: int) -> Column:
    """Return a unique bit flag for each of the `mask_bits` largest baskets, and 0 for all others."""
    largest = oversized.orderBy(desc("size"), "basket").take(mask_bits)
    return coalesce(
        *(
            when(col("basket") == row.basket, 1 << bit)
            for bit, row in enumerate(largest)
        ),
        lit(0),
    )


def _count_items_by_basket_mask(groups: DataFrame) -> DataFrame:
    """Count the items in any basket of each `giants` bitmask, as the total minus the sum over subsets of its complement."""
    masks, counts = (
        column.to_numpy()
        for column in groups.groupBy("giants").sum("count").toArrow().columns
    )
    num_bits = int(masks.max()).bit_length()
    subset_sums = np.zeros(1 << num_bits, np.int64)
    subset_sums[masks] = counts
    for bit in range(num_bits):
        halves = subset_sums.reshape(-1, 2, 1 << bit)
        halves[:, 1] += halves[:, 0]
    mask_counts = pa.table(
        {"giants": masks, "count": subset_sums[-1] - subset_sums[~masks]}
    )
    return groups.sparkSession.createDataFrame(mask_counts)


def _generate_tiled_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair left rows `a` with right rows `b` in the same basket, tiling large baskets to spread them across tasks."""

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("basket").agg(
            ceil(count("*") / _TILE_ITEMS).alias(f"{side}_strips")
        )

    bucket_counts = count_buckets(left, "a").join(count_buckets(right, "b"), "basket")

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, bucket_counts, "basket", "inner").select(
            "basket",
            pmod(xxhash64("item"), f"{side}_strips").alias(f"{side}_strip"),
            explode(sequence(lit(0), col(f"{other_side}_strips") - 1)).alias(
                f"{other_side}_strip"
            ),
            struct(*df.drop("basket").columns).alias(side),
        )

    return assign_tiles(left, "a", "b").join(
        assign_tiles(right, "b", "a"), ["basket", "a_strip", "b_strip"]
    )
