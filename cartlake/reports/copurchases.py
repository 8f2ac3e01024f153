"""Market basket analysis. A basket is the set of distinct products, or categories, in a delivered order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    size,
    sort_array,
    zeroifnull,
)

from cartlake.marketplace import Marketplace
from cartlake.operators.baskets import (
    count_neighbors,
    find_recurring_links,
    find_recurring_pairs,
)
from cartlake.operators.graph import (
    basket_pagerank,
    connected_components,
    encode_basket_items,
)
from cartlake.operators.joins import lookup_join
from cartlake.session import get_shuffle_partitions
from cartlake.workspace import pin, pin_as_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with lift and confidence in both directions."""
    basket_items = _basket_items(Marketplace(spark, data_dir))
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    product_counts = basket_items.groupBy("item").count()

    pairs = find_recurring_pairs(basket_items)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            product_counts.toDF(f"item_{side}", f"with_{side}"),
            f"item_{side}",
            "inner",
        )
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("baskets", "with_a", "with_b")
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("pair_orders"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count * basket_count / (count_a * count_b)).alias("lift"),
    )


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sold products into connected components, with an edge between products sharing at least two baskets.

    `group_id` is the smallest product id in the component. An isolated product forms its own group.
    """
    basket_items = _basket_items(Marketplace(spark, data_dir))
    components = connected_components(find_recurring_links(basket_items)).toDF(
        "product_id", "group_id"
    )
    non_root_counts = components.groupBy("group_id").count()
    products = (
        basket_items.select(col("item").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
    )
    grouped = lookup_join(
        products.withColumn("group_id", coalesce("group_id", "product_id")),
        non_root_counts,
        "group_id",
    )
    return grouped.select(
        "product_id", "group_id", (1 + zeroifnull("count")).alias("group_size")
    )


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the co-purchase graph, to choose anchor products for cross-selling."""
    basket_items, id_mapping = encode_basket_items(
        _basket_items(Marketplace(spark, data_dir))
    )
    ranked = (
        count_neighbors(basket_items)
        .join(basket_pagerank(basket_items), "item")
        .join(id_mapping, "item")
    )
    return ranked.select(col("name").alias("product_id"), "neighbor_count", "score")


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets of any size that have at least 0.2% support and occur in at least three baskets."""
    market = Marketplace(spark, data_dir)
    sold_products = lookup_join(
        _sold_products(market),
        market.products("product_category_name").dropna(),
        "product_id",
        "inner",
    )
    # Baskets hold distinct categories, so their size is bounded by the number of categories, not the order size.
    baskets = pin(
        sold_products.groupBy("order_id")
        .agg(collect_set("product_category_name").alias("items"))
        .select("items")
    )
    basket_count = max(baskets.count(), 1)
    min_baskets = max(3, -(-basket_count // 500))

    # Spark converts minSupport to a count with ceil(), so subtracting 0.5 yields exactly min_baskets.
    min_support = min((min_baskets - 0.5) / basket_count, 1.0)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=get_shuffle_partitions(spark))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(col("freq") >= min_baskets).select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / basket_count).alias("support"),
    )


def _sold_products(market: Marketplace) -> DataFrame:
    order_products = market.distinct_rows(
        "order_items", "order_id", "product_id"
    ).dropna()
    return market.join_by_order(
        "order_items", order_products, market.delivered_orders()
    )


def _basket_items(market: Marketplace) -> DataFrame:
    return pin_as_table(_sold_products(market).toDF("basket", "item"))
