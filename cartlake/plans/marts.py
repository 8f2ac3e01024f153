"""Gold data marts at a grain that dashboards can aggregate without silver's double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    day,
    greatest,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from cartlake.functions.money import prorate_floor
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.operators.joins import lookup_join
from cartlake.operators.running import (
    group_sum,
    running_count,
    running_sum,
    with_window_measures,
    with_running_per_key,
)
from cartlake.operators.stacking import union_by_name
from cartlake.plans.gold import publish_gold_table
from cartlake.session import run_concurrently

_DIMENSIONS = {
    "customer": "shop_customers",
    "product": "shop_products",
    "seller": "shop_sellers",
}


def gold_order_facts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish `gold.order_facts`: one row per delivered order with its counts, amounts and review score.

    Items, payments and reviews are each aggregated to order grain before joining, to avoid fan-out.
    """
    market = Marketplace(spark, data_dir)
    item_totals = (
        market.items("seller_id", "price_cents", "freight_cents")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("price_cents").alias("goods_cents"),
            F.sum("freight_cents").alias("freight_cents"),
        )
    )
    joined = market.delivered_orders("customer_id", "purchase_date", "delivery_days")
    for order_metrics in (
        item_totals,
        market.paid_per_order(),
        market.latest_review_scores(),
    ):
        joined = joined.join(order_metrics, "order_id", "left")

    measures = (
        "item_count",
        "seller_count",
        "payment_count",
        "goods_cents",
        "freight_cents",
        "paid_cents",
    )
    facts = market.with_customer(joined.fillna(0, measures), "customer_state").select(
        "order_id",
        "customer_id",
        "customer_state",
        "purchase_date",
        "delivery_days",
        *measures,
        "review_score",
    )
    return publish_gold_table(facts, Lake.at(spark, lake_root), "order_facts")


def build_dimension(members: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Deduplicate members, assign consecutive surrogate keys from 1 in ID order and add the unknown member (key 0)."""
    keyed_members = with_window_measures(
        members.distinct(), [], [id_column], **{key_column: running_count()}
    )
    unknown_member = members.sparkSession.range(0, 1, numPartitions=1).toDF(key_column)
    return union_by_name([unknown_member, keyed_members])


def gold_star_schema(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish `gold.fact_sales`, one row per sold item, with customer, product and seller dimensions.

    A null or unmatched ID maps to the dimension's unknown member (key 0). `date_key` is the purchase date as a
    yyyyMMdd integer, or 0 if missing. Returns the fact table.
    """
    market = Marketplace(spark, data_dir)
    lake = Lake.at(spark, lake_root)

    def publish_dimension(entity: str) -> DataFrame:
        dimension = build_dimension(
            market.table(_DIMENSIONS[entity]), f"{entity}_id", f"{entity}_key"
        )
        return publish_gold_table(dimension, lake, f"dim_{entity}").select(
            f"{entity}_id", f"{entity}_key"
        )

    sales = market.sold_items(
        "customer_id",
        "product_id",
        "seller_id",
        "purchase_date",
        "price",
        "freight_value",
    )
    for entity, key_lookup in zip(
        _DIMENSIONS, run_concurrently(spark, publish_dimension, _DIMENSIONS)
    ):
        sales = lookup_join(sales, key_lookup, f"{entity}_id")

    date_key = (
        year("purchase_date") * 10_000
        + month("purchase_date") * 100
        + day("purchase_date")
    )
    facts = sales.select(
        "order_id",
        "order_item_id",
        zeroifnull(date_key).alias("date_key"),
        *(zeroifnull(f"{entity}_key").alias(f"{entity}_key") for entity in _DIMENSIONS),
        "price",
        "freight_value",
    )
    return publish_gold_table(facts, lake, "fact_sales")


def payment_allocation_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments across its items, so they can be attributed to sellers and products.

    Items are weighted by price plus freight, or equally if the whole order is free. Each allocation is the
    difference between consecutive floored cumulative shares, so allocations sum exactly to the order's payments.
    """
    market = Marketplace(spark, data_dir)
    items = market.items("seller_id", "price_cents", "freight_cents").select(
        "order_id",
        "order_item_id",
        "seller_id",
        greatest(col("price_cents") + col("freight_cents"), lit(0)).alias("charge"),
    )
    items_with_totals = with_running_per_key(
        items,
        market.hot_keys("order_items"),
        ["order_item_id"],
        charge_so_far=running_sum("charge"),
        order_charge=group_sum("charge"),
        items_so_far=running_count(),
        order_items=group_sum(lit(1)),
    )
    is_free = col("order_charge") == 0
    weighted = market.join_by_order(
        "order_items", items_with_totals, market.paid_per_order(), "left"
    ).withColumns(
        {
            "paid_cents": zeroifnull("paid_cents"),
            "weight": when(is_free, 1).otherwise(col("charge")),
            "reached": when(is_free, col("items_so_far")).otherwise(
                col("charge_so_far")
            ),
            "whole": when(is_free, col("order_items")).otherwise(col("order_charge")),
        }
    )
    paid, weight, cum_weight, total_weight = map(
        col, ("paid_cents", "weight", "reached", "whole")
    )
    allocated = prorate_floor(paid, cum_weight, total_weight) - prorate_floor(
        paid, cum_weight - weight, total_weight
    )
    return weighted.select(
        "order_id", "order_item_id", "seller_id", allocated.alias("allocated_cents")
    )
