"""Compute the effect of silver join fan-out on row counts and amounts without running the joins.

A left join emits one row per match, so an order's silver row count is a product of per-key counts. Computing
it is far cheaper than building the wide rows, and independent of the code that builds them.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from cartlake.functions.money import to_cents
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace, is_delivered
from cartlake.operators.joins import lookup_join
from cartlake.operators.stacking import union_by_name
from cartlake.plans.gold import gold_table
from cartlake.plans.silver import ORDER_LINES
from cartlake.workspace import pin_as_table

_TOTALS = ("rows", "paid_cents", "goods_cents")


def order_fanout(market: Marketplace) -> DataFrame:
    """Return each order's status and true amounts, with its expected `silver_rows` and amounts after fan-out."""
    duplicate_customers = _find_duplicate_keys(
        market.table("shop_customers"), "customer_id", "customers"
    )
    orders = market.counted_rows(
        "shop_orders", "order_id", "customer_id", "order_status"
    )
    order_rows = col("copies") * _fanout_factor("customers")
    return (
        lookup_join(orders, duplicate_customers, "customer_id")
        .join(_aggregate_payments(market), "order_id", "left")
        .join(_aggregate_items(market), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            (order_rows * _fanout_factor("payments") * _fanout_factor("items")).alias(
                "silver_rows"
            ),
            zeroifnull("paid_cents").alias("paid_cents"),
            (order_rows * _fanout_factor("items") * zeroifnull("joined_paid")).alias(
                "silver_paid_cents"
            ),
            zeroifnull("goods_cents").alias("goods_cents"),
            (
                order_rows * _fanout_factor("payments") * zeroifnull("joined_goods")
            ).alias("silver_goods_cents"),
        )
    )


def reconcile_layers(market: Marketplace, lake: Lake) -> DataFrame:
    """Reconcile silver and gold row counts and amounts against the source tables.

    Returns the expected and stored totals per `layer` and `order_status`, with an `is_balanced` flag.
    """
    by_status = order_fanout(market).groupBy("order_status")
    expected = by_status.agg(
        *(F.sum(f"silver_{metric}").alias(f"expected_{metric}") for metric in _TOTALS)
    )
    layers = when(is_delivered(), lit(["silver", "gold"])).otherwise(lit(["silver"]))

    def read_layer(layer: str, path: str) -> DataFrame:
        return market.spark.read.parquet(path).select(
            lit(layer).alias("layer"),
            "order_status",
            lit(1).alias("stored_rows"),
            to_cents("payment_value").alias("stored_paid_cents"),
            to_cents("price").alias("stored_goods_cents"),
        )

    silver = read_layer("silver", lake.silver(ORDER_LINES))
    gold = read_layer("gold", gold_table(market.spark, lake).location())
    combined = union_by_name(
        [expected.withColumn("layer", explode(layers)), silver, gold]
    )
    metric_cols = [
        f"{side}_{metric}" for metric in _TOTALS for side in ("expected", "stored")
    ]
    totals = (
        combined.groupBy("layer", "order_status")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0)
    )
    checks = (
        col(f"expected_{metric}") == col(f"stored_{metric}") for metric in _TOTALS
    )
    return totals.withColumn("is_balanced", reduce(and_, checks))


def silver_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with multiple silver rows, with their row counts and true and inflated amounts."""
    return (
        order_fanout(Marketplace(spark, data_dir))
        .where(col("silver_rows") > 1)
        .drop("order_status")
    )


def _fanout_factor(match_count_col: str) -> Column:
    """Return the match count, defaulting to 1 because a left join emits an unmatched row once."""
    return coalesce(match_count_col, lit(1))


def _find_duplicate_keys(
    df: DataFrame, key: str, count_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return duplicate keys with their weighted row counts. The result is usually small enough to broadcast."""
    return pin_as_table(
        df.groupBy(key)
        .agg(F.sum(lit(weight)).alias(count_col))
        .where(col(count_col) > 1)
    )


def _aggregate_payments(market: Marketplace) -> DataFrame:
    payments = market.counted_rows("order_payments")
    return payments.groupBy("order_id").agg(
        F.sum("copies").alias("payments"),
        F.sum(to_cents("payment_value")).alias("paid_cents"),
        F.sum(col("copies") * to_cents("payment_value")).alias("joined_paid"),
    )


def _aggregate_items(market: Marketplace) -> DataFrame:
    duplicate_translations = _find_duplicate_keys(
        market.table("category_translations"), "product_category_name", "translations"
    )
    products = lookup_join(
        market.table("shop_products"), duplicate_translations, "product_category_name"
    )
    duplicate_products = _find_duplicate_keys(
        products, "product_id", "products", _fanout_factor("translations")
    )
    duplicate_sellers = _find_duplicate_keys(
        market.table("shop_sellers"), "seller_id", "sellers"
    )

    items = market.counted_rows(
        "order_items", "order_id", "order_item_id", "product_id", "seller_id", "price"
    )
    joined_rows = col("copies") * _fanout_factor("products") * _fanout_factor("sellers")
    return (
        lookup_join(
            lookup_join(items, duplicate_products, "product_id"),
            duplicate_sellers,
            "seller_id",
        )
        .groupBy("order_id")
        .agg(
            F.sum(joined_rows).alias("items"),
            F.sum(to_cents("price")).alias("goods_cents"),
            F.sum(joined_rows * to_cents("price")).alias("joined_goods"),
        )
    )
