"""Each of the six silver joins in isolation, for debugging fan-out and unmatched rows."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.marketplace import Marketplace
from cartlake.operators.raw_joins import left_join


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customers. The address is null for guests and unknown customers."""
    return _join(
        Marketplace(spark, data_dir), "shop_orders", "shop_customers", "customer_id"
    )


def orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to payments. Each order row appears once per payment, or once with nulls if unpaid."""
    return _join(
        Marketplace(spark, data_dir), "shop_orders", "order_payments", "order_id"
    )


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to items. Each order row appears once per item, or once with nulls if it has none."""
    return _join(Marketplace(spark, data_dir), "shop_orders", "order_items", "order_id")


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to products. The category and measurements are null for unknown products."""
    return _join(
        Marketplace(spark, data_dir), "order_items", "shop_products", "product_id"
    )


def items_with_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to sellers. The address is null for unknown sellers."""
    return _join(
        Marketplace(spark, data_dir), "order_items", "shop_sellers", "seller_id"
    )


def products_with_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join products to category translations. Each product row appears once per match, or once with null."""
    return _join(
        Marketplace(spark, data_dir),
        "shop_products",
        "category_translations",
        "product_category_name",
    )


def _join(
    market: Marketplace, left_table: str, right_table: str, join_key: str
) -> DataFrame:
    return left_join(
        market.table(left_table), market.table(right_table).drop("_id"), join_key
    )
