"""Data quality checks for order timestamps, amounts and the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from cartlake.functions.times import parse_time, seconds_between
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace, is_delivered
from cartlake.operators.joins import lookup_join
from cartlake.operators.ranking import medians
from cartlake.operators.running import running_max, with_window_measures
from cartlake.schemas import (
    ORDER_COLUMNS,
    ORDER_STATUSES,
    ORDER_STRING_TIMESTAMP_COLUMNS,
)
from cartlake.sources.parquet_files import write_parquet

_LAG_SECONDS = {"hour": 3_600, "day": 86_400, "week": 604_800}


def order_timeline_violations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine orders whose timestamps or status are invalid, missing or inconsistent.

    Quarantined rows keep their raw values. Returns one row per order and `violation`.
    """
    orders = Marketplace(spark, data_dir).table("shop_orders")
    parsed = orders.withColumn(
        "read",
        struct(
            *(parse_time(name).alias(name) for name in ORDER_STRING_TIMESTAMP_COLUMNS)
        ),
    )
    violations = array_compact(
        array(
            *(
                when(is_violated, name)
                for name, is_violated in _build_violation_rules(col("read")).items()
            )
        )
    )
    # Deduplicate last so that only the few invalid rows are shuffled.
    invalid_orders = parsed.select(
        *ORDER_COLUMNS, explode(violations).alias("violation")
    ).distinct()
    return write_parquet(
        invalid_orders, Lake.at(spark, lake_root).quarantine("orders")
    ).select("order_id", "violation")


def payment_reconciliation(
    spark: SparkSession, data_dir: str, tolerance_cents: int = 1
) -> DataFrame:
    """List orders whose payments do not match item prices plus freight, including ids missing from `shop_orders`."""
    market = Marketplace(spark, data_dir)
    charges = (
        market.items("price_cents", "freight_cents")
        .groupBy("order_id")
        .agg(F.sum(col("price_cents") + col("freight_cents")).alias("charged_cents"))
    )
    difference = zeroifnull("paid_cents") - zeroifnull("charged_cents")
    mismatch_type = (
        when(isnull("paid_cents"), "no_payment")
        .when(isnull("charged_cents"), "no_items")
        .when(difference > tolerance_cents, "overpaid")
        .when(difference < -tolerance_cents, "underpaid")
    )
    mismatches = charges.join(market.paid_per_order(), "order_id", "full").where(
        mismatch_type.isNotNull()
    )
    return mismatches.join(market.orders("order_status"), "order_id", "left").select(
        "order_id",
        "order_status",
        zeroifnull("charged_cents").alias("charged_cents"),
        zeroifnull("paid_cents").alias("paid_cents"),
        difference.alias("difference_cents"),
        mismatch_type.alias("finding"),
    )


def item_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Flag the items whose price is more than `factor` times above or below their category's median."""
    market = Marketplace(spark, data_dir)
    category_col = "product_category_name"
    priced_items = market.items("product_id", "price", "price_cents").where(
        col("price").isNotNull()
    )
    items = lookup_join(
        priced_items, market.products(category_col).dropna(), "product_id", "inner"
    )
    category_medians = medians(items, [category_col], "price_cents").select(
        category_col, col("lower_median").alias("median_cents")
    )

    price = col("price_cents")
    median = col("median_cents")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup_join(items, category_medians, category_col, "inner")
        .where(direction.isNotNull())
        .select(
            "order_id",
            "order_item_id",
            category_col,
            price,
            median,
            direction.alias("direction"),
        )
    )


def late_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving order changes per day, to size refresh lookback windows and streaming watermarks.

    A change's lag is how far its event time trails the maximum event time seen when it arrived.
    """
    changes = Marketplace(spark, data_dir).changes("changed_at")
    with_max_event_time = with_window_measures(
        changes, [], ["change_id"], newest=running_max("changed_at")
    )
    lag = seconds_between(col("newest"), col("changed_at"))
    return with_max_event_time.groupBy(
        col("changed_at").cast("date").alias("change_date")
    ).agg(
        count("*").alias("change_count"),
        *(
            count_if(lag > seconds).alias(f"over_{interval}_count")
            for interval, seconds in _LAG_SECONDS.items()
        ),
        F.max(lag).alias("max_lag_seconds"),
    )


def _build_violation_rules(parsed_times: Column) -> dict[str, Column]:
    """Return violation predicates by name, given a struct of parsed timestamps. A null result is not a violation."""
    purchased_at = parsed_times["order_purchase_timestamp"]
    delivered_at = parsed_times["order_delivered_customer_date"]
    approved_at = col("order_approved_at")
    shipped_at = col("order_delivered_carrier_date")
    return {
        "unreadable_time": greatest(
            *(
                isnotnull(name) & parsed_times[name].isNull()
                for name in ORDER_STRING_TIMESTAMP_COLUMNS
            )
        ),
        "no_purchase_time": purchased_at.isNull(),
        "unknown_status": isnull("order_status")
        | ~col("order_status").isin(*ORDER_STATUSES),
        "delivered_without_date": is_delivered() & delivered_at.isNull(),
        "out_of_sequence": (
            (approved_at < purchased_at)
            | (shipped_at < greatest(purchased_at, approved_at))
            | (delivered_at < greatest(purchased_at, approved_at, shipped_at))
        ),
    }
