"""Buyer reports, based on delivered orders with a non-null customer id and a parseable purchase timestamp."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    unix_date,
    xxhash64,
    year,
    zeroifnull,
)

from cartlake.functions.times import days_between
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace, field, is_delivered
from cartlake.operators.joins import lookup_join
from cartlake.operators.running import (
    group_sum,
    lag,
    running_count,
    running_sum,
    with_window_measures,
    with_running_per_key,
)
from cartlake.operators.stacking import union_by_name
from cartlake.plans.gold import publish_gold_table
from cartlake.workspace import pin

# 2 ** 14 registers give a standard error of about 0.8%, using at most 16 KB per sketch.
_SKETCH_PRECISION = 14


def compute_buyer_rfm(market: Marketplace) -> DataFrame:
    """Return each buyer's `recency_days` (relative to the latest purchase overall), `order_count` and `paid_cents`."""
    buyers = pin(
        _paid_orders(market, "purchase_date")
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            count("*").alias("order_count"),
            F.sum("paid_cents").alias("paid_cents"),
        )
    )
    reference_day = lit(buyers.agg(F.max(unix_date("last_purchase"))).first()[0]).cast(
        "int"
    )
    recency = (reference_day - unix_date("last_purchase")).alias("recency_days")
    return buyers.select("customer_id", recency, "order_count", "paid_cents")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, by the fraction of buyers ranked lower.

    Quintiles are computed per distinct value, so ties get the same score and the many single-order buyers
    are aggregated into one row.
    """
    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("order_count"),
        "monetary_score": col("paid_cents"),
    }
    buyers = compute_buyer_rfm(Marketplace(spark, data_dir))
    values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score_name", "merit"
    )
    ranked = with_window_measures(
        values.groupBy("score_name", "merit").count(),
        ["score_name"],
        ["merit"],
        reached=running_sum("count"),
        buyers=group_sum("count"),
    )
    quintile = call_function("div", 5 * (col("reached") - col("count")), col("buyers"))
    score_lookup = pin(
        ranked.select("score_name", "merit", (1 + quintile).cast("int").alias("score"))
    )

    scored = buyers
    for name, metric in metrics.items():
        scores = score_lookup.where(col("score_name") == name).select(
            "merit", col("score").alias(name)
        )
        scored = lookup_join(scored.withColumn("merit", metric), scores, "merit")
    return scored.drop("merit")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    orders = Marketplace(spark, data_dir).table("shop_orders").where(is_delivered())
    active_months = (
        orders.select("customer_id", field("purchase_month")).dropna().distinct()
    )
    # Each window partition has one row per active month, regardless of the buyer's order count.
    cohorts = active_months.withColumn(
        "cohort_month", F.min("purchase_month").over(Window.partitionBy("customer_id"))
    )
    month_number = {
        name: year(name) * 12 + month(name)
        for name in ("purchase_month", "cohort_month")
    }
    months_since = (
        month_number["purchase_month"] - month_number["cohort_month"]
    ).alias("months_since")
    activity = cohorts.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    with_cohort_size = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's orders by purchase time, with days since the previous order and cumulative spend."""
    market = Marketplace(spark, data_dir)
    sequenced_orders = with_running_per_key(
        _paid_orders(market, "purchased_at"),
        market.hot_keys("shop_orders", "customer_id"),
        ["purchased_at", "order_id"],
        order_number=running_count(),
        previous_purchase=lag("purchased_at"),
        lifetime_cents=running_sum("paid_cents"),
    )
    gap_days = days_between(col("purchased_at"), col("previous_purchase")).alias(
        "days_since_previous"
    )
    return sequenced_orders.select(
        "order_id",
        "customer_id",
        "order_number",
        gap_days,
        "paid_cents",
        "lifetime_cents",
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by category and month; null marks a rollup over all categories or all months.

    `gold.buyer_sketches` stores one HyperLogLog sketch per category and month. Totals are computed by merging
    the sketches, and dashboards can do the same for any other slice without rescanning the sales.
    """
    market = Marketplace(spark, data_dir)
    group_cols = ["product_category_name", "purchase_month"]
    sold_items = market.with_product(
        market.sold_items("customer_id", "product_id", "purchase_month"), group_cols[0]
    ).dropna()
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION)
    sketches = sold_items.groupBy(*group_cols).agg(
        count("*").alias("item_count"), sketch.alias("buyers")
    )
    published = publish_gold_table(
        sketches, Lake.at(spark, lake_root), "buyer_sketches"
    )
    aggs = [
        zeroifnull(F.sum("item_count")).alias("item_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    ]
    # Unlike the empty grouping set, a global aggregate returns a grand total row even for empty input.
    return union_by_name(
        [
            published.groupingSets(
                [group_cols, group_cols[:1], group_cols[1:]], *group_cols
            ).agg(*aggs),
            published.agg(*aggs),
        ]
    )


def _paid_orders(market: Marketplace, time_field: str) -> DataFrame:
    orders = market.delivered_orders("customer_id", time_field).dropna()
    with_payments = orders.join(market.paid_per_order(), "order_id", "left")
    return with_payments.select(
        *orders.columns, zeroifnull("paid_cents").alias("paid_cents")
    )
