"""Seller reports. An order's review counts once for every seller with an item in that order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cartlake.functions.times import add_hours
from cartlake.marketplace import Marketplace
from cartlake.operators.joins import lookup_join, semi_join
from cartlake.operators.running import (
    running_sum,
    with_window_measures,
    with_running_per_key,
)
from cartlake.operators.skew import HotKeys
from cartlake.operators.stacking import union_by_name
from cartlake.workspace import pin_as_table

# Maps each running total to the column it sums and the `aged` flag of the events it includes.
_TOTALS = {
    "all_reviews": ("reviews", 0),
    "all_points": ("points", 0),
    "old_reviews": ("reviews", 1),
    "old_points": ("points", 1),
}


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered sales, late carrier handover rate and review metrics per seller, without double counting."""
    market = Marketplace(spark, data_dir)
    sales = market.sold_items(
        "seller_id",
        "customer_id",
        "price_cents",
        "shipping_limit_date",
        "order_delivered_carrier_date",
    )
    is_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    seller_orders = (
        sales.dropna(subset="seller_id")
        .groupBy("order_id", "seller_id", "customer_id")
        .agg(
            count("*").alias("items"),
            F.sum("price_cents").alias("cents"),
            count(is_late).alias("timed"),
            count_if(is_late).alias("late"),
        )
    )
    reviews = (
        market.review_scores()
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    seller_metrics = (
        market.join_by_order("order_items", seller_orders, reviews, "left")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyer_count"),
            F.sum("cents").alias("revenue_cents"),
            try_divide(F.sum("late"), F.sum("timed")).alias("late_handover_share"),
            zeroifnull(F.sum("reviews")).alias("review_count"),
            (F.sum("points") / F.sum("reviews")).alias("mean_review_score"),
        )
    )
    return market.sellers("seller_state").join(seller_metrics, "seller_id", "right")


def seller_rating_at_purchase(
    spark: SparkSession, data_dir: str, recent_days: int = 90
) -> DataFrame:
    """Return each seller's point-in-time rating as of each purchase, both all-time and over recent reviews.

    Instead of being joined, purchases and review events are unioned into one timeline per seller. A review is added
    at its answer timestamp and ages out after `recent_days`; each purchase takes the running totals at its timestamp.
    """
    market = Marketplace(spark, data_dir)
    order_sellers = market.distinct_rows(
        "order_items", "order_id", "seller_id"
    ).dropna()
    purchase_times = market.orders("purchased_at").toDF("order_id", "at").dropna()
    purchases = market.join_by_order("order_items", order_sellers, purchase_times)
    events = pin_as_table(_build_review_events(market, recent_days))

    # Joining a heavily reviewed order's events to each of its sellers could cause quadratic fan-out. Each hot order
    # gets its own timeline instead, and its running totals are added to every purchase from its sellers.
    hot_orders = _find_hot_orders(events)
    seller_events = order_sellers.join(
        lookup_join(events, hot_orders, "order_id", "left_anti"), "order_id"
    )
    totals = _with_prior_event_totals(
        purchases,
        seller_events,
        "seller_id",
        market.hot_keys("order_items", "seller_id"),
    )
    if not hot_orders.isEmpty():
        hot_order_sellers, hot_events = (
            semi_join(df, hot_orders, "order_id").withColumnRenamed(
                "order_id", "reviewed_order"
            )
            for df in (order_sellers, events)
        )
        hot_totals = _with_prior_event_totals(
            purchases.join(hot_order_sellers, "seller_id"), hot_events, "reviewed_order"
        )
        per_purchase = union_by_name([totals, hot_totals]).groupBy(
            "order_id", "seller_id"
        )
        totals = per_purchase.agg(*(F.sum(name).alias(name) for name in _TOTALS))

    def recent_total(measure: str) -> Column:
        return F.col(f"all_{measure}") - F.col(f"old_{measure}")

    return totals.select(
        "order_id",
        "seller_id",
        F.col("all_reviews").alias("prior_review_count"),
        try_divide("all_points", "all_reviews").alias("prior_mean_score"),
        recent_total("reviews").alias("recent_review_count"),
        try_divide(recent_total("points"), recent_total("reviews")).alias(
            "recent_mean_score"
        ),
    )


def _with_prior_event_totals(
    purchases: DataFrame, events: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add running totals of prior events to each purchase, partitioned by the `key` column.

    To mitigate skew, the window partitions of `hot` keys are split, or all partitions if `hot` is None.
    """
    totals = {
        name: running_sum(when(F.col("aged") == aged, F.col(col)))
        for name, (col, aged) in _TOTALS.items()
    }
    # `aged` is null for purchases, so they sort before review events with the same timestamp.
    order_by = [name for name in ("at", "aged", "order_id", "seller_id") if name != key]
    timelines = union_by_name([purchases, events])
    if hot is None:
        return with_window_measures(timelines, [key], order_by, **totals).where(
            isnull("aged")
        )
    return with_running_per_key(timelines, hot, order_by, **totals).where(
        isnull("aged")
    )


def _build_review_events(market: Marketplace, recent_days: int) -> DataFrame:
    """Emit each order's `reviews` and `points` as events at answer time (`aged` = 0) and at expiry (`aged` = 1)."""
    answered_at = F.col("review_answer_timestamp")
    review_totals = (
        market.review_scores()
        .dropna(subset="review_answer_timestamp")
        .groupBy("order_id", answered_at)
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    event_times = posexplode(
        array(answered_at, add_hours(answered_at, 24 * recent_days))
    ).alias("aged", "at")
    return review_totals.select("order_id", "reviews", "points", event_times)


def _find_hot_orders(events: DataFrame) -> DataFrame:
    """Return orders with more than sqrt(N) of the N total events. Fewer than sqrt(N) orders can qualify."""
    event_counts = events.groupBy("order_id").count()
    threshold = event_counts.agg(sqrt(F.sum("count"))).scalar()
    return pin_as_table(
        event_counts.where(F.col("count") > threshold).select("order_id")
    )
