"""Reports on delivery time, shipping distance and on-time performance."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from cartlake.functions.geo import great_circle_km
from cartlake.functions.times import to_whole_seconds
from cartlake.marketplace import Marketplace
from cartlake.operators.joins import lookup_join
from cartlake.operators.nearest import nearest_sites
from cartlake.plans.places import (
    count_parties_by_prefix,
    compute_prefix_coordinates,
    with_coordinates,
)
from cartlake.workspace import pin, pin_as_table

# _STAGES maps each funnel stage to its timestamp column; _STEPS names the transitions between stages.
_STAGES = {
    "placed": "purchased_at",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "arrived": "delivered_at",
}
_STEPS = ("approve", "ship", "arrive")


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery days and late delivery rates for delivered orders by customer state.

    Percentiles are exact. They are computed from a histogram of whole days, which stays small for any state.
    """
    market = Marketplace(spark, data_dir)
    orders = market.delivered_orders(
        "customer_id", "delivery_days", "delay_days"
    ).dropna(subset="delivery_days")
    histogram = (
        market.with_customer(orders, "customer_state")
        .groupBy("customer_state", "delivery_days")
        .agg(
            count("*").alias("orders"),
            count("delay_days").alias("promised"),
            count_if(col("delay_days") > 0).alias("late"),
        )
    )
    state_window = Window.partitionBy("customer_state")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("orders").over(state_window.orderBy("delivery_days")),
            "total": F.sum("orders").over(state_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("reached") >= percent * col("total"), col("delivery_days"))
        )

    return cumulative.groupBy("customer_state").agg(
        F.sum("orders").alias("order_count"),
        (F.sum(col("orders") * col("delivery_days")) / F.sum("orders")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(99).alias("p99_days"),
        F.sum("late").alias("late_count"),
        try_divide(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed, approved, shipped and delivered per purchase month, with mean hours between stages.

    A stage counts only if the previous stage counts and is not later than it. Order status is ignored.
    """
    orders = (
        Marketplace(spark, data_dir)
        .orders("purchase_month", *_STAGES.values())
        .dropna(subset="purchase_month")
    )
    orders = orders.withColumn("placed", to_whole_seconds(col("purchased_at")))
    for prev_stage, stage in pairwise(_STAGES):
        stage_time = to_whole_seconds(col(_STAGES[stage]))
        orders = orders.withColumn(
            stage, when(stage_time >= col(prev_stage), stage_time)
        )
    return orders.groupBy("purchase_month").agg(
        *(count(stage).alias(f"{stage}_count") for stage in _STAGES),
        *(
            (avg(col(stage) - col(prev_stage)) / 3600).alias(f"hours_to_{step}")
            for step, (prev_stage, stage) in zip(_STEPS, pairwise(_STAGES))
        ),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders by customer state at the end of each day on which an order opens or closes.

    Orders are converted to open and close events to avoid exploding them into one row per open day.
    """
    market = Marketplace(spark, data_dir)
    is_fulfillable = isnull("order_status") | ~col("order_status").isin(
        "canceled", "unavailable"
    )
    orders = market.orders(
        "customer_id", "purchase_date", "delivery_date", where=is_fulfillable
    )
    orders = market.with_customer(
        orders.dropna(subset="purchase_date"), "customer_state"
    )

    closed_on = when(
        isnotnull("delivery_date"), greatest("purchase_date", "delivery_date")
    )
    events = orders.select(
        "customer_state",
        posexplode(array("purchase_date", closed_on)).alias("closes", "date"),
    )
    daily_counts = (
        events.dropna(subset="date")
        .groupBy("customer_state", col("date").alias("report_date"))
        .agg(
            F.sum(1 - col("closes")).alias("opened_count"),
            F.sum("closes").alias("closed_count"),
        )
    )
    running_window = Window.partitionBy("customer_state").orderBy("report_date")
    return daily_counts.withColumn(
        "open_count",
        F.sum(col("opened_count") - col("closed_count")).over(running_window),
    )


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Report freight and delivery days of sold items by seller-to-customer distance band (null if unknown)."""
    market = Marketplace(spark, data_dir)
    coordinates = pin_as_table(compute_prefix_coordinates(market))
    customers = with_coordinates(
        market.customers("customer_zip_code_prefix"), coordinates, "customer"
    )
    sellers = with_coordinates(
        market.sellers("seller_zip_code_prefix"), coordinates, "seller"
    )

    sold_items = market.sold_items(
        "customer_id", "seller_id", "freight_value", "delivery_days"
    )
    with_distance = lookup_join(
        lookup_join(sold_items, customers, "customer_id"), sellers, "seller_id"
    ).withColumn(
        "km",
        great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )
    return with_distance.groupBy(
        (floor(col("km") / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        count("*").alias("item_count"),
        avg("km").alias("mean_km"),
        avg("freight_value").alias("mean_freight"),
        avg("delivery_days").alias("mean_delivery_days"),
    )


def nearest_seller_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer zip prefix, find the nearest seller prefix and count the sellers within 50 km."""
    market = Marketplace(spark, data_dir)
    coordinates = pin_as_table(compute_prefix_coordinates(market))
    customers = count_parties_by_prefix(
        market.customers("customer_zip_code_prefix"), coordinates, "customer"
    )
    sellers = count_parties_by_prefix(
        market.sellers("seller_zip_code_prefix"), coordinates, "seller"
    )

    query_points = pin(customers.withColumnRenamed("zip_prefix", "place"))
    nearest = nearest_sites(
        query_points,
        sellers.withColumnsRenamed({"zip_prefix": "site", "seller_count": "weight"}),
        50,
    )
    return query_points.join(nearest, "place", "left").select(
        col("place").alias("customer_zip_code_prefix"),
        "customer_count",
        col("nearest_site").alias("nearest_prefix"),
        "nearest_km",
        zeroifnull("weight_within").alias("sellers_within_50_km"),
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery seconds of sold items by seller state and customer state.

    Each estimate is a value observed in its group, with a rank error of at most 0.1%. Only small sketches are
    shuffled, so memory use stays bounded even for the largest group.
    """
    market = Marketplace(spark, data_dir)
    timestamp_cols = ["purchased_at", "delivered_at"]
    sold_items = market.sold_items("customer_id", "seller_id", *timestamp_cols).dropna(
        subset=timestamp_cols
    )
    with_states = market.with_seller(
        market.with_customer(sold_items, "customer_state"), "seller_state"
    )

    percents = (50, 90, 99)
    delivery_seconds = to_whole_seconds(col("delivered_at")) - to_whole_seconds(
        col("purchased_at")
    )
    estimates = percentile_approx(
        delivery_seconds, [percent / 100 for percent in percents], accuracy=1000
    )
    return with_states.groupBy("seller_state", "customer_state").agg(
        count("*").alias("item_count"),
        *(
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percents)
        ),
    )
