"""Revenue and payment reports. Revenue is the sum of item prices for delivered orders, excluding freight."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    lower,
    trim,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from cartlake.functions.money import to_cents
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.operators.ranking import top_rows
from cartlake.operators.running import (
    group_sum,
    running_count,
    running_sum,
    with_window_measures,
)
from cartlake.plans.gold import publish_gold_table

_CATEGORY = "product_category_name"


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers by purchase month, with cumulative revenue and MoM and YoY revenue ratios."""
    sales = Marketplace(spark, data_dir).sold_items(
        "customer_id", "purchase_month", "price_cents"
    )
    orders = sales.groupBy("order_id", "customer_id", "purchase_month").agg(
        F.sum("price_cents").alias("cents")
    )
    monthly_sales = (
        orders.dropna(subset="purchase_month")
        .groupBy("purchase_month")
        .agg(
            F.count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyer_count"),
            F.sum("cents").alias("revenue_cents"),
        )
    )
    # There is only one row per month, so an unpartitioned window is safe at any scale.
    month_window = Window.orderBy(
        year("purchase_month") * 12 + F.month("purchase_month")
    )

    def revenue_ratio(months_ago: int) -> Column:
        lag_window = month_window.rangeBetween(-months_ago, -months_ago)
        return try_divide("revenue_cents", F.sum("revenue_cents").over(lag_window))

    return monthly_sales.withColumns(
        {
            "running_revenue_cents": F.sum("revenue_cents").over(month_window),
            "previous_month_ratio": revenue_ratio(1),
            "previous_year_ratio": revenue_ratio(12),
        }
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish `gold.revenue_cube`: sales by month, customer state and category, with all subtotals.

    The `rolled_up` bitmask distinguishes a rolled-up dimension from a null: 4 for month, 2 for state, 1 for category.
    An order has one month and one state, so distinct order counts are additive across both. Items therefore only
    need to be aggregated with and without their category, not once for each of the eight grouping sets.
    """
    market = Marketplace(spark, data_dir)
    sales = market.sold_items(
        "customer_id", "product_id", "purchase_month", "price_cents", "freight_cents"
    )
    sales = market.with_product(
        market.with_customer(sales, "customer_state"), _CATEGORY
    )

    month, state = "purchase_month", "customer_state"
    order_keys = ["order_id", month, state]
    per_order = sales.groupingSets(
        [[*order_keys, _CATEGORY], order_keys], *order_keys, _CATEGORY
    ).agg(
        grouping(_CATEGORY).alias("all_categories"),
        F.count("*").alias("item_count"),
        lit(1).alias("order_count"),
        F.sum("price_cents").alias("revenue_cents"),
        F.sum("freight_cents").alias("freight_cents"),
    )
    measures = ("item_count", "order_count", "revenue_cents", "freight_cents")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    base_keys = ["all_categories", _CATEGORY]
    base_agg = per_order.groupBy(*base_keys, month, state).agg(*sum_exprs)

    rolled_up = (
        4 * grouping(month) + 2 * grouping(state) + col("all_categories")
    ).cast("int")
    grouping_sets = [
        [*base_keys, month, state],
        [*base_keys, month],
        [*base_keys, state],
        base_keys,
    ]
    cube = base_agg.groupingSets(grouping_sets, *base_keys, month, state).agg(
        rolled_up.alias("rolled_up"), *sum_exprs
    )
    cube = cube.select("rolled_up", month, state, _CATEGORY, *measures)
    return publish_gold_table(cube, Lake.at(spark, lake_root), "revenue_cube")


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, with rolling totals for the trailing 7 days and the prior 28 days.

    A day is flagged as a spike if its revenue exceeds three times a positive daily mean over the prior 28 days.
    """
    market = Marketplace(spark, data_dir)
    sales = market.sold_items("product_id", "purchase_date", "price_cents").dropna(
        subset="purchase_date"
    )
    daily_revenue = (
        market.with_product(sales, _CATEGORY)
        .groupBy(_CATEGORY, "purchase_date")
        .agg(F.sum("price_cents").alias("revenue_cents"))
    )
    # Each category has one row per day, so window partitions stay small regardless of sales volume.
    date_window = Window.partitionBy(_CATEGORY).orderBy(unix_date("purchase_date"))
    trend = daily_revenue.withColumns(
        {
            "week_cents": F.sum("revenue_cents").over(date_window.rangeBetween(-6, 0)),
            "prior_28_days_cents": zeroifnull(
                F.sum("revenue_cents").over(date_window.rangeBetween(-28, -1))
            ),
        }
    )
    prior_revenue = col("prior_28_days_cents")
    return trend.withColumn(
        "is_spike",
        (prior_revenue > 0) & (28 * col("revenue_cents") > 3 * prior_revenue),
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue in each category, with the category's English name."""
    market = Marketplace(spark, data_dir)
    products = _aggregate_product_sales(market).join(
        market.products(_CATEGORY).dropna(), "product_id"
    )
    top_products = top_rows(
        products,
        [_CATEGORY],
        [desc("revenue_cents"), "product_id"],
        count,
        "sales_rank",
    )
    return top_products.join(market.translations(), _CATEGORY, "left").select(
        _CATEGORY,
        "product_category_name_english",
        "sales_rank",
        "product_id",
        "unit_count",
        "revenue_cents",
    )


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue into ABC classes: A is the first 80% of it, B the next 15%, C the rest."""
    product_sales = _aggregate_product_sales(Marketplace(spark, data_dir)).where(
        col("revenue_cents") > 0
    )
    ranked = with_window_measures(
        product_sales.select(
            "product_id",
            "revenue_cents",
            (-col("revenue_cents")).alias("highest_first"),
        ),
        [],
        ["highest_first", "product_id"],
        sales_rank=running_count(),
        reached=running_sum("revenue_cents"),
        total=group_sum("revenue_cents"),
    )
    prior_sum = (col("reached") - col("revenue_cents")).cast("decimal(19,0)")
    total = col("total").cast("decimal(19,0)")
    return ranked.select(
        "product_id",
        "revenue_cents",
        "sales_rank",
        (col("reached") / col("total")).alias("cumulative_share"),
        when(100 * prior_sum < 80 * total, "A")
        .when(100 * prior_sum < 95 * total, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's monthly share of the amount paid and its installment usage, for delivered orders."""
    market = Marketplace(spark, data_dir)
    payments = market.join_by_order(
        "order_payments", market.payments(), market.delivered_orders("purchase_month")
    )
    installments = col("payment_installments")
    payment_mix = payments.groupBy(
        "purchase_month", lower(trim("payment_type")).alias("payment_type")
    ).agg(
        F.count("*").alias("payment_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum(to_cents("payment_value")).alias("paid_cents"),
        avg(when(installments >= 1, installments)).alias("mean_installments"),
        count_if(installments > 1).alias("financed_count"),
    )
    month_total = F.sum("paid_cents").over(Window.partitionBy("purchase_month"))
    return payment_mix.select(
        "purchase_month",
        "payment_type",
        "payment_count",
        "order_count",
        "paid_cents",
        try_divide("paid_cents", month_total).alias("month_share"),
        "mean_installments",
        "financed_count",
    )


def live_sales_by_status(spark: SparkSession) -> DataFrame:
    """Return orders, items and goods value by status, from the silver tables the merge and streaming jobs maintain."""
    return spark.sql("""
        SELECT order_status,
               count(*) AS order_count,
               zeroifnull(sum(items)) AS item_count,
               zeroifnull(sum(cents)) AS goods_cents
        FROM silver.orders
        LEFT JOIN (
            SELECT order_id, count(*) AS items, sum(bigint(rint(price * 100))) AS cents
            FROM silver.order_items
            GROUP BY order_id
        ) USING (order_id)
        GROUP BY order_status
        """)


def _aggregate_product_sales(market: Marketplace) -> DataFrame:
    sales = market.sold_items("product_id", "price_cents").dropna(subset="product_id")
    return sales.groupBy("product_id").agg(
        F.count("*").alias("unit_count"), F.sum("price_cents").alias("revenue_cents")
    )
