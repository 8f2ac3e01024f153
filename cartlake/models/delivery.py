"""Predict delivery duration and late-delivery risk at purchase time.

Both models are linear in features known at purchase: distance to the farthest seller, the slowest seller's
historical handling time, destination state, shipment size and promised delivery time.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    trim,
    upper,
    when,
    zeroifnull,
)

from cartlake.functions.digests import hash_columns
from cartlake.functions.geo import great_circle_km
from cartlake.functions.times import days_between, seconds_between
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace, field, is_delivered
from cartlake.models import training
from cartlake.operators.joins import lookup_join
from cartlake.operators.skew import hot_keys
from cartlake.operators.stacking import union_by_name
from cartlake.plans.gold import publish_gold_table
from cartlake.plans.places import compute_prefix_coordinates, with_coordinates
from cartlake.schemas import DEDUP_KEYS
from cartlake.session import run_concurrently
from cartlake.sources.parquet_files import write_parquet
from cartlake.sources.storage import join_path
from cartlake.workspace import COMPACT_CODEC, pin, pin_as_table

_FEATURES = {
    "distance": "sqrt(km)",
    "handling": "usual_handling_days",
    "crosses_states": "double(is_interstate)",
    "load": "ln(1 + grams)",
    "carriage": "ln(1 + freight)",
    "size": "ln(1 + units)",
    "promise": "double(promised_days)",
}
# Smoothing strength: at this many orders, a seller's mean handling time has the same weight as the global mean.
_PRIOR_ORDERS = 3
# A larger exponent would overflow a double.
_MAX_EXPONENT = 709.0

_ORDER_FIELDS = (
    "customer_id",
    "purchased_at",
    "promised_date",
    "order_delivered_carrier_date",
    "delivery_days",
    "delay_days",
)
_ITEM_FIELDS = ("product_id", "seller_id", "freight_value")
_OPEN_STATUSES = ("created", "approved", "shipped")


@dataclass(frozen=True)
class _PredictionTask:
    """The target, estimator and output expression for an order-level prediction."""

    outcome: Column
    """The ground truth, null if unknown."""
    label: Column
    """The training label, derived from the `outcome` column."""
    learner: Estimator
    answer: Column
    """The prediction, derived from the fitted model's output."""


def _build_delivery_days_task() -> _PredictionTask:
    return _PredictionTask(
        outcome=col("delivery_days"),
        # Log-transform the target so that the few orders that take months do not inflate typical predictions.
        label=log1p(greatest("outcome", lit(0))),
        learner=LinearRegression(regParam=0.001),
        answer=expm1(least(greatest("prediction", lit(0.0)), lit(_MAX_EXPONENT))),
    )


def _build_late_delivery_task() -> _PredictionTask:
    return _PredictionTask(
        outcome=col("delay_days") > 0,
        label=col("outcome").cast("double"),
        learner=LogisticRegression(family="binomial", regParam=0.001, tol=1e-4),
        answer=training.positive_probability(),
    )


def build_parcels(market: Marketplace, orders: DataFrame) -> DataFrame:
    """Build purchase-time features per order and seller. An order without items gets one row with null item features.

    `orders` must have `order_id`, `customer_id`, `purchased_at` and `promised_date`. Other columns are passed
    through, and orders are deduplicated.
    """
    coordinates = pin_as_table(compute_prefix_coordinates(market))
    customers = with_coordinates(
        market.customers("customer_zip_code_prefix", "customer_state"),
        coordinates,
        "customer",
    )
    sellers = with_coordinates(
        market.sellers("seller_zip_code_prefix", "seller_state"), coordinates, "seller"
    )

    if market.spreads_by_order("order_items"):
        # Deduplicating the orders and joining them to their items share one shuffle.
        enriched_orders = lookup_join(orders, customers, "customer_id").dropDuplicates(
            ["order_id"]
        )
        joined = enriched_orders.join(
            _aggregate_shipments_by_order(market, sellers), "order_id", "left"
        )
    else:
        orders = orders.dropDuplicates(["order_id"])
        enriched_orders = lookup_join(orders, customers, "customer_id")
        shipments = _aggregate_shipments(
            market.with_product(market.items(*_ITEM_FIELDS), "product_weight_g")
        )
        # A placeholder row per order allows an inner join, which Spark can split if an order with many sellers skews it.
        padded = lookup_join(shipments, sellers, "seller_id").unionByName(
            orders.select("order_id"), allowMissingColumns=True
        )
        joined = lookup_join(padded, enriched_orders, "order_id", "inner")
    return joined.select(
        *orders.columns,
        "seller_id",
        "units",
        "grams",
        "freight",
        days_between(col("promised_date"), col("purchased_at")).alias("promised_days"),
        great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        ).alias("km"),
        (
            _normalize_state_code("seller_state")
            != _normalize_state_code("customer_state")
        ).alias("is_interstate"),
        coalesce(_normalize_state_code("customer_state"), lit("unknown")).alias(
            "destination"
        ),
    )


def fit_delivery_model(parcels: DataFrame, learner: Estimator, model_dir: str) -> None:
    """Fit and save a model on parcels that also have `label` and `order_delivered_carrier_date`.

    Seller handling statistics grow with the marketplace, so they are saved as a table alongside the model.
    """
    handling_days = (
        seconds_between(col("order_delivered_carrier_date"), col("purchased_at"))
        / 86_400
    )
    parcels = parcels.withColumn(
        "handling_days",
        when(isnotnull("seller_id") & (handling_days >= 0), handling_days),
    )
    seller_stats = parcels.groupBy("seller_id").agg(
        F.sum("handling_days").alias("total_days"),
        count("handling_days").alias("handovers"),
    )
    seller_stats = seller_stats.withColumn(
        "overall_days", parcels.agg(avg("handling_days")).scalar()
    )
    seller_stats = write_parquet(seller_stats, join_path(model_dir, "seller_record"))

    # Hash the IDs: they make up most of the shuffled data, and training only compares them for equality.
    parcels = _with_digests(parcels, "order_id", "seller_id")
    seller_stats = _with_digests(seller_stats, "seller_id")
    train_df = pin(
        _build_order_features(
            parcels, seller_stats, col("handling_days"), "label"
        ).drop("order_id")
    )
    stages = [
        training.build_mean_imputer(train_df, _FEATURES),
        StringIndexer(
            inputCol="destination", outputCol="destination_number", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="destination_number", outputCol="destination_flags"),
        VectorAssembler(
            inputCols=[*_FEATURES, "destination_flags"], outputCol="features"
        ),
        learner,
    ]
    training.fit_and_save(Pipeline(stages=stages), train_df, model_dir)


def apply_delivery_model(parcels: DataFrame, model_dir: str, *kept: str) -> DataFrame:
    """Score parcels with a saved model, returning one row per order with the model output and the `kept` columns."""
    seller_stats = parcels.sparkSession.read.parquet(
        join_path(model_dir, "seller_record")
    )
    return training.load_model(model_dir).transform(
        _build_order_features(parcels, seller_stats, lit(None).cast("double"), *kept)
    )


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: str = training.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders placed before `cutoff`, and predict delivery days for the remaining delivered orders."""
    model_dir = Lake.at(spark, lake_root).models("delivery_days")
    backtest_df = _backtest(
        Marketplace(spark, data_dir), _build_delivery_days_task(), cutoff, model_dir
    )
    predictions = backtest_df.toDF("order_id", "actual_days", "predicted_days")
    mae = predictions.agg(
        avg(F.abs(col("predicted_days") - col("actual_days")))
    ).first()[0]
    training.report_metrics(spark, model_dir, mean_absolute_error=mae)
    return predictions


def late_delivery_risk_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: str = training.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders placed before `cutoff`, and predict late-delivery risk for the remaining delivered orders."""
    model_dir = Lake.at(spark, lake_root).models("late_delivery_risk")
    backtest_df = _backtest(
        Marketplace(spark, data_dir), _build_late_delivery_task(), cutoff, model_dir
    )
    predictions = backtest_df.toDF("order_id", "was_late", "late_probability")
    training.report_metrics(
        spark,
        model_dir,
        area_under_roc=training.area_under_roc(
            predictions, "was_late", "late_probability"
        ),
    )
    return predictions


def open_order_outlook(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish `gold.open_order_outlook` with each open order's expected delivery date and late-delivery risk.

    Both models are trained on all delivered orders. Every created, approved or shipped order with a purchase
    timestamp gets an `expected_date` and a `late_probability`. Both are null if there is no training data, and
    `expected_date` is also null if it would exceed `date.max`.
    """
    market = Marketplace(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    is_open = col("order_status").isin(*_OPEN_STATUSES)
    orders = _select_orders_with_duplicates(
        market, is_open | is_delivered(), "order_status"
    )
    parcels = pin_as_table(
        build_parcels(market, orders).dropna(subset="purchased_at").drop("customer_id"),
        COMPACT_CODEC,
    )
    delivered_parcels = parcels.where(is_delivered())
    open_parcels = parcels.where(is_open)
    tasks = {
        "outlook_days": _build_delivery_days_task(),
        "outlook_lateness": _build_late_delivery_task(),
    }

    def run_task(model_name: str) -> DataFrame:
        passthrough_columns = ("order_status", "purchased_at", "promised_date")
        return _fit_and_predict(
            tasks[model_name],
            delivered_parcels,
            open_parcels,
            lake.models(model_name),
            *passthrough_columns,
        )

    days_df, risk_df = run_concurrently(spark, run_task, tasks)
    purchase_date = col("purchased_at").cast("date")
    is_date_in_range = col("answer") <= date_diff(lit(date.max), purchase_date)
    expected_date = when(
        is_date_in_range, date_add(purchase_date, F.round("answer").cast("int"))
    )
    eta_df = days_df.select(
        "order_id",
        "order_status",
        "promised_date",
        expected_date.alias("expected_date"),
    )
    outlook = eta_df.join(
        risk_df.select("order_id", col("answer").alias("late_probability")), "order_id"
    )
    return publish_gold_table(outlook, lake, "open_order_outlook")


def _select_orders_with_duplicates(
    market: Marketplace, where: Column, *fields: str
) -> DataFrame:
    return (
        market.table("shop_orders")
        .where(where)
        .select("order_id", *map(field, (*_ORDER_FIELDS, *fields)))
    )


def _aggregate_shipments(items: DataFrame, *kept: str) -> DataFrame:
    return items.groupBy("order_id", "seller_id", *kept).agg(
        count("*").alias("units"),
        F.max("product_weight_g").alias("grams"),
        F.max("freight_value").alias("freight"),
    )


def _aggregate_shipments_by_order(market: Marketplace, sellers: DataFrame) -> DataFrame:
    """Join `_aggregate_shipments` output to sellers, using one shuffle per join, and partition it by order.

    Requires that `order_id` has no hot keys. That also rules out heavily duplicated rows, so deduplication can reuse
    the product join's partitioning. If Spark split that join for a skewed product, deduplication would shuffle all
    items twice more, so items of hot products are partitioned by order instead and broadcast joined to their weights.
    """
    items = (
        market.table("order_items")
        .select(*DEDUP_KEYS["order_items"], *_ITEM_FIELDS)
        .dropna(subset="order_id")
    )
    products = market.products("product_weight_g")
    hot_products = hot_keys(items, "product_id")["product_id"]

    def join_weights(subset: DataFrame, fits_in_task: bool) -> DataFrame:
        weights = (
            products
            if fits_in_task
            else broadcast(hot_products.join(products, "left_semi"))
        )
        return subset.repartition("product_id" if fits_in_task else "order_id").join(
            weights, "product_id", "left"
        )

    per_product = union_by_name(
        _aggregate_shipments(
            join_weights(subset, fits_in_task).distinct(), "product_id"
        )
        for subset, fits_in_task in hot_products.parts(items)
    )
    sellers = sellers.drop("seller_zip_code_prefix")
    shipments = lookup_join(per_product, sellers, "seller_id").repartition("order_id")
    return shipments.groupBy("order_id", *sellers.columns).agg(
        F.sum("units").alias("units"),
        *(F.max(name).alias(name) for name in ("grams", "freight")),
    )


def _backtest(
    market: Marketplace, task: _PredictionTask, cutoff: str, model_dir: str
) -> DataFrame:
    """Fit on orders placed before the cutoff, and return `order_id`, `outcome` and `answer` for the rest."""
    delivered_parcels = build_parcels(
        market, _select_orders_with_duplicates(market, is_delivered())
    ).withColumn("outcome", task.outcome)
    labeled_parcels = pin_as_table(
        delivered_parcels.dropna(subset=["purchased_at", "outcome"]).drop(
            "customer_id"
        ),
        COMPACT_CODEC,
    )
    is_train = training.is_before("purchased_at", cutoff)
    return _fit_and_predict(
        task,
        labeled_parcels.where(is_train),
        labeled_parcels.where(~is_train),
        model_dir,
        "outcome",
    )


def _fit_and_predict(
    task: _PredictionTask,
    train_df: DataFrame,
    scoring_df: DataFrame,
    model_dir: str,
    *kept: str,
) -> DataFrame:
    """Return the `kept` columns and predicted `answer` per order in `scoring_df`. It is null without training data."""
    labeled_df = train_df.withColumn("outcome", task.outcome).dropna(subset="outcome")
    if labeled_df.isEmpty():
        return scoring_df.select(
            "order_id", *kept, lit(None).cast("double").alias("answer")
        ).distinct()
    fit_delivery_model(
        labeled_df.withColumn("label", task.label), task.learner, model_dir
    )
    return pin(
        apply_delivery_model(scoring_df, model_dir, *kept).select(
            "order_id", *kept, task.answer.alias("answer")
        )
    )


def _build_order_features(
    parcels: DataFrame, seller_stats: DataFrame, excluded_days: Column, *kept: str
) -> DataFrame:
    """Aggregate parcels per order, removing a training order's `excluded_days` from seller stats (leave-one-out)."""
    other_days = zeroifnull("total_days") - zeroifnull(excluded_days)
    other_handovers = col("handovers") - excluded_days.isNotNull().cast("int")
    smoothed_days = (other_days + _PRIOR_ORDERS * col("overall_days")) / (
        other_handovers + _PRIOR_ORDERS
    )
    return (
        lookup_join(parcels, seller_stats, "seller_id")
        .groupBy("order_id", "destination", "promised_days", *kept)
        .agg(
            F.max(smoothed_days).alias("usual_handling_days"),
            zeroifnull(F.sum("units")).alias("units"),
            *(
                F.max(name).alias(name)
                for name in ("km", "is_interstate", "grams", "freight")
            ),
        )
    )


def _with_digests(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns(
        {name: when(isnotnull(name), hash_columns(name)) for name in ids}
    )


def _normalize_state_code(state: str) -> Column:
    """Normalize a state to two uppercase letters, or null if invalid. This also bounds the model size."""
    code = upper(trim(state))
    return when(code.rlike(r"\A[A-Z]{2}\z"), code)
