"""Forecast unit demand per product category."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.plans.gold import publish_gold_table
from cartlake.workspace import pin

_CATEGORY_COLUMN = "product_category_name"
_HALF_LIFE_DAYS = 90
# One linear trend is fitted per half-life. The ensemble weights them by half-life and recent backtest accuracy.
_TREND_HALF_LIVES_DAYS = (5, 15, 45, 90, 180)
_BACKTEST_WEEKS = 10
# The slope is shrunk by half when the weighted standard deviation of the observed days equals this value.
_SLOPE_PRIOR_DAYS = 5
# Huber threshold: residuals above this multiple of the local demand level incur linear rather than squared loss.
_OUTLIER_LEVELS = 5


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    first_day: str = "2024-10-01",
    days: int = 28,
) -> DataFrame:
    """Publish `gold.demand_forecast` with forecast and actual units per category and day.

    Only purchases before `first_day` are used for fitting. Most categories are too sparse to estimate their own trend
    or weekly seasonality, so the marketplace total is forecast and then allocated by recent category share.
    """
    market = Marketplace(spark, data_dir)
    start_date = lit(first_day).cast("date")
    items = market.with_product(
        market.ordered_items("product_id", "purchase_date"), _CATEGORY_COLUMN
    ).dropna()
    daily_units = pin(
        items.groupBy(
            _CATEGORY_COLUMN, date_diff("purchase_date", start_date).alias("day")
        ).count()
    )
    history = daily_units.where(col("day") < 0)

    # Only one total per calendar day is collected to the driver.
    totals = forecast_totals(
        dict(history.groupBy("day").agg(F.sum("count")).collect()), days
    )
    recency_weight = F.pow(0.5, -col("day") / _HALF_LIFE_DAYS)
    weights = history.groupBy(_CATEGORY_COLUMN).agg(
        F.sum(col("count") * recency_weight).alias("weight")
    )
    share = zeroifnull(try_divide("weight", weights.agg(F.sum("weight")).scalar()))
    category_days = weights.select(
        _CATEGORY_COLUMN,
        share.alias("share"),
        posexplode(lit(totals)).alias("day", "total"),
    )

    forecast = category_days.join(
        daily_units, [_CATEGORY_COLUMN, "day"], "left"
    ).select(
        _CATEGORY_COLUMN,
        date_add(start_date, "day").alias("forecast_date"),
        zeroifnull("count").alias("actual_units"),
        (col("share") * col("total")).alias("forecast_units"),
    )
    return publish_gold_table(forecast, Lake.at(spark, lake_root), "demand_forecast")


def forecast_totals(units_by_day: Mapping[int, int], days: int) -> list[float]:
    """Forecast daily totals from day 0 as a linear trend times a weekday factor, given history keyed by negative day.

    Stable demand favors trends with a long half-life, while a sustained shift favors a short one. Trends are fitted
    with Huber loss, so a single bulk order has little effect on them.
    """
    if not units_by_day:
        return [0.0] * days
    past_days = np.arange(min(units_by_day), 0)
    future_days = np.arange(days)
    units = np.array([units_by_day.get(day, 0) for day in past_days], float)
    rolling_median = np.median(
        np.lib.stride_tricks.sliding_window_view(np.pad(units, 7, "symmetric"), 15),
        axis=1,
    )
    threshold = _OUTLIER_LEVELS * np.maximum(
        rolling_median, np.median(units[units > 0])
    )

    # Smooth with one average pseudo-observation per weekday, so a short history cannot produce extreme factors.
    robust_weights = _huber_weights(units - rolling_median, threshold)
    baseline = threshold / _OUTLIER_LEVELS
    observed, expected = (
        np.bincount(past_days % 7, robust_weights * values, 7)
        + np.mean(robust_weights * values)
        for values in (units, baseline)
    )
    weekday_factor = observed / expected / np.mean(observed / expected)
    deseasonalized = units / weekday_factor[past_days % 7]

    def forecast_trend(half_life: int, origin: int, horizons: np.ndarray) -> np.ndarray:
        is_train = past_days < origin
        return _forecast_robust_trend(
            past_days[is_train] - origin,
            deseasonalized[is_train],
            robust_weights[is_train],
            threshold[is_train],
            half_life,
            horizons,
        )

    def compute_backtest_error(half_life: int) -> float:
        origins = [
            origin
            for origin in range(-7 * _BACKTEST_WEEKS, 0, 7)
            if origin > past_days[0]
        ]
        errors = (
            deseasonalized[origin:][:days]
            - forecast_trend(half_life, origin, future_days[:-origin])
            for origin in origins
        )
        return 1 + sum(
            abs(error @ robust_weights[origin:][:days])
            for error, origin in zip(errors, origins)
        )

    ensemble_weights = [
        half_life / compute_backtest_error(half_life) ** 8
        for half_life in _TREND_HALF_LIVES_DAYS
    ]
    ensemble_trend = np.average(
        [
            forecast_trend(half_life, 0, future_days)
            for half_life in _TREND_HALF_LIVES_DAYS
        ],
        axis=0,
        weights=ensemble_weights,
    )
    return (ensemble_trend * weekday_factor[future_days % 7]).tolist()


def _huber_weights(residuals: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return threshold / np.maximum(np.abs(residuals), threshold)


def _forecast_robust_trend(
    days: np.ndarray,
    units: np.ndarray,
    robust_weights: np.ndarray,
    threshold: np.ndarray,
    half_life: int,
    horizons: np.ndarray,
) -> np.ndarray:
    """Fit a ridge trend by reweighted least squares, starting from `robust_weights`, and predict at `horizons`."""
    for _ in range(5):
        weights = robust_weights * 0.5 ** (-days / half_life)
        mean_day, mean_units = (
            np.average(values, weights=weights) for values in (days, units)
        )
        day_variance = np.average((days - mean_day) ** 2, weights=weights)
        slope = np.average((days - mean_day) * units, weights=weights) / (
            day_variance + _SLOPE_PRIOR_DAYS**2
        )
        robust_weights = _huber_weights(
            units - mean_units - slope * (days - mean_day), threshold
        )
    return np.maximum(mean_units + slope * (horizons - mean_day), 0)
