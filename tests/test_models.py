"""Evaluate models on held-out data and check that they handle edge-case, tiny and empty tables."""

import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cartlake.jobs import JOBS
from cartlake.models.categories import product_category_imputation
from cartlake.models.clusters import customer_segments, delivery_hub_clusters
from cartlake.models.delivery import (
    delivery_days_model,
    late_delivery_risk_model,
    open_order_outlook,
)
from cartlake.models.demand import category_demand_forecast, forecast_totals
from cartlake.models.recommendations import product_recommendations
from cartlake.operators.clustering import find_centers
from cartlake.schemas import BRONZE_TABLES
from tests.brute_force import group_into_sets
from tests.comparing import assert_rows_equal, query
from tests.tables import make_edge_case_rows, on_day, order, write_tables

MODELS = [name for name, job in JOBS.items() if ".models." in job.__module__]


def area_under_roc(rows):
    labels, scores = (pd.Series(values) for values in zip(*rows))
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(rows) - positives)
    )


def read_quality_report(lake, model_name):
    return json.loads(Path(lake.models(model_name, "quality.json")).read_text())


def make_review(review_id, score, message, day=0, title=None):
    comment_fields = {"review_comment_title": title, "review_comment_message": message}
    return {
        "review_id": review_id,
        "review_score": score,
        "review_creation_date": on_day(day),
        **comment_fields,
    }


@pytest.mark.parametrize("name", MODELS)
def test_models_return_no_rows_for_empty_tables(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).collect() == []


def test_delivery_days_model_beats_median_baseline(spark, medium_tables, lake):
    sql = "SELECT order_id, delivery_days FROM delivered_orders WHERE delivery_days IS NOT NULL AND purchased_at"
    rows = delivery_days_model(spark, medium_tables, lake.root).collect()
    assert_rows_equal(
        [row[:2] for row in rows], query(medium_tables, f"{sql} >= '2024-07-01'")
    )

    train_median = np.median(
        [days for _, days in query(medium_tables, f"{sql} < '2024-07-01'")]
    )
    mae = np.mean([abs(row.predicted_days - row.actual_days) for row in rows])
    assert mae <= 0.7 * np.mean([abs(train_median - row.actual_days) for row in rows])
    assert read_quality_report(lake, "delivery_days") == {
        "mean_absolute_error": pytest.approx(mae)
    }


@pytest.mark.parametrize("model", [delivery_days_model, late_delivery_risk_model])
def test_post_purchase_data_does_not_leak_into_predictions(spark, tmp_path, model):
    def predict(dir_name, rows):
        scored = model(spark, write_tables(tmp_path / dir_name, **rows)).collect()
        return {order_id: prediction for order_id, _, prediction in scored}

    rows = make_edge_case_rows(seed=1)
    original = predict("original", rows)
    assert original and all(
        0 <= prediction < math.inf for prediction in original.values()
    )

    future_fields = {
        "order_approved_at": datetime(2030, 1, 1),
        "order_delivered_carrier_date": datetime(2030, 1, 2),
        "order_delivered_customer_date": "2030-01-03",
    }
    rows["shop_orders"] = [
        {**row, **future_fields} if row["order_id"] in original else row
        for row in rows["shop_orders"]
    ]
    assert predict("altered", rows) == pytest.approx(original)


def test_late_deliveries_get_higher_risk_scores(spark, medium_tables, lake):
    sql = """
        SELECT order_id, delay_days > 0 FROM delivered_orders
        WHERE delay_days IS NOT NULL AND purchased_at >= '2024-07-01'
    """
    rows = late_delivery_risk_model(spark, medium_tables, lake.root).collect()
    assert_rows_equal([row[:2] for row in rows], query(medium_tables, sql))
    auc = area_under_roc([row[1:] for row in rows])
    assert auc >= 0.8
    assert read_quality_report(lake, "late_delivery_risk") == {
        "area_under_roc": pytest.approx(auc, abs=0.01)
    }


@pytest.mark.parametrize("model", [delivery_days_model, late_delivery_risk_model])
def test_trains_on_one_minimal_order_and_predicts_null_without_training_data(
    spark, tmp_path, model
):
    def make_order(day):
        return order(
            day,
            day,
            order_delivered_customer_date=day,
            order_estimated_delivery_date=day,
        )

    test_only_dir = write_tables(
        tmp_path / "alone", shop_orders=[make_order("2024-07-01")]
    )
    assert_rows_equal(model(spark, test_only_dir), [("2024-07-01", 0, None)])
    train_test_dir = write_tables(
        tmp_path / "taught",
        shop_orders=[make_order("2024-06-30"), make_order("2024-07-01")],
    )
    assert_rows_equal(model(spark, train_test_dir), [("2024-07-01", 0, 0.0)])


def test_outlook_predicts_held_out_deliveries(spark, medium_tables, tmp_path):
    sql = "SELECT order_id, delivered_at::DATE FROM delivered_orders WHERE delay_days IS NOT NULL AND purchased_at"
    actual_dates = dict(query(medium_tables, f"{sql} >= '2024-07-01'"))
    rows = {
        table: pq.read_table(f"{medium_tables}/{table}.parquet").to_pylist()
        for table in BRONZE_TABLES
    }
    masked = {
        "order_status": "approved",
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": None,
    }
    rows["shop_orders"] = [
        {**row, **masked} if row["order_id"] in actual_dates else row
        for row in rows["shop_orders"]
    ]
    data_dir = write_tables(tmp_path, **rows)

    outlook = open_order_outlook(spark, data_dir).collect()
    sql = """
        SELECT order_id, order_status, promised_at::DATE FROM timed_orders
        WHERE order_status IN ('created', 'approved', 'shipped') AND purchased_at IS NOT NULL
    """
    assert_rows_equal([row[:3] for row in outlook], query(data_dir, sql))
    held_out = [
        (actual_dates[row.order_id], row)
        for row in outlook
        if row.order_id in actual_dates
    ]
    assert (
        area_under_roc(
            [
                (actual > row.promised_date, row.late_probability)
                for actual, row in held_out
            ]
        )
        >= 0.8
    )
    model_mae, baseline_mae = (
        np.mean([abs((row[column] - actual).days) for actual, row in held_out])
        for column in ("expected_date", "promised_date")
    )
    assert model_mae < baseline_mae / 2


def test_outlook_lists_open_orders_without_delivery_history(spark, tmp_path):
    orders = [
        order(status, order_status=status)
        for status in ("shipped", "shipped", "canceled")
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=[*orders, order("undated", None, order_status="created")]
    )
    assert_rows_equal(
        open_order_outlook(spark, data_dir), [("shipped", "shipped", None, None, None)]
    )


def test_category_imputation_beats_majority_class_baseline(spark, medium_tables, lake):
    rows = product_category_imputation(spark, medium_tables, lake.root).collect()
    products = query(
        medium_tables, "SELECT product_id, product_category_name FROM products"
    )
    assert_rows_equal([row[:2] for row in rows], products)
    class_counts = Counter(
        row.product_category_name
        for row in rows
        if row.product_category_name is not None
    )
    assert all(
        row.predicted_category in class_counts and 0 <= row.confidence <= 1
        for row in rows
    )

    accuracy = (
        sum(row.predicted_category == row.product_category_name for row in rows)
        / class_counts.total()
    )
    assert accuracy > 0.25 + 0.75 * max(class_counts.values()) / class_counts.total()
    assert read_quality_report(lake, "product_categories") == {
        "held_out_accuracy": pytest.approx(accuracy)
    }
    assert (
        spark.table("gold.category_suggestions").count()
        == len(rows) - class_counts.total()
    )


@pytest.mark.parametrize(
    ("categories", "expected"),
    [(["toys", "tools"], ["tools", "toys"]), (["toys", None], [None, "toys"])],
)
def test_category_prediction_excludes_own_label(spark, tmp_path, categories, expected):
    products = [
        {"product_id": f"p{n}", "product_category_name": name}
        for n, name in enumerate(categories)
    ]
    unlabelled = [{"product_id": f"u{n}", "product_weight_g": 0} for n in range(8)]
    data_dir = write_tables(tmp_path, shop_products=products * 2 + unlabelled)
    rows = sorted(product_category_imputation(spark, data_dir).collect())
    assert [row.predicted_category for row in rows[:2]] == expected
    assert all(
        row.predicted_category is not None and 0 <= row.confidence <= 1
        for row in rows[2:]
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, medium_tables):
    sql = """
        SELECT product_category_name, purchase_date, count(*)
        FROM items JOIN timed_orders USING (order_id) JOIN products USING (product_id)
        GROUP BY ALL
    """
    units = Counter(
        {row[:2]: row[2] for row in query(medium_tables, sql) if None not in row}
    )
    start = date(2024, 10, 1)
    expected_keys = {
        (category, start + timedelta(n))
        for category, day in units
        if day < start
        for n in range(28)
    }
    rows = category_demand_forecast(spark, medium_tables).collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, units[key]) for key in expected_keys]
    )

    actual, forecast = np.array([row[2:] for row in rows]).T
    baseline = [
        units[category, start + timedelta((day - start).days % 7 - 7)]
        for category, day, _, _ in rows
    ]
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_totals_captures_trend_and_weekly_seasonality_and_ignores_outliers():
    def demand(day):
        return (1000 + day) * (0.5 if day % 7 == 3 else 1.0)

    history = {day: int(demand(day)) for day in range(-364, 0)}
    assert forecast_totals(history, 28) == pytest.approx(
        [demand(day) for day in range(28)], rel=0.03
    )
    assert sum(forecast_totals({**history, -100: 10**9}, 28)) == pytest.approx(
        sum(map(demand, range(28))), rel=0.1
    )
    assert forecast_totals({-1: 4}, 2) == pytest.approx([4, 4])


def test_forecast_totals_tracks_level_shift_and_ignores_last_day_outlier():
    steady = dict.fromkeys(range(-600, 0), 100)
    step = dict.fromkeys(range(-60, 0), 2_000)
    ramp = {day: 2_000 + day * 1_900 // 60 for day in range(-60, 0)}
    assert np.mean(forecast_totals(steady | step, 28)) == pytest.approx(2_000, rel=0.25)
    assert 1_800 <= np.mean(forecast_totals(steady | ramp, 28)) <= 2_600
    assert np.mean(forecast_totals(steady | {-1: 10**6}, 28)) == pytest.approx(
        100, rel=0.2
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_recommendations_match_brute_force_scoring(spark, request, tables, lake):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT customer_id, product_id FROM sold_items WHERE customer_id || product_id IS NOT NULL AND purchased_at"
    train, held_out = (
        group_into_sets(query(data_dir, f"{sql} {op} '2024-07-01'"))
        for op in ("<", ">=")
    )
    get_category = dict(
        query(data_dir, "SELECT product_id, product_category_name FROM products")
    ).get
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    total_purchases = buyer_counts.total()
    category_purchases = Counter(map(get_category, buyer_counts.elements()))

    actual = group_into_sets(
        (row[0], row[1:])
        for row in product_recommendations(spark, data_dir, lake.root).collect()
    )
    assert actual.keys() == train.keys()
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for customer, products in train.items():
        affinity = {
            name: count / category_purchases[name]
            for name, count in Counter(map(get_category, products)).items()
        }
        scores = {
            product: buyer_counts[product]
            * (affinity.get(get_category(product), 0) + 2 / total_purchases)
            for product in best_sellers
            if product not in products
        }
        top_k = sorted(scores, key=lambda product: (-scores[product], product))[:10]
        assert_rows_equal(
            actual[customer],
            [(rank, product, scores[product]) for rank, product in enumerate(top_k, 1)],
        )
        hits["model_hits"] += not held_out[customer].isdisjoint(top_k)
        hits["baseline_hits"] += not held_out[customer].isdisjoint(list(scores)[:10])
    assert read_quality_report(lake, "recommendations") == hits
    assert (
        tables == "awkward_tables" or hits["model_hits"] > 1.5 * hits["baseline_hits"]
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_hubs_are_centroids_of_their_nearest_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT zip_prefix, count(*), latitude, longitude
        FROM customers JOIN positions ON zip_prefix = customer_zip_code_prefix GROUP BY ALL
    """
    areas = sorted(query(data_dir, sql))
    rows = sorted(delivery_hub_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [area[:2] for area in areas]

    weights = np.array([area[1] for area in areas])
    points = np.array([area[2:] for area in areas])
    labels = np.array([row.hub for row in rows])
    centroids = np.array([row[3:] for row in rows])
    assert set(labels) == set(range(min(8, len(np.unique(points, axis=0)))))
    for label in set(labels):
        expected_centroid = np.average(
            points[labels == label], axis=0, weights=weights[labels == label]
        )
        assert np.abs(centroids[labels == label] - expected_centroid).max() < 1e-4
    distances = np.linalg.norm(points - centroids, axis=1)
    assert (
        distances
        <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 1e-9
    ).all()
    assert (
        weights @ distances**2
        <= weights
        @ ((points - np.average(points, axis=0, weights=weights)) ** 2).sum(axis=1)
        / 4
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_segments_are_compact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = customer_segments(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [row[:4] for row in JOBS["customer_rfm_scores"](spark, data_dir).collect()],
    )

    points, labels = np.log1p(np.maximum([row[1:4] for row in rows], 0)), np.array(
        [row.segment for row in rows]
    )
    points /= points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_extreme_outliers_do_not_cause_empty_clusters(spark):
    points_df = spark.createDataFrame(
        [(100.0**power,) for power in range(9)], "x double"
    )
    assert len(set(find_centers(points_df, ["x"], lit(1), 8, tolerance=1e-7))) == 8
