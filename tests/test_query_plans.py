"""Check physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartlake.jobs import JOBS
from cartlake.session import settings
from tests.comparing import executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plans_of(spark, small_tables, monkeypatch):
    """Return a function that captures the physical plan of every DataFrame a job checkpoints, writes or returns."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        plans.append(executed_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: DataFrameWriter(record_plan(df)))
    )

    def capture_plans(job_name):
        record_plan(JOBS[job_name](spark, small_tables))
        return "\n".join(plans)

    return capture_plans


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_report_uses_predicate_pushdown_and_column_pruning(plans_of):
    plan = plans_of("monthly_revenue_growth")
    assert "EqualTo(order_status,delivered)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,order_item_id:bigint,price:double",
        "order_id:string,customer_id:string,order_status:string,order_purchase_timestamp:string",
    }


@pytest.mark.parametrize(
    ("name", "shuffled"),
    [
        ("order_status_history", ["changes"]),
        ("payment_allocation_to_items", ["items", "payments"]),
        (
            "payment_reconciliation",
            ["items", "payments", "orders", "mismatches, after their full join"],
        ),
    ],
)
def test_large_tables_without_skew_are_shuffled_once_each(
    spark, plans_of, name, shuffled
):
    with settings(spark, NO_BROADCAST):
        assert count_plan_nodes(plans_of(name), "Exchange") == len(shuffled)


def test_top_products_applies_window_group_limit_before_shuffle(plans_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plans_of("top_products_per_category")
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_to_gold",
        "zip_prefix_dimension",
        "review_terms_by_score",
        "product_revenue_pareto",
        "seller_rating_at_purchase",
        "nearest_seller_prefix",
        "products_bought_together",
        "category_demand_forecast",
        "product_recommendations",
    ],
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    plans_of, name
):
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plans_of(name)
    )
