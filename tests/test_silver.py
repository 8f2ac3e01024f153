import pytest
from hypothesis import settings

from cartlake.plans.marts import (
    build_dimension,
    gold_star_schema,
    payment_allocation_to_items,
)
from tests.comparing import assert_rows_equal
from tests.tables import write_tables


@pytest.mark.usefixtures("many_tasks")
def test_surrogate_keys_are_consecutive_in_code_point_order(spark):
    ids = ["b", "B", "\U0001f600", "￮", "", *map(str, range(50))]
    dimension_df = build_dimension(
        spark.createDataFrame([(member,) for member in ids * 2], "id string"),
        "id",
        "key",
    )
    assert_rows_equal(dimension_df, enumerate([None, *sorted(ids)]))


def test_star_schema_has_referential_integrity(spark, awkward_tables, lake):
    fact_count = gold_star_schema(spark, awkward_tables, lake.root).count()
    joins = " ".join(
        f"JOIN gold.dim_{entity} USING ({entity}_key)"
        for entity in ("customer", "product", "seller")
    )
    assert (
        spark.sql(f"SELECT customer_city FROM gold.fact_sales {joins}").count()
        == fact_count
        > 0
    )


def test_allocations_sum_exactly_to_payment_total(spark, tmp_path):
    prices = {
        "paid": [1.0] * 3,
        "refunded": [1.0] * 3,
        "free": [0.0, None],
        "unpaid": [5.0],
        "mixed": [-1.0, 2.0],
    }
    payments = {"paid": 1.0, "refunded": -1.0, "free": 0.03, "mixed": 0.5}
    data_dir = write_tables(
        tmp_path,
        order_items=[
            {"order_id": order_id, "order_item_id": item_id, "price": price}
            for order_id, item_prices in prices.items()
            for item_id, price in enumerate(item_prices)
        ],
        order_payments=[
            {"order_id": order_id, "payment_value": amount}
            for order_id, amount in payments.items()
        ],
    )
    allocations = {}
    for row in (
        payment_allocation_to_items(spark, data_dir).orderBy("order_item_id").collect()
    ):
        allocations.setdefault(row.order_id, []).append(row.allocated_cents)
    assert allocations == {
        "paid": [33, 33, 34],
        "refunded": [-34, -33, -33],
        "free": [1, 2],
        "unpaid": [0],
        "mixed": [0, 50],
    }
