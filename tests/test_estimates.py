"""Check that approximate and sampled reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from cartlake.reports.customers import approx_distinct_buyers
from cartlake.reports.deliveries import approx_delivery_quantiles
from cartlake.reports.extracts import stratified_order_sample
from tests.comparing import assert_rows_equal, query
from tests.tables import make_edge_case_rows, write_tables


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_tolerance_for_all_cube_cells(spark, data_dir):
    customers_by_cell = defaultdict(list, {(None, None): []})
    sql = "SELECT product_category_name, purchase_month, customer_id FROM sold_items JOIN products USING (product_id)"
    for category, month, customer in (
        row for row in query(data_dir, sql) if None not in row
    ):
        for cell in product([category, None], [month, None]):
            customers_by_cell[cell].append(customer)

    rows = approx_distinct_buyers(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*cell, len(customers)) for cell, customers in customers_by_cell.items()],
    )
    for row in rows:
        assert (row.buyer_estimate >= 1) == (row.item_count >= 1)
        assert row.buyer_estimate == pytest.approx(
            len(set(customers_by_cell[row[:2]])), rel=0.05, abs=2
        )
    assert spark.table("gold.buyer_sketches").count() == sum(
        None not in cell for cell in customers_by_cell
    )


def test_delivery_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT seller_state, customer_state,
               list(epoch(date_trunc('second', delivered_at) - date_trunc('second', purchased_at))::BIGINT)
        FROM sold_items LEFT JOIN sellers USING (seller_id) LEFT JOIN customers USING (customer_id)
        WHERE delivery_days IS NOT NULL
        GROUP BY ALL
    """
    durations_by_route = {row[:2]: sorted(row[2]) for row in query(data_dir, sql)}
    rows = approx_delivery_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*route, len(durations)) for route, durations in durations_by_route.items()],
    )
    for row in rows:
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * row.item_count)
            max_rank = math.ceil((quantile + 0.005) * row.item_count)
            assert (
                estimate in durations_by_route[row[:2]][max(min_rank - 1, 0) : max_rank]
            )


def test_stratified_sample_takes_ten_percent_per_state_with_all_items_and_payments(
    spark, data_dir, lake
):
    sql = """
        SELECT order_id, customer_state, count(order_item_id), coalesce(any_value(payment_count), 0)
        FROM delivered_orders
        LEFT JOIN customers USING (customer_id)
        LEFT JOIN items USING (order_id)
        LEFT JOIN paid_per_order USING (order_id)
        GROUP BY ALL
    """
    orders = {row[0]: row[1:] for row in query(data_dir, sql)}
    stratum_sizes = Counter(state for state, _, _ in orders.values())

    sample = stratified_order_sample(spark, data_dir, lake.root).collect()
    assert len({row.order_id for row in sample}) == len(sample)
    assert Counter(row.customer_state for row in sample) == {
        state: math.ceil(n / 10) for state, n in stratum_sizes.items()
    }
    for row in sample:
        assert (row.customer_state, row.item_count, row.payment_count) == orders[
            row.order_id
        ]
        assert row.sample_weight == stratum_sizes[row.customer_state] / math.ceil(
            stratum_sizes[row.customer_state] / 10
        )
    assert spark.read.parquet(lake.gold("order_sample", "order_items")).count() == sum(
        row.item_count for row in sample
    )

    estimation_error = sum(
        row.sample_weight for row in sample if row.item_count > 1
    ) - sum(row[1] > 1 for row in orders.values())
    assert abs(estimation_error) * math.sqrt(len(sample)) <= 2 * len(orders)


def test_sample_depends_on_seed_but_not_input_order(spark, tmp_path):
    rows = make_edge_case_rows(seed=1)
    original_dir = write_tables(tmp_path / "forward", **rows)
    reversed_dir = write_tables(
        tmp_path / "backward",
        **{table: table_rows[::-1] for table, table_rows in rows.items()}
    )

    def sample_order_ids(input_dir, seed):
        return {
            row.order_id
            for row in stratified_order_sample(spark, input_dir, seed=seed).collect()
        }

    assert (
        sample_order_ids(original_dir, seed=1)
        == sample_order_ids(reversed_dir, seed=1)
        != sample_order_ids(original_dir, seed=2)
    )
