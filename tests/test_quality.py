from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cartlake import cli
from cartlake.marketplace import Marketplace
from cartlake.plans.gold import silver_to_gold
from cartlake.quality.fanout import reconcile_layers, silver_fanout_audit
from cartlake.quality.inference import infer_column_types, with_inferred_types
from cartlake.quality.keys import approx_hot_join_keys, audit_key
from cartlake.quality.orders import order_timeline_violations
from cartlake.quality.profiles import bronze_column_profile
from cartlake.schemas import BRONZE_TABLES, SCHEMAS
from tests.comparing import assert_rows_equal
from tests.tables import order, write_tables


def test_order_quarantine_preserves_raw_values(spark, tmp_path, lake):
    orders = [
        order("bad", " 30 February", order_status="shipped"),
        order("good", order_status="shipped"),
    ]
    violations_df = order_timeline_violations(
        spark, write_tables(tmp_path, shop_orders=orders * 2), lake.root
    )
    assert_rows_equal(
        violations_df, [("bad", "unreadable_time"), ("bad", "no_purchase_time")]
    )
    assert (
        spark.read.parquet(lake.quarantine("orders")).first().order_purchase_timestamp
        == " 30 February"
    )


def test_fanout_audit_reports_inflated_payment_and_item_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shop_orders=[order("o"), order("single")],
        order_payments=[
            {"order_id": "o", "payment_sequential": n, "payment_value": 1.5}
            for n in range(2)
        ],
        order_items=[
            {"order_id": "o", "order_item_id": n, "price": 1.0} for n in range(3)
        ],
    )
    assert_rows_equal(
        silver_fanout_audit(spark, data_dir), [("o", 6, 300, 900, 300, 600)]
    )


def test_detects_hot_key_at_threshold_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    ids = ["hot"] * 50 + ["warm"] * 49 + [f"o{i}" for i in range(9_901)] + [None] * 500
    data_dir = write_tables(
        tmp_path, order_payments=[{"order_id": order_id} for order_id in ids]
    )
    assert_rows_equal(
        approx_hot_join_keys(spark, data_dir),
        [("order_payments", "order_id", "hot", 50, 10_000)],
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_column_profile_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for table in BRONZE_TABLES:
        for column, values in (
            pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().items()
        ):
            non_null, dtype = [value for value in values if value is not None], SCHEMAS[
                table
            ][column].dataType.typeName()
            string_stats = numeric_stats = (None, None)
            if dtype == "string":
                string_stats = (
                    sum(not value.strip(" ") for value in non_null),
                    max(map(len, non_null), default=None),
                )
            elif dtype != "timestamp_ntz" and non_null:
                numeric_stats = (float(min(non_null)), float(max(non_null)))
            counts = (len(values), len(values) - len(non_null), len(set(non_null)))
            expected.append((table, column, *counts, *string_stats, *numeric_stats))
    assert_rows_equal(bronze_column_profile(spark, data_dir), expected)


def test_single_nonconforming_value_changes_inferred_type(spark):
    cases = {
        ("0", "-12", None): ("integer", False),
        ("1", "01037", "9" * 30): ("integer", True),
        ("-05", "1", "2"): ("integer", False),
        ("01", "2.5", "1.0E-4"): ("double", False),
        ("1", " 2", "3"): ("string", False),
        ("1", "2.", "3"): ("string", False),
        ("2024-01-01", "2023-09-03T00:00:00.5", None): ("timestamp", False),
        ("2024-01-01", "2024-02-30", None): ("string", False),
        ("2024-01-01", "2024-01-01 ", None): ("string", False),
        ("2024-01-01", "2024", None): ("string", False),
        (None, None, None): ("string", False),
    }
    df = spark.createDataFrame(
        list(zip(*cases)), ", ".join(f"`c.{n}` string" for n in range(len(cases)))
    )
    expected = [
        ("t", f"c.{n}", n + 1, *type_info) for n, type_info in enumerate(cases.values())
    ]
    assert_rows_equal(infer_column_types({"t": df}), expected)


def test_casts_to_inferred_types_unless_leading_zeros_would_be_lost(spark):
    raw_df = spark.createDataFrame(
        [("01037", "7", "1.5", "2023-09-03 00:30:00")], ["zip", "n", "a.b", "at"]
    )
    typed_df = with_inferred_types(raw_df)
    assert typed_df.dtypes == [
        ("zip", "string"),
        ("n", "bigint"),
        ("a.b", "double"),
        ("at", "timestamp_ntz"),
    ]
    assert typed_df.first() == ("01037", 7, 1.5, datetime(2023, 9, 3, 0, 30))


def test_reconciliation_detects_missing_rows_extra_rows_and_amount_mismatches(
    spark, tmp_path, lake
):
    def write_source_tables(dir_name, statuses, payment_value):
        orders = [order(status, order_status=status) for status in statuses]
        payments = [{"order_id": "delivered", "payment_value": payment_value}]
        return write_tables(
            tmp_path / dir_name, shop_orders=orders, order_payments=payments
        )

    original_dir = write_source_tables(
        "loaded", ["delivered", "shipped", "canceled"], 1.00
    )
    modified_dir = write_source_tables(
        "altered", ["delivered", "shipped", "created"], 1.01
    )
    silver_to_gold(spark, original_dir, lake.root)
    cli.main(["reconcile", "--data", original_dir, "--lake", lake.root])
    with pytest.raises(SystemExit, match="does not match"):
        cli.main(["reconcile", "--data", modified_dir, "--lake", lake.root])

    report_df = reconcile_layers(Marketplace(spark, modified_dir), lake)
    assert_rows_equal(
        report_df.drop("expected_goods_cents", "stored_goods_cents"),
        [
            ("silver", "shipped", 1, 1, 0, 0, True),
            ("silver", "created", 1, 0, 0, 0, False),
            ("silver", "canceled", 0, 1, 0, 0, False),
            ("silver", "delivered", 1, 1, 101, 100, False),
            ("gold", "delivered", 1, 1, 101, 100, False),
        ],
    )


def test_integers_that_overflow_bigint_remain_strings(spark):
    df = spark.createDataFrame(
        [(str(2**63 - 1), str(2**63)), ("-1", "-1")], ["fits", "too_large"]
    )
    inferred_df = infer_column_types({"numbers": df}).select(
        "inferred_type", "loses_leading_zeros"
    )
    assert_rows_equal(inferred_df, [("integer", False)] * 2)
    assert_rows_equal(with_inferred_types(df), [(2**63 - 1, str(2**63)), (-1, "-1")])


def test_key_audit_reports_conflict_when_rows_differ_only_in_null_position(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, None, None), (2, None, None)]
    audit_df = audit_key(
        spark.createDataFrame(rows, "id int, title string, message string"), ["id"]
    )
    assert_rows_equal(audit_df.select("repeated_keys", "conflicting_keys"), [(2, 1)])
