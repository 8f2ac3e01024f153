from pathlib import Path

import pytest

from cartlake.plans import incremental
from cartlake.plans.incremental import OrdersTable
from cartlake.sources.batch_table import BatchTable
from tests.comparing import assert_matches_definition, assert_rows_equal
from tests.tables import (
    make_edge_case_rows,
    make_change,
    make_frame,
    order,
    write_tables,
)


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_late_changes_do_not_overwrite_newer_updates_or_deletes(spark, lake):
    table = OrdersTable(spark, lake.silver("orders"))
    orders = [
        order(order_id)
        for order_id in ("kept", "kept", "updated", "deleted", "revived")
    ]
    table.create(make_frame(spark, "shop_orders", orders))
    initial_changes = [
        make_change(1, "updated", 5, "shipped"),
        make_change(2, "deleted", 5, None, "delete"),
        make_change(3, "revived", 5, None, "delete"),
    ]
    late_changes = [
        make_change(4, "updated", 4, "approved"),
        make_change(5, "deleted", 4, "shipped"),
        make_change(6, "revived", 5, None),
    ]
    unmatched_changes = [
        make_change(7, "inserted", 1, "created"),
        make_change(8, "never seen", 1, None, "delete"),
    ]
    for batch_id, changes in enumerate(
        [initial_changes, late_changes + unmatched_changes, initial_changes]
    ):
        table.merge(batch_id, make_frame(spark, "order_changes", changes))
    assert_rows_equal(
        table.read().select("order_id", "order_status", "last_change_id"),
        [
            ("kept", "delivered", None),
            ("updated", "shipped", 1),
            ("revived", None, 6),
            ("inserted", "created", 7),
        ],
    )


@pytest.mark.parametrize("first_id", [2**60 + 1, 2**60 - 9, -(2**60) - 9])
@pytest.mark.parametrize(
    "job", [incremental.orders_upsert, incremental.silver_incremental_refresh]
)
def test_change_ids_beyond_double_precision_are_all_merged(
    spark, tmp_path, lake, job, first_id
):
    feed = [
        make_change(first_id + offset, f"o{offset}", offset, "created")
        for offset in range(6)
    ]
    for change_count in (4, 6):
        merged_df = job(
            spark,
            write_tables(
                tmp_path / str(change_count), order_changes=feed[:change_count]
            ),
            lake.root,
        )
        assert_rows_equal(
            merged_df.select("order_id"),
            [(row["order_id"],) for row in feed[:change_count]],
        )


@pytest.mark.parametrize("ids", [range(3), range(2**60, 2**60 + 100)])
def test_duplicate_changes_do_not_skew_batch_boundaries(spark, lake, ids):
    feed_df = make_frame(
        spark,
        "order_changes",
        [
            make_change(change_id, "o", 0, None)
            for change_id in [*ids, *[ids[-1]] * 1_000]
        ],
    )
    batches = incremental.iter_pending_batches(
        BatchTable(spark, lake.silver("orders")), feed_df, 3
    )
    sizes = [changes_df.distinct().count() for _, changes_df in batches]
    assert len(sizes) == 3 and sum(sizes) == len(ids) and max(sizes) - min(sizes) <= 1


def test_interrupted_upsert_resumes_from_first_uncommitted_batch(
    spark, awkward_tables, lake, monkeypatch
):
    original_merge = OrdersTable.merge
    attempted_batch_ids = []

    def fail_on_second_batch(table, batch_id, changes_df):
        attempted_batch_ids.append(batch_id)
        if len(attempted_batch_ids) == 2:
            raise InterruptedError
        original_merge(table, batch_id, changes_df)

    monkeypatch.setattr(OrdersTable, "merge", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        incremental.orders_upsert(spark, awkward_tables, lake.root)
    mtimes_before = get_parquet_mtimes(lake.root)
    assert (
        OrdersTable(spark, lake.silver("orders"))
        .read()
        .selectExpr("max(last_change_id)")
        .first()[0]
        <= attempted_batch_ids[0]
    )

    resumed_df = incremental.orders_upsert(spark, awkward_tables, lake.root)
    assert_matches_definition(resumed_df, incremental.orders_upsert, awkward_tables)
    assert (
        mtimes_before.items() < get_parquet_mtimes(lake.root).items()
        and min(attempted_batch_ids[2:]) > attempted_batch_ids[0]
    )


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, lake):
    rows = make_edge_case_rows(seed=2)
    refresh = incremental.silver_incremental_refresh
    early_changes = [row for row in rows["order_changes"] if row["change_id"] < 600]
    refresh(
        spark,
        write_tables(tmp_path / "early", **{**rows, "order_changes": early_changes}),
        lake.root,
    )
    first_run_mtimes = get_parquet_mtimes(lake.root)

    data_dir = write_tables(tmp_path / "all", **rows)
    assert_matches_definition(refresh(spark, data_dir, lake.root), refresh, data_dir)
    second_run_mtimes = get_parquet_mtimes(lake.root)
    rebuilt_df = (
        spark.read.parquet(
            *map(str, second_run_mtimes.keys() - first_run_mtimes.keys())
        )
        .select("order_id")
        .distinct()
    )
    assert_rows_equal(
        rebuilt_df,
        {
            (row["order_id"],)
            for row in rows["order_changes"]
            if row not in early_changes
        },
    )

    refresh(spark, data_dir, lake.root)
    assert (
        first_run_mtimes.items()
        < second_run_mtimes.items()
        == get_parquet_mtimes(lake.root).items()
    )


def test_backfill_rewrites_only_selected_months_and_is_idempotent(
    spark, tmp_path, lake
):
    data_dir = write_tables(
        tmp_path / "tables",
        shop_orders=[
            order("stale", "2024-01-05"),
            order("returned", "2024-02-05"),
            order("undated", None),
        ],
        order_changes=[
            make_change(1, "stale", 1, "returned"),
            make_change(2, "returned", 1, "returned"),
            make_change(
                3, "new", 1, "delivered", order_purchase_timestamp="2024-03-05"
            ),
        ],
    )
    incremental.gold_month_backfill(spark, data_dir, lake.root, months=[])
    january_mtimes = get_parquet_mtimes(
        lake.gold("delivered_by_month", "purchase_month=2024-01")
    )
    for _ in range(2):
        incremental.gold_month_backfill(
            spark, data_dir, lake.root, months=["2024-02", "2024-03"]
        )
        gold_df = spark.table("gold.delivered_by_month").select(
            "purchase_month", "order_id"
        )
        assert_rows_equal(
            gold_df, [("2024-01", "stale"), ("2024-03", "new"), ("unknown", "undated")]
        )
    assert (
        january_mtimes
        and january_mtimes.items() <= get_parquet_mtimes(lake.root).items()
    )
