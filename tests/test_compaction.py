import shutil
from collections import Counter

import pytest

from cartlake.lake import Lake
from cartlake.plans.compaction import append_items, items_by_month, with_file_numbers
from cartlake.plans.gold import restore_catalog
from cartlake.sources import partitioned_table
from tests.comparing import assert_rows_equal
from tests.measuring import get_file_mtimes
from tests.tables import make_frame, on_day


@pytest.fixture
def append(spark, lake):
    def append_batch(*days):
        rows = [
            {"order_id": "o", "shipping_limit_date": day and on_day(day)}
            for day in days
        ]
        append_items(make_frame(spark, "order_items", rows).coalesce(1), lake)

    return append_batch


def rows_per_file(table):
    return Counter(
        map(
            tuple,
            with_file_numbers(table).select("limit_month", "file_number").collect(),
        )
    )


def test_compaction_rewrites_only_partitions_outside_limits_despite_identical_rows(
    spark, lake, append, tmp_path
):
    append(*[1] * 3, *[40] * 9, None)
    append(*[1] * 2)
    append(*[1] * 3)
    table = items_by_month(spark, lake)
    mtimes_before = get_file_mtimes(lake.root)
    report_df = table.compact(target_rows=4, max_rows=8).select(
        "limit_month", "files_before", "files_after"
    )
    assert_rows_equal(
        report_df, [("2024-01", 3, 2), ("2024-02", 1, 3), ("unknown", 1, 1)]
    )
    assert sorted(rows_per_file(table).values()) == [1, 1, 4, 4, 4, 4]

    mtimes_after = get_file_mtimes(lake.root)
    table.compact(target_rows=4, max_rows=8)
    assert (
        mtimes_before.items()
        < mtimes_after.items()
        == get_file_mtimes(lake.root).items()
    )
    table.compact(target_rows=100, max_rows=100)

    retired_paths = {path.removeprefix("file:") for path in table.retired_paths()}
    vacuumed_path = tmp_path / "tidied"
    shutil.copytree(
        lake.root,
        vacuumed_path,
        ignore=lambda folder, names: [
            n for n in names if f"{folder}/{n}" in retired_paths
        ],
    )
    restore_catalog(spark, Lake(str(vacuumed_path)))
    assert len(retired_paths) == 6 and rows_per_file(table) == {
        ("2024-01", 1): 8,
        ("2024-02", 1): 9,
        ("unknown", 1): 1,
    }


def test_compaction_aborts_on_failed_validation_and_preserves_concurrent_appends(
    spark, lake, append, monkeypatch
):
    append(1)
    append(2)
    table = items_by_month(spark, lake)
    original_fingerprint = partitioned_table._fingerprint
    monkeypatch.setattr(partitioned_table, "_fingerprint", lambda df: object())
    with pytest.raises(RuntimeError, match="differ"):
        table.compact()
    assert list(rows_per_file(table).values()) == [1, 1]

    monkeypatch.setattr(
        partitioned_table,
        "_fingerprint",
        lambda df: append(3) or original_fingerprint(df),
    )
    table.compact()
    assert sorted(rows_per_file(table).values()) == [1, 1, 2]
