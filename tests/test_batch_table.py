import shutil

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error

from cartlake.sources import batch_table
from cartlake.sources.batch_table import BatchTable
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def reopened(spark, tmp_path):
    return lambda: BatchTable(spark, str(tmp_path), ["key"], view="silver.pairs")


def get_input_folders(table):
    return {
        path.partition(table.path)[2].rpartition("/")[0]
        for path in table.read().inputFiles()
    }


def test_batch_replaces_or_deletes_all_rows_for_its_keys(rows, reopened):
    reopened().create(rows(("a", 1), ("a", 1), ("b", 1), ("b", 1), ("c", 1), (None, 1)))
    reopened().write(
        1,
        rows(("a", 2), ("a", 3), ("c", None), (None, 2), ("d", 2)),
        removed=isnull("value"),
    )
    reopened().write(2, rows(("d", None), ("e", None)), removed=col("key") == "d")
    assert_rows_equal(
        reopened().read(),
        [("a", 2), ("a", 3), ("b", 1), ("b", 1), (None, 2), ("e", None)],
    )


def test_replayed_batches_and_repeated_create_are_noops(rows, reopened):
    reopened().create(rows(("a", 1)))
    reopened().write(5, rows(("a", 2)))
    reopened().write(5, rows(("a", 3)))
    reopened().write(4, rows(("b", 4)))
    reopened().create(rows(("c", 5)))
    assert_rows_equal(reopened().read(), [("a", 2)])


def test_failed_write_is_not_visible_and_can_be_retried(rows, reopened, tmp_path):
    reopened().create(rows(("a", 1)))
    with pytest.raises(Exception, match="power cut"):
        reopened().write(
            1, rows(("a", 2)).where(raise_error(lit("power cut")).isNull())
        )
    # Simulate a truncated file left by a killed task.
    (tmp_path / "_temporary-1").mkdir()
    (tmp_path / "_temporary-1" / "part-0.parquet").write_bytes(b"PAR1")
    assert_rows_equal(reopened().read(), [("a", 1)])
    reopened().write(1, rows(("a", 2)))
    assert_rows_equal(reopened().read(), [("a", 2)])


def test_table_without_key_is_append_only(spark, rows, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in range(2):
        table.write(batch_id, rows(("a", 1)))
    assert_rows_equal(table.read(), [("a", 1)] * 2)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("a", 1, 0), ("a", 1, 1)])


def test_view_reflects_batches_from_writer_without_view_configured(
    spark, rows, reopened, tmp_path
):
    reopened().create(rows(("a", 1), ("b", 1)))
    assert_rows_equal(spark.table("silver.pairs"), [("a", 1), ("b", 1)])
    BatchTable(spark, str(tmp_path), ["key"]).write(
        -7, rows(("a", 2), ("b", None)), removed=isnull("value")
    )
    assert_rows_equal(spark.table("silver.pairs"), [("a", 2)])


def test_many_batches_are_compacted_into_snapshot(rows, reopened, tmp_path_factory):
    table = reopened()
    table.create(rows(("kept", 0), ("0", -1)))
    for batch_id in range(17):
        table.write(batch_id, rows((str(batch_id % 3), batch_id)))
    expected = [("kept", 0), ("0", 15), ("1", 16), ("2", 14)]
    assert_rows_equal(reopened().read(), expected)
    assert get_input_folders(table) == {"/_snapshots/batch=15", "/batch=16"}
    assert_rows_equal(table.spark.table("silver.pairs"), expected)

    retired_paths = table.retired_paths()
    vacuumed_path = tmp_path_factory.mktemp("tidied") / "table"
    shutil.copytree(
        table.path,
        vacuumed_path,
        ignore=lambda folder, names: [
            n for n in names if f"{folder}/{n}" in retired_paths
        ],
    )
    vacuumed_table = BatchTable(table.spark, str(vacuumed_path), ["key"])
    assert len(retired_paths) == 17 and vacuumed_table.last_batch() == 16
    assert_rows_equal(vacuumed_table.read(), expected)


def test_live_batch_limit_triggers_compaction_regardless_of_batch_size(
    rows, reopened, monkeypatch
):
    monkeypatch.setattr(batch_table, "_MAX_LIVE_BATCHES", 3)
    table = reopened()
    for batch_id in range(4):
        table.write(batch_id, rows(("a", batch_id)))
    assert_rows_equal(table.read(), [("a", 3)])
    assert get_input_folders(table) == {"/_snapshots/batch=2", "/batch=3"}
