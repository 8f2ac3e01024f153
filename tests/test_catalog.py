from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cartlake.plans import gold
from cartlake.sources.catalog import export_table, publish_view, register_table
from cartlake.sources.parquet_files import overwrite_partitions, write_parquet
from tests.comparing import assert_rows_equal, executed_plan


@pytest.fixture
def served(spark, lake):
    statuses = ["delivered", "delivered", "Delivered", "delivered ", "shipped", None]
    order_lines_df = spark.createDataFrame(
        [(status, 1) for status in statuses], "order_status string, n int"
    )
    write_parquet(order_lines_df, lake.silver())
    gold.publish_serving_views(spark, lake.silver())
    return lake


def test_delivered_view_matches_exact_status_and_publish_is_idempotent(spark, served):
    gold.publish_serving_views(spark, served.silver())
    assert gold.count_serving_views(spark).first() == (6, 2, 2)
    assert {
        spark.catalog.getTable(name).tableType
        for name in (gold.ALL_LINES_VIEW, gold.DELIVERED_VIEW)
    } == {"VIEW"}


def test_delivered_view_pushes_down_filter_and_depends_on_no_other_view(spark, served):
    spark.sql(f"DROP VIEW {gold.ALL_LINES_VIEW}")
    assert "EqualTo(order_status,delivered)" in executed_plan(
        spark.table(gold.DELIVERED_VIEW)
    )


def test_views_reflect_overwritten_silver_table(spark, served):
    write_parquet(
        spark.sql("SELECT 'delivered' AS order_status, 2 AS n"), served.silver()
    )
    assert_rows_equal(spark.table(gold.ALL_LINES_VIEW), [("delivered", 2)])


def test_serving_table_is_external_snappy_parquet(spark, served):
    assert_rows_equal(gold.export_serving_table(spark, served), [("delivered", 1)] * 2)
    assert spark.catalog.getTable(gold.SERVING_TABLE).tableType == "EXTERNAL"
    spark.sql(f"DROP TABLE {gold.SERVING_TABLE}")
    footers = [
        pq.read_metadata(path)
        for path in Path(served.gold("finalServing")).glob("*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == 2
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_export_rejects_non_empty_location(spark, served):
    gold.export_serving_table(spark, served)
    with pytest.raises(FileExistsError):
        gold.export_serving_table(spark, served)
    assert gold.export_serving_table(spark, served, replace=True).count() == 2


def test_register_table_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS kept")
    spark.range(3).write.saveAsTable("kept.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "kept.numbers", str(tmp_path), spark.range(0).schema)
    assert spark.table("kept.numbers").count() == 3


def test_paths_are_quoted_and_identifiers_are_validated(spark, tmp_path):
    location = str(tmp_path / "it's a `lake`")
    assert export_table(spark.range(2), "gold.quoted_table", location).count() == 2
    publish_view(spark, "gold.quoted_view", location)
    assert spark.table("gold.quoted_view").count() == 2
    with pytest.raises(ValueError, match="schema.name"):
        publish_view(spark, "gold.x AS SELECT 1 --", location)


def test_overwrite_partitions_replaces_or_clears_only_selected_partitions(
    spark, tmp_path
):
    old_df = spark.createDataFrame(
        [("old", month) for month in ("2024-01", "2024-02", "2024-03")],
        ["age", "month"],
    )
    write_parquet(old_df, str(tmp_path), partition_by=["month"])
    january_files = sorted((tmp_path / "month=2024-01").iterdir())

    new_df = old_df.withColumn("age", lit("new")).where(col("month") != "2024-03")
    overwrite_partitions(new_df, str(tmp_path), "month", ["2024-02", "2024-03"])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [("old", "2024-01"), ("new", "2024-02")]
    )
    assert sorted((tmp_path / "month=2024-01").iterdir()) == january_files
    with pytest.raises(ValueError, match="plain names"):
        overwrite_partitions(new_df, str(tmp_path), "month", ["../.."])
