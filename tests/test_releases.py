import pytest
from pyspark.sql.functions import assert_true, col

from cartlake import cli
from cartlake.plans import gold
from cartlake.sources import releases
from cartlake.sources.parquet_files import write_parquet
from tests.comparing import assert_rows_equal
from tests.measuring import get_file_mtimes


@pytest.fixture
def silver(spark):
    return lambda n: spark.range(n).selectExpr(
        "'delivered' order_status", "double(id) price", "1d payment_value"
    )


def count_serving_rows(spark):
    return spark.table(gold.SERVING_TABLE).count()


def test_previous_release_survives_failed_write_and_catalog_restore(spark, lake):
    gold.publish_gold_table(spark.range(10), lake, "numbers")
    with pytest.raises(Exception, match="power cut"):
        failing_predicate = assert_true(col("id") < 90, "power cut").isNull()
        gold.publish_gold_table(
            spark.range(99).where(failing_predicate), lake, "numbers"
        )
    assert spark.table("gold.numbers").count() == 10
    spark.sql("DROP TABLE gold.numbers")
    gold.restore_catalog(spark, lake)
    assert spark.table("gold.numbers").count() == 10


def test_releases_support_snapshot_isolation_and_schema_changes(spark, lake):
    previous_df = gold.publish_gold_table(spark.range(2), lake, "numbers")
    assert_rows_equal(
        gold.publish_gold_table(spark.sql("SELECT 'a' AS letter"), lake, "numbers"),
        [("a",)],
    )
    assert previous_df.count() == 2
    assert_rows_equal(gold.gold_table(spark, lake, "numbers").roll_back(), [(0,), (1,)])


def test_release_with_row_count_mismatch_is_not_published(
    spark, lake, silver, monkeypatch
):
    gold.release_silver(silver(3), lake)
    monkeypatch.setattr(
        releases,
        "write_parquet",
        lambda df, path, mode: write_parquet(df.limit(4), path),
    )
    with pytest.raises(RuntimeError, match="row_count=4"):
        gold.release_silver(silver(5), lake, replace=True)
    assert count_serving_rows(spark) == 3


def test_rollback_reverts_one_release_at_a_time_until_initial_export(
    spark, lake, silver
):
    write_parquet(silver(1), lake.silver("order_lines"))
    gold.publish_serving_views(spark, lake.silver("order_lines"))
    gold.export_serving_table(spark, lake)
    write_parquet(silver(2), lake.silver("order_lines"))
    with pytest.raises(FileExistsError):
        cli.main(["release", "--lake", lake.root])
    cli.main(["release", "--lake", lake.root, "--replace"])
    gold.release_silver(silver(3), lake, replace=True)
    assert gold.gold_table(spark, lake).retired_paths() == [
        lake.gold(gold.SERVING_FOLDER)
    ]

    for expected_count in (2, 1):
        cli.main(["roll-back", "--lake", lake.root])
        assert count_serving_rows(spark) == expected_count
    with pytest.raises(FileNotFoundError, match="no earlier release"):
        gold.gold_table(spark, lake).roll_back()


def test_existing_gold_path_raises_before_silver_is_modified(spark, empty_tables, lake):
    gold.silver_to_gold(spark, empty_tables, lake.root)
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(FileExistsError):
        gold.silver_to_gold(spark, empty_tables, lake.root)
    assert get_file_mtimes(lake.root) == mtimes_before
