import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from cartlake.operators.joins import lookup_join, prefilter_if_cheap
from cartlake.operators.raw_joins import JoinInput, left_join
from cartlake.operators.skew import (
    HOT_KEY,
    LANES,
    HotKeys,
    hot_keys,
    split_off_hot_groups,
)
from cartlake.session import settings
from tests.comparing import assert_rows_equal, executed_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_skewed_frame(spark, num_rows):
    """Return a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 0, col("id"))
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), col("id").alias("number")
    )


def test_lookup_join_allows_aqe_skew_join_between_aggregations_on_join_key(spark):
    dimension_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(count("*").alias("two"))
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, low_skew_thresholds):
        totals_df = (
            lookup_join(make_skewed_frame(spark, 50_000), dimension_df, "key")
            .groupBy("key")
            .agg(F.sum("two"), F.max("number"))
        )
        assert (0, 50_000, 49_998) in totals_df.collect()
        assert "skew=true" in executed_plan(totals_df)


@pytest.mark.parametrize("only_copies", [False, True])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_left_join_distributes_hot_key_and_matches_plain_join(
    spark, hot_side, only_copies
):
    skewed_df = make_skewed_frame(spark, 16_000)
    if only_copies:
        skewed_df = skewed_df.withColumn("number", col("key"))
    small_df = spark.createDataFrame(
        [(0, "hot"), (0, "again"), (1, "one"), (-1, "none"), (None, "null")],
        ["key", "tag"],
    )
    left_df, right_df = (
        (skewed_df, small_df) if hot_side == "left" else (small_df, skewed_df)
    )

    joined_df = left_join(left_df, right_df, "key")
    expected_df = left_df.join(right_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert_rows_equal(joined_df, expected_df)
    partition_counts_df = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 8_000


def test_left_join_handles_two_sided_skew_null_keys_and_empty_salt_buckets(spark):
    left_df = spark.createDataFrame(
        [(key, n) for key in ("both", "right", "alone", None) for n in range(9)],
        ["key", "a"],
    )
    right_df = spark.createDataFrame(
        [(key, n) for key in ("both", "right", None) for n in range(2)], ["key", "b"]
    )
    left_hot_keys, right_hot_keys = (
        {
            "key": HotKeys(
                "key",
                spark.createDataFrame(
                    [("both", 2), (one_sided_key, 5), (None, 3)], [HOT_KEY, LANES]
                ),
            )
        }
        for one_sided_key in ("alone", "right")
    )
    joined = JoinInput(left_df, left_hot_keys).left_join(
        JoinInput(right_df, right_hot_keys), "key"
    )
    assert_rows_equal(joined.unfolded(), left_df.join(right_df, "key", "left"))


def test_chained_joins_distribute_duplicates_from_single_partition(spark):
    orders_df = spark.createDataFrame(
        [(1, 0), (2, 7), (3, None)], "order_id int, customer_id long"
    )
    customers_df = spark.range(40_001, numPartitions=1).select(
        lit(0).cast("long").alias("customer_id")
    )
    items_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c")], "order_id int, item string"
    )
    joined_df = (
        JoinInput.of(orders_df, "order_id", "customer_id")
        .left_join(JoinInput.of(customers_df, "customer_id"), "customer_id")
        .left_join(JoinInput.of(items_df, "order_id"), "order_id")
        .unfolded()
    )
    expected = [
        (1, 0, "a", 40_001),
        (1, 0, "b", 40_001),
        (2, 7, "c", 1),
        (3, None, None, 1),
    ]
    assert_rows_equal(joined_df.groupBy(*joined_df.columns).count(), expected)
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 15_000
    )


def test_duplicates_on_both_sides_multiply_row_counts(spark):
    left_df, right_df = (
        spark.range(num_rows).select((col("id") < 2).alias("key"))
        for num_rows in (9_002, 8_002)
    )
    assert_rows_equal(
        left_join(left_df, right_df, "key").groupBy("key").count(),
        [(True, 4), (False, 72_000_000)],
    )


def test_detects_hot_keys_in_multiple_columns(spark):
    df = make_skewed_frame(spark, 40_000).withColumn(
        "name", when(col("number") % 3 == 0, "third")
    )
    hot_keys_by_column = hot_keys(df, "key", "number", "name")
    hot_values = {
        column: set(dict(hot.lanes.collect()))
        for column, hot in hot_keys_by_column.items()
        if hot
    }
    assert hot_values == {"key": {0}, "name": {"third", None}}


@pytest.mark.usefixtures("few_rows_are_hot")
def test_salt_bucket_count_scales_with_key_frequency(spark):
    df = spark.range(1024).selectExpr(
        "CASE WHEN id < 16 THEN -1 WHEN id < 272 THEN -2 ELSE id END AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "128"}):
        assert_rows_equal(hot_keys(df, "key")["key"].lanes, [(-1, 4), (-2, 64)])


def test_split_isolates_hot_groups_without_dropping_or_duplicating_rows(spark):
    df = make_skewed_frame(spark, 40_000)
    (regular_df, regular_fits_in_task), (hot_df, hot_fits_in_task) = (
        split_off_hot_groups(df, "key")
    )
    assert regular_fits_in_task and not hot_fits_in_task
    assert_rows_equal(hot_df.groupBy("key").count(), [(0, 20_000)])
    assert_rows_equal(regular_df.union(hot_df), df)


def test_prefilter_applies_broadcast_semi_join_before_deduplication(spark):
    large_df = (
        spark.range(100_000)
        .selectExpr("id % 1000 AS key", "'text' AS value")
        .dropDuplicates(["key"])
    )
    keys_df = spark.range(3).toDF("key")
    assert prefilter_if_cheap(large_df, keys_df, "key") is large_df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_df = prefilter_if_cheap(large_df, keys_df, "key")
        top_down_plan = executed_plan(filtered_df)
        assert top_down_plan.index("Exchange") < top_down_plan.index(
            "BroadcastHashJoin LeftSemi"
        )
        assert_rows_equal(filtered_df.select("key"), keys_df)
