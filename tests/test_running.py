import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, zeroifnull

from cartlake.operators import running
from cartlake.operators.running import (
    lead,
    group_sum,
    lag,
    running_count,
    running_max,
    running_sum,
    with_window_measures,
    with_running_per_key,
)
from cartlake.operators.skew import hot_keys
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows():
    """Return skewed rows: many small groups plus two hot keys (one null) that each span several partitions."""
    rng = random.Random(0)
    groups = (
        ["hot"] * 150
        + [None] * 100
        + [rng.choice("abcdefgxyz") + str(rng.randrange(6)) for _ in range(150)]
    )
    sort_keys = rng.sample(range(-1000, 1000), len(groups))
    return [
        (group, sort_key, rng.choice([None, rng.randint(-50, 50)]))
        for group, sort_key in zip(groups, sort_keys)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "grp string, at int, value int")


@pytest.mark.parametrize(
    ("by", "groups_fit"), [(["grp"], False), ([], False), (["grp"], True)]
)
def test_measures_match_native_window_functions(frame, by, groups_fit):
    window = Window.partitionBy(*by).orderBy("at")
    cases = {
        "position": (running_count(), row_number().over(window)),
        "so_far": (running_sum("value"), zeroifnull(F.sum("value").over(window))),
        "highest": (running_max("value"), F.max("value").over(window)),
        "total": (group_sum("value"), F.sum("value").over(Window.partitionBy(*by))),
        "before": (lag("value"), F.lag("value").over(window)),
        "after": (lead("value"), F.lead("value").over(window)),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    result_df = with_window_measures(
        frame, by, ["at"], groups_fit=groups_fit, **measures
    )
    assert_rows_equal(
        result_df,
        frame.withColumns(
            {name: native_expr for name, (_, native_expr) in cases.items()}
        ),
    )


@pytest.mark.usefixtures("few_rows_are_hot")
def test_only_hot_keys_are_split_across_partitions(frame, monkeypatch):
    pinned_row_counts, original_pin = [], running.pin
    monkeypatch.setattr(
        running,
        "pin",
        lambda df: pinned_row_counts.append(df.count()) or original_pin(df),
    )
    result_df = with_running_per_key(
        frame, hot_keys(frame, "grp")["grp"], ["at"], position=running_count()
    )
    assert_rows_equal(
        result_df,
        frame.withColumn(
            "position", row_number().over(Window.partitionBy("grp").orderBy("at"))
        ),
    )
    assert pinned_row_counts == [250]


def test_single_group_is_distributed_across_partitions(spark):
    single_group_df = spark.range(4000).withColumn("grp", col("id") < 0)
    numbered_df = with_window_measures(
        single_group_df, ["grp"], ["id"], position=running_count()
    )
    assert numbered_df.where(col("position") != col("id") + 1).isEmpty()
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        with_window_measures(
            frame.limit(0), ["grp"], ["at"], position=running_count()
        ).collect()
        == []
    )
