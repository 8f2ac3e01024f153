import re

import pytest
from pyspark.sql.functions import col

from cartlake.sources.bucketed_lookup import BucketedLookup
from cartlake.sources.parquet_files import write_parquet
from cartlake.workspace import pin_as_table
from tests.comparing import assert_rows_equal, executed_plan


@pytest.mark.parametrize("plan", ["many_tasks", "few_rows_are_hot"])
def test_large_batch_join_does_not_shuffle_dimension(spark, tmp_path, request, plan):
    request.getfixturevalue(plan)
    source_path = str(tmp_path / "source")
    dimension_df = write_parquet(
        spark.range(100).select(col("id").alias("k"), (-col("id")).alias("found")),
        source_path,
    )
    keys = [*range(120), *[7] * 100, *[None] * 100]
    batch_df = pin_as_table(spark.createDataFrame([(key,) for key in keys], "k long"))
    joined_df = BucketedLookup(
        dimension_df, "k", source_path, str(tmp_path / "lookups")
    ).add_to(batch_df, batch_df)
    assert not re.search(
        r"\) Exchange\nInput \[\d+\]: .*found#", executed_plan(joined_df)
    )
    assert_rows_equal(
        joined_df, [(key, -key if key in range(100) else None) for key in keys]
    )
