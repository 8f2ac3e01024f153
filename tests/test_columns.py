import pytest

from cartlake.operators.columns import drop_duplicate_columns, normalize_times
from cartlake.operators.stacking import count_rows, union_by_name
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("keep", "expected"),
    [("none", {"x": 2, "a.b": 4}), ("first", {"k": 1, "x": 2, "a.b": 4})],
)
def test_drop_duplicate_columns_is_case_insensitive(spark, keep, expected):
    deduplicated_df = drop_duplicate_columns(
        spark.sql("SELECT 1 AS k, 2 AS x, 3 AS K, 4 AS `a.b`"), keep
    )
    assert list(deduplicated_df.first().asDict().items()) == list(expected.items())
    assert (
        drop_duplicate_columns(deduplicated_df, keep).columns == deduplicated_df.columns
    )


def test_drop_duplicate_columns_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="keep must be"):
        drop_duplicate_columns(spark.range(1), "last")


def test_normalize_times_preserves_column_order(spark):
    normalized_df = normalize_times(
        spark.sql("SELECT 1 AS a, '2020-01-01' AS t, 2 AS b"), ["t"]
    )
    assert normalized_df.first() == (1, "2020-01-01 00:00:00", 2)


def test_union_matches_columns_by_name(spark):
    assert_rows_equal(
        union_by_name([spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS b")]),
        [(1, 2), (None, 3)],
    )


def test_count_rows_includes_empty_dataframes(spark):
    assert_rows_equal(
        count_rows({"some": spark.range(3), "none": spark.range(0)}, "name"),
        [("some", 3), ("none", 0)],
    )
