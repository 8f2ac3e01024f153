"""Check that every job with an SQL definition returns exactly the same rows as that definition."""

import pytest

from cartlake.definitions import has_sql_definition
from cartlake.jobs import JOBS
from tests.comparing import assert_matches_definition
from tests.tables import make_edge_case_rows, write_tables

SQL_DEFINED_JOBS = [name for name, job in JOBS.items() if has_sql_definition(job)]


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "awkward_tables":
        request.getfixturevalue("many_tasks")
    assert_matches_definition(JOBS[name](spark, data_dir), JOBS[name], data_dir)


@pytest.fixture(scope="module")
def flooded_tables(tmp_path_factory):
    """Write the edge-case tables, which already have hot keys, with many duplicates of one row per joined table."""
    rows = make_edge_case_rows(seed=4)
    for table in (
        "shop_orders",
        "shop_customers",
        "order_payments",
        "order_items",
        "order_reviews",
        "order_changes",
    ):
        rows[table] += rows[table][:1] * (len(rows[table]) // 4)
    return write_tables(tmp_path_factory.mktemp("flooded"), **rows)


@pytest.mark.usefixtures("few_rows_are_hot")
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition_with_hot_keys_and_heavy_duplication(
    spark, flooded_tables, name
):
    assert_matches_definition(
        JOBS[name](spark, flooded_tables), JOBS[name], flooded_tables
    )
