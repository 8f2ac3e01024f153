"""Helpers for comparing job output with expected results computed by DuckDB or by hand."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartlake.definitions import load_sql_definition, with_shared_views
from cartlake.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each marketplace table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with access to the marketplace tables and the SQL definitions' shared views."""
    return connect(data_dir).sql(with_shared_views(sql)).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(
    result_df: DataFrame, job: Callable, data_dir: str
) -> None:
    """Assert that `result_df` matches the columns, types and rows of the job's SQL definition."""
    connection = connect(data_dir)
    expected = connection.sql(load_sql_definition(job))
    assert dict(result_df.dtypes) == {
        name: _SPARK_TYPES[str(dtype)]
        for name, dtype in zip(expected.columns, expected.types)
    }
    assert_rows_equal(result_df.select(expected.columns), expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `df`, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
