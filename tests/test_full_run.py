"""End-to-end tests of the lake, starting from externally produced single-file CSV exports."""

import csv
import json
from pathlib import Path

import pytest

from cartlake import cli
from cartlake.config import Config
from cartlake.jobs import JOBS
from cartlake.plans import gold
from cartlake.session import settings
from tests.comparing import assert_rows_equal
from tests.tables import make_edge_case_rows


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows with empty strings replaced by nulls, since CSV cannot distinguish the two."""
    return {
        table: [
            {name: None if value == "" else value for name, value in row.items()}
            for row in table_rows
        ]
        for table, table_rows in make_edge_case_rows(seed=3).items()
    }


def test_sql_command_reads_committed_tables_from_another_session(
    spark, awkward_tables, lake, tmp_path
):
    jobs = {"finaltable": "silver_to_gold", "delivered_by_month": "gold_month_backfill"}
    row_counts = {
        table: JOBS[job](spark, awkward_tables, lake.root).count()
        for table, job in jobs.items()
    }
    # Simulate a truncated file left by a killed task.
    Path(lake.gold("unfinished")).mkdir()
    Path(lake.gold("unfinished", "part-0.parquet")).write_bytes(b"PAR1")
    spark.sql("DROP SCHEMA gold CASCADE")

    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM gold.{name}) {name}"
        for name in [*row_counts, "final_delivered_orders"]
    )
    cli.main(
        [
            "sql",
            f"SELECT {count_subqueries}",
            "--lake",
            lake.root,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")),
        [(*row_counts.values(), row_counts["finaltable"])],
    )
    assert not spark.catalog.tableExists("gold.unfinished")


def test_run_command_passes_parameters_to_job(spark, small_tables, tmp_path):
    output_args = ["--output", str(tmp_path / "best")]
    cli.main(
        [
            "run",
            "top_products_per_category",
            "--data",
            small_tables,
            "--parameters",
            '{"count": 2}',
            *output_args,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_args[1]).select("sales_rank").distinct(), [(1,), (2,)]
    )


def test_list_command_prints_every_job(capsys):
    cli.main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []


def test_describe_command_prints_job_parameters(capsys):
    for name in JOBS:
        cli.main(["describe", name])
    assert 'Parameters: {"one_in": 10, "seed": 0}' in capsys.readouterr().out


def test_example_config_requires_password_env_var(monkeypatch):
    config_path = str(Path(__file__).parents[1] / "examples" / "lake.json")
    monkeypatch.delenv("PAYMENTS_PASSWORD", raising=False)
    with pytest.raises(KeyError, match="PAYMENTS_PASSWORD"):
        Config.read(config_path)
    # Dummy password for testing only.
    monkeypatch.setenv("PAYMENTS_PASSWORD", 'a"b')
    assert Config.read(config_path).sources.database.options["password"] == 'a"b'
