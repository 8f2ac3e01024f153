import os
from pathlib import Path

import pytest

from cartlake.lake import Lake
from cartlake.operators import skew
from cartlake.session import build_session, settings
from tests.tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # DST skips midnight here on 2023-09-03 and 2024-09-08, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable automatic broadcast joins and partition coalescing, so small inputs execute like large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def few_rows_are_hot(many_tasks, monkeypatch):
    """Detect hot keys by relative frequency alone, so small inputs trigger the skew-handling plans."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))
