"""Shared fixtures: the Spark session and the input tables for the jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablefeed.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} -XX:+UseParallelGC",
            "spark.driver.memory": "2g",
            # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Path to the carrier's tables at the smallest scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small edge-case tables with the same schemas as the sample tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
