"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewlens.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import Inputs, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session that retries failed tasks once."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4,2]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which has 10,000 raw reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with edge-case rows and hot keys, in three files per table."""
    inputs = Inputs(tmp_path_factory.mktemp("awkward"))
    for part in range(3):
        inputs.land(
            **{
                name: rows[part::3]
                for name, rows in generate_edge_case_tables().items()
            }
        )
    return inputs.path


@pytest.fixture
def inputs(tmp_path: Path) -> Inputs:
    """Return empty input tables for a test to populate."""
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
