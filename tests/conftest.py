"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables
from tillcast.session import build_session

# Tuned for thousands of tiny queries, too short to benefit from the optimising JIT. Huge pages are Linux-only.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillcast-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory containing fourteen months of realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write small tables consisting mostly of edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
