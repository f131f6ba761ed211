import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhall import Settings, Warehouse
from tallyhall.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_input_tables

TEST_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.crossJoin.enabled": "false",
    # Deliberately not UTC: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a job on the given tables and collects some or all columns as sorted tuples."""

    def run_job(job, *columns, **tables):
        return collect_sorted_rows(
            job(
                spark, write_input_tables(tmp_path_factory.mktemp("example"), **tables)
            ),
            *columns
        )

    return run_job


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return settings with a persistent warehouse, so that a test can rerun a job or inspect its tables."""
    return Settings(warehouse=str(tmp_path / "warehouse"))


@pytest.fixture
def reopen(spark, awkward_dir, settings):
    """Return a factory that opens a new instance of the test's warehouse, as another process would."""
    return lambda: Warehouse(spark, awkward_dir, settings.warehouse)
