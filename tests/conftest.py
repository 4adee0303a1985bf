"""Shared pytest fixtures, including a single SparkSession for all tests."""

import uuid

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables
from wirefold.streaming.runner import QueryRunner
from wirefold.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in UTC+05:45 to expose any dependence on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # The same plans run on several datasets; these settings let them reuse the codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset with nulls, duplicates, ties and boundary values, and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def database(spark):
    return Workspace(spark).database


@pytest.fixture
def runner(tmp_path):
    return QueryRunner(str(tmp_path / "checkpoints"), state_partitions=2)


@pytest.fixture
def jdbc_url():
    """Return the JDBC URL of a new embedded in-memory Derby database, which needs no server."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
