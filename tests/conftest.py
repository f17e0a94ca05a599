"""Shared fixtures for the Spark session, test data directories and databases."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tripdock.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tripdock.session import settings
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.database import Database
from tripdock.sinks.jdbc import JdbcDatabase, JdbcSettings

# Tests run many tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with DST to expose time-zone-dependent behaviour."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{SHORT_RUN_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated tables with realistic sample data."""
    return str(
        Path(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR isn't set"))
        / "sf0.01"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def catalog(spark: SparkSession, tmp_path: Path) -> CatalogDatabase:
    return CatalogDatabase(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "database")
    )


@pytest.fixture
def jdbc(spark: SparkSession) -> JdbcDatabase:
    """Create an in-memory Derby database embedded in the driver JVM."""
    return JdbcDatabase(
        spark,
        JdbcSettings(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
        ),
    )


@pytest.fixture(params=["catalog", "jdbc"])
def database(request: pytest.FixtureRequest) -> Database:
    """Return an empty database, parametrized over the catalog and JDBC backends."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcast joins and lowering the hot-key threshold."""
    overrides = {
        BROADCAST_BYTES_SETTING: "0",
        ROWS_PER_TASK_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
