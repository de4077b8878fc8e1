"""Shared pytest fixtures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changeloom.sources.database import Database
from changeloom.sources.topics import FolderTopic
from tests import awkward

pytest.register_assert_rewrite("tests.support")


# Reduce the overhead of running thousands of tiny jobs without changing any query plan.
LOW_OVERHEAD_CONF = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
        "-XX:+UseSerialGC -XX:+UseTransparentHugePages"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in UTC+05:30 to expose any dependence on the session time zone.

    Failed tasks are retried once, to mimic retries on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def open_database(spark, tmp_path):
    """Return a factory that reopens the same database with an empty catalog, simulating a restart."""
    name = f"test_{uuid.uuid4().hex}"

    def reopen() -> Database:
        if spark.catalog.databaseExists(name):
            for view in (
                spark.sql(f"SHOW VIEWS IN {name}").filter("NOT isTemporary").collect()
            ):
                spark.sql(f"DROP VIEW {name}.{view.viewName}")
            for table in (
                spark.sql(f"SHOW TABLES IN {name}").filter("NOT isTemporary").collect()
            ):
                spark.sql(f"DROP TABLE {name}.{table.tableName}")
        return Database(spark, name, str(tmp_path / "tables"))

    return reopen


@pytest.fixture
def database(open_database) -> Database:
    return open_database()


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    (tmp_path / "topics" / "changes").mkdir(parents=True)
    return FolderTopic(spark, str(tmp_path / "topics"), "changes")


@pytest.fixture
def checkpoints(tmp_path) -> str:
    return str(tmp_path / "checkpoints")
