"""Shared test fixtures."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import hostile_shop
from tillbook import storage
from tillbook.operators import lookups
from tillbook.operators.slices import SLICE_ROWS_SETTING
from tillbook.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark_output(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return the path of the log file for the JVM and its tasks."""
    return tmp_path_factory.mktemp("log") / "spark.log"


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, spark_output: Path
) -> Iterator[SparkSession]:
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Without its native library, Hadoop forks for many local file operations. These settings reduce forking.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Process test rows in tasks, as in production, instead of letting the optimizer evaluate them.
        "spark.sql.execution.arrow.localRelationThreshold": "0",
        # A time zone with daylight saving exposes any step that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    with _redirect_stderr(spark_output):
        session = build_session("local[*]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@contextmanager
def _redirect_stderr(path: Path) -> Iterator[None]:
    """Redirect stderr to ``path``. Subprocesses started in the block keep writing there after it exits."""
    original_stderr_fd = os.dup(2)
    try:
        with path.open("a") as file:
            os.dup2(file.fileno(), 2)
        yield
    finally:
        os.dup2(original_stderr_fd, 2)
        os.close(original_stderr_fd)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return hostile_shop.write(tmp_path_factory.mktemp("hostile"), rows=1200)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return hostile_shop.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that even small test groups are split into many slices."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "20"}):
        yield


@pytest.fixture
def salted_joins(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable lookup broadcasts and sample every row so that hot keys are detected in small test data."""
    monkeypatch.setattr(storage, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "_SAMPLE_RATE", 1.0)


@pytest.fixture
def as_on_a_cluster(
    spark: SparkSession, small_slices: None, salted_joins: None
) -> Iterator[None]:
    """Force the code paths used for large datasets: sliced groups and shuffle joins."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    if request.param == "hostile":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
