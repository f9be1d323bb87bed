"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import write_empty, write_skewed
from tests.support import LARGE_SCALE_CONF, session_settings
from trunkline.session import build_session
from trunkline.storage.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    session = build_session("trunkline-tests", conf, log_level="OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def jdbc_url() -> str:
    """Return the URL of an empty in-memory Derby database embedded in Spark's JVM. It opens no port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default config and once with the large-scale config (`as_if_large`)."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def skewed_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("skewed")
    write_skewed(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty(tiny_dir, output_dir)
    return str(output_dir)


def _sample_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
