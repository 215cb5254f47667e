import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.support import FORCE_SHUFFLE_CONF, settings
from tillhouse.session import start_session
from tillhouse.sources.lakehouse import Lakehouse

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session with ANSI mode enabled and a time zone that has daylight-saving gaps."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ansi.enabled": "true",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample data directory with about 60,000 generated invoice lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small data directory containing mostly dirty records and edge cases."""
    return odd_data.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory in which every table is empty."""
    return odd_data.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield
