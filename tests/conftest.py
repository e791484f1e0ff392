"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelmart.operators.skew import PROBE_FRACTION
from reelmart.session import build_session
from tests.rough_data import DirtyDataGenerator
from tests.support import add_rows

# The tests run thousands of tiny queries that finish before full JIT optimisation would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a Spark session with a time zone far from UTC to expose time zone dependencies.

    Skew detection samples every row so that small tables also exercise the salted code paths.
    """
    settings = {
        PROBE_FRACTION: "1",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("rough"), **DirtyDataGenerator().tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"))


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")
