"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from hailfare.session import build_session
from hailfare.sources.dataset import Dataset
from hailfare.storage.warehouse import Warehouse
from tests.odd_rows import write_with_edge_cases

# Without its native library, Hadoop spawns a process for every local file it creates.
_TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    " -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session whose time zone (DST, half-hour offset) must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "OFF",
    }
    return build_session("hailfare-tests", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """Return the smallest sample dataset, extended with handwritten edge cases."""
    data_dir = tmp_path_factory.mktemp("odd_data")
    write_with_edge_cases(data_root / "sf0.001", data_dir)
    return Dataset(spark, str(data_dir))


@pytest.fixture(scope="session")
def larger_data(spark: SparkSession, data_root: Path) -> Dataset:
    """Return a sample dataset with enough trips for model training."""
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse with the daily partitioning used at scale."""
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and reset them to their defaults on teardown."""
    overridden_keys = set()

    def apply_overrides(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)
