"""SparkSession setup with tuned defaults, plus helpers for configuration and concurrency."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small batch spans many days, and a single task would write their files sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing a partition on the driver is faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Sketch aggregates keep one buffer per zone or file, too few to need the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Each task writes to only a few table partitions, so it can skip the sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # JSON allows duplicate keys, and Spark only exposes this option at the session level.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings for a partitioned write that adds no shuffle, usable in any session. Sorted rows take
# about 20x their Parquet size, so each task keeps one writer open per partition instead. It falls
# back to sorting only if it has too many partitions, and the small input split bounds that sort.
DIRECT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# Enable aggregate pushdown, so path-based reads are counted from Parquet footers without a scan.
FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str = "hailfare", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, sharing its memory and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve executor utilization.

    If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
