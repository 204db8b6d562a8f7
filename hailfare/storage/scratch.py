"""Intermediate results, stored so that they can be recovered after an executor failure."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hailfare.session import is_local_mode
from hailfare.storage.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_short_lived: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hailfare-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder, scoped to the application or a ``short_lived`` block."""
    folder = TemporaryFolder(spark, shared_folder(spark), f"hailfare-{purpose}")
    _short_lived.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived() -> Iterator[Callable[[], AbstractContextManager]]:
    """Delete a block's scratch folders on exit, so that streaming jobs do not accumulate them.

    Yields a context manager factory for materializing a result that must outlive the block.
    """
    outer_folders, folders = _short_lived.get([]), []
    try:
        with _track_folders(folders):
            yield partial(_track_folders, outer_folders)
    finally:
        for folder in folders:
            folder.remove()


@contextmanager
def _track_folders(folders: list[TemporaryFolder]) -> Iterator[None]:
    token = _short_lived.set(folders)
    try:
        yield
    finally:
        _short_lived.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    This truncates their lineage and gives Spark accurate size statistics, so that it chooses a
    broadcast join only if they are actually small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """``materialize`` the rows and compute aggregates over them in the same pass."""
    if not aggregates:
        return materialize(rows), []
    observation = Observation()
    metrics = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    materialized_df = materialize(observed_df)
    values = observation.get
    return materialized_df, [values[name] for name in metrics]


class IterationCheckpointer:
    """Checkpoints the result of each iteration and deletes it once the next one is written."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def store(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list[Any]]:
        """Checkpoint via ``materialize_with_metrics``. The previous result becomes unreadable."""
        previous_folders, self._folders = self._folders, []
        with _track_folders(self._folders):
            result = materialize_with_metrics(rows, *aggregates)
        _short_lived.get([]).extend(self._folders)
        for folder in previous_folders:
            folder.remove()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows until the context exits. Lost blocks are recomputed from their lineage.

    The cache is populated eagerly, so that concurrent actions never see it partially built.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
