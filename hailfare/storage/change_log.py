"""Track which days of a table have changed since its downstream tables were last refreshed."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hailfare.operators.frames import create_local_df
from hailfare.storage import files

_LOG_SCHEMA = "day bigint"


@dataclass(frozen=True)
class ChangeLog:
    """A single-consumer log of changed day numbers, stored in a folder. Null means all days.

    Days are logged before they are written, so a failed job can only over-report changes. The table
    must not be written to between reading the log and clearing it.
    """

    spark: SparkSession
    folder: str

    def note(self, days: Collection[int] | None) -> None:
        """Log the days that are about to be written. ``None`` means that any day may change."""
        if self.is_kept():
            self._write([None] if days is None else days, "append")

    def days(self) -> list[int] | None:
        """Return the days logged since ``clear``, or ``None`` if any day may have changed."""
        if not self.is_kept():
            return None
        entries = self.spark.read.schema(_LOG_SCHEMA).parquet(self.folder).distinct()
        days = [day for (day,) in entries.collect()]
        return None if None in days else sorted(days)

    def clear(self) -> None:
        """Clear the log. The first call enables logging, as there is no consumer until then."""
        self._write([], "overwrite")

    def is_kept(self) -> bool:
        """Return whether a consumer has enabled this log."""
        return files.path_exists(self.spark, f"{self.folder}/part-*")

    def _write(self, days: Collection[int | None], mode: str) -> None:
        create_local_df(self.spark, zip(days), _LOG_SCHEMA).coalesce(1).write.parquet(
            self.folder, mode
        )
