"""Input profiling and logging helpers for the load jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.operators.dedup import TimeDistribution, compute_time_distribution
from hailfare.storage.warehouse import day_number
from hailfare.transforms.trips import has_key

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class RowCounts:
    """Number of rows read and written by a job."""

    read: int
    written: int


@dataclass(frozen=True)
class BatchProfile:
    """Input statistics for a keyed table: row count, null-key count and days with valid rows.

    ``spread`` is the time distribution of the valid rows, so downstream steps can avoid a recount.
    """

    rows: int = 0
    rejected: int = 0
    days: tuple[int, ...] = ()
    spread: TimeDistribution = field(default_factory=TimeDistribution, compare=False)


def profile_batch(df: DataFrame) -> BatchProfile:
    """Count rows per pickup day in one scan of the key columns, and log the null-key count."""
    # Rows with a null key are counted under day 0, a sentinel that no real pickup maps to.
    pickups_df = df.select(
        F.when(has_key(), F.col("tpep_pickup_datetime")).alias("pickup")
    )
    daily_stats = compute_time_distribution(
        pickups_df, "pickup", day_number("date")
    ).collect()
    day_counts = {day: total for day, total, _ in daily_stats}
    skewed_hours = [hour for day, _, hours in daily_stats if day for hour in hours]
    row_count = sum(day_counts.values())
    rejected_count = day_counts.pop(0, 0)
    log_rejected_count(rejected_count)
    return BatchProfile(
        row_count,
        rejected_count,
        tuple(sorted(day_counts)),
        TimeDistribution(day_counts, skewed_hours),
    )


def log_rejected_count(rejected_count: int) -> None:
    """Log the number of rows rejected for a null key, as a warning if there are any."""
    level = logging.WARNING if rejected_count else logging.INFO
    log.log(level, "Rejected %d rows for a null key", rejected_count)


def log_preview(name: str, read_fn: Callable[[], DataFrame]) -> None:
    """Log an output's schema and first rows. The read is skipped unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        df = read_fn().limit(PREVIEW_ROWS)
        preview = (
            df.toArrow().to_pandas(timestamp_as_object=True).to_string(index=False)
        )
        log.info("First rows of %s (%s):\n%s", name, df.schema.simpleString(), preview)
