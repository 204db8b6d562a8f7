"""Deduplicate rows by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of
from hailfare.functions.columns import ColumnOrName, sum_or_zero
from hailfare.operators.frames import create_local_df
from hailfare.storage.warehouse import day_number

# Target rows per task when repartitioning by time; small enough to sort without spilling.
ROWS_PER_TASK = 500_000

# Column holding each row's task ID when repartitioning by daily row counts.
TASK_ID_COLUMN = "_task"


@dataclass(frozen=True)
class TimeDistribution:
    """Row counts per day number, and hashes of the skewed hours that exceed ``ROWS_PER_TASK``."""

    per_day: Mapping[int, int] = field(default_factory=dict)
    crowded: list[int] = field(default_factory=list)


def first_per_key(
    rows: DataFrame, key: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first full row by ``order_by``. Null keys compare equal.

    Spark plans this as a window group limit, which deduplicates within each task before the
    shuffle, so even a heavily skewed key shuffles only one row per task. Unused columns are still
    pruned from the scan. Sorting is fastest when the key starts with its highest-cardinality
    column.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def compute_time_distribution(
    rows: DataFrame, time_col: str, *group_cols: Column
) -> DataFrame:
    """Return the row count and skewed-hour hashes, optionally grouped by ``date`` expressions."""
    hourly_counts = rows.groupBy(
        date_of(time_col).alias("date"), F.hour(time_col).alias("hour")
    ).count()
    skewed_hours = F.collect_list(
        F.when(F.col("count") > ROWS_PER_TASK, F.xxhash64("date", "hour"))
    )
    return hourly_counts.groupBy(*group_cols).agg(sum_or_zero("count"), skewed_hours)


def repartition_by_time(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    extra_key_cols: Sequence[str] = (),
    spread: TimeDistribution | None = None,
) -> DataFrame:
    """Range-partition rows by a key that starts with a timestamp, ahead of deduplication.

    Deduplicating on ``key_with_task_id`` or writing by day then needs no further shuffle, and larger
    inputs produce more tasks rather than larger ones. A key cannot span partitions, so skewed hours
    are first deduplicated with ``first_per_key`` on the key plus ``extra_key_cols``.

    Passing a precomputed distribution as ``spread`` skips the count. If the rows need more than one
    task, it also skips range sampling by partitioning on the daily row counts.
    """
    if spread:
        total_rows = sum(spread.per_day.values())
        skewed_hours = spread.crowded
    else:
        total_rows, skewed_hours = compute_time_distribution(rows, key[0]).first()
    if skewed_hours:
        hour_hash = F.xxhash64(date_of(key[0]), F.hour(key[0]))
        deduplicated = first_per_key(
            rows.filter(hour_hash.isin(skewed_hours)), [*key, *extra_key_cols], order_by
        )
        rows = rows.filter(~hour_hash.isin(skewed_hours)).union(deduplicated)
    if total_rows <= ROWS_PER_TASK:
        # Omit the partition count so that AQE can coalesce small partitions.
        return rows.repartitionByRange(*key)
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / ROWS_PER_TASK),
    )
    if spread:
        return _repartition_by_day_counts(rows, key, spread.per_day, num_partitions)
    return rows.repartitionByRange(num_partitions, *key)


def key_with_task_id(rows: DataFrame, key: Sequence[str]) -> Sequence[str]:
    """Append ``TASK_ID_COLUMN`` to the key, if present, so Spark knows each key is co-located."""
    return [*key, TASK_ID_COLUMN] if TASK_ID_COLUMN in rows.columns else key


def _repartition_by_day_counts(
    rows: DataFrame,
    key: Sequence[str],
    day_counts: Mapping[int, int],
    num_partitions: int,
) -> DataFrame:
    """Partition rows evenly by cumulative daily count, hashing the key to spread each day."""
    day_offsets, total_rows = [], 0
    for day, count in sorted(day_counts.items()):
        day_offsets.append((day, total_rows, count))
        total_rows += count
    lookup = create_local_df(
        rows.sparkSession, day_offsets, "_day bigint, _before bigint, _count bigint"
    )
    joined = rows.join(F.broadcast(lookup), day_number(key[0]) == F.col("_day"), "left")
    position = F.col("_before") + F.pmod(F.xxhash64(*key), F.col("_count"))
    task_id = (position * num_partitions / total_rows).cast("int").alias(TASK_ID_COLUMN)
    return joined.select(task_id, *rows.columns).repartitionById(
        num_partitions, TASK_ID_COLUMN
    )
