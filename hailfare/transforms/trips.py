"""From meter records to trips.

A *record* is a row as delivered. A *trip* is known by its vendor, pickup and dropoff. Meters repeat
and correct themselves, so a trip may have many records; the first one delivered stands for it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of, start_of_hour
from hailfare.functions.columns import built_once
from hailfare.functions.trips import (
    distance_bin,
    duration_minutes,
    payment_label,
    tip_percent,
)
from hailfare.operators.dedup import (
    TASK_ID_COLUMN,
    TimeDistribution,
    repartition_by_time,
    key_with_task_id,
    first_per_key,
)

# The trip key, under its source and standardized column names. Pickup time comes first
# because it is the most selective column, which makes sorting by the key cheaper.
RECORD_KEY = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "vendorid")
TRIP_KEY = ("pickup_time", "dropoff_time", "vendorid")

# The key columns in output order.
TRIP_COLUMNS = ("vendorid", "pickup_time", "dropoff_time")

DELIVERY_ORDER = ("source_file", "file_row")
ROUTE = ("pulocationid", "dolocationid")


def has_key() -> Column:
    """Return whether the vendor, pickup time and dropoff time are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RECORD_KEY))


def has_passengers() -> Column:
    """Return whether the passenger count is positive, or null if it is missing."""
    return F.col("passenger_count") > 0


def is_clean() -> Column:
    """Return whether passenger count and distance are both positive, or null if unknown."""
    return has_passengers() & (F.col("trip_distance") > 0)


def rename_trip_columns(records: DataFrame) -> DataFrame:
    """Rename the source timestamp columns to ``pickup_time`` and ``dropoff_time``."""
    return records.withColumnsRenamed(dict(zip(RECORD_KEY, TRIP_KEY, strict=True)))


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Keep records with a complete trip key and standardize the key column names."""
    return rename_trip_columns(records.filter(has_key()))


def clean_records(records: DataFrame) -> DataFrame:
    """Keep records with passengers and a distance, and add ``pickup_date``. Duplicates remain."""
    return records.filter(is_clean()).withColumn(
        "pickup_date", date_of("tpep_pickup_datetime")
    )


def to_trips(records: DataFrame) -> DataFrame:
    """Deduplicate records by trip key, keeping the first one delivered."""
    return first_per_key(filter_keyed_records(records), TRIP_KEY, DELIVERY_ORDER)


def to_trips_by_time(
    records: DataFrame, distribution: TimeDistribution | None = None
) -> DataFrame:
    """Deduplicate like ``to_trips``, with a bounded range of pickups in each task.

    Counts the records first unless the ``distribution`` of keyed records is provided.
    """
    partitioned = repartition_by_time(
        filter_keyed_records(records), TRIP_KEY, DELIVERY_ORDER, spread=distribution
    )
    return first_per_key(
        partitioned, key_with_task_id(partitioned, TRIP_KEY), DELIVERY_ORDER
    ).drop(TASK_ID_COLUMN)


def to_trip_keys(records: DataFrame) -> DataFrame:
    """Return distinct trip keys. Cheaper than ``to_trips`` when only the keys are needed."""
    return filter_keyed_records(records).select(*TRIP_KEY).distinct()


def to_facts(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact table columns, followed by ``extra_columns``."""
    return trips.select(*TRIP_COLUMNS, *_fact_measures(), *extra_columns)


@built_once
def _fact_measures() -> tuple[Column, ...]:
    return (
        duration_minutes().alias("trip_duration"),
        distance_bin("trip_distance").alias("distance_bin"),
        payment_label("payment_type").alias("payment_type"),
        tip_percent().alias("tip_percent"),
        F.hour("pickup_time").alias("pickup_hour"),
        F.dayofweek("pickup_time").alias("pickup_day_of_week"),
        F.col("pulocationid").cast("string").alias("pickup_zone"),
        F.col("dolocationid").cast("string").alias("dropoff_zone"),
    )


def filter_with_route(df: DataFrame) -> DataFrame:
    """Keep trips or records with non-null pickup and dropoff zones."""
    return df.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Add ``hour_start``, the pickup time truncated to the hour."""
    return trips.withColumn("hour_start", start_of_hour("pickup_time"))


def hourly_pickups(trips: DataFrame, *group_columns: str) -> DataFrame:
    """Return ``trip_count`` by ``hour_start`` and ``group_columns``, for hours with pickups."""
    return (
        with_pickup_hour(trips)
        .groupBy("hour_start", *group_columns)
        .agg(F.count("*").alias("trip_count"))
    )


def delivery_date_spine(records: DataFrame) -> DataFrame:
    """Generate every ``pickup_date`` from the first ``file_month`` to the end of the last.

    The range cannot be inferred from pickup times: some are wrong, and whole days may be missing.
    """
    date_range_expr = (
        "sequence(trunc(min(file_month), 'month'), last_day(max(file_month)))"
    )
    return records.selectExpr(f"explode({date_range_expr}) AS pickup_date")
