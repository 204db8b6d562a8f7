"""Incremental model updates for late-arriving trips and weather readings.

Both updates recompute the affected rows instead of incrementing stored values, so they are
idempotent and safe to retry after a failure.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.jobs.trip_fact import FIRST_FACTS, merge_first_records
from hailfare.models.refresh import TRIP_SUMMARY_PER_HOUR
from hailfare.models.summaries import paired_totals, summary_per_hour
from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize
from hailfare.storage.tables import TRIP_KEY_COLUMNS
from hailfare.storage.warehouse import Table, TableSpec, Warehouse, collect_day_numbers
from hailfare.transforms.trips import (
    DELIVERY_ORDER,
    TRIP_COLUMNS,
    TRIP_KEY,
    filter_keyed_records,
    with_pickup_hour,
)
from hailfare.transforms.weather import join_pickup_hour, latest_per_hour

# Stored separately from the full-refresh summary because each has its own source trips.
RUNNING_SUMMARY = replace(
    TRIP_SUMMARY_PER_HOUR, name="running_hourly_summary", grain=None
)
SUMMARISED_TRIPS = replace(
    FIRST_FACTS,
    name="running_hourly_summary_trips",
    columns={
        name: FIRST_FACTS.columns[name]
        for name in (*TRIP_COLUMNS, "trip_duration", "tip_percent", *DELIVERY_ORDER)
    },
)

TRIP_WEATHER = TableSpec(
    "trip_weather",
    {
        **TRIP_KEY_COLUMNS,
        "file_name": "STRING",
        "weather_category": "VARCHAR(20)",
        "temperature": "DOUBLE",
    },
    key=TRIP_KEY,
    dated_by="pickup_time",
)
_READING_COLUMNS = ("file_name", "weather_category", "temperature")


def update_hourly_summary(
    records: DataFrame, readings: DataFrame, warehouse: Warehouse
) -> None:
    """Merge a batch into the stored trips and recompute the summary for the affected hours."""
    trips_table = warehouse.table(SUMMARISED_TRIPS)
    summary_table = warehouse.table(RUNNING_SUMMARY)
    days = merge_first_records(records, trips_table).days
    affected_hours = broadcast_if_small(
        with_pickup_hour(filter_keyed_records(records)).select("hour_start").distinct()
    )
    facts = with_pickup_hour(trips_table.read(days)).join(
        affected_hours, "hour_start", "left_semi"
    )
    totals = paired_totals(facts, readings, by_reading=["weather_category"])
    summary_table.replace_groups(
        summary_per_hour(totals), affected_hours.toDF("pickup_hour"), days
    )


def store_trip_weather(trips: DataFrame, readings: DataFrame, target: Table) -> None:
    """Overwrite a ``TRIP_WEATHER`` table with each trip and its pickup hour's latest reading."""
    weather = latest_per_hour(readings).select("hour_start", *_READING_COLUMNS)
    target.replace(join_pickup_hour(trips.select(*TRIP_COLUMNS), weather))


def backfill_weather(
    existing: DataFrame, incoming: DataFrame, target: Table
) -> DataFrame:
    """Backfill a ``TRIP_WEATHER`` table with new readings and return the trips that changed.

    ``existing`` holds the readings the table was built from. Only hours whose latest reading comes
    from ``incoming`` are updated, and only their partitions are rewritten.
    """
    all_readings = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    updates = latest_per_hour(all_readings).filter("is_new")
    updates = updates.select("hour_start", F.struct(*_READING_COLUMNS).alias("new"))

    stored = target.read(collect_day_numbers(updates, "hour_start"))
    stored = stored.select(*TRIP_COLUMNS, F.struct(*_READING_COLUMNS).alias("old"))
    joined = join_pickup_hour(stored, updates)

    changes = materialize(
        joined.filter(
            "new IS NOT NULL AND new.file_name IS DISTINCT FROM old.file_name"
        ).select(
            *TRIP_COLUMNS,
            F.col("old.weather_category").alias("old_category"),
            F.col("new.weather_category").alias("new_category"),
            F.col("old.temperature").alias("old_temperature"),
            F.col("new.temperature").alias("new_temperature"),
        )
    )
    merged = joined.withColumn("reading", F.coalesce("new", "old"))
    target.replace_partitions(merged.select(*TRIP_COLUMNS, "reading.*"))
    return changes
