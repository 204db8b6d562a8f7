"""Transformations from nested weather documents to flat readings.

Readings include every column of ``weather_data`` and ``dim_weather``, so code written against
either table's schema also works on readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import from_seconds, start_of_hour, to_utc
from hailfare.functions.columns import ColumnOrName, built_once
from hailfare.functions.weather import UNKNOWN, weather_category, weather_class
from hailfare.operators.dedup import first_per_key
from hailfare.operators.joins import broadcast_if_small
from hailfare.transforms.trips import with_pickup_hour


def to_readings(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each document into one row. ``timestamp`` is the observation time in UTC."""
    return documents.select(*_reading_columns(), *extra_columns)


@built_once
def _reading_columns() -> tuple[ColumnOrName, ...]:
    observed_at = from_seconds("dt")
    conditions = F.col("weather.main")
    primary_condition = F.get(conditions, 0)
    return (
        "file_name",
        "fetched_at",
        observed_at.alias("timestamp"),
        F.col("name").alias("city"),
        F.col("main.temp").alias("temperature"),
        "main.humidity",
        "main.pressure",
        F.col("wind.speed").alias("wind_speed"),
        conditions.alias("conditions"),
        primary_condition.alias("weather_condition"),
        weather_category(primary_condition).alias("weather_category"),
        F.hour(observed_at).alias("hour"),
        F.dayofweek(observed_at).alias("day_of_week"),
    )


def newest_first() -> list[Column]:
    """Return sort keys for descending observation time, breaking ties by latest fetch."""
    return [F.desc("timestamp"), F.desc("file_name")]


def with_hour(readings: DataFrame) -> DataFrame:
    """Add ``hour_start``, the observation time truncated to the hour."""
    return readings.withColumn("hour_start", start_of_hour("timestamp"))


def filter_with_city_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null city and timestamp."""
    return readings.filter("city IS NOT NULL AND timestamp IS NOT NULL")


def latest_revisions(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by city and timestamp, keeping the most recently fetched."""
    return first_per_key(
        filter_with_city_and_time(readings),
        ["timestamp", "city"],
        [F.desc("file_name")],
    )


def latest_per_hour(readings: DataFrame) -> DataFrame:
    """Return the latest reading per ``hour_start``. Assumes readings from a single city."""
    return first_per_key(with_hour(readings), ["hour_start"], newest_first())


def hourly_weather_classes(readings: DataFrame) -> DataFrame:
    """Return the ``weather_class`` of the latest reading for each ``hour_start`` that has one."""
    return latest_per_hour(readings).select(
        "hour_start", weather_class().alias("weather_class")
    )


def join_pickup_hour(
    trips: DataFrame, hourly_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join trips to ``hourly_df`` by matching the pickup hour to ``hour_start``.

    Timestamps are compared without time zone conversion. The trips are not shuffled as long as
    ``hourly_df`` is small enough to broadcast.
    """
    return with_pickup_hour(trips).join(
        broadcast_if_small(hourly_df), "hour_start", how
    )


def with_utc_weather_class(
    df: DataFrame, local_time_column: str, readings: DataFrame, time_zone: str
) -> DataFrame:
    """Add ``weather_class`` by hour, converting ``local_time_column`` from ``time_zone`` to UTC.

    Hours without a reading get ``Unknown``.
    """
    classes = broadcast_if_small(
        hourly_weather_classes(readings).withColumnRenamed("hour_start", "_utc_hour")
    )
    return (
        df.withColumn("_utc", to_utc(local_time_column, time_zone))
        .withColumn("_utc_hour", start_of_hour("_utc"))
        .join(classes, "_utc_hour", "left")
        .fillna({"weather_class": UNKNOWN})
        .drop("_utc", "_utc_hour")
    )
