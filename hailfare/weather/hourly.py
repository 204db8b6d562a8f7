"""Hourly weather reports per city.

Readings are reduced to one row per city and hour before any window partitioned by city. This avoids
skew: a city polled every second contributes no more rows than one polled hourly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.clock import HOUR, from_seconds, to_epoch_seconds
from hailfare.functions.columns import floor_to
from hailfare.transforms.weather import (
    latest_revisions,
    filter_with_city_and_time,
    with_hour,
)


def latest_per_city_hour(readings: DataFrame) -> DataFrame:
    """Return the latest reading and the input row count for each city and hour."""
    value_columns = ("temperature", "humidity", "wind_speed", "weather_condition")
    reading = F.struct(
        F.col("timestamp").alias("observed_at"), "file_name", *value_columns
    )
    by_hour = with_hour(readings).groupBy("hour_start", "city")
    latest = by_hour.agg(
        F.max(reading).alias("newest"), F.count("*").alias("row_count")
    )
    flattened = latest.select(
        "city", F.col("hour_start").alias("weather_hour"), "newest.*", "row_count"
    )
    return flattened.drop("file_name")


def find_hourly_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of missing hours between each city's first and last reading."""
    hour = floor_to(to_epoch_seconds("timestamp"), HOUR)
    observed_hours = filter_with_city_and_time(readings).select(
        "city", hour.alias("hour")
    )
    next_observed_hour = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    intervals = observed_hours.distinct().select(
        "city", (F.col("hour") + HOUR).alias("start"), next_observed_hour.alias("end")
    )
    return intervals.filter(F.col("end") > F.col("start")).select(
        "city",
        from_seconds("start").alias("gap_start"),
        from_seconds("end").alias("gap_end"),
        F.floor((F.col("end") - F.col("start")) / HOUR).alias("missing_hours"),
    )


def interpolate_temperatures(
    readings: DataFrame, max_span_seconds: int = 6 * HOUR
) -> DataFrame:
    """Resample each city's temperatures to an hourly grid using linear interpolation.

    ``span_seconds`` is the time between the two surrounding readings, or 0 for a reading exactly on
    the hour. Gaps longer than ``max_span_seconds`` are not filled, and values are not extrapolated
    beyond a city's first or last reading.
    """
    point = F.struct(to_epoch_seconds("timestamp").alias("at"), "temperature").alias(
        "point"
    )
    points = (
        latest_revisions(readings)
        .filter("temperature IS NOT NULL")
        .select("city", point)
    )
    # Only the first and last readings in each hourly bucket can be interpolation endpoints.
    hour_ceiling = (F.ceil(F.col("point.at") / HOUR) * HOUR).alias("hour")
    endpoints = points.groupBy(hour_ceiling, "city").agg(
        F.min("point").alias("first"), F.max("point").alias("left")
    )
    city_window = Window.partitionBy("city").orderBy("hour")
    endpoints = endpoints.withColumn("right", F.lead("first").over(city_window))

    left = F.col("left")
    right = F.col("right")
    hour = F.col("hour")
    span = right["at"] - left["at"]
    grid_end = F.when(span <= max_span_seconds, right["at"] - 1).when(
        left["at"] == hour, hour
    )
    grid = endpoints.withColumn(
        "at", F.explode(F.sequence(hour, grid_end, F.lit(HOUR)))
    )

    elapsed = F.col("at") - left["at"]
    delta = F.when(
        elapsed > 0, (right["temperature"] - left["temperature"]) * elapsed / span
    )
    return grid.select(
        "city",
        from_seconds("at").alias("hour_start"),
        (left["temperature"] + delta.otherwise(0)).alias("temperature"),
        F.when(elapsed > 0, span).otherwise(0).alias("span_seconds"),
    )
