"""Sessionization of each city's readings into rain episodes and weather class periods.

Both are computed in two steps. Readings are first aggregated into *segments* within a single day,
then only a few segments per day are merged using a window partitioned by city. This avoids skew:
a city polled every second contributes no more rows to that window than one polled hourly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from hailfare.functions.clock import HOUR, date_of, seconds_between, to_epoch_seconds
from hailfare.functions.weather import is_rain, weather_class
from hailfare.transforms.weather import latest_revisions, filter_with_city_and_time

# Maximum gap between consecutive rain readings in the same episode.
MAX_GAP_SECONDS = 2 * HOUR


def build_rain_segments(readings: DataFrame) -> DataFrame:
    """Aggregate each city's rain readings into time buckets too short to span two episodes."""
    time_bucket = F.floor(to_epoch_seconds("timestamp") / MAX_GAP_SECONDS)
    rain_readings = filter_with_city_and_time(readings).filter(is_rain())
    by_bucket = rain_readings.groupBy(
        "city", date_of("timestamp").alias("day"), time_bucket.alias("block")
    )
    return by_bucket.agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count_distinct("timestamp").alias("moment_count"),
        F.max("wind_speed").alias("max_wind_speed"),
    ).drop("day", "block")


def merge_rain_segments(segments: DataFrame) -> DataFrame:
    """Merge ``build_rain_segments`` output into episodes, split at gaps over ``MAX_GAP_SECONDS``."""
    city_window = Window.partitionBy("city").orderBy("started_at")
    gap_seconds = seconds_between(F.lag("ended_at").over(city_window), "started_at")
    episodes = _assign_run_ids(
        segments, city_window, gap_seconds > MAX_GAP_SECONDS
    ).groupBy("city", "run")
    return episodes.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("moment_count").alias("moment_count"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    ).drop("run")


def build_class_segments(readings: DataFrame) -> DataFrame:
    """Group consecutive readings with the same weather class into segments per city and day.

    A segment between two others is ``settled``: it is a complete period, valid until the next
    begins. A day's first and last segments may belong to periods that span midnight.
    """
    classified = latest_revisions(readings).select(
        "city",
        date_of("timestamp").alias("day"),
        F.col("timestamp").alias("valid_from"),
        weather_class().alias("weather_class"),
    )
    day_window = Window.partitionBy("city", "day").orderBy("valid_from")
    class_changed = F.col("weather_class") != F.lag("weather_class").over(day_window)
    return (
        _assign_run_ids(classified, day_window, class_changed)
        .groupBy("city", "day", "run", "weather_class")
        .agg(
            F.min("valid_from").alias("valid_from"), F.count("*").alias("reading_count")
        )
        .withColumns(_lag_lead_columns(day_window))
        .withColumn(
            "settled", F.expr("previous_class IS NOT NULL AND valid_to IS NOT NULL")
        )
        .drop("day", "run")
    )


def merge_class_segments(segments: DataFrame) -> DataFrame:
    """Merge unsettled ``build_class_segments`` rows into periods. Time gaps do not end a period."""
    city_window = Window.partitionBy("city").orderBy("valid_from")
    filled = segments.withColumns(
        {
            name: F.coalesce(name, value)
            for name, value in _lag_lead_columns(city_window).items()
        }
    )
    class_changed = F.col("weather_class") != F.col("previous_class")
    periods = _assign_run_ids(filled, city_window, class_changed).groupBy(
        "city", "run", "weather_class", "settled"
    )
    return periods.agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.min_by("previous_class", "valid_from").alias("previous_class"),
        F.sum("reading_count").alias("reading_count"),
    ).drop("run")


def _lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "previous_class": F.lag("weather_class").over(window),
        "valid_to": F.lead("valid_from").over(window),
    }


def _assign_run_ids(
    df: DataFrame, window: WindowSpec, is_run_start: Column
) -> DataFrame:
    """Add a ``run`` ID that increments at each row where ``is_run_start`` is true."""
    flagged = df.withColumn("starts_run", is_run_start)
    return flagged.withColumn("run", F.count_if("starts_run").over(window))
