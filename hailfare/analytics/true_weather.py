"""Demand and speed by weather at pickup, with time zones aligned.

Trip timestamps are in local time and weather readings are in UTC. Unlike the warehouse models,
these reports convert trip times to UTC. Trips are aggregated by hour before the weather join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.analytics.weather_impact import relative_to_clear
from hailfare.functions.clock import HOUR, hour_of_week, start_of_hour, to_utc
from hailfare.functions.columns import floor_to
from hailfare.functions.trips import (
    METER_TIME_ZONE,
    duration_seconds,
    has_plausible_distance,
    has_plausible_duration,
)
from hailfare.functions.weather import RAINY, in_celsius, weather_class
from hailfare.transforms.trips import (
    delivery_date_spine,
    hourly_pickups,
    to_trip_keys,
    with_pickup_hour,
)
from hailfare.transforms.weather import latest_per_hour


def demand_by_temperature(
    records: DataFrame,
    readings: DataFrame,
    band_degrees: int = 5,
    trip_tz: str = METER_TIME_ZONE,
) -> DataFrame:
    """Compare pickups in each temperature band with the hour-of-week baseline.

    Raw counts are confounded by time of day, since nights have both low temperature and low demand.
    """
    demand = _hourly_demand(records, readings, trip_tz)
    with_baseline = _with_baseline_trips(
        demand.filter("temperature IS NOT NULL"), F.lit(True)
    )
    return _compute_lift(
        with_baseline, floor_to("temperature", band_degrees).alias("band_start")
    )


def demand_around_rain_onset(
    records: DataFrame,
    readings: DataFrame,
    hours_before: int = 3,
    hours_after: int = 6,
    trip_tz: str = METER_TIME_ZONE,
) -> DataFrame:
    """Compare pickups around rain onset with the dry-weather baseline for the same hour of week.

    An onset is a rainy hour immediately after a known dry hour. The lift at each offset shows how
    quickly demand responds and how long the effect lasts.
    """
    is_rainy = F.col("weather_class") == RAINY
    weather = _hourly_weather(readings)
    hours_following_dry = weather.filter(~is_rainy).select(_shift_utc_hour(F.lit(1)))
    offsets = F.explode(F.sequence(F.lit(-hours_before), F.lit(hours_after)))
    onset_windows = (
        weather.filter(is_rainy)
        .join(hours_following_dry, "utc_hour")
        .withColumn("hours_since_onset", offsets)
        .select("hours_since_onset", _shift_utc_hour(F.col("hours_since_onset")))
    )
    demand = _with_baseline_trips(_hourly_demand(records, readings, trip_tz), ~is_rainy)
    return _compute_lift(
        demand.join(onset_windows, "utc_hour"), F.col("hours_since_onset")
    )


def speed_by_borough(
    trips: DataFrame,
    readings: DataFrame,
    zones: DataFrame,
    trip_tz: str = METER_TIME_ZONE,
) -> DataFrame:
    """Compute average speed per pickup borough and weather class, and its ratio to clear weather.

    Implausible distances and durations are excluded, since one faulty meter would skew the sums.
    """
    valid_trips = with_pickup_hour(
        trips.filter(has_plausible_distance() & has_plausible_duration())
    )
    hourly_totals = valid_trips.groupBy(
        "hour_start", F.col("pulocationid").alias("locationid")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("distance"),
        F.sum(duration_seconds()).alias("seconds"),
    )
    enriched = _join_weather(hourly_totals, readings, trip_tz).join(
        zones, "locationid", "left"
    )
    speeds = enriched.groupBy("borough", "weather_class").agg(
        F.sum("trips").alias("trip_count"),
        (F.sum("distance") / F.sum("seconds") * HOUR).alias("speed"),
    )
    return speeds.withColumn("relative_speed", relative_to_clear("speed", "borough"))


def _hourly_demand(records: DataFrame, readings: DataFrame, trip_tz: str) -> DataFrame:
    """Return a zero-filled ``trip_count`` for each hour in the date spine that has a reading."""
    hour_spine = delivery_date_spine(records).selectExpr(
        "CAST(pickup_date AS TIMESTAMP_NTZ) AS midnight",
        "explode(sequence(0, 23)) AS hour",
    )
    start, end = (
        F.timestamp_add("HOUR", F.col("hour") + offset, "midnight") for offset in (0, 1)
    )
    # Drop the hour skipped by daylight saving time: its start and end map to the same UTC instant.
    valid_hours = hour_spine.filter(to_utc(start, trip_tz) < to_utc(end, trip_tz))
    pickups = hourly_pickups(to_trip_keys(records))
    counts = valid_hours.select(start.alias("hour_start")).join(
        pickups, "hour_start", "left"
    )
    return _join_weather(counts.fillna(0), readings, trip_tz)


def _hourly_weather(readings: DataFrame) -> DataFrame:
    return latest_per_hour(readings).select(
        F.col("hour_start").alias("utc_hour"),
        weather_class().alias("weather_class"),
        in_celsius().alias("temperature"),
    )


def _join_weather(hourly_df: DataFrame, readings: DataFrame, trip_tz: str) -> DataFrame:
    """Convert local ``hour_start`` to UTC and inner join the weather class and temperature."""
    with_utc_hour = hourly_df.withColumn("utc_hour", to_utc("hour_start", trip_tz))
    aligned = with_utc_hour.withColumn("utc_hour", start_of_hour("utc_hour"))
    return aligned.join(_hourly_weather(readings), "utc_hour")


def _with_baseline_trips(demand: DataFrame, is_baseline: Column) -> DataFrame:
    """Add the mean baseline trip count per hour of week, dropping rows that have no baseline."""
    hour_of_week_window = Window.partitionBy(hour_of_week("hour_start"))
    baseline = F.avg(F.when(is_baseline, F.col("trip_count"))).over(hour_of_week_window)
    return demand.withColumn("usual_trips", baseline).filter("usual_trips IS NOT NULL")


def _compute_lift(demand: DataFrame, group_col: Column) -> DataFrame:
    return demand.groupBy(group_col).agg(
        F.count("*").alias("hour_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("usual_trips").alias("usual_trips"),
        F.try_divide(F.sum("trip_count"), F.sum("usual_trips")).alias("lift"),
    )


def _shift_utc_hour(offset_hours: Column) -> Column:
    return F.timestamp_add("HOUR", offset_hours, "utc_hour").alias("utc_hour")
