"""Weather impact on trips. As in the warehouse models, joins do not convert time zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.weather import CLEAR, WEATHER_CLASSES, weather_class, wind_band
from hailfare.models.summaries import averages, paired_totals
from hailfare.storage.scratch import materialize
from hailfare.transforms.trips import hourly_pickups
from hailfare.transforms.weather import hourly_weather_classes, with_hour


def summarise_by_weather_class(facts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute enriched trip count, mean duration and mean tip percent per weather class."""
    totals = paired_totals(
        facts, readings, by_reading=[weather_class().alias("weather_class")]
    )
    return averages(totals, "weather_class")


def count_by_class_and_wind(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Count enriched trips by weather class and wind band; both are null if no reading matches."""
    group_cols = [
        weather_class().alias("weather_class"),
        wind_band().alias("wind_band"),
    ]
    weather = with_hour(readings).groupBy("hour_start", *group_cols).count()
    pair_count = F.col("trip_count") * F.coalesce("count", F.lit(1))
    joined = hourly_pickups(trips).join(weather, "hour_start", "left")
    return joined.groupBy("weather_class", "wind_band").agg(
        F.sum(pair_count).alias("trip_count")
    )


def compute_peak_hour_temperature(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row with the peak hour of day and the mean temperature of its enriched trips."""
    by_hour = with_hour(readings).groupBy("hour_start")
    weather = by_hour.agg(
        F.count("*").alias("readings"),
        F.count("temperature").alias("temperatures"),
        F.sum("temperature").alias("temperature_sum"),
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("trip_count") * value)

    joined = hourly_pickups(trips).join(weather, "hour_start", "left")
    mean = F.try_divide(
        weighted_sum(F.col("temperature_sum")), weighted_sum(F.col("temperatures"))
    )
    hour_of_day_stats = joined.groupBy(F.hour("hour_start").alias("peak_hour")).agg(
        F.sum("trip_count").alias("trip_count"),
        weighted_sum(F.coalesce("readings", F.lit(1))).alias("enriched_rows"),
        mean.alias("avg_temperature"),
    )
    return hour_of_day_stats.orderBy(F.desc("trip_count"), "peak_hour").limit(1)


def compute_zone_demand(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute pickups per hour for each zone and weather class, and the lift over clear weather.

    Counts are normalised by the hours in each class so rare weather does not look like low demand.
    Only hours with a reading and at least one pickup citywide are included.
    """
    hourly_counts = hourly_pickups(trips, "pulocationid").join(
        hourly_weather_classes(readings), "hour_start"
    )
    hourly_counts = materialize(hourly_counts)
    class_hours = hourly_counts.groupBy("weather_class").agg(
        F.count_distinct("hour_start").alias("hour_count")
    )
    zone_counts = (
        hourly_counts.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid")
        .pivot("weather_class", list(WEATHER_CLASSES))
        .sum("trip_count")
        .fillna(0)
        .unpivot("pulocationid", list(WEATHER_CLASSES), "weather_class", "trip_count")
    )
    rates = zone_counts.join(class_hours, "weather_class").select(
        "pulocationid",
        "weather_class",
        "hour_count",
        "trip_count",
        (F.col("trip_count") / F.col("hour_count")).alias("trips_per_hour"),
    )
    return rates.withColumn("lift", relative_to_clear("trips_per_hour", "pulocationid"))


def relative_to_clear(metric_col: str, *group_cols: str) -> Column:
    """Divide a metric by its group's ``Clear`` value; null if that value is zero or missing."""
    clear_value = F.when(F.col("weather_class") == CLEAR, F.col(metric_col))
    return F.try_divide(
        metric_col, F.max(clear_value).over(Window.partitionBy(*group_cols))
    )
