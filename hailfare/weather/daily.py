"""Daily weather aggregates per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of
from hailfare.transforms.weather import latest_revisions


def daily_summary(readings: DataFrame) -> DataFrame:
    """Aggregate temperature, peak wind, and prevailing and distinct conditions per city and day.

    The prevailing condition is the most frequent primary (first-listed) condition, with ties
    broken by sort order. Condition arrays are exploded and counted by condition to avoid
    collecting a day's conditions into one value. Each reading's measurements are aggregated only
    from its first exploded row, so they are not double-counted.
    """
    exploded = latest_revisions(readings).select(
        "city",
        date_of("timestamp").alias("weather_date"),
        "temperature",
        "wind_speed",
        F.posexplode_outer("conditions").alias("position", "condition"),
    )
    is_first = F.coalesce("position", F.lit(0)) == 0

    def value_if_first(name: str) -> Column:
        return F.when(is_first, F.col(name))

    by_condition = exploded.groupBy("city", "weather_date", "condition").agg(
        F.count_if(is_first).alias("readings"),
        F.min(value_if_first("temperature")).alias("coldest"),
        F.max(value_if_first("temperature")).alias("warmest"),
        F.sum(value_if_first("temperature")).alias("temperature_sum"),
        F.count(value_if_first("temperature")).alias("temperatures"),
        F.max(value_if_first("wind_speed")).alias("wind_speed"),
    )
    is_primary_condition = F.col("condition").isNotNull() & (F.col("readings") > 0)
    prevailing = F.min(
        F.when(is_primary_condition, F.struct(-F.col("readings"), "condition"))
    )
    return by_condition.groupBy("city", "weather_date").agg(
        F.sum("readings").alias("reading_count"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(
            "avg_temperature"
        ),
        F.max("wind_speed").alias("max_wind_speed"),
        prevailing["condition"].alias("prevailing_condition"),
        F.count("condition").alias("condition_count"),
    )
