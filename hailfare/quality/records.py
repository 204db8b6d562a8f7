"""Audits of raw meter records: drifting columns, and what the loads and joins make of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of
from hailfare.functions.columns import sum_or_zero
from hailfare.transforms.trips import (
    DELIVERY_ORDER,
    TRIP_KEY,
    hourly_pickups,
    is_clean,
    filter_keyed_records,
)
from hailfare.transforms.weather import with_hour

PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def profile_columns(
    records: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile columns per delivery month: null, zero, negative and distinct counts, range and mean.

    A single scan computes value counts, from which all other statistics are derived.
    """
    unpivoted = records.unpivot("file_month", list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("file_month", "column_name", "value").count()
    value, count = F.col("value"), F.col("count")
    return value_counts.groupBy("file_month", "column_name").agg(
        F.sum(count).alias("row_count"),
        sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
        sum_or_zero(F.when(value == 0, count)).alias("zero_count"),
        sum_or_zero(F.when(value < 0, count)).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * count) / F.sum(F.when(value.isNotNull(), count))).alias(
            "mean_value"
        ),
    )


def reconcile_clean_and_fact(records: DataFrame) -> DataFrame:
    """Report, per day, how ``fact_taxi_trips`` and ``taxi_data`` would differ for these records.

    A trip with no clean record appears only in the fact table. If its first record is not clean
    but a later one is, the tables hold different records for it. One aggregation detects both.
    """
    record = F.struct(*DELIVERY_ORDER, "total_amount", "is_clean")
    trips = (
        filter_keyed_records(records)
        .withColumn("is_clean", F.coalesce(is_clean(), F.lit(False)))
        .groupBy(*TRIP_KEY)
        .agg(F.min(record).alias("first"), F.max("is_clean").alias("has_clean"))
    )
    has_clean = F.col("has_clean")
    return trips.groupBy(date_of("pickup_time").alias("pickup_date")).agg(
        F.count("*").alias("fact_trips"),
        F.count_if(has_clean).alias("clean_trips"),
        F.count_if(~has_clean).alias("fact_only"),
        sum_or_zero(F.when(~has_clean, F.col("first.total_amount"))).alias(
            "fact_only_amount"
        ),
        F.count_if(has_clean & ~F.col("first.is_clean")).alias("other_record"),
    )


def audit_join_fanout(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Report the weather join's output row count and status for each hour with trips or readings."""
    by_hour = with_hour(readings).groupBy("hour_start")
    weather = by_hour.agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("weather_category").alias("category_count"),
    )
    trip_count = F.col("trip_count")
    reading_count = F.col("reading_count")
    status = (
        F.when(trip_count == 0, "no_trips")
        .when(reading_count == 0, "no_weather")
        .when(reading_count > 1, "fan_out")
        .otherwise("ok")
    )
    hourly_counts = hourly_pickups(trips).join(weather, "hour_start", "full").fillna(0)
    return hourly_counts.withColumns(
        {
            "enriched_rows": trip_count * F.greatest(reading_count, F.lit(1)),
            "status": status,
        }
    )
