"""Delivery audits for late-arriving data, missing data and faulty vendor meters."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.clock import DAY, date_of
from hailfare.functions.trips import duration_seconds
from hailfare.operators.joins import broadcast_if_small
from hailfare.transforms.trips import (
    ROUTE,
    TRIP_KEY,
    delivery_date_spine,
    filter_keyed_records,
    to_trip_keys,
    rename_trip_columns,
)

# The charges that should sum to a record's total, and the tolerance for that check.
_CHARGE_COLUMNS = ("fare_amount", "extra", "tip_amount", "tolls_amount")
_AMOUNT_TOLERANCE = 0.005


def summarize_delivery_lag(records: DataFrame) -> DataFrame:
    """Count trips by pickup month and by the lag, in months, until their first delivery.

    ``share_so_far`` is a month's completeness after that many further deliveries, which indicates
    the lookback a refresh needs. A meter clock that runs ahead produces a negative lag.
    """
    trips = (
        filter_keyed_records(records)
        .groupBy(*TRIP_KEY)
        .agg(F.min("file_month").alias("delivered"))
    )
    month = F.trunc(date_of("pickup_time"), "month")
    months_late = F.months_between(F.trunc("delivered", "month"), month).cast("int")
    grouped = trips.groupBy(
        month.alias("pickup_month"), months_late.alias("months_late")
    )

    month_window = Window.partitionBy("pickup_month")
    total = F.sum("trip_count").over(month_window)
    return grouped.agg(F.count("*").alias("trip_count")).withColumns(
        {
            "share": F.col("trip_count") / total,
            "share_so_far": F.sum("trip_count").over(
                month_window.orderBy("months_late")
            )
            / total,
        }
    )


def detect_volume_drops(
    records: DataFrame,
    lookback_weeks: int = 4,
    max_ratio: float = 0.7,
    min_baseline: int = 10,
) -> DataFrame:
    """Find days when a vendor's trip count is far below its baseline, as when a file is missing.

    The baseline is the median for the same weekday in the preceding weeks. It ignores days without
    trips and requires at least two with trips. Each daily count is exploded into the following
    weeks, which also surfaces days with no trips. Every day of the delivered months is checked.
    """
    daily_counts = (
        to_trip_keys(records)
        .groupBy("vendorid", date_of("pickup_time").alias("day"))
        .count()
    )
    exploded = daily_counts.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
    )
    target_date = F.date_add("day", F.col("week") * 7).alias("pickup_date")
    prior_count = F.when(F.col("week") > 0, F.col("count"))
    with_baseline = exploded.groupBy("vendorid", target_date).agg(
        F.sum(F.expr("IF(week = 0, count, 0)")).alias("trip_count"),
        F.when(F.count(prior_count) >= 2, F.median(prior_count)).alias("usual_trips"),
    )
    trip_count = F.col("trip_count")
    baseline = F.col("usual_trips")
    is_low = (baseline >= min_baseline) & (trip_count / baseline < max_ratio)
    drops = with_baseline.filter(is_low).join(
        delivery_date_spine(records), "pickup_date", "left_semi"
    )
    return drops.select(*with_baseline.columns)


def count_vendor_faults(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return record counts by fault and the fault-free share, per vendor and delivery month."""
    zone_lookup = broadcast_if_small(
        zones.select("locationid", F.lit(True).alias("is_known"))
    )
    records = rename_trip_columns(records)
    for zone in ROUTE:
        records = records.join(zone_lookup.toDF(zone, f"{zone}_is_known"), zone, "left")

    faults = _fault_conditions()
    faulty_count = F.count_if(reduce(or_, faults.values()))
    return records.groupBy("vendorid", "file_month").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in faults.items()),
        (1 - faulty_count / F.count("*")).alias("sound_share"),
    )


def _fault_conditions() -> dict[str, Column]:
    expected_total = sum(F.coalesce(name, F.lit(0.0)) for name in _CHARGE_COLUMNS)
    unknown_zones = (
        F.expr(f"{zone} IS NOT NULL AND {zone}_is_known IS NULL") for zone in ROUTE
    )
    return {
        "no_times": duration_seconds().isNull(),
        "impossible_duration": ~duration_seconds().between(1, DAY),
        "no_passengers": F.expr("coalesce(passenger_count, 0) <= 0"),
        "no_distance": F.expr("coalesce(trip_distance, 0) <= 0"),
        "wrong_total": F.abs(F.col("total_amount") - expected_total)
        > _AMOUNT_TOLERANCE,
        "unknown_zone": reduce(or_, unknown_zones),
    }
