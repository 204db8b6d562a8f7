"""Trip demand by time and zone.

Trips are always aggregated before window functions are applied, so window sizes are bounded by the
time range regardless of trip volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.clock import (
    HOUR,
    date_of,
    from_seconds,
    start_of_hour,
    to_epoch_seconds,
)
from hailfare.functions.columns import floor_to
from hailfare.functions.trips import is_high_value

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def count_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips per hour of day and rank the hours, with the peak hour at rank 1."""
    hourly_counts = trips.groupBy(_pickup_hour()).agg(F.count("*").alias("trip_count"))
    return hourly_counts.withColumn("busy_rank", _rank_hours("trip_count"))


def count_high_value_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Rank hours of day by high-value trip count, including the mean amount across all trips."""
    hourly_stats = trips.groupBy(_pickup_hour()).agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_high_value()).alias("high_value_trips"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    return hourly_stats.withColumn("value_rank", _rank_hours("high_value_trips"))


def pivot_demand_by_weekday(trips: DataFrame) -> DataFrame:
    """Pivot trip counts into 24 hourly rows per pickup zone and one column per weekday."""
    weekday = F.dayofweek("pickup_time")
    counts = (
        F.count_if(weekday == number).alias(day)
        for number, day in enumerate(WEEKDAYS, 1)
    )
    hourly = trips.groupBy("pulocationid", _pickup_hour()).agg(
        F.struct(*counts).alias("days")
    )
    by_zone = hourly.groupBy("pulocationid").agg(
        F.map_from_entries(F.collect_list(F.struct("pickup_hour", "days"))).alias(
            "hours"
        )
    )
    grid = by_zone.withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = grid.withColumn("days", F.try_element_at("hours", "pickup_hour"))
    return grid.select("pulocationid", "pickup_hour", "days.*").fillna(
        0, list(WEEKDAYS)
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Count daily pickups per zone, with 7-day rolling mean, weekly change and month-to-date total.

    The windows use date range frames, so days without trips count as zero.
    """
    daily_counts = (
        trips.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", date_of("pickup_time").alias("pickup_date"))
        .agg(F.count("*").alias("trip_count"))
    )
    zone_window = Window.partitionBy("pulocationid").orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy("pulocationid", F.trunc("pickup_date", "month"))
    total = F.sum("trip_count")
    return daily_counts.withColumns(
        {
            "avg_7_days": total.over(zone_window.rangeBetween(-6, 0)) / 7,
            "week_change": F.col("trip_count")
            / total.over(zone_window.rangeBetween(-7, -7))
            - 1,
            "month_to_date": total.over(month_window.orderBy("pickup_date")),
        }
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total for each day."""

    def build_event(zone_col: str, time_col: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(zone_col).alias("locationid"),
            F.col(time_col).alias("time"),
            F.lit(is_arrival).alias("is_arrival"),
        )

    departure = build_event("pulocationid", "pickup_time", is_arrival=False)
    arrival = build_event("dolocationid", "dropoff_time", is_arrival=True)
    events = trips.select(F.inline(F.array(departure, arrival))).filter(
        "locationid IS NOT NULL"
    )
    events = events.withColumn("hour_start", start_of_hour("time"))
    hourly_counts = events.groupBy("locationid", "hour_start").agg(
        F.count_if(~F.col("is_arrival")).alias("departures"),
        F.count_if("is_arrival").alias("arrivals"),
    )
    day_window = Window.partitionBy("locationid", date_of("hour_start")).orderBy(
        "hour_start"
    )
    flows = hourly_counts.withColumn(
        "net_flow", F.col("arrivals") - F.col("departures")
    )
    return flows.withColumn("day_balance", F.sum("net_flow").over(day_window))


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak concurrent trip count and its timestamp for each hour with a pickup.

    Start and end events are aggregated into a net delta per second. A sweep line finds each hour's
    peak relative to its starting concurrency, which a final pass over the hourly rows adds back.

    Each task keeps one partial sum per distinct second, so partition large inputs with
    ``to_trips_by_time``. Otherwise, a task may hold state for every second in the period.
    """

    def build_event(time_col: str, delta: int) -> Column:
        return F.struct(
            to_epoch_seconds(time_col).alias("second"), F.lit(delta).alias("change")
        )

    valid_trips = trips.filter(F.col("dropoff_time") > F.col("pickup_time"))
    events = valid_trips.select(
        F.inline(
            F.array(build_event("pickup_time", 1), build_event("dropoff_time", -1))
        )
    )
    deltas = events.groupBy("second").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts")
    )
    running_sum = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    running_totals = deltas.withColumn("hour", floor_to("second", HOUR)).withColumn(
        "level", running_sum
    )

    def build_peak_key(level: Column, epoch_col: str) -> Column:
        # Negate the timestamp so the max struct is the earliest second with peak concurrency.
        return F.struct(
            level.cast("bigint").alias("level"), (-F.col(epoch_col)).alias("earliness")
        )

    # The starting concurrency is a peak candidate unless the first event is exactly on the hour.
    initial_peak = F.when(
        F.min("second") > F.col("hour"), build_peak_key(F.lit(0), "hour")
    )
    hourly_peaks = running_totals.groupBy("hour").agg(
        F.sum("starts").alias("trips_started"),
        F.sum("change").alias("change"),
        F.greatest(F.max(build_peak_key(F.col("level"), "second")), initial_peak).alias(
            "peak"
        ),
    )
    starting_concurrency = F.sum("change").over(Window.orderBy("hour")) - F.col(
        "change"
    )
    return hourly_peaks.select(
        from_seconds("hour").alias("hour_start"),
        "trips_started",
        (starting_concurrency + F.col("peak.level")).alias("peak_in_progress"),
        from_seconds(-F.col("peak.earliness")).alias("peak_at"),
    ).filter("trips_started > 0")


def _pickup_hour() -> Column:
    return F.hour("pickup_time").alias("pickup_hour")


def _rank_hours(count_col: str) -> Column:
    """Rank the 24 hours by descending count, breaking ties by earliest hour."""
    return F.row_number().over(Window.orderBy(F.desc(count_col), "pickup_hour"))
