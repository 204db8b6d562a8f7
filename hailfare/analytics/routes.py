"""Reports on routes, defined as ordered (pickup zone, dropoff zone) pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.clock import MINUTE
from hailfare.functions.trips import duration_seconds
from hailfare.operators.joins import broadcast_if_small
from hailfare.operators.ordered import (
    quantile,
    add_cumulative_counts,
    value_counts,
    cumulative_value_counts,
)
from hailfare.storage.scratch import materialize
from hailfare.transforms.trips import ROUTE, TRIP_COLUMNS, filter_with_route


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of origin trips, exact median duration and revenue per route."""
    revenue = F.sum("total_amount").alias("revenue")
    counts = materialize(
        value_counts(filter_with_route(trips), ROUTE, duration_seconds(), revenue)
    )
    by_route = add_cumulative_counts(counts, ROUTE).groupBy(*ROUTE)
    route_stats = by_route.agg(
        F.sum("rows").alias("trip_count"),
        (quantile(0.5) / MINUTE).alias("median_duration"),
        F.sum("revenue").alias("revenue"),
    )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("pulocationid")
    )
    return route_stats.select(
        *ROUTE, "trip_count", share.alias("origin_share"), "median_duration", "revenue"
    )


def get_top_routes_by_hour(
    trips: DataFrame, zones: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the busiest routes per hour of day with zone names; lower zone IDs break ties."""
    hour = F.hour("pickup_time").alias("pickup_hour")
    counts = (
        filter_with_route(trips)
        .groupBy(hour, *ROUTE)
        .agg(F.count("*").alias("trip_count"))
    )
    rank_window = Window.partitionBy("pickup_hour").orderBy(
        F.desc("trip_count"), *ROUTE
    )
    rank = F.row_number().over(rank_window)
    top_routes = counts.withColumn("route_rank", rank).filter(
        F.col("route_rank") <= top_n
    )

    name_cols = ("pickup_zone_name", "dropoff_zone_name")
    for join_key, name_col in zip(ROUTE, name_cols, strict=True):
        zone_lookup = zones.select("locationid", "zone_name").toDF(join_key, name_col)
        top_routes = top_routes.join(zone_lookup, join_key, "left")
    return top_routes.select(
        "pickup_hour", "route_rank", *ROUTE, *name_cols, "trip_count"
    )


def find_duration_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find trips with durations outside their route's Tukey fences, using exact quartiles."""
    durations = filter_with_route(trips).select(*TRIP_COLUMNS, *ROUTE)
    durations = materialize(
        durations.withColumn("duration_seconds", duration_seconds())
    )
    quartiles = (
        cumulative_value_counts(durations, ROUTE, "duration_seconds")
        .filter(F.col("group_total") >= min_trips)
        .groupBy(*ROUTE)
        .agg(quantile(0.25).alias("q1_seconds"), quantile(0.75).alias("q3_seconds"))
    )
    seconds = F.col("duration_seconds")
    q1 = F.col("q1_seconds")
    q3 = F.col("q3_seconds")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(seconds < q1 - margin, "fast").when(seconds > q3 + margin, "slow")
    joined = durations.join(broadcast_if_small(quartiles), list(ROUTE))
    return joined.select(*durations.columns, q1, q3, side.alias("side")).filter(
        "side IS NOT NULL"
    )


def find_heavy_hitter_routes(
    records: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find routes that account for at least ``min_share`` of all records with a route.

    Counts are exact because per-task counters for every route use less memory than a sufficiently
    accurate sketch would.
    """
    counts = (
        filter_with_route(records)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_rows"))
    )
    counts = counts.withColumn(
        "total_rows", counts.select(F.sum("estimated_rows")).scalar()
    )
    return counts.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
