"""Trip duration statistics. Negative durations from faulty meter clocks are not filtered out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import MINUTE
from hailfare.functions.columns import floor_to, sum_or_zero
from hailfare.functions.trips import duration_minutes, duration_seconds
from hailfare.operators.ordered import quantile, cumulative_value_counts


def compute_histogram(trips: DataFrame, bin_minutes: int = 5) -> DataFrame:
    """Compute the count and share of trips in each non-empty duration bin."""
    bins = trips.groupBy(
        floor_to(duration_minutes(), bin_minutes).alias("bin_start")
    ).agg(F.count("*").alias("trip_count"))
    total = bins.select(F.sum("trip_count")).scalar()
    return bins.withColumn("share", F.col("trip_count") / total)


def shares(trips: DataFrame) -> DataFrame:
    """Return one row with short, typical and long trip shares, mean duration and exact median."""
    minutes = F.col("value") / MINUTE
    row_count = F.col("rows")

    def compute_share(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, row_count)) / F.sum(row_count)

    return cumulative_value_counts(trips, [], duration_seconds()).agg(
        sum_or_zero(row_count).alias("trip_count"),
        compute_share(minutes < 30).alias("share_under_30"),
        compute_share(minutes.between(5, 15)).alias("share_5_to_15"),
        compute_share(minutes > 30).alias("share_over_30"),
        (F.sum(minutes * row_count) / F.sum(row_count)).alias("avg_duration"),
        (quantile(0.5) / MINUTE).alias("median_duration"),
    )


def approximate_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 durations per pickup zone and citywide using mergeable sketches.

    The relative rank error within each group is at most 1 / ``accuracy``.
    """
    estimates = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    grouped = trips.withColumn("minutes", duration_minutes()).rollup("pulocationid")
    return grouped.agg(
        F.when(F.grouping("pulocationid") == 1, "all").otherwise("zone").alias("scope"),
        F.count("*").alias("trip_count"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    ).select("scope", "pulocationid", "trip_count", "p50", "p90", "p99")
