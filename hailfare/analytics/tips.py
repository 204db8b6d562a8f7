"""Tip statistics by trip length, weather and payment type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.columns import ColumnOrName
from hailfare.functions.trips import tip_percent
from hailfare.functions.weather import CLEAR
from hailfare.operators.ordered import quantile, cumulative_value_counts
from hailfare.transforms.weather import hourly_weather_classes, join_pickup_hour


def aggregate_tips_by(facts: DataFrame, group_col: ColumnOrName) -> DataFrame:
    """Compute the trip count, non-null tip percent count and mean tip percent per group."""
    return facts.groupBy(group_col).agg(
        F.count("*").alias("trip_count"),
        F.count("tip_percent").alias("tip_count"),
        F.avg("tip_percent").alias("avg_tip_percent"),
    )


def compute_distance_correlation(trips: DataFrame) -> DataFrame:
    """Return one row with Pearson's r for distance and tip percent; null if either is constant."""
    pairs = trips.select(
        F.col("trip_distance").alias("x"), tip_percent().alias("y")
    ).dropna()
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pairs.agg(
        F.count("*").alias("trip_count"),
        F.when(has_variance, clamped).alias("correlation"),
    )


def compute_weather_significance(facts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute tip statistics per weather class, with Welch's t-statistic against clear weather.

    Each trip joins only to the latest reading in its pickup hour, since duplicated trips would
    overstate significance.
    """
    joined = join_pickup_hour(facts, hourly_weather_classes(readings), "inner")
    class_stats = joined.groupBy("weather_class").agg(
        F.count("tip_percent").alias("trip_count"),
        F.avg("tip_percent").alias("avg_tip_percent"),
        F.stddev_samp("tip_percent").alias("stddev_tip_percent"),
    )
    is_clear = F.col("weather_class") == CLEAR

    def get_baseline(metric: Column) -> Column:
        # An unpartitioned window is safe here: there is only one row per weather class.
        return F.max(F.when(is_clear, metric)).over(Window.partitionBy())

    mean = F.col("avg_tip_percent")
    variance_of_mean = F.col("stddev_tip_percent") ** 2 / F.col("trip_count")
    welch_t = F.try_divide(
        mean - get_baseline(mean),
        F.sqrt(variance_of_mean + get_baseline(variance_of_mean)),
    )
    return class_stats.filter("trip_count > 0").withColumn(
        "welch_t", F.when(~is_clear, welch_t)
    )


def quartiles_by_payment(facts: DataFrame) -> DataFrame:
    """Compute exact tip percent quartiles and the share of zero-tip trips per payment type.

    The mean tip percent is misleading: very small fares inflate it, and cash tips are not recorded.
    """
    valid_tips = facts.filter("tip_percent IS NOT NULL")
    counts = cumulative_value_counts(
        valid_tips, ["payment_type"], F.rint(F.col("tip_percent") * 100)
    )
    quartiles = {
        "q1_tip_percent": 0.25,
        "median_tip_percent": 0.5,
        "q3_tip_percent": 0.75,
    }
    return counts.groupBy("payment_type").agg(
        F.sum("rows").alias("trip_count"),
        F.expr("sum(IF(value = 0, rows, 0)) / sum(rows)").alias("no_tip_share"),
        *(
            (quantile(probability) / 100).alias(name)
            for name, probability in quartiles.items()
        ),
    )
