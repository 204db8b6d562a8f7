"""Anomaly scoring of trips to detect meter faults and overcharging.

Each trip measure is compared with the baseline of a peer group:

* fare: trips of a similar distance on the same tariff,
* duration: trips of a similar distance,
* distance: trips on the same route.

If a peer group is too small, fare and duration fall back to the nearest distance bucket with enough
trips, and distance falls back to the pickup zone and then the whole city. This ensures that extreme
outliers, which have no peers, are still scored.

Baselines are fitted from exact quartiles, which are robust to the anomalies themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.trips import duration_minutes
from hailfare.operators.joins import broadcast_if_small
from hailfare.operators.ordered import quantile, cumulative_value_counts
from hailfare.transforms.trips import ROUTE, TRIP_COLUMNS

SCORED_COLUMNS = (*TRIP_COLUMNS, *ROUTE, "ratecodeid", "trip_distance", "fare_amount")

# The two numeric key columns that identify a measure's peer group.
_PEER_KEYS = ("first_trait", "second_trait")

# Rate code of the flat airport fare, which is independent of distance.
_FLAT_TARIFF = 2

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

# Minimum standard deviation, in ``_to_scaled_level`` units. Prevents small differences from being
# flagged as anomalies in peer groups with little or no variance.
_MIN_DEVIATION = 10

# Distance bucket of the largest finite double.
_MAX_DISTANCE_BUCKET = 7105

# The measures behind each score, in fallback order: the first non-null one is used.
_MEASURES_BY_SCORE = {
    "fare": ("fare",),
    "duration": ("duration",),
    "distance": ("route_distance", "zone_distance", "city_distance"),
}


def fit_baselines(trips: DataFrame, min_peers: int = 8) -> DataFrame:
    """Fit each measure's ``median`` and robust ``deviation`` per peer group with enough trips."""
    measure_structs = (
        F.struct(F.lit(name).alias("measure"), *cols)
        for name, cols in _measures().items()
    )
    observations = trips.select(F.inline(F.array(*measure_structs))).dropna()
    group_cols = [*_PEER_KEYS, "measure"]
    cumulative_counts = cumulative_value_counts(
        observations, group_cols, "level"
    ).filter(F.col("group_total") >= min_peers)
    deviation = (quantile(0.75) - quantile(0.25)) / _IQR_PER_SIGMA
    return cumulative_counts.groupBy(*group_cols).agg(
        quantile(0.5).alias("median"),
        F.greatest(deviation, F.lit(_MIN_DEVIATION)).alias("deviation"),
    )


def score(trips: DataFrame, baselines: DataFrame, threshold: float = 5) -> DataFrame:
    """Compute a robust z-score for each trip measure, relative to its peer group's median.

    A score is null if the measure is null or has no baseline. ``anomaly_score`` is the largest
    absolute score, or null if all scores are null. When it is at least ``threshold``, ``finding``
    labels the anomaly, e.g. ``fare_too_high``.
    """
    baselines = broadcast_if_small(_fill_missing_distance_buckets(baselines))
    for name, cols in _measures().items():
        baseline = baselines.filter(F.col("measure") == name)
        trips = (
            trips.select("*", *cols)
            .join(baseline, list(_PEER_KEYS), "left")
            .withColumn(name, F.expr("(level - median) / deviation"))
            .drop("level", *baseline.columns)
        )
    trips = trips.withColumns(
        {
            f"{name}_score": F.coalesce(*measures)
            for name, measures in _MEASURES_BY_SCORE.items()
        }
    )

    def build_finding(name: str) -> Column:
        z_score = F.col(f"{name}_score")
        finding = F.when(z_score > 0, f"{name}_too_high").otherwise(f"{name}_too_low")
        return F.struct(F.abs(z_score).alias("size"), finding.alias("finding"))

    return trips.withColumn(
        "worst", F.greatest(*map(build_finding, _MEASURES_BY_SCORE))
    ).select(
        *TRIP_COLUMNS,
        *ROUTE,
        *(f"{name}_score" for name in _MEASURES_BY_SCORE),
        F.col("worst.size").alias("anomaly_score"),
        F.when(F.col("worst.size") >= threshold, F.col("worst.finding")).alias(
            "finding"
        ),
    )


def _fill_missing_distance_buckets(baselines: DataFrame) -> DataFrame:
    """Fill distance buckets that have no baseline from the nearest bucket that has one."""
    bucket = F.col("first_trait")
    window = Window.partitionBy("measure", "second_trait")
    prev_bucket, next_bucket = (
        offset_fn(bucket).over(window.orderBy(bucket)) for offset_fn in (F.lag, F.lead)
    )
    nearest_buckets = F.sequence(
        F.coalesce(
            F.floor((prev_bucket + bucket) / 2) + 1, F.lit(-_MAX_DISTANCE_BUCKET)
        ),
        F.coalesce(F.floor((bucket + next_bucket) / 2), F.lit(_MAX_DISTANCE_BUCKET)),
    )
    covered_keys = F.when(
        F.col("measure").isin("fare", "duration"), nearest_buckets
    ).otherwise(F.array(bucket))
    return baselines.withColumn("first_trait", covered_keys).withColumn(
        "first_trait", F.explode(bucket)
    )


def _measures() -> dict[str, list[Column]]:
    """Return the ``level`` and peer group key columns for each measure."""
    distance = _to_scaled_level(F.col("trip_distance"))
    distance_bucket = F.floor(distance / 10)
    is_flat_fare = F.col("ratecodeid").eqNullSafe(_FLAT_TARIFF)
    return {
        "fare": _measure_columns(
            _to_scaled_level(F.col("fare_amount")), distance_bucket, is_flat_fare
        ),
        "duration": _measure_columns(
            _to_scaled_level(duration_minutes()), distance_bucket, F.lit(0)
        ),
        "route_distance": _measure_columns(distance, *map(F.col, ROUTE)),
        "zone_distance": _measure_columns(distance, F.col("pulocationid"), F.lit(0)),
        "city_distance": _measure_columns(distance, F.lit(0), F.lit(0)),
    }


def _to_scaled_level(value: Column) -> Column:
    """Quantize a value in steps of about 1%. Unlike log, asinh handles zero and negative values."""
    return F.floor(F.asinh(value) * 100)


def _measure_columns(level: Column, *peer_keys: Column) -> list[Column]:
    key_cols = (
        key.cast("bigint").alias(name)
        for name, key in zip(_PEER_KEYS, peer_keys, strict=True)
    )
    return [level.alias("level"), *key_cols]
