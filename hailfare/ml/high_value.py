"""Predict at booking time whether a trip will be high-value.

Price depends on distance, and the pickup and dropoff zones are the only proxy for it at booking.
The model uses hierarchical smoothing: each route's high-value rate is shrunk toward a prior from
its two zones, whose rates are shrunk toward the citywide rate. Rare and unseen routes therefore
fall back on their zones. The model is a table of counts, trained with one aggregation and applied
with three joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.columns import sum_or_zero
from hailfare.functions.trips import is_high_value
from hailfare.operators.joins import broadcast_if_small
from hailfare.operators.ordered import running_total
from hailfare.transforms.trips import ROUTE, TRIP_COLUMNS

# Prior weights, in trips, for smoothing the zone and route rates.
_ZONE_PRIOR_TRIPS = 10
_ROUTE_PRIOR_TRIPS = 2


def examples(trips: DataFrame) -> DataFrame:
    """Return trips that have a total amount, with their zones and ``is_high_value`` label."""
    with_amount = trips.filter("total_amount IS NOT NULL")
    return with_amount.select(
        *TRIP_COLUMNS, *ROUTE, is_high_value().alias("is_high_value")
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Count total and high-value trips per route and save the counts to a new path."""
    counts = train_df.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"), F.count_if("is_high_value").alias("high")
    )
    counts.write.parquet(model_path)


def predict(bookings: DataFrame, model_path: str) -> DataFrame:
    """Add the high-value ``probability`` using the saved model. Zones are the only features."""
    model = bookings.sparkSession.read.parquet(model_path)
    city_rate = F.lit(
        model.agg((sum_or_zero("high") + 0.5) / (sum_or_zero("trips") + 1)).first()[0]
    )
    counts = F.struct(F.sum("trips").alias("trips"), F.sum("high").alias("high"))
    # The order must match the cube's grouping_id values.
    levels = {"route": ROUTE, "pickup": ROUTE[:1], "dropoff": ROUTE[1:]}
    cube = broadcast_if_small(
        model.cube(*ROUTE).agg(F.grouping_id().alias("level"), counts.alias("counts"))
    )

    enriched = bookings
    for level, (name, join_keys) in enumerate(levels.items()):
        level_counts = cube.filter(F.col("level") == level).select(
            *join_keys, F.col("counts").alias(name)
        )
        enriched = enriched.join(level_counts, list(join_keys), "left")

    pickup_rate, dropoff_rate = (
        _smoothed_rate(zone, city_rate, _ZONE_PRIOR_TRIPS)
        for zone in ("pickup", "dropoff")
    )
    prior_odds = _odds(pickup_rate) * _odds(dropoff_rate) / _odds(city_rate)
    probability = _smoothed_rate(
        "route", prior_odds / (1 + prior_odds), _ROUTE_PRIOR_TRIPS
    )
    return enriched.select(*bookings.columns, probability.alias("probability"))


def quality(train_df: DataFrame, predictions: DataFrame) -> dict[str, float | None]:
    """Return the exact ROC AUC, and Brier scores for the model and the training base rate."""
    probability = F.col("probability")
    positives = F.col("high")
    negatives = F.col("low")
    label_counts = predictions.groupBy(probability).agg(
        F.count_if("is_high_value").cast("double").alias("high"),
        F.count_if(~F.col("is_high_value")).cast("double").alias("low"),
    )
    ranked = running_total(
        label_counts, [], F.floor(F.log(probability) * 64), [probability], negatives
    )
    base_rate = train_df.select(F.avg(F.col("is_high_value").cast("double"))).scalar()

    def brier_score(prediction: Column) -> Column:
        return F.sum(
            positives * (1 - prediction) ** 2 + negatives * prediction**2
        ) / F.sum(positives + negatives)

    concordant_pairs = F.sum(positives * (F.col("running_total") - negatives / 2))
    metrics = ranked.withColumn("past_share", base_rate).agg(
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        brier_score(probability).alias("model_error"),
        brier_score(F.col("past_share")).alias("baseline_error"),
    )
    return metrics.first().asDict()


def _smoothed_rate(counts_col: str, prior: Column, prior_trips: int) -> Column:
    positives, total = (
        F.coalesce(F.col(counts_col)[name], F.lit(0)) for name in ("high", "trips")
    )
    return (positives + prior * prior_trips) / (total + prior_trips)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
