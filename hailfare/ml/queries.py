"""Entry points that fit each ML model on a dataset directory.

Predictive models score a later holdout period and log their error alongside a naive baseline.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.functions.trips import duration_minutes
from hailfare.ml import anomalies, clusters, duration, effects, forecast, high_value
from hailfare.ml.forecast import Period
from hailfare.sources.dataset import Dataset
from hailfare.storage.scratch import materialize, create_scratch_folder
from hailfare.transforms.trips import TRIP_COLUMNS

log = logging.getLogger(__name__)

# By default, models are trained on November through February and evaluated on March.
TRAINING_PERIOD = Period(date(2024, 11, 1), date(2025, 3, 1))
FORECAST_HORIZON = Period(TRAINING_PERIOD.end, date(2025, 4, 1))


def tip_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the tip rate of card payments on duration, distance, rain and snow."""
    dataset = Dataset(spark, data_dir)
    return effects.fit_tip_coefficients(dataset.trips(), dataset.city_readings())


def weather_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each weather class's effect on hourly demand, controlling for weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return effects.fit_demand_factors(dataset.trip_keys(), dataset.city_readings())


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_HORIZON.start
) -> DataFrame:
    """Train on trips before ``cutoff`` and return actual and predicted minutes for the rest."""
    dataset = Dataset(spark, data_dir)
    train_df, test_df = _split_at_cutoff(
        duration.prepare_examples(dataset.trips(), dataset.city_readings()), cutoff
    )
    model_path = f"{create_scratch_folder(spark, 'model')}/duration"
    duration.train(train_df, model_path)

    predictions = materialize(duration.predict(test_df, model_path))
    log.info("Duration model: %s", duration.evaluate(train_df, predictions))
    actual = duration_minutes().alias("actual_minutes")
    return predictions.select(*TRIP_COLUMNS, actual, "predicted_minutes")


def high_value_trip_model(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_HORIZON.start
) -> DataFrame:
    """Predict the probability of a total above 50 for each clean trip on or after ``cutoff``."""
    train_df, test_df = _split_at_cutoff(
        high_value.examples(Dataset(spark, data_dir).clean_trips()), cutoff
    )
    model_path = f"{create_scratch_folder(spark, 'model')}/high_value"
    high_value.train(train_df, model_path)

    predictions = materialize(high_value.predict(test_df, model_path))
    log.info("High-value model: %s", high_value.quality(train_df, predictions))
    return predictions.select(*TRIP_COLUMNS, "is_high_value", "probability")


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    horizon: Period = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast hourly pickups per zone over the horizon from past demand, calendar and weather."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips()
    readings = dataset.city_readings()
    predictions = materialize(
        forecast.forecast_zones(trips, readings, training, horizon)
    )
    log.info("Demand forecast: %s", forecast.errors(predictions))
    return predictions


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their daily demand profile."""
    return clusters.cluster_zones(
        clusters.build_daily_profiles(Dataset(spark, data_dir).trips())
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip's fare, duration and distance against comparable trips."""
    trips = materialize(
        Dataset(spark, data_dir).trips().select(*anomalies.SCORED_COLUMNS)
    )
    return anomalies.score(trips, anomalies.fit_baselines(trips))


def _split_at_cutoff(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_before_cutoff = F.col("pickup_time") < F.lit(cutoff)
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)
