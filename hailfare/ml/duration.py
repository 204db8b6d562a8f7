"""Predict trip duration from features available at pickup time.

Traffic and weather have a multiplicative effect on duration, so the label is log minutes.
Exponentiating the prediction estimates the median, which suits MAE. The model has two parts:

* a citywide regression on distance, hour, weekend and weather;
* a route table with each route's smoothed mean residual and typical distance, which is used to
  impute missing meter distances. Unseen routes fall back to the citywide typical distance.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import MINUTE
from hailfare.functions.trips import (
    METER_TIME_ZONE,
    duration_minutes,
    duration_seconds,
    has_plausible_distance,
    has_plausible_duration,
)
from hailfare.functions.weather import RAINY, SNOWY
from hailfare.operators.ordered import quantile, cumulative_value_counts
from hailfare.storage.scratch import cached
from hailfare.transforms.trips import ROUTE, TRIP_COLUMNS
from hailfare.transforms.weather import with_utc_weather_class

# Smoothing strength: a route with this many trips has its mean residual shrunk by half.
_ROUTE_PRIOR_TRIPS = 20

# Trips are pre-aggregated for the regression into distance buckets about two percent wide.
_LOG_DISTANCE_STEP = 0.02

_FEATURES = (
    "coalesce(log_distance, 0)",
    "coalesce(log_distance * log_distance, 0)",
    "log_distance IS NULL",
    f"weather_class = '{RAINY}'",
    f"weather_class = '{SNOWY}'",
    "weekend",
    *(f"hour = {hour}" for hour in range(24)),
)


def prepare_examples(
    trips: DataFrame, readings: DataFrame, trip_tz: str = METER_TIME_ZONE
) -> DataFrame:
    """Filter to trips with a plausible duration and add weather for ``train`` and ``predict``."""
    valid_trips = trips.filter(has_plausible_duration()).select(
        *TRIP_COLUMNS, *ROUTE, "trip_distance"
    )
    return with_utc_weather_class(valid_trips, "pickup_time", readings, trip_tz)


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the regression and route table, one aggregation each, and save them to a new path."""
    labelled = train_df.withColumns(
        {**_feature_columns(), "log_minutes": F.log(duration_minutes())}
    )
    distance_bucket = F.floor(F.col("log_distance") / _LOG_DISTANCE_STEP)
    aggregated = labelled.groupBy(
        distance_bucket, "hour", "weekend", "weather_class"
    ).agg(
        F.count("*").alias("trips"),
        F.avg("log_distance").alias("log_distance"),
        F.avg("log_minutes").alias("label"),
    )
    features = array_to_vector(
        F.array(*(F.expr(f"double({feature})") for feature in _FEATURES))
    )
    with cached(aggregated.withColumn("features", features)) as weighted:
        if weighted.isEmpty():
            raise ValueError("There are no trips to learn durations from")
        estimator = LinearRegression(weightCol="trips", solver="normal", regParam=1e-4)
        regression = estimator.fit(weighted)
    regression.save(f"{model_path}/regression")

    residual_sum = F.sum(F.col("log_minutes") - _predict_log_minutes(regression))
    with_distance = labelled.filter("log_distance IS NOT NULL")
    routes = with_distance.groupBy(*ROUTE).agg(
        (residual_sum / (F.count("*") + _ROUTE_PRIOR_TRIPS)).alias("departure"),
        F.avg("log_distance").alias("usual_log_distance"),
        F.count("*").alias("trips"),
    )
    routes.write.parquet(f"{model_path}/routes")


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_minutes`` using the saved model. Dropoff time is not required."""
    regression = LinearRegressionModel.load(f"{model_path}/regression")
    routes = trips.sparkSession.read.parquet(f"{model_path}/routes")
    enriched = trips.withColumns(_feature_columns()).join(routes, list(ROUTE), "left")
    city_log_distance = routes.selectExpr(
        "sum(usual_log_distance * trips) / sum(trips)"
    ).scalar()
    imputed_log_distance = F.coalesce(
        "log_distance", "usual_log_distance", city_log_distance
    )
    enriched = enriched.withColumn("log_distance", imputed_log_distance)
    minutes = F.exp(
        _predict_log_minutes(regression) + F.coalesce("departure", F.lit(0.0))
    )
    return enriched.select(*trips.columns, minutes.alias("predicted_minutes"))


def evaluate(train_df: DataFrame, predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in minutes of the model and a training-median baseline."""
    median = (
        cumulative_value_counts(train_df, [], duration_seconds())
        .select(quantile(0.5) / MINUTE)
        .scalar()
    )
    metrics = predictions.withColumn("median", median).agg(
        F.avg(F.abs(F.col("predicted_minutes") - duration_minutes())).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("median") - duration_minutes())).alias("baseline_error"),
    )
    return metrics.first().asDict()


def _feature_columns() -> dict[str, Column]:
    return {
        "log_distance": F.when(has_plausible_distance(), F.log1p("trip_distance")),
        "hour": F.hour("pickup_time"),
        "weekend": F.weekday("pickup_time") >= 5,
    }


def _predict_log_minutes(regression: LinearRegressionModel) -> Column:
    """Apply the regression as a column expression to avoid building a feature vector per row."""
    weights = zip(regression.coefficients.toArray().tolist(), _FEATURES, strict=True)
    terms = (f"{weight!r}D * double({feature})" for weight, feature in weights)
    return F.expr(" + ".join(terms)) + regression.intercept
