"""Explanatory models for tip rates and the effect of weather on demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.trips import (
    CARD_PAYMENT,
    duration_minutes,
    has_plausible_distance,
    has_plausible_duration,
)
from hailfare.functions.weather import CLEAR, RAINY, SNOWY
from hailfare.ml.fitting import least_squares, fit_poisson_demand
from hailfare.operators.frames import create_local_df
from hailfare.transforms.trips import hourly_pickups
from hailfare.transforms.weather import hourly_weather_classes, join_pickup_hour


def fit_tip_coefficients(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Regress the tip, as a percentage of the fare, on minutes, distance, rain and snow.

    Only card payments are used, since cash tips are rarely recorded. Trips must also have a positive
    fare, a plausible distance and duration, and a weather reading for their pickup hour.
    """
    has_card_tip = (F.col("payment_type") == CARD_PAYMENT) & F.col(
        "tip_amount"
    ).isNotNull()
    is_valid = (
        (F.col("fare_amount") > 0) & has_plausible_distance() & has_plausible_duration()
    )
    features = {
        "duration": duration_minutes(),
        "distance": F.col("trip_distance"),
        "rainy": (F.col("weather_class") == RAINY).cast("double"),
        "snowy": (F.col("weather_class") == SNOWY).cast("double"),
    }
    tip_rate = 100 * F.col("tip_amount") / F.col("fare_amount")
    train_df = join_pickup_hour(
        trips.filter(has_card_tip & is_valid), hourly_weather_classes(readings), "inner"
    )
    fit = least_squares(
        train_df.withColumns({**features, "rate": tip_rate}), list(features), "rate"
    )

    rows = [(term, value, fit.rows) for term, value in fit.coefficients.items()]
    schema = "term string, coefficient double, trip_count bigint"
    return create_local_df(trips.sparkSession, rows, schema)


def fit_demand_factors(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate demand per weather class relative to clear, controlling for hour of week."""
    fit = fit_poisson_demand(
        hourly_pickups(trips).join(hourly_weather_classes(readings), "hour_start")
    )
    clear_factor = fit.factors.get(CLEAR)
    rows = [
        (
            name,
            fit.hours[name],
            fit.trips[name],
            factor / clear_factor if clear_factor else None,
        )
        for name, factor in fit.factors.items()
    ]
    schema = "weather_class string, hour_count bigint, trip_count bigint, demand_factor double"
    return create_local_df(trips.sparkSession, rows, schema)
