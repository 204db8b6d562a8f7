"""Forecast hourly pickups per zone.

Most zones have too few trips to estimate weekday and weather effects, so the forecast is top-down:
a Poisson model predicts citywide demand, which is allocated to zones by their hour-of-day profile.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import hour_of_week
from hailfare.functions.trips import METER_TIME_ZONE
from hailfare.ml.fitting import fit_poisson_demand
from hailfare.storage.scratch import materialize
from hailfare.transforms.trips import hourly_pickups
from hailfare.transforms.weather import with_utc_weather_class

# Prior weight, in trips, for smoothing a zone's hourly share toward its overall share.
_PRIOR_TRIPS = 3


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def days(self) -> int:
        """Number of days in the period."""
        return (self.end - self.start).days

    def holds(self, time_col: str) -> Column:
        """Return whether a timestamp column falls within the period."""
        return (F.col(time_col) >= F.lit(self.start)) & (
            F.col(time_col) < F.lit(self.end)
        )

    def hours(self) -> Column:
        """Return an array with the start timestamp of each wall-clock hour in the period."""
        start_ts = F.lit(self.start).cast("timestamp_ntz")
        offsets = F.sequence(F.lit(0), F.lit(self.days * 24 - 1))
        return F.transform(
            offsets, lambda offset: F.timestamp_add("HOUR", offset, start_ts)
        )


def forecast_zones(
    trips: DataFrame,
    readings: DataFrame,
    training: Period,
    horizon: Period,
    trip_tz: str = METER_TIME_ZONE,
) -> DataFrame:
    """Return actual, baseline and predicted pickups per horizon hour and zone seen in training.

    The baseline is the zone's mean for that hour of day. The prediction uses the horizon's observed
    weather in place of a weather forecast, but does not use any trips from the horizon.
    """
    in_range = training.holds("pickup_time") | horizon.holds("pickup_time")
    valid_trips = trips.filter(in_range & F.col("pulocationid").isNotNull())
    counts = materialize(hourly_pickups(valid_trips, "pulocationid"))
    train_df = counts.filter(training.holds("hour_start")).withColumn(
        "hour", F.hour("hour_start")
    )

    def sum_train_trips(output_col: str, *group_cols: str) -> DataFrame:
        return train_df.groupBy(*group_cols).agg(F.sum("trip_count").alias(output_col))

    grid = (
        sum_train_trips("of_zone", "pulocationid")
        .withColumn(
            "zone_share", F.col("of_zone") / sum_train_trips("of_city").scalar()
        )
        .withColumn("hour_start", F.explode(horizon.hours()))
        .withColumn("hour", F.hour("hour_start"))
        .join(
            _forecast_city(train_df, readings, training, horizon, trip_tz), "hour_start"
        )
        .join(sum_train_trips("of_hour", "hour"), "hour", "left")
        .join(
            sum_train_trips("of_zone_hour", "pulocationid", "hour"),
            ["pulocationid", "hour"],
            "left",
        )
        .join(
            counts.filter(horizon.holds("hour_start")),
            ["pulocationid", "hour_start"],
            "left",
        )
        .fillna(0)
    )
    share = F.col("zone_share")
    hour_factor = (F.col("of_zone_hour") + _PRIOR_TRIPS) / (
        share * F.col("of_hour") + _PRIOR_TRIPS
    )
    return grid.select(
        "pulocationid",
        "hour_start",
        F.col("trip_count").alias("actual_trips"),
        (F.col("of_zone_hour") / training.days).alias("baseline_trips"),
        (F.col("city_trips") * share * hour_factor).alias("predicted_trips"),
    )


def errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the hourly RMSE of the model and baseline, at both zone and city level."""
    residuals = {
        "model": F.col("predicted_trips") - F.col("actual_trips"),
        "baseline": F.col("baseline_trips") - F.col("actual_trips"),
    }
    squared_errors = {
        f"{name}_zone_error": F.avg(resid**2) for name, resid in residuals.items()
    }
    squared_errors |= {
        f"{name}_city_error": F.sum(resid) ** 2 for name, resid in residuals.items()
    }
    agg_exprs = (value.alias(name) for name, value in squared_errors.items())
    hourly_errors = forecast.groupBy("hour_start").agg(*agg_exprs)
    return (
        hourly_errors.agg(*(F.sqrt(F.avg(name)).alias(name) for name in squared_errors))
        .first()
        .asDict()
    )


def _forecast_city(
    train_df: DataFrame,
    readings: DataFrame,
    training: Period,
    horizon: Period,
    trip_tz: str,
) -> DataFrame:
    """Forecast ``city_trips`` for each horizon hour. Training hours without trips count as zero."""

    def build_calendar(period: Period) -> DataFrame:
        hours = train_df.sparkSession.range(1).select(
            F.explode(period.hours()).alias("hour_start")
        )
        return with_utc_weather_class(hours, "hour_start", readings, trip_tz)

    totals = train_df.groupBy("hour_start").agg(F.sum("trip_count").alias("trip_count"))
    fit = fit_poisson_demand(
        build_calendar(training).join(totals, "hour_start", "left").fillna(0)
    )

    factors = (
        F.when(F.col("weather_class") == name, value)
        for name, value in fit.factors.items()
    )
    expected = F.lit(fit.rates)[hour_of_week("hour_start")] * F.coalesce(
        *factors, F.lit(1.0)
    )
    return build_calendar(horizon).select("hour_start", expected.alias("city_trips"))
