"""Rain exposure per trip.

Exposure is the cumulative rain time at dropoff minus the cumulative rain time at pickup. Both
prefix sums come from a calendar lookup table. This avoids a range join and keeps the cost per trip
constant, even when a bad timestamp makes a trip span years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import HOUR, MINUTE, date_of
from hailfare.functions.trips import duration_seconds
from hailfare.functions.weather import is_rain
from hailfare.operators.joins import broadcast_if_small
from hailfare.operators.ordered import running_total
from hailfare.transforms.trips import TRIP_COLUMNS
from hailfare.transforms.weather import latest_per_hour

_ENDPOINT_COLUMNS = ("pickup_time", "dropoff_time")


def compute_rain_exposure(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return trips that overlap rainy hours, with the seconds, hours and share of time in rain.

    The entire hour counts as rainy if its latest reading reports rain.
    """
    valid_trips = trips.filter("dropoff_time > pickup_time")
    calendar = broadcast_if_small(_build_rain_calendar(valid_trips, readings))
    for time_col in _ENDPOINT_COLUMNS:
        valid_trips = valid_trips.withColumn("day", date_of(time_col)).join(
            calendar, "day"
        )
        valid_trips = valid_trips.withColumn(
            f"rain_by_{time_col}", _cumulative_rain_seconds(time_col)
        ).drop(*calendar.columns)

    pickup_total, dropoff_total = (
        F.col(f"rain_by_{time_col}") for time_col in _ENDPOINT_COLUMNS
    )
    rain_seconds = dropoff_total - pickup_total
    # Rain is tracked in whole hours, so rounding outwards counts the rainy hours a trip overlaps.
    rainy_hours = F.ceil(dropoff_total / HOUR) - F.floor(pickup_total / HOUR)
    return valid_trips.filter(rain_seconds > 0).select(
        *TRIP_COLUMNS,
        rain_seconds.alias("rain_seconds"),
        rainy_hours.alias("rainy_hours"),
        (rain_seconds / duration_seconds()).alias("rain_share"),
    )


def _build_rain_calendar(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Build an hourly rain bitmask and prior rainy-hour count per rainy, pickup or dropoff day."""
    rainy_hours = latest_per_hour(readings).filter(is_rain())
    rain_bits = rainy_hours.selectExpr(
        "date(hour_start) day", "shiftleft(1, hour(hour_start)) bit"
    )
    date_pairs = trips.select(*map(date_of, _ENDPOINT_COLUMNS)).distinct()
    trip_dates = date_pairs.select(F.explode(F.array("*")), F.lit(0))
    daily_bitmasks = (
        rain_bits.union(trip_dates).groupBy("day").agg(F.bit_or("bit").alias("bits"))
    )
    daily_rain_hours = F.bit_count("bits")
    return running_total(
        daily_bitmasks, [], F.year("day"), ["day"], daily_rain_hours
    ).select(
        "day", "bits", (F.col("running_total") - daily_rain_hours).alias("hours_before")
    )


def _cumulative_rain_seconds(time_col: str) -> Column:
    """Return cumulative seconds of rain before ``time_col``, using the joined calendar row."""
    remaining_bits = F.expr(f"shiftright(bits, hour({time_col}))")
    full_hours = (
        F.col("hours_before") + F.bit_count("bits") - F.bit_count(remaining_bits)
    )
    seconds_into_hour = F.minute(time_col) * MINUTE + F.second(time_col)
    return full_hours * HOUR + remaining_bits.bitwiseAND(1) * seconds_into_hour
