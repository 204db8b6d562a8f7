"""Column expressions for per-trip metrics and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailfare.functions.clock import MINUTE, seconds_between
from hailfare.functions.columns import ColumnOrName, column, round_to_hundredths

# Maps taximeter payment codes to their warehouse labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT = 1

# Trips with a total amount above this threshold are high-value.
HIGH_VALUE_AMOUNT = 50

# Time zone in which the meters record pickup and dropoff times.
METER_TIME_ZONE = "America/New_York"


def duration_seconds() -> Column:
    """Return the trip duration in seconds, negative if the dropoff precedes the pickup."""
    return seconds_between("pickup_time", "dropoff_time")


def duration_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return duration_seconds() / MINUTE


def duration_band(minutes: ColumnOrName) -> Column:
    """Bin a duration as short, medium (10 to 40 minutes inclusive) or long."""
    minutes = column(minutes)
    return (
        F.when(minutes < 10, "<10")
        .when(minutes <= 40, "10-40")
        .when(minutes > 40, ">40")
    )


def distance_bin(distance: ColumnOrName) -> Column:
    """Bin a distance as <=2, <=5 or >5. By warehouse convention, nulls go in the last bin."""
    distance = column(distance)
    return (
        F.when(distance <= 2, "0-2 km").when(distance <= 5, "2-5 km").otherwise(">5 km")
    )


def payment_label(code: ColumnOrName) -> Column:
    """Map a payment code to its label, or null if the code is unmapped."""
    code = column(code)
    return F.coalesce(
        *(F.when(code == key, label) for key, label in PAYMENT_LABELS.items())
    )


def tip_percent(
    tip: ColumnOrName = "tip_amount", fare: ColumnOrName = "fare_amount"
) -> Column:
    """Return the tip as a percentage of the fare to two decimal places, or null for a zero fare."""
    return round_to_hundredths(F.try_divide(tip, fare) * 100)


def whole_passengers(count: ColumnOrName = "passenger_count") -> Column:
    """Truncate the passenger count to an integer, returning 0 for null and null on overflow."""
    return F.coalesce(column(count), F.lit(0.0)).try_cast("int")


def is_high_value(amount: ColumnOrName = "total_amount") -> Column:
    """Return whether the amount exceeds the high-value threshold, or null for a null amount."""
    return column(amount) > HIGH_VALUE_AMOUNT


def has_plausible_duration() -> Column:
    """Return whether the trip lasts 1 to 180 minutes, the range used for model training."""
    return duration_minutes().between(1, 180)


def has_plausible_distance() -> Column:
    """Return whether the trip distance is in (0, 100], or null for a null distance."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
