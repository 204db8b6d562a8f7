"""Column expressions that label weather readings. Conditions are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailfare.functions.clock import HOUR
from hailfare.functions.columns import ColumnOrName, column

# Weather service conditions that count as rain.
RAIN_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")

# Weather classes compared in reports; the first is the baseline.
WEATHER_CLASSES = ("Clear", "Rainy", "Snowy", "Other")
CLEAR, RAINY, SNOWY, OTHER = WEATHER_CLASSES

# Placeholder class for hours with no reading, used where a non-null value is required.
UNKNOWN = "Unknown"

# A reading is late when it is fetched more than this many seconds after it was observed.
LATE_AFTER_SECONDS = 2 * HOUR

# Used to infer the unit: air temperatures are always below this in Celsius and above it in kelvin.
KELVIN_THRESHOLD = 150
_FREEZING_KELVIN = 273.15


def is_rain(condition: ColumnOrName = "weather_condition") -> Column:
    """Return whether the condition counts as rain, or null for a null condition."""
    return column(condition).isin(*RAIN_CONDITIONS)


def weather_category(condition: ColumnOrName = "weather_condition") -> Column:
    """Map a condition to the warehouse's French label for clear, rainy/stormy or other."""
    return (
        F.when(is_rain(condition), "Pluvieux/Orageux")
        .when(column(condition) == "Clear", "Clair")
        .otherwise("Autre")
    )


def weather_class(condition: ColumnOrName = "weather_condition") -> Column:
    """Map a condition to a reporting class. Unlike ``weather_category``, this separates snow."""
    condition = column(condition)
    return (
        F.when(condition == "Clear", CLEAR)
        .when(is_rain(condition), RAINY)
        .when(condition == "Snow", SNOWY)
        .otherwise(OTHER)
    )


def wind_band(speed: ColumnOrName = "wind_speed") -> Column:
    """Bin a wind speed as light, moderate (5 to 10 m/s inclusive) or strong, preserving nulls."""
    speed = column(speed)
    return F.when(speed < 5, "<5").when(speed <= 10, "5-10").when(speed > 10, ">10")


def in_celsius(temperature: ColumnOrName = "temperature") -> Column:
    """Normalise a temperature to Celsius, converting values the service reported in kelvin."""
    temperature = column(temperature)
    return F.when(
        temperature >= KELVIN_THRESHOLD, temperature - _FREEZING_KELVIN
    ).otherwise(temperature)


def is_late(threshold_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Return whether a reading was fetched late. False if its observation time is null."""
    return F.expr(
        f"(fetched_at - timestamp > INTERVAL {threshold_seconds:d} SECONDS) IS TRUE"
    )
