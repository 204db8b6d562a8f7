"""Data quality repairs for weather readings, which the warehouse stores as received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import to_epoch_seconds
from hailfare.functions.weather import in_celsius
from hailfare.operators.dedup import first_per_key
from hailfare.operators.joins import broadcast_if_small

_REPAIRED_COLUMNS = ("city", "timestamp", "temperature", "weather_condition")


def repair_readings(readings: DataFrame) -> DataFrame:
    """Return one cleaned row per file, listing the changed columns in ``repairs``.

    City names that differ only in case or padding are normalized to the most frequent spelling.
    Kelvin is converted to Celsius and conditions are capitalized. Epoch-zero timestamps and blank
    strings become null.
    """
    city = _trim_to_null("city")
    deduplicated = (
        readings.select("file_name", *_REPAIRED_COLUMNS)
        .distinct()
        .withColumn("folded", F.lower(city))
    )
    spelling_counts = (
        deduplicated.dropna(subset="folded")
        .groupBy("folded", city.alias("spelling"))
        .count()
    )
    canonical_names = first_per_key(
        spelling_counts, ["folded"], [F.desc("count"), "spelling"]
    ).drop("count")

    repair_exprs = {
        "city": F.col("spelling"),
        "timestamp": F.when(to_epoch_seconds("timestamp") != 0, F.col("timestamp")),
        "temperature": in_celsius(),
        "weather_condition": _capitalise(_trim_to_null("weather_condition")),
    }
    changed_columns = (
        F.when(~value.eqNullSafe(F.col(name)), name)
        for name, value in repair_exprs.items()
    )
    return deduplicated.join(
        broadcast_if_small(canonical_names), "folded", "left"
    ).select(
        "file_name",
        *(value.alias(name) for name, value in repair_exprs.items()),
        F.concat_ws(",", *changed_columns).alias("repairs"),
    )


def _trim_to_null(name: str) -> Column:
    return F.nullif(F.trim(name), F.lit(""))


def _capitalise(text: Column) -> Column:
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))
