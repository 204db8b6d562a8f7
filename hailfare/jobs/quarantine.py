"""Quarantine fetched weather files that cannot be loaded into strictly typed columns."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.documents import is_given, is_object
from hailfare.sources.weather import declared_members, is_blank, with_parsed_json
from hailfare.storage.scratch import cached
from hailfare.storage.tables import DIM_WEATHER, TEXT_WIDTH
from hailfare.storage.warehouse import TableSpec, Warehouse
from hailfare.transforms.weather import to_readings

# When present, typed fields must match their declared type and object fields must be JSON objects.
_NUMERIC_FIELDS = ("dt", "main.temp", "main.humidity", "main.pressure", "wind.speed")
_TYPED_FIELDS = (*_NUMERIC_FIELDS, "weather", "name")
_OBJECT_FIELDS = ("main", "wind", "weather[0]")

QUARANTINE = TableSpec(
    "weather_quarantine",
    {
        "file_name": "STRING",
        "fetched_at": "TIMESTAMP_NTZ",
        "reason": "STRING",
        "body": "STRING",
    },
    key=("file_name",),
)

VALID_READINGS = TableSpec(
    "weather_sound_readings",
    {
        **DIM_WEATHER.columns,
        "pressure": "DOUBLE",
        "weather_condition": f"VARCHAR({TEXT_WIDTH})",
        "city": f"VARCHAR({TEXT_WIDTH})",
    },
    key=("file_name",),
)


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return one reading per file, with the failure ``reason`` and raw ``body`` for invalid files.

    The reason is the first match among ``blank``, ``unreadable`` (not a single complete JSON
    object), ``wrong_type``, ``no_time`` and ``too_long`` (city or primary condition).
    """
    parsed_df = with_parsed_json(files_df).withColumns(declared_members())
    json_col = F.col("json")
    condition = F.get("weather.main", 0)
    max_text_length = F.greatest(F.length("name"), F.length(condition))
    fields = {path: F.col(path) for path in _TYPED_FIELDS} | {
        "weather[0].main": condition
    }
    checks = {path: value.isNotNull() for path, value in fields.items()}
    checks |= {path: is_object(json_col, f"$.{path}") for path in _OBJECT_FIELDS}
    type_errors = (
        ~is_valid & is_given(json_col, f"$.{path}") for path, is_valid in checks.items()
    )
    reason = (
        F.when(is_blank(), "blank")
        .when(json_col.isNull(), "unreadable")
        .when(reduce(or_, type_errors), "wrong_type")
        .when(F.col("dt").isNull(), "no_time")
        .when(max_text_length > TEXT_WIDTH, "too_long")
    )
    validated_df = parsed_df.withColumn("reason", reason)
    validated_df = validated_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )
    return to_readings(validated_df, "reason", "body")


def load_or_quarantine_files(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Route each new file to exactly one table: quarantine or valid readings."""
    with cached(validate_files(files_df)) as validated_df:
        warehouse.table(QUARANTINE).insert_new(
            validated_df.filter("reason IS NOT NULL")
        )
        warehouse.table(VALID_READINGS).insert_new(
            validated_df.filter("reason IS NULL")
        )
