"""Builders for small synthetic test data. Rows have typical defaults that can be overridden."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hailfare.sources.dataset import SCHEMAS
from hailfare.sources.trips import RECORD_SCHEMA
from hailfare.sources.weather import DOCUMENT_SCHEMA, FILE_SCHEMA

Time = datetime | str | None

NOON = datetime(2025, 1, 15, 12)

# Rows get increasing IDs so that delivery order matches creation order.
_id_counter = count()


def parse_timestamp(value: Time) -> datetime | None:
    """Parse an ISO timestamp string, returning other values unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def after(seconds: float, start: Time = NOON) -> datetime:
    """Return ``start`` plus the given number of seconds."""
    return parse_timestamp(start) + timedelta(seconds=seconds)


def record(pickup: Time = NOON, seconds: int | None = 600, **values) -> dict:
    """Build a meter record for a trip with the given duration in seconds."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": parse_timestamp(pickup),
        "tpep_dropoff_datetime": (
            None if seconds is None else after(seconds, pickup or NOON)
        ),
        "passenger_count": 1.0,
        "trip_distance": 3.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        "file_month": date(2025, 1, 1),
        "source_file": "tripdata_2025-01_900.parquet",
        "file_row": next(_id_counter),
        **values,
    }


def make_document(
    observed_at: Time = NOON,
    condition: str | None = "Clear",
    temp: float | None = 5.0,
    speed: float | None = 3.0,
    delay: float = 60,
    **values,
) -> dict:
    """Build a weather document fetched ``delay`` seconds after ``observed_at``."""
    return {
        "file_name": f"weather_test_{next(_id_counter):07}.json",
        "fetched_at": after(delay, observed_at or NOON),
        "dt": observed_at
        and int(parse_timestamp(observed_at).replace(tzinfo=UTC).timestamp()),
        "main": {"temp": temp, "humidity": 50.0, "pressure": 1000.0},
        "wind": {"speed": speed},
        "weather": [{"main": condition}],
        "name": "Testville",
        **values,
    }


def make_json_body(*args, **values) -> str:
    """Serialize a ``make_document`` result as JSON, excluding the file metadata."""
    payload = make_document(*args, **values)
    del payload["file_name"], payload["fetched_at"]
    return json.dumps(payload, indent=2)


def fetched_file(text: str, fetched_at: Time = NOON) -> dict:
    """Build a row for a fetched weather file with ``text`` as its body."""
    return {
        "file_name": f"{next(_id_counter):07}.json",
        "fetched_at": parse_timestamp(fetched_at),
        "body": text,
    }


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of meter records."""
    return spark.createDataFrame(_to_arrow_table(rows, RECORD_SCHEMA), RECORD_SCHEMA)


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of weather documents."""
    return spark.createDataFrame(
        _to_arrow_table(rows, DOCUMENT_SCHEMA), DOCUMENT_SCHEMA
    )


def make_weather_files_df(spark: SparkSession, *bodies: str) -> DataFrame:
    """Create a DataFrame of weather files whose names sort in the order of ``bodies``."""
    return spark.createDataFrame(
        _to_arrow_table(map(fetched_file, bodies), FILE_SCHEMA), FILE_SCHEMA
    )


def write_records(path: Path, *rows: dict, without: Iterable[str] = ()) -> str:
    """Write meter records to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, RECORD_SCHEMA).drop_columns(list(without)), path
    )
    return str(path)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land_weather(landing_dir: Path, *bodies: str) -> str:
    """Add JSON files to a landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for body in bodies:
        (landing_dir / f"weather_{next(_id_counter):07}.json").write_text(
            body, encoding="utf-8"
        )
    return str(landing_dir)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
