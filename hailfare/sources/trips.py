"""Readers for trip files that handle month-to-month schema drift in column names and types."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from hailfare.errors import DeliveryError
from hailfare.operators.frames import conform_to_schema, missing_columns, union_all
from hailfare.session import run_concurrently
from hailfare.sources.landing import StreamSource, landing_reader, relative_file_path
from hailfare.storage import files

RECORD_SCHEMA = (
    StructType()
    .add("vendorid", LongType())
    .add("tpep_pickup_datetime", TimestampNTZType())
    .add("tpep_dropoff_datetime", TimestampNTZType())
    .add("passenger_count", DoubleType())
    .add("trip_distance", DoubleType())
    .add("ratecodeid", DoubleType())
    .add("store_and_fwd_flag", StringType())
    .add("pulocationid", LongType())
    .add("dolocationid", LongType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra", DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("total_amount", DoubleType())
    .add("file_month", DateType())
    .add("source_file", StringType())
    .add("file_row", LongType())
)

# Columns required in every delivery, and columns required to load the fact table.
REQUIRED_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
FACT_COLUMNS = (*REQUIRED_COLUMNS, "payment_type", "pulocationid", "dolocationid")

# Lineage columns, which are optional in the source files.
ORIGIN_COLUMNS = ("file_month", "source_file", "file_row")

# Paths grouped by schema, as (schema, paths) pairs.
Layouts = list[tuple[StructType, list[str]]]

# Exceptions that Spark raises when it cannot open or decode a file.
READ_ERRORS = (PySparkException, Py4JJavaError)

# All part files from one Spark write have the same UUID in their names.
_PART_FILE_PATTERN = re.compile(r"part-\d+-(?P<write_id>[0-9a-f-]{36})")
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_MONTH_PATTERN = r"(?<![0-9a-f-])\d{4}-\d{2}(?![0-9a-f])"


def read_trip_files(
    spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Read a file, folder or glob of trip files into one DataFrame with ``RECORD_SCHEMA``.

    Files with the same schema share a scan. Missing lineage columns are derived: ``source_file``
    from ``relative_file_path``, ``file_row`` from the row index, and ``file_month`` from the file
    name, falling back to the file's modification time.
    """
    return _read_layouts(spark, find_layouts(spark, path), path, required)


def stream_trip_files(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    **options: str,
) -> StreamSource:
    """Stream new trip files, validating and conforming each micro-batch like ``read_trip_files``.

    Only the file paths are streamed. ``options`` are passed to Spark's file source.
    """

    def load_batch(batch: DataFrame) -> DataFrame:
        layouts = _group_by_schema(spark, [row.path for row in batch.collect()])
        if not layouts:
            return conform_to_schema(batch, RECORD_SCHEMA)
        return _read_layouts(spark, layouts, path, required)

    reader = (
        landing_reader(spark, **options).format("binaryFile").schema(_LISTING_SCHEMA)
    )
    return StreamSource(
        reader.load(path, recursiveFileLookup=True).select("path"), load_batch
    )


def split_by_file_month(records: DataFrame) -> dict[date, DataFrame]:
    """Split records into one DataFrame per ``file_month``, in chronological order."""
    months = sorted(
        month for (month,) in records.select("file_month").distinct().collect()
    )
    return {month: records.filter(F.col("file_month") == month) for month in months}


def find_deliveries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield paths and globs that each have a single schema, which one footer is enough to infer.

    Each is a single file, the part files of one Spark write, or a Hive-style partitioned folder.
    """
    for match, is_folder in files.list_visible_paths(spark, path):
        yield from _list_deliveries(spark, match) if is_folder else [match]


def find_layouts(spark: SparkSession, path: str) -> Layouts:
    """Find the deliveries under a path and group them by schema."""
    deliveries = list(find_deliveries(spark, path))
    if not deliveries:
        raise DeliveryError(f"{path} is unreadable: no file was found")
    return _group_by_schema(spark, deliveries)


def _group_by_schema(spark: SparkSession, deliveries: list[str]) -> Layouts:
    def infer_schema(delivery: str) -> StructType:
        try:
            return spark.read.parquet(delivery).schema
        except READ_ERRORS as error:
            raise DeliveryError(f"{delivery} is unreadable as Parquet") from error

    paths_by_schema = defaultdict(list)
    schemas = run_concurrently(
        spark, *(partial(infer_schema, delivery) for delivery in deliveries)
    )
    for schema, delivery in zip(schemas, deliveries, strict=True):
        paths_by_schema[schema].append(delivery)
    return list(paths_by_schema.items())


def _read_layouts(
    spark: SparkSession, layouts: Layouts, path: str, required: Sequence[str]
) -> DataFrame:
    scans = []
    for schema, paths in layouts:
        if missing := missing_columns(schema.names, required):
            raise DeliveryError(f"{paths[0]} is missing columns: {', '.join(missing)}")
        df = spark.read.schema(schema).parquet(*paths)
        if missing_lineage := missing_columns(schema.names, ORIGIN_COLUMNS):
            lineage_columns = _origin_columns(spark, path)
            df = df.withColumns(
                {name: lineage_columns[name] for name in missing_lineage}
            )
        scans.append(conform_to_schema(df, RECORD_SCHEMA))
    return union_all(scans)


def _list_deliveries(spark: SparkSession, folder: str) -> Iterator[str]:
    entries = files.list_visible_paths(spark, f"{folder}/*")
    if any(is_folder and "=" in files.name_of(path) for path, is_folder in entries):
        yield folder
        return
    write_ids = set()
    for path, is_folder in entries:
        if is_folder:
            yield from _list_deliveries(spark, path)
        elif part_match := _PART_FILE_PATTERN.match(files.name_of(path)):
            write_ids.add(part_match["write_id"])
        else:
            yield path
    yield from (f"{folder}/part-*-{write_id}*" for write_id in sorted(write_ids))


def _origin_columns(spark: SparkSession, path: str) -> dict[str, Column]:
    """Derive the lineage columns from the source file's name and metadata."""
    file_name = F.col("_metadata.file_name")
    month_from_name = F.concat(
        F.regexp_substr(file_name, F.lit(_FILE_MONTH_PATTERN)), F.lit("-01")
    )
    modification_month = F.trunc("_metadata.file_modification_time", "month")
    return {
        "source_file": relative_file_path(spark, path),
        "file_row": F.col("_metadata.row_index"),
        "file_month": F.coalesce(month_from_name.try_cast("date"), modification_month),
    }
