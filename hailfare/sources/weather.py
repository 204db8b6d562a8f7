"""Readers and parsers for fetched weather data.

A *file* is a ``(file_name, fetched_at, body)`` row with the body as raw text. A *document* is its
parsed form, which follows ``DOCUMENT_SCHEMA``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hailfare.functions.clock import from_seconds
from hailfare.functions.columns import built_once
from hailfare.functions.documents import parse_sealed, sole_object, typed
from hailfare.operators.frames import create_local_df
from hailfare.sources.landing import StreamSource, landing_reader, relative_file_path
from hailfare.storage import files

BODY_SCHEMA = (
    StructType()
    .add("dt", LongType())
    .add(
        "main",
        StructType()
        .add("temp", DoubleType())
        .add("humidity", DoubleType())
        .add("pressure", DoubleType()),
    )
    .add("wind", StructType().add("speed", DoubleType()))
    .add("weather", ArrayType(StructType().add("main", StringType())))
    .add("name", StringType())
)

_ORIGIN_SCHEMA = (
    StructType().add("file_name", StringType()).add("fetched_at", TimestampNTZType())
)
DOCUMENT_SCHEMA = StructType([*_ORIGIN_SCHEMA, *BODY_SCHEMA])
FILE_SCHEMA = StructType([*_ORIGIN_SCHEMA, StructField("body", StringType())])

_JSON_READ_OPTIONS = {"pathGlobFilter": "*.json"}


def read_weather_folder(
    spark: SparkSession, path: str, processed_files: DataFrame | None = None
) -> DataFrame:
    """Read the ``*.json`` files in a landing folder or glob as one row each, including empty files.

    ``file_name`` comes from ``relative_file_path``. Files whose ``file_name`` appears in
    ``processed_files`` are skipped without being opened.
    """
    if processed_files is None:
        text_df = spark.read.text(path, wholetext=True, **_JSON_READ_OPTIONS)
        return _to_file_rows(text_df, path).union(_empty_files(spark, path))

    listing = spark.read.format("binaryFile").load(path, **_JSON_READ_OPTIONS)
    all_files = listing.select(
        "path", relative_file_path(spark, path).alias("file_name")
    )
    new_paths = [
        row.path
        for row in all_files.join(processed_files, "file_name", "left_anti").collect()
    ]
    new_empty_files = _empty_files(spark, path).join(
        processed_files, "file_name", "left_anti"
    )
    return _to_file_rows(spark.read.text(new_paths, wholetext=True), path).union(
        new_empty_files
    )


def stream_weather_folder(
    spark: SparkSession, path: str, **options: str
) -> StreamSource:
    """Stream new ``*.json`` files from a folder. ``options`` are passed to Spark's file source.

    An empty file triggers a micro-batch but yields no row, so every batch includes all empty files.
    """
    text_df = landing_reader(spark, **options).text(
        path, wholetext=True, **_JSON_READ_OPTIONS
    )
    return StreamSource(
        _to_file_rows(text_df, path),
        lambda batch: batch.union(_empty_files(spark, path)),
    )


def read_weather_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from JSON Lines, where each line includes ``file_name`` and ``fetched_at``."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(path, mode="FAILFAST")


def is_blank() -> Column:
    """Return a predicate that is true when ``body`` is empty or contains only whitespace."""
    return ~F.col("body").rlike(r"(?U)\S")


def with_parsed_json(weather_files: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant column ``json``, null unless it is one complete object."""
    return (
        weather_files.withColumn("_sealed", parse_sealed(F.col("body")))
        .withColumn("json", sole_object(F.col("body"), F.col("_sealed")))
        .drop("_sealed")
    )


@built_once
def declared_members() -> dict[str, Column]:
    """Extract the ``BODY_SCHEMA`` fields from the column added by ``with_parsed_json``."""
    parsed = F.col("json")
    return {
        field.name: typed(parsed, f"$.{field.name}", field.dataType)
        for field in BODY_SCHEMA
    }


def parse_files(weather_files: DataFrame) -> DataFrame:
    """Parse each non-blank file into a document.

    If the body is not a complete JSON object, all parsed fields are null. A type mismatch nulls
    only the affected field. The output schema never depends on the file contents.
    """
    parsed = with_parsed_json(weather_files.filter(~is_blank()))
    return parsed.withColumns(declared_members()).select(*DOCUMENT_SCHEMA.names)


def _to_file_rows(text_df: DataFrame, path: str) -> DataFrame:
    return text_df.select(
        relative_file_path(text_df.sparkSession, path).alias("file_name"),
        from_seconds(F.unix_seconds("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        F.col("value").alias("body"),
    )


def _empty_files(spark: SparkSession, path: str) -> DataFrame:
    rows = [
        (uri, mtime)
        for pattern in (path, f"{path}/*.json")
        for uri, mtime in files.list_empty_files(spark, pattern)
        if uri.endswith(".json") and not files.name_of(uri).startswith(("_", "."))
    ]
    return create_local_df(spark, rows, "uri string, seconds bigint").select(
        relative_file_path(spark, path, "uri").alias("file_name"),
        from_seconds(F.col("seconds")).alias("fetched_at"),
        F.lit("").alias("body"),
    )
