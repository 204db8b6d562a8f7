"""Audits for duplicate and incomplete keys in raw meter records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.trips import whole_passengers
from hailfare.operators.joins import broadcast_if_small
from hailfare.transforms.trips import (
    DELIVERY_ORDER,
    RECORD_KEY,
    ROUTE,
    TRIP_COLUMNS,
    TRIP_KEY,
    has_key,
    filter_keyed_records,
    rename_trip_columns,
)

AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")
CORRECTED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    *ROUTE,
    "payment_type",
    *AMOUNT_COLUMNS,
)


def find_key_violations(records: DataFrame) -> DataFrame:
    """Return the keys that would violate the primary key because of nulls or duplicates.

    ``file_count`` and ``amount_versions`` distinguish resent records from corrections.
    """
    by_key = _find_violation_candidates(records).groupBy(*RECORD_KEY)
    key_stats = by_key.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct(F.struct(*AMOUNT_COLUMNS)).alias("amount_versions"),
    )
    violation = F.when(~has_key(), "null_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    invalid_keys = rename_trip_columns(
        key_stats.withColumn("violation", violation).filter("violation IS NOT NULL")
    )
    return invalid_keys.select(
        *TRIP_COLUMNS, "violation", "row_count", "file_count", "amount_versions"
    )


def find_corrections(records: DataFrame) -> DataFrame:
    """Return the trips whose first and last records differ, with the columns that changed.

    For these trips, keep-first and keep-last deduplication give different results.
    """
    record = F.struct(*DELIVERY_ORDER, *CORRECTED_COLUMNS)
    by_trip = filter_keyed_records(_find_violation_candidates(records)).groupBy(
        *TRIP_COLUMNS
    )
    trips = by_trip.agg(F.min(record).alias("old"), F.max(record).alias("new"))
    changed = (
        F.when(~F.expr(f"old.{name} <=> new.{name}"), name)
        for name in CORRECTED_COLUMNS
    )
    return trips.select(
        *TRIP_COLUMNS,
        F.concat_ws(",", *changed).alias("changed_columns"),
        F.col("old.total_amount").alias("first_total"),
        F.col("new.total_amount").alias("last_total"),
        F.col("new.source_file").alias("last_file"),
    ).filter("changed_columns <> ''")


def deduplicate_per_file(records: DataFrame) -> DataFrame:
    """Keep the first record per key in each file, and flag keys seen in an earlier file.

    The flagged rows would fail a load that only deduplicates within each file.
    """
    by_file_and_key = rename_trip_columns(records).groupBy("source_file", *TRIP_COLUMNS)
    first_records = by_file_and_key.agg(
        F.min("file_row").alias("file_row"),
        F.min_by(whole_passengers(), "file_row").alias("passenger_count"),
        F.min_by("total_amount", "file_row").alias("total_amount"),
        F.count("*").alias("copies"),
    )
    # Each window partition has one row per file, even if a stuck meter sent the key many times.
    file_rank = F.row_number().over(
        Window.partitionBy(*TRIP_KEY).orderBy("source_file")
    )
    return first_records.withColumn("in_earlier_file", file_rank > 1)


def _find_violation_candidates(records: DataFrame) -> DataFrame:
    """Return all records with an incomplete or duplicate key, plus any hash collisions.

    Most keys are valid. Counting by key hash finds the rest and shuffles only two numbers per row.
    """
    hashed = records.withColumn("key_hash", F.xxhash64(*RECORD_KEY))
    is_suspect = (F.count("*") > 1) | F.bool_or(~has_key())
    hashes = (
        hashed.groupBy("key_hash")
        .agg(is_suspect.alias("is_suspect"))
        .filter("is_suspect")
    )
    return hashed.join(
        broadcast_if_small(hashes.select("key_hash")), "key_hash", "left_semi"
    )
