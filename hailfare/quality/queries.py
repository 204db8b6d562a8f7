"""Entry points that run each data quality audit on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hailfare.quality import (
    deliveries,
    drift,
    near_duplicates,
    records,
    refunds,
    repeats,
)
from hailfare.sources.dataset import Dataset


def trip_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw record keys that would violate the warehouse's primary key."""
    return repeats.find_key_violations(Dataset(spark, data_dir).records())


def dedup_trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per trip and file, flagging trips also present in an earlier file."""
    return repeats.deduplicate_per_file(Dataset(spark, data_dir).records())


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose last record differs from their first, and report the changed columns."""
    return repeats.find_corrections(Dataset(spark, data_dir).records())


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each pickup month after each subsequent delivery."""
    return deliveries.summarize_delivery_lag(Dataset(spark, data_dir).records())


def vendor_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a vendor's trip count is far below its baseline for that weekday."""
    return deliveries.detect_volume_drops(Dataset(spark, data_dir).records())


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faulty records by meter vendor, delivery month and fault type."""
    dataset = Dataset(spark, data_dir)
    return deliveries.count_vendor_faults(dataset.records(), dataset.zones())


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each monthly delivery to help spot anomalous months."""
    return records.profile_columns(Dataset(spark, data_dir).records())


def clean_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table, built from raw records, with the cleaned trips for each day."""
    return records.reconcile_clean_and_fact(Dataset(spark, data_dir).records())


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hours lack weather data and which would fan out in the enrichment join."""
    dataset = Dataset(spark, data_dir)
    return records.audit_join_fanout(dataset.trip_keys(), dataset.city_readings())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, if any."""
    return refunds.match_refunds(Dataset(spark, data_dir).records())


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips recorded several times a few seconds apart, which the primary key misses."""
    return near_duplicates.find_near_duplicate_groups(Dataset(spark, data_dir).trips())


def weather_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and types in the fetched weather files, and when each was seen."""
    return drift.detect_schema_drift(Dataset(spark, data_dir).table("weather_files"))
