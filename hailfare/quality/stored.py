"""Post-load data quality checks for warehouse tables.

Parquet does not enforce key constraints, so violations are detected here. An *error* means that a
job violated one of its guarantees. A *warning* means that it correctly loaded questionable input.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.errors import TableIntegrityError
from hailfare.functions.columns import sum_or_zero
from hailfare.functions.weather import KELVIN_THRESHOLD
from hailfare.models.refresh import TRIP_ENRICHED, TRIP_SUMMARY_PER_HOUR
from hailfare.operators.frames import union_all
from hailfare.quality.records import audit_join_fanout
from hailfare.storage.tables import DIM_WEATHER, FACT_TAXI_TRIPS, TAXI_DATA, TEXT_WIDTH
from hailfare.storage.warehouse import TableSpec, Warehouse
from hailfare.transforms.trips import hourly_pickups

log = logging.getLogger(__name__)

ERROR, WARNING = "error", "warning"

# Row-level checks for each table, as check name -> (severity, failure condition).
_ROW_CHECKS = (
    (TAXI_DATA, {"is_clean": (ERROR, "coalesce(trip_distance, 0) <= 0")}),
    (
        FACT_TAXI_TRIPS,
        {
            "duration_not_negative": (WARNING, "trip_duration < 0"),
            "payment_type_known": (WARNING, "payment_type IS NULL"),
        },
    ),
    (
        DIM_WEATHER,
        {
            "has_time": (WARNING, "timestamp IS NULL"),
            "temperature_in_celsius": (WARNING, f"temperature >= {KELVIN_THRESHOLD}"),
            "city_fits": (WARNING, f"length(city) > {TEXT_WIDTH}"),
        },
    ),
)


def check_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per check with its table, name, severity and failing row count."""

    def read_table(spec: TableSpec) -> DataFrame:
        return warehouse.table(spec).read()

    results = [
        _check_key(spec, read_table(spec)) for spec in (TAXI_DATA, FACT_TAXI_TRIPS)
    ]
    for spec, checks in _ROW_CHECKS:
        counts = {
            name: (level, F.count_if(F.expr(sql)))
            for name, (level, sql) in checks.items()
        }
        results.append(_summarize_checks(spec, read_table(spec), counts))

    expected = audit_join_fanout(read_table(FACT_TAXI_TRIPS), read_table(DIM_WEATHER))
    summary = read_table(TRIP_SUMMARY_PER_HOUR).withColumnRenamed(
        "pickup_hour", "hour_start"
    )
    results.append(
        _check_freshness(
            TRIP_ENRICHED, hourly_pickups(read_table(TRIP_ENRICHED)), expected
        )
    )
    results.append(_check_freshness(TRIP_SUMMARY_PER_HOUR, summary, expected))
    return union_all(results)


def validate_tables(warehouse: Warehouse) -> None:
    """Log every failed check, and raise ``TableIntegrityError`` if any has error severity."""
    errors = []
    for table, check, severity, row_count in (
        check_tables(warehouse).filter("failing_rows > 0").collect()
    ):
        log.warning("%d rows of %s fail %s", row_count, table, check)
        if severity == ERROR:
            errors.append(f"{table} fails {check}")
    if errors:
        raise TableIntegrityError("; ".join(errors))


def _check_key(spec: TableSpec, df: DataFrame) -> DataFrame:
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in spec.key))
    checks = {
        "key_complete": (ERROR, sum_or_zero(F.when(has_null, F.col("count")))),
        "key_unique": (ERROR, sum_or_zero(F.col("count") - 1)),
    }
    return _summarize_checks(spec, df.groupBy(*spec.key).count(), checks)


def _check_freshness(
    spec: TableSpec, actual: DataFrame, expected: DataFrame
) -> DataFrame:
    """Reconcile a model's hourly trip-weather pair counts against its current sources."""
    negated_actual = actual.select("hour_start", -F.col("trip_count"))
    signed_counts = expected.select("hour_start", "enriched_rows").union(negated_actual)
    diffs = signed_counts.groupBy("hour_start").agg(
        F.abs(F.sum("enriched_rows")).alias("miss")
    )
    return _summarize_checks(
        spec, diffs, {"matches_sources": (ERROR, sum_or_zero("miss"))}
    )


def _summarize_checks(
    spec: TableSpec, df: DataFrame, checks: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    outcomes = (
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(name).alias("check_name"),
            F.lit(severity).alias("severity"),
            failure_count.alias("failing_rows"),
        )
        for name, (severity, failure_count) in checks.items()
    )
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
