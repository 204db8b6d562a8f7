"""Roll back a faulty delivery from all outputs of the monthly pipeline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.jobs import clean, taxi_data
from hailfare.models.refresh import refresh_outdated
from hailfare.operators.joins import Sieve, build_key_filter
from hailfare.plans.monthly import MonthlyRun, require_complete_facts
from hailfare.plans.steps import StepLog
from hailfare.sources.trips import FACT_COLUMNS, ORIGIN_COLUMNS, read_trip_files
from hailfare.storage.scratch import materialize
from hailfare.storage.tables import FACT_TAXI_TRIPS, TAXI_DATA
from hailfare.storage.warehouse import Warehouse, day_number, collect_day_numbers
from hailfare.transforms.trips import (
    RECORD_KEY,
    TRIP_COLUMNS,
    TRIP_KEY,
    has_key,
    to_facts,
    to_trips,
    rename_trip_columns,
)

_STEP = "withdraw_delivery"


def withdraw_delivery(
    month: date, trips_path: str, processed_path: str, warehouse: Warehouse
) -> DataFrame:
    """Update all outputs as if the records of one ``file_month`` had never been delivered.

    A trip that also appears in other deliveries falls back to their first record and keeps its
    load time. Months withdrawn since the last monthly run are not used as fallbacks. Only days with
    changed trips are rewritten. Every step is idempotent, so a rerun completes a failed withdrawal.

    Returns the fact trips whose first record was withdrawn, with an ``is_replaced`` flag.
    """
    require_complete_facts(warehouse)
    spark = warehouse.spark
    step_log = StepLog(warehouse)
    run_id = month.isoformat()
    prior_withdrawals = step_log.runs_since(_STEP, MonthlyRun.reload_facts.__name__) - {
        run_id
    }
    records = read_trip_files(spark, trips_path, FACT_COLUMNS)
    records = records.filter(
        ~F.col("file_month").isin([*map(date.fromisoformat, prior_withdrawals)])
    )

    is_withdrawn = F.col("file_month") == month
    keyed_records = records.filter(has_key()).select(*FACT_COLUMNS, *ORIGIN_COLUMNS)
    key_filter = _build_withdrawal_filter(keyed_records, is_withdrawn)
    candidates = materialize(key_filter.near(keyed_records))
    keys = candidates.filter(is_withdrawn).select(*RECORD_KEY)
    days = collect_day_numbers(keys, "tpep_pickup_datetime")

    clean.backfill_month(records.limit(0), processed_path, month)
    processed = key_filter.near(clean.read_processed(spark, processed_path))
    warehouse.table(TAXI_DATA).withdraw(
        keys, taxi_data.first_trips(processed), days, key_filter
    )

    remaining = to_facts(to_trips(candidates.filter(~is_withdrawn)))
    matched = warehouse.table(FACT_TAXI_TRIPS).withdraw(
        rename_trip_columns(keys), remaining, days, key_filter
    )

    refresh_outdated(warehouse)
    step_log.record(run_id, _STEP)

    changed_trips = (
        to_trips(candidates).filter(is_withdrawn).join(matched, list(TRIP_KEY))
    )
    return changed_trips.select(*TRIP_COLUMNS, "is_replaced").fillna(False)


def _build_withdrawal_filter(records: DataFrame, is_withdrawn: Column) -> Sieve:
    """Build one key filter for the records and their downstream tables, counting in one scan."""
    day_col = day_number("tpep_pickup_datetime")
    counts = (
        records.groupBy(day_col).agg(F.count_if(is_withdrawn), F.count("*")).collect()
    )
    key_counts = {day: withdrawn for day, withdrawn, _ in counts if withdrawn}
    row_counts = {day: total for day, _, total in counts}
    return build_key_filter(
        records.filter(is_withdrawn),
        records,
        RECORD_KEY,
        day_col,
        key_counts,
        row_counts,
    )
