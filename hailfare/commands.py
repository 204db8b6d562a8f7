"""CLI commands. ``hailfare.cli`` generates each command's options from its parameters."""

import inspect
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from hailfare.catalogue import get_query_registry
from hailfare.jobs import clean as clean_job
from hailfare.jobs import publish as publish_job
from hailfare.jobs import quarantine, taxi_data, trip_fact, weather
from hailfare.models import incremental, refresh
from hailfare.plans import withdrawal
from hailfare.plans.monthly import MonthlyRun, require_complete_facts
from hailfare.plans.weather import run_weather
from hailfare.quality import stored
from hailfare.sources.gate import require_sound_delivery
from hailfare.sources.trips import FACT_COLUMNS, split_by_file_month, read_trip_files
from hailfare.sources.weather import read_weather_folder, read_weather_lines
from hailfare.storage import compaction
from hailfare.storage.database import Database
from hailfare.storage.tables import BASE_TABLES, DIM_WEATHER, FACT_TAXI_TRIPS
from hailfare.storage.warehouse import Warehouse
from hailfare.streaming.launch import JOBS, start_on_folders


def check_delivery(spark: SparkSession, input_path: str) -> None:
    """Validate that delivered trip files are readable, non-empty and have the required columns."""
    print(f"{input_path}: {require_sound_delivery(spark, input_path).row_count} rows")


def clean(
    spark: SparkSession, input_path: str, output_path: str, by_date: bool = False
) -> None:
    """Filter to trips with passengers and a distance, and write them to the processed folder."""
    clean_job.clean_trip_files(spark, input_path, output_path, by_date)


def backfill_month(
    spark: SparkSession, input_path: str, output_path: str, month: date
) -> None:
    """Clean one month's delivery and overwrite that month in the processed folder."""
    clean_job.backfill_month(read_trip_files(spark, input_path), output_path, month)


def load_taxi_data(warehouse: Warehouse, input_path: str) -> None:
    """Atomically insert new trips from a processed folder into taxi_data."""
    taxi_data.load_processed_folder(input_path, warehouse)


def append_months(warehouse: Warehouse, input_path: str) -> None:
    """Clean raw files and append new trips to taxi_data month by month, updating the load log."""
    for month, month_df in split_by_file_month(
        read_trip_files(warehouse.spark, input_path)
    ).items():
        taxi_data.append_month(month_df, month, warehouse)


def load_facts(
    warehouse: Warehouse, input_path: str, table: str = FACT_TAXI_TRIPS.name
) -> None:
    """Overwrite the fact table with trips from raw files."""
    trip_fact.reload_from_files(
        input_path, warehouse.table(replace(FACT_TAXI_TRIPS, name=table))
    )


def merge_corrections(warehouse: Warehouse, input_path: str) -> None:
    """Upsert raw files into fact_taxi_trips_latest, keeping the latest record for each trip."""
    raw_df = read_trip_files(warehouse.spark, input_path, FACT_COLUMNS)
    for month, month_df in split_by_file_month(raw_df).items():
        trip_fact.merge_corrections(
            month_df, month, warehouse.table(trip_fact.LATEST_FACTS)
        )


def load_weather(warehouse: Warehouse, weather_path: str) -> None:
    """Load new JSON files from a landing folder into weather_data and dim_weather."""
    weather.load_weather(weather_path, warehouse)


def load_weather_archive(warehouse: Warehouse, weather_path: str) -> None:
    """Like load-weather, but read JSON Lines input, which scales to millions of documents."""
    weather.load_weather(read_weather_lines(warehouse.spark, weather_path), warehouse)


def quarantine_weather(warehouse: Warehouse, weather_path: str) -> None:
    """Validate new JSON files in a landing folder, load valid readings and quarantine the rest."""
    quarantine.load_or_quarantine_files(
        read_weather_folder(warehouse.spark, weather_path), warehouse
    )


def refresh_models(warehouse: Warehouse) -> None:
    """Rebuild the staging views and the three models from the fact and weather tables."""
    require_complete_facts(warehouse)
    refresh.refresh_models(warehouse)


def update_summary(warehouse: Warehouse, input_path: str) -> None:
    """Incrementally update running_hourly_summary for the hours affected by a delivery."""
    raw_df = read_trip_files(warehouse.spark, input_path, FACT_COLUMNS)
    incremental.update_hourly_summary(
        raw_df, warehouse.table(DIM_WEATHER).read(), warehouse
    )


def monthly_run(
    warehouse: Warehouse,
    input_path: str,
    weather_path: str,
    processed_path: str,
    run_id: str,
) -> None:
    """Run all jobs and models in order. Pass the run ID of a failed run to resume it."""
    MonthlyRun(input_path, weather_path, processed_path, warehouse).run(run_id)


def weather_run(warehouse: Warehouse, weather_path: str) -> None:
    """Load new weather files and refresh the models using the stored trips."""
    run_weather(weather_path, warehouse)


def verify(warehouse: Warehouse) -> None:
    """Run integrity checks on the stored keys, values and models, and fail on any violation."""
    stored.validate_tables(warehouse)


def publish(warehouse: Warehouse) -> None:
    """Copy the tables and models to the database that spark.hailfare.jdbc.url names."""
    publish_job.publish(warehouse, Database.from_session(warehouse.spark))


def refresh_database_models(spark: SparkSession) -> None:
    """Rebuild the models in the JDBC database from its own fact and weather tables."""
    refresh.refresh_database_models(Database.from_session(spark))


def withdraw_delivery(
    warehouse: Warehouse, input_path: str, processed_path: str, month: date
) -> None:
    """Roll back a month's delivery from the processed folder, the trip tables and the models."""
    withdrawal.withdraw_delivery(month, input_path, processed_path, warehouse)


def compact(
    warehouse: Warehouse,
    job: str | None = None,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> None:
    """Compact small files in the base tables, or in the tables of a stopped streaming job."""
    tables = JOBS[job](warehouse).tables if job else map(warehouse.table, BASE_TABLES)
    for table in tables:
        compaction.compact(table, file_bytes)


def stream(
    warehouse: Warehouse,
    job: str,
    input_path: str | None = None,
    weather_path: str | None = None,
    every: str | None = None,
    batch_bytes: str | None = None,
) -> None:
    """Run a streaming job on the available files and stop, or keep it running with --every."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    stream_query = start_on_folders(
        JOBS[job](warehouse), input_path, weather_path, every, **options
    )
    stream_query.awaitTermination()


def query(
    spark: SparkSession, name: str, data_path: str, output_path: str | None = None
) -> None:
    """Run a registered query on a dataset folder; show the result or write it to a new folder."""
    result_df = get_query_registry()[name](spark, data_path)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def list_queries() -> None:
    """Print the name and description of each registered query."""
    for name, query_fn in get_query_registry().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = (
    check_delivery,
    clean,
    backfill_month,
    load_taxi_data,
    append_months,
    load_facts,
    merge_corrections,
    load_weather,
    load_weather_archive,
    quarantine_weather,
    refresh_models,
    update_summary,
    monthly_run,
    weather_run,
    verify,
    publish,
    refresh_database_models,
    withdraw_delivery,
    compact,
    stream,
    query,
    list_queries,
)
