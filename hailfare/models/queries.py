"""Entry points that build each model from a dataset directory. Tables use temporary storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.functions.trips import METER_TIME_ZONE
from hailfare.functions.weather import is_late
from hailfare.models import incremental
from hailfare.operators.frames import count_rows_per_df, union_all
from hailfare.sources.dataset import Dataset
from hailfare.sources.trips import split_by_file_month
from hailfare.storage.database import Database
from hailfare.storage.scratch import materialize
from hailfare.storage.tables import DIM_WEATHER, FACT_TAXI_TRIPS
from hailfare.storage.warehouse import TableSpec


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary incrementally by monthly batch. Equivalent to a full refresh."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    readings = dataset.city_readings()
    for batch in split_by_file_month(dataset.records()).values():
        incremental.update_hourly_summary(batch, readings, warehouse)
    return warehouse.table(incremental.RUNNING_SUMMARY).read()


def late_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips with on-time weather, backfill late readings, and return the changed trips."""
    dataset = Dataset(spark, data_dir)
    table = dataset.new_warehouse().table(incremental.TRIP_WEATHER)
    readings = dataset.city_readings()
    on_time = readings.filter(~is_late())
    late = readings.filter(is_late())
    incremental.store_trip_weather(dataset.trip_keys(), on_time, table)
    return incremental.backfill_weather(on_time, late, table)


def _stored(dataset: Dataset, spec: TableSpec, rows: DataFrame) -> DataFrame:
    table = dataset.new_warehouse().table(spec)
    table.replace(rows)
    return table.read()
