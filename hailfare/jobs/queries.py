"""Queries that load a dataset folder into temporary storage and return the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.jobs import quarantine
from hailfare.sources.dataset import Dataset
from hailfare.sources.trips import REQUIRED_COLUMNS, split_by_file_month
from hailfare.sources.weather import parse_files
from hailfare.storage.database import Database
from hailfare.storage.scratch import materialize, create_scratch_folder
from hailfare.storage.tables import (
    DIM_WEATHER,
    FACT_TAXI_TRIPS,
    TAXI_DATA,
    WEATHER_DATA,
)
from hailfare.transforms.trips import TRIP_COLUMNS


def fact_database_reload(
    spark: SparkSession, data_dir: str, reloads: int = 2
) -> DataFrame:
    """Reload the fact table in a relational database, then read it back and aggregate it.

    See ``Database.from_session`` for how the database is selected.
    """
    database = Database.from_session(spark, or_embedded=True)
    facts_df = materialize(Dataset(spark, data_dir).facts())
    for _ in range(reloads):
        database.reload(FACT_TAXI_TRIPS, facts_df)
    stored_df = database.read(FACT_TAXI_TRIPS, view="database_fact_taxi_trips")
    return stored_df.groupBy("payment_type", "distance_bin").agg(
        F.count("*").alias("trip_count"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
        F.avg("trip_duration").alias("avg_trip_duration"),
    )


def weather_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined weather files with their failure reason and body length."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    quarantine.load_or_quarantine_files(dataset.table("weather_files"), warehouse)
    quarantined_df = warehouse.table(quarantine.QUARANTINE).read()
    body_length = F.length("body").cast("bigint")
    return quarantined_df.select(
        "file_name", "reason", body_length.alias("body_length")
    )
