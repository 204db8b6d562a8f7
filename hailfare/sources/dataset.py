"""Access to the folder of Parquet input tables used by the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from hailfare.sources.trips import RECORD_SCHEMA
from hailfare.sources.weather import DOCUMENT_SCHEMA, FILE_SCHEMA
from hailfare.storage.warehouse import Warehouse
from hailfare.transforms.trips import (
    is_clean,
    to_facts,
    to_trip_keys,
    to_trips,
    to_trips_by_time,
)
from hailfare.transforms.weather import to_readings

ZONE_SCHEMA = (
    StructType()
    .add("locationid", LongType())
    .add("borough", StringType())
    .add("zone_name", StringType())
)

SCHEMAS = {
    "raw_trips": RECORD_SCHEMA,
    "city_weather": DOCUMENT_SCHEMA,
    "weather_feed": DOCUMENT_SCHEMA,
    "weather_files": FILE_SCHEMA,
    "taxi_zones": ZONE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in ``SCHEMAS``, each a ``<name>.parquet`` file or folder under a common root."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def records(self) -> DataFrame:
        """Return all raw meter records."""
        return self.table("raw_trips")

    def trips(self) -> DataFrame:
        """Return deduplicated trips, keeping the first record of each."""
        return to_trips(self.records())

    def trips_by_time(self) -> DataFrame:
        """Return the same rows as ``trips``, with a bounded pickup time range per partition."""
        return to_trips_by_time(self.records())

    def trip_keys(self) -> DataFrame:
        """Return the vendor, pickup time and dropoff time of each trip."""
        return to_trip_keys(self.records())

    def clean_trips(self) -> DataFrame:
        """Filter to records with passengers and a distance, then keep the first for each trip."""
        return to_trips(self.records().filter(is_clean()))

    def facts(self) -> DataFrame:
        """Return all trips in the fact table's schema."""
        return to_facts(self.trips())

    def city_readings(self) -> DataFrame:
        """Return the weather readings for the city that the trips cover."""
        return to_readings(self.table("city_weather"))

    def feed_readings(self) -> DataFrame:
        """Return the weather readings for all other cities."""
        return to_readings(self.table("weather_feed"))

    def zones(self) -> DataFrame:
        """Return the zone lookup table, with the borough and name of each zone."""
        return self.table("taxi_zones")

    def new_warehouse(self) -> Warehouse:
        """Create an empty temporary warehouse."""
        return Warehouse.temporary(self.spark)
