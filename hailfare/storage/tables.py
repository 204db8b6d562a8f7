"""The four base tables of the warehouse."""

from hailfare.storage.warehouse import Grain, TableSpec
from hailfare.transforms.trips import RECORD_KEY, TRIP_KEY

# The width of free-text columns in a relational warehouse.
TEXT_WIDTH = 50

TRIP_KEY_COLUMNS = {
    "vendorid": "BIGINT",
    "pickup_time": "TIMESTAMP_NTZ",
    "dropoff_time": "TIMESTAMP_NTZ",
}

TAXI_DATA = TableSpec(
    "taxi_data",
    {
        "vendorid": "BIGINT",
        "tpep_pickup_datetime": "TIMESTAMP_NTZ",
        "tpep_dropoff_datetime": "TIMESTAMP_NTZ",
        "passenger_count": "INT",
        "trip_distance": "DOUBLE",
        "fare_amount": "DOUBLE",
        "tip_amount": "DOUBLE",
        "total_amount": "DOUBLE",
        "pickup_date": "DATE",
        "ingestion_timestamp": "TIMESTAMP",
    },
    key=RECORD_KEY,
    dated_by="tpep_pickup_datetime",
)

FACT_TAXI_TRIPS = TableSpec(
    "fact_taxi_trips",
    {
        **TRIP_KEY_COLUMNS,
        "trip_duration": "DOUBLE",
        "distance_bin": "VARCHAR(10)",
        "payment_type": "VARCHAR(20)",
        "tip_percent": "DOUBLE",
        "pickup_hour": "INT",
        "pickup_day_of_week": "INT",
        "pickup_zone": f"VARCHAR({TEXT_WIDTH})",
        "dropoff_zone": f"VARCHAR({TEXT_WIDTH})",
    },
    key=TRIP_KEY,
    dated_by="pickup_time",
)

# The weather tables allow text of any length, and a document read twice is not deduplicated.
# They are append-only, with a few dozen readings per city per day, so they are partitioned by month.
WEATHER_DATA = TableSpec(
    "weather_data",
    {
        "file_name": "STRING",
        "timestamp": "TIMESTAMP_NTZ",
        "temperature": "DOUBLE",
        "humidity": "DOUBLE",
        "pressure": "DOUBLE",
        "city": "STRING",
    },
    key=("file_name",),
    unique=False,
    dated_by="timestamp",
    grain=Grain.MONTH,
)

DIM_WEATHER = TableSpec(
    "dim_weather",
    {
        "file_name": "STRING",
        "timestamp": "TIMESTAMP_NTZ",
        "temperature": "DOUBLE",
        "humidity": "DOUBLE",
        "wind_speed": "DOUBLE",
        "weather_condition": "STRING",
        "weather_category": "VARCHAR(20)",
        "hour": "INT",
        "day_of_week": "INT",
        "city": "STRING",
    },
    key=("file_name",),
    unique=False,
    dated_by="timestamp",
    grain=Grain.MONTH,
)

BASE_TABLES = (TAXI_DATA, FACT_TAXI_TRIPS, WEATHER_DATA, DIM_WEATHER)
