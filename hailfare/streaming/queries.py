"""Queries that backfill streaming jobs from a dataset folder into temporary storage.

Historical data is replayed in several batches, and the job stops and resumes between them. Each
query returns its job's result table.
"""

from pyspark.sql import DataFrame, SparkSession
from hailfare.sources.dataset import Dataset
from hailfare.storage.warehouse import Warehouse
from hailfare.streaming import files, trips, weather
from hailfare.streaming.job import StreamJob
from hailfare.streaming.replay import ReplaySource, replay
from hailfare.transforms.trips import TRIP_COLUMNS


def stream_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated trip fact table from a stream of raw records."""
    dataset = Dataset(spark, data_dir)
    facts_df = _run_on_records(dataset, trips.TripFacts(dataset.new_warehouse()))
    measures = ("trip_duration", "distance_bin", "payment_type", "tip_percent")
    return facts_df.select(*TRIP_COLUMNS, *measures)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone over a one-hour window that slides every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    return _run_on_records(dataset, trips.ZoneDemand(dataset.new_warehouse()))


def stream_trip_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips by weather category and wind band from the trip and weather streams."""
    dataset = Dataset(spark, data_dir)
    job = trips.TripWeatherCounts(dataset.new_warehouse())
    return _run_on_records(
        dataset, job, ReplaySource(dataset.table("city_weather"), "fetched_at")
    )


def weather_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both weather tables from a stream of fetched files and join them on file name."""
    job = _replay_table(Dataset(spark, data_dir), "weather_files", files.WeatherIngest)
    observations_df = job.observations.read().drop("city")
    dimension_df = job.result.read().select(
        "file_name", "wind_speed", "weather_category", "city"
    )
    return observations_df.join(dimension_df, "file_name")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, invalid and stale weather files per hour, to detect a failing fetcher."""
    return _replay_table(
        Dataset(spark, data_dir), "weather_files", files.FetchHealth
    ).result.read()


def stream_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current weather from the live feed."""
    return _run_on_weather_feed(Dataset(spark, data_dir), weather.CurrentWeather)


def stream_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live weather feed by city and hour. Late readings are excluded but counted."""
    return _run_on_weather_feed(Dataset(spark, data_dir), weather.HourlyWeather)


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's rain readings, ending a session after a two-hour gap."""
    return _run_on_weather_feed(Dataset(spark, data_dir), weather.RainEpisodes)


def stream_weather_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each city's weather category, with one validity period per change."""
    return _run_on_weather_feed(Dataset(spark, data_dir), weather.WeatherHistory).drop(
        "settled"
    )


def _run_on_records(
    dataset: Dataset, job: trips.RecordJob, *extra_sources: ReplaySource
) -> DataFrame:
    replay(
        job,
        ReplaySource(dataset.records().select(*job.reads, "file_month"), "file_month"),
        *extra_sources
    )
    return job.result.read()


def _run_on_weather_feed(dataset: Dataset, job_type: type[StreamJob]) -> DataFrame:
    return _replay_table(dataset, "weather_feed", job_type).result.read()


def _replay_table(dataset: Dataset, table: str, job_type: type[StreamJob]) -> StreamJob:
    job = job_type(dataset.new_warehouse())
    replay(job, ReplaySource(dataset.table(table), "fetched_at"))
    return job
