"""Launch streaming jobs on the landing folders for trip and weather files."""

from pyspark.sql.streaming import StreamingQuery

from hailfare.sources.landing import StreamSource
from hailfare.sources.trips import ORIGIN_COLUMNS, REQUIRED_COLUMNS, stream_trip_files
from hailfare.sources.weather import parse_files, stream_weather_folder
from hailfare.streaming import files, trips, weather
from hailfare.streaming.job import Input, StreamJob

JOBS: dict[str, type[StreamJob]] = {
    "trip-facts": trips.TripFacts,
    "hourly-summary": trips.HourlySummary,
    "daily-peaks": trips.DailyPeaks,
    "zone-demand": trips.ZoneDemand,
    "trip-weather-counts": trips.TripWeatherCounts,
    "weather-ingest": files.WeatherIngest,
    "fetch-health": files.FetchHealth,
    "current-weather": weather.CurrentWeather,
    "hourly-weather": weather.HourlyWeather,
    "rain-episodes": weather.RainEpisodes,
    "weather-history": weather.WeatherHistory,
}


def start_on_folders(
    job: StreamJob,
    trips_path: str | None = None,
    weather_path: str | None = None,
    every: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start or resume a job on its input folders. ``options`` are passed to Spark's file source."""
    spark = job.warehouse.spark

    def create_source(input_type: Input) -> StreamSource:
        path = trips_path if input_type is Input.RECORDS else weather_path
        if path is None:
            raise ValueError(
                f"{type(job).__name__} needs a folder of {input_type.value}"
            )
        if input_type is Input.RECORDS:
            required_cols = {*REQUIRED_COLUMNS, *job.reads}.difference(ORIGIN_COLUMNS)
            return stream_trip_files(spark, path, sorted(required_cols), **options)
        source = stream_weather_folder(spark, path, **options)
        return (
            StreamSource(source.arrivals, parse_files)
            if input_type is Input.DOCUMENTS
            else source
        )

    return job.start(*map(create_source, job.inputs), every=every)
