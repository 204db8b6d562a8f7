"""Streaming jobs over fetched weather files, whose contents are still unparsed text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import seconds_between, start_of_hour
from hailfare.functions.weather import is_late
from hailfare.jobs.quarantine import validate_files
from hailfare.jobs.weather import load_weather
from hailfare.sources.weather import parse_files
from hailfare.storage.scratch import materialize_with_metrics
from hailfare.storage.tables import DIM_WEATHER, WEATHER_DATA
from hailfare.storage.warehouse import TableSpec, Warehouse, day_number
from hailfare.streaming.job import Input, StreamJob


class WeatherIngest(StreamJob):
    """Parses fetched files into ``weather_data`` and ``dim_weather``, each file exactly once."""

    inputs = (Input.FILES,)
    result_spec = DIM_WEATHER

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.observations = self.own(WEATHER_DATA)

    def prepare(self, weather_files_df: DataFrame) -> DataFrame:
        return parse_files(weather_files_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        load_weather(batch_df, self.warehouse, unchanging=True)


class FetchHealth(StreamJob):
    """Monitors the fetcher with hourly counts of fetched, invalid and stale files.

    A file counts toward the hour of its fetch timestamp, even if it arrives long after newer ones.
    """

    inputs = (Input.FILES,)
    result_spec = TableSpec(
        "fetch_health",
        {
            "fetch_hour": "TIMESTAMP_NTZ",
            "file_count": "BIGINT",
            "faulty_count": "BIGINT",
            "late_count": "BIGINT",
            "min_delay_seconds": "BIGINT",
        },
        dated_by="fetch_hour",
    )
    ledger_spec = TableSpec(
        "fetch_health_files",
        {
            "file_name": "STRING",
            "fetched_at": "TIMESTAMP_NTZ",
            "reason": "STRING",
            "is_late": "BOOLEAN",
            "delay_seconds": "BIGINT",
        },
        key=("file_name",),
        dated_by="fetched_at",
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.files = self.own(self.ledger_spec)

    def prepare(self, weather_files_df: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        latency_cols = {
            "is_late": is_valid & is_late(),
            "delay_seconds": F.when(
                is_valid, seconds_between("timestamp", "fetched_at")
            ),
        }
        return (
            validate_files(weather_files_df)
            .withColumns(latency_cols)
            .select(*self.ledger_spec.columns)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df, (days,) = materialize_with_metrics(
            batch_df, F.collect_set(day_number("fetched_at"))
        )
        self.files.append(self.files.unknown_among_few(validated_df, days), days)
        by_hour = self.files.read(days).groupBy(
            start_of_hour("fetched_at").alias("fetch_hour")
        )
        counts_df = by_hour.agg(
            F.count("*").alias("file_count"),
            F.count("reason").alias("faulty_count"),
            F.count_if("is_late").alias("late_count"),
            F.min("delay_seconds").alias("min_delay_seconds"),
        )
        self.result.replace_partitions(counts_df, days)
