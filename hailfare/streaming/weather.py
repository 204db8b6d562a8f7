"""Streaming jobs over weather documents from multiple cities."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.weather import is_late, is_rain
from hailfare.operators.dedup import first_per_key
from hailfare.operators.joins import broadcast_if_small, materialize_lookup
from hailfare.session import run_concurrently
from hailfare.storage.scratch import materialize
from hailfare.storage.warehouse import (
    Table,
    TableSpec,
    Warehouse,
    day_number,
    collect_day_numbers,
)
from hailfare.streaming.job import Input, StreamJob
from hailfare.transforms.weather import (
    filter_with_city_and_time,
    to_readings,
    with_hour,
)
from hailfare.weather import periods

_LEDGER_COLUMNS = {
    "file_name": "STRING",
    "fetched_at": "TIMESTAMP_NTZ",
    "city": "STRING",
    "timestamp": "TIMESTAMP_NTZ",
    "temperature": "DOUBLE",
    "wind_speed": "DOUBLE",
    "weather_condition": "STRING",
}


def _ledger_spec(name: str) -> TableSpec:
    return TableSpec(name, _LEDGER_COLUMNS, key=("file_name",), dated_by="timestamp")


def _to_ledger_rows(documents: DataFrame) -> DataFrame:
    return filter_with_city_and_time(to_readings(documents)).select(*_LEDGER_COLUMNS)


def _read_city_rows(table: Table, cities: DataFrame) -> DataFrame:
    """Read the given cities' rows from a table bucketed by city, scanning only their buckets."""
    cities, lookup = materialize_lookup(cities.select("city").distinct())
    buckets = [
        bucket for (bucket,) in cities.select(table.spec.place()).distinct().collect()
    ]
    return table.read(buckets).join(lookup, "city", "left_semi")


class CurrentWeather(StreamJob):
    """Upserts each city's latest reading, ignoring older ones. The result is its only state."""

    inputs = (Input.DOCUMENTS,)
    result_spec = TableSpec(
        "current_weather",
        {
            "city": "STRING",
            "observed_at": "TIMESTAMP_NTZ",
            "file_name": "STRING",
            "temperature": "DOUBLE",
            "wind_speed": "DOUBLE",
            "weather_category": "VARCHAR(20)",
        },
        key=("city",),
        hashed_by="city",
    )

    def prepare(self, documents: DataFrame) -> DataFrame:
        readings = filter_with_city_and_time(to_readings(documents)).withColumnRenamed(
            "timestamp", "observed_at"
        )
        return readings.select(*self.result_spec.columns)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._newest(batch)
        existing = _read_city_rows(self.result, batch)
        self.result.swap(existing, self._newest(existing.unionByName(incoming)))

    @staticmethod
    def _newest(readings: DataFrame) -> DataFrame:
        return first_per_key(
            readings, ["city"], [F.desc("observed_at"), F.desc("file_name")]
        )


class HourlyWeather(StreamJob):
    """Aggregates readings by city and hour.

    Late readings go to a side table. They are counted but excluded from the other aggregates.
    """

    inputs = (Input.DOCUMENTS,)
    result_spec = TableSpec(
        "hourly_weather",
        {
            "city": "STRING",
            "weather_hour": "TIMESTAMP_NTZ",
            "on_time_count": "BIGINT",
            "late_count": "BIGINT",
            "avg_temperature": "DOUBLE",
            "max_wind_speed": "DOUBLE",
        },
        dated_by="weather_hour",
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.on_time = self.own(_ledger_spec("on_time_readings"))
        self.late = self.own(_ledger_spec("late_readings"))

    def prepare(self, documents: DataFrame) -> DataFrame:
        return _to_ledger_rows(documents)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_day_numbers(batch, "timestamp")
        arrived_late = is_late()
        run_concurrently(
            batch.sparkSession,
            lambda: self.on_time.insert_new(
                batch.filter(~arrived_late).distinct(), days
            ),
            lambda: self.late.insert_new(batch.filter(arrived_late).distinct(), days),
        )

        late_readings = self.late.read(days).drop("temperature", "wind_speed")
        readings = with_hour(
            self.on_time.read(days).unionByName(late_readings, allowMissingColumns=True)
        )
        hourly_stats = readings.groupBy(
            "city", F.col("hour_start").alias("weather_hour")
        ).agg(
            F.count_if(~arrived_late).alias("on_time_count"),
            F.count_if(arrived_late).alias("late_count"),
            F.avg("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        self.result.replace_partitions(hourly_stats)


class CityTimeline(StreamJob):
    """Maintains each city's consecutive periods, which late readings may split or merge.

    Alongside the readings ledger, it stores daily segments and a ``calendar`` index of the last
    period start per city and day. A reading cannot change the start of an earlier period, so a
    batch rebuilds segments only for its cities and days, then merges them from the last period
    start before those days onward. Older partitions are never scanned.
    """

    inputs = (Input.DOCUMENTS,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        name = self.result_spec.name
        self.readings = self.own(_ledger_spec(f"{name}_readings"))
        self.pieces = self.own(replace(self.result_spec, name=f"{name}_pieces"))
        columns = {"city": "STRING", "day": "BIGINT", "last_start": "TIMESTAMP_NTZ"}
        calendar_spec = TableSpec(
            f"{name}_calendar", columns, key=("city", "day"), hashed_by="city"
        )
        self.calendar = self.own(calendar_spec)

    @abstractmethod
    def pieces_of(self, readings: DataFrame) -> DataFrame:
        """Build segments from full days of readings."""

    @abstractmethod
    def rejoin(self, segments: DataFrame, boundary_periods: DataFrame) -> DataFrame:
        """Merge segments into periods.

        Each city's segments start where its row in ``boundary_periods`` starts, or at the
        beginning of its history if it has no such row.
        """

    def prepare(self, documents: DataFrame) -> DataFrame:
        return _to_ledger_rows(documents)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        start_column, days = self.result_spec.dated_by, collect_day_numbers(
            batch, "timestamp"
        )
        city_days = batch.select("city", day_number("timestamp").alias("day"))
        affected_days, lookup = materialize_lookup(city_days.distinct())
        self.readings.append(
            self.readings.unknown_among_few(batch.distinct(), days), days
        )
        readings = self.readings.read(days).join(lookup, "city", "left_semi")
        self.pieces.replace_groups(
            self.pieces_of(readings), lookup.select("city"), days
        )

        entries = materialize(self._reopened_days(affected_days))
        days = [day for (day,) in entries.select("day").distinct().collect()]
        lower_bounds = broadcast_if_small(entries.select("city", "since").distinct())
        existing, segments = (
            table.read(days)
            .join(lower_bounds, "city")
            .filter(f"since IS NULL OR {start_column} >= since")
            for table in (self.result, self.pieces)
        )
        merged = materialize(
            self.rejoin(
                segments.drop("since"), existing.filter(f"{start_column} = since")
            )
        )
        self.result.swap(existing, merged)

        by_start_day = merged.groupBy("city", day_number(start_column).alias("day"))
        updated_entries = entries.select("city", "day").join(
            by_start_day.agg(F.max(start_column).alias("last_start")),
            ["city", "day"],
            "left",
        )
        self.calendar.swap(entries.filter("is_stored"), updated_entries)

    def _reopened_days(self, affected_days: DataFrame) -> DataFrame:
        """Return the affected and stored calendar days to recompute, from ``since`` onward.

        ``since`` is each city's last period start before its first affected day, if any.
        """
        existing = _read_city_rows(self.calendar, affected_days).withColumn(
            "is_stored", F.lit(True)
        )
        entries = existing.join(
            affected_days.withColumn("touched", F.col("day")), ["city", "day"], "full"
        )
        first_affected_expr = "min(touched) OVER (PARTITION BY city) AS first_touched"
        since_expr = "max(IF(day < first_touched, last_start, NULL)) OVER (PARTITION BY city) AS since"
        with_bounds = entries.selectExpr("*", first_affected_expr).selectExpr(
            "*", since_expr
        )
        return with_bounds.filter(
            F.col("since").isNull() | (F.col("day") >= day_number("since"))
        )


class RainEpisodes(CityTimeline):
    """Sessionizes each city's rain readings into episodes, including any ongoing episode."""

    result_spec = TableSpec(
        "rain_episodes",
        {
            "city": "STRING",
            "started_at": "TIMESTAMP_NTZ",
            "ended_at": "TIMESTAMP_NTZ",
            "moment_count": "BIGINT",
            "max_wind_speed": "DOUBLE",
        },
        key=("city", "started_at"),
        dated_by="started_at",
    )

    def prepare(self, documents: DataFrame) -> DataFrame:
        return super().prepare(documents).filter(is_rain())

    def pieces_of(self, readings: DataFrame) -> DataFrame:
        return periods.build_rain_segments(readings)

    def rejoin(self, segments: DataFrame, boundary_periods: DataFrame) -> DataFrame:
        return periods.merge_rain_segments(segments)


class WeatherHistory(CityTimeline):
    """Maintains an SCD Type 2 history of each city's weather class, with one period per change."""

    result_spec = TableSpec(
        "weather_history",
        {
            "city": "STRING",
            "valid_from": "TIMESTAMP_NTZ",
            "valid_to": "TIMESTAMP_NTZ",
            "weather_class": "STRING",
            "previous_class": "STRING",
            "reading_count": "BIGINT",
            "settled": "BOOLEAN",
        },
        key=("city", "valid_from"),
        dated_by="valid_from",
    )

    def pieces_of(self, readings: DataFrame) -> DataFrame:
        return periods.build_class_segments(readings)

    def rejoin(self, segments: DataFrame, boundary_periods: DataFrame) -> DataFrame:
        join_keys = list(self.result_spec.key)
        joined = segments.join(
            boundary_periods.selectExpr(*join_keys, "previous_class AS before"),
            join_keys,
            "left",
        )
        joined = joined.withColumn(
            "previous_class", F.coalesce("previous_class", "before")
        )
        merged = periods.merge_class_segments(joined.filter("NOT settled"))
        return merged.unionByName(joined.filter("settled").drop("before"))
