"""Streaming jobs over arriving meter records.

A batch never counts stored trips again. It stores *tallies* of just the trips that it adds, under
its own id, and results are sums of tallies. Those are written before the ledger: a batch that is
replayed either finds the same trips to be new and its tallies there already, or finds none.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of
from hailfare.functions.weather import weather_class, wind_band
from hailfare.jobs.trip_fact import FIRST_FACTS, merge_first_records, plan_first_records
from hailfare.models import summaries
from hailfare.models.incremental import RUNNING_SUMMARY, SUMMARISED_TRIPS
from hailfare.operators.dedup import first_per_key
from hailfare.operators.joins import materialize_lookup
from hailfare.sources.trips import FACT_COLUMNS
from hailfare.storage.scratch import materialize
from hailfare.storage.tables import DIM_WEATHER, TRIP_KEY_COLUMNS
from hailfare.storage.warehouse import Table, TableSpec, Warehouse, collect_day_numbers
from hailfare.streaming.job import Input, StreamJob
from hailfare.transforms.trips import (
    DELIVERY_ORDER,
    RECORD_KEY,
    TRIP_KEY,
    hourly_pickups,
    filter_keyed_records,
)
from hailfare.transforms.weather import to_readings, with_hour


def _batch_aggregate_spec(name: str, time_column: str, **columns: str) -> TableSpec:
    columns = {"batch_id": "BIGINT", time_column: "TIMESTAMP_NTZ", **columns}
    return TableSpec(
        name, columns, key=("batch_id", time_column), unique=False, dated_by=time_column
    )


def _insert_batch_aggregates(
    table: Table, df: DataFrame, batch_id: int, days: Collection[int]
) -> None:
    table.insert_new(df.withColumn("batch_id", F.lit(batch_id)), days)


class RecordJob(StreamJob):
    """A job whose first stream is of meter records, of which it needs the columns in ``reads``."""

    inputs = (Input.RECORDS,)
    reads: tuple[str, ...]


class CountingJob(RecordJob):
    """Base job that counts trips, deduplicated by trip key and any ``also_known_by`` columns."""

    reads = RECORD_KEY
    also_known_by: Mapping[str, str] = {}
    tallied_by = "hour_start"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        name = self.result_spec.name
        extra_keys = self.also_known_by
        key = (*TRIP_KEY, *extra_keys)
        columns = {**TRIP_KEY_COLUMNS, **extra_keys}
        self.trips = self.own(
            TableSpec(f"{name}_trips", columns, key, dated_by="pickup_time")
        )
        counts_spec = _batch_aggregate_spec(
            f"{name}_tallies", self.tallied_by, **extra_keys, trip_count="BIGINT"
        )
        self.tallies = self.own(counts_spec)

    def prepare(self, records: DataFrame) -> DataFrame:
        return filter_keyed_records(records.select(*self.reads)).dropna()

    def tally(self, trips: DataFrame) -> DataFrame:
        """Return ``trip_count`` per time bucket, with its start in the ``tallied_by`` column."""
        return hourly_pickups(trips)

    def count_new(
        self, batch: DataFrame, batch_id: int, days: Collection[int]
    ) -> DataFrame:
        """Store the batch's new trips and their counts, and return total counts for ``days``."""
        new_trips = materialize(self.trips.unknown_among_few(batch.distinct(), days))
        _insert_batch_aggregates(self.tallies, self.tally(new_trips), batch_id, days)
        self.trips.append(new_trips, days)
        grouped = self.tallies.read(days).groupBy(self.tallied_by, *self.also_known_by)
        return grouped.agg(F.sum("trip_count").alias("trip_count"))


class TripFacts(RecordJob):
    """Stores one row per trip from its first record, regardless of file arrival order."""

    result_spec = FIRST_FACTS
    reads = (*FACT_COLUMNS, *DELIVERY_ORDER)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*self.reads)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        merge_first_records(batch, self.result)


class HourlySummary(TripFacts):
    """Maintains the trip summary per hour and weather category, using ``dim_weather``."""

    # Separate from the tables of ``update_hourly_summary``, which stores no per-batch aggregates.
    result_spec = replace(RUNNING_SUMMARY, name="streamed_hourly_summary")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        name = self.result_spec.name
        self.trips = self.own(replace(SUMMARISED_TRIPS, name=f"{name}_trips"))
        self.tallies = self.own(
            _batch_aggregate_spec(f"{name}_tallies", "hour_start", **summaries.TOTALS)
        )
        self.weather = warehouse.table(DIM_WEATHER)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        merge = plan_first_records(batch, self.trips)
        days = merge.offer.days
        replaced = merge.rows.select("replaced.*")
        retractions = summaries.negated(summaries.hourly_totals(replaced))
        deltas = summaries.hourly_totals(merge.rows).union(retractions)
        _insert_batch_aggregates(self.tallies, deltas, batch_id, days)
        merge.apply()

        readings = self.weather.read_latest()
        totals = summaries.times_readings(
            self.tallies.read(days), readings, "weather_category"
        )
        self.result.replace_partitions(summaries.summary_per_hour(totals), days)


class DailyPeaks(CountingJob):
    """Tracks each day's busiest hour and that hour's mean temperature from ``dim_weather``."""

    result_spec = TableSpec(
        "daily_peaks",
        {
            "pickup_date": "DATE",
            "peak_hour": "INT",
            "trip_count": "BIGINT",
            "avg_temperature": "DOUBLE",
        },
        dated_by="pickup_date",
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.weather = warehouse.table(DIM_WEATHER)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        hourly_counts = self.count_new(
            batch, batch_id, collect_day_numbers(batch, "pickup_time")
        ).withColumns(
            {"pickup_date": date_of("hour_start"), "peak_hour": F.hour("hour_start")}
        )
        peaks = first_per_key(
            hourly_counts, ["pickup_date"], [F.desc("trip_count"), "peak_hour"]
        )
        temperatures = (
            with_hour(self.weather.read_latest())
            .groupBy("hour_start")
            .agg(F.avg("temperature").alias("avg_temperature"))
        )
        self.result.replace_partitions(peaks.join(temperatures, "hour_start", "left"))


class ZoneDemand(CountingJob):
    """Counts distinct trips per pickup zone over a sliding window of pickup time."""

    result_spec = TableSpec(
        "zone_demand",
        {
            "pulocationid": "BIGINT",
            "window_start": "TIMESTAMP_NTZ",
            "window_end": "TIMESTAMP_NTZ",
            "ride_count": "BIGINT",
        },
        dated_by="window_start",
    )
    reads = (*RECORD_KEY, "pulocationid")
    also_known_by = {"pulocationid": "BIGINT"}
    tallied_by = "step_start"
    length, step = "60 minutes", "15 minutes"

    def tally(self, trips: DataFrame) -> DataFrame:
        """Pre-aggregate by slide interval to avoid expanding every trip into several windows."""
        by_step = self._with_step(trips).groupBy("step_start", "pulocationid")
        return by_step.agg(F.count("*").alias("trip_count"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        window = F.window("step_start", self.length, self.step)
        steps = self._with_step(batch).select("step_start").distinct()
        affected_windows, lookup = materialize_lookup(
            steps.select(window).select("window.*").distinct()
        )
        # A window that spans midnight also includes trips from the next day.
        days = collect_day_numbers(
            affected_windows.selectExpr("explode(array(start, end)) AS at"), "at"
        )

        by_window = self.count_new(batch, batch_id, days).groupBy(
            "pulocationid", window
        )
        counts = by_window.agg(F.sum("trip_count").alias("ride_count")).selectExpr(
            "pulocationid",
            "window.start window_start",
            "window.end window_end",
            "ride_count",
        )
        window_starts = lookup.selectExpr("start AS window_start")
        self.result.replace_groups(
            counts.join(window_starts, "window_start", "left_semi"), window_starts, days
        )

    def _with_step(self, trips: DataFrame) -> DataFrame:
        return trips.withColumn(
            "step_start", F.window("pickup_time", self.step)["start"]
        )


class TripWeatherCounts(CountingJob):
    """Joins the trip and weather streams by hour and counts the matched pairs per day.

    Either side may arrive first or arbitrarily late. Both are stored per batch, and the join
    multiplies their hourly counts, so the individual pairs are never materialized.
    """

    inputs = (Input.RECORDS, Input.DOCUMENTS)
    result_spec = TableSpec(
        "trip_weather_counts",
        {
            "pickup_date": "DATE",
            "weather_class": "STRING",
            "wind_band": "STRING",
            "trip_count": "BIGINT",
        },
        dated_by="pickup_date",
    )
    # Redelivered documents are counted again; only replayed batches are deduplicated.
    readings_spec = _batch_aggregate_spec(
        "trip_weather_counts_readings",
        "hour_start",
        weather_class="STRING",
        wind_band="STRING",
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.readings = self.own(self.readings_spec)

    def prepare(self, records: DataFrame, documents: DataFrame) -> DataFrame:
        trips = super().prepare(records)
        weather = with_hour(to_readings(documents)).select(
            "hour_start",
            weather_class().alias("weather_class"),
            wind_band().alias("wind_band"),
        )
        return trips.unionByName(weather, allowMissingColumns=True)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_day_numbers(
            batch.selectExpr("coalesce(pickup_time, hour_start) AS at"), "at"
        )
        pickup_counts = self.count_new(batch.select(*TRIP_KEY).dropna(), batch_id, days)
        _insert_batch_aggregates(
            self.readings, batch.filter("hour_start IS NOT NULL"), batch_id, days
        )

        group_columns = ("weather_class", "wind_band")
        reading_counts = (
            self.readings.read(days).groupBy("hour_start", *group_columns).count()
        )
        self.result.replace_partitions(
            pickup_counts.join(reading_counts, "hour_start")
            .groupBy(date_of("hour_start").alias("pickup_date"), *group_columns)
            .agg(F.sum(F.col("trip_count") * F.col("count")).alias("trip_count"))
        )
