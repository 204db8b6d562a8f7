"""Tests for the total and per-task shuffle volume of loads and merges."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import functions as F

from hailfare.analytics.queries import trips_in_progress
from hailfare.models import incremental
from hailfare.operators import dedup
from hailfare.plans.withdrawal import withdraw_delivery
from hailfare.storage import scratch
from hailfare.storage.scratch import materialize
from hailfare.storage.tables import DIM_WEATHER
from hailfare.streaming.trips import TripFacts
from tests.build import after, documents, record, records, write_dataset
from tests.compare import assert_matches_sql, values

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
NUM_TRIPS = 40_000


@pytest.fixture(autouse=True)
def only_measured_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_delivery(spark, month, *extra_records):
    """Build synthetic trips one second apart from the start of a month, plus any extra records."""
    timestamp_cols = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    shifted_cols = {
        name: F.expr(f"{name} + id * INTERVAL 1 SECOND") for name in timestamp_cols
    }
    base_df = records(spark, record(str(month), file_month=month))
    trips_df = (
        spark.range(NUM_TRIPS)
        .crossJoin(F.broadcast(base_df))
        .withColumns(shifted_cols)
        .drop("id")
    )
    return materialize(trips_df.union(records(spark, *extra_records)))


def measure_shuffle_bytes(spark, action) -> int:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirs()
            for path in Path(str(root)).glob("*/*.data")
        }

    def record_sizes():
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size

    def poll_sizes():
        while not done.wait(0.02):
            record_sizes()

    # Poll because Spark deletes the shuffle files of earlier stages while later ones run.
    existing_files = list_shuffle_files()
    sizes = {}
    done = Event()
    poller = Thread(target=poll_sizes)
    poller.start()
    try:
        action()
    finally:
        done.set()
        poller.join()
    record_sizes()
    return sum(sizes.values())


def single_shuffle_bytes(df) -> int:
    repartitioned_df = df.repartitionByRange(8, *df.columns[:3])
    return measure_shuffle_bytes(df.sparkSession, repartitioned_df.toArrow)


def test_micro_batch_of_new_trips_is_shuffled_once(spark, warehouse):
    job = TripFacts(warehouse)
    batch_df = make_delivery(spark, JANUARY)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: job.update(job.prepare(batch_df), 0)
    )
    assert job.result.read().count() == NUM_TRIPS
    assert shuffle_bytes < 1.3 * single_shuffle_bytes(job.result.read())


def test_trips_in_progress_partition_count_scales_with_input(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10, raising=False)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    folder = write_dataset(
        tmp_path, raw_trips=[record(after(500 * n)) for n in range(10 * num_tasks)]
    )
    trips_in_progress(spark, folder).explain()
    assert (
        f"ASC NULLS FIRST, {num_tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    )
    assert_matches_sql(spark, trips_in_progress, folder)


def test_later_delivery_is_summarised_without_materializing_trips(
    spark, warehouse, monkeypatch
):
    readings_df = warehouse.table(DIM_WEATHER).read()
    materialized_counts = []
    initial_record = record(
        "2025-01-01", tip_amount=9.0, source_file="tripdata_2024-12_900.parquet"
    )
    incremental.update_hourly_summary(
        records(spark, initial_record), readings_df, warehouse
    )

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", materialize_and_count)
    delivery_df = make_delivery(spark, JANUARY)
    for _ in range(2):
        incremental.update_hourly_summary(delivery_df, readings_df, warehouse)
        trips_df = warehouse.table(incremental.SUMMARISED_TRIPS).read()
        summary_df = warehouse.table(incremental.RUNNING_SUMMARY).read()
        assert values(trips_df, "tip_percent") == [20.0] * (NUM_TRIPS - 1) + [90.0]
        assert sum(values(summary_df, "trip_count")) == NUM_TRIPS
    assert sum(materialized_counts) < 0.01 * NUM_TRIPS
