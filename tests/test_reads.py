"""Tests for how often loads and merges scan their input and the stored tables."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from hailfare.jobs.intake import profile_batch
from hailfare.operators import dedup
from hailfare.sources.trips import read_trip_files
from hailfare.storage.warehouse import Grain, Table
from hailfare.transforms.trips import RECORD_KEY, has_key
from tests.build import after, documents, record, records
from tests.compare import values

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
TRIPS_PER_DAY = 20

parametrize_grain = pytest.mark.parametrize("grain", [Grain.DAY, Grain.MONTH])


class RowReadCounter:
    """Counts the rows Spark reads from DataFrames wrapped with ``watched``, keyed by name."""

    def __init__(self, spark):
        self._counters = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def watched(self, name, df):
        counter = self._counters[name]

        def count_row():
            counter.add(1)
            return True

        return df.filter(F.udf(count_row, "boolean").asNondeterministic()())

    def watch_trip_files(self, module, monkeypatch):
        def read_with_counter(spark, path, *required):
            return self.watched(path, read_trip_files(spark, path, *required))

        monkeypatch.setattr(module, "read_trip_files", read_with_counter)

    def watch_tables(self, monkeypatch):
        original_scan = Table._scan

        def scan_with_counter(table, condition):
            return self.watched(table.spec.name, original_scan(table, condition))

        monkeypatch.setattr(Table, "_scan", scan_with_counter)

    def __getitem__(self, name):
        return self._counters[name].value


@pytest.fixture
def reads(spark):
    return RowReadCounter(spark)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target rows per task to one day of trips."""
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", TRIPS_PER_DAY)


def make_day_records(day, **overrides):
    return [record(after(second, day), **overrides) for second in range(TRIPS_PER_DAY)]


def corrupt_parquet_pages(path):
    """Corrupt a Parquet file's pages, leaving the footer intact, and delete its checksum file."""
    original = path.read_bytes()
    footer_offset = len(original) - 8 - int.from_bytes(original[-8:-4], "little")
    path.write_bytes(
        original[:4] + b"\xff" * (footer_offset - 4) + original[footer_offset:]
    )
    path.with_name(f".{path.name}.crc").unlink()


def test_profile_batch_detects_hour_skewed_by_hot_key(spark, small_tasks):
    df = records(
        spark, *[record()] * 60, *[record(None)] * 60, *make_day_records("2025-01-15")
    )
    distribution = profile_batch(df).spread
    repartitioned_df = dedup.repartition_by_time(
        df.filter(has_key()), RECORD_KEY, ["file_row"], spread=distribution
    )
    assert (distribution.per_day, len(distribution.crowded)) == (
        {20250115: 60 + TRIPS_PER_DAY},
        1,
    )
    assert repartitioned_df.count() == 1 + TRIPS_PER_DAY


def test_profiled_batch_is_repartitioned_evenly_in_one_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    peak_day_rows = (record(after(20 * n, "2025-01-15")) for n in range(3000))
    df = records(
        spark, *peak_day_rows, *(record(after(86400 * day)) for day in range(200))
    )
    repartitioned_df = dedup.repartition_by_time(
        df, RECORD_KEY, ["file_row"], spread=profile_batch(df).spread
    )
    assert (
        max(values(repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 250
    )
    dedup.first_per_key(
        repartitioned_df,
        dedup.key_with_task_id(repartitioned_df, RECORD_KEY),
        ["file_row"],
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange") == 1 and "rangepartitioning" not in plan
