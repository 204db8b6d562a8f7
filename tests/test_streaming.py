"""Tests that streaming jobs produce the same tables regardless of batching, order or replay."""

import os
import random
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hailfare.sources.trips import ORIGIN_COLUMNS
from hailfare.storage import scratch
from hailfare.storage.tables import WEATHER_DATA
from hailfare.storage.warehouse import Table
from hailfare.streaming import files, trips, weather
from hailfare.streaming.job import Input
from hailfare.streaming.launch import JOBS, start_on_folders
from hailfare.streaming.replay import ReplaySource, replay
from tests import build
from tests.build import (
    NOON,
    after,
    make_json_body,
    make_document,
    land_weather,
    record,
    write_records,
)
from tests.compare import values

HOUR, DAY = 3600, 86400
ROW_INPUT_JOBS = {
    name: job for name, job in JOBS.items() if Input.FILES not in job.inputs
}


def make_out_of_order_input() -> dict[Input, list[dict]]:
    """Build three days of unordered rows, reusing timestamps to create duplicates and updates."""
    rng = random.Random(7)
    rows_by_input = {
        Input.RECORDS: [
            record(
                after(rng.randrange(160) * 1500), tip_amount=tip, pulocationid=tip % 2
            )
            for tip in range(200)
        ],
        Input.DOCUMENTS: [
            make_document(
                after(rng.randrange(72) * HOUR),
                rng.choice(["Rain", "Rain", "Clear", None]),
                speed=rng.randrange(15),
                delay=rng.choice([0, DAY]),
                name=rng.choice("AB"),
            )
            for _ in range(150)
        ],
    }
    return {
        input_type: rng.sample(rows, len(rows))
        for input_type, rows in rows_by_input.items()
    }


def run_batches(job, *batches):
    for batch_id, rows in enumerate(batches):
        job.update(job.prepare(build.documents(job.warehouse.spark, *rows)), batch_id)
    return job.result.read()


def test_late_reading_merges_two_episodes_across_midnight(warehouse):
    first, late, last = (
        make_document(after(hours * HOUR), "Rain") for hours in (10, 12, 14)
    )
    episodes_df = run_batches(weather.RainEpisodes(warehouse), [first, last], [late])
    assert values(episodes_df, "started_at", "moment_count") == [(after(10 * HOUR), 3)]


def test_updated_reading_merges_adjacent_periods(warehouse):
    conditions = ("Snow", "Clear", "Rain", "Clear")
    daily_docs = [
        make_document(after(day * DAY), condition)
        for day, condition in enumerate(conditions)
    ]
    history_df = run_batches(
        weather.WeatherHistory(warehouse),
        daily_docs,
        [make_document(after(2 * DAY), "Clear")],
    )
    assert values(
        history_df, "valid_from", "valid_to", "previous_class", "reading_count"
    ) == [
        (NOON, after(DAY), None, 1),
        (after(DAY), None, "Snowy", 3),
    ]


def test_late_files_are_routed_to_late_data_table(warehouse):
    job = weather.HourlyWeather(warehouse)
    hourly_df = run_batches(
        job,
        [make_document(delay=2 * HOUR), make_document(temp=30.0, delay=2 * HOUR + 1)],
    )
    assert values(hourly_df, "on_time_count", "late_count", "avg_temperature") == [
        (1, 1, 5.0)
    ]
    assert values(job.late.read(), "temperature") == [30.0]


@pytest.mark.parametrize("broken", ["daily_peaks_trips", "daily_peaks"])
def test_partially_failed_batch_is_applied_exactly_once(
    warehouse, tmp_path, monkeypatch, broken
):
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.spec.name == broken:
            raise OSError("staged for the test")
        original_write(table, *args)

    write_records(tmp_path / "trips" / "1.parquet", record(), record(after(1)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        start_on_folders(
            trips.DailyPeaks(warehouse), f"{tmp_path}/trips"
        ).awaitTermination()

    write_records(tmp_path / "trips" / "2.parquet", record(), record(after(DAY)))
    job = trips.DailyPeaks(warehouse)
    start_on_folders(job, f"{tmp_path}/trips").awaitTermination()
    assert values(job.result.read(), "trip_count") == [1, 2]


def test_each_landed_file_is_ingested_once_regardless_of_age(warehouse, tmp_path):
    job = files.WeatherIngest(warehouse)
    landing_dir = tmp_path / "landing"

    def ingest_and_read_temperatures():
        start_on_folders(job, weather_path=str(landing_dir)).awaitTermination()
        temperatures = values(job.result.read(), "temperature")
        assert (
            values(warehouse.table(WEATHER_DATA).read(), "temperature") == temperatures
        )
        return temperatures

    land_weather(landing_dir, make_json_body(temp=1))
    assert ingest_and_read_temperatures() == ingest_and_read_temperatures() == [1]
    (landing_dir / "old.json").write_text(make_json_body(temp=2))
    os.utime(landing_dir / "old.json", (DAY, DAY))
    assert ingest_and_read_temperatures() == [1, 2]


def test_fetch_counts_persist_across_restarts(warehouse, tmp_path):
    job = files.FetchHealth(warehouse)
    landing_dir = tmp_path / "landing"
    fetched_at = after(90).replace(tzinfo=UTC).timestamp()
    # The second payload is intentionally malformed.
    for payloads in ([make_json_body(), "<html>"], [make_json_body(after(-DAY))]):
        land_weather(landing_dir, *payloads)
        for path in landing_dir.iterdir():
            os.utime(path, (fetched_at, fetched_at))
        start_on_folders(job, weather_path=str(landing_dir)).awaitTermination()
    assert job.result.read().collect() == [(NOON, 3, 1, 1, 90)]
    assert warehouse.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_old_and_empty_files_are_counted(warehouse, tmp_path):
    job = files.FetchHealth(warehouse)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for index, (days, payload) in enumerate(
        [(0, make_json_body()), (0, make_json_body()), (-10, make_json_body()), (0, "")]
    ):
        fetched_at = after(days * DAY).replace(tzinfo=UTC).timestamp()
        (landing_dir / f"{index}.json").write_text(payload)
        os.utime(landing_dir / f"{index}.json", (fetched_at, fetched_at))
        start_on_folders(job, weather_path=str(landing_dir)).awaitTermination()
    counts = values(job.result.read(), "fetch_hour", "file_count", "faulty_count")
    assert counts == [(after(-10 * DAY), 1, 0), (NOON, 3, 1)]


def test_trip_stream_normalizes_schemas_and_reports_missing_columns(
    warehouse, tmp_path
):
    job = trips.TripFacts(warehouse)
    landing_dir = tmp_path / "trips"
    write_records(landing_dir / "1.parquet", record())
    path = write_records(
        landing_dir / "2.parquet", record(after(1)), without=ORIGIN_COLUMNS
    )
    arrow_table = pq.read_table(path).drop_columns("payment_type")
    pq.write_table(arrow_table.append_column("Payment_Type", pa.array([2.0])), path)
    start_on_folders(job, str(landing_dir)).awaitTermination()
    assert values(job.result.read(), "payment_type") == ["Cash", "Credit card"]

    write_records(
        landing_dir / "3.parquet",
        record(after(2)),
        without=["fare_amount", "tip_amount"],
    )
    with pytest.raises(
        StreamingQueryException, match="missing columns: fare_amount, tip_amount"
    ):
        start_on_folders(job, str(landing_dir)).awaitTermination()


def test_batch_incrementally_counts_only_new_trips(spark, warehouse):
    job = trips.DailyPeaks(warehouse)
    job.update(
        job.prepare(build.records(spark, *(record(after(n)) for n in range(5)))), 0
    )
    # This key belongs to no batch, but a full recount of the stored trip keys would include it.
    job.trips.append(job.prepare(build.records(spark, record(after(99)))))
    job.update(job.prepare(build.records(spark, record(), record(after(5)))), 1)
    assert values(job.tallies.read(), "batch_id", "trip_count") == [(0, 5), (1, 1)]
    assert values(job.result.read(), "trip_count") == [6]


def corrupt_files(paths):
    """Corrupt the given files so that any job that reads them fails."""
    assert [path.write_text("made unreadable for the test") for path in paths]


def test_batch_reads_only_buckets_for_its_cities(warehouse, tmp_path):
    job = weather.CurrentWeather(warehouse)
    run_batches(job, [make_document(name=city) for city in "ABCD"])
    data_files = (tmp_path / "warehouse" / "current_weather").glob("*/*.parquet")
    corrupt_files(
        [
            path
            for path in data_files
            if "A" not in pq.read_table(path)["city"].to_pylist()
        ]
    )
    run_batches(job, [make_document(after(HOUR), name="A")])


def test_history_rereads_only_the_period_before_the_updated_day(warehouse, tmp_path):
    job = weather.WeatherHistory(warehouse)
    conditions = ("Snow", "Rain", "Clear", "Clear")
    run_batches(
        job,
        [
            make_document(after(day * DAY), condition)
            for day, condition in enumerate(conditions)
        ],
    )
    corrupt_files(tmp_path.glob("warehouse/*/part_day=2025011[56]/*.parquet"))
    run_batches(job, [make_document(after(9 * DAY), "Snow")])
    latest_df = job.result.read([20250117, 20250124])
    assert values(
        latest_df, "valid_from", "valid_to", "previous_class", "reading_count"
    ) == [
        (after(2 * DAY), after(9 * DAY), "Rainy", 2),
        (after(9 * DAY), None, "Clear", 1),
    ]


def test_running_job_ingests_new_files_and_cleans_up_scratch(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    job = weather.CurrentWeather(warehouse)
    landing_dir = land_weather(tmp_path / "landing", make_json_body())
    query = start_on_folders(job, weather_path=landing_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "next.json").write_text(make_json_body(after(DAY), temp=9))
        (tmp_path / "next.json").rename(f"{landing_dir}/next.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result.read(), "temperature") == [9]
    assert not any((tmp_path / "shared").iterdir())


def test_replaying_empty_source_produces_empty_table(spark, warehouse):
    job = weather.WeatherHistory(warehouse)
    replay(job, ReplaySource(build.documents(spark), "fetched_at"), deliveries=2)
    assert job.result.read().isEmpty()


def test_job_reports_missing_input_folder(warehouse):
    with pytest.raises(ValueError, match="meter records"):
        start_on_folders(trips.TripFacts(warehouse), weather_path="unused")
