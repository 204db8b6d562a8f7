"""End-to-end CLI tests, from argument parsing to output tables."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from hailfare.catalogue import get_query_registry
from hailfare.cli import main
from hailfare.sources.trips import ORIGIN_COLUMNS
from tests.build import (
    after,
    make_json_body,
    make_document,
    land_weather,
    record,
    write_records,
)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Write a small dataset and return a runner that substitutes its paths into CLI commands."""
    rows = record(), record(), record(after(1), trip_distance=0.0)
    archive_lines = (
        json.dumps(make_document(), default=datetime.isoformat) for _ in range(2)
    )
    (tmp_path / "archive.jsonl").write_text("\n".join(archive_lines))
    placeholders = {
        "raw": write_records(
            tmp_path / "raw" / "2025-01.parquet", *rows, without=ORIGIN_COLUMNS
        ),
        "landing": land_weather(tmp_path / "landing", make_json_body()),
        "warehouse": f"--warehouse {warehouse.location} --database {warehouse.database}",
        "tmp": tmp_path,
    }
    return lambda command: main(command.format(**placeholders).split())


@pytest.mark.parametrize(
    ("lines", "table", "row_count"),
    [
        (
            [
                "check-delivery --input-path {raw}",
                "clean --input-path {raw} --output-path {tmp}/clean",
                "backfill-month --input-path {raw} --output-path {tmp}/clean --month 2025-01",
                "load-taxi-data {warehouse} --input-path {tmp}/clean",
                "compact {warehouse}",
            ],
            "taxi_data",
            1,
        ),
        (
            [
                "clean --input_path {raw} --output_path {tmp}/clean --by-date",
                "backfill-month --input-path {raw} --output-path {tmp}/clean --month 2025-01",
                "append-months {warehouse} --input-path {tmp}/clean",
            ],
            "taxi_data",
            1,
        ),
        (["load-facts {warehouse} --input-path {raw} --table trial"], "trial", 2),
        (
            ["merge-corrections {warehouse} --input-path {raw}"],
            "fact_taxi_trips_latest",
            2,
        ),
        (
            ["load-weather-archive {warehouse} --weather-path {tmp}/archive.jsonl"],
            "dim_weather",
            2,
        ),
        (
            ["quarantine-weather {warehouse} --weather-path {landing}"],
            "weather_sound_readings",
            1,
        ),
        (
            [
                "load-weather {warehouse} --weather-path {landing}",
                "update-summary {warehouse} --input-path {raw}",
            ],
            "running_hourly_summary",
            1,
        ),
        (
            [
                "stream {warehouse} --job trip-facts --input-path {tmp}/raw --batch-bytes 1000",
                "compact {warehouse} --job trip-facts",
            ],
            "fact_taxi_trips_first",
            2,
        ),
    ],
)
def test_commands_populate_tables(spark, warehouse, run, lines, table, row_count):
    assert [run(command) for command in lines] == [0] * len(lines)
    spark.catalog.refreshTable(warehouse.name_of(table))
    assert spark.table(warehouse.name_of(table)).count() == row_count


def test_failed_validation_exits_nonzero_and_logs_reason(run, caplog):
    assert run("check-delivery --input-path {landing}") == 1
    assert "unreadable" in caplog.text


def test_query_writes_results_to_output_path(spark, run, odd_data, tmp_path):
    run(
        f"query --name trips_by_hour --data-path {odd_data.folder} --output-path {{tmp}}/hours"
    )
    assert spark.read.parquet(f"{tmp_path}/hours").count() == 24


def test_every_query_is_listed_and_documented(capsys):
    main(["list-queries"])
    listed_queries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_queries.keys() == get_query_registry().keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_queries.keys() <= set(re.findall(r"`(\w+)`", readme))
