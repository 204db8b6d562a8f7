"""Tests for reading and validating trip and weather files. The malformed files are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hailfare.sources.trips import ORIGIN_COLUMNS, read_trip_files
from hailfare.sources.weather import parse_files, read_weather_folder
from hailfare.transforms.weather import to_readings
from tests.build import (
    NOON,
    make_json_body,
    make_weather_files_df,
    land_weather,
    record,
    records,
    write_records,
)
from tests.compare import values


def test_source_file_distinguishes_same_name_in_different_folders(spark, tmp_path):
    for folder in "ab":
        write_records(tmp_path / folder / "t.parquet", record(), without=ORIGIN_COLUMNS)
    source_files = values(read_trip_files(spark, str(tmp_path)), "source_file")
    assert source_files == ["a/t.parquet", "b/t.parquet"]


def test_missing_origin_columns_are_derived_from_file_name(spark, tmp_path):
    path = write_records(
        tmp_path / "t_2023-04.parquet", record(), record(), without=ORIGIN_COLUMNS
    )
    assert values(read_trip_files(spark, path), *ORIGIN_COLUMNS) == [
        (date(2023, 4, 1), "t_2023-04.parquet", row) for row in (0, 1)
    ]


def test_landing_folder_yields_one_reading_per_non_blank_json_file(spark, tmp_path):
    land_weather(tmp_path, make_json_body(temp=7, name="Ærø"), " \n", "<html>")
    (tmp_path / "notes.txt").write_text(make_json_body())
    readings_df = to_readings(parse_files(read_weather_folder(spark, str(tmp_path))))
    assert values(readings_df, "timestamp", "temperature", "city") == [
        (None, None, None),
        (NOON, 7.0, "Ærø"),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = (
        make_json_body(temp="NaN"),
        make_json_body(dt=1.5),
        make_json_body(weather={"main": "Rain"}, name=3),
        make_json_body() + "x",
    )
    readings_df = to_readings(parse_files(make_weather_files_df(spark, *payloads)))
    actual = values(
        readings_df,
        "file_name",
        "timestamp",
        "temperature",
        "weather_condition",
        "city",
    )
    assert [row[1:] for row in actual] == [
        (NOON, None, "Clear", "Testville"),
        (None, 5.0, "Clear", "Testville"),
        (NOON, 5.0, None, None),
        (None, None, None, None),
    ]
