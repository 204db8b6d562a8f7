"""Tests for load job reporting, idempotency and error handling."""

from datetime import date

import pytest
from hailfare.jobs import quarantine
from tests.build import make_json_body, make_weather_files_df, record, records
from tests.compare import values

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_each_file_is_loaded_or_quarantined_exactly_once(spark, warehouse):
    # These bodies are intentionally invalid.
    invalid_bodies = {
        "blank": " ",
        "no_time": make_json_body(None, name="x" * 51),
        "too_long": make_json_body(name="x" * 51),
        "unreadable": make_json_body()[:-1],
        "wrong_type": make_json_body(None, speed="3"),
    }
    files_df = make_weather_files_df(
        spark, *invalid_bodies.values(), make_json_body(name="x" * 50)
    )
    for _ in range(2):
        quarantine.load_or_quarantine_files(files_df, warehouse)

    quarantined_df = warehouse.table(quarantine.QUARANTINE).read()
    assert values(quarantined_df, "reason", "body") == list(invalid_bodies.items())
    assert values(warehouse.table(quarantine.VALID_READINGS).read(), "city") == [
        "x" * 50
    ]


def test_mistyped_object_and_string_fields_are_flagged_as_wrong_type(spark):
    # These bodies are intentionally invalid.
    invalid_bodies = (
        make_json_body(main=1),
        make_json_body(wind=[]),
        make_json_body(name=3),
        make_json_body(weather=["a"]),
        make_json_body(condition=5),
    )
    validated_df = quarantine.validate_files(
        make_weather_files_df(
            spark, *invalid_bodies, make_json_body(main={}, weather=[None])
        )
    )
    assert values(validated_df, "reason") == [None] + ["wrong_type"] * 5
