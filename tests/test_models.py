"""Tests that incrementally updated models match a full rebuild."""

from hailfare.models import incremental
from hailfare.transforms.trips import to_trip_keys
from hailfare.transforms.weather import to_readings
from tests.build import (
    NOON,
    after,
    parse_timestamp,
    make_document,
    documents,
    record,
    records,
)
from tests.compare import assert_same_rows, values

DAY = 86400


def test_weather_backfill_matches_full_rebuild(spark, warehouse):
    trips_df = to_trip_keys(
        records(spark, *(record(after(days * DAY)) for days in range(4)))
    )
    existing_readings_df = to_readings(
        documents(spark, make_document(), make_document(after(DAY + 60)))
    )
    late_docs = (
        make_document(condition="Rain"),
        make_document(after(DAY), "Rain"),
        make_document(after(2 * DAY)),
    )
    late_readings_df = to_readings(documents(spark, *late_docs))
    table = warehouse.table(incremental.TRIP_WEATHER)
    incremental.store_trip_weather(trips_df, existing_readings_df, table)

    changes_df = incremental.backfill_weather(
        existing_readings_df, late_readings_df, table
    )
    assert values(changes_df, "pickup_time", "old_category", "new_category") == [
        (NOON, "Clair", "Pluvieux/Orageux"),
        (after(2 * DAY), None, "Clair"),
    ]
    assert incremental.backfill_weather(
        existing_readings_df, late_readings_df, table
    ).isEmpty()

    backfilled = table.read().toArrow()
    incremental.store_trip_weather(
        trips_df, existing_readings_df.unionByName(late_readings_df), table
    )
    assert_same_rows(backfilled, table.read())
