"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from hailfare.catalogue import get_query_registry
from tests.build import (
    NOON,
    after,
    parse_timestamp,
    make_document,
    record,
    write_dataset,
)

HOUR, DAY, WEEK = 3600, 86400, 7 * 86400
JANUARY = date(2025, 1, 1)

# Hours 12 and 13 tie at two trips each. Durations, distances and amounts fall on bin boundaries.
FIVE_TRIPS = {
    "raw_trips": [
        record(NOON, 300, trip_distance=2.0, tip_amount=1.0, total_amount=50.0),
        record(NOON, 300, trip_distance=9.0, tip_amount=9.0),
        record(after(60), 600, trip_distance=5.0, tip_amount=2.0, total_amount=60.0),
        record(after(HOUR), 1800, trip_distance=8.0, tip_amount=3.0, total_amount=None),
        record(after(HOUR + 60), 2400, trip_distance=None, tip_amount=-1.0),
        record(
            after(2 * HOUR), -30, trip_distance=1.0, fare_amount=0.0, pulocationid=9
        ),
        record(None),
    ],
    "city_weather": [
        make_document(NOON, "Clear", temp=4.0, speed=5.0),
        make_document(after(HOUR - 1), "Drizzle", temp=8.0, speed=10.0),
        make_document(after(HOUR), "rain", temp=None, speed=None),
    ],
    "taxi_zones": [{"locationid": 1, "borough": "North"}],
}

EXPECTED_FOR_FIVE_TRIPS = {
    "duration_histogram": [(start, 1, 0.2) for start in (-5, 5, 10, 30, 40)],
    "duration_shares": [(5, 0.6, 0.4, 0.2, 16.9, 10.0)],
    "tip_by_duration_band": [("10-40", 3, 3, 40 / 3), ("<10", 2, 1, 10.0)],
    "trips_by_hour": [(12, 2, 1), (13, 2, 2), (14, 1, 3)],
    "tip_by_distance_bin": [
        ("0-2 km", 2, 1, 10.0),
        ("2-5 km", 1, 1, 20.0),
        (">5 km", 2, 2, 10.0),
    ],
    "distance_tip_correlation": [(3, 1.0)],
    "temperature_at_peak": [(12, 2, 4, 6.0)],
    "trips_by_weather_wind": [
        (None, None, 1),
        ("Clear", "5-10", 2),
        ("Other", None, 2),
        ("Rainy", "5-10", 2),
    ],
    "weather_class_profile": [
        (None, 1, -0.5, None),
        ("Clear", 2, 7.5, 15.0),
        ("Other", 2, 35.0, 10.0),
        ("Rainy", 2, 7.5, 15.0),
    ],
    "high_value_hours": [(12, 2, 1, 55.0, 1), (13, 1, 0, None, 2), (14, 1, 0, 12.0, 3)],
    "trips_in_progress": [
        (NOON, 2, 2, after(60)),
        (after(HOUR), 2, 2, after(HOUR + 60)),
    ],
    "tip_quartiles_by_payment": [("Credit card", 4, 0.0, 5.0, 15.0, 22.5)],
    "revenue_rollup": [
        (0, None, None, None, 4, 1, 122.0, 8.0),
        (1, JANUARY, None, None, 4, 1, 122.0, 8.0),
        (2, JANUARY, None, None, 1, 0, 12.0, 2.0),
        (2, JANUARY, "North", None, 3, 1, 110.0, 6.0),
        (3, JANUARY, None, "Credit card", 1, 0, 12.0, 2.0),
        (3, JANUARY, "North", "Credit card", 3, 1, 110.0, 6.0),
    ],
    "zone_net_flow": [
        (1, NOON, 2, 0, -2, -2),
        (1, after(HOUR), 2, 0, -2, -4),
        (2, NOON, 0, 2, 2, 2),
        (2, after(HOUR), 0, 3, 3, 5),
        (9, after(2 * HOUR), 1, 0, -1, -1),
    ],
}

EXPECTED_FOR_NO_TRIPS = {
    "duration_histogram": [],
    "duration_shares": [(0, None, None, None, None, None)],
    "distance_tip_correlation": [(0, None)],
    "temperature_at_peak": [],
    "revenue_rollup": [(0, None, None, None, 0, 0, 0.0, 0.0)],
    "demand_by_temperature": [],
    "zone_rank": [],
}


def assert_report(spark, folder, name, expected, **tables):
    result_df = get_query_registry()[name](spark, write_dataset(folder, **tables))
    actual = [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


@pytest.fixture
def check(spark, tmp_path):
    return partial(assert_report, spark, tmp_path)


@pytest.mark.parametrize("name", EXPECTED_FOR_FIVE_TRIPS)
def test_report_with_five_trips(check, name):
    check(name, EXPECTED_FOR_FIVE_TRIPS[name], **FIVE_TRIPS)


@pytest.mark.parametrize("name", EXPECTED_FOR_NO_TRIPS)
def test_report_with_no_trips(check, name):
    check(name, EXPECTED_FOR_NO_TRIPS[name])


def test_rain_exposure_counts_only_rainy_hours_during_trip(check):
    weather = [make_document(after(hour * HOUR), "Rain") for hour in (0, 2, 3)]
    trip = record(after(1800), 3 * HOUR - 1800)
    expected = [(1, after(1800), after(3 * HOUR), 5400, 2, 0.6)]
    check("trip_rain_exposure", expected, raw_trips=[trip], city_weather=weather)


def test_daily_trend_across_month_boundary(check):
    days = ("2025-01-26", "2025-01-26 01:00", "2025-02-01", "2025-02-02")
    expected = [
        (1, date(2025, 1, 26), 2, 2 / 7, None, 2),
        (1, date(2025, 2, 1), 1, 3 / 7, None, 1),
        (1, date(2025, 2, 2), 1, 2 / 7, -0.5, 2),
    ]
    check("zone_daily_trend", expected, raw_trips=map(record, days))


def test_weather_gaps_interpolation_and_daily_summary(check):
    feed = [
        make_document("2025-01-15 10:30", "Rain", temp=99.0),
        make_document("2025-01-15 10:30", "Snow", temp=0.0),
        make_document("2025-01-15 12:00", "Mist", temp=6.0, speed=7.0),
        make_document("2025-01-15 18:30", None, temp=3.0),
    ]
    eleven_am = parse_timestamp("2025-01-15 11:00")
    six_pm = parse_timestamp("2025-01-15 18:00")
    expected_gaps = [
        ("Testville", eleven_am, NOON, 1),
        ("Testville", after(HOUR), six_pm, 5),
    ]
    check("weather_gaps", expected_gaps, weather_feed=feed)
    expected_hourly = [("Testville", eleven_am, 2.0, 5400), ("Testville", NOON, 6.0, 0)]
    check("weather_hourly_filled", expected_hourly, weather_feed=feed)
    expected_daily = [("Testville", NOON.date(), 3, 0.0, 6.0, 3.0, 7.0, "Mist", 2)]
    check("weather_daily_summary", expected_daily, weather_feed=feed)


def test_repaired_readings_list_repaired_columns(check):
    feed = [make_document(file_name=name) for name in "ab"]
    feed.append(
        make_document(
            condition="RAIN ", temp=280.15, name=" testville", dt=0, file_name="c"
        )
    )
    valid_rows = [(name, "Testville", NOON, 5.0, "Clear", "") for name in "ab"]
    repaired_row = (
        "c",
        "Testville",
        None,
        7.0,
        "Rain",
        "city,timestamp,temperature,weather_condition",
    )
    check("weather_readings_repaired", [*valid_rows, repaired_row], weather_feed=feed)


def test_trip_corrections_delivery_lateness_and_vendor_scorecard(check):
    march_file = {"file_month": date(2025, 3, 1), "source_file": "z"}
    rows = [
        record(),
        record(tip_amount=None, **march_file),
        record(after(1), 0, **march_file),
    ]
    corrections = [(1, NOON, after(600), "tip_amount", 12.0, 12.0, "z")]
    check("trip_corrections", corrections, raw_trips=rows)
    lateness = [(JANUARY, 0, 1, 0.5, 0.5), (JANUARY, 2, 1, 0.5, 1.0)]
    check("delivery_lateness", lateness, raw_trips=rows)
    scorecard = [
        (1, JANUARY, 1, *[0] * 6, 1.0),
        (1, march_file["file_month"], 2, 0, 1, 0, 0, 1, 0, 0.0),
    ]
    zones = [{"locationid": zone} for zone in (1, 2)]
    check("vendor_scorecard", scorecard, raw_trips=rows, taxi_zones=zones)


def test_storm_hour_with_no_trips_lowers_demand_lift(check):
    # Noon in local trip time is 17:00 UTC. The first week has four trips and the second has none.
    storm_tables = {
        "raw_trips": [record(after(second)) for second in range(4)],
        "city_weather": [
            make_document(after(5 * HOUR), "Clear", temp=6.0),
            make_document(after(WEEK + 4 * HOUR), "Clear", temp=None),
            make_document(after(WEEK + 5 * HOUR), "Thunderstorm", temp=-1.0),
        ],
    }
    check(
        "demand_by_temperature",
        [(-5, 1, 0, 2.0, 0.0), (5, 1, 4, 2.0, 2.0)],
        **storm_tables
    )
    check(
        "rain_onset_demand",
        [(-1, 1, 0, 0.0, None), (0, 1, 0, 4.0, 0.0)],
        **storm_tables
    )
    check("borough_speed_by_weather", [(None, "Clear", 4, 18.0, 1.0)], **storm_tables)
