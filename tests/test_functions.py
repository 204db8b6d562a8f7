"""Boundary-value tests for column expressions."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from hailfare.functions import clock, trips, weather
from hailfare.functions.columns import floor_to, round_to_hundredths
from hailfare.operators.frames import create_local_df
from tests.build import parse_timestamp

LABEL_CASES = [
    (
        trips.distance_bin,
        "double",
        {-1: "0-2 km", 2: "0-2 km", 5: "2-5 km", None: ">5 km"},
    ),
    (
        trips.duration_band,
        "double",
        {-1: "<10", 10: "10-40", 40: "10-40", 41: ">40", None: None},
    ),
    (
        trips.payment_label,
        "double",
        {1: "Credit card", 6: "Voided trip", 1.5: None, None: None},
    ),
    (trips.whole_passengers, "double", {2.9: 2, -1.9: -1, 3e9: None, None: 0}),
    (
        weather.wind_band,
        "double",
        {4.9: "<5", 5: "5-10", 10: "5-10", 10.1: ">10", None: None},
    ),
    (weather.in_celsius, "double", {-40: -40, 273.15: 0, None: None}),
    (
        weather.weather_category,
        "string",
        {
            "Clear": "Clair",
            "Drizzle": "Pluvieux/Orageux",
            "Snow": "Autre",
            None: "Autre",
        },
    ),
    (
        weather.weather_class,
        "string",
        {"Thunderstorm": "Rainy", "Snow": "Snowy", "rain": "Other", None: "Other"},
    ),
]


def apply(spark, function, data_type, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return df.select(function("x")).toArrow()[0].to_pylist()


@pytest.mark.parametrize(("function", "kind", "expected"), LABEL_CASES)
def test_labels(spark, function, kind, expected):
    assert apply(spark, function, kind, expected) == list(expected.values())


def test_floor_to_rounds_negative_values_down(spark):
    assert apply(spark, lambda x: floor_to(x, 5), "double", [-0.5, 0, 4.9, 5]) == [
        -5,
        0,
        0,
        5,
    ]


def test_round_to_hundredths_matches_decimal_half_up(spark):
    rng = random.Random(1)
    numbers = [
        rng.randrange(-(10**exponent), 10**exponent) / 1000 for exponent in range(2, 15)
    ] * 2
    numbers += [thousandths / 1000 for thousandths in range(-5000, 5000, 5)]
    numbers += [rng.randrange(3000) / rng.randrange(1, 9000) * 100 for _ in range(5000)]
    expected = [
        float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in numbers
    ]
    assert apply(spark, round_to_hundredths, "double", numbers) == expected


def test_tip_percent_is_null_for_zero_or_null_fare(spark):
    percents = apply(
        spark, lambda x: trips.tip_percent(F.lit(1.0), x), "double", [0, None, -3]
    )
    assert percents == [None, None, -33.33]


def test_to_utc_uses_earlier_offset_at_dst_transitions(spark):
    local_times = [
        parse_timestamp("2024-11-03 01:30"),
        parse_timestamp("2024-11-03 02:00"),
        parse_timestamp("2025-03-09 02:30"),
    ]
    utc_times = apply(
        spark,
        lambda x: clock.to_utc(x, "America/New_York"),
        "timestamp_ntz",
        local_times,
    )
    assert utc_times == [
        parse_timestamp("2024-11-03 05:30"),
        parse_timestamp("2024-11-03 07:00"),
        parse_timestamp("2025-03-09 07:30"),
    ]


def test_start_of_hour_truncates_wall_clock_time(spark):
    times = [
        parse_timestamp("2025-03-09 02:59:59"),
        parse_timestamp("1969-12-31 23:00:01"),
        None,
    ]
    hours = apply(spark, clock.start_of_hour, "timestamp_ntz", times)
    assert hours == [
        parse_timestamp("2025-03-09 02:00"),
        parse_timestamp("1969-12-31 23:00"),
    ]


def test_from_seconds_returns_null_when_out_of_range(spark):
    times = apply(spark, clock.from_seconds, "bigint", [-1, 2**62])
    assert times == [parse_timestamp("1969-12-31 23:59:59"), None]
