"""Tests for the data quality checks on dense and edge-case input."""

import random
from datetime import date

from hailfare.quality import refunds
from hailfare.quality.deliveries import detect_volume_drops
from hailfare.quality.drift import detect_schema_drift
from hailfare.quality.near_duplicates import find_near_duplicate_groups
from hailfare.sources.weather import FILE_SCHEMA
from hailfare.transforms.trips import to_trips
from tests.build import NOON, after, fetched_file, record, records
from tests.compare import values


def test_near_duplicate_groups_match_brute_force_on_dense_input(spark):
    rng = random.Random(5)
    points = {(rng.randrange(1500), rng.randrange(120)) for _ in range(500)}
    groups = []
    for x, y in points:
        nearby = [
            g for g in groups if any(max(abs(x - a), abs(y - b)) <= 15 for a, b in g)
        ]
        groups = [group for group in groups if group not in nearby] + [
            {(x, y)}.union(*nearby)
        ]
    expected = sorted(
        (*map(after, (*point, *min(group))), len(group))
        for group in groups
        for point in group
        if len(group) > 1
    )

    trips_df = to_trips(records(spark, *(record(after(x), y - x) for x, y in points)))
    result_df = find_near_duplicate_groups(trips_df)
    assert values(result_df, *result_df.columns[1:]) == expected


def test_refunds_on_hot_key_match_in_order_across_blocks_and_files(spark):
    rng = random.Random(5)
    positions = [
        (name, row * refunds.ROWS_PER_BLOCK // 7) for name in "ab" for row in range(60)
    ]
    totals = {pos: rng.choice([-5.0, -5.0, 5.0]) for pos in positions}
    rows = [
        record(source_file=name, file_row=row, total_amount=total)
        for (name, row), total in totals.items()
    ]
    charges = (pos for pos in positions if totals[pos] > 0)
    expected = [
        (*pos, *next(charges, (None, None))) for pos in positions if totals[pos] < 0
    ]

    matched_df = refunds.match_refunds(records(spark, *rows, *rows))
    assert (
        values(matched_df, "source_file", "file_row", "charge_file", "charge_row")
        == expected
    )


def test_vendor_day_with_no_trips_is_a_volume_drop(spark):
    weeks_by_vendor = {1: (0, 1, 2), 2: (0, 1, 2, 4)}
    rows = [
        record(after(week * 7 * 86400 + second, "2025-01-01"), vendorid=vendor)
        for vendor in weeks_by_vendor
        for week in weeks_by_vendor[vendor]
        for second in range(12)
    ]
    assert sorted(detect_volume_drops(records(spark, *rows)).collect()) == [
        (1, date(2025, 1, 22), 0, 12.0),
        (1, date(2025, 1, 29), 0, 12.0),
        (2, date(2025, 1, 22), 0, 12.0),
    ]


def test_schema_drift_finds_every_path_and_type(spark):
    # The last three payloads are intentionally invalid.
    payloads = [
        '{"a": 1, "list": [{"x": 1.0}, {"x": 1e3}, [null]], "A": {}}',
        '{"a": 2, "list": [], "b.c": {"d": true}}',
        '{"a": "3", "\\ud800": 0}',
        '{"a": NaN}',
        '{"a": 1} trailing',
        '[{"a": 1}]',
    ]
    rows = [
        fetched_file(payload, after(index)) for index, payload in enumerate(payloads)
    ]
    drift_df = detect_schema_drift(spark.createDataFrame(rows, FILE_SCHEMA))
    assert values(drift_df, *drift_df.columns) == [
        ("?", "integer", 1, after(2), after(2)),
        ("A", "object", 1, NOON, NOON),
        ("a", "integer", 2, NOON, after(1)),
        ("a", "string", 1, after(2), after(2)),
        ("b.c", "object", 1, after(1), after(1)),
        ("b.c.d", "boolean", 1, after(1), after(1)),
        ("list", "array", 2, NOON, after(1)),
        ("list[]", "array", 1, NOON, NOON),
        ("list[]", "object", 1, NOON, NOON),
        ("list[].x", "decimal", 1, NOON, NOON),
        ("list[][]", "null", 1, NOON, NOON),
    ]
