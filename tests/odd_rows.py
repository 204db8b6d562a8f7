"""Edge cases for every input table. All data, including the malformed files, is synthetic."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.build import NOON, after, make_json_body, make_document, fetched_file, record

HOUR = 3600
FEBRUARY = {
    "file_month": date(2025, 2, 1),
    "source_file": "tripdata_2025-02_900.parquet",
}


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy a dataset directory, appending edge-case rows to each table."""
    rows_by_table = {
        "raw_trips": _invalid_records() + _boundary_records() + _duplicate_records(),
        "city_weather": _edge_case_documents("Testville"),
        "weather_feed": [
            row
            for city in ("Åby", " åby", "", None)
            for row in _edge_case_documents(city)
        ],
        "weather_files": [fetched_file(text) for text in _edge_case_bodies()],
        "taxi_zones": [{"locationid": -1, "borough": None, "zone_name": None}],
    }
    rng = random.Random(11)
    rows_by_table["raw_trips"] += [_random_dst_record(rng) for _ in range(800)]
    rows_by_table["city_weather"] += [_random_dst_document(rng) for _ in range(30)]
    rows_by_table["weather_feed"] += [_random_dst_document(rng) for _ in range(200)]
    for name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target_dir / f"{name}.parquet")


def _invalid_records() -> list[dict]:
    nullable_cols = [
        name
        for name in record()
        if name not in ("file_month", "source_file", "file_row")
    ]
    return [
        *(
            record(after(index), **{name: None})
            for index, name in enumerate(nullable_cols)
        ),
        *(record(**dict.fromkeys(nullable_cols)) for _ in range(2)),
        record("1969-12-31 23:59:30", 45),
        record("2024-12-31 23:55:00", 3 * 365 * 24 * HOUR),
        record("2088-02-29 00:00:00", -30),
        # Ambiguous and nonexistent local times at DST transitions.
        record("2024-11-03 01:30:00", HOUR),
        record("2025-03-09 01:45:00", HOUR),
        record("2025-03-09 02:30:00", HOUR),
        record(after(20), passenger_count=3e9, pulocationid=-1, dolocationid=10**12),
        record(after(21), passenger_count=0.5, payment_type=0),
        record(after(22), passenger_count=-1.5, trip_distance=-0.0, payment_type=7),
    ]


def _boundary_records() -> list[dict]:
    start = after(HOUR)
    tip_fare_pairs = [
        (1.005, 100),
        (0.145, 100),
        (-2.675, 100),
        (1, 800),
        (1, 0),
        (1, -0.0),
        (0, -5),
    ]
    return [
        *(
            record(start, minutes * 60)
            for minutes in (0, 1, 5, 10, 15, 30, 40, 60, 180)
        ),
        *(record(after(km, start), trip_distance=km) for km in (2, 5, 100)),
        record(after(7, start), total_amount=50.0),
        record(after(HOUR - 1, start), 1),
        *(
            record(after(200 + 20 * index, start), tip_amount=tip, fare_amount=fare)
            for index, (tip, fare) in enumerate(tip_fare_pairs)
        ),
    ]


def _duplicate_records() -> list[dict]:
    duplicate = record(after(1000))
    before_midnight = "2025-01-31 23:59:40"
    return [
        duplicate,
        duplicate,
        # An original record that the clean job drops, and its correction a month later.
        record(after(1100), passenger_count=0.0, total_amount=0.0),
        record(after(1100), total_amount=-0.0, payment_type=None, **FEBRUARY),
        # A later delivery whose file name sorts first.
        record(after(1200)),
        record(
            after(1200),
            tip_amount=9.0,
            file_month=date(2025, 3, 1),
            source_file="a.parquet",
        ),
        # Refunds that precede their charges, plus one unmatched refund.
        *(
            record(after(1300), total_amount=total)
            for total in (-8.0, -8.0, 8.0, 9.0, -8.0, 8.0)
        ),
        # Near duplicates with distances of 0.0 and -0.0.
        *(
            record(after(1350 + offset), trip_distance=km)
            for offset, km in enumerate((0.0, -0.0))
        ),
        # Many records with the same trip key, simulating a stuck taxi meter.
        *(record(after(1400), fare_amount=index % 3) for index in range(300)),
        # Chained near duplicates across midnight; the last gap is one second over the threshold.
        *(record(after(offset, before_midnight)) for offset in (0, 15, 30, 45, 61)),
    ]


def _random_dst_time(rng: random.Random) -> datetime:
    """Return a random time around a DST transition, on or near the hour so ties are common."""
    base_time = rng.choice(["2024-11-02 22:00", "2025-03-08 22:00"])
    return after(
        rng.randrange(10) * HOUR + rng.choice([0, 0, -1, 1, 16, 900]), base_time
    )


def _random_dst_record(rng: random.Random) -> dict:
    choices = {
        "vendorid": [1, 1, 2, None],
        "passenger_count": [1, 1, 0, None],
        "trip_distance": [2, 2, 0, None],
        "pulocationid": [1, 1, 999, None],
        "tip_amount": [0, 2.01, -1.15, None],
        "total_amount": [9, -9, 50.01, None],
        "file_month": [date(2024, 11, 1), date(2025, 3, 1)],
        "source_file": ["a", "B", "é", "\N{TAXI}"],
    }
    overrides = {name: rng.choice(options) for name, options in choices.items()}
    return record(
        _random_dst_time(rng), rng.choice([0, 600, 615, HOUR, -60]), **overrides
    )


def _random_dst_document(rng: random.Random) -> dict:
    return make_document(
        _random_dst_time(rng),
        condition=rng.choice(["Rain", "Clear", "Snow", None]),
        temp=rng.choice([-7.0, 3.5, None]),
        delay=rng.choice([0, 2 * HOUR, 90 * 24 * HOUR]),
        name=rng.choice("XYZ"),
    )


def _edge_case_documents(city: str | None) -> list[dict]:
    def make_reading(seconds: int, *args, **kwargs) -> dict:
        return make_document(after(seconds), *args, name=city, **kwargs)

    duplicate = make_reading(60, "Snow", speed=10.0)
    return [
        duplicate,
        duplicate,
        make_reading(0, "Rain", speed=5.0),
        # A revision of the reading above.
        make_reading(0, "Clear", temp=None, delay=40 * 24 * HOUR),
        make_reading(2 * HOUR, "Drizzle", delay=2 * HOUR),
        make_reading(4 * HOUR + 1, "Thunderstorm", delay=2 * HOUR + 1),
        make_reading(4 * HOUR + 1, "Snow", delay=2 * HOUR + 0.5),
        make_reading(10 * HOUR + 1, "rain", temp=280.15),
        make_reading(16 * HOUR + 2, " Clear", speed=None),
        make_reading(17 * HOUR, main=None, wind=None, weather=None),
        make_reading(18 * HOUR, weather=[]),
        make_reading(
            19 * HOUR, weather=[None, {"main": "Mist"}, {"main": ""}, {"main": None}]
        ),
        make_document(None, name=city),
        make_document("1970-01-01", "Rain", name=city, fetched_at=NOON),
        make_document("1969-12-31 23:30", "Rain", name=city, fetched_at=NOON),
    ]


def _edge_case_bodies() -> list[str]:
    return [
        "",
        " \n\t",
        "{}",
        "null",
        "<html>Bad gateway</html>",
        make_json_body()[:-9],
        f"[{make_json_body()}]",
        f"{make_json_body()} {make_json_body()}",
        f"{make_json_body()}]",
        make_json_body(dt="1736942400"),
        make_json_body(dt=1736942400.5),
        make_json_body(dt=None),
        make_json_body(temp="12.5"),
        make_json_body(temp=True),
        make_json_body(speed=7),
        make_json_body(weather={"main": "Rain"}),
        make_json_body(weather=[]),
        make_json_body(main=None, wind=None),
        make_json_body(name="\N{CLOUD WITH RAIN}" * 50),
        make_json_body(name="é" * 51),
        make_json_body(name=7),
        make_json_body(condition="Rain" + " " * 47),
        make_json_body().replace('"dt"', '"DT"'),
    ]
