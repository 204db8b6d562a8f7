"""Tests that sketches and samples stay within their stated error bounds."""

import numpy as np
import pandas as pd

from hailfare.analytics import queries
from tests.compare import KEY, reference_trips


def test_duration_quantiles(spark, larger_data):
    trips = reference_trips(larger_data.folder)
    estimates = queries.approx_duration_quantiles(spark, larger_data.folder).collect()
    assert len(estimates) == trips.pulocationid.nunique(dropna=False) + 1
    for scope, zone, trip_count, *quantiles in estimates:
        zone_mask = (
            trips.pulocationid.isna() if zone is None else trips.pulocationid == zone
        )
        minutes = trips.seconds[zone_mask | (scope == "all")] / 60
        assert trip_count == len(minutes)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (minutes < estimate).mean() <= probability + 0.005
            assert (minutes <= estimate).mean() >= probability - 0.005


def test_distinct_counts(spark, larger_data):
    raw_trips = pd.read_parquet(larger_data.path("raw_trips"))
    groups = {("all", None, None): raw_trips}
    groups |= {
        ("month", month, None): rows for month, rows in raw_trips.groupby("file_month")
    }
    groups |= {
        ("file", None, name): rows for name, rows in raw_trips.groupby("source_file")
    }
    trip_key = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime"]

    estimates = queries.approx_distinct_counts(spark, larger_data.folder).collect()
    assert len(estimates) == len(groups)
    for *group_key, row_count, approx_trips, approx_routes in estimates:
        rows = groups[tuple(group_key)]
        assert row_count == len(rows)
        for estimate, columns in (
            (approx_trips, trip_key),
            (approx_routes, ["pulocationid", "dolocationid"]),
        ):
            exact_count = len(rows[columns].dropna().drop_duplicates())
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_stratified_sample_covers_all_zones_and_preserves_time_distribution(
    spark, larger_data
):
    trips = reference_trips(larger_data.folder)
    sample = queries.stratified_trip_sample(spark, larger_data.folder).toPandas()
    assert not sample.duplicated(KEY).any()
    assert len(sample.merge(trips, on=[*KEY, "pulocationid", "total_amount"])) == len(
        sample
    )

    stratum_sizes = trips.groupby("pulocationid", dropna=False).size().to_numpy()
    weights = sample.groupby("pulocationid", dropna=False).weight
    np.testing.assert_array_equal(weights.size(), np.ceil(stratum_sizes / 100))
    np.testing.assert_allclose(weights.sum(), stratum_sizes)

    ranks = np.searchsorted(
        np.sort(trips.pickup_time), np.sort(sample.pickup_time)
    ) / len(trips)
    assert np.abs(ranks - np.linspace(0, 1, len(sample))).max() <= 3 / np.sqrt(
        len(sample)
    )
