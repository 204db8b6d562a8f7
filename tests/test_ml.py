"""Tests that compare exact fits with NumPy and evaluate predictions on held-out trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hailfare.errors import ConvergenceError
from hailfare.ml import (
    anomalies,
    clusters,
    duration,
    fitting,
    forecast,
    high_value,
    queries,
)
from hailfare.ml.fitting import least_squares
from hailfare.operators.frames import create_local_df
from hailfare.transforms.trips import to_trips
from hailfare.transforms.weather import to_readings
from tests.build import after, documents, record, records
from tests.compare import KEY, assert_same_rows, reference_trips, values

MARCH = "2025-03-01"
CLASSES = {"Clear": "Clear", "Snow": "Snowy"} | dict.fromkeys(
    ["Rain", "Drizzle", "Thunderstorm"], "Rainy"
)


def trips_with_weather(dataset) -> pd.DataFrame:
    """Join trips to the latest weather class in their pickup hour, dropping unmatched trips."""
    readings = pd.read_parquet(dataset.path("city_weather")).dropna(subset="dt")
    readings["hour"] = pd.to_datetime(readings["dt"] // 3600 * 3600, unit="s")
    latest_readings = readings.sort_values(["dt", "file_name"]).drop_duplicates(
        "hour", keep="last"
    )
    class_by_hour = (
        latest_readings.set_index("hour")
        .weather.str[0]
        .str["main"]
        .map(CLASSES)
        .fillna("Other")
    )
    trips = reference_trips(dataset.folder)
    trips["hour"] = trips.pickup_time.dt.floor("h")
    return trips.assign(weather=trips.hour.map(class_by_hour)).dropna(subset="weather")


def get_logged_metrics(caplog) -> dict[str, float]:
    return next(
        entry.args for entry in caplog.records if entry.name == queries.log.name
    )


@pytest.fixture(autouse=True)
def log_reports(caplog):
    caplog.set_level("INFO", queries.log.name)


def test_tip_regression(spark, odd_data):
    valid_trips = trips_with_weather(odd_data).query(
        "payment_type == 1 and tip_amount.notna() and fare_amount > 0"
        " and 0 < trip_distance <= 100 and 60 <= seconds <= 10800"
    )
    features = pd.DataFrame(
        {
            "intercept": 1,
            "duration": valid_trips.seconds / 60,
            "distance": valid_trips.trip_distance,
            "rainy": valid_trips.weather == "Rainy",
            "snowy": valid_trips.weather == "Snowy",
        }
    )
    expected = np.linalg.lstsq(
        features.astype(float), 100 * valid_trips.tip_amount / valid_trips.fare_amount
    )[0]
    actual = queries.tip_regression(spark, odd_data.folder).toPandas().set_index("term")
    np.testing.assert_allclose(
        actual.coefficient[features.columns], expected, rtol=1e-8
    )
    assert set(actual.trip_count) == {len(valid_trips)}


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(9).selectExpr(
        "id AS a", "2 * id AS b", "4 AS c", "1 + 3 * id AS y"
    )
    coefficients = least_squares(df, ["a", "b", "c"], "y").coefficients
    assert coefficients["a"] + 2 * coefficients["b"] == pytest.approx(3)
    assert coefficients["intercept"] + 4 * coefficients["c"] == pytest.approx(1)


def test_demand_factors_match_poisson_maximum_likelihood(spark, larger_data):
    trips = trips_with_weather(larger_data)
    hourly_counts = trips.groupby(["hour", "weather"]).size().reset_index(name="n")
    weather_dummies = pd.get_dummies(hourly_counts.weather).drop(columns="Clear")
    design = np.hstack(
        [weather_dummies, pd.get_dummies(hourly_counts.hour.dt.strftime("%a %H"))]
    ).astype(float)
    weights = np.linalg.lstsq(design, np.log(hourly_counts.n))[0]
    for _ in range(20):
        mean = np.exp(design @ weights)
        weights += np.linalg.solve(
            design.T * mean @ design, design.T @ (hourly_counts.n - mean)
        )

    actual = queries.weather_demand_effect(spark, larger_data.folder).toPandas()
    actual = actual.set_index("weather_class")
    factors = np.exp(weights[: weather_dummies.shape[1]])
    np.testing.assert_allclose(
        actual.demand_factor[["Clear", *weather_dummies]], [1, *factors], rtol=1e-9
    )
    assert (
        actual.hour_count.to_dict() == hourly_counts.groupby("weather").size().to_dict()
    )
    assert (
        actual.trip_count.to_dict()
        == hourly_counts.groupby("weather").n.sum().to_dict()
    )


def test_duration_model_outperforms_median_baseline(spark, larger_data, caplog):
    trips = reference_trips(larger_data.folder).query("60 <= seconds <= 10800")
    train = trips[trips.pickup_time < MARCH]
    holdout = trips[trips.pickup_time >= MARCH]
    scored = (
        queries.trip_duration_model(spark, larger_data.folder)
        .toPandas()
        .merge(holdout, on=KEY)
    )
    assert len(scored) == len(holdout)
    np.testing.assert_allclose(scored.actual_minutes, scored.seconds / 60)
    assert scored.predicted_minutes.between(0, np.inf, inclusive="neither").all()

    metrics = {
        "model_error": (scored.predicted_minutes - scored.actual_minutes).abs().mean(),
        "baseline_error": (train.seconds.median() / 60 - scored.actual_minutes)
        .abs()
        .mean(),
    }
    assert metrics["model_error"] <= 0.6 * metrics["baseline_error"]
    assert get_logged_metrics(caplog) == pytest.approx(metrics)


def test_high_value_model_meets_auc_threshold_and_outperforms_baseline(
    spark, larger_data, caplog
):
    trips = reference_trips(larger_data.folder, clean=True).dropna(
        subset="total_amount"
    )
    train = trips[trips.pickup_time < MARCH]
    holdout = trips[trips.pickup_time >= MARCH]
    scored = queries.high_value_trip_model(spark, larger_data.folder).toPandas()
    scored = scored.merge(holdout, on=KEY)
    is_high_value = scored.total_amount > 50
    assert len(scored) == len(holdout)
    assert (scored.is_high_value == is_high_value).all()
    assert scored.probability.between(0, 1).all()

    mean_rank = scored.probability.rank()[is_high_value].mean()
    metrics = {
        "area_under_roc": (mean_rank - (is_high_value.sum() + 1) / 2)
        / (~is_high_value).sum(),
        "model_error": ((scored.probability - is_high_value) ** 2).mean(),
        "baseline_error": (
            ((train.total_amount > 50).mean() - is_high_value) ** 2
        ).mean(),
    }
    assert metrics["area_under_roc"] >= 0.85
    assert metrics["model_error"] < metrics["baseline_error"]
    assert get_logged_metrics(caplog) == pytest.approx(metrics)


def test_saved_models_handle_missing_and_unseen_feature_values(spark, tmp_path):
    rows = (
        record(after(km), 200 * km, trip_distance=km, total_amount=9 * km)
        for km in (1, 4, 9)
    )
    train_df = to_trips(records(spark, *rows))
    readings_df = to_readings(documents(spark))
    duration.train(
        duration.prepare_examples(train_df, readings_df), f"{tmp_path}/duration"
    )
    high_value.train(high_value.examples(train_df), f"{tmp_path}/value")

    incomplete_record = record(trip_distance=None, pulocationid=None, dolocationid=999)
    booking_df = duration.prepare_examples(
        to_trips(records(spark, incomplete_record)), readings_df
    ).drop("dropoff_time")
    assert (
        1
        < duration.predict(booking_df, f"{tmp_path}/duration").first().predicted_minutes
        < 180
    )
    assert (
        0 < high_value.predict(booking_df, f"{tmp_path}/value").first().probability < 1
    )


def test_forecast_outperforms_hour_of_day_mean_baseline(spark, larger_data, caplog):
    trips = reference_trips(larger_data.folder).dropna(subset="pulocationid")
    train = trips[trips.pickup_time.between("2024-11-01", MARCH, inclusive="left")]
    predictions = (
        queries.zone_demand_forecast(spark, larger_data.folder).toArrow().to_pandas()
    )
    assert len(predictions) == 744 * train.pulocationid.nunique()
    assert predictions.predicted_trips.between(0, np.inf, inclusive="left").all()

    def count_trips(df, time_bucket):
        counts = df.groupby(["pulocationid", time_bucket(df.pickup_time)]).size()
        return counts.reindex(
            [predictions.pulocationid, time_bucket(predictions.hour_start)],
            fill_value=0,
        )

    np.testing.assert_array_equal(
        predictions.actual_trips, count_trips(trips, lambda t: t.dt.floor("h"))
    )
    np.testing.assert_allclose(
        predictions.baseline_trips, count_trips(train, lambda t: t.dt.hour) / 120
    )

    metrics = {
        f"{name}_{level}_error": np.sqrt(((df[column] - df.actual_trips) ** 2).mean())
        for name, column in (
            ("model", "predicted_trips"),
            ("baseline", "baseline_trips"),
        )
        for level, df in (
            ("zone", predictions),
            ("city", predictions.groupby("hour_start").sum()),
        )
    }
    assert metrics["model_zone_error"] <= 1.05 * metrics["baseline_zone_error"]
    assert metrics["model_city_error"] <= 0.97 * metrics["baseline_city_error"]
    assert get_logged_metrics(caplog) == pytest.approx(metrics)


def test_forecast_has_no_data_leakage_from_horizon(odd_data):
    trips_df = odd_data.trips().where("pulocationid < 9")
    with_horizon_df, without_horizon_df = (
        forecast.forecast_zones(
            df,
            odd_data.city_readings(),
            queries.TRAINING_PERIOD,
            queries.FORECAST_HORIZON,
        )
        for df in (
            trips_df,
            trips_df.where(~queries.FORECAST_HORIZON.holds("pickup_time")),
        )
    )
    assert_same_rows(
        with_horizon_df.drop("actual_trips"), without_horizon_df.drop("actual_trips")
    )


def test_zones_are_assigned_to_nearest_centroid(spark, larger_data):
    trips = reference_trips(larger_data.folder)
    counts = pd.crosstab(trips.pulocationid, trips.pickup_time.dt.hour)
    counts = counts[counts.sum(axis=1) >= 24]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    clusters_df = queries.zone_profile_clusters(spark, larger_data.folder)
    zones = clusters_df.toPandas().sort_values("pulocationid")
    assert zones.pulocationid.tolist() == counts.index.tolist()
    assert zones.cluster.equals(zones.groupby("cluster").pulocationid.transform("min"))
    centroids = [
        profiles[zones.cluster == cluster_id].mean(axis=0)
        for cluster_id in zones.cluster.unique()
    ]
    assert len(centroids) == 4
    min_distances = np.min(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids], axis=0
    )
    np.testing.assert_allclose(zones.distance, min_distances, atol=1e-9)
    assert (min_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    reordered_df = clusters.build_daily_profiles(larger_data.trips()).orderBy(
        F.desc("trip_count")
    )
    assert_same_rows(clusters.cluster_zones(reordered_df), clusters_df)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [(1, 24, [1.0, 0.0]), (2, 24, [0.0, 1.0]), (3, 48, [1.0, 0.0])]
    profiles_df = create_local_df(
        spark, rows, "pulocationid int, trip_count int, profile array<double>"
    )
    clusters_df = clusters.cluster_zones(profiles_df)
    assert values(clusters_df, "pulocationid", "cluster", "distance") == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 0),
    ]


def test_detects_injected_anomalies(spark):
    normal_rows = [
        record(after(n), 540 + n, fare_amount=9 + n / 50) for n in range(100)
    ]
    anomalous_rows = [
        record(after(-4), fare_amount=95.0),
        record(after(-3), -600),
        record(after(-2), trip_distance=900.0),
        record(after(-1), trip_distance=None),
    ]
    trips_df = to_trips(records(spark, *normal_rows, *anomalous_rows))
    scored_df = anomalies.score(trips_df, anomalies.fit_baselines(trips_df))
    findings = [finding for _, finding in values(scored_df, "pickup_time", "finding")]
    assert findings == [
        "fare_too_high",
        "duration_too_low",
        "distance_too_high",
        *[None] * 101,
    ]


def test_trip_without_peer_group_uses_nearest_baseline_or_gets_null_score(spark):
    normal_rows = [
        record(after(n), 540 + n, fare_amount=9 + n / 50) for n in range(100)
    ]
    rows_without_peers = [
        record(after(-3), trip_distance=5000.0, dolocationid=77),
        record(after(-2), trip_distance=3.6, fare_amount=95.0, pulocationid=88),
        record(after(-1), trip_distance=None),
    ]
    trips_df = to_trips(records(spark, *normal_rows, *rows_without_peers))
    scored_df = anomalies.score(trips_df, anomalies.fit_baselines(trips_df))
    rows = values(scored_df, "pickup_time", "finding", "anomaly_score")[:3]
    assert [row[1] for row in rows] == ["distance_too_high", "fare_too_high", None]
    assert rows[2][2] is None


def test_raises_convergence_error_at_iteration_limit(spark, odd_data, monkeypatch):
    monkeypatch.setattr(fitting, "_MAX_SWEEPS", 1)
    monkeypatch.setattr(clusters, "_MAX_STEPS", 1)
    for query in (queries.weather_demand_effect, queries.zone_profile_clusters):
        with pytest.raises(ConvergenceError):
            query(spark, odd_data.folder)
