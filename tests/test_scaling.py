"""Tests for query plan properties that matter at cluster scale but go unnoticed on small data."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from hailfare.analytics import queries as analytics
from hailfare.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from hailfare.quality import queries as quality
from tests.compare import assert_matches_sql

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_exact_quantiles_scan_input_once(spark, odd_data):
    shares_df = analytics.duration_shares(spark, odd_data.folder)
    shares_df.collect()
    final_plan, _ = explain_plan(shares_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_data):
    plan = explain_plan(analytics.high_value_hours(spark, odd_data.folder), "formatted")
    assert "GreaterThan(passenger_count,0.0)" in plan
    assert "fare_amount" not in plan


def test_lookup_over_broadcast_limit_falls_back_to_skew_join(spark, configure):
    skewed_df = spark.range(90_000).withColumn("key", F.expr("IF(id % 3 = 0, 0, id)"))
    counts_df = skewed_df.groupBy("key").count()
    assert "BroadcastHashJoin" in explain_plan(
        skewed_df.join(broadcast_if_small(counts_df), "key")
    )

    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    joined_df = skewed_df.join(broadcast_if_small(counts_df), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        analytics.route_duration_outliers,
        analytics.trip_rain_exposure,
        quality.refund_matching,
        quality.trip_key_violations,
    ],
)
def test_results_do_not_depend_on_broadcasting(spark, odd_data, configure, query):
    configure(NO_BROADCAST)
    assert_matches_sql(spark, query, odd_data.folder)
