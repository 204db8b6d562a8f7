"""Revenue rollup with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.columns import sum_or_zero
from hailfare.functions.trips import is_high_value, payment_label

_LEVELS = ("pickup_month", "borough", "payment_type")
_MEASURES = ("trip_count", "high_value_trips", "revenue", "tips")


def rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, high-value trips, revenue and tips by month, pickup borough and payment type.

    ``depth`` is the number of grouping columns for a row. It distinguishes subtotal nulls from
    nulls caused by an unknown borough or payment type.
    """
    month = F.trunc(F.col("pickup_time").cast("date"), "month").alias("pickup_month")
    by_zone = trips.groupBy(
        month, F.col("pulocationid").alias("locationid"), "payment_type"
    ).agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_high_value()).alias("high_value_trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )
    enriched = by_zone.join(zones, "locationid", "left").withColumn(
        "payment_type", payment_label("payment_type")
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in _MEASURES]
    depth = (len(_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = enriched.rollup(*_LEVELS).agg(depth, *sum_exprs)

    # A rollup of empty input has no grand total row, so add a placeholder to guarantee one.
    empty_total = trips.sparkSession.range(1).select(F.lit(0).alias("depth"))
    with_total = subtotals.unionByName(empty_total, allowMissingColumns=True)
    return with_total.groupBy("depth", *_LEVELS).agg(*sum_exprs)
