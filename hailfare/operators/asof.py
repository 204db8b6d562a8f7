"""As-of join implemented as a bucketed equi-join to avoid sorting the large side."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailfare.operators.joins import broadcast_if_small


def as_of_join(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    max_age: int,
    bucket: int,
) -> DataFrame:
    """Left join each row to the latest event at or before its time, within ``max_age``.

    Times must be integers and event times must be unique. Each event is replicated to the time
    buckets it can match, and its validity interval ends before the next event. Each row therefore
    matches at most one event and is only compared with events in its own bucket.
    """
    event_time = F.col(event_time_col)
    row_time = F.col(time_col)
    bucket_ids = F.sequence(
        F.floor(event_time / bucket), F.floor((event_time + max_age) / bucket)
    )
    next_event_time = F.lead(event_time).over(
        Window.partitionBy("_bucket").orderBy(event_time)
    )
    intervals = (
        events.withColumn("_bucket", F.explode(bucket_ids))
        .withColumn("_last", F.least(event_time + max_age, next_event_time - 1))
        .filter(F.col("_last") >= F.col("_bucket") * bucket)
    )
    join_condition = (
        F.floor(row_time / bucket) == F.col("_bucket")
    ) & row_time.between(event_time, F.col("_last"))
    return df.join(broadcast_if_small(intervals), join_condition, "left").drop(
        "_bucket", "_last"
    )
