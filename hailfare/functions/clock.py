"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` first convert to the session time zone,
which shifts values around DST transitions. These expressions avoid that implicit conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailfare.functions.columns import ColumnOrName, column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (column(end) - column(start)).cast("bigint")


def to_epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds without time zone conversion."""
    return seconds_between(F.expr(_EPOCH), time)


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow."""
    return F.try_add(F.expr(_EPOCH), column(seconds).try_cast("interval second"))


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(time).cast("date")


def start_of_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour.

    Uses a tumbling window, which Spark computes without calendar logic. As with any time window,
    rows with a null timestamp are dropped and only one is allowed per ``select`` or ``withColumn``.
    """
    return F.window(column(time), "1 hour")["start"]


def hour_of_week(time: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Sunday 00:00) to 167 (Saturday 23:00)."""
    return (F.dayofweek(time) - 1) * 24 + F.hour(time)


def to_utc(time: ColumnOrName, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to UTC.

    Ambiguous or nonexistent times at a DST transition use the offset from before the transition.
    """
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), column(time))
