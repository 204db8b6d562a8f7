"""Match refunds to the charges they reverse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.operators.joins import broadcast_if_small
from hailfare.operators.ordered import running_total
from hailfare.storage.scratch import materialize
from hailfare.transforms.trips import DELIVERY_ORDER, TRIP_KEY, filter_keyed_records

_PAYMENT_KEY = (*TRIP_KEY, "amount")

# How many consecutive rows of a file are numbered in one task.
ROWS_PER_BLOCK = 2**16


def match_refunds(records: DataFrame) -> DataFrame:
    """Return one row per refund, with its charge's source file and row, or nulls if unmatched.

    A refund is a record with a negative total. For each trip and absolute amount, the nth refund
    matches the nth charge in delivery order, regardless of which arrived first. Matching on row
    number avoids a pairwise comparison of the repeated records from a stuck meter.
    """
    payments = filter_keyed_records(records).filter("total_amount <> 0")
    entries = payments.select(
        *TRIP_KEY,
        F.abs("total_amount").alias("amount"),
        (F.col("total_amount") < 0).alias("is_refund"),
        *DELIVERY_ORDER,
    )
    refund_keys = broadcast_if_small(
        entries.filter("is_refund").select(*_PAYMENT_KEY).distinct()
    )
    # Materialize before deduplicating: Spark does not split a skewed key in a join whose
    # partitioning the next step could reuse.
    candidates = materialize(
        entries.join(refund_keys, list(_PAYMENT_KEY), "left_semi")
    ).distinct()

    block = F.struct(
        "source_file", F.floor(F.col("file_row") / ROWS_PER_BLOCK).alias("rows")
    )
    ranked = running_total(
        candidates, [*_PAYMENT_KEY, "is_refund"], block, ["file_row"], F.lit(1)
    )

    source_position = F.struct(*DELIVERY_ORDER)
    pairs = ranked.groupBy(*_PAYMENT_KEY, "running_total").agg(
        F.max(F.when(F.col("is_refund"), source_position)).alias("refund"),
        F.max(F.when(~F.col("is_refund"), source_position)).alias("charge"),
    )
    return pairs.filter("refund IS NOT NULL").select(
        "refund.source_file",
        "refund.file_row",
        "vendorid",
        "pickup_time",
        "amount",
        F.col("charge.source_file").alias("charge_file"),
        F.col("charge.file_row").alias("charge_row"),
    )
