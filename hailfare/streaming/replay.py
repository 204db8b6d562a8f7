"""Backfill a streaming job from historical data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of
from hailfare.storage.scratch import create_scratch_folder, short_lived
from hailfare.streaming.job import StreamJob


@dataclass(frozen=True)
class ReplaySource:
    """Historical rows and the name of their arrival date or timestamp column."""

    rows: DataFrame
    arrived_at: str

    def deliveries(self, num_batches: int) -> list[DataFrame]:
        """Split all rows into batches covering equal intervals of arrival time, earliest first."""
        arrival = F.col(self.arrived_at)
        min_date, max_date = self.rows.agg(
            date_of(F.min(arrival)), date_of(F.max(arrival))
        ).first()
        if min_date is None:
            return [self.rows.limit(0)] * (num_batches - 1) + [self.rows]
        batch_dfs, remaining_df = [], self.rows
        for index in range(1, num_batches):
            cutoff = F.lit(min_date + (max_date - min_date) * index / num_batches)
            batch_dfs.append(remaining_df.filter(arrival < cutoff))
            remaining_df = self.rows.filter((arrival >= cutoff) | arrival.isNull())
        return [*batch_dfs, remaining_df]


@short_lived()
def replay(job: StreamJob, *histories: ReplaySource, deliveries: int = 3) -> None:
    """Replay historical input through a new job in arrival order.

    Each batch is written to a landing folder. The job then resumes from its checkpoint, processes
    the new files and stops, just as it does in a scheduled run.
    """
    spark = job.warehouse.spark
    folders = [create_scratch_folder(spark, "landing") for _ in histories]
    streams = [
        spark.readStream.schema(history.rows.schema).parquet(folder)
        for history, folder in zip(histories, folders, strict=True)
    ]
    for batch_dfs in zip(
        *(history.deliveries(deliveries) for history in histories), strict=True
    ):
        for batch_df, folder in zip(batch_dfs, folders, strict=True):
            batch_df.write.mode("append").parquet(folder)
        job.start(*streams).awaitTermination()
