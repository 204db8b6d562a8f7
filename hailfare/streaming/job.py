"""Base class and input types for streaming jobs.

Records arrive up to months late and meter clocks can be years off, so an event-time watermark
would drop valid rows, and without one the state store would grow unbounded. Jobs over such data
therefore keep state in *ledgers*: warehouse tables partitioned by event time. Each micro-batch
finds the rows that are new to the ledger, stores them, and recomputes the affected part of the
result. Every step is idempotent, so Spark's replay of a failed batch still gives exactly-once
results.
"""

from abc import ABC, abstractmethod
from enum import Enum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hailfare.sources.landing import StreamSource
from hailfare.storage.scratch import short_lived
from hailfare.storage.warehouse import Table, TableSpec, Warehouse


class Input(Enum):
    """The type of data in an input stream."""

    RECORDS = "meter records"
    FILES = "fetched weather files"
    DOCUMENTS = "weather documents"


class StreamJob(ABC):
    """A job that maintains the ``result_spec`` table from one stream per entry in ``inputs``."""

    inputs: tuple[Input, ...]
    result_spec: TableSpec

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables: list[Table] = []
        self.result = self.own(self.result_spec)

    def own(self, spec: TableSpec) -> Table:
        """Get or create a table that this job writes, and register it in ``tables``."""
        self.tables.append(self.warehouse.table(spec))
        return self.tables[-1]

    @abstractmethod
    def prepare(self, *input_dfs: DataFrame) -> DataFrame:
        """Transform one micro-batch of each input into the rows that ``update`` needs."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows. Must be idempotent."""

    def start(
        self, *streams: DataFrame | StreamSource, every: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint stored alongside its tables.

        It processes the available data and stops, unless ``every`` sets a trigger interval such as
        "5 minutes".
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = f"{self.warehouse.location}/_checkpoints/{self.result_spec.name}"
        sources = [
            s if isinstance(s, StreamSource) else StreamSource(s) for s in streams
        ]
        # One checkpoint must cover all inputs, so union them with one struct column per input.
        tagged_dfs = (
            source.arrivals.selectExpr(f"struct(*) input_{n}")
            for n, source in enumerate(sources)
        )
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        writer = union_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(partial(self._apply, sources)).start()

    def _apply(
        self, sources: list[StreamSource], batch_df: DataFrame, batch_id: int
    ) -> None:
        with short_lived():
            input_dfs = (
                source.load(batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*"))
                for source, name in zip(sources, batch_df.columns, strict=True)
            )
            self.update(self.prepare(*input_dfs), batch_id)
