"""All six marts kept current from a stream of staging rows.

Each micro-batch is merged as a batch of files is: its fact rows are appended, the dimension rows
that it changes are picked anew, and the mart groups that it touches are recomputed, which takes
back their old labels and prices. A late row touches its own month and product whenever it comes,
so nothing is dropped for lateness.

A stop can fall between any two steps. Spark then repeats the micro-batch under the same number,
and the merge finds what it has already done, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart import schema as S
from starmart.operators.buckets import checkpoint_root
from starmart.plans.marts import mart_rows
from starmart.plans.merges import IncrementalMarts
from starmart.sources.warehouse import Warehouse


class MartsStream:
    """Runs and reads the streamed marts of one warehouse; starting again with it resumes."""

    def __init__(self, warehouse: Warehouse, checkpoint: str | None = None):
        self.state = IncrementalMarts(warehouse)
        self.checkpoint = checkpoint or f"{checkpoint_root(warehouse.spark)}/{warehouse.database}/marts"

    def start(self, staging_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start merging `staging_stream`; `trigger` as for `DataStreamWriter.trigger`."""
        if not self.state.is_built():
            self.state.build(staging_stream.sparkSession.createDataFrame([], S.STAGING))

        def merge(batch: DataFrame, number: int) -> None:
            self.state.merge_rows(f"stream-{number}", batch)

        writer = staging_stream.writeStream.foreachBatch(merge).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 minutes"})).start()

    def run_available(self, staging_stream: DataFrame) -> None:
        """Merge every row available now, then stop."""
        self.start(staging_stream, {"availableNow": True}).awaitTermination()

    def read(self, mart: str) -> DataFrame:
        return self.state.read(mart)

    def rows(self) -> DataFrame:
        """Rows of all six marts in one layout."""
        return mart_rows({name: self.read(name) for name in S.MARTS})
