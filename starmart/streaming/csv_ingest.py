"""Export files ingested as a stream into staging, malformed records set aside, exactly once.

Input is a stream of raw export records (file_name, record_no, record) read with their
declared layout. An export file may land whole or in pieces, at once or over time. Every micro-batch is parsed
with the declared 50-column staging layout (nothing is inferred), and its staging rows and
malformed records are written together to the partition named by the micro-batch id, then
the batch's files are logged as committed. Spark replays an unfinished micro-batch with the
same files after a restart, and the replay overwrites that same partition, so every record
lands once. A record is known by its file name and number, so one that was delivered before is
not loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schema as S
from starmart.operators.buckets import checkpoint_root
from starmart.plans import pipeline
from starmart.plans.incremental import BATCH, IncrementalStaging, batch_counts, rows_schema
from starmart.sources.export_records import parse_export_records
from starmart.sources.warehouse import Warehouse

RECORD = ["file_name", "record_no"]


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export records as a stream of Parquet files landing under `path`."""
    reader = spark.readStream.schema(S.EXPORT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class CsvIngestStream:
    """Streaming staging load; staging and quarantine share one table partitioned by batch."""

    def __init__(self, warehouse: Warehouse, name: str = "staging_stream", checkpoint: str | None = None):
        self.spark = warehouse.spark
        self.name = name
        self.target = IncrementalStaging(warehouse, name)
        self.checkpoint = checkpoint or f"{checkpoint_root(self.spark)}/{warehouse.database}.{name}"

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Parse and store one micro-batch of records; rerunning it gives the same partition."""
        table, log = self.target.table, self.target.table.log
        bid = f"s{batch_id:012d}"
        files = records.select("file_name").distinct()
        earlier = table.read(rows_schema()).where(F.col(BATCH) != bid).join(files, "file_name", "left_semi")
        fresh = records.dropDuplicates(RECORD).join(earlier.select(*RECORD), RECORD, "left_anti")
        table.write_batch(pipeline.load_rows(parse_export_records(fresh)), bid)
        unknown = {"delivered_at": F.lit(None).cast("timestamp"), "expected_rows": F.lit(None).cast("int")}
        log.commit(bid, batch_counts(table, bid).withColumns(unknown))

    def start(self, record_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        trigger = trigger or {"processingTime": "1 minute"}
        return (
            record_stream.writeStream.option("checkpointLocation", self.checkpoint)
            .queryName(self.name)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def run_available(self, record_stream: DataFrame) -> DataFrame:
        """Ingest every file available now, then stop; returns staging."""
        query = self.start(record_stream, {"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.staging()

    def staging(self) -> DataFrame:
        return self.target.staging()

    def quarantine(self) -> DataFrame:
        return self.target.quarantine()
