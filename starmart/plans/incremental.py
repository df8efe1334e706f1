"""Incremental loads: delivered export files into staging and the fact, exactly once per file.

A batch is the set of delivered files not loaded yet; before its
rows are written the batch is recorded as planned in the load log (its id and file names),
then its rows are written to the partition named by the batch id with dynamic partition
overwrite, and finally the batch is recorded as committed with per-file counts. A run that
stops anywhere leaves either no trace, a planned batch (which the next run redoes with the
same files into the same partition, replacing whatever was half written) or a committed one.
So every file lands once, however often runs stop and restart. Partitions are per batch, not
per file, so a table of millions of files still has few, large partitions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.plans import pipeline, star
from starmart.sources.export_records import parse_export_records
from starmart.sources.warehouse import Warehouse, path_exists

BATCH = "load_batch"
PLANNED, COMMITTED = "planned", "committed"

LOAD_LOG = T.StructType(
    [
        T.StructField(BATCH, T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("expected_rows", T.IntegerType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("quarantined", T.LongType()),
        T.StructField("matches", T.BooleanType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def batch_id(files: DataFrame) -> str:
    """Repeatable id of a set of files, whatever their order; no list of names leaves Spark."""
    row = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h")).first()
    return f"b{hashlib.sha256(f'{row.n}:{row.h}'.encode()).hexdigest()[:20]}"


class FileLoadLog:
    """The append-only log of planned and committed batches of one incremental table."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.path = f"{warehouse.folder(name)}/_load_log"

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOAD_LOG)
        return self.spark.read.schema(LOAD_LOG).parquet(self.path)

    def _append(self, rows: DataFrame) -> None:
        rows.select(*LOAD_LOG.names).coalesce(1).write.mode("append").parquet(self.path)

    def committed_batches(self) -> DataFrame:
        return self.read().where(F.col("state") == COMMITTED).select(BATCH).distinct()

    def committed_files(self) -> DataFrame:
        """One row per committed file with its counts (latest commit if logged twice)."""
        log = self.read().where(F.col("state") == COMMITTED)
        return log.groupBy("file_name").agg(
            F.max_by(F.struct(*[c for c in LOAD_LOG.names if c != "file_name"]), "logged_at").alias("r")
        ).select("file_name", "r.*")

    def unfinished_batch(self) -> str | None:
        """Id of a planned batch without a commit (there is at most one)."""
        planned = self.read().where(F.col("state") == PLANNED)
        first = planned.join(self.committed_batches(), BATCH, "left_anti").select(BATCH).orderBy(BATCH).first()
        return first[BATCH] if first else None

    def planned_files(self, bid: str) -> DataFrame:
        planned = self.read().where((F.col("state") == PLANNED) & (F.col(BATCH) == bid))
        return planned.select("file_name", "delivered_at", "expected_rows").distinct()

    def plan(self, files: DataFrame) -> str | None:
        """Log `files` as the next batch and return its id; None if there are no files."""
        if files.isEmpty():
            return None
        bid = batch_id(files)
        unknown = {n: F.lit(None).cast(LOAD_LOG[n].dataType) for n in ("loaded", "quarantined", "matches")}
        self._append(files.withColumns({BATCH: F.lit(bid), "state": F.lit(PLANNED), "logged_at": F.current_timestamp(), **unknown}))
        return bid

    def commit(self, bid: str, per_file: DataFrame) -> None:
        self._append(
            per_file.select(
                F.lit(bid).alias(BATCH),
                F.lit(COMMITTED).alias("state"),
                "file_name",
                "delivered_at",
                "expected_rows",
                "loaded",
                "quarantined",
                (F.col("loaded") + F.col("quarantined") == F.col("expected_rows")).alias("matches"),
                F.current_timestamp().cast("timestamp").alias("logged_at"),
            )
        )


class BatchedTable:
    """A table appended to in file batches: one partition per batch under `path`."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.path = f"{warehouse.folder(name)}/data"
        self.log = FileLoadLog(warehouse, name)

    def write_batch(self, rows: DataFrame, bid: str) -> None:
        """Replace the partition of batch `bid` with `rows` (other partitions untouched)."""
        (
            rows.withColumn(BATCH, F.lit(bid))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def read(self, schema: T.StructType) -> DataFrame:
        """Rows of committed batches only, with the batch column."""
        full = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).parquet(self.path)
        # One row per committed batch; Spark broadcasts it when its measured size allows.
        return rows.join(self.log.committed_batches(), BATCH, "left_semi")


def pending_files(manifest: DataFrame, log: FileLoadLog, as_of: dt.datetime | None) -> DataFrame:
    """Delivered files (by `as_of` when given) that no committed batch holds, in delivery order."""
    delivered = manifest.where(F.col("delivered_at").isNotNull())
    if as_of is not None:
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        delivered = delivered.where(F.unix_micros("delivered_at") <= F.lit(int(as_of.timestamp() * 1e6)))
    done = log.committed_files().select("file_name")
    return delivered.join(done, "file_name", "left_anti")


def run_file_batches(
    log: FileLoadLog,
    manifest: DataFrame,
    load: Callable[[str, DataFrame], DataFrame],
    as_of: dt.datetime | None = None,
    max_files: int | None = None,
) -> int:
    """Finish an unfinished batch, then load all pending files; returns the number of batches.

    All pending files make one batch, so the input is read once however many there are. With
    `max_files`, they are loaded in delivery order in batches of so many, for smaller steps.
    `load(batch_id, files)` writes the batch's partition and returns its per-file counts
    (file_name, loaded, quarantined).
    """
    runs, bid = 0, log.unfinished_batch()
    while True:
        if bid is None:
            pending = pending_files(manifest, log, as_of).select("file_name", "delivered_at", "expected_rows")
            if max_files is not None:
                pending = pending.orderBy("delivered_at", "file_name").limit(max_files)
            bid = log.plan(pending)
            if bid is None:
                return runs
        files = log.planned_files(bid)
        counts = load(bid, files.select("file_name"))
        known = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("loaded", "quarantined")]
        log.commit(bid, files.join(counts, "file_name", "left").select("file_name", "delivered_at", "expected_rows", *known))
        runs, bid = runs + 1, None


def rows_schema() -> T.StructType:
    """Staging rows and malformed records with their file, position and outcome."""
    more = {"file_name": T.StringType(), "record_no": T.LongType(), "record": T.StringType(), "reason": T.StringType(), "outcome": T.StringType()}
    return T.StructType(S.STAGING.fields + [T.StructField(n, t) for n, t in more.items()])


def batch_counts(table: BatchedTable, bid: str) -> DataFrame:
    """Loaded and quarantined records of each file in a written batch, which may hold no rows."""
    full = T.StructType(rows_schema().fields + [T.StructField(BATCH, T.StringType())])
    written = table.spark.read.schema(full).parquet(table.path).where(F.col(BATCH) == bid)
    return written.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == pipeline.LOADED).cast("long").alias("loaded"),
        F.count_if(F.col("outcome") == pipeline.QUARANTINED).cast("long").alias("quarantined"),
    )


# ------------------------------------------------------------------ staging append


class IncrementalStaging:
    """Staging and quarantine appended file batch by file batch from raw export records.

    Both live in one table partitioned by batch; `outcome` tells staging rows from malformed
    records, and every row keeps its file name and record number.
    """

    def __init__(self, warehouse: Warehouse, name: str = "staging_incremental"):
        self.table = BatchedTable(warehouse, name)
        self.spark = warehouse.spark

    def append(
        self,
        records: DataFrame,
        manifest: DataFrame,
        as_of: dt.datetime | None = None,
        max_files: int | None = None,
    ) -> int:
        """Load delivered files not loaded before; returns the number of batches loaded."""

        def load(bid: str, files: DataFrame) -> DataFrame:
            chosen = records.join(files, "file_name", "left_semi")
            self.table.write_batch(pipeline.load_rows(parse_export_records(chosen)), bid)
            return batch_counts(self.table, bid)

        return run_file_batches(self.table.log, manifest, load, as_of, max_files)

    def rows(self) -> DataFrame:
        return self.table.read(rows_schema())

    def staging(self) -> DataFrame:
        """The 50 staging columns of every well-formed record loaded so far."""
        return self.rows().where(F.col("outcome") == pipeline.LOADED).select(*S.STAGING_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.rows().where(F.col("outcome") == pipeline.QUARANTINED).select(
            "file_name", "record_no", "record", "reason"
        )

    def file_report(self) -> DataFrame:
        """Per loaded file: delivery time, expected, loaded and quarantined records, and match."""
        return self.table.log.committed_files().select(
            "file_name", "delivered_at", "expected_rows", "loaded", "quarantined", "matches", BATCH
        )


# ------------------------------------------------------------------ fact append

BASE_UNIT = "base"


class IncrementalFact:
    """The sales fact appended per file batch; the staging table it starts from is batch `base`."""

    def __init__(self, warehouse: Warehouse, name: str = "fact_sales_incremental"):
        self.table = BatchedTable(warehouse, name)
        self.spark = warehouse.spark

    def start(self, staging: DataFrame) -> None:
        """Build the fact of the already loaded staging table once (a rerun replaces it)."""
        self.append_rows(BASE_UNIT, staging)

    def append_rows(self, bid: str, staging: DataFrame) -> None:
        """Append the fact rows of staging rows that come from no file, once for each `bid`."""
        if self.table.log.committed_batches().where(F.col(BATCH) == bid).isEmpty():
            self.table.write_batch(star.fact_sales(staging), bid)
            unit = self.spark.createDataFrame([(bid, None, None)], "file_name string, delivered_at timestamp, expected_rows int")
            none = F.lit(0).cast("long")
            self.table.log.commit(bid, unit.withColumns({"loaded": none, "quarantined": none}))

    def append_files(self, records: DataFrame, max_files: int | None = None) -> int:
        """Append the fact rows of every file of `records` not appended before."""
        manifest = (
            records.groupBy("file_name")
            .agg(F.count_if(F.col("record_no") != 1).cast("int").alias("expected_rows"))
            .select("file_name", F.current_timestamp().cast("timestamp").alias("delivered_at"), "expected_rows")
        )

        def load(bid: str, files: DataFrame) -> DataFrame:
            parsed = parse_export_records(records.join(files, "file_name", "left_semi")).drop("record")
            # Parsing is most of the work, and its result is needed for the rows and for the counts.
            path = f"{self.table.warehouse.folder(self.table.name)}/parsed/{uuid.uuid4().hex}"
            parsed.write.parquet(path)
            parsed = self.spark.read.schema(parsed.schema).parquet(path)
            self.table.write_batch(star.fact_sales(parsed.where(F.col("reason").isNull())), bid)
            return parsed.groupBy("file_name").agg(
                F.count_if(F.col("reason").isNull()).cast("long").alias("loaded"),
                F.count_if(F.col("reason").isNotNull()).cast("long").alias("quarantined"),
            )

        return run_file_batches(self.table.log, manifest, load, None, max_files)

    def read(self) -> DataFrame:
        return self.table.read(S.FACT_SALES).select(*S.FACT_SALES.names)


def cutoff_times(spark: SparkSession, manifest: DataFrame, waves: int) -> list[dt.datetime]:
    """Delivery times splitting the delivered files into `waves` equal waves (metadata only)."""
    fractions = [i / waves for i in range(1, waves)]
    row = manifest.where(F.col("delivered_at").isNotNull()).agg(
        F.percentile_approx(F.col("delivered_at").cast("double"), fractions, 10000).alias("q")
    ).first()
    if row is None or row.q is None:
        return []
    return [dt.datetime.fromtimestamp(v, dt.timezone.utc) for v in row.q]
