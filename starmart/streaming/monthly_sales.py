"""The monthly sales mart maintained continuously from a stream of staging rows.

Rows may arrive in any order and in any batches; a late row updates its own month whenever
it arrives and nothing is dropped for lateness, so no watermark bounds the state. Two
streaming queries share the input:

* `totals` sums revenue (exact decimal), units and unit-bearing lines per (year, month);
* `orders` drops repeated (year, month, sale_id) triples and counts the rest per month.

Both are Spark stateful aggregations whose state lives in the query checkpoints, so a
restart resumes from the last committed micro-batch without losing or double counting rows.
The deduplication state holds one entry per (month, order) and is spread over the state
store partitions by hash; only the per-month results, bounded by the number of months, are
written out, whole, after every micro-batch. The mart joins the two small results.

The number of state partitions is fixed by `spark.sql.shuffle.partitions` when a checkpoint
is first created; size it for the final number of orders before the first start, and prefer
the RocksDB state store provider for large state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schema as S
from starmart.functions import keys as K
from starmart.functions import measures as M
from starmart.operators.buckets import checkpoint_root
from starmart.plans import star


def read_staging_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Staging rows as a stream of Parquet files landing under `path`, with the declared layout.

    Every micro-batch takes a fixed time, so where many files land, limit its bytes, not its files.
    """
    reader = spark.readStream.schema(S.STAGING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def month_lines(staging: DataFrame) -> DataFrame:
    """Fact lines (an order id and a sale date) with their calendar year and month."""
    key = K.date_key("sale_date")
    return star.fact_rows(staging).select(
        K.year_of_key(key).alias("year"),
        K.month_of_key(key).alias("month"),
        F.col("id").alias("sale_id"),
        F.col("sale_quantity"),
        F.col("sale_total_price"),
    )


def month_totals(lines: DataFrame) -> DataFrame:
    """Additive per-month measures: exact revenue, units and lines with a quantity."""
    return lines.groupBy("year", "month").agg(
        M.exact_sum("sale_total_price").alias("revenue_exact"),
        M.units_total("sale_quantity").alias("units"),
        F.count("sale_quantity").alias("unit_lines"),
    )


def month_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per month: an order with lines in two months counts in both."""
    return (
        lines.select("year", "month", "sale_id")
        .dropDuplicates(["year", "month", "sale_id"])
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("orders_cnt"))
    )


def mart_of(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """The monthly mart from the two per-month results."""
    return totals.join(orders, ["year", "month"], "full").select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.coalesce("orders_cnt", F.lit(0)).cast("long").alias("orders_cnt"),
        M.ratio("units", "unit_lines").alias("avg_order_size"),
    )


class MonthlySalesStream:
    """Runs and reads the streaming monthly mart of one job.

    `name` identifies the job: its checkpoints live under the session's shared checkpoint
    folder and its results under `output`; starting again with the same name resumes.
    """

    def __init__(self, spark: SparkSession, name: str, output: str, checkpoints: str | None = None):
        self.spark = spark
        self.name = name
        self.output = output.rstrip("/")
        self.checkpoints = (checkpoints or f"{checkpoint_root(spark)}/{name}").rstrip("/")

    def _path(self, part: str) -> str:
        return f"{self.output}/{part}"

    def _start(self, result: DataFrame, part: str, trigger: dict) -> StreamingQuery:
        target = self._path(part)

        def publish(batch: DataFrame, batch_id: int) -> None:
            # The whole per-month result, a few hundred rows; a replayed batch writes it again.
            batch.repartition(1).write.mode("overwrite").parquet(target)

        return (
            result.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{self.checkpoints}/{part}")
            .queryName(f"{self.name}_{part}")
            .foreachBatch(publish)
            .trigger(**trigger)
            .start()
        )

    def start(self, staging_stream: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start both queries over `staging_stream`; `trigger` as for `DataStreamWriter.trigger`."""
        trigger = trigger or {"processingTime": "1 minute"}
        lines = month_lines(staging_stream)
        return [
            self._start(month_totals(lines), "totals", trigger),
            self._start(month_orders(lines), "orders", trigger),
        ]

    def run_available(self, staging_stream: DataFrame) -> DataFrame:
        """Process every row available now, then stop; returns the mart."""
        for query in self.start(staging_stream, {"availableNow": True}):
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
        return self.read()

    def read(self) -> DataFrame:
        totals = self.spark.read.parquet(self._path("totals"))
        orders = self.spark.read.parquet(self._path("orders"))
        return mart_of(totals, orders)
