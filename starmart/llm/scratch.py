"""Intermediate tables of multi-step corpus jobs, written to the shared checkpoint folder.

A written table cuts the lineage: when an executor is lost, later steps read the files again
and recompute nothing before them. Written files also give later joins a known size, so Spark
can choose between broadcasting and shuffling from facts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.buckets import checkpoint_root


class Scratch:
    """Tables below a new folder of their own in the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self.written = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` and return it as read back from its files."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_by(self, df: DataFrame, key: str, parts: int) -> DataFrame:
        """The same, dealt into parts by `key`, so that later joins by it move only their other side."""
        self.written += 1
        name = f"{self.folder.rsplit('/', 1)[-1]}_{self.written}".replace("-", "_")
        writer = df.repartition(parts, key).write.option("compression", "zstd").option("path", f"{self.folder}/{self.written}")
        writer.format("parquet").bucketBy(parts, key).saveAsTable(name)
        saved = self.spark.table(name)
        # Only the catalog forgets the table; its files stay.
        saved.schema
        self.spark.sql(f"DROP TABLE {name}")
        return saved
