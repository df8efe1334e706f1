"""Tables kept in hash buckets by key, so a merge rewrites only the buckets a batch touches.

A bucketed table holds its rows in folders by version and bucket, where a key's bucket is
`pmod(hash(key), buckets)`. An index names each bucket's current folder. A merge replaces the
rows of some keys: it reads the touched buckets, writes them with the new rows to a new version
and then adds one file to the index, which switches all of them at once. Until then readers see
the old version, and a merge that stops midway leaves it whole and can be run again. Replaced
versions stay on disk for readers that still use them.

NULL is an ordinary key value here (a mart has a row for the NULL product id), so keys are
matched with null-safe equality and the hash marks NULL positions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.warehouse import path_exists

BUCKET = "_bucket"
# A merge reads and rewrites whole buckets, so they stay small as the table grows.
LEAST_BUCKETS, ROWS_PER_BUCKET = 8, 1_000_000
# Tasks that share the writing of a bucket: with one task each, few buckets leave most cores idle.
WRITERS_PER_BUCKET = 8

INDEX = "version long, buckets int, _bucket int, folder string, columns string"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    cols = [F.col(k) for k in keys]
    return F.pmod(F.xxhash64(*cols, *[c.isNull() for c in cols]), F.lit(buckets)).cast("int")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; the warehouse's own folder when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


class BucketedTable:
    """A keyed table at `path`, hash-bucketed by `keys`; it exists once `create` has run."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def keep(self, rows: DataFrame) -> DataFrame:
        """`rows` written beside the table and read back, for steps that need them more than once."""
        path = f"{self.path}/inputs/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _write(self, rows: DataFrame, version: int, buckets: int, touched: Sequence[int] | None = None) -> None:
        """Write `rows` as the new content of the touched buckets (of all, if None), then switch."""
        folder = f"version={uuid.uuid4().hex}"
        target = f"{self.path}/data/{folder}"
        placed = rows.withColumn(BUCKET, bucket_of(self.keys, buckets))
        writer = F.pmod(F.xxhash64(F.lit(BUCKET), *self.keys), F.lit(WRITERS_PER_BUCKET))
        placed.repartition(BUCKET, writer).sortWithinPartitions(BUCKET, *self.keys).write.partitionBy(BUCKET).parquet(target)
        schema = T.StructType([*rows.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        written = {r[BUCKET] for r in self.spark.read.schema(schema).parquet(target).select(BUCKET).distinct().collect()}
        current = range(buckets) if touched is None else touched
        index = [(version, buckets, b, folder if b in written else None, rows.schema.json()) for b in current]
        self.spark.createDataFrame(index, INDEX).coalesce(1).write.mode("append").parquet(f"{self.path}/index")

    def _current(self) -> tuple[int, int, dict[int, str], T.StructType]:
        """Latest version, number of buckets, folder of each bucket that has rows, and the columns."""
        index = self.spark.read.schema(INDEX).parquet(f"{self.path}/index")
        latest = index.groupBy(BUCKET).agg(F.max(F.struct("version", "buckets", "folder", "columns")).alias("r")).select(BUCKET, "r.*").collect()
        newest = max(latest, key=lambda r: r["version"])
        columns = T.StructType.fromJson(json.loads(newest["columns"]))
        return newest["version"], newest["buckets"], {r[BUCKET]: r["folder"] for r in latest if r["folder"]}, columns

    def create(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table with `rows`. The number of buckets may grow, never shrink."""
        rows = self.keep(rows)
        version, before = self._current()[:2] if path_exists(self.spark, f"{self.path}/index") else (0, 0)
        self._write(rows, version + 1, max(LEAST_BUCKETS, before, ceil(rows.count() / ROWS_PER_BUCKET)))
        return self.read()

    def _read(self, folders: dict[int, str], columns: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], columns)
        paths = [f"{self.path}/data/{folder}/{BUCKET}={b}" for b, folder in sorted(folders.items())]
        return self.spark.read.schema(columns).parquet(*paths)

    def read(self) -> DataFrame:
        _, _, folders, columns = self._current()
        return self._read(folders, columns)

    def _touched(self, touched_keys: DataFrame, buckets: int) -> list[int]:
        """Numbers of the buckets holding any of `touched_keys`: at most `buckets` integers."""
        rows = touched_keys.select(bucket_of(self.keys, buckets).alias(BUCKET)).distinct().collect()
        return sorted(r[BUCKET] for r in rows)

    def read_buckets(self, touched_keys: DataFrame) -> DataFrame:
        """Rows of the buckets holding any of `touched_keys`; other buckets' files aren't listed."""
        _, buckets, folders, columns = self._current()
        return self._read({b: folders[b] for b in self._touched(touched_keys, buckets) if b in folders}, columns)

    def merge(self, touched_keys: DataFrame, replacement: DataFrame) -> DataFrame:
        """Replace the rows of `touched_keys` by `replacement` (rows for those keys only)."""
        version, buckets, folders, columns = self._current()
        touched_keys = self.keep(touched_keys.select(*self.keys).distinct())
        touched = self._touched(touched_keys, buckets)
        old = self._read({b: folders[b] for b in touched if b in folders}, columns).alias("o")
        cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"t.{k}")) for k in self.keys]
        if old.count() > 2 * ROWS_PER_BUCKET * len(touched) and self.read().count() > buckets * ROWS_PER_BUCKET:
            # The table has outgrown its buckets, so it is dealt out anew before the merge.
            self.create(self.read())
            return self.merge(touched_keys, replacement)
        kept = old.join(touched_keys.alias("t"), cond, "left_anti")
        self._write(kept.unionByName(replacement.select(*columns.names)), version + 1, buckets, touched)
        return self.read()
