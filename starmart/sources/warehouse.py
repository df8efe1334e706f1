"""Catalog tables of the warehouse.

A table is replaced by writing the new rows to a fresh snapshot folder and only then pointing
the catalog table at it. A failed or interrupted write therefore never touches what readers
see, a job may read a table while it writes that table's next version, and a rerun never
meets a half-written folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    A missing column is an error, never silently filled with NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _snapshot_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """One catalog database whose tables keep their files under `root`.

    `root` defaults to the session's `spark.sql.warehouse.dir`, the shared storage the
    cluster names for tables. The database is created when missing.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = database
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")
        self._written: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    # ------------------------------------------------------------------ naming
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def folder(self, table: str) -> str:
        return f"{self.root}/{self.database}.db/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.name(table))}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise ValueError(f"{self.name(table)} has no location")

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.name(table))}").collect()
        return {r["key"]: r["value"] for r in rows}

    # ------------------------------------------------------------------ writes
    def _write_snapshot(self, df: DataFrame, table: str, sort_by: Sequence[str]) -> str:
        location = f"{self.folder(table)}/{_snapshot_id()}"
        out = df
        if sort_by:
            # Range partitioning plus a local sort leaves the files globally ordered by the
            # sort key, which keeps Parquet min/max statistics tight for data skipping.
            out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(location)
        self._written.setdefault(table, []).append(location)
        return location

    def _create(self, table: str, schema: T.StructType, location: str, properties: dict[str, str]) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        props = ""
        if properties:
            props = " TBLPROPERTIES (" + ", ".join(
                f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items()
            ) + ")"
        self.spark.sql(
            f"CREATE TABLE {_quote(self.name(table))} ({columns}) USING parquet "
            f"LOCATION {_sql_string(location)}{props}"
        )

    def replace(
        self,
        df: DataFrame,
        table: str,
        *,
        sort_by: Sequence[str] = (),
        schema: T.StructType | None = None,
        properties: dict[str, str] | None = None,
    ) -> DataFrame:
        """Replace the table's rows and its definition with `df` (written first, then swapped)."""
        if schema is not None:
            df = conform(df, schema)
        location = self._write_snapshot(df, table, sort_by)
        return self.publish(table, df.schema, location, properties)

    def snapshot_folder(self, table: str) -> str:
        """A fresh folder for the next version of `table`; nothing reads it until published."""
        return f"{self.folder(table)}/{_snapshot_id()}"

    def publish(
        self,
        table: str,
        schema: T.StructType,
        location: str,
        properties: dict[str, str] | None = None,
    ) -> DataFrame:
        """Point `table` (definition replaced by `schema`) at files already written to `location`.

        Columns of the files that `schema` does not name are ignored by readers. A table whose
        definition stays is switched in one step; only a changed one is dropped and made anew.
        """
        make_folder(self.spark, location)
        given = dict(properties or {})
        columns = [(f.name, f.dataType) for f in schema.fields]
        if self.exists(table) and [(f.name, f.dataType) for f in self.table(table).schema.fields] == columns and (
            given.items() <= self.properties(table).items()
        ):
            self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} SET LOCATION {_sql_string(location)}")
            self.spark.sql(f"REFRESH TABLE {_quote(self.name(table))}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.name(table))}")
            self._create(table, schema, location, given)
        return self.table(table)

    def ensure(self, table: str, schema: T.StructType, properties: dict[str, str] | None = None) -> bool:
        """Create an empty table with its declared definition when it does not exist yet.

        Returns True when the table was created.
        """
        if self.exists(table):
            return False
        location = self.snapshot_folder(table)
        make_folder(self.spark, location)
        self._create(table, schema, location, dict(properties or {}))
        return True

    def remove_replaced(self) -> None:
        """Delete the snapshots that this object wrote and has replaced since.

        Snapshots of other runs stay: they may still be in use, and are for their owner to clear.
        """
        for locations in self._written.values():
            while len(locations) > 1:
                _delete_folder(self.spark, locations.pop(0))

    def earlier_versions(self, table: str) -> list[str]:
        """Folders of the table's versions that still have files but are not the current one."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder(table))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath() for s in files.listStatus(path)] if files.exists(path) else []
        current = self.location(table).split("/")
        return [p.toString() for p in found if p.getName() not in current and files.getContentSummary(p).getLength() > 0]

    def reload(self, df: DataFrame, table: str, *, sort_by: Sequence[str] = ()) -> DataFrame:
        """Replace the rows of an existing table but keep its definition (columns, properties).

        The rows are bound to the table's declared columns by name and cast to its types.
        """
        if not self.exists(table):
            raise ValueError(f"{self.name(table)} does not exist; create it with ensure() first")
        declared = self.table(table).schema
        location = self._write_snapshot(conform(df, declared), table, sort_by)
        self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} SET LOCATION {_sql_string(location)}")
        self.spark.sql(f"REFRESH TABLE {_quote(self.name(table))}")
        return self.table(table)


def _delete_folder(spark: SparkSession, location: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_counts(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]], name_column: str = "table_name") -> DataFrame:
    """One row per (name, table): the table's row count, computed by Spark from the table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder is there; storage errors are raised, not taken for an answer."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create `location` (and parents) on its file system when missing; an empty folder is an empty table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
