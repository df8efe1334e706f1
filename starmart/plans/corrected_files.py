"""Staging from export files that may be delivered again in a corrected version.

Staging rows and malformed records of all files lie in one table, kept in buckets by file and
stretch of record numbers, so a large file spreads over many buckets. A redelivery writes the
changed files' rows beside the old ones and then switches to them in one step. Until then readers
see the old versions; a load that stops midway changes nothing and can be run again.

A row for each file records which version is loaded. A version is known by the number and the
hashes of its records, so a delivery that holds nothing new is told apart without parsing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.buckets import BucketedTable
from starmart.plans.pipeline import LOADED, QUARANTINED, load_rows
from starmart.sources.export_records import parse_export_records
from starmart.sources.warehouse import Warehouse, path_exists

#: Outcome of the row that records a file's version.
VERSION = "version"
#: Records of a file that stay together.
BLOCK_RECORDS = 1 << 16


def file_versions(records: DataFrame) -> DataFrame:
    """`file_name` and `version` of each file, whatever the order of its records."""
    digest = F.sum(F.xxhash64("record_no", "record").cast("decimal(38,0)"))
    return records.groupBy("file_name").agg(F.concat_ws(":", F.count("*"), digest).alias("version"))


class ReloadableStaging:
    """Staging rows that belong to no file, and those of files in their latest version."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.files = BucketedTable(warehouse.spark, f"{warehouse.folder('staging_files')}/state", ["file_name", "block"])

    def start(self, rows: DataFrame) -> None:
        """Set the rows that belong to no file."""
        self.warehouse.replace(rows.select(*S.STAGING_COLUMNS), "staging_base", schema=S.STAGING)

    def _has_files(self) -> bool:
        return path_exists(self.warehouse.spark, f"{self.files.path}/index")

    def versions(self) -> DataFrame:
        """`file_name` and `version` of each loaded file."""
        return self.files.read().where(F.col("outcome") == VERSION).select("file_name", "version")

    def load(self, records: DataFrame) -> None:
        """Load the files in raw `records`; a file loaded before is replaced unless it is the same."""
        versions = file_versions(records)
        if self._has_files():
            versions = versions.join(self.versions(), ["file_name", "version"], "left_anti")
        versions = self.warehouse.replace(versions, "changed_files")
        if versions.isEmpty():
            return
        changed = records.join(versions.select("file_name"), "file_name", "left_semi")
        block = F.floor(F.col("record_no") / BLOCK_RECORDS).cast("int").alias("block")
        rows = load_rows(parse_export_records(changed)).select("*", block, F.lit(None).cast("string").alias("version"))
        marks = versions.select("file_name", "version", F.lit(VERSION).alias("outcome"), F.lit(0).alias("block"))
        rows = rows.unionByName(marks, allowMissingColumns=True)
        if not self._has_files():
            self.files.create(rows)
            return
        # The old version may reach further than the new one.
        old = self.files.read().join(versions.select("file_name"), "file_name", "left_semi").select("file_name", "block")
        new = changed.select("file_name", block).unionByName(marks.select("file_name", "block"))
        self.files.merge(old.unionByName(new), rows)

    def staging(self) -> DataFrame:
        """All staging rows."""
        loaded = self.files.read().where(F.col("outcome") == LOADED)
        return self.warehouse.table("staging_base").unionByName(loaded.select(*S.STAGING_COLUMNS))

    def quarantine(self) -> DataFrame:
        """Malformed records of the loaded versions."""
        return self.files.read().where(F.col("outcome") == QUARANTINED).select("file_name", "record_no", "record", "reason")
