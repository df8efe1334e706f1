"""Reading the delivered tables: staged sale lines, raw export records and the delivery manifest.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Reads go through the declared
layouts, so a table missing a column fails at once instead of yielding NULLs, and Spark can
still prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S
from starmart.sources.warehouse import conform

STAGING_TABLE = "mock_data"
RECORDS_TABLE = "mock_csv"
MANIFEST_TABLE = "export_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str, name: str = STAGING_TABLE) -> DataFrame:
    """The 50 staging columns in declared order and types."""
    return conform(read_parquet_table(spark, folder, name), S.STAGING)


def read_export_records(spark: SparkSession, folder: str, name: str = RECORDS_TABLE) -> DataFrame:
    """Raw CSV records: file_name, record_no (1-based), record text."""
    return conform(read_parquet_table(spark, folder, name), S.EXPORT_RECORDS)


def read_manifest(spark: SparkSession, folder: str, name: str = MANIFEST_TABLE) -> DataFrame:
    """Announced export files: file_name, delivered_at (NULL if never delivered), expected_rows."""
    return conform(read_parquet_table(spark, folder, name), S.EXPORT_FILES)
