"""Relational databases as sources and targets, through Spark's JDBC data source.

Reads: a table is read in parallel slices of a numeric or date column when one is named
(`partition_column` with its bounds), otherwise in one task; Spark pushes filters and the
column list into the database's query. Writes: the star tables replace their targets, the
definition included; marts keep their definition and have only their rows replaced
(`truncate`), or rows are appended. Each write caps its concurrent connections with
`max_connections`, so a large cluster does not open thousands of sessions at once.

Callers pass the URL and connection properties (user, password, driver); nothing here names
a host.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S
from starmart.sources.warehouse import conform

# Rows per round trip when reading and per INSERT batch when writing.
FETCH_SIZE = 10_000
BATCH_SIZE = 10_000
MAX_CONNECTIONS = 16


def read_options(
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: Any = None,
    upper_bound: Any = None,
    num_partitions: int | None = None,
    fetch_size: int = FETCH_SIZE,
) -> dict[str, str]:
    """Options of one JDBC read; slicing needs the column, both bounds and the slice count."""
    options = {"dbtable": table, "fetchsize": str(fetch_size)}
    slicing = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(v is not None for v in slicing):
        if any(v is None for v in slicing):
            raise ValueError("partition_column, lower_bound, upper_bound and num_partitions go together")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return options


def write_options(
    table: str,
    *,
    keep_definition: bool = False,
    max_connections: int = MAX_CONNECTIONS,
    batch_size: int = BATCH_SIZE,
) -> dict[str, str]:
    """Options of one JDBC write; `keep_definition` truncates instead of dropping the table."""
    return {
        "dbtable": table,
        "batchsize": str(batch_size),
        "numPartitions": str(max_connections),
        "truncate": "true" if keep_definition else "false",
    }


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    schema=None,
    **slicing: Any,
) -> DataFrame:
    """A database table as a DataFrame; bound to `schema` (names and types) when given."""
    reader = spark.read.format("jdbc").option("url", url).options(**dict(properties))
    df = reader.options(**read_options(table, **slicing)).load()
    return conform(df, schema) if schema is not None else df


def read_staging(spark: SparkSession, url: str, table: str, properties: Mapping[str, str], **slicing: Any) -> DataFrame:
    """The staging table read from a database, in its declared 50-column layout."""
    return read_table(spark, url, table, properties, S.STAGING, **slicing)


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "overwrite",
    **options: Any,
) -> None:
    """Write `df` to `table`: `overwrite` replaces it, `append` inserts rows."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .options(**dict(properties))
        .options(**write_options(table, **options))
        .mode(mode)
        .save()
    )


def replace_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    schema_prefix: str = "",
    keep_definition: bool = False,
) -> None:
    """Replace each target table with its rows (star tables: definition replaced too)."""
    for name, df in tables.items():
        write_table(df, url, f"{schema_prefix}{name}", properties, "overwrite", keep_definition=keep_definition)


def reload_marts(marts: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], schema_prefix: str = "") -> None:
    """Replace each mart's rows but keep the target's own definition, so reruns never duplicate."""
    for name, df in marts.items():
        declared = S.MARTS[name][0]
        write_table(
            conform(df, declared), url, f"{schema_prefix}{name}", properties, "overwrite", keep_definition=True
        )
