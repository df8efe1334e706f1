"""Refresh the warehouse from CSV export files.

    python -m starmart.refresh EXPORTS [--database NAME] [--jdbc-url URL]

loads every CSV file in the folder EXPORTS into staging, sets malformed records aside, and rebuilds
the star and the six marts in database NAME of the session's catalog. With a JDBC URL the marts are
then also reloaded there, each keeping its own definition. User and password for it come from the
environment variables JDBC_USER and JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S
from starmart.plans.pipeline import csv_to_marts
from starmart.sources import jdbc
from starmart.sources.damaged_csv import read_damaged_csv_records
from starmart.sources.warehouse import Warehouse


def refresh(spark: SparkSession, exports: str, database: str = "starmart", jdbc_url: str | None = None) -> DataFrame:
    """Run the whole refresh; returns the rows of every table it wrote."""
    warehouse = Warehouse(spark, database)
    written = csv_to_marts(read_damaged_csv_records(spark, exports), warehouse)
    if jdbc_url:
        login = {"user": os.environ["JDBC_USER"], "password": os.environ["JDBC_PASSWORD"]}
        jdbc.reload_marts({name: warehouse.table(name) for name in S.MARTS}, jdbc_url, login)
    return written


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh the warehouse from CSV export files.")
    parser.add_argument("exports", help="folder of CSV files")
    parser.add_argument("--database", default="starmart", help="database of the session's catalog")
    parser.add_argument("--jdbc-url", help="database to reload the marts in")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("starmart refresh").getOrCreate()
    refresh(spark, given.exports, given.database, given.jdbc_url).show(truncate=False)


if __name__ == "__main__":
    main()
