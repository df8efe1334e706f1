"""The refresh command, from CSV files to the marts."""

from __future__ import annotations

import pytest

from starmart import refresh, schema as S
from starmart.plans import marts, star
from starmart.sources.export_records import parse_export_records, well_formed
from starmart.sources.inputs import read_export_records
from starmart.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def exports(spark, tiny, tmp_path_factory):
    """The delivered records as CSV files."""
    folder = tmp_path_factory.mktemp("exports")
    for name, records in read_export_records(spark, tiny).toPandas().sort_values("record_no").groupby("file_name"):
        header = [] if records["record_no"].min() == 1 else [",".join(S.STAGING_COLUMNS)]
        (folder / name).write_text("\n".join(header + records["record"].tolist()) + "\n")
    return str(folder)


def test_runs_replace_the_marts(spark, tiny, exports):
    for _ in range(2):
        refresh.main([exports, "--database", "refresh_command"])
    warehouse = Warehouse(spark, "refresh_command")
    fact = warehouse.table("fact_sales")
    rows = well_formed(parse_export_records(read_export_records(spark, tiny)))
    assert fact.count() == star.fact_sales(rows).count() > 0
    found = warehouse.table("mart_sales_by_time").collect()
    assert sorted(found) == sorted(marts.mart_sales_by_time(star.fact_sales(rows)).select(*S.MARTS["mart_sales_by_time"][0].names).collect())


def test_marts_go_to_the_named_database(spark, exports, monkeypatch):
    # No database runs during tests, so writes are only recorded. The login is made up.
    written = []
    monkeypatch.setattr(refresh.jdbc, "write_table", lambda df, url, table, login, mode, **options: written.append((url, table, login["user"], mode, options)))
    monkeypatch.setenv("JDBC_USER", "reports")
    monkeypatch.setenv("JDBC_PASSWORD", "made-up")
    refresh.refresh(spark, exports, "refresh_to_database", "jdbc:test")
    assert written == [("jdbc:test", name, "reports", "overwrite", {"keep_definition": True}) for name in S.MARTS]
