"""Hand-written export records: quoting, types, and every way to be malformed."""

from __future__ import annotations

import re

import pytest

from starmart import schema as S
from starmart.operators.buckets import BucketedTable
from starmart.plans import incremental, pipeline
from starmart.sources.export_records import parse_export_records, well_formed
from starmart.sources.warehouse import Warehouse

NAMES = S.STAGING.names


def record(**values: str) -> str:
    """A record of 50 fields, empty but for `values`, which are written as given."""
    return ",".join(values.get(n, "") for n in NAMES)


def parsed(spark, *records):
    rows = [("f.csv", i + 2, r) for i, r in enumerate(records)]
    found = parse_export_records(spark.createDataFrame([("f.csv", 1, "header"), *rows], S.EXPORT_RECORDS))
    return sorted(found.collect(), key=lambda r: r.record_no)


def test_quotes_and_empty_fields(spark):
    row, = parsed(spark, record(id="7", product_name='"a ""b"", c\nd"', store_name='""', sale_quantity=" 3 ", sale_date="2/9/2024"))
    assert row.reason is None
    assert (row.id, row.product_name, row.store_name, row.store_city, row.sale_quantity) == (7, 'a "b", c\nd', "", None, 3)
    assert str(row.sale_date) == "2024-02-09"


# Made-up records, each broken in one way.
BROKEN = {
    "short": "1,2,3",
    "long": record(id="1") + ",",
    "date": record(sale_date="31/12/2024"),
    "decimal": record(product_price='"26,46"'),
    "quantity": record(sale_quantity="n/a"),
    "total": record(sale_total_price="10000000000.00"),
    "cut inside a quoted field": record(product_description='"one' + "," * 30).split("one")[0] + "one" + "," * 40,
    "cut inside the last field": record(supplier_country='"Fra'),
}


@pytest.mark.parametrize("kind", BROKEN)
def test_broken_records_are_malformed(spark, kind):
    row, = parsed(spark, BROKEN[kind])
    assert row.reason


def export(spark, *records, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(["header", *records])], S.EXPORT_RECORDS)


def test_java_compiles_the_parsing_code(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        well_formed(parse_export_records(export(spark, record(id="1")))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java only ever interprets methods of more than 8000 bytes.
    assert sizes and max(sizes) < 8000


def test_strict_load_publishes_all_or_nothing(spark):
    warehouse = Warehouse(spark, "strict_load_test")
    pipeline.stage_load(export(spark, record(id="1"), record(id="2")), warehouse)
    with pytest.raises(pipeline.MalformedRecordsError):
        pipeline.stage_load(export(spark, record(id="3"), BROKEN["short"]), warehouse)
    assert sorted(r.id for r in warehouse.table(pipeline.STAGING).collect()) == [1, 2]
    pipeline.stage_load(export(spark, record(id="4")), warehouse)
    assert [r.id for r in warehouse.table(pipeline.STAGING).collect()] == [4]


def test_first_file_without_data_rows(spark):
    staging = incremental.IncrementalStaging(Warehouse(spark, "empty_file_test"))
    manifest = spark.createDataFrame([("f.csv", 0), ("g.csv", 1)], "file_name string, expected_rows int").selectExpr(
        "file_name", "timestamp'2024-01-01' AS delivered_at", "expected_rows")
    assert staging.append(export(spark), manifest.where("file_name = 'f.csv'")) == 1
    records = export(spark).unionByName(export(spark, record(id="5"), name="g.csv"))
    assert staging.append(records, manifest) == 1 and staging.append(records, manifest) == 0
    assert [r.id for r in staging.staging().collect()] == [5]


def test_merge_stopped_before_the_switch_loses_nothing(spark, scratch, monkeypatch):
    table = BucketedTable(spark, f"{scratch}/merged", ["k"])
    table.create(spark.range(500).selectExpr("id AS k", "'old' AS v"))
    new = spark.createDataFrame([(3, "new"), (900, "new"), (None, "new")], "k long, v string")
    with monkeypatch.context() as stopped:
        # The new version is written, but the index never names it.
        stopped.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.merge(new, new)
    assert table.read().where("v = 'old'").count() == 500
    table.merge(new, new)
    table.merge(new, new)
    assert table.read().count() == 502 and table.read().where("v = 'new'").count() == 3
