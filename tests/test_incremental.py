"""Incremental loads and merges must equal a full rebuild over all rows, and repeats add nothing.

Each job is checked against the brute-force result: the same batch job run once over the
union of the old rows and the new ones. The odd tables carry NULL keys, repeated rows and
files that are announced but never delivered.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart import schema as S
from starmart.operators import buckets
from starmart.operators.buckets import BucketedTable
from starmart.plans import incremental, marts, merges, star
from starmart.sources.export_records import parse_export_records, well_formed
from starmart.sources.inputs import read_export_records, read_manifest, read_staging
from tests.compare import assert_same_rows, rows_of_spark


def _same(actual, expected):
    columns = expected.columns
    assert_same_rows(rows_of_spark(actual, columns), rows_of_spark(expected, columns))


def _delivered_rows(spark, folder):
    """Well-formed records of the files the manifest lists with a delivery time."""
    records = read_export_records(spark, folder)
    delivered = read_manifest(spark, folder).where(F.col("delivered_at").isNotNull()).select("file_name")
    return well_formed(parse_export_records(records.join(delivered, "file_name", "left_semi")))


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
def test_stage_append_loads_each_delivered_file_once(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = Q.incremental_stage_append(spark, folder)
    _same(got, _delivered_rows(spark, folder))


def test_stage_append_resumes_after_a_stop(spark, odd):
    """A run that dies after writing its batch but before the commit is redone, not doubled."""
    warehouse = Q.new_warehouse(spark, "stage_append_stop")
    records, manifest = read_export_records(spark, odd), read_manifest(spark, odd)
    staging = incremental.IncrementalStaging(warehouse)

    original = incremental.FileLoadLog.commit

    def crash(self, bid, per_file):
        raise RuntimeError("stopped before the commit")

    incremental.FileLoadLog.commit = crash
    try:
        with pytest.raises(RuntimeError):
            staging.append(records, manifest, max_files=2)
    finally:
        incremental.FileLoadLog.commit = original
    # The half-written batch is not visible.
    assert staging.staging().count() == 0
    staging.append(records, manifest, max_files=2)
    staging.append(records, manifest, max_files=2)
    _same(staging.staging(), _delivered_rows(spark, odd))
    report = staging.file_report().collect()
    delivered = manifest.where(F.col("delivered_at").isNotNull()).count()
    assert len(report) == delivered
    assert all(r.loaded + r.quarantined == r.expected_rows for r in report if r.matches)


def test_stage_append_in_delivery_waves(spark, odd):
    """Loading by delivery cut-offs ends with the same staging as one load of everything."""
    warehouse = Q.new_warehouse(spark, "stage_append_waves")
    records, manifest = read_export_records(spark, odd), read_manifest(spark, odd)
    staging = incremental.IncrementalStaging(warehouse)
    cutoffs = incremental.cutoff_times(spark, manifest, 3)
    loaded = [staging.append(records, manifest, as_of=t) for t in cutoffs]
    loaded.append(staging.append(records, manifest))
    assert staging.append(records, manifest) == 0
    assert sum(loaded) >= 1
    _same(staging.staging(), _delivered_rows(spark, odd))


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
def test_fact_append_equals_fact_of_all_rows(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = Q.fact_sales_append(spark, folder)
    batch = well_formed(parse_export_records(read_export_records(spark, folder)))
    expected = star.fact_sales(read_staging(spark, folder)).unionByName(star.fact_sales(batch))
    _same(got, expected)


@pytest.mark.parametrize("dimension", ["dim_customer", "dim_product"])
@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
def test_dimension_upsert_equals_rebuild(spark, request, folder_name, dimension):
    folder = request.getfixturevalue(folder_name)
    got = getattr(Q, f"{dimension}_upsert")(spark, folder)
    batch = well_formed(parse_export_records(read_export_records(spark, folder)))
    expected = star.natural_key_dimension(read_staging(spark, folder).unionByName(batch), dimension)
    _same(got, expected)
    assert got.count() == got.select(got.columns[0]).distinct().count()


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
def test_incremental_marts_equal_full_refresh(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    state = merges.IncrementalMarts(Q.new_warehouse(spark, "marts_merge"))
    state.build(read_staging(spark, folder))
    records = read_export_records(spark, folder)
    batch = well_formed(parse_export_records(records))
    first = state.merge(records, batch).collect()
    second = state.merge(records, batch).collect()
    assert sorted(first) == sorted(second)
    full = marts.build_marts(star.build_star(read_staging(spark, folder).unionByName(batch)))
    for name in S.MARTS:
        _same(state.read(name), full[name].select(*S.MARTS[name][0].names))


def _made_up_rows(spark, lines):
    """Staging rows, invented for the test, from (id, date, product, price, supplier) lines."""
    rows = [
        {"id": n, "sale_date": dt.date.fromisoformat(day), "sale_product_id": product, "product_name": f"p{product}", "product_price": decimal.Decimal(price),
         "supplier_name": supplier, "store_name": "s", "sale_customer_id": n, "sale_quantity": 1, "sale_total_price": decimal.Decimal(5)}
        for n, day, product, price, supplier in lines
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in S.STAGING_COLUMNS) for r in rows], S.STAGING)


@pytest.mark.parametrize("last_step", [2, 7])
def test_merge_stopped_after_any_step_is_finished_by_the_next(spark, monkeypatch, last_step):
    """A product's new price must reach suppliers that only older sales link to it."""
    old = _made_up_rows(spark, [(1, "2024-01-01", 7, 10, "first"), (2, "2024-01-02", 8, 30, "first")])
    new = _made_up_rows(spark, [(3, "2024-02-01", 7, 20, "second")])
    monkeypatch.setattr(buckets, "LEAST_BUCKETS", 2)
    state = merges.IncrementalMarts(Q.new_warehouse(spark, "merge_stop"))
    state.build(old)
    steps, merge = [], BucketedTable.merge

    def stopping(self, *args):
        if len(steps) == last_step:
            raise RuntimeError("stopped")
        steps.append(self.path)
        return merge(self, *args)

    monkeypatch.setattr(BucketedTable, "merge", stopping)
    with pytest.raises(RuntimeError):
        state.merge_rows("new", new)
    monkeypatch.setattr(BucketedTable, "merge", merge)
    state.merge_rows("new", new)
    full = marts.build_marts(star.build_star(old.unionByName(new)))
    for name in S.MARTS:
        _same(state.read(name), full[name].select(*S.MARTS[name][0].names))


@pytest.mark.parametrize("dimension", ["dim_customer", "dim_seller"])
def test_batch_of_a_dimension_holds_only_its_columns(spark, tiny, dimension):
    warehouse = Q.new_warehouse(spark, f"{dimension}_columns")
    state = merges.NaturalKeyDimension(warehouse, dimension)
    batch = Q._new_batch(spark, tiny, warehouse, state.columns)
    assert batch.columns == state.columns and len(batch.columns) < len(S.STAGING_COLUMNS)
    assert batch.count() > 0
