"""Corrected deliveries, copies that differ, and slices to read in parallel, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart import schema as S
from starmart.operators import buckets
from starmart.operators.buckets import BucketedTable
from starmart.plans.corrected_files import ReloadableStaging
from starmart.plans.differences import differing_rows
from starmart.sources.slices import read_slices, slice_predicates

HEADER = ",".join(S.STAGING_COLUMNS)


def _records(spark, files):
    """Export records with only an order id; 'bad' makes a malformed one."""
    line = lambda n: "bad" if n is None else f"{n}{',' * (len(S.STAGING_COLUMNS) - 1)}"
    rows = [(name, i + 1, HEADER if i == 0 else line(n)) for name, ids in files.items() for i, n in enumerate([0, *ids])]
    return spark.createDataFrame(rows, "file_name string, record_no long, record string")


def _ids(rows):
    return sorted(r.id for r in rows.select("id").collect())


def test_corrected_files_replace_only_themselves(spark, monkeypatch):
    monkeypatch.setattr(buckets, "LEAST_BUCKETS", 2)
    staging = ReloadableStaging(Q.new_warehouse(spark, "corrected"))
    staging.start(spark.createDataFrame([tuple([5] + [None] * (len(S.STAGING_COLUMNS) - 1))], S.STAGING))
    staging.load(_records(spark, {"a": [1, 1, None, 2], "b": [3], "c": []}))
    assert _ids(staging.staging()) == [1, 1, 2, 3, 5] and staging.quarantine().count() == 1

    corrected = _records(spark, {"a": [1, 4], "c": [6]})
    merge = BucketedTable.merge

    def stopping(self, *args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(BucketedTable, "merge", stopping)
    with pytest.raises(RuntimeError):
        staging.load(corrected)
    assert _ids(staging.staging()) == [1, 1, 2, 3, 5]
    monkeypatch.setattr(BucketedTable, "merge", merge)
    staging.load(corrected)
    assert _ids(staging.staging()) == [1, 3, 4, 5, 6] and staging.quarantine().count() == 0
    assert {r.file_name for r in staging.versions().collect()} == {"a", "b", "c"}

    # The same version again isn't written.
    monkeypatch.setattr(BucketedTable, "merge", stopping)
    staging.load(corrected)


def test_differing_rows(spark):
    left = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, None), (4, "d")]
    right = [("a", 1), (None, 2), ("c", 3), ("e", 4), (None, None), (None, None)]
    found = differing_rows(spark.createDataFrame(left, "n int, t string"), spark.createDataFrame(right, "t string, n int"))
    a, b = Counter(left), Counter((n, t) for t, n in right)
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(((*row, a[row], b[row]) for row in a | b if a[row] != b[row]), key=key)
    same = spark.createDataFrame(left, "n int, t string")
    assert differing_rows(same, same.repartition(3)).count() == 0


@pytest.mark.parametrize("ids", [
    list(range(5000)), [7] * 3000 + [None] * 2500 + list(range(100, 2000)), [None] * 40, [3], [], [1, 2, None], [-5] * 9 + [2**31 - 1],
])
def test_slices_hold_each_row_once(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id int")
    slices = read_slices(rows)
    found = slices.orderBy("slice_no").collect()
    assert [r.slice_no for r in found] == list(range(1, len(found) + 1)) and sum(r.row_count for r in found) == len(ids)
    most = max(Counter(ids).values(), default=0)
    assert all(0 < r.row_count <= len(ids) / 16 + len(ids) / 100 + most for r in found)
    if ids:
        counts = [rows.where(p).count() for p in slice_predicates(slices)]
        assert counts == [r.row_count for r in found]


def test_bucketed_table_grows_with_its_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "LEAST_BUCKETS", 2)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 20)
    table = BucketedTable(spark, f"{scratch}/growing", ["id"])
    table.create(spark.range(0))
    for start in (0, 100, 200):
        rows = spark.range(start, start + 110)
        table.merge(rows, rows)
    assert _ids(table.read()) == list(range(310))
    assert table._current()[1] > 2
