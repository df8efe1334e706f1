"""Cutting CSV files into records, and refreshing tables under fixed names."""

from __future__ import annotations

import os

from starmart import queries as Q
from starmart.sources.csv_files import read_csv_records
from starmart.sources.warehouse import Warehouse


def test_records_end_outside_quotes(spark, tmp_path):
    # Files made up for the test: a line break in quotes, doubled quotes, no last line break, an
    # open quote, Windows line breaks and an empty file.
    files = {
        "a.csv": 'h1,h2\n1,"two\nlines"\n2,"say ""hi"""\n\n3,x',
        "b.csv": 'h\n1,"open\n2,x\n',
        "c.csv": "h\r\n1\r\n",
        "d.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    found = {(r.file_name, r.record_no): r.record for r in read_csv_records(spark, str(tmp_path)).collect()}
    assert found == {
        ("a.csv", 1): "h1,h2", ("a.csv", 2): '1,"two\nlines"', ("a.csv", 3): '2,"say ""hi"""', ("a.csv", 4): "", ("a.csv", 5): "3,x",
        ("b.csv", 1): "h", ("b.csv", 2): '1,"open\n2,x',
        ("c.csv", 1): "h", ("c.csv", 2): "1",
    }


def test_large_files_are_read_in_blocks(spark, tmp_path):
    # Made-up records, some with line breaks in quotes, over many blocks of one file.
    records = [f'{i},"a\n""b""\n\n{i}"' if i % 3 else f"{i},{'x' * (i % 50)}" for i in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(records) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        spark.sparkContext.setJobGroup("csv_blocks", "reading a file in blocks")
        found = read_csv_records(spark, str(tmp_path))
        assert [r.record for r in found.orderBy("record_no").collect()] == records
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("csv_blocks") for s in tracker.getJobInfo(job).stageIds]
        assert max(s.numTasks for s in stages if s) > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_refreshes_replace_tables_under_the_same_names(spark, tiny):
    runs = [{r.table_name: (r.first_rows, r.final_rows) for r in Q.scheduled_warehouse_refresh(spark, tiny, "refresh_test").collect()} for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 13
    assert all(first <= final for first, final in runs[0].values())
    warehouse = Warehouse(spark, "refresh_test")
    for name, (_, final) in runs[1].items():
        assert warehouse.table(name).count() == final
        # One snapshot of each run is left.
        assert len(os.listdir(warehouse.folder(name).removeprefix("file:"))) <= 3
