"""Streaming jobs must end where the batch jobs are, however the input is cut and restarted.

Landing folders are written by the tests from the small delivered tables: rows land in waves,
the stream is stopped between waves and restarted from its checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from starmart.operators import buckets
from starmart.plans import marts, star
from starmart.sources.export_records import parse_export_records, quarantined, well_formed
from starmart.sources.inputs import read_export_records, read_staging
from starmart.sources.warehouse import Warehouse
from starmart.streaming.csv_ingest import CsvIngestStream, read_record_stream
from starmart.streaming.marts_refresh import MartsStream
from starmart.streaming.monthly_sales import MonthlySalesStream, read_staging_stream
from tests.compare import assert_same_rows, rows_of_spark


def _same(actual, expected):
    columns = expected.columns
    assert_same_rows(rows_of_spark(actual, columns), rows_of_spark(expected, columns))


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}_{uuid.uuid4().hex[:8]}")


def test_monthly_stream_with_late_rows_and_restarts(spark, scratch, odd):
    rows = read_staging(spark, odd)
    folder = _fresh(scratch, "monthly")
    landing = f"{folder}/landing"
    job = MonthlySalesStream(spark, "monthly", f"{folder}/mart", checkpoints=f"{folder}/checkpoints")
    # Newest dates first, so older months keep receiving rows after they first appear.
    waves = [F.col("sale_date") >= "2024-01-01", F.col("sale_date") < "2024-01-01", F.col("sale_date").isNull()]
    for wave in waves:
        rows.where(wave).write.mode("append").parquet(landing)
        job.run_available(read_staging_stream(spark, landing, max_files_per_trigger=2))
    # A restart with nothing new changes nothing.
    job.run_available(read_staging_stream(spark, landing))
    expected = marts.mart_sales_by_time(star.fact_sales(rows))
    _same(job.read(), expected)


def test_monthly_stream_counts_repeated_rows_fully(spark, scratch, odd):
    """Repeated lines add to revenue and means; their order still counts once per month."""
    rows = read_staging(spark, odd)
    folder = _fresh(scratch, "monthly_twice")
    landing = f"{folder}/landing"
    job = MonthlySalesStream(spark, "monthly_twice", f"{folder}/mart", checkpoints=f"{folder}/checkpoints")
    rows.write.mode("append").parquet(landing)
    job.run_available(read_staging_stream(spark, landing))
    rows.write.mode("append").parquet(landing)
    job.run_available(read_staging_stream(spark, landing))
    expected = marts.mart_sales_by_time(star.fact_sales(rows.unionByName(rows)))
    _same(job.read(), expected)


def _land_files(records, landing, names):
    for name in names:
        records.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def test_csv_stream_loads_each_file_once(spark, scratch, odd):
    records = read_export_records(spark, odd)
    names = sorted(r.file_name for r in records.select("file_name").distinct().collect())
    folder = _fresh(scratch, "ingest")
    landing = f"{folder}/landing"
    job = CsvIngestStream(Warehouse(spark, f"ingest_{uuid.uuid4().hex[:8]}"), checkpoint=f"{folder}/checkpoint")
    _land_files(records, landing, names[:2])
    job.run_available(read_record_stream(spark, landing, max_files_per_trigger=1))
    _land_files(records, landing, names[2:])
    job.run_available(read_record_stream(spark, landing, max_files_per_trigger=1))
    # The same file delivered again under its own name is not loaded twice.
    _land_files(records, landing, names[:1])
    job.run_available(read_record_stream(spark, landing))
    parsed = parse_export_records(records)
    _same(job.staging(), well_formed(parsed))
    _same(job.quarantine(), quarantined(parsed))


def test_csv_stream_loads_a_file_landed_twice_in_one_batch_once(spark, scratch, odd):
    records = read_export_records(spark, odd)
    names = sorted(r.file_name for r in records.select("file_name").distinct().collect())
    folder = _fresh(scratch, "ingest_twice")
    landing = f"{folder}/landing"
    job = CsvIngestStream(Warehouse(spark, f"ingest_twice_{uuid.uuid4().hex[:8]}"), checkpoint=f"{folder}/checkpoint")
    _land_files(records, landing, names + names[:1])
    job.run_available(read_record_stream(spark, landing))
    _same(job.staging(), well_formed(parse_export_records(records)))


def test_csv_stream_replayed_batch_is_not_doubled(spark, odd):
    """Spark replays an unfinished micro-batch after a restart with the same id and files."""
    records = read_export_records(spark, odd)
    job = CsvIngestStream(Warehouse(spark, f"ingest_replay_{uuid.uuid4().hex[:8]}"))
    job.write_batch(records, 0)
    job.write_batch(records, 0)
    _same(job.staging(), well_formed(parse_export_records(records)))


def test_csv_stream_takes_a_file_in_pieces(spark, scratch, odd):
    """Pieces of a file land together and later; each record is loaded once, repeated ones too."""
    records = read_export_records(spark, odd)
    folder = _fresh(scratch, "ingest_pieces")
    job = CsvIngestStream(Warehouse(spark, f"ingest_pieces_{uuid.uuid4().hex[:8]}"), checkpoint=f"{folder}/checkpoint")
    number = F.col("record_no")
    for pieces in ([number % 3 == 0, number % 3 == 1], [number % 3 != 1]):
        for piece in pieces:
            records.where(piece).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        job.run_available(read_record_stream(spark, f"{folder}/landing"))
    _same(job.staging(), well_formed(parse_export_records(records)))


def test_marts_stream_with_late_rows_changed_products_and_restarts(spark, scratch, odd, monkeypatch):
    monkeypatch.setattr(buckets, "LEAST_BUCKETS", 2)
    rows = read_staging(spark, odd)
    folder = _fresh(scratch, "marts")
    job = MartsStream(Warehouse(spark, f"marts_stream_{uuid.uuid4().hex[:8]}"), f"{folder}/checkpoint")
    # Older rows come last, so they must not take labels and prices back.
    for wave in (F.col("sale_date") >= "2024-06-01", F.coalesce(F.col("sale_date") < "2024-06-01", F.lit(True))):
        rows.where(wave).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        job.run_available(read_staging_stream(spark, f"{folder}/landing"))
    # A restart with nothing new changes nothing.
    job.run_available(read_staging_stream(spark, f"{folder}/landing"))
    full = marts.build_marts(star.build_star(rows))
    for name in full:
        _same(job.read(name), full[name])
    assert job.rows().count() == sum(mart.count() for mart in full.values())
