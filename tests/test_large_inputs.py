"""Steps that must not repeat their work or move whole rows as tables grow."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from starmart.operators.buckets import LEAST_BUCKETS, BucketedTable
from starmart.operators.likely import mark_likely
from starmart.operators.side_by_side import side_by_side
from starmart.plans import erasure, merges, reports, star
from starmart.queries import new_warehouse
from starmart.sources.export_records import parse_export_records
from starmart.sources.inputs import read_export_records, read_staging
from starmart.streaming.monthly_sales import MonthlySalesStream, read_staging_stream


@pytest.fixture
def no_small_tables(spark):
    """Tables are never small enough for Spark to send them to all tasks by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_likely_rows_hold_every_match(spark):
    rows = spark.range(20_000).withColumn("key", F.when(F.col("id") % 7 != 0, F.col("id") % 5000))
    wanted = spark.range(0, 5000, 50).select(F.xxhash64("id"))
    marked = mark_likely(rows, F.xxhash64("key"), wanted, "likely")
    assert marked.count() == 20_000 and marked.columns == ["id", "key", "likely"]
    assert marked.where("key % 50 = 0 AND NOT likely").isEmpty()
    assert marked.where("likely AND coalesce(key % 50, 1) != 0").count() < 100


def test_repeated_rows_are_found_without_moving_the_others(spark, tiny, no_small_tables):
    assert "SortMergeJoin" not in plan_of(reports.duplicate_stage_rows(read_staging(spark, tiny)))


def test_erasure_does_not_sort_all_rows(spark, tiny, no_small_tables):
    assert "SortMergeJoin" not in plan_of(erasure.without_lapsed_customers(read_staging(spark, tiny), dt.date(2024, 1, 1)))


def test_only_latest_rows_are_sorted_by_key(spark, tiny):
    plan = plan_of(star.dim_product(read_staging(spark, tiny)))
    assert plan.index("SortAggregate") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("dimension", ["dim_product", "dim_customer", "dim_seller"])
def test_merged_batch_is_read_once(spark, tiny, dimension):
    staging, read = read_staging(spark, tiny), spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(number):
        read.add(1)
        return number

    state = merges.NaturalKeyDimension(new_warehouse(spark, "read_once"), dimension)
    state.build(staging.where("id % 2 = 0"))
    state.upsert(staging.withColumn("id", counted("id")))
    assert read.value == staging.count()


def test_records_of_one_file_are_parsed_in_many_tasks(spark, tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parsed = parse_export_records(read_export_records(spark, tiny).coalesce(1))
        assert parsed.select(F.spark_partition_id()).distinct().count() == 8
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_many_small_files_make_one_micro_batch(spark, tiny, scratch):
    landing, checkpoints = f"{scratch}/small_files/landing", f"{scratch}/small_files/checkpoints"
    read_staging(spark, tiny).repartition(12).write.parquet(landing)
    job = MonthlySalesStream(spark, "small_files", f"{scratch}/small_files/mart", checkpoints)
    job.run_available(read_staging_stream(spark, landing, max_bytes_per_trigger=1 << 29))
    assert spark.read.text(f"{checkpoints}/totals/offsets").select("_metadata.file_name").distinct().count() == 1


def test_a_bucket_is_written_by_many_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = BucketedTable(spark, f"{scratch}/many_writers", ["id"]).create(spark.range(20_000))
        assert len(table.inputFiles()) > 3 * LEAST_BUCKETS
        assert table.distinct().count() == table.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_rows_of_touched_groups_are_found_without_moving_the_others(spark, no_small_tables):
    rows = spark.range(20_000).withColumn("key", F.when(F.col("id") % 7 != 0, F.col("id") % 5000))
    groups = spark.createDataFrame([(None,), (50,), (4999,)], "key long")
    found = merges.rows_of_groups(rows, groups, {"key": F.col("key")})
    assert "SortMergeJoin" not in plan_of(found)
    wanted = rows.where("key IS NULL OR key IN (50, 4999)")
    assert wanted.exceptAll(found).isEmpty() and found.count() < wanted.count() + 100


def test_independent_jobs_run_at_the_same_time():
    both, done = threading.Barrier(2, timeout=30), []

    def fail():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        side_by_side([both.wait, fail, both.wait, lambda: done.append(1)])
    assert done == [1] and not both.broken
