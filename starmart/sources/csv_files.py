"""Reading CSV export files from storage as numbered records, ready for `export_records`.

A record ends at a line break outside double quotes, so whether a line starts one depends on all
quotes before it in its file. Spark reads large files in blocks. The quotes and record starts of
each block are counted first; the few counts of a file's blocks, added up in order, tell how each
block starts, and then its records are numbered apart from the other blocks. Unlike Spark's own
multi-line CSV reader, this one splits files, and keeps every record's number and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import count_of


def read_lines(spark: SparkSession, folder: str, named_by_folder: bool = False) -> DataFrame:
    """Lines of every file in `folder`: file_name, block, line_no, which grows along a block, and line."""
    block = F.col("_metadata.file_block_start").alias("block")
    if named_by_folder:
        lines = spark.read.schema("value string, file_name string").text(folder, lineSep="\n").select("file_name", block, "value")
    else:
        lines = spark.read.text(folder, lineSep="\n").select(F.col("_metadata.file_name").alias("file_name"), block, "value")
    # One task reads a block in order.
    return lines.select("file_name", "block", F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def join_lines(lines: Column) -> Column:
    """A record from its lines, without the carriage return of a Windows line break at its end."""
    return F.regexp_replace(F.array_join(lines, "\n"), "\r\\z", "")


def read_csv_records(spark: SparkSession, folder: str, named_by_folder: bool = False) -> DataFrame:
    """Records of every file in `folder`: file_name, record_no (from 1) and record.

    With `named_by_folder`, an export's name is that of the folder `file_name=<name>` around
    its file, as Spark's partitioned writes lay them out. Empty files hold no records. A quote
    that never closes takes in what follows it in its own file, and in no other; `damaged_csv`
    reads such files with less loss.
    """
    lines = read_lines(spark, folder, named_by_folder)
    place = Window.partitionBy("file_name", "block").orderBy("line_no")
    quotes = count_of('"', F.col("line"))
    before = F.coalesce(F.sum(quotes).over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Records start where the quotes before are even: those in the block, if it starts outside quotes, or else one more.
    counted = lines.withColumn("even", (before % 2 == 0).cast("long")).withColumn("quotes", quotes)
    so_far = place.rowsBetween(Window.unboundedPreceding, 0)
    counted = counted.withColumn("if_outside", F.sum("even").over(so_far)).withColumn("if_inside", F.sum(1 - F.col("even")).over(so_far))

    blocks = counted.groupBy("file_name", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    blocks = blocks.withColumn("starts", starts).withColumn("records_before", F.coalesce(F.sum("starts").over(earlier), F.lit(0)))

    numbered = counted.join(blocks.select("file_name", "block", "inside", "records_before"), ["file_name", "block"])
    number = F.col("records_before") + F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line_no", "line")))
    return numbered.groupBy("file_name", number.alias("record_no")).agg(parts.alias("lines")).select(
        "file_name", "record_no", join_lines(F.col("lines.line")).alias("record"))
