"""Reading CSV export files in which quotes are opened and never closed.

Counted from the top of a file, one open quote turns all later text inside out. Here a record also
starts at any line from which a well-formed record can be read, and quotes are counted anew from
there, so an open quote reaches no further than the next well-formed record.

Such starts are found without following the file from its top. A line whose quotes pair up is parsed
by itself. A record over several lines runs from one line with an odd number of quotes to the next
such line. What lies between the two is only put together if its separators add up to the right
number of fields, so that no task gathers the long stretch behind an open quote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import count_of
from starmart.operators.buckets import checkpoint_root
from starmart.sources.csv_files import join_lines, read_lines
from starmart.sources.export_records import FIELD_COUNT, parse_export_records

#: Lines of damaged text that stay together at most.
PIECE_LINES = 1 << 12
#: Text in quotes, up to the line's end if they stay open.
_QUOTED = r'"[^"]*+(?:"|\z)'


def _along_file(lines: DataFrame, value: Column, name: str, latest: bool = False) -> DataFrame:
    """Adds the sum, or the latest non-NULL, of `value` over a file's lines up to each line.

    Only one row for each block of a file is ever put in order across blocks.
    """
    place = Window.partitionBy("file_name", "block").orderBy("line_no")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    if latest:
        within = F.last(value, ignorenulls=True).over(place)
        whole = F.max_by(value, F.when(value.isNotNull(), F.col("line_no")))
        before, both = F.last("_whole", ignorenulls=True).over(earlier), F.coalesce(name, "_before")
    else:
        within, whole = F.sum(value).over(place), F.sum(value)
        before, both = F.coalesce(F.sum("_whole").over(earlier), F.lit(0)), F.col(name) + F.col("_before")
    blocks = lines.groupBy("file_name", "block").agg(whole.alias("_whole")).select("file_name", "block", before.alias("_before"))
    return lines.withColumn(name, within).join(blocks, ["file_name", "block"]).withColumn(name, both).drop("_before")


def _marked_lines(spark: SparkSession, folder: str, named_by_folder: bool) -> DataFrame:
    """Lines with their separators, `odd` quotes, the `span` they add up to, and `fits` for a whole record."""
    lines = read_lines(spark, folder, named_by_folder)
    outside = count_of(",", F.regexp_replace("line", _QUOTED, ""))
    quotes = count_of('"', F.col("line"))
    lines = lines.withColumn("odd", (quotes % 2).cast("long")).withColumn("outside", outside).withColumn("inside", count_of(",", F.col("line")) - outside)
    # Counted before lines are parsed: both the counts and the lines would have to parse them.
    lines = _along_file(lines, F.col("odd"), "span")
    # Number 1 would count as a header.
    records = lines.withColumns({"record_no": F.col("line_no") + 2, "record": join_lines(F.array("line"))})
    fits = (F.col("odd") == 0) & F.col("reason").isNull()
    return parse_export_records(records, [c for c in lines.columns if c != "file_name"]).select(*lines.columns, fits.alias("fits"))


def _records_over_lines(lines: DataFrame) -> DataFrame:
    """`file_name` and `span` of well-formed records over several lines.

    `span` counts the lines with odd quotes up to a record's first line, which is one of them.
    """
    # The line that ends a span also starts the next one.
    ends = F.when(F.col("odd") == 1, F.array(F.col("span") - 1, F.col("span"))).otherwise(F.array("span"))
    parts = lines.withColumn("part_of", F.explode(ends)).where("part_of > 0")
    first, last = (F.col("odd") == 1) & (F.col("part_of") == F.col("span")), F.col("part_of") < F.col("span")
    separators = F.when(first, F.col("outside")).otherwise(F.col("inside"))
    spans = parts.groupBy("file_name", "part_of").agg(F.sum(separators).alias("separators"), F.count_if(last).alias("ends"), F.count_if("fits").alias("others"))
    spans = spans.where((F.col("separators") == FIELD_COUNT - 1) & (F.col("ends") == 1) & (F.col("others") == 0))
    # Lines that fit lie in none of these spans, but very many may lie behind an open quote.
    gathered = parts.where("NOT fits").join(spans.select("file_name", "part_of"), ["file_name", "part_of"]).groupBy("file_name", "part_of").agg(
        F.array_sort(F.collect_list(F.struct("block", "line_no", "line"))).alias("lines"))
    records = gathered.select("file_name", (F.col("part_of") + 1).alias("record_no"), join_lines(F.col("lines.line")).alias("record"))
    return parse_export_records(records).where("reason IS NULL").select("file_name", (F.col("record_no") - 1).alias("span"))


def read_damaged_csv_records(spark: SparkSession, folder: str, named_by_folder: bool = False) -> DataFrame:
    """Records of every file in `folder`: file_name, record_no (from 1) and record.

    Where all quotes close, these are the records of `read_csv_records`. Damaged text comes as
    records of its own, which don't parse, in pieces of at most PIECE_LINES lines. The lines are
    written to the checkpoint folder, since they are needed several times.
    """
    path = f"{checkpoint_root(spark)}/csv-lines-{uuid.uuid4().hex}"
    marked = _marked_lines(spark, folder, named_by_folder)
    marked.write.parquet(path)
    lines = spark.read.schema(marked.schema).parquet(path)

    starts = _records_over_lines(lines).withColumn("opens", F.lit(True))
    odd = lines.where("odd = 1").join(starts, ["file_name", "span"], "left")
    lines = lines.where("odd = 0").withColumn("opens", F.lit(None).cast("boolean")).unionByName(odd)
    # Lines with odd quotes before this line, and before the latest start of a well-formed record.
    before = F.col("span") - F.col("odd")
    start = F.when(F.col("fits") | F.col("opens"), F.struct(before.alias("before"), F.col("opens").isNotNull().alias("opens")))
    lines = _along_file(lines, start, "start", latest=True)
    since = before - F.coalesce("start.before", F.lit(0))
    within_record = F.coalesce("start.opens", F.lit(False)) & (since == 1)
    begins = start.isNotNull() | (since % 2 == 0) | (~within_record & (F.col("line_no") % PIECE_LINES == 0))
    numbered = _along_file(lines, begins.cast("long"), "record_no")
    parts = F.array_sort(F.collect_list(F.struct("block", "line_no", "line")))
    return numbered.groupBy("file_name", "record_no").agg(parts.alias("lines")).select("file_name", "record_no", join_lines(F.col("lines.line")).alias("record"))
