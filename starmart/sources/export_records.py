"""Parse raw CSV export records into typed staging rows, with a reason for every bad record.

Input is one row per CSV record of an export file: `file_name`, `record_no` (1-based) and
`record` (the record's text; quoted fields may hold commas, doubled quotes and line breaks).
Record 1 of a file is its header and is skipped whatever it says; every other record binds by
position to the 50 staging columns.

Rules: double-quote quoting with doubled quotes inside; an unquoted empty field is NULL and a
quoted empty field is ''; text is kept exactly. A record is malformed when it has other than
50 fields, a quoted field that never closes, a line break outside quotes, or a value that does
not fit its column's type. Parsing is a per-record projection of built-in expressions, so it needs
no Python, and it runs in all tasks however few files hold the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.functions.parsing import count_of, parse_fields

FIELD_COUNT = len(S.STAGING.fields)

# Spark's CSV reader maps both an unquoted empty field and "" to NULL unless `nullValue` is a
# string that never occurs; with it, unquoted empty stays NULL and "" becomes ''. The parser
# otherwise allocates a 1M-character read buffer for every record; records longer than the
# smaller buffer are still read whole, in several chunks.
CSV_OPTIONS = {
    "nullValue": "\u0001",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "inputBufferSize": "4096",
}
_TEXT_SCHEMA = ", ".join(f"`f{i}` STRING" for i in range(FIELD_COUNT))
# A quoted field, doubled quotes included; removing these leaves the separators to count.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def parse_export_records(records: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Data records of every file, typed, with `reason` NULL for a well-formed record.

    Columns: file_name, record_no, record, the `carried` columns of `records`, the 50 staging
    columns, reason.
    """
    # Parsing takes far more time than reading, and a Parquet file may hold a million records in one
    # piece, so records are dealt out first.
    data = records.where(F.col("record_no") != 1).repartition("file_name", "record_no")
    fields = F.from_csv(F.col("record"), _TEXT_SCHEMA, CSV_OPTIONS)
    parsed = data.select(
        "file_name", "record_no", "record", *carried, F.regexp_replace("record", _QUOTED, "").alias("_bare"), fields.alias("_f")
    )
    # Fields of one type are typed together, in one array for each type.
    places: dict[T.DataType, list[int]] = {}
    for i, f in enumerate(S.STAGING.fields):
        places.setdefault(f.dataType, []).append(i)
    del places[T.StringType()]
    arrays = {dtype: f"_typed{n}" for n, dtype in enumerate(places)}
    parsed = parsed.select("*", *[
        parse_fields(F.array(*[F.col(f"_f.f{i}") for i in fields]), dtype).alias(arrays[dtype]) for dtype, fields in places.items()
    ])
    field_count = count_of(",", F.col("_bare")) + 1
    values, checks = [], []
    for i, f in enumerate(S.STAGING.fields):
        value = text = F.col(f"_f.f{i}")
        if f.dataType in places:
            value = F.col(arrays[f.dataType])[places[f.dataType].index(i)]
            checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"invalid {f.dataType.simpleString()} in {f.name}")))
        values.append(value.alias(f.name))
    # What is left of a quoted field that never closes, as in a record cut short inside it.
    unclosed = F.startswith("_bare", F.lit('"')) | F.contains("_bare", F.lit(',"'))
    reason = F.when(unclosed, F.lit("quoted field never closes")).when(
        F.contains("_bare", F.lit("\n")), F.lit("line break outside quotes")
    ).when(
        field_count != FIELD_COUNT,
        F.concat(F.lit(f"expected {FIELD_COUNT} fields, found "), field_count.cast("string")),
    )
    parsed = parsed.withColumn("reason", F.coalesce(reason, *checks))
    # The parsed record leaves through a one-row generator. A later filter (such as "reason IS NULL")
    # cannot be pushed below a generator, so it cannot inline the CSV parse into its condition once
    # per field; each record is parsed exactly once. Only then is it taken apart into its columns:
    # put together from all of them, the row makes a method too long for Java to compile.
    kept = ["file_name", "record_no", "record", *carried]
    row = F.struct(*kept, "_f", *arrays.values(), "reason")
    return parsed.select(F.inline(F.array(row))).select(*kept, *values, "reason")


def well_formed(parsed: DataFrame) -> DataFrame:
    """The staging rows of well-formed records, in staging column order."""
    return parsed.where(F.col("reason").isNull()).select(*S.STAGING_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed records with their file, position, raw text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "record_no", "record", "reason")

