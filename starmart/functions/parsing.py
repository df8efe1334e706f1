"""Strict typing of CSV text fields, as built-in column expressions.

Each converter returns the typed value, or NULL when the text does not fit the type. NULL text (an
unquoted empty field) gives NULL too, and always fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integers: optional sign and digits, surrounding whitespace allowed.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Decimals: a point as separator (never a comma), no exponent.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# Dates: month first M/d/yyyy with optional leading zeros, or ISO yyyy-MM-dd.
MDY_DATE_TEXT = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$"
ISO_DATE_TEXT = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def count_of(character: str, text: Column) -> Column:
    """How often an ASCII character occurs in `text`, told from bytes, which are not decoded."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character), F.lit("")))


def parse_int(text: Column) -> Column:
    return F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("int")


def parse_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """Rounded half up to the type's scale; more integer digits than the type holds is an error."""
    return F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast(dtype)


def parse_date(text: Column) -> Column:
    """M/d/yyyy or yyyy-MM-dd; impossible days or months (e.g. day-first dates) are errors."""
    # Whatever the pattern's end leaves of a line break goes too.
    from_mdy = F.regexp_replace(text, MDY_DATE_TEXT + "(?s:.*)", "$3-$1-$2")
    return F.when(text.rlike(MDY_DATE_TEXT), from_mdy).otherwise(F.regexp_extract(text, ISO_DATE_TEXT, 1)).try_cast("date")


def parse_fields(texts: Column, dtype: T.DataType) -> Column:
    """The typed values of an array of texts, NULL for those that don't fit.

    One function serves all fields of a type: written out for each field, the conversions of a wide
    record make a method too long for Java to compile.
    """
    if isinstance(dtype, T.IntegerType):
        return F.transform(texts, parse_int)
    if isinstance(dtype, T.DecimalType):
        return F.transform(texts, lambda text: parse_decimal(text, dtype))
    if isinstance(dtype, T.DateType):
        return F.transform(texts, parse_date)
    raise TypeError(f"no text parser for {dtype}")
