"""Cut a table into ranges of a number column, so that many connections can read it in parallel.

Ranges of equal width differ widely in rows when ids are uneven. These are cut at quantiles, so
each holds about the same number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Below every 32-bit id; stands for NULL, which comes first.
_NULL = -(1 << 40)
#: Quantiles are off by at most this share of the rows.
ACCURACY = 10_000


def read_slices(rows: DataFrame, column: str = "id", slices: int = 16) -> DataFrame:
    """`slice_no` (from 1), `lower_<column>`, `upper_<column>` and `row_count` of each slice.

    Every row lies in exactly one slice, rows with the same value in the same one, and NULL in the
    first. A slice holds at most its share of the rows, 2 / ACCURACY of all, and the rows of one value.
    No slice is empty, so there may be fewer than asked for.
    """
    value = F.coalesce(F.col(column).cast("long"), F.lit(_NULL))
    shares = [n / slices for n in range(1, slices)]
    found = rows.agg(F.percentile_approx(value, shares, ACCURACY).alias("cuts")).first()["cuts"] if shares else None
    # A slice ends with a value that occurs, so only the last can be empty.
    place = sum((F.when(value > cut, 1).otherwise(0) for cut in sorted(set(found or []))), F.lit(1))
    return rows.groupBy(place.cast("int").alias("slice_no")).agg(
        F.min(column).alias(f"lower_{column}"), F.max(column).alias(f"upper_{column}"), F.count("*").alias("row_count"))


def slice_predicates(slices: DataFrame, column: str = "id") -> list[str]:
    """A condition for each slice, as `DataFrameReader.jdbc` takes them.

    Ranges meet without gaps, so rows added since lie in exactly one slice as well.
    """
    uppers = [r[f"upper_{column}"] for r in slices.orderBy("slice_no").collect()]
    if len(uppers) < 2:
        return ["1 = 1"]
    if uppers[0] is None:
        first, uppers = [f"{column} IS NULL"], uppers[1:]
        first += [f"{column} <= {uppers[0]}"] if len(uppers) > 1 else [f"{column} IS NOT NULL"]
    else:
        first = [f"{column} IS NULL OR {column} <= {uppers[0]}"]
    middle = [f"{column} > {low} AND {column} <= {high}" for low, high in zip(uppers, uppers[1:-1])]
    return first + middle + ([f"{column} > {uppers[-2]}"] if len(uppers) > 1 else [])
