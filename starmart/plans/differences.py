"""Find exactly the rows in which two copies of a table differ.

Equal row counts and totals don't prove that a copy is right, and comparing all rows of two large
tables means shuffling both. Rows are therefore first summed up in ranges of their hash: each range
has a fingerprint of its number of rows and their hashes, which doesn't depend on their order and is
added up where the rows lie. Only rows in ranges whose fingerprints differ are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges of hashes. More ranges leave fewer rows to compare around each difference.
RANGES = 1 << 20


def differing_rows(left: DataFrame, right: DataFrame, left_count: str = "left_rows", right_count: str = "right_rows") -> DataFrame:
    """Each distinct row that the tables hold a different number of times, with both numbers.

    NULL equals NULL. Both tables need the same columns; `right`'s are matched by name.
    """
    columns = left.columns
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    def placed(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(*columns, F.lit(side).alias("_side"), digest.alias("_hash")).withColumn("_range", F.pmod("_hash", F.lit(RANGES)))

    both = placed(left, 1).unionByName(placed(right, -1))
    # The halves of the hashes are summed apart, which can't overflow.
    high, low = F.shiftright("_hash", 32), F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))
    sums = [F.sum(F.col("_side") * part).alias(name) for name, part in (("_n", F.lit(1)), ("_high", high), ("_low", low))]
    uneven = both.groupBy("_range").agg(*sums).where("_n != 0 OR _high != 0 OR _low != 0").select("_range")
    count = lambda side, name: F.count_if(F.col("_side") == side).alias(name)
    counted = both.join(uneven, "_range", "left_semi").groupBy(*columns).agg(count(1, left_count), count(-1, right_count))
    return counted.where(F.col(left_count) != F.col(right_count))
