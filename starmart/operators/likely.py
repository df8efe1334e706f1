"""Tell which rows may have a match in another table, without moving the rows.

A join with a large table shuffles both sides, also when few rows of the wide side have a match. Here
the keys looked for are first folded into a fixed number of bits, which every task gets. A row
whose bit is unset has no match, so only the others need to travel. Few of them have none either:
a share of about `keys / (64 * WORDS)`, 1.5% for a million keys. Exact work has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits that are sent to every task at most.
WORDS = 1 << 20


def mark_likely(rows: DataFrame, key_hash: Column, wanted: DataFrame, name: str) -> DataFrame:
    """`rows` with the boolean `name`: true if `key_hash` is among the hashes in `wanted`, rarely else.

    `wanted` has one column, of 64-bit hashes. Rows are neither lost nor repeated.
    """
    word = lambda h: F.pmod(h, F.lit(WORDS))
    bit = lambda h: F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")
    found = F.col(wanted.columns[0])
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit(found))
    words = wanted.groupBy(word(found).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    marked = rows.withColumn("_hash", key_hash).withColumn("_word", word(F.col("_hash"))).join(F.broadcast(words), "_word", "left")
    return marked.withColumn(name, F.coalesce(F.getbit("_bits", bit(F.col("_hash"))) == 1, F.lit(False))).drop("_hash", "_word", "_bits")
