"""Pick one whole row per key: the latest sale wins.

Order of preference inside a key: latest `sale_date`, then highest `id` (NULLs last in both),
then the smallest attribute values in output order (NULLs last). The order is total over
distinct rows, so the survivor is repeatable; only identical rows tie, and they are equal.

The pick is an aggregate (`min` over a struct that encodes the order), not a window: Spark
combines it map-side, so a key holding a large share of all rows reaches the shuffle as
one partial row per map task instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.likely import mark_likely


def preference(date_col: str = "sale_date", id_col: str = "id") -> list[Column]:
    """Struct fields that sort the preferred row first (ascending)."""
    d = F.col(date_col)
    i = F.col(id_col)
    return [
        d.isNull().alias("p0"),
        (-F.unix_date(d)).alias("p1"),
        i.isNull().alias("p2"),
        (-i.cast("long")).alias("p3"),
    ]


def recency(date_col: str, id_col: str) -> Column:
    """A long that is greater for a later date, then for a higher 32-bit id, with NULLs lowest."""
    days = F.coalesce(F.unix_date(F.col(date_col)).cast("long"), F.lit(-(1 << 30)))
    number = F.coalesce(F.col(id_col).cast("long") + F.lit((1 << 31) + 1), F.lit(0))
    return days * F.lit(1 << 33) + number


def survivors(
    rows: DataFrame,
    key: str,
    key_alias: str,
    attributes: Mapping[str, str],
    date_col: str = "sale_date",
    id_col: str = "id",
    keep_order: bool = False,
) -> DataFrame:
    """One row per non-NULL `key`, attributes copied unchanged from the surviving row.

    `attributes` maps output name -> source column, in output order. With `keep_order` the
    surviving row's date and id follow as `date_col` and `id_col`, so a later batch can be
    merged by running this same pick over the kept rows and the new ones.
    """
    fields = list(preference(date_col, id_col))
    for n, (_, src) in enumerate(attributes.items()):
        fields.append(F.col(src).isNull().alias(f"n{n}"))
        fields.append(F.col(src).alias(f"v{n}"))
    # The raw date and id come last: rows equal in every field before them are equal in these.
    fields += [F.col(date_col).alias("od"), F.col(id_col).alias("oi")]
    # The latest date and id of each key are found from fixed-width values first, so that only rows
    # that bear them, and few others, are sorted by key with all their attributes.
    rows = rows.where(F.col(key).isNotNull())
    latest = rows.groupBy(key).agg(F.max(recency(date_col, id_col)).alias("_latest"))
    likely = mark_likely(rows, F.xxhash64(key, recency(date_col, id_col)), latest.select(F.xxhash64(key, "_latest")), "_likely")
    best = (
        likely.where("_likely")
        .groupBy(F.col(key).alias(key_alias))
        .agg(F.min(F.struct(*fields)).alias("best"))
    )
    order = [F.col("best.od").alias(date_col), F.col("best.oi").alias(id_col)] if keep_order else []
    return best.select(
        key_alias, *[F.col(f"best.v{n}").alias(out) for n, out in enumerate(attributes)], *order
    )
