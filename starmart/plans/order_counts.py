"""Exact numbers of different orders that grow batch by batch and combine over any period.

Distinct counts of months don't add up to that of their year, since an order id can occur in
several. So a bitmap of the ids is kept for every group and range of 32,768 ids: bitmaps of
months combine to those of quarters and years, and a new batch is merged into them without
reading earlier sales. Merging a batch twice changes nothing. Sales can't be withdrawn.

A bitmap takes 4 kB before compression, as much as 512 ids. Choose groups that hold at least a
few hundred orders of each range, such as months, rather than single products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.buckets import BucketedTable
from starmart.sources.warehouse import Warehouse, path_exists

RANGE = "id_range"


class OrderCounts:
    """The orders of every group of `keys`, kept as table `name` of a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = BucketedTable(warehouse.spark, f"{warehouse.folder(name)}/state", [*self.keys, RANGE])

    def _bitmaps(self, sales: DataFrame) -> DataFrame:
        order = F.col("sale_id").cast("long")
        ranges = sales.where(order.isNotNull()).groupBy(*self.keys, F.bitmap_bucket_number(order).alias(RANGE))
        return ranges.agg(F.bitmap_construct_agg(F.bitmap_bit_position(order)).alias("orders"))

    def add(self, sales: DataFrame) -> None:
        """Merge a batch of sales, with the columns of `keys` and `sale_id`. NULL keys are a group."""
        fresh = self._bitmaps(sales)
        if not path_exists(self.table.spark, f"{self.table.path}/index"):
            self.table.create(fresh)
            return
        fresh = self.table.keep(fresh)
        touched = fresh.select(*self.table.keys)
        stored = self.table.read_buckets(touched).withColumn("new", F.lit(False))
        both = stored.unionByName(fresh.withColumn("new", F.lit(True))).groupBy(*self.table.keys)
        merged = both.agg(F.bitmap_or_agg("orders").alias("orders"), F.bool_or("new").alias("new"))
        self.table.merge(touched, merged.where("new").drop("new"))

    def bitmaps(self) -> DataFrame:
        return self.table.read()


def orders_by_period(bitmaps: DataFrame) -> DataFrame:
    """Different orders of every month, quarter and year and of all time, from bitmaps by `year` and `month`.

    Columns are year, quarter, month and orders_cnt; a period's finer columns are NULL.
    """
    periods = ["year", "quarter", "month"]
    levels = [[RANGE, *periods[:n]] for n in range(len(periods) + 1)]
    by_range = bitmaps.withColumn("quarter", F.ceil(F.col("month") / 3).cast("int")).groupingSets(levels, RANGE, *periods)
    counted = by_range.agg(F.bitmap_count(F.bitmap_or_agg("orders")).alias("orders"))
    return counted.groupBy(*periods).agg(F.sum("orders").alias("orders_cnt"))
