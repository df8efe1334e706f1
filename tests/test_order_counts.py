"""Distinct orders from merged bitmaps against counting them anew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart.plans import star
from starmart.plans.order_counts import OrderCounts, orders_by_period
from starmart.sources.inputs import read_staging


def counted(rows):
    """Orders of every period, by collecting the ids in sets."""
    periods = {}
    for year, month, order in rows:
        if order is not None:
            for n in range(4):
                periods.setdefault(tuple(((year, (month + 2) // 3, month)[:n] + (None,) * 3)[:3]), set()).add(order)
    return {period: len(orders) for period, orders in periods.items()}


def as_dict(found):
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len({r[:3] for r in rows})
    return {r[:3]: r[3] for r in rows}


def test_batches_merge_to_the_full_count(spark):
    # Made-up sales; many ids occur in several months, some at the limits of a bitmap's range.
    rng = random.Random(3)
    ids = [None, 0, -1, -32768, 1, 32768, 32769, 2**31 - 1, *range(32700, 32900)]
    batches = [[(rng.choice([2023, 2024]), rng.randint(1, 12), rng.choice(ids)) for _ in range(600)] for _ in range(3)]
    counts = OrderCounts(Q.new_warehouse(spark, "test_order_counts"), "orders", ["year", "month"])
    for batch in [*batches, batches[1], []]:
        counts.add(spark.createDataFrame(batch, "year int, month int, sale_id int"))
    assert as_dict(orders_by_period(counts.bitmaps())) == counted(sum(batches, []))


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_delivered_sales(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sales = star.fact_sales(read_staging(spark, folder).unionByName(Q._new_batch(spark, folder)))
    key = F.col("date_key")
    rows = sales.select(F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"), "sale_id").collect()
    assert as_dict(Q.distinct_orders_by_period(spark, folder)) == counted(map(tuple, rows))


def test_groups_without_a_key(spark):
    counts = OrderCounts(Q.new_warehouse(spark, "test_order_groups"), "orders", ["store"])
    for _ in range(2):
        counts.add(spark.createDataFrame([(None, 1), (None, 2), ("a", 2)], "store string, sale_id int"))
    assert {r.store: r.n for r in counts.bitmaps().select("store", F.bitmap_count("orders").alias("n")).collect()} == {None: 2, "a": 1}
