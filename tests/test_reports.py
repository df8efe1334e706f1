"""Reports without a plain-SQL statement, checked against brute force over the same small tables.

Estimates must lie within their stated error of the exact answer; the collision report is
recomputed with an independent xxHash64 in Python; the file audit is recounted with pandas.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart.functions import keys as K
from starmart.plans import star
from starmart.sources.inputs import read_staging

FOLDERS = ["tiny", "odd"]


def _fact(spark, folder):
    return star.fact_sales(read_staging(spark, folder)).toPandas()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_orders_per_product_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = Q.approx_orders_by_product(spark, folder).toPandas()
    fact = _fact(spark, folder)
    exact = fact.groupby("product_id", dropna=False)["sale_id"].nunique()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        key = row.product_id if not pd.isna(row.product_id) else float("nan")
        truth = exact[exact.index.isna()].iloc[0] if pd.isna(key) else exact[key]
        assert abs(row.orders_est - truth) <= 0.05 * truth


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_customers_per_month_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = Q.approx_customers_by_month(spark, folder).toPandas()
    fact = _fact(spark, folder)
    fact["year"], fact["month"] = fact.date_key // 10000, fact.date_key // 100 % 100
    exact = fact.groupby(["year", "month"])["customer_id"].nunique()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        truth = exact[(row.year, row.month)]
        assert abs(row.customers_est - truth) <= 0.05 * truth


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_quantiles_within_rank_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = Q.order_value_quantiles(spark, folder).toPandas()
    staging = read_staging(spark, folder)
    categories = star.dim_product(staging).select("product_id", F.col("category").alias("product_category"))
    lines = star.fact_sales(staging).join(categories, "product_id", "left").toPandas()
    groups = {k: g.total_price.dropna().astype(float).sort_values().tolist()
              for k, g in lines.groupby("product_category", dropna=False)}
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        key = row.product_category if isinstance(row.product_category, str) else next(
            k for k in groups if not isinstance(k, str)
        )
        values = groups[key]
        n = len(values)
        assert row.values_n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert pd.isna(est)
                continue
            low, high = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(low <= r <= high for r in ranks), (key, q, est)


def _null_blind_key(values):
    """The legacy key: xxHash64 over the non-NULL values, each seeded with the previous hash."""
    h = 42
    for v in values:
        if v is not None:
            h = xxhash.xxh64_intdigest(v.encode("utf-8"), seed=h)
    return h - (1 << 64) if h >= 1 << 63 else h


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_key_collisions_match_python_hash(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.dimension, r.reference_key): r.tuple_count for r in Q.surrogate_key_collisions(spark, folder).collect()}
    staging = read_staging(spark, folder)
    expected = {}
    for label, columns in (("store", K.STORE_ATTRIBUTES), ("supplier", K.SUPPLIER_ATTRIBUTES)):
        tuples = {tuple(r) for r in staging.where(F.col(columns[0]).isNotNull()).select(*columns).collect()}
        counts: dict[int, int] = {}
        for t in tuples:
            k = _null_blind_key(t)
            counts[k] = counts.get(k, 0) + 1
        expected.update({(label, k): c for k, c in counts.items() if c > 1})
    assert got == expected
