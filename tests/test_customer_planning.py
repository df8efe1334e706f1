"""Sales forecasts against last year's sales, and erasing customers who no longer buy."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from starmart import queries as Q
from starmart.functions import keys as K
from starmart.plans import star
from starmart.plans.erasure import PERSONAL_TABLES, erase_lapsed_customers
from starmart.plans.forecast import category_sales_forecast
from starmart.sources.inputs import read_staging
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def test_forecast_beats_repeating_last_year(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = Q.category_sales_forecast(spark, folder).collect()
    staging = read_staging(spark, folder)
    categories = star.dim_product(staging).select("product_id", "category")
    units = defaultdict(int)
    lines = star.fact_sales(staging).join(categories, "product_id", "left").groupBy("category", K.year_of_key("date_key"), K.month_of_key("date_key"))
    for category, year, month, n in lines.agg(F.sum("sale_quantity")).collect():
        units[category, year, month] = n or 0
    assert sorted((str(r.product_category), r.month) for r in found) == sorted(
        (str(c), dt.date(2025, m, 1)) for c in {c for c, year, _ in units if year < 2025} for m in range(1, 13))
    assert all(r.actual_qty == units[r.product_category, 2025, r.month.month] for r in found)
    missed = sum(abs(r.forecast_qty - r.actual_qty) for r in found)
    assert missed < 0.8 * sum(abs(units[r.product_category, 2024, r.month.month] - r.actual_qty) for r in found)


def test_forecast_knows_only_the_past(spark):
    # Made-up sales: a category that is new in the year, one without units, one sold long ago.
    sales = [(1, 20230105, 60), (1, 20240205, 60), (1, 20250101, 999), (2, 20250101, 5), (3, 20240101, None), (4, 20100101, 7), (None, 20241231, 12)]
    fact = spark.createDataFrame(sales, "product_id int, date_key int, sale_quantity int")
    products = spark.createDataFrame([(1, "Food"), (2, "New"), (3, "Gifts"), (4, "Old")], "product_id int, category string")
    rows = category_sales_forecast(fact, products, 2025).collect()
    yearly, actual = defaultdict(float), defaultdict(int)
    for r in rows:
        yearly[r.product_category] += r.forecast_qty
        actual[r.product_category] += r.actual_qty
    assert len(rows) == 48 and {c: round(y, 6) for c, y in yearly.items()} == {"Food": 60, "Gifts": 0, "Old": 0, None: 12}
    assert actual == {"Food": 999, "Gifts": 0, "Old": 0, None: 0}
    assert category_sales_forecast(fact.limit(0), products, 2025).count() == 0


def test_erased_data_is_gone_and_sales_stay(spark, odd):
    warehouse, cutoff = Q.new_warehouse(spark, "erasure_test"), dt.date(2024, 1, 1)
    staging = warehouse.replace(read_staging(spark, odd), "staging")
    fact = warehouse.replace(star.fact_sales(staging), "fact_sales")
    warehouse.replace(star.dim_customer(staging), "dim_customer")
    before = [r.asDict() for r in fact.collect()]
    assert erase_lapsed_customers(warehouse, cutoff) == []
    first = warehouse.table("staging")
    assert_same_rows(rows_of_spark(star.fact_sales(first), fact.columns), [tuple(float(v) if c == "total_price" and v is not None else v for c, v in r.items()) for r in before])
    rows = rows_of_spark(first, first.columns)
    # Another application's versions are left to it.
    other = type(warehouse)(spark, warehouse.database)
    left = erase_lapsed_customers(other, cutoff)
    assert len(left) == len(PERSONAL_TABLES)
    assert_same_rows(rows_of_spark(other.table("staging"), first.columns), rows)
