"""Each query with a plain-SQL statement must return the same rows as DuckDB running that SQL.

Runs over the smallest delivered tables and over the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from starmart import queries as Q
from starmart import schema as S
from starmart import sql
from starmart.plans import marts, star
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


# Hash keys can't be stated in plain SQL, so these are compared without them.
KEYED = {
    "dim_store": (Q.dim_store, sql.DIM_STORE, {"store_key"}),
    "dim_supplier": (Q.dim_supplier, sql.DIM_SUPPLIER, {"supplier_key"}),
    "fact_sales": (Q.fact_sales, sql.FACT_SALES, {"store_key", "supplier_key"}),
    "mart_sales_by_stores": (Q.mart_sales_by_stores, sql.MART_SALES_BY_STORES, {"store_key"}),
    "mart_sales_by_suppliers": (Q.mart_sales_by_suppliers, sql.MART_SALES_BY_SUPPLIERS, {"supplier_key"}),
}


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(KEYED))
def test_query_matches_sql_without_keys(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    query, statement, keys = KEYED[name]
    df = query(spark, folder)
    columns = [c for c in df.columns if c not in keys]
    assert_same_rows(rows_of_spark(df, columns), rows_of_duck(duck(folder), statement, columns))


def test_twin_stores_have_keys_of_their_own(spark):
    """Made-up stores that differ only in where a NULL stands."""
    place = {"store_name": "Paws", "store_location": "Oakhaven", "store_city": None}
    twin = {**place, "store_location": None, "store_city": "Oakhaven"}
    lines = [(1, place, 5), (2, place, 7), (3, twin, 11)]
    rows = [{"id": n, "sale_date": dt.date(2024, 1, n), "sale_total_price": decimal.Decimal(paid), **store} for n, store, paid in lines]
    staging = spark.createDataFrame([tuple(r.get(c) for c in S.STAGING_COLUMNS) for r in rows], S.STAGING)
    dimension, fact = star.dim_store(staging), star.fact_sales(staging)
    keys = {(r.location, r.city): r.store_key for r in dimension.collect()}
    assert len(set(keys.values())) == 2
    found = {r.store_key: (r.store_city, r.revenue, r.orders_cnt) for r in marts.mart_sales_by_stores(fact, dimension).collect()}
    assert found == {keys["Oakhaven", None]: (None, 12.0, 2), keys[None, "Oakhaven"]: ("Oakhaven", 11.0, 1)}
