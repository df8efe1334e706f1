"""Plain SQL statements of what the star tables, marts and reports compute.

They run in DuckDB over views named like the delivered tables (`mock_data`) and serve as an
independent statement of each result for the tests. Hash keys are left out: DuckDB has no
xxhash64, so stores and suppliers are identified here by their seven attribute values.
"""

from __future__ import annotations

from starmart import schema as S

# The sales fact without its hash keys, plus the store and supplier labels it joins to.
_FACT = """
fact AS (
  SELECT id AS sale_id,
         CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
         CAST(year(sale_date) AS INTEGER) AS year,
         CAST(month(sale_date) AS INTEGER) AS month,
         sale_customer_id AS customer_id, sale_seller_id AS seller_id, sale_product_id AS product_id,
         sale_quantity, sale_total_price AS total_price,
         CASE WHEN store_name IS NOT NULL THEN store_country END AS store_country
  FROM mock_data
  WHERE id IS NOT NULL AND sale_date IS NOT NULL
)"""


def _latest(key: str, alias: str, attributes: list[tuple[str, str]]) -> str:
    """One whole row per key: latest sale_date, then highest id, then smallest attributes."""
    cols = ", ".join(f"{src} AS {out}" for out, src in attributes)
    order = ", ".join(f"{src} ASC NULLS LAST" for _, src in attributes)
    names = ", ".join(out for out, _ in attributes)
    return f"""
SELECT {alias}, {names} FROM (
  SELECT {key} AS {alias}, {cols},
         row_number() OVER (PARTITION BY {key}
                            ORDER BY sale_date DESC NULLS LAST, id DESC NULLS LAST, {order}) AS pick
  FROM mock_data
  WHERE {key} IS NOT NULL
) WHERE pick = 1"""


_CUSTOMER = [
    ("first_name", "customer_first_name"), ("last_name", "customer_last_name"), ("age", "customer_age"),
    ("email", "customer_email"), ("country", "customer_country"), ("postal_code", "customer_postal_code"),
    ("pet_type", "customer_pet_type"), ("pet_name", "customer_pet_name"), ("pet_breed", "customer_pet_breed"),
]
_SELLER = [
    ("first_name", "seller_first_name"), ("last_name", "seller_last_name"), ("email", "seller_email"),
    ("country", "seller_country"), ("postal_code", "seller_postal_code"),
]
_PRODUCT = [
    ("name", "product_name"), ("category", "product_category"), ("pet_category", "pet_category"),
    ("price", "product_price"), ("quantity_in_source", "product_quantity"), ("weight", "product_weight"),
    ("color", "product_color"), ("size", "product_size"), ("brand", "product_brand"),
    ("material", "product_material"), ("description", "product_description"), ("rating", "product_rating"),
    ("reviews", "product_reviews"), ("release_date", "product_release_date"),
    ("expiry_date", "product_expiry_date"),
]

DIM_DATE = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT DISTINCT sale_date AS d FROM mock_data WHERE sale_date IS NOT NULL)"""

DIM_CUSTOMER = _latest("sale_customer_id", "customer_id", _CUSTOMER)
DIM_SELLER = _latest("sale_seller_id", "seller_id", _SELLER)
DIM_PRODUCT = _latest("sale_product_id", "product_id", _PRODUCT)

_STAR = f"""WITH {_FACT},
dim_customer AS ({DIM_CUSTOMER}),
dim_seller AS ({DIM_SELLER}),
dim_product AS ({DIM_PRODUCT})"""

MART_SALES_BY_PRODUCTS = f"""{_STAR}
SELECT f.product_id, p.name AS product_name, p.category AS product_category,
       CAST(SUM(f.total_price) AS DOUBLE) AS revenue, CAST(SUM(f.sale_quantity) AS BIGINT) AS sales_qty,
       COUNT(DISTINCT f.sale_id) AS orders_cnt, CAST(p.rating AS DOUBLE) AS avg_rating,
       CAST(p.reviews AS BIGINT) AS reviews_cnt
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id, p.name, p.category, p.rating, p.reviews"""

MART_PRODUCT_QUALITY = f"""{_STAR}
SELECT f.product_id, p.name AS product_name, p.category AS product_category,
       CAST(p.rating AS DOUBLE) AS rating, CAST(p.reviews AS BIGINT) AS reviews_cnt,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS sales_qty, CAST(SUM(f.total_price) AS DOUBLE) AS revenue
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id, p.name, p.category, p.rating, p.reviews"""

MART_SALES_BY_CUSTOMERS = f"""{_STAR}
SELECT f.customer_id, c.country AS customer_country, concat_ws(' ', c.first_name, c.last_name) AS full_name,
       CAST(SUM(f.total_price) AS DOUBLE) AS total_spent, COUNT(DISTINCT f.sale_id) AS orders_cnt,
       CAST(SUM(f.total_price) AS DOUBLE) / COUNT(DISTINCT f.sale_id) AS avg_check
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.country, c.first_name, c.last_name"""

MART_SALES_BY_SELLERS = f"""{_STAR}
SELECT f.seller_id, s.country AS seller_country, concat_ws(' ', s.first_name, s.last_name) AS full_name,
       CAST(SUM(f.total_price) AS DOUBLE) AS revenue, COUNT(DISTINCT f.sale_id) AS orders_cnt,
       CAST(SUM(f.total_price) AS DOUBLE) / COUNT(DISTINCT f.sale_id) AS avg_check
FROM fact f LEFT JOIN dim_seller s ON f.seller_id = s.seller_id
GROUP BY f.seller_id, s.country, s.first_name, s.last_name"""

_STORE = ["store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]
_SUPPLIER = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]


def _tuples(prefix: str, columns: list[str]) -> str:
    """Distinct tuples that have a name."""
    names = ", ".join(f"{c} AS {c.removeprefix(prefix)}" for c in columns)
    return f"SELECT DISTINCT {names} FROM mock_data WHERE {columns[0]} IS NOT NULL"


DIM_STORE = _tuples("store_", _STORE)
DIM_SUPPLIER = _tuples("supplier_", _SUPPLIER)

FACT_SALES = f"""WITH {_FACT}
SELECT sale_id, date_key, customer_id, seller_id, product_id, sale_quantity, total_price FROM fact"""

# Tuples that differ only in which attribute is NULL are different stores. Labels of nameless ones are NULL.
MART_SALES_BY_STORES = f"""
SELECT store_name, CASE WHEN store_name IS NOT NULL THEN store_city END AS store_city,
       CASE WHEN store_name IS NOT NULL THEN store_country END AS store_country,
       CAST(SUM(sale_total_price) AS DOUBLE) AS revenue, COUNT(DISTINCT id) AS orders_cnt,
       CAST(SUM(sale_total_price) AS DOUBLE) / COUNT(DISTINCT id) AS avg_check
FROM mock_data WHERE id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY {", ".join(_STORE)}"""

MART_SALES_BY_SUPPLIERS = f"""
SELECT m.supplier_name, CASE WHEN m.supplier_name IS NOT NULL THEN m.supplier_country END AS supplier_country,
       CAST(SUM(m.sale_total_price) AS DOUBLE) AS revenue, AVG(CAST(p.price AS DOUBLE)) AS avg_price,
       COUNT(DISTINCT m.id) AS orders_cnt
FROM mock_data m LEFT JOIN ({DIM_PRODUCT}) p ON m.sale_product_id = p.product_id
WHERE m.id IS NOT NULL AND m.sale_date IS NOT NULL
GROUP BY {", ".join(f"m.{c}" for c in _SUPPLIER)}"""

MART_SALES_BY_TIME = f"""WITH {_FACT}
SELECT year, month, CAST(SUM(total_price) AS DOUBLE) AS revenue, COUNT(DISTINCT sale_id) AS orders_cnt,
       AVG(sale_quantity) AS avg_order_size
FROM fact GROUP BY year, month"""

SALES_BY_CATEGORY_MONTH = f"""{_STAR}
SELECT p.category AS product_category, f.year, f.month,
       CAST(SUM(f.total_price) AS DOUBLE) AS revenue, CAST(SUM(f.sale_quantity) AS BIGINT) AS sales_qty,
       COUNT(DISTINCT f.sale_id) AS orders_cnt
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category, f.year, f.month"""

SALES_BY_STORE_COUNTRY_MONTH = f"""WITH {_FACT}
SELECT store_country, year, month, CAST(SUM(total_price) AS DOUBLE) AS revenue,
       COUNT(DISTINCT sale_id) AS orders_cnt
FROM fact GROUP BY store_country, year, month"""

SALES_BY_CUSTOMER_COUNTRY = f"""{_STAR}
SELECT c.country AS customer_country, CAST(SUM(f.total_price) AS DOUBLE) AS revenue,
       COUNT(DISTINCT f.sale_id) AS orders_cnt, COUNT(DISTINCT f.customer_id) AS customers
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country"""

_CUSTOMER_TUPLE = ", ".join(src for _, src in _CUSTOMER)

CUSTOMER_ATTRIBUTE_CONFLICTS = f"""
WITH r AS (SELECT sale_customer_id AS customer_id, {_CUSTOMER_TUPLE}
           FROM mock_data WHERE sale_customer_id IS NOT NULL),
n AS (SELECT customer_id, COUNT(*) AS row_count FROM r GROUP BY customer_id),
v AS (SELECT customer_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM r) GROUP BY customer_id)
SELECT n.customer_id, n.row_count, v.variants FROM n JOIN v ON n.customer_id = v.customer_id
WHERE v.variants >= 2"""

DUPLICATE_STAGE_ROWS = f"""
SELECT {", ".join(S.STAGING_COLUMNS)}, COUNT(*) AS copies
FROM mock_data GROUP BY ALL HAVING COUNT(*) >= 2"""

STAGE_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, CAST(COUNT(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
    + (
        f"CAST(COUNT(*) FILTER (WHERE {f.name} = '') AS BIGINT)"
        if f.dataType.simpleString() == "string"
        else "CAST(0 AS BIGINT)"
    )
    + " AS empty_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM mock_data"
    for f in S.STAGING.fields
)

STAGE_ROWCOUNT_CHECK = """
SELECT CAST(COUNT(*) AS BIGINT) AS actual_rows, CAST(10000 AS BIGINT) AS expected_rows,
       COUNT(*) = 10000 AS matches
FROM mock_data"""

FACT_RECONCILE_CHECK = """
SELECT CAST(COUNT(*) AS BIGINT) AS staging_rows,
       CAST(COUNT(*) FILTER (WHERE id IS NOT NULL AND sale_date IS NOT NULL) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE id IS NULL OR sale_date IS NULL) AS BIGINT) AS dropped_rows,
       TRUE AS reconciles
FROM mock_data"""

_STORE_TUPLE = "store_name, store_location, store_city, store_state, store_country, store_phone, store_email"
_SUPPLIER_TUPLE = (
    "supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, "
    "supplier_country"
)

# Each mart's revenue summed over its groups; stores and suppliers group by their seven values.
MART_REVENUE_RECONCILE = f"""
WITH f AS (SELECT * FROM mock_data WHERE id IS NOT NULL AND sale_date IS NOT NULL),
total AS (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS fact_revenue FROM f),
per_mart AS (
  SELECT 'mart_sales_by_products' AS mart_name, SUM(r) AS mart_revenue
  FROM (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS r FROM f GROUP BY sale_product_id)
  UNION ALL
  SELECT 'mart_sales_by_customers', SUM(r)
  FROM (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS r FROM f GROUP BY sale_customer_id)
  UNION ALL
  SELECT 'mart_sales_by_time', SUM(r)
  FROM (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS r FROM f GROUP BY year(sale_date), month(sale_date))
  UNION ALL
  SELECT 'mart_sales_by_stores', SUM(r)
  FROM (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS r FROM f GROUP BY {_STORE_TUPLE})
  UNION ALL
  SELECT 'mart_sales_by_suppliers', SUM(r)
  FROM (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS r FROM f GROUP BY {_SUPPLIER_TUPLE})
  UNION ALL
  SELECT 'mart_product_quality', SUM(r)
  FROM (SELECT CAST(SUM(sale_total_price) AS DOUBLE) AS r FROM f GROUP BY sale_product_id)
)
SELECT mart_name, mart_revenue, fact_revenue,
       abs(mart_revenue - fact_revenue) <= abs(fact_revenue) * 1e-9 AS reconciles
FROM per_mart, total"""

REUSED_ORDER_IDS = f"""WITH {_FACT}
SELECT sale_id, count(DISTINCT customer_id) AS customers, count(*) AS row_count,
       CAST(sum(total_price) AS DOUBLE) AS revenue
FROM fact GROUP BY sale_id HAVING count(DISTINCT customer_id) >= 2"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {_FACT},
baskets AS (SELECT DISTINCT sale_id, product_id FROM fact WHERE product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank,
       other_product_id, orders_together,
       orders_together / (SELECT count(*) FROM baskets o WHERE o.product_id = pairs.product_id) AS share
FROM pairs QUALIFY rank <= 5"""

ACTIVE_CUSTOMERS_BY_DAY = f"""WITH {_FACT},
visits AS (SELECT DISTINCT make_date(year, month, date_key % 100) AS d, customer_id FROM fact)
SELECT day.d AS full_date, count(DISTINCT v.customer_id) FILTER (v.d > day.d - 30) AS customers_30d,
       count(DISTINCT v.customer_id) AS customers_365d
FROM (SELECT DISTINCT d FROM visits) day JOIN visits v ON v.d <= day.d AND v.d > day.d - 365 GROUP BY day.d"""

# Customers who last bought before 2024 lose their attributes; rows without an id go by their own date.
ERASE_LAPSED_CUSTOMERS = f"""WITH last AS (SELECT sale_customer_id AS c, max(sale_date) AS d FROM mock_data GROUP BY 1)
SELECT m.* REPLACE ({", ".join(f"CASE WHEN coalesce(CASE WHEN m.sale_customer_id IS NULL THEN m.sale_date ELSE last.d END < DATE '2024-01-01', false) THEN NULL ELSE m.{c} END AS {c}" for _, c in _CUSTOMER)})
FROM mock_data m LEFT JOIN last ON m.sale_customer_id = last.c"""

CUSTOMER_COHORT_RETENTION = f"""WITH {_FACT},
lines AS (SELECT customer_id, year * 12 + month - 1 AS m, total_price FROM fact WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS c FROM lines GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c)
SELECT make_date(c // 12, c % 12 + 1, 1) AS cohort_month, m - c AS months_since, n AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / n AS retention,
       CAST(sum(total_price) AS DOUBLE) AS revenue
FROM lines JOIN firsts USING (customer_id) JOIN sizes USING (c) GROUP BY c, m, n"""

CUSTOMER_RFM_SCORES = f"""WITH {_FACT},
buyers AS (
  SELECT customer_id, max(make_date(year, month, date_key % 100)) AS last_sale,
         count(DISTINCT sale_id) AS orders_cnt, sum(total_price) AS spent
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, last_sale, orders_cnt, CAST(spent AS DOUBLE) AS total_spent,
       1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders_cnt) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent NULLS FIRST) - 1) // count(*) OVER () AS monetary_score
FROM buyers"""

DIM_CUSTOMER_HISTORY = f"""WITH picked AS (
  SELECT sale_customer_id AS customer_id, sale_date AS valid_from,
         {{{", ".join(f"'{out}': {src}" for out, src in _CUSTOMER)}}} AS attributes,
         row_number() OVER (PARTITION BY sale_customer_id, sale_date ORDER BY id DESC NULLS LAST,
                            {", ".join(f"{src} ASC NULLS LAST" for _, src in _CUSTOMER)}) AS pick
  FROM mock_data WHERE sale_customer_id IS NOT NULL),
days AS (SELECT *, max(valid_from) OVER (PARTITION BY customer_id) AS latest FROM picked WHERE pick = 1),
steps AS (
  SELECT *, row_number() OVER w AS day, lag(attributes) OVER w AS before
  FROM days WHERE valid_from IS NOT NULL OR latest IS NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       {", ".join(f"attributes.{out} AS {out}" for out, _ in _CUSTOMER)}
FROM steps WHERE day = 1 OR attributes IS DISTINCT FROM before"""

MART_SALES_BY_CATEGORY_MONTH_ROLLUP = f"""WITH {_FACT},
lines AS (SELECT f.*, p.category AS product_category FROM fact f LEFT JOIN ({DIM_PRODUCT}) p ON f.product_id = p.product_id)
SELECT CASE WHEN grouping(product_category) = 1 THEN 'total' WHEN grouping(year) = 1 THEN 'category' ELSE 'month' END AS level,
       product_category, year, month, CAST(sum(total_price) AS DOUBLE) AS revenue, count(DISTINCT sale_id) AS orders_cnt
FROM lines GROUP BY GROUPING SETS ((product_category, year, month), (product_category), ())"""
