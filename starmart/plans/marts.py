"""Report marts over the star schema.

Every mart groups the fact by one dimension key and then adds that dimension's labels. The
fact is aggregated first (Spark combines partial aggregates map-side, so hot keys such as a
bestseller or a web shop shrink before the shuffle) and only the per-key results are joined
to the dimension, one row per key on each side. The dimension is broadcast only when Spark's
own size estimate is under its broadcast threshold; otherwise both sides shuffle by key.

Throughout, revenue is the exact sum of `total_price` cast to double, sales_qty the sum of
`sale_quantity` as bigint, and orders_cnt the exact number of distinct `sale_id`: repeated
fact rows count once there but fully in the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys as K
from starmart.functions import measures as M


def mart_sales_by_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product id (NULL is one group): revenue, units, distinct orders, rating, reviews."""
    per_product = fact.groupBy("product_id").agg(
        M.money_total("total_price").alias("revenue"),
        M.units_total("sale_quantity").alias("sales_qty"),
        M.distinct_count("sale_id").alias("orders_cnt"),
    )
    labels = dim_product.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("long").alias("reviews_cnt"),
    )
    return per_product.join(labels, "product_id", "left").select(
        "product_id", "product_name", "product_category", "revenue", "sales_qty", "orders_cnt",
        "avg_rating", "reviews_cnt",
    )


def _person_mart(fact: DataFrame, dim: DataFrame, key: str, prefix: str, revenue_name: str) -> DataFrame:
    per_key = fact.groupBy(key).agg(
        M.money_total("total_price").alias(revenue_name),
        M.distinct_count("sale_id").alias("orders_cnt"),
    )
    labels = dim.select(key, F.col("country").alias(f"{prefix}_country"), "first_name", "last_name")
    return per_key.join(labels, key, "left").select(
        key,
        f"{prefix}_country",
        K.full_name("first_name", "last_name").alias("full_name"),
        revenue_name,
        "orders_cnt",
        M.ratio(revenue_name, "orders_cnt").alias("avg_check"),
    )


def mart_sales_by_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer id: country, full name, total spent, distinct orders, average check."""
    return _person_mart(fact, dim_customer, "customer_id", "customer", "total_spent")


def mart_sales_by_sellers(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller id: country, full name, revenue, distinct orders, average check."""
    return _person_mart(fact, dim_seller, "seller_id", "seller", "revenue")


def mart_sales_by_time(fact: DataFrame) -> DataFrame:
    """Per calendar (year, month) with sales: revenue, distinct orders, mean units per line.

    Year and month are the calendar dimension's parts of the fact's date key; they are read
    off the key itself, which saves joining every fact row to the calendar.
    """
    return (
        fact.groupBy(
            K.year_of_key("date_key").alias("year"), K.month_of_key("date_key").alias("month")
        )
        .agg(
            M.money_total("total_price").alias("revenue"),
            M.distinct_count("sale_id").alias("orders_cnt"),
            M.mean("sale_quantity").alias("avg_order_size"),
        )
    )


def _keyed_mart(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    labels: dict[str, str],
    avg_price: DataFrame | None = None,
) -> DataFrame:
    """Group the fact by a tuple key and label each key from its dimension rows.

    Each fact row counts once per dimension row carrying its key and label group. With the
    NULL-safe key every key has at most one dimension row; with the NULL-blind key several
    tuples can share a key, and their sales are then counted in every label group they reach,
    which is how a mart built on that key behaved. A key without a dimension row (a nameless
    tuple) keeps NULL labels.
    """
    per_key = fact.groupBy(key).agg(
        M.exact_sum("total_price").alias("_revenue"),
        M.distinct_count("sale_id").alias("orders_cnt"),
    )
    label_groups = dim.groupBy(key, *[F.col(src).alias(out) for out, src in labels.items()]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    joined = per_key.join(label_groups, key, "left")
    if avg_price is not None:
        joined = joined.join(avg_price, key, "left")
    revenue = (F.col("_revenue") * F.coalesce(F.col("_copies"), F.lit(1))).cast("double")
    return joined.select(key, *labels, revenue.alias("revenue"), "orders_cnt", *(
        ["avg_price"] if avg_price is not None else []
    ))


def mart_sales_by_stores(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store key (distinct seven-attribute tuple): labels, revenue, orders, average check."""
    out = _keyed_mart(
        fact, dim_store, "store_key", {"store_name": "name", "store_city": "city", "store_country": "country"}
    )
    return out.select(
        "store_key", "store_name", "store_city", "store_country", "revenue", "orders_cnt",
        M.ratio("revenue", "orders_cnt").alias("avg_check"),
    )


def supplier_avg_price(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per supplier key: mean over its fact rows of the product's dimension price.

    Fact rows are first counted per (supplier, product) pair, so only one row per pair meets
    the product dimension; the mean is then the count-weighted price average, computed
    exactly in decimal. Rows with a NULL product id or NULL price are skipped.
    """
    pairs = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("supplier_key", "product_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    prices = dim_product.select("product_id", "price").where(F.col("price").isNotNull())
    return (
        pairs.join(prices, "product_id", "inner")
        .groupBy("supplier_key")
        .agg(
            F.try_divide(
                F.sum(F.col("price") * F.col("_lines")).cast("double"), F.sum("_lines")
            ).alias("avg_price")
        )
    )


def mart_sales_by_suppliers(fact: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per supplier key: labels, revenue, mean product price over its lines, distinct orders."""
    out = _keyed_mart(
        fact,
        dim_supplier,
        "supplier_key",
        {"supplier_name": "name", "supplier_country": "country"},
        avg_price=supplier_avg_price(fact, dim_product),
    )
    return out.select("supplier_key", "supplier_name", "supplier_country", "revenue", "avg_price", "orders_cnt")


def mart_product_quality(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product id: rating and review count beside units sold and revenue; no ranking."""
    per_product = fact.groupBy("product_id").agg(
        M.units_total("sale_quantity").alias("sales_qty"),
        M.money_total("total_price").alias("revenue"),
    )
    labels = dim_product.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").cast("double").alias("rating"),
        F.col("reviews").cast("long").alias("reviews_cnt"),
    )
    return per_product.join(labels, "product_id", "left").select(
        "product_id", "product_name", "product_category", "rating", "reviews_cnt", "sales_qty", "revenue"
    )


# How each published mart is built from the star tables, in publishing order.
MART_BUILDERS = {
    "mart_sales_by_products": lambda s: mart_sales_by_products(s["fact_sales"], s["dim_product"]),
    "mart_sales_by_customers": lambda s: mart_sales_by_customers(s["fact_sales"], s["dim_customer"]),
    "mart_sales_by_time": lambda s: mart_sales_by_time(s["fact_sales"]),
    "mart_sales_by_stores": lambda s: mart_sales_by_stores(s["fact_sales"], s["dim_store"]),
    "mart_sales_by_suppliers": lambda s: mart_sales_by_suppliers(
        s["fact_sales"], s["dim_supplier"], s["dim_product"]
    ),
    "mart_product_quality": lambda s: mart_product_quality(s["fact_sales"], s["dim_product"]),
}


def build_mart(star: dict[str, DataFrame], name: str) -> DataFrame:
    return MART_BUILDERS[name](star)


def build_marts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six published marts from the star tables, in publishing order."""
    return {name: build(star) for name, build in MART_BUILDERS.items()}


# What each mart has for the columns that all of them share: id, label, group, revenue, orders,
# units and average.
_SHARED = {
    "mart_sales_by_products": ("product_id", "product_name", "product_category", "revenue", "orders_cnt", "sales_qty", "avg_rating"),
    "mart_sales_by_customers": ("customer_id", "full_name", "customer_country", "total_spent", "orders_cnt", None, "avg_check"),
    "mart_sales_by_time": ("year * 100 + month", None, None, "revenue", "orders_cnt", None, "avg_order_size"),
    "mart_sales_by_stores": (None, "store_name", "store_country", "revenue", "orders_cnt", None, "avg_check"),
    "mart_sales_by_suppliers": (None, "supplier_name", "supplier_country", "revenue", "orders_cnt", None, "avg_price"),
    "mart_product_quality": ("product_id", "product_name", "product_category", "revenue", None, "sales_qty", "rating"),
}


def mart_rows(published: dict[str, DataFrame]) -> DataFrame:
    """Rows of all six marts in one layout, for dashboards that show any of them."""
    layout = {"entity_id": "long", "label": "string", "group_label": "string", "revenue": "double", "orders_cnt": "long", "sales_qty": "long", "average": "double"}
    parts = []
    for name, sources in _SHARED.items():
        columns = [F.expr(source or "NULL").cast(kind).alias(column) for source, (column, kind) in zip(sources, layout.items())]
        parts.append(published[name].select(F.lit(name).alias("mart_name"), *columns))
    return reduce(DataFrame.unionByName, parts)
