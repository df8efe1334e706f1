"""Star schema builders: six dimensions and the sales fact, all from the staging table.

Dimensions use every staging row, also rows the fact drops. The fact recomputes its keys from
the row itself and never looks them up, so building it is a map-only job with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions import keys as K
from starmart.operators.survivor import survivors

# Output column -> staging column for the natural-key dimensions, in output order.
CUSTOMER_ATTRIBUTES = {
    "first_name": "customer_first_name",
    "last_name": "customer_last_name",
    "age": "customer_age",
    "email": "customer_email",
    "country": "customer_country",
    "postal_code": "customer_postal_code",
    "pet_type": "customer_pet_type",
    "pet_name": "customer_pet_name",
    "pet_breed": "customer_pet_breed",
}
SELLER_ATTRIBUTES = {
    "first_name": "seller_first_name",
    "last_name": "seller_last_name",
    "email": "seller_email",
    "country": "seller_country",
    "postal_code": "seller_postal_code",
}
PRODUCT_ATTRIBUTES = {
    "name": "product_name",
    "category": "product_category",
    "pet_category": "pet_category",
    "price": "product_price",
    "quantity_in_source": "product_quantity",
    "weight": "product_weight",
    "color": "product_color",
    "size": "product_size",
    "brand": "product_brand",
    "material": "product_material",
    "description": "product_description",
    "rating": "product_rating",
    "reviews": "product_reviews",
    "release_date": "product_release_date",
    "expiry_date": "product_expiry_date",
}
STORE_COLUMNS = dict(zip(("name", "location", "city", "state", "country", "phone", "email"), K.STORE_ATTRIBUTES))
SUPPLIER_COLUMNS = dict(
    zip(("name", "contact", "email", "phone", "address", "city", "country"), K.SUPPLIER_ATTRIBUTES)
)

# (dimension key, staging id column, attributes) of the three natural-key dimensions.
NATURAL_KEY_DIMENSIONS = {
    "dim_customer": ("customer_id", "sale_customer_id", CUSTOMER_ATTRIBUTES),
    "dim_seller": ("seller_id", "sale_seller_id", SELLER_ATTRIBUTES),
    "dim_product": ("product_id", "sale_product_id", PRODUCT_ATTRIBUTES),
}


def dim_date(staging: DataFrame) -> DataFrame:
    """One row per distinct non-NULL sale date with its yyyymmdd key and date parts; no gaps filled."""
    d = F.col("full_date")
    return (
        staging.select(F.col("sale_date").alias("full_date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            K.date_key(d).alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
        )
    )


def natural_key_dimension(staging: DataFrame, dimension: str) -> DataFrame:
    key, source, attributes = NATURAL_KEY_DIMENSIONS[dimension]
    return survivors(staging, source, key, attributes)


def dim_customer(staging: DataFrame) -> DataFrame:
    """One row per customer id; attributes taken whole from the customer's latest row."""
    return natural_key_dimension(staging, "dim_customer")


def dim_seller(staging: DataFrame) -> DataFrame:
    """One row per seller id; attributes taken whole from the seller's latest row."""
    return natural_key_dimension(staging, "dim_seller")


def dim_product(staging: DataFrame) -> DataFrame:
    """One row per product id; fifteen attributes taken whole from the product's latest row."""
    return natural_key_dimension(staging, "dim_product")


def _tuple_dimension(staging: DataFrame, columns: dict[str, str], key_name: str, null_safe: bool) -> DataFrame:
    renamed = [F.col(src).alias(out) for out, src in columns.items()]
    names = list(columns)
    key = K.tuple_key(names) if null_safe else K.null_blind_key(names)
    return (
        staging.select(*renamed)
        .where(F.col("name").isNotNull())
        .distinct()
        .select(key.alias(key_name), *names)
    )


def dim_store(staging: DataFrame, null_safe: bool = True) -> DataFrame:
    """One row per distinct seven-attribute store that has a name, with its 64-bit key.

    The key is computed from the attribute values in order exactly as the fact computes it.
    `null_safe=False` gives the legacy NULL-blind key, under which tuples can collide.
    """
    return _tuple_dimension(staging, STORE_COLUMNS, "store_key", null_safe)


def dim_supplier(staging: DataFrame, null_safe: bool = True) -> DataFrame:
    """One row per distinct seven-attribute supplier that has a name, with its 64-bit key."""
    return _tuple_dimension(staging, SUPPLIER_COLUMNS, "supplier_key", null_safe)


def fact_rows(staging: DataFrame) -> DataFrame:
    """Staging rows that become fact rows: both an order id and a sale date."""
    return staging.where(F.col("id").isNotNull() & F.col("sale_date").isNotNull())


def fact_sales(staging: DataFrame, null_safe: bool = True) -> DataFrame:
    """One row per staging line with an id and a sale date; repeated lines stay.

    Keys are computed from the row (date key, store and supplier tuple keys); customer, seller
    and product ids are copied with their NULLs.
    """
    return fact_rows(staging).select(
        F.col("id").alias("sale_id"),
        K.date_key("sale_date").alias("date_key"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        K.store_key(null_safe).alias("store_key"),
        K.supplier_key(null_safe).alias("supplier_key"),
        F.col("sale_quantity").alias("sale_quantity"),
        F.col("sale_total_price").alias("total_price"),
    )


def build_star(staging: DataFrame, null_safe: bool = True) -> dict[str, DataFrame]:
    """All seven star tables, in write order."""
    out = {
        "dim_date": dim_date(staging),
        "dim_customer": dim_customer(staging),
        "dim_seller": dim_seller(staging),
        "dim_product": dim_product(staging),
        "dim_store": dim_store(staging, null_safe),
        "dim_supplier": dim_supplier(staging, null_safe),
        "fact_sales": fact_sales(staging, null_safe),
    }
    assert list(out) == list(S.STAR_TABLES)
    return out
