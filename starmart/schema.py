"""Declared layouts of the staging table, the star schema and the report marts."""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
DBL = T.DoubleType()
DATE = T.DateType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(4, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 50 staging columns in load order; CSV fields bind to them by position.
STAGING = struct(
    ("id", INT),
    ("customer_first_name", STR),
    ("customer_last_name", STR),
    ("customer_age", INT),
    ("customer_email", STR),
    ("customer_country", STR),
    ("customer_postal_code", STR),
    ("customer_pet_type", STR),
    ("customer_pet_name", STR),
    ("customer_pet_breed", STR),
    ("seller_first_name", STR),
    ("seller_last_name", STR),
    ("seller_email", STR),
    ("seller_country", STR),
    ("seller_postal_code", STR),
    ("product_name", STR),
    ("product_category", STR),
    ("product_price", MONEY),
    ("product_quantity", INT),
    ("sale_date", DATE),
    ("sale_customer_id", INT),
    ("sale_seller_id", INT),
    ("sale_product_id", INT),
    ("sale_quantity", INT),
    ("sale_total_price", MONEY),
    ("store_name", STR),
    ("store_location", STR),
    ("store_city", STR),
    ("store_state", STR),
    ("store_country", STR),
    ("store_phone", STR),
    ("store_email", STR),
    ("pet_category", STR),
    ("product_weight", MONEY),
    ("product_color", STR),
    ("product_size", STR),
    ("product_brand", STR),
    ("product_material", STR),
    ("product_description", STR),
    ("product_rating", RATING),
    ("product_reviews", INT),
    ("product_release_date", DATE),
    ("product_expiry_date", DATE),
    ("supplier_name", STR),
    ("supplier_contact", STR),
    ("supplier_email", STR),
    ("supplier_phone", STR),
    ("supplier_address", STR),
    ("supplier_city", STR),
    ("supplier_country", STR),
)

STAGING_COLUMNS = STAGING.names

# Sales per product category and month, with a total for each category and one over all.
CATEGORY_MONTH_ROLLUP = struct(
    ("level", STR), ("product_category", STR), ("year", INT), ("month", INT), ("revenue", DBL), ("orders_cnt", LONG)
)

# Raw export records: one row per CSV record of a delivered file.
EXPORT_RECORDS = struct(("file_name", STR), ("record_no", LONG), ("record", STR))

# Delivery manifest of export files.
EXPORT_FILES = struct(("file_name", STR), ("delivered_at", T.TimestampType()), ("expected_rows", INT))

QUARANTINE = struct(("file_name", STR), ("record_no", LONG), ("record", STR), ("reason", STR))

DIM_DATE = struct(
    ("date_key", INT), ("full_date", DATE), ("year", INT), ("quarter", INT), ("month", INT), ("day", INT)
)
DIM_CUSTOMER = struct(
    ("customer_id", INT),
    ("first_name", STR),
    ("last_name", STR),
    ("age", INT),
    ("email", STR),
    ("country", STR),
    ("postal_code", STR),
    ("pet_type", STR),
    ("pet_name", STR),
    ("pet_breed", STR),
)
DIM_SELLER = struct(
    ("seller_id", INT),
    ("first_name", STR),
    ("last_name", STR),
    ("email", STR),
    ("country", STR),
    ("postal_code", STR),
)
DIM_PRODUCT = struct(
    ("product_id", INT),
    ("name", STR),
    ("category", STR),
    ("pet_category", STR),
    ("price", MONEY),
    ("quantity_in_source", INT),
    ("weight", MONEY),
    ("color", STR),
    ("size", STR),
    ("brand", STR),
    ("material", STR),
    ("description", STR),
    ("rating", RATING),
    ("reviews", INT),
    ("release_date", DATE),
    ("expiry_date", DATE),
)
DIM_STORE = struct(
    ("store_key", LONG),
    ("name", STR),
    ("location", STR),
    ("city", STR),
    ("state", STR),
    ("country", STR),
    ("phone", STR),
    ("email", STR),
)
DIM_SUPPLIER = struct(
    ("supplier_key", LONG),
    ("name", STR),
    ("contact", STR),
    ("email", STR),
    ("phone", STR),
    ("address", STR),
    ("city", STR),
    ("country", STR),
)
FACT_SALES = struct(
    ("sale_id", INT),
    ("date_key", INT),
    ("customer_id", INT),
    ("seller_id", INT),
    ("product_id", INT),
    ("store_key", LONG),
    ("supplier_key", LONG),
    ("sale_quantity", INT),
    ("total_price", MONEY),
)

MART_SALES_BY_PRODUCTS = struct(
    ("product_id", INT),
    ("product_name", STR),
    ("product_category", STR),
    ("revenue", DBL),
    ("sales_qty", LONG),
    ("orders_cnt", LONG),
    ("avg_rating", DBL),
    ("reviews_cnt", LONG),
)
MART_SALES_BY_CUSTOMERS = struct(
    ("customer_id", INT),
    ("customer_country", STR),
    ("full_name", STR),
    ("total_spent", DBL),
    ("orders_cnt", LONG),
    ("avg_check", DBL),
)
MART_SALES_BY_TIME = struct(
    ("year", INT), ("month", INT), ("revenue", DBL), ("orders_cnt", LONG), ("avg_order_size", DBL)
)
MART_SALES_BY_STORES = struct(
    ("store_key", LONG),
    ("store_name", STR),
    ("store_city", STR),
    ("store_country", STR),
    ("revenue", DBL),
    ("orders_cnt", LONG),
    ("avg_check", DBL),
)
MART_SALES_BY_SUPPLIERS = struct(
    ("supplier_key", LONG),
    ("supplier_name", STR),
    ("supplier_country", STR),
    ("revenue", DBL),
    ("avg_price", DBL),
    ("orders_cnt", LONG),
)
MART_PRODUCT_QUALITY = struct(
    ("product_id", INT),
    ("product_name", STR),
    ("product_category", STR),
    ("rating", DBL),
    ("reviews_cnt", LONG),
    ("sales_qty", LONG),
    ("revenue", DBL),
)
MART_SALES_BY_SELLERS = struct(
    ("seller_id", INT),
    ("seller_country", STR),
    ("full_name", STR),
    ("revenue", DBL),
    ("orders_cnt", LONG),
    ("avg_check", DBL),
)

# Star tables in the order a build writes them.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_supplier": DIM_SUPPLIER,
    "fact_sales": FACT_SALES,
}

# The six published marts: declared columns, storage sort key and the column holding revenue.
MARTS = {
    "mart_sales_by_products": (MART_SALES_BY_PRODUCTS, ("revenue", "sales_qty"), "revenue"),
    "mart_sales_by_customers": (MART_SALES_BY_CUSTOMERS, ("total_spent", "orders_cnt"), "total_spent"),
    "mart_sales_by_time": (MART_SALES_BY_TIME, ("year", "month"), "revenue"),
    "mart_sales_by_stores": (MART_SALES_BY_STORES, ("revenue", "orders_cnt"), "revenue"),
    "mart_sales_by_suppliers": (MART_SALES_BY_SUPPLIERS, ("revenue", "orders_cnt"), "revenue"),
    "mart_product_quality": (MART_PRODUCT_QUALITY, ("rating", "reviews_cnt"), "revenue"),
}
