"""Analytical reports over the star schema and audits of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import keys as K
from starmart.functions import measures as M
from starmart.operators.likely import mark_likely
from starmart.plans import star

# HLL sketch size for distinct-count estimates: 2^14 buckets, about 0.8% relative standard
# error, so estimates stay within a few percent of the exact count. Sketches in sparse mode
# stay small for the many small groups.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy (here 0.01% of a group).
QUANTILE_ACCURACY = 10000
#: Companions that products_bought_together names for each product.
COMPANIONS = 5


def _labels(dimension: DataFrame, key: str, **named: str) -> DataFrame:
    """A dimension's key and some attributes, dealt out by the key.

    The dimension may be aggregated in the same plan. Dealing out its result anew lets Spark
    split a bestseller's rows on the other side of the join over several tasks.
    """
    return dimension.select(key, *[F.col(c).alias(name) for name, c in named.items()]).repartition(key)


def _year_month(date_key: str = "date_key") -> list:
    return [K.year_of_key(date_key).alias("year"), K.month_of_key(date_key).alias("month")]


def _orders_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units per (product, month, order), labelled with the product's category.

    Combining the lines first shrinks the rows that meet the product dimension.
    """
    per_order = fact.groupBy("product_id", *_year_month(), "sale_id").agg(
        M.exact_sum("total_price").alias("_revenue"), M.units_total("sale_quantity").alias("_units")
    )
    return per_order.join(_labels(dim_product, "product_id", product_category="category"), "product_id", "left")


def sales_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per (product category, year, month)."""
    return (
        _orders_by_category(fact, dim_product)
        .groupBy("product_category", "year", "month")
        .agg(
            F.sum("_revenue").cast("double").alias("revenue"),
            F.sum("_units").alias("sales_qty"),
            M.distinct_count("sale_id").alias("orders_cnt"),
        )
    )


def sales_by_category_month_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and distinct orders at three levels: category and month, category, and total.

    Orders are counted anew at each level. Products without a category form one of their own,
    which `level` tells from the total.
    """
    columns = ["product_category", "year", "month"]
    level = (
        F.when(F.grouping("product_category") == 1, "total").when(F.grouping("year") == 1, "category").otherwise("month")
    )
    return (
        _orders_by_category(fact, dim_product)
        .groupingSets([columns, ["product_category"], []], *columns)
        .agg(
            level.alias("level"),
            F.sum("_revenue").cast("double").alias("revenue"),
            M.distinct_count("sale_id").alias("orders_cnt"),
        )
        .select("level", *columns, "revenue", "orders_cnt")
    )


def sales_by_store_country_month(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (store country, year, month); nameless stores are NULL."""
    per_order = fact.groupBy("store_key", *_year_month(), "sale_id").agg(
        M.exact_sum("total_price").alias("_revenue")
    )
    countries = dim_store.select("store_key", F.col("country").alias("store_country"))
    return (
        per_order.join(countries, "store_key", "left")
        .groupBy("store_country", "year", "month")
        .agg(F.sum("_revenue").cast("double").alias("revenue"), M.distinct_count("sale_id").alias("orders_cnt"))
    )


def sales_by_customer_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer country, text as stored."""
    per_order = fact.groupBy("customer_id", "sale_id").agg(M.exact_sum("total_price").alias("_revenue"))
    countries = _labels(dim_customer, "customer_id", customer_country="country")
    return (
        per_order.join(countries, "customer_id", "left")
        .groupBy("customer_country")
        .agg(
            F.sum("_revenue").cast("double").alias("revenue"),
            M.distinct_count("sale_id").alias("orders_cnt"),
            M.distinct_count("customer_id").alias("customers"),
        )
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """For each product, the other products that most orders hold together with it.

    Each pair of an order is counted once and then read from both sides. Tasks keep only their
    best companions of a product before the ranking shuffles them, so the bestseller, sold with
    nearly everything, gathers few rows in one task.
    """
    baskets = fact.where("product_id IS NOT NULL").select("sale_id", "product_id").distinct()
    others = baskets.withColumnRenamed("product_id", "other_product_id")
    pairs = (
        baskets.join(others, "sale_id")
        .where("product_id < other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    a, b = F.col("product_id"), F.col("other_product_id")
    sides = [F.struct(x.alias("product_id"), y.alias("other_product_id")) for x, y in ((a, b), (b, a))]
    both = pairs.select(F.inline(F.array(*sides)), "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= COMPANIONS)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return ranked.join(orders, "product_id").select(
        "product_id", "rank", "other_product_id", "orders_together", (F.col("orders_together") / F.col("_orders")).alias("share")
    )


def _estimate(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K)).cast("double")


def approx_orders_by_product(fact: DataFrame) -> DataFrame:
    """Estimated distinct orders per product id (NULL id is one row), from mergeable HLL sketches."""
    return fact.groupBy("product_id").agg(_estimate("sale_id").alias("orders_est"))


def approx_customers_by_month(fact: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL customers per (year, month) of the fact's sale dates."""
    return fact.groupBy(*_year_month()).agg(
        F.coalesce(_estimate("customer_id"), F.lit(0.0)).alias("customers_est")
    )


def order_value_quantiles(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of line totals per product category (NULL: one group).

    Each quantile is an actual line total whose rank is within 0.01% of the group size of the
    exact one. Quantile sketches are built per task and merged, so no group is sorted whole.
    """
    categories = _labels(dim_product, "product_id", product_category="category")
    value = F.col("total_price").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.select("product_id", "total_price")
        .join(categories, "product_id", "left")
        .groupBy("product_category")
        .agg(F.count(value).alias("values_n"), q.alias("_q"))
        .select(
            "product_category",
            "values_n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def surrogate_key_collisions(staging: DataFrame) -> DataFrame:
    """Keys of the NULL-blind store and supplier hash that two or more distinct tuples share."""

    def shared(dim: DataFrame, key: str, label: str) -> DataFrame:
        return (
            dim.groupBy(F.col(key).alias("reference_key"))
            .agg(F.count(F.lit(1)).alias("tuple_count"))
            .where(F.col("tuple_count") >= 2)
            .select(F.lit(label).alias("dimension"), "reference_key", "tuple_count")
        )

    return shared(star.dim_store(staging, null_safe=False), "store_key", "store").unionByName(
        shared(star.dim_supplier(staging, null_safe=False), "supplier_key", "supplier")
    )


def customer_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Customer ids whose rows carry two or more distinct attribute tuples (NULLs equal)."""
    attrs = F.struct(*[F.col(c) for c in star.CUSTOMER_ATTRIBUTES.values()])
    return (
        staging.where(F.col("sale_customer_id").isNotNull())
        .groupBy(F.col("sale_customer_id").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(attrs).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def duplicate_stage_rows(staging: DataFrame) -> DataFrame:
    """Staging rows that occur two or more times, identical in all columns, with their copies."""
    columns = staging.columns
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    # Most rows are unique; only those whose hash occurs again travel with all their columns.
    repeated = staging.groupBy(row_hash.alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    suspects = mark_likely(staging, row_hash, repeated, "_suspect").where("_suspect")
    return suspects.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def stage_null_profile(staging: DataFrame) -> DataFrame:
    """Per column: NULL values, exactly-empty strings ('' only; 0 for other types) and all rows.

    One scan computes every count; the single result row is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(staging.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        empty = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0)
        aggs.append(empty.cast("long").alias(f"_e{i}"))
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("null_count"),
            F.col(f"_e{i}").alias("empty_count"),
            F.col("_rows").alias("row_count"),
        )
        for i, f in enumerate(staging.schema.fields)
    ]
    return staging.agg(*aggs).select(F.inline(F.array(*entries)))
