"""Erasing the personal data of customers who no longer buy, while their sales stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.likely import mark_likely
from starmart.plans import marts, star
from starmart.plans.pipeline import STAGING
from starmart.sources.warehouse import Warehouse

#: Tables that hold customers' attributes.
PERSONAL_TABLES = (STAGING, "dim_customer", "mart_sales_by_customers")


def without_lapsed_customers(staging: DataFrame, cutoff: dt.date) -> DataFrame:
    """Staging with the attributes of customers who last bought before `cutoff` set to NULL.

    A customer without any dated row has not lapsed. A row without a customer id goes by its own
    date. Ids, sales and all other columns stay, and so does the number of rows.
    """
    known = staging.where("sale_customer_id IS NOT NULL")
    lapsed = known.groupBy("sale_customer_id").agg(F.max("sale_date").alias("_last")).where(F.col("_last") < F.lit(cutoff))
    # Only the rows of lapsed customers, and few others, travel to the exact comparison.
    customer = F.xxhash64("sale_customer_id")
    likely = mark_likely(staging, customer, lapsed.select(customer), "_likely")
    compared = likely.where("_likely").join(lapsed.hint("shuffle_hash"), "sale_customer_id", "left")
    marked = compared.unionByName(likely.where("NOT _likely").withColumn("_last", F.lit(None).cast("date")))
    own_date = F.col("sale_customer_id").isNull() & F.coalesce(F.col("sale_date") < F.lit(cutoff), F.lit(False))
    erased = F.col("_last").isNotNull() | own_date
    personal = set(star.CUSTOMER_ATTRIBUTES.values())
    return marked.select(*[F.when(~erased, F.col(c)).alias(c) if c in personal else F.col(c) for c in S.STAGING_COLUMNS])


def erase_lapsed_customers(warehouse: Warehouse, cutoff: dt.date) -> list[str]:
    """Erase lapsed customers from staging, the customer dimension and the customer mart.

    The mart is computed from the warehouse's fact, which holds no personal data. Earlier versions
    that `warehouse` wrote are deleted. Those that other applications wrote may still be read, so
    they are returned for their owner to delete; until then they hold the erased data.
    """
    staging = warehouse.replace(without_lapsed_customers(warehouse.table(STAGING), cutoff), STAGING, schema=S.STAGING)
    customers = warehouse.replace(star.dim_customer(staging), "dim_customer", schema=S.DIM_CUSTOMER)
    declared, sort_key, _ = S.MARTS["mart_sales_by_customers"]
    warehouse.ensure("mart_sales_by_customers", declared, properties={"sort_key": ",".join(sort_key)})
    warehouse.reload(marts.mart_sales_by_customers(warehouse.table("fact_sales"), customers), "mart_sales_by_customers", sort_by=sort_key)
    warehouse.remove_replaced()
    return [version for table in PERSONAL_TABLES for version in warehouse.earlier_versions(table)]
