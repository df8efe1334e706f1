"""Ready-to-run queries over a folder of delivered tables.

Every function takes a SparkSession and the folder holding `mock_data.parquet` (staged sale
lines), `mock_csv.parquet` (raw export records) and `export_files.parquet` (the delivery
manifest), and returns a DataFrame. Jobs that publish tables write them to a database of
their own in the session's warehouse (`spark.sql.warehouse.dir`), so calls never see each
other's tables, and return what they wrote, read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S
from starmart.functions import keys as K
from starmart.plans import customers, erasure, forecast, incremental, marts, merges, order_counts, pipeline, reports, star
from starmart.sources.export_records import parse_export_records, well_formed
from starmart.sources.inputs import read_export_records, read_manifest, read_staging
from starmart.sources.slices import read_slices
from starmart.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh catalog database for one run of `job`."""
    return Warehouse(spark, f"starmart_{job}_{uuid.uuid4().hex[:12]}")


def _star(spark: SparkSession, folder: str, null_safe: bool = True) -> dict[str, DataFrame]:
    """The star schema over the delivered staging table, as plans (nothing written)."""
    return star.build_star(read_staging(spark, folder), null_safe)


def _write_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    warehouse = new_warehouse(spark, name)
    return warehouse.replace(_star(spark, folder)[name], name, schema=S.STAR_TABLES[name])


# ---------------------------------------------------------------- star tables


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension, written as a table: one row per observed sale date."""
    return _write_dimension(spark, folder, "dim_date")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, written as a table: latest row per customer id."""
    return _write_dimension(spark, folder, "dim_customer")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension, written as a table: latest row per seller id."""
    return _write_dimension(spark, folder, "dim_seller")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension, written as a table: latest row per product id."""
    return _write_dimension(spark, folder, "dim_product")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension, written as a table: one row per named seven-attribute store."""
    return _write_dimension(spark, folder, "dim_store")


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension, written as a table: one row per named seven-attribute supplier."""
    return _write_dimension(spark, folder, "dim_supplier")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact, written as a table: one row per staging line with an id and a date."""
    return _write_dimension(spark, folder, "fact_sales")


# ---------------------------------------------------------------- marts


def _refreshed_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    declared, sort_key, _ = S.MARTS[name]
    warehouse = new_warehouse(spark, name)
    plan = marts.build_mart(_star(spark, folder), name)
    warehouse.ensure(name, declared, properties={"sort_key": ",".join(sort_key)})
    return warehouse.reload(plan, name, sort_by=sort_key)


def mart_sales_by_products(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_sales_by_products")


def mart_sales_by_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_sales_by_customers")


def mart_sales_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_sales_by_time")


def mart_sales_by_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_sales_by_stores")


def mart_sales_by_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_sales_by_suppliers")


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_product_quality")


def mart_sales_by_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: country, full name, revenue, distinct orders, average check."""
    s = _star(spark, folder)
    return marts.mart_sales_by_sellers(s["fact_sales"], s["dim_seller"])


def mart_sales_by_stores_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The store mart under the legacy NULL-blind store key, double counting included."""
    s = _star(spark, folder, null_safe=False)
    return marts.mart_sales_by_stores(s["fact_sales"], s["dim_store"])


def mart_sales_by_suppliers_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier mart under the legacy NULL-blind supplier key, double counting included."""
    s = _star(spark, folder, null_safe=False)
    return marts.mart_sales_by_suppliers(s["fact_sales"], s["dim_supplier"], s["dim_product"])


# ---------------------------------------------------------------- reports


def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.sales_by_category_month(s["fact_sales"], s["dim_product"])


def sales_by_store_country_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.sales_by_store_country_month(s["fact_sales"], s["dim_store"])


def sales_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.sales_by_customer_country(s["fact_sales"], s["dim_customer"])


def approx_orders_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_orders_by_product(_star(spark, folder)["fact_sales"])


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_customers_by_month(_star(spark, folder)["fact_sales"])


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.order_value_quantiles(s["fact_sales"], s["dim_product"])


def mart_sales_by_category_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per category and month with totals, written as a mart."""
    s, name = _star(spark, folder), "mart_sales_by_category_month_rollup"
    warehouse = new_warehouse(spark, name)
    warehouse.ensure(name, S.CATEGORY_MONTH_ROLLUP)
    plan = reports.sales_by_category_month_rollup(s["fact_sales"], s["dim_product"])
    return warehouse.reload(plan, name, sort_by=("level", "product_category", "year", "month"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's five most frequent companions in orders, for shop placement and recommendations."""
    return reports.products_bought_together(_star(spark, folder)["fact_sales"])


def reused_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return customers.reused_order_ids(_star(spark, folder)["fact_sales"])


def active_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The size of the active customer base on every day with sales."""
    return customers.active_customers_by_day(_star(spark, folder)["fact_sales"])


def category_sales_forecast(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Units that each category is expected to sell in the months of `year`, beside those it sold."""
    s = _star(spark, folder)
    return forecast.category_sales_forecast(s["fact_sales"], s["dim_product"], year)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_star(spark, folder)["fact_sales"])


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    fact = _star(spark, folder)["fact_sales"]
    return customers.customer_rfm_scores(fact, new_warehouse(spark, "customer_rfm_scores"))


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer, written as a table."""
    history = customers.dim_customer_history(read_staging(spark, folder))
    return new_warehouse(spark, "dim_customer_history").replace(history, "dim_customer_history")


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.surrogate_key_collisions(read_staging(spark, folder))


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_attribute_conflicts(read_staging(spark, folder))


def duplicate_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_stage_rows(read_staging(spark, folder))


def stage_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_null_profile(read_staging(spark, folder))


def staging_read_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of order ids with nearly equal numbers of staging rows, to read them in parallel."""
    return read_slices(read_staging(spark, folder))


# ---------------------------------------------------------------- checks


# ---------------------------------------------------------------- jobs


def stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of the export files; raises MalformedRecordsError on any malformed record."""
    warehouse = new_warehouse(spark, "stage_load")
    pipeline.stage_load(read_export_records(spark, folder), warehouse)
    return warehouse.table(pipeline.STAGING)


def stage_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load of the export files with malformed records quarantined; returns the staging table."""
    warehouse = new_warehouse(spark, "stage_load_quarantine")
    pipeline.stage_load_quarantine(read_export_records(spark, folder), warehouse)
    return warehouse.table(pipeline.STAGING)


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the seven star tables from the staging table; rows written per table."""
    return pipeline.star_build(read_staging(spark, folder), new_warehouse(spark, "star_build"))


def marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the star, then refreshes the six marts; rows and revenue per mart."""
    warehouse = new_warehouse(spark, "marts_refresh")
    pipeline.star_build(read_staging(spark, folder), warehouse)
    return pipeline.marts_refresh(pipeline.read_star(warehouse), warehouse)


def scheduled_warehouse_refresh(spark: SparkSession, folder: str, database: str = "starmart") -> DataFrame:
    """Two refreshes of the tables in `database`: of the staging table, then with the export files added.

    Returns the rows found under each table's name after the first and after the second.
    """
    warehouse = Warehouse(spark, database)
    staging = read_staging(spark, folder)
    first = warehouse.replace(pipeline.warehouse_refresh(staging, warehouse), "first_refresh")
    final = pipeline.warehouse_refresh(staging.unionByName(_new_batch(spark, folder, warehouse)), warehouse)
    return first.withColumnRenamed("row_count", "first_rows").join(final.withColumnRenamed("row_count", "final_rows"), "table_name")


def erase_lapsed_customers(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Staging after the personal data of customers who last bought before `cutoff` was erased.

    The staging table, the fact and the customer tables are first published, then erased from.
    """
    warehouse = new_warehouse(spark, "erase_lapsed_customers")
    staging = warehouse.replace(read_staging(spark, folder), pipeline.STAGING, schema=S.STAGING)
    warehouse.replace(star.fact_sales(staging), "fact_sales", schema=S.STAR_TABLES["fact_sales"])
    warehouse.replace(star.dim_customer(staging), "dim_customer", schema=S.DIM_CUSTOMER)
    erasure.erase_lapsed_customers(warehouse, cutoff)
    return warehouse.table(pipeline.STAGING)


def marts_published_check(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes the marts, then checks that all six exist and counts their rows."""
    warehouse = new_warehouse(spark, "marts_published_check")
    pipeline.star_build(read_staging(spark, folder), warehouse)
    pipeline.marts_refresh(pipeline.read_star(warehouse), warehouse)
    return pipeline.marts_published_check(warehouse)


def csv_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Export files through staging and the star to the six marts; rows written per table."""
    return pipeline.csv_to_marts(read_export_records(spark, folder), new_warehouse(spark, "csv_to_marts"))


# ---------------------------------------------------------------- incremental jobs


def incremental_stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after loading the delivered export files in two delivery waves plus a rerun.

    Each run loads, in delivery order, the delivered files that no earlier run loaded; the
    rerun finds nothing new. Returns the 50 staging columns of every well-formed record.
    """
    warehouse = new_warehouse(spark, "incremental_stage_append")
    records, manifest = read_export_records(spark, folder), read_manifest(spark, folder)
    staging = incremental.IncrementalStaging(warehouse)
    for as_of in [*incremental.cutoff_times(spark, manifest, 2), None, None]:
        staging.append(records, manifest, as_of=as_of)
    return staging.staging()


def fact_sales_append(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of the staging table, then the fact rows of every export file appended once.

    The files are appended twice; the second pass adds nothing.
    """
    fact = incremental.IncrementalFact(new_warehouse(spark, "fact_sales_append"))
    fact.start(read_staging(spark, folder))
    records = read_export_records(spark, folder)
    fact.append_files(records)
    fact.append_files(records)
    return fact.read()


def _new_batch(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None, columns: Sequence[str] = S.STAGING_COLUMNS
) -> DataFrame:
    """Well-formed staging rows of every export file: the batch the merge jobs take in.

    They are parsed once and written to `warehouse`, or to one of their own, since every job reads them
    several times. A job that needs few of their columns names these.
    """
    warehouse = warehouse or new_warehouse(spark, "new_batch")
    rows = well_formed(parse_export_records(read_export_records(spark, folder)))
    return warehouse.replace(rows.select(*columns), "new_rows")


def _dimension_upsert(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    warehouse = new_warehouse(spark, f"{dimension}_upsert")
    state = merges.NaturalKeyDimension(warehouse, dimension)
    state.build(read_staging(spark, folder))
    batch = _new_batch(spark, folder, warehouse, state.columns)
    state.upsert(batch)
    state.upsert(batch)
    return state.read()


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of the staging table with the export files' rows merged in (twice)."""
    return _dimension_upsert(spark, folder, "dim_customer")


def dim_seller_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension of the staging table with the export files' rows merged in (twice)."""
    return _dimension_upsert(spark, folder, "dim_seller")


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of the staging table with the export files' rows merged in (twice)."""
    return _dimension_upsert(spark, folder, "dim_product")


def incremental_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Six marts built from staging, then the export files merged in as one batch (twice).

    Returns rows and revenue per mart after the merges.
    """
    state = merges.IncrementalMarts(new_warehouse(spark, "incremental_marts_refresh"))
    state.build(read_staging(spark, folder))
    records = read_export_records(spark, folder)
    batch = well_formed(parse_export_records(records))
    state.merge(records, batch)
    return state.merge(records, batch)


def distinct_orders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different orders per month, quarter, year and in all: those of staging, with the export files merged in."""
    warehouse = new_warehouse(spark, "distinct_orders_by_period")
    counts = order_counts.OrderCounts(warehouse, "orders_by_month", ["year", "month"])
    for batch in (read_staging(spark, folder), _new_batch(spark, folder, warehouse)):
        months = [K.year_of_key("date_key").alias("year"), K.month_of_key("date_key").alias("month")]
        counts.add(star.fact_sales(batch).select(*months, "sale_id"))
    return order_counts.orders_by_period(counts.bitmaps())
