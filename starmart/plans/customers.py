"""How customers buy: retention by cohort, campaign scores, attribute history and shared order ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys as K
from starmart.functions import measures as M
from starmart.operators.survivor import survivors
from starmart.plans import star
from starmart.sources.warehouse import Warehouse

#: Stands for "no amount at all", below every sum of a decimal(12,2) column.
_NO_AMOUNT = Decimal(-(10**30))


def reused_order_ids(fact: DataFrame) -> DataFrame:
    """Order ids whose lines name two or more customers, with all their lines and revenue."""
    return (
        fact.groupBy("sale_id")
        .agg(
            M.distinct_count("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("row_count"),
            M.money_total("total_price").alias("revenue"),
        )
        .where("customers >= 2")
    )


def active_customers_by_day(fact: DataFrame) -> DataFrame:
    """Per day with sales: distinct customers who bought in the 30 and the 365 days that end with it.

    A purchase makes its customer active until the period ends or the next purchase takes over.
    Adding up who became active and who ceased to be, day by day, counts every customer once
    without comparing days with each other.
    """
    day = F.expr("make_date(date_key DIV 10000, date_key DIV 100 % 100, date_key % 100)")
    visits = fact.select(day.alias("full_date"), "customer_id").distinct()
    following = F.lead("full_date").over(Window.partitionBy("customer_id").orderBy("full_date"))
    visits = visits.withColumn("_next", following).withColumn("_one", F.col("customer_id").isNotNull().cast("long"))

    def change(date: Column, month: Column, year: Column, sold: bool) -> Column:
        return F.struct(date.alias("full_date"), month.alias("month"), year.alias("year"), F.lit(sold).alias("sold"))

    def end(days: int) -> Column:
        return F.least(F.date_add("full_date", days), "_next")

    one, none = F.col("_one"), F.lit(0).cast("long")
    changes = F.array(change(F.col("full_date"), one, one, True), change(end(30), -one, none, False), change(end(365), none, -one, False))
    daily = visits.select(F.inline(changes)).groupBy("full_date").agg(F.sum("month").alias("month"), F.sum("year").alias("year"), F.max("sold").alias("sold"))
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = {"customers_30d": F.sum("month").over(so_far), "customers_365d": F.sum("year").over(so_far)}
    return daily.withColumns(counts).where("sold").select("full_date", *counts)


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: returning customers and their revenue.

    Lines are combined per customer and month first, so a customer with very many lines
    reaches the window as one row per month.
    """
    month = K.year_of_key("date_key") * 12 + K.month_of_key("date_key") - 1
    monthly = (
        fact.where("customer_id IS NOT NULL")
        .groupBy("customer_id", month.alias("_month"))
        .agg(M.exact_sum("total_price").alias("_revenue"))
        .withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    returning = monthly.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_revenue").cast("double").alias("revenue")
    )
    # Every customer of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("_cohort"))
    return returning.withColumn("cohort_size", size).select(
        F.expr("make_date(CAST(_cohort DIV 12 AS INT), CAST(_cohort % 12 + 1 AS INT), 1)").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "customers",
        M.ratio("customers", "cohort_size").alias("retention"),
        "revenue",
    )


def _score_floors(customers: DataFrame, measures: dict[str, Column], warehouse: Warehouse) -> dict[str, dict]:
    """Per measure: the lowest value that earns each score from 1 to 5.

    A value's score is 1 + floor(5 * b / n), for b of n customers strictly below it. Distinct
    values are stored in ranges of about equal size; adding up whole ranges first, then values
    within each range, ranks them exactly without sorting all of them in one task.
    """
    values = customers.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("decimal(38,2)").alias("value")) for m, v in measures.items()]))
    )
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id())
    stored = warehouse.replace(ranged, "value_counts")
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        stored.groupBy("measure", "part")
        .agg(F.sum("n").alias("_n"))
        .select(
            "measure",
            "part",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_n").over(Window.partitionBy("measure")).alias("_all"),
        )
    )
    lower = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    scored = (
        stored.join(parts, ["measure", "part"])
        .withColumn("_below", F.col("_before") + F.coalesce(F.sum("n").over(lower), F.lit(0)))
        .withColumn("score", F.expr("CAST(1 + (5 * _below) DIV _all AS INT)"))
    )
    floors: dict[str, dict] = {m: {} for m in measures}
    for row in scored.groupBy("measure", "score").agg(F.min("value").alias("floor")).collect():  # at most 15 rows
        floors[row.measure][row.score] = row.floor
    return floors


def customer_rfm_scores(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recency, frequency and amount of every customer's purchases, each scored from 1 to 5.

    Equal values get equal scores, and a customer without any amount ranks below all others.
    """
    last = F.max("date_key")
    customers = (
        fact.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            last.alias("_last"),
            M.distinct_count("sale_id").alias("orders_cnt"),
            M.exact_sum("total_price").alias("_spent"),
        )
        .withColumn("last_sale", F.expr("make_date(_last DIV 10000, _last DIV 100 % 100, _last % 100)"))
    )
    measures = {
        "recency_score": F.col("_last"),
        "frequency_score": F.col("orders_cnt"),
        "monetary_score": F.coalesce(F.col("_spent").cast("decimal(38,2)"), F.lit(_NO_AMOUNT).cast("decimal(38,2)")),
    }
    scores = []
    for name, floors in _score_floors(customers, measures, warehouse).items():
        score = F.lit(1)
        for value in sorted(floors):
            score = F.when(measures[name] >= F.lit(floors[value]), F.lit(value)).otherwise(score)
        scores.append(score.cast("int").alias(name))
    return customers.select("customer_id", "last_sale", "orders_cnt", F.col("_spent").cast("double").alias("total_spent"), *scores)


def dim_customer_history(staging: DataFrame) -> DataFrame:
    """One row per version of a customer, valid from its first sale date until the next version.

    Each sale date is first reduced to the row that the customer dimension would pick, so a
    customer with very many lines reaches the window as one row per date. Undated rows count
    only for customers without any dated row.
    """
    attributes = star.CUSTOMER_ATTRIBUTES
    dated = staging.where("sale_customer_id IS NOT NULL").withColumn("_day", F.struct("sale_customer_id", "sale_date"))
    daily = survivors(dated, "_day", "_day", attributes).select(
        F.col("_day.sale_customer_id").alias("customer_id"), F.col("_day.sale_date").alias("valid_from"), *attributes
    )
    customer = Window.partitionBy("customer_id")
    by_date = customer.orderBy("valid_from")
    values = F.struct(*attributes)
    versions = (
        daily.withColumn("_dated", F.max("valid_from").over(customer).isNotNull())
        .where("valid_from IS NOT NULL OR NOT _dated")
        .withColumn("_values", values)
        .withColumn("_before", F.lag("_values").over(by_date))
        .where("_before IS NULL OR NOT _before <=> _values")
    )
    return versions.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_date), 1)).select(
        "customer_id", "valid_from", "valid_to", *attributes
    )
