"""Forecast of the units each product category sells in the months of a coming year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys as K
from starmart.functions import measures as M

#: Full years before the forecast year to learn from.
HISTORY_YEARS = 3
#: Units for which a category's own seasons count as much as those of all categories together.
SEASON_UNITS = 50_000


def category_sales_forecast(fact: DataFrame, dim_product: DataFrame, year: int) -> DataFrame:
    """Twelve months of `year` for each category sold before it: forecast and actual units.

    A category is expected to sell its mean yearly units, dealt to the months by their share in
    past sales. A small category's own shares are mostly chance, so they are mixed with those of
    all categories. Sales of `year` and later count only as actual units. Products without a
    category, and lines without a product, form the NULL category.
    """
    sold = K.year_of_key("date_key")
    by_product = fact.where(sold <= year).groupBy("product_id", sold.alias("year"), K.month_of_key("date_key").alias("month")).agg(
        F.coalesce(M.units_total("sale_quantity"), F.lit(0)).alias("units"))
    categories = dim_product.select("product_id", F.col("category").alias("product_category"))
    sales = by_product.join(categories, "product_id", "left").groupBy("product_category", "year", "month").agg(F.sum("units").alias("units"))
    # Months without sales count as well.
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    sales = sales.unionByName(sales.select("product_category", "year", months, F.lit(0).cast("long").alias("units")))

    learned = F.col("year").between(year - HISTORY_YEARS, year - 1)
    table = sales.groupBy("product_category", "month").agg(
        F.coalesce(F.sum(F.when(learned, F.col("units"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("units"))), F.lit(0)).alias("actual_qty"),
        F.min(F.when(learned, F.col("year"))).alias("first_year"), F.min("year").alias("any_year"))
    category, month, everything = Window.partitionBy("product_category"), Window.partitionBy("month"), Window.partitionBy()
    common = F.coalesce(F.try_divide(F.sum("units").over(month), F.sum("units").over(everything)), F.lit(1 / 12))
    total = F.sum("units").over(category)
    share = F.try_divide(F.col("units") + SEASON_UNITS * common, total + SEASON_UNITS)
    yearly = total / (year - F.coalesce(F.min("first_year").over(category), F.lit(year - 1)))
    forecast = F.greatest(F.coalesce(yearly * share, F.lit(0.0)), F.lit(0.0))
    return table.withColumns({"forecast_qty": forecast, "sold_before": F.min("any_year").over(category) < year}).where("sold_before").select(
        "product_category", F.make_date(F.lit(year), "month", F.lit(1)).alias("month"), "forecast_qty", "actual_qty")
