"""Top-k and rank reports.

Ranks are computed with window functions partitioned by the reporting
period (and store or category), over inputs already folded to one row per
ranked item, so each window partition holds one row per product or store.
A rank filter directly above the window lets Spark cut each partition to the
top rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dims import first_by_nulls_last
from stockroom.functions.joins import broadcast_if_small, with_calendar
from stockroom.functions.numeric import MONEY, ratio
from stockroom.operators.weekly import weekly_sales


def top_products_by_store_week(sales: DataFrame, calendar: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue per store and week (ties broken
    by product key); net-return products rank like any other."""
    ws = weekly_sales(sales, calendar).where(
        F.col("store_key").isNotNull() & F.col("prod_key").isNotNull()
        & F.col("total_sale_amt").isNotNull())
    w = Window.partitionBy("yr_wk_num", "store_key").orderBy(
        F.col("total_sale_amt").desc(), F.col("prod_key").asc())
    ranked = ws.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("yr_wk_num", "store_key", F.col("rank").cast("int").alias("rank"),
                         "prod_key", "total_sale_amt")


def top_stores_by_quarter(sales: DataFrame, calendar: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue stores per fiscal quarter; tied stores share a
    rank, so a quarter can list more than ``k`` stores."""
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar,
                          "trans_dt", "yr_qtr_num")
    rev = (lines.groupBy("yr_qtr_num", "store_key").agg(F.sum("sales_amt").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    quarter = Window.partitionBy("yr_qtr_num")
    ranked = rev.select(
        "yr_qtr_num", "store_key",
        F.rank().over(quarter.orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        ratio(F.col("revenue"), F.sum("revenue").over(quarter)).alias("share"),
    )
    return ranked.where(F.col("rank") <= k)


def product_rank_in_category(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's dense rank by fiscal-year revenue within its category,
    and its share of the category's revenue."""
    lines = with_calendar(sales.where(F.col("prod_key").isNotNull()), calendar, "trans_dt", "yr_num")
    rev = lines.groupBy("yr_num", "prod_key").agg(F.sum("sales_amt").alias("revenue"))
    attrs = first_by_nulls_last(products, "prod_key", "category_name")
    rev = (rev.join(broadcast_if_small(attrs), "prod_key", "left")
           .where(F.col("revenue").isNotNull()))
    group = Window.partitionBy("yr_num", "category_name")
    return rev.select(
        "yr_num", "category_name", "prod_key",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.dense_rank().over(group.orderBy(F.col("revenue").desc())).cast("int").alias("dense_rank"),
        ratio(F.col("revenue"), F.sum("revenue").over(group)).alias("share"),
    )
