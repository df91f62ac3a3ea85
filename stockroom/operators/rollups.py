"""Multi-level totals: a geography rollup and a category-by-country cube.

Lines are folded per (period, store) or (period, store, product) before the
dimension joins, then Spark's ROLLUP / CUBE produce every subtotal in one
aggregation.  ``grouping()`` tells a rolled-up column from an attribute that
is itself null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dims import first_by_nulls_last
from stockroom.functions.joins import broadcast_if_small, with_calendar
from stockroom.functions.numeric import MONEY
from stockroom.functions.text import normalise_code

GEO = ["region", "market_name", "submarket_name"]


def region_market_rollup(sales: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Quarterly revenue and lines rolled up region > market > submarket.

    level 3 is (region, market, submarket), 2 is (region, market), 1 is
    region and 0 the quarter total.  Regions are compared upper-cased without
    surrounding blanks.
    """
    lines = with_calendar(sales.select("trans_dt", "store_key", "sales_amt"), calendar,
                          "trans_dt", "yr_qtr_num")
    per_store = lines.groupBy("yr_qtr_num", "store_key").agg(
        F.sum("sales_amt").alias("amt"), F.count(F.lit(1)).alias("n"))
    geo = first_by_nulls_last(
        stores.select("store_key", normalise_code("region").alias("region"), "market_name",
                      "submarket_name"),
        "store_key", *GEO)
    joined = per_store.join(broadcast_if_small(geo), "store_key", "left")
    rolled = joined.rollup("yr_qtr_num", *GEO).agg(
        F.sum("amt").cast(MONEY).alias("total_sale_amt"),
        F.sum("n").alias("lines"),
        F.grouping("yr_qtr_num").alias("_gq"),
        *[F.grouping(c).alias(f"_g_{c}") for c in GEO],
    )
    level = 3 - sum(F.col(f"_g_{c}") for c in GEO)
    return rolled.where(F.col("_gq") == 0).select(
        "yr_qtr_num", level.cast("int").alias("level"), *GEO, "total_sale_amt", "lines")


def category_region_cube(sales: DataFrame, calendar: DataFrame, stores: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Yearly revenue, units and lines for every (category, country) pair, each
    category over all countries, each country over all categories, and the
    year's total.  ``by_category`` / ``by_country`` are true where the column
    is a grouping column rather than rolled up."""
    lines = with_calendar(
        sales.select("trans_dt", "store_key", "prod_key", "sales_amt", "sales_qty"),
        calendar, "trans_dt", "yr_num")
    folded = lines.groupBy("yr_num", "store_key", "prod_key").agg(
        F.sum("sales_amt").alias("amt"), F.sum("sales_qty").alias("qty"),
        F.count(F.lit(1)).alias("n"))
    cat = first_by_nulls_last(products, "prod_key", "category_name")
    cntry = first_by_nulls_last(stores, "store_key", "cntry_cd")
    joined = (folded.join(broadcast_if_small(cat), "prod_key", "left")
              .join(broadcast_if_small(cntry), "store_key", "left"))
    cube = joined.cube("yr_num", "category_name", "cntry_cd").agg(
        F.sum("amt").cast(MONEY).alias("total_sale_amt"),
        F.sum("qty").cast(MONEY).alias("total_sale_qty"),
        F.sum("n").alias("lines"),
        F.grouping("yr_num").alias("_gy"),
        F.grouping("category_name").alias("_gc"),
        F.grouping("cntry_cd").alias("_gn"),
    )
    return cube.where(F.col("_gy") == 0).select(
        "yr_num",
        (F.col("_gc") == 0).alias("by_category"),
        (F.col("_gn") == 0).alias("by_country"),
        "category_name", "cntry_cd", "total_sale_amt", "total_sale_qty", "lines")
