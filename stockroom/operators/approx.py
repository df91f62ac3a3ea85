"""Approximate aggregates and sampling for very large histories.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so each group's state stays small
however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import saved

from stockroom.functions.dims import first_by_nulls_last
from stockroom.functions.joins import broadcast_if_small, with_calendar


def approx_distinct_baskets(sales: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (trans_id, trans_dt) baskets per store and week, with
    the exact line count.  ``rsd`` is the sketch's relative standard deviation."""
    lines = sales.where(F.col("store_key").isNotNull() & F.col("trans_id").isNotNull())
    lines = with_calendar(lines.select("trans_dt", "store_key", "trans_id"), calendar, "trans_dt", "yr_wk_num")
    return lines.groupBy("yr_wk_num", "store_key").agg(
        F.approx_count_distinct(F.struct("trans_id", "trans_dt"), rsd).cast("double").alias("approx_baskets"),
        F.count(F.lit(1)).alias("lines"))


def approx_price_quantiles(sales: DataFrame, calendar: DataFrame, products: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile selling price per category and year.

    ``percentile_approx`` returns prices that occur in the group, with a rank
    error of at most n / ``accuracy``.
    """
    lines = sales.where((F.col("sales_qty") > 0) & F.col("sales_price").isNotNull())
    lines = with_calendar(lines.select("trans_dt", "prod_key", "sales_price"), calendar, "trans_dt", "yr_num")
    attrs = first_by_nulls_last(products, "prod_key", "category_name")
    lines = lines.join(broadcast_if_small(attrs), "prod_key", "left")
    q = F.percentile_approx("sales_price", [0.5, 0.9], accuracy)
    agg = lines.groupBy("yr_num", "category_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("yr_num", "category_name", "lines",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def product_line_counts(sales: DataFrame) -> DataFrame:
    """Lines per non-null product; counted with a map-side combine, so one
    scan and a shuffle of one partial count per product and task."""
    return sales.where(F.col("prod_key").isNotNull()).groupBy("prod_key").agg(
        F.count(F.lit(1)).alias("approx_lines"))


def approx_top_products(sales: DataFrame, support: float = 0.005) -> DataFrame:
    """Products with at least ``support`` of all lines that name a product (the
    heavy hitters), with their line counts; the lines are read once."""
    counts = saved(product_line_counts(sales), "product-lines")
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.where(F.col("approx_lines") >= F.lit(support * total))


def sampled_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each line kept with probability ``fraction``, decided by a hash of the seed,
    the line's columns and, for repeated lines, the number of the copy; so the
    sample depends on the lines alone, not on how files or tasks hold them."""
    cols = sales.columns
    copies = sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    draw = lambda k: F.pmod(F.xxhash64(F.lit(seed), k, *cols), F.lit(1_000_000)) < fraction * 1_000_000
    kept = F.filter(F.sequence(F.lit(1).cast("bigint"), "_copies"), draw)
    return copies.select(*cols, F.explode(kept).alias("_copy")).drop("_copy")
