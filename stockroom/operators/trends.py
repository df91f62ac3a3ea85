"""Period-over-period comparisons, moving averages and running totals.

Windows are partitioned by store (and product) and ordered by period, over
inputs already folded to one row per key and period, so a window partition
holds at most one row per fiscal week of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dims import first_by_nulls_last
from stockroom.functions.joins import broadcast_if_small, with_calendar
from stockroom.functions.numeric import MONEY, ratio
from stockroom.operators.weekly import weekly_sales


def week_index(calendar: DataFrame) -> DataFrame:
    """Each distinct non-null yr_wk_num of the calendar with its 0-based position
    in ascending order.  One row per fiscal week, so the single-partition
    window here sees about 52 rows per year of calendar."""
    weeks = calendar.select("yr_wk_num").where(F.col("yr_wk_num").isNotNull()).distinct()
    return weeks.withColumn(
        "wk_idx", (F.row_number().over(Window.orderBy("yr_wk_num")) - 1).cast("int"))


def year_over_year_weekly_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each store's weekly revenue against the same fiscal week a year earlier."""
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar,
                          "trans_dt", "yr_num", "wk_num")
    rev = lines.groupBy("yr_num", "wk_num", "store_key").agg(
        F.sum("sales_amt").cast(MONEY).alias("revenue"))
    prior = rev.select((F.col("yr_num") + 1).alias("yr_num"), "wk_num", "store_key",
                       F.col("revenue").alias("prior_revenue"))
    out = rev.join(prior, ["yr_num", "wk_num", "store_key"], "left")
    return out.select("yr_num", "wk_num", "store_key", "revenue", "prior_revenue",
                      ratio(F.col("revenue") - F.col("prior_revenue"), "prior_revenue")
                      .alias("yoy_change"))


def moving_average_weekly_sales(sales: DataFrame, calendar: DataFrame, weeks: int = 4) -> DataFrame:
    """Moving average of weekly revenue per store and product over this and the
    three preceding calendar weeks; weeks without sales count as zero."""
    ws = weekly_sales(sales, calendar).where(
        F.col("yr_wk_num").isNotNull() & F.col("store_key").isNotNull()
        & F.col("prod_key").isNotNull())
    ws = ws.join(broadcast_if_small(week_index(calendar)), "yr_wk_num")
    w = (Window.partitionBy("store_key", "prod_key").orderBy("wk_idx")
         .rangeBetween(-(weeks - 1), 0))
    window_sum = F.sum(F.coalesce(F.col("total_sale_amt"), F.lit(0).cast(MONEY))).over(w)
    span = F.least(F.col("wk_idx") + 1, F.lit(weeks))
    return ws.select("yr_wk_num", "store_key", "prod_key",
                     F.col("total_sale_amt").alias("revenue"),
                     (window_sum.cast("double") / span).alias("ma4"))


def ytd_sales_by_store(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fiscal year-to-date revenue per store after each fiscal week."""
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar,
                          "trans_dt", "yr_num", "wk_num")
    rev = lines.groupBy("yr_num", "wk_num", "store_key").agg(
        F.coalesce(F.sum("sales_amt"), F.lit(0).cast(MONEY)).cast(MONEY).alias("week_revenue"))
    # Weeks without a number are a group of their own, never earlier than a numbered week.
    w = (Window.partitionBy("store_key", "yr_num", F.col("wk_num").isNull()).orderBy("wk_num")
         .rangeBetween(Window.unboundedPreceding, 0))
    return rev.withColumn("ytd_revenue", F.sum("week_revenue").over(w).cast(MONEY))


def price_change_detection(sales: DataFrame) -> DataFrame:
    """Days on which a product's daily selling price (the highest price of its
    positive-quantity lines that day, all stores together) differs from its
    previous priced day."""
    priced = sales.where(F.col("sales_qty") > 0).where(
        F.col("sales_price").isNotNull() & F.col("prod_key").isNotNull()
        & F.col("trans_dt").isNotNull())
    daily = priced.groupBy("prod_key", "trans_dt").agg(F.max("sales_price").alias("new_price"))
    prev = F.lag("new_price").over(Window.partitionBy("prod_key").orderBy("trans_dt"))
    out = daily.withColumn("old_price", prev).where(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return out.select("prod_key", F.col("trans_dt").alias("change_dt"), "old_price", "new_price",
                      ratio(F.col("new_price") - F.col("old_price"), "old_price").alias("pct_change"))


def revenue_change_bridge(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """What changed each category's revenue since the same fiscal quarter a year before.

    Products sold in one of the two quarters only are new or dropped.  For the others, the
    change in units at the old average price is the volume effect, and the rest is the price
    effect; where returns leave no positive quantity in either quarter, the change is
    ``other_effect``.  The five effects add up to the change.  Quarters whose year before is
    not in the calendar are left out.
    """
    quarters = calendar.where("yr_num is not null and qtr_num is not null")
    days = broadcast_if_small(quarters.select("cal_dt", "yr_num", "qtr_num").distinct(), bounded_by=calendar)
    sold = sales.where("prod_key is not null").join(days.withColumnRenamed("cal_dt", "trans_dt"), "trans_dt").groupBy(
        "yr_num", "qtr_num", "prod_key").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(name)
                                               for c, name in (("sales_qty", "units"), ("sales_amt", "amount"))])
    # Each quarter's totals count for itself and, as the year before, for the next year.
    turns = F.explode(F.array(F.lit(0), F.lit(1))).alias("ago")
    both = sold.select("*", turns).groupBy((F.col("yr_num") + F.col("ago")).alias("yr_num"), "qtr_num", "prod_key").agg(
        *[F.max(F.when(F.col("ago") == ago, F.col(c))).alias(name) for c, ago, name in (
            ("units", 0, "units"), ("amount", 0, "now"), ("units", 1, "old_units"), ("amount", 1, "before"))])
    known = quarters.select("yr_num", "qtr_num").distinct()
    compared = known.join(known.withColumn("yr_num", F.col("yr_num") + 1), ["yr_num", "qtr_num"], "left_semi")
    attrs = first_by_nulls_last(products, "prod_key", "category_name", "subcategory_name")
    rows = both.join(broadcast_if_small(compared, bounded_by=calendar), ["yr_num", "qtr_num"]).join(
        broadcast_if_small(attrs), "prod_key", "left")
    new, dropped = F.col("before").isNull(), F.col("now").isNull()
    priced = F.col("units").cast("double") * F.col("before").cast("double") / F.col("old_units").cast("double")
    steady = (F.col("units") > 0) & (F.col("old_units") > 0)
    money = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name)
    effect = lambda value, name: F.coalesce(F.sum(F.when(steady, value)), F.lit(0.0)).alias(name)
    return rows.groupBy("yr_num", "qtr_num", "category_name").agg(
        money("now", "revenue"), money("before", "prior_revenue"),
        money(F.when(new, F.col("now")), "new_products"), money(F.when(dropped, -F.col("before")), "dropped_products"),
        effect(priced - F.col("before").cast("double"), "volume_effect"),
        effect(F.col("now").cast("double") - priced, "price_effect"),
        money(F.when(~steady, F.col("now") - F.col("before")), "other_effect"))
