"""Sales reports by period, store, product category and time of day.

Periods always come from the fiscal calendar (week, 4-4-5 month, quarter,
year), never from date arithmetic.  Reports that need product or store
attributes first fold the sales lines per (period, key) and only then join
the dimension, so the join input is one row per key and period rather than
one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dims import first_by_nulls_last
from stockroom.functions.joins import broadcast_if_small, with_calendar
from stockroom.functions.numeric import MONEY, ratio
from stockroom.functions.text import normalise_code

WEEK = "yr_wk_num"


def _sum(c: str, name: str | None = None):
    return F.sum(c).cast(MONEY).alias(name or c)


def _lines():
    return F.count(F.lit(1)).alias("lines")


def weekly_store_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly totals per store: lines, baskets (distinct trans_id and date),
    distinct products, units, revenue and cost."""
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar, "trans_dt", WEEK)
    return lines.groupBy(WEEK, "store_key").agg(
        _lines(),
        F.countDistinct("trans_id", "trans_dt").alias("baskets"),
        F.countDistinct("prod_key").alias("products"),
        _sum("sales_qty", "total_sale_qty"),
        _sum("sales_amt", "total_sale_amt"),
        _sum("sales_cost", "cost_of_wk"),
    )


def _per_product(sales: DataFrame, calendar: DataFrame, period: str, *measures) -> DataFrame:
    lines = with_calendar(sales, calendar, "trans_dt", period)
    return lines.groupBy(period, "prod_key").agg(*measures)


def weekly_category_sales(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly lines, units, revenue and distinct products per category and subcategory.

    A product's category pair is that of its dimension row whose
    (category_name, subcategory_name) sorts first; unknown products fall in
    the null group.  Each line counts once however many rows its product has.
    """
    per_prod = _per_product(sales, calendar, WEEK, _lines(),
                            F.sum("sales_qty").alias("q"), F.sum("sales_amt").alias("a"))
    attrs = first_by_nulls_last(products, "prod_key", "category_name", "subcategory_name")
    joined = per_prod.join(broadcast_if_small(attrs), "prod_key", "left")
    return joined.groupBy(WEEK, "category_name", "subcategory_name").agg(
        F.sum("lines").alias("lines"),
        _sum("q", "total_sale_qty"),
        _sum("a", "total_sale_amt"),
        F.count("prod_key").alias("products"),
    )


def fiscal_month_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per fiscal (4-4-5) month, store and product, with distinct selling days."""
    lines = sales.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull())
    lines = with_calendar(lines, calendar, "trans_dt", "yr_mnth_num")
    return lines.groupBy("yr_mnth_num", "store_key", "prod_key").agg(
        _sum("sales_qty", "total_sale_qty"),
        _sum("sales_amt", "total_sale_amt"),
        _sum("sales_cost", "cost"),
        F.countDistinct("trans_dt").alias("selling_days"),
    )


def gross_margin_by_store_week(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly revenue, cost and computed margin per store against the reported margin.

    The margin and its base only use lines where both amount and cost are
    known; ``mismatch_lines`` counts lines whose reported margin differs from
    amount minus cost.
    """
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar, "trans_dt", WEEK)
    both = F.col("sales_amt").isNotNull() & F.col("sales_cost").isNotNull()
    computed = F.col("sales_amt") - F.col("sales_cost")
    agg = lines.groupBy(WEEK, "store_key").agg(
        _sum("sales_amt", "revenue"),
        _sum("sales_cost", "cost"),
        F.sum(F.when(both, computed)).cast(MONEY).alias("margin"),
        _sum("sales_mgrn", "reported_margin"),
        F.sum(F.when(both, F.col("sales_amt"))).alias("_base"),
        F.count(F.when(both & F.col("sales_mgrn").isNotNull()
                       & (F.col("sales_mgrn") != computed), 1)).alias("mismatch_lines"),
    )
    return agg.select(WEEK, "store_key", "revenue", "cost", "margin", "reported_margin",
                      ratio("margin", "_base").alias("margin_pct"), "mismatch_lines")


def discount_depth_by_category(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly discount given away as a share of gross sales (amount plus discount)
    per product category, with the number of discounted lines."""
    lines = sales.where(F.col("sales_amt").isNotNull()).withColumn(
        "disc", F.coalesce("discount", F.lit(0).cast(MONEY)))
    disc = F.col("disc")
    per_prod = _per_product(
        lines, calendar, "yr_num", _lines(),
        F.count(F.when(disc > 0, 1)).alias("discounted"),
        F.sum(disc).alias("d"),
        F.sum(F.col("sales_amt") + disc).alias("g"))
    attrs = first_by_nulls_last(products, "prod_key", "category_name")
    joined = per_prod.join(broadcast_if_small(attrs), "prod_key", "left")
    agg = joined.groupBy("yr_num", "category_name").agg(
        F.sum("lines").alias("lines"),
        F.sum("discounted").alias("discounted_lines"),
        _sum("d", "discount_amt"),
        _sum("g", "gross_amt"),
    )
    return agg.withColumn("discount_rate", ratio("discount_amt", "gross_amt"))


def returns_by_store_week(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly returned lines, units and value per store, and returned value as a
    share of positive sales.  A return has a negative quantity, a sale a positive one."""
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar, "trans_dt", WEEK)
    is_return = F.col("sales_qty") < 0
    is_sale = F.col("sales_qty") > 0
    zero = F.lit(0).cast(MONEY)
    agg = lines.groupBy(WEEK, "store_key").agg(
        F.count(F.when(is_return, 1)).alias("return_lines"),
        F.sum(F.when(is_return, F.col("sales_qty"))).alias("_rq"),
        F.sum(F.when(is_return, F.col("sales_amt"))).alias("_ra"),
        F.sum(F.when(is_sale, F.col("sales_amt"))).alias("_sa"),
    )
    return agg.select(
        WEEK, "store_key", "return_lines",
        F.coalesce(-F.col("_rq"), zero).cast(MONEY).alias("return_qty"),
        F.coalesce(-F.col("_ra"), zero).cast(MONEY).alias("return_amt"),
        F.coalesce(F.col("_sa"), zero).cast(MONEY).alias("sale_amt"),
    ).withColumn("return_rate", ratio("return_amt", "sale_amt"))


def basket_metrics(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly basket counts, size and value per store.

    A basket is all lines sharing (store, date, trans_id); repeated lines
    stay in it.  Lines are folded per basket first, then per week.
    """
    lines = sales.where(F.col("store_key").isNotNull() & F.col("trans_id").isNotNull())
    lines = with_calendar(lines, calendar, "trans_dt", WEEK)
    baskets = lines.groupBy(WEEK, "store_key", "trans_dt", "trans_id").agg(
        _lines(), F.sum("sales_amt").alias("amt"))
    agg = baskets.groupBy(WEEK, "store_key").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").alias("lines"),
        F.sum("amt").alias("_amt"),
        F.max("amt").cast(MONEY).alias("max_basket_amt"),
        F.count(F.when(F.col("lines") == 1, 1)).alias("single_line_baskets"),
    )
    return agg.select(
        WEEK, "store_key", "baskets", "lines",
        (F.col("lines") / F.col("baskets")).cast("double").alias("avg_lines"),
        ratio("_amt", "baskets").alias("avg_basket_amt"),
        "max_basket_amt", "single_line_baskets",
    )


def hhmmss_parts(c: str = "trans_time"):
    """Hour, minute and second of an integer hhmmss time, and whether it is valid."""
    t = F.col(c)
    hour = (t / 10000).cast("bigint")
    minute = (t / 100).cast("bigint") % 100
    second = t % 100
    valid = (t >= 0) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return hour, minute, second, valid


def hourly_sales_profile(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue by weekday and hour of day over the whole history, with each
    cell's share of all revenue.  Lines with missing or invalid times drop out."""
    hour, _, _, valid = hhmmss_parts()
    lines = sales.where(F.col("trans_time").isNotNull() & valid).withColumn("hour", hour.cast("int"))
    lines = with_calendar(lines.select("trans_dt", "hour", "sales_amt"), calendar,
                          "trans_dt", "day_of_wk_num")
    agg = (lines.withColumn("day_of_wk_num", F.trim("day_of_wk_num"))
           .groupBy("day_of_wk_num", "hour")
           .agg(_lines(), _sum("sales_amt", "total_sale_amt")))
    # At most (weekday values x 24) cells, so one window over the result is small.
    total = F.sum("total_sale_amt").over(Window.partitionBy())
    return agg.withColumn("amt_share", ratio(F.col("total_sale_amt"), total))


def shipping_cost_share(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly shipping cost of shipped lines per store as a share of their revenue."""
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar,
                          "trans_dt", "yr_mnth_num")
    shipped = F.col("ship_cost").isNotNull()
    agg = lines.groupBy("yr_mnth_num", "store_key").agg(
        _lines(),
        F.count(F.when(shipped, 1)).alias("shipped_lines"),
        _sum("ship_cost"),
        F.sum(F.when(shipped, F.col("sales_amt"))).cast(MONEY).alias("shipped_amt"),
    )
    return agg.withColumn("ship_share", ratio("ship_cost", "shipped_amt"))


def brand_share_in_category(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Quarterly revenue share of each brand within its category.

    Brands are compared upper-cased without surrounding blanks, so case and
    padding differences do not split a brand.
    """
    per_prod = _per_product(sales, calendar, "yr_qtr_num", F.sum("sales_amt").alias("a"))
    attrs = first_by_nulls_last(
        products.select("prod_key", "category_name", normalise_code("brand_name").alias("brand")),
        "prod_key", "category_name", "brand")
    joined = per_prod.join(broadcast_if_small(attrs), "prod_key", "left")
    agg = joined.groupBy("yr_qtr_num", "category_name", "brand").agg(_sum("a", "revenue"))
    cat_total = F.sum("revenue").over(Window.partitionBy("yr_qtr_num", "category_name"))
    return agg.withColumn("share", ratio(F.col("revenue"), cat_total))


def _per_store_year(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    lines = with_calendar(sales.where(F.col("store_key").isNotNull()), calendar, "trans_dt", "yr_num")
    return lines.groupBy("yr_num", "store_key").agg(F.sum("sales_amt").alias("revenue"))


def franchise_comparison(sales: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly revenue and revenue per store of franchised against company-run stores.

    A store's flag is the smallest of its rows' flags (false before true);
    unknown stores and stores without a flag form the null group.
    """
    per_store = _per_store_year(sales, calendar)
    flags = stores.where(F.col("store_key").isNotNull()).groupBy("store_key").agg(
        F.min("frnchs_flg").alias("frnchs_flg"))
    joined = per_store.join(broadcast_if_small(flags), "store_key", "left")
    agg = joined.groupBy("yr_num", "frnchs_flg").agg(
        F.count(F.lit(1)).alias("stores"), _sum("revenue"))
    return agg.withColumn("revenue_per_store", ratio("revenue", "stores"))


def store_size_productivity(sales: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly revenue per square foot of each store and its rank within the year.

    A store's size is the largest size among its rows; stores without a
    positive size are left out.
    """
    per_store = _per_store_year(sales, calendar)
    sizes = (stores.where(F.col("store_key").isNotNull()).groupBy("store_key")
             .agg(F.max("store_size").alias("store_size"))
             .where(F.col("store_size") > 0))
    joined = per_store.join(broadcast_if_small(sizes), "store_key")
    out = joined.select("yr_num", "store_key", F.col("revenue").cast(MONEY).alias("revenue"),
                        "store_size", ratio("revenue", "store_size").alias("revenue_per_sqft"))
    # One window partition per year holds one row per store.
    rank = F.rank().over(Window.partitionBy("yr_num").orderBy(F.col("revenue_per_sqft").desc()))
    return out.withColumn("size_rank", rank.cast("int"))
