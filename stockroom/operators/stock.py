"""Stock reports: stock-outs, low stock, supply, turnover, gaps, waste,
promotions, deliveries and assortment.

A *stock day* is a distinct (cal_dt, store_key, prod_key) of the inventory
table; repeated and corrected rows of a day are folded into it.  Sales are
folded per day, store and product before they meet stock rows, so joins see
one row per key and day on each side.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dims import first_by_nulls_last
from stockroom.functions.joins import broadcast_if_small, join_null_safe
from stockroom.functions.numeric import MONEY, ratio
from stockroom.operators.trends import week_index
from stockroom.operators.weekly import K, closing_stock_per_week, weekly_sales

DAY_KEY = ["cal_dt", "store_key", "prod_key"]
PAIR = ["store_key", "prod_key"]
# Most rows that a partition of a table dealt out by day holds on average.
DEALT_ROWS = 250_000


def _keys_present(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def distinct_days(calendar: DataFrame, *attrs: str) -> DataFrame:
    """Distinct (cal_dt, attrs) of the calendar, broadcast when small: each
    stock day maps once to each period its date belongs to."""
    return broadcast_if_small(calendar.select("cal_dt", *attrs).distinct(), bounded_by=calendar)


def dealt_by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with non-null keys, those of a day, store and product in one partition.

    Few rows share a key, so grouping them where they are read would hold nearly all rows of a
    file in memory; dealt out first, a task groups the rows of one partition only.  Partitions
    grow in number with the table, not in size.  Their number is a power of two, so tables of
    like sizes mostly meet in a join as they are dealt.
    """
    parts = 2 ** math.ceil(math.log2(max(1.0, rows.count() / DEALT_ROWS)))
    return _keys_present(rows, *DAY_KEY).repartition(parts, *DAY_KEY)


def stock_days(inventory: DataFrame) -> DataFrame:
    """One row per stock day with non-null keys: out-of-stock when any row says so,
    the greatest and smallest known on-hand, promotion flags and row count."""
    flag = F.col("out_of_stock_flg") == 1
    return dealt_by_day(inventory).groupBy(*DAY_KEY).agg(
        F.coalesce(F.max(flag), F.lit(False)).alias("oos"),
        F.max("inventory_on_hand_qty").alias("max_on_hand"),
        F.min("inventory_on_hand_qty").alias("min_on_hand"),
        F.coalesce(F.max(F.col("promotion_flg")), F.lit(False)).alias("any_promo"),
        F.count(F.when(F.col("promotion_flg").isNull(), 1)).alias("promo_nulls"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold and line count per day, store and product (null keys dropped)."""
    return dealt_by_day(sales.withColumnRenamed("trans_dt", "cal_dt")).groupBy(*DAY_KEY).agg(
        F.sum("sales_qty").alias("sold_qty"),
        F.sum("sales_amt").alias("sold_amt"),
        F.count(F.lit(1)).alias("lines"))


def out_of_stock_rate_by_store_week(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly share of a store's stock days that were out of stock, using the flag as given."""
    days = stock_days(inventory).join(distinct_days(calendar, "yr_wk_num"), "cal_dt")
    agg = days.groupBy("yr_wk_num", "store_key").agg(
        F.count(F.lit(1)).alias("stock_days"),
        F.count(F.when(F.col("oos"), 1)).alias("oos_days"),
        F.countDistinct("prod_key").alias("products"))
    return agg.select("yr_wk_num", "store_key", "stock_days", "oos_days",
                      ratio("oos_days", "stock_days").alias("oos_rate"), "products")


def low_stock_days(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Store-product days whose lowest recorded on-hand stock was below the units sold that day."""
    days = stock_days(inventory).where(F.col("min_on_hand").isNotNull())
    sold = daily_units(sales).where(F.col("sold_qty").isNotNull())
    out = days.join(sold, DAY_KEY).where(F.col("min_on_hand") < F.col("sold_qty"))
    return out.select(*DAY_KEY, F.col("min_on_hand").alias("on_hand"),
                      F.col("sold_qty").cast(MONEY).alias("sold_qty"),
                      (F.col("sold_qty") - F.col("min_on_hand")).cast(MONEY).alias("shortfall"),
                      F.col("oos").alias("out_of_stock"))


def weekly_units(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units sold per week, store and product, every line counted."""
    lines = sales.select("trans_dt", "store_key", "prod_key", "sales_qty")
    cal = broadcast_if_small(calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_wk_num"), bounded_by=calendar)
    return lines.join(cal, "trans_dt").groupBy(*K).agg(F.sum("sales_qty").alias("units"))


def weeks_of_supply(inventory: DataFrame, sales: DataFrame, calendar: DataFrame,
                    weeks: int = 4) -> DataFrame:
    """Closing on-hand stock divided by the average weekly units sold over this
    and the three preceding calendar weeks (always divided by four)."""
    idx = broadcast_if_small(week_index(calendar))
    closing = (closing_stock_per_week(inventory, calendar)
               .select(*K, "on_hand", F.lit(0).cast(MONEY).alias("units"), F.lit(True).alias("_c")))
    units = (weekly_units(sales, calendar).where(F.col("store_key").isNotNull()
                                                 & F.col("prod_key").isNotNull())
             .select(*K, F.lit(None).cast(MONEY).alias("on_hand"),
                     F.coalesce("units", F.lit(0).cast(MONEY)).cast(MONEY).alias("units"),
                     F.lit(False).alias("_c")))
    both = closing.unionByName(units).join(idx, "yr_wk_num", "left")
    w = (Window.partitionBy(*PAIR, F.col("wk_idx").isNull()).orderBy("wk_idx")
         .rangeBetween(-(weeks - 1), 0))
    avg = (F.sum("units").over(w).cast("double") / weeks)
    out = both.withColumn("avg_weekly_units", avg).where(F.col("_c"))
    return out.select(*K, "on_hand", "avg_weekly_units",
                      F.when(F.col("avg_weekly_units") > 0,
                             F.col("on_hand").cast("double") / F.col("avg_weekly_units"))
                      .alias("weeks_of_supply"))


def sell_through_rate(inventory: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units sold as a share of units sold plus closing stock, per week, store and product."""
    ws = weekly_sales(sales, calendar).where(
        F.col("store_key").isNotNull() & F.col("prod_key").isNotNull()
        & F.col("total_sale_qty").isNotNull())
    closing = closing_stock_per_week(inventory, calendar).select(
        *K, F.col("on_hand").alias("closing_on_hand"))
    out = ws.join(closing, K)
    denom = F.col("total_sale_qty") + F.col("closing_on_hand")
    return out.select(*K, F.col("total_sale_qty").alias("units_sold"), "closing_on_hand",
                      F.when(denom > 0, F.col("total_sale_qty").cast("double") / denom.cast("double"))
                      .alias("sell_through"))


def inventory_turnover(inventory: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quarterly units sold per store divided by the average units held per stocked day."""
    lines = sales.where(F.col("store_key").isNotNull()).select("trans_dt", "store_key", "sales_qty")
    cal = broadcast_if_small(calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_qtr_num"), bounded_by=calendar)
    sold = lines.join(cal, "trans_dt").groupBy("yr_qtr_num", "store_key").agg(
        F.sum("sales_qty").alias("units_sold"))
    held = (inventory.where(F.col("store_key").isNotNull() & F.col("cal_dt").isNotNull()
                            & F.col("inventory_on_hand_qty").isNotNull())
            .groupBy("cal_dt", "store_key", "prod_key")
            .agg(F.max("inventory_on_hand_qty").alias("on_hand"))
            .groupBy("cal_dt", "store_key").agg(F.sum("on_hand").alias("stock_units")))
    held = held.join(distinct_days(calendar, "yr_qtr_num"), "cal_dt")
    avg = held.groupBy("yr_qtr_num", "store_key").agg(
        (F.sum("stock_units").cast("double") / F.countDistinct("cal_dt")).alias("avg_stock_units"))
    out = sold.join(avg, ["yr_qtr_num", "store_key"])
    return out.select("yr_qtr_num", "store_key", F.col("units_sold").cast(MONEY).alias("units_sold"),
                      "avg_stock_units", ratio("units_sold", "avg_stock_units").alias("turnover"))


def date_index(calendar: DataFrame) -> DataFrame:
    """Distinct calendar dates with their 0-based position in date order
    (one row per day, so the single-partition window stays small)."""
    dates = calendar.select("cal_dt").distinct()
    return dates.withColumn("d_idx", F.row_number().over(Window.orderBy("cal_dt")) - 1)


def inventory_gap_days(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stock series with missing calendar days between their first and last recorded day."""
    idx = broadcast_if_small(date_index(calendar))
    inv = _keys_present(inventory, *DAY_KEY).select(*DAY_KEY).join(idx, "cal_dt")
    per_pair = inv.groupBy(*PAIR).agg(
        F.min("cal_dt").alias("first_dt"), F.max("cal_dt").alias("last_dt"),
        (F.max("d_idx") - F.min("d_idx") + 1).alias("expected_days"),
        F.countDistinct("cal_dt").alias("present_days"),
        F.count(F.lit(1)).alias("_rows"))
    return per_pair.select(
        *PAIR, "first_dt", "last_dt", F.col("expected_days").cast("bigint").alias("expected_days"),
        "present_days", (F.col("expected_days") - F.col("present_days")).cast("bigint").alias("missing_days"),
        (F.col("_rows") - F.col("present_days")).alias("duplicate_rows"))


def stock_carry_forward(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """A gap-free daily on-hand series per store and product over calendar days,
    filling a missing day with the last known value before it."""
    known = (_keys_present(inventory, *DAY_KEY).where(F.col("inventory_on_hand_qty").isNotNull())
             .groupBy(*DAY_KEY).agg(F.max("inventory_on_hand_qty").alias("v")))
    spans = known.groupBy(*PAIR).agg(F.min("cal_dt").alias("f"), F.max("cal_dt").alias("l"))
    cal_dates = broadcast_if_small(calendar.select("cal_dt").distinct(), bounded_by=calendar)
    days = (spans.select(*PAIR, F.explode(F.sequence("f", "l")).alias("cal_dt"))
            .join(cal_dates, "cal_dt").withColumn("emit", F.lit(True)))
    rows = days.join(known, DAY_KEY, "full")
    w = (Window.partitionBy(*PAIR).orderBy("cal_dt")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    src = F.last(F.when(F.col("v").isNotNull(), F.struct(F.col("cal_dt").alias("d"), "v")),
                 ignorenulls=True).over(w)
    out = rows.withColumn("_src", src).where(F.col("emit"))
    return out.select("cal_dt", *PAIR, F.col("_src.v").alias("on_hand"),
                      F.col("_src.d").alias("source_dt"),
                      (F.col("_src.d") < F.col("cal_dt")).alias("is_filled"))


def waste_by_category_month(inventory: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Fiscal-month waste per product category over distinct inventory rows."""
    inv = inventory.distinct().select("cal_dt", "prod_key", "waste_qty")
    cal = broadcast_if_small(calendar.select("cal_dt", "yr_mnth_num"), bounded_by=calendar)
    per_prod = inv.join(cal, "cal_dt").groupBy("yr_mnth_num", "prod_key").agg(
        F.sum("waste_qty").alias("w"), F.count(F.when(F.col("waste_qty") > 0, 1)).alias("wr"),
        F.count(F.lit(1)).alias("sr"))
    attrs = first_by_nulls_last(products, "prod_key", "category_name")
    joined = per_prod.join(broadcast_if_small(attrs), "prod_key", "left")
    agg = joined.groupBy("yr_mnth_num", "category_name").agg(
        F.sum("w").cast(MONEY).alias("waste_qty"), F.sum("wr").alias("waste_rows"),
        F.sum("sr").alias("stock_rows"))
    return agg.withColumn("waste_share", ratio("waste_rows", "stock_rows"))


def promotion_lift(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Average daily units on promotion days against other stocked days per product.

    A stock day is a promotion day when any of its rows is flagged, a normal
    day when all its flags are false; days with only false and missing
    flags are left out.
    """
    days = stock_days(inventory)
    units = daily_units(sales).select(*DAY_KEY, "sold_qty")
    joined = days.join(units, DAY_KEY, "left").withColumn(
        "u", F.coalesce("sold_qty", F.lit(0).cast(MONEY)))
    promo = F.col("any_promo")
    normal = ~F.col("any_promo") & (F.col("promo_nulls") == 0)
    agg = joined.groupBy("prod_key").agg(
        F.count(F.when(promo, 1)).alias("promo_days"),
        F.count(F.when(normal, 1)).alias("normal_days"),
        F.sum(F.when(promo, F.col("u"))).alias("_pu"),
        F.sum(F.when(normal, F.col("u"))).alias("_nu"))
    out = agg.select("prod_key", "promo_days", "normal_days",
                     ratio("_pu", "promo_days").alias("promo_units_per_day"),
                     ratio("_nu", "normal_days").alias("normal_units_per_day"))
    return out.withColumn("lift", ratio("promo_units_per_day", "normal_units_per_day") - 1)


def delivery_lead_days(inventory: DataFrame) -> DataFrame:
    """Per store, how many days ahead the next delivery is scheduled and how
    often that date already lies in the past (over distinct inventory rows)."""
    inv = inventory.distinct().where(F.col("store_key").isNotNull())
    lead = F.datediff("next_delivery_dt", "cal_dt")
    inv = inv.withColumn("lead", lead)
    agg = inv.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lead").alias("dated_rows"),
        F.avg("lead").cast("double").alias("avg_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
        F.count(F.when(F.col("lead") < 0, 1)).alias("past_due_rows"),
        F.count(F.when(F.col("next_delivery_dt").isNull(), 1)).alias("undated_rows"))
    return agg


def out_of_stock_streaks(inventory: DataFrame) -> DataFrame:
    """Maximal runs of consecutive out-of-stock dates per store and product."""
    oos = stock_days(inventory).where(F.col("oos")).select(*DAY_KEY)
    rn = F.row_number().over(Window.partitionBy(*PAIR).orderBy("cal_dt"))
    runs = oos.withColumn("_grp", F.date_sub("cal_dt", rn.cast("int")))
    agg = runs.groupBy(*PAIR, "_grp").agg(F.min("cal_dt").alias("start_dt"),
                                           F.max("cal_dt").alias("end_dt"))
    return agg.select(*PAIR, "start_dt", "end_dt",
                      (F.datediff("end_dt", "start_dt") + 1).cast("int").alias("days"))


def dead_stock_weeks(inventory: DataFrame, sales: DataFrame, calendar: DataFrame,
                     min_weeks: int = 4) -> DataFrame:
    """Runs of at least ``min_weeks`` consecutive calendar weeks in which a store
    closed the week with stock of a product but sold none of it."""
    idx = broadcast_if_small(week_index(calendar))
    closing = closing_stock_per_week(inventory, calendar).where(F.col("on_hand") > 0)
    sold_lines = sales.where(F.col("sales_qty") > 0).select("trans_dt", "store_key", "prod_key")
    cal = broadcast_if_small(calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_wk_num"), bounded_by=calendar)
    sold = sold_lines.join(cal, "trans_dt").select(*K).distinct()
    idle = closing.join(sold, K, "left_anti").join(idx, "yr_wk_num")
    rn = F.row_number().over(Window.partitionBy(*PAIR).orderBy("wk_idx"))
    runs = idle.withColumn("_grp", F.col("wk_idx") - rn)
    agg = runs.groupBy(*PAIR, "_grp").agg(
        F.min("yr_wk_num").alias("first_wk"), F.max("yr_wk_num").alias("last_wk"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.max_by("on_hand", "wk_idx").alias("closing_on_hand"))
    return agg.where(F.col("weeks") >= min_weeks).select(
        *PAIR, "first_wk", "last_wk", "weeks", "closing_on_hand")


def weekly_assortment(inventory: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly count of products each store stocked, sold, stocked without
    selling, and sold without stocking."""
    weeks = distinct_days(calendar, "yr_wk_num")
    stocked = (_keys_present(inventory, *DAY_KEY).where(F.col("inventory_on_hand_qty") > 0)
               .join(weeks, "cal_dt").select(*K).distinct().withColumn("st", F.lit(True)))
    sold = (_keys_present(sales, "trans_dt", "store_key", "prod_key").where(F.col("sales_qty") > 0)
            .withColumnRenamed("trans_dt", "cal_dt").join(weeks, "cal_dt")
            .select(*K).distinct().withColumn("so", F.lit(True)))
    both = join_null_safe(stocked, sold, K, "full")
    st, so = F.coalesce("st", F.lit(False)), F.coalesce("so", F.lit(False))
    return both.groupBy("yr_wk_num", "store_key").agg(
        F.count(F.when(st, 1)).alias("stocked_products"),
        F.count(F.when(so, 1)).alias("sold_products"),
        F.count(F.when(st & ~so, 1)).alias("idle_products"),
        F.count(F.when(so & ~st, 1)).alias("unstocked_sold"))


def product_lifecycle_dates(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """First and last sale and stock dates of every product, the stores
    stocking it, and whether it is in the dimension or discontinued there."""
    sold = (sales.where(F.col("prod_key").isNotNull() & (F.col("sales_qty") > 0)
                        & F.col("trans_dt").isNotNull())
            .groupBy("prod_key").agg(F.min("trans_dt").alias("first_sale_dt"),
                                     F.max("trans_dt").alias("last_sale_dt")))
    stocked = (inventory.where(F.col("prod_key").isNotNull())
               .groupBy("prod_key").agg(F.min("cal_dt").alias("first_stock_dt"),
                                        F.max("cal_dt").alias("last_stock_dt"),
                                        F.countDistinct("store_key").alias("stores_stocking")))
    dim = (products.where(F.col("prod_key").isNotNull()).groupBy("prod_key")
           .agg(F.max(F.coalesce(F.col("status_code") == 2, F.lit(False))).alias("discontinued"))
           .withColumn("in_dimension", F.lit(True)))
    seen = (sales.where(F.col("prod_key").isNotNull()).select("prod_key").distinct())
    keys = (seen.unionByName(inventory.where(F.col("prod_key").isNotNull()).select("prod_key"))
            .unionByName(dim.select("prod_key")).distinct())
    out = keys.join(sold, "prod_key", "left").join(stocked, "prod_key", "left").join(dim, "prod_key", "left")
    return out.select("prod_key", "first_sale_dt", "last_sale_dt", "first_stock_dt", "last_stock_dt",
                      F.coalesce("stores_stocking", F.lit(0)).alias("stores_stocking"),
                      F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
                      F.coalesce("discontinued", F.lit(False)).alias("discontinued"))


def sales_without_stock_row(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Store-product pairs with sales lines that have no stock row on the sale day
    (the weekly stock measures silently drop those lines)."""
    daily = daily_units(sales)
    stock_keys = _keys_present(inventory, *DAY_KEY).select(*DAY_KEY).distinct()
    unmatched = daily.join(stock_keys, DAY_KEY, "left_anti")
    per_pair = unmatched.groupBy(*PAIR).agg(
        F.sum("lines").alias("unmatched_lines"),
        F.sum("sold_amt").cast(MONEY).alias("unmatched_amt"),
        F.min("cal_dt").alias("first_dt"), F.max("cal_dt").alias("last_dt"))
    stocked_pairs = (_keys_present(inventory, *PAIR).select(*PAIR).distinct()
                     .withColumn("_stocked", F.lit(True)))
    out = per_pair.join(stocked_pairs, PAIR, "left")
    return out.select(*PAIR, "unmatched_lines", "unmatched_amt", "first_dt", "last_dt",
                      F.col("_stocked").isNull().alias("never_stocked"))


def store_week_stock_health(inventory: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per fiscal week and store combining stock health measures for
    store managers: stock days, out-of-stock days and rate, low-stock days
    (lowest on-hand below the units sold that day) and waste over distinct
    inventory rows."""
    weeks = distinct_days(calendar, "yr_wk_num")
    days = stock_days(inventory).join(daily_units(sales).select(*DAY_KEY, "sold_qty"), DAY_KEY, "left")
    low = F.coalesce(F.col("min_on_hand") < F.col("sold_qty"), F.lit(False))
    per_week = days.join(weeks, "cal_dt").groupBy("yr_wk_num", "store_key").agg(
        F.count(F.lit(1)).alias("stock_days"),
        F.count(F.when(F.col("oos"), 1)).alias("oos_days"),
        F.count(F.when(low, 1)).alias("low_stock_days"))
    waste = (_keys_present(inventory, *DAY_KEY).distinct()
             .groupBy("cal_dt", "store_key").agg(F.sum("waste_qty").alias("w"))
             .join(weeks, "cal_dt").groupBy("yr_wk_num", "store_key")
             .agg(F.sum("w").cast(MONEY).alias("waste_qty")))
    out = join_null_safe(per_week, waste, ["yr_wk_num", "store_key"], "left")
    return out.select("yr_wk_num", "store_key", "stock_days", "oos_days",
                      ratio("oos_days", "stock_days").alias("oos_rate"), "low_stock_days", "waste_qty")


def recent_demand(sales: DataFrame, as_of: dt.date, window_days: int) -> DataFrame:
    """Units sold less returns per store and product in the ``window_days`` up to ``as_of``."""
    first = as_of - dt.timedelta(days=window_days - 1)
    return (_keys_present(sales, *PAIR).where(F.col("trans_dt").between(F.lit(first), F.lit(as_of)))
            .groupBy(*PAIR).agg(F.sum("sales_qty").alias("demand")))


def latest_stock(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """(stock_dt, on_hand, on_order) per store and product from the last row up to
    ``as_of`` with a known on-hand quantity; of several on that day the greatest counts."""
    known = _keys_present(inventory, *PAIR, "inventory_on_hand_qty").where(F.col("cal_dt") <= F.lit(as_of))
    return known.groupBy(*PAIR).agg(F.max(F.struct(
        F.col("cal_dt").alias("stock_dt"), F.col("inventory_on_hand_qty").alias("on_hand"),
        F.col("inventory_on_order_qty").alias("on_order"))).alias("_s")).select(*PAIR, "_s.*")


def replenishment_orders(sales: DataFrame, inventory: DataFrame, as_of: dt.date,
                         window_days: int = 28, cover_days: int = 14) -> DataFrame:
    """Units to order for each store and product that sold in the last ``window_days``.

    An order fills stock and open orders up to ``cover_days`` of recent daily demand,
    rounded up to whole units.  Stock is that of the latest recorded day; of several
    rows on it the greatest on-hand, then the greatest on-order counts.
    """
    demand = recent_demand(sales, as_of, window_days).where("demand > 0")
    rows = demand.join(latest_stock(inventory, as_of), PAIR).withColumn(
        "on_order", F.coalesce("on_order", F.lit(0)).cast(MONEY))
    # In hundredths of a unit times the window's days all terms are whole numbers.
    short = F.greatest(F.lit(0), 100 * (cover_days * F.col("demand") - window_days * (F.col("on_hand") + F.col("on_order"))))
    whole = short.cast("decimal(38,0)")
    daily = F.col("demand").cast("double") / window_days
    return rows.withColumn("_short", whole).select(
        *PAIR, "stock_dt", F.col("on_hand").cast(MONEY).alias("on_hand"), "on_order", daily.alias("daily_demand"),
        (F.col("on_hand").cast("double") / daily).alias("days_left"),
        F.expr(f"(_short + {100 * window_days - 1}) div {100 * window_days}").alias("order_qty"))
