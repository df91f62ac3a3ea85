"""Stock followed through time: what moved between counts, and what stock-outs cost in sales.

Sales lines and stock rows are folded to one row per day, store and product first.  Each
store's product is then one short series of days, read in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.joins import broadcast_if_small
from stockroom.functions.numeric import MONEY
from stockroom.operators.stock import DAY_KEY, PAIR, daily_units, dealt_by_day, distinct_days

# Days before a stock-out from which its usual sales are taken.
LOOK_BACK = 28


def _with_sales(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """``stock``, one row per day, store and product, with that day's sold_qty and sold_amt;
    days with sales alone are added."""
    return stock.join(daily_units(sales).select(*DAY_KEY, "sold_qty", "sold_amt"), DAY_KEY, "full")


def stock_movement_reconciliation(sales: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Recorded stock against sales and waste, per fiscal month and store.

    A step leads from one day with a known on-hand quantity to the next one of that store
    and product.  Stock that grew in spite of sales and waste was ``received``; stock that
    shrank by more is ``missing``.  Sales and waste of days between the two count for the
    step, which belongs to the month of its later day.  Of several rows of a day the
    greatest quantities count.
    """
    days = _with_sales(
        dealt_by_day(inventory).groupBy(*DAY_KEY).agg(
            F.max("inventory_on_hand_qty").alias("on_hand"), F.max("waste_qty").alias("waste")), sales)
    series = Window.partitionBy(*PAIR).orderBy("cal_dt")
    until_now = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda c: F.sum(F.coalesce(c, F.lit(0).cast(MONEY))).over(until_now).cast(MONEY)
    totals = days.select(*DAY_KEY, "on_hand", so_far("sold_qty").alias("sold"), so_far("waste").alias("wasted"))
    counted = F.when(F.col("on_hand").isNotNull(), F.struct("on_hand", "sold", "wasted"))
    before = F.last(counted, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    steps = totals.withColumn("_before", before).where("on_hand is not null and _before is not null").select(
        "cal_dt", "store_key", *[(F.col(c) - F.col(f"_before.{c}")).cast(MONEY).alias(c) for c in ("on_hand", "sold", "wasted")])
    move = F.col("on_hand") + F.col("sold") + F.col("wasted")
    months = distinct_days(calendar.where("yr_mnth_num is not null"), "yr_mnth_num")
    total = lambda c, name: F.sum(c).cast(MONEY).alias(name)
    return steps.join(months, "cal_dt").groupBy("yr_mnth_num", "store_key").agg(
        F.count(F.lit(1)).alias("steps"), total("on_hand", "stock_change"), total("sold", "sold"), total("wasted", "wasted"),
        total(F.greatest(move, F.lit(0)), "received"), total(F.greatest(-move, F.lit(0)), "missing"))


def lost_sales_estimate(sales: DataFrame, inventory: DataFrame, calendar: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Units and revenue that each store probably lost per fiscal week to stock-outs.

    A day is out of stock when any of its rows says so, and in stock when one denies it and
    none does.  What an out-of-stock day would have sold is the mean of the days in stock
    within the ``look_back`` days before it, less what was sold.  Days without any such
    day before them are counted but not estimated.
    """
    flag = F.col("out_of_stock_flg")
    stock = dealt_by_day(inventory).groupBy(*DAY_KEY).agg(
        F.when(F.max((flag == 1).cast("int")) == 1, True).when(F.max((flag == 0).cast("int")) == 1, False).alias("out"))
    days = stock.where("out is not null").join(
        daily_units(sales).select(*DAY_KEY, "sold_qty", "sold_amt"), DAY_KEY, "left").select(
        *DAY_KEY, "out", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("sold_qty", "sold_amt")])
    recent = Window.partitionBy(*PAIR).orderBy(F.unix_date("cal_dt")).rangeBetween(-look_back, -1)
    usual = lambda c: (F.sum(F.when(~F.col("out"), F.col(c))).over(recent).cast("double")
                       / F.nullif(F.count_if(~F.col("out")).over(recent), F.lit(0)))
    lost = lambda c: F.greatest(usual(c) - F.col(c).cast("double"), F.lit(0.0))
    gone = days.withColumns({"_days": F.count_if(~F.col("out")).over(recent), "_units": lost("sold_qty"),
                             "_amt": lost("sold_amt")}).where("out")
    weeks = distinct_days(calendar.where("yr_wk_num is not null"), "yr_wk_num")
    estimated = lambda c: F.coalesce(F.sum(F.when(F.col("_days") > 0, F.col(c))), F.lit(0.0))
    return gone.join(weeks, "cal_dt").groupBy("yr_wk_num", "store_key").agg(
        F.count(F.lit(1)).alias("out_days"), F.count_if(F.col("_days") == 0).alias("unestimated_days"),
        estimated("_units").alias("lost_units"), estimated("_amt").alias("lost_amt"))


def month_end_stock_value(sales: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units in stock and their value at the end of each fiscal month, per store.

    Closing stock is the greatest on-hand quantity of the last day in the month on which a
    store counted a product.  A unit costs what the product's lines of its latest selling day
    up to the month's end cost on average, all stores together; sales after that end never
    change a value.  Products that had not been sold by then count as uncosted.
    """
    months = distinct_days(calendar.where("yr_mnth_num is not null"), "yr_mnth_num")
    counted = inventory.where("store_key is not null and prod_key is not null and inventory_on_hand_qty is not null")
    closing = counted.join(months, "cal_dt").groupBy("yr_mnth_num", *PAIR).agg(
        F.max(F.struct("cal_dt", F.col("inventory_on_hand_qty").alias("on_hand"))).alias("_last")).select(
        "yr_mnth_num", *PAIR, "_last.on_hand")
    costs = sales.where("sales_qty > 0 and sales_cost is not null and prod_key is not null and trans_dt is not null").groupBy(
        "prod_key", F.col("trans_dt").alias("day")).agg(
        (F.sum("sales_cost").cast("double") / F.sum("sales_qty").cast("double")).alias("cost"))
    # Month ends take their place among a product's selling days and look back from there.
    ends = broadcast_if_small(months.groupBy("yr_mnth_num").agg(F.max("cal_dt").alias("day")))
    asked = closing.select("yr_mnth_num", "prod_key").distinct().join(ends, "yr_mnth_num")
    until_day = Window.partitionBy("prod_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = asked.unionByName(costs, allowMissingColumns=True).withColumn(
        "cost", F.last("cost", ignorenulls=True).over(until_day)).where("yr_mnth_num is not null").drop("day")
    return closing.join(known, ["yr_mnth_num", "prod_key"]).groupBy("yr_mnth_num", "store_key").agg(
        F.count(F.lit(1)).alias("products"), F.sum("on_hand").cast(MONEY).alias("units"),
        F.coalesce(F.sum(F.col("on_hand").cast("double") * F.col("cost")), F.lit(0.0)).alias("stock_value"),
        F.count_if(F.col("cost").isNull()).alias("uncosted_products"))
