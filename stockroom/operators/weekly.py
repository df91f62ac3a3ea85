"""The weekly sales and stock fact per fiscal week, store and product.

The fact is the join of three parts on K = (yr_wk_num, store_key, prod_key):

* ``weekly_sales``: units, revenue, average price and cost of the week;
* ``weekly_inventory``: stock measures counted over sales *lines* paired with
  that day's stock row (a day with n sales lines counts n times, a stock row
  with no sale never counts);
* ``eow_stock``: "end of week" stock rows, selected by *value*: a stock row
  of any weekday passes when its on-hand quantity, and separately its
  on-order quantity, occur on some week-end row of any store or product.

These semantics are kept on purpose: a key can get several fact rows, each
repeating the weekly totals, so totals must be taken from ``weekly_sales``
(see ``weekly_fact_one_row_per_key`` for a fact that is safe to sum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.joins import broadcast_if_small, join_null_safe, with_calendar
from stockroom.functions.numeric import MONEY, round_ratio

K = ["yr_wk_num", "store_key", "prod_key"]
DAY_KEY = ["cal_dt", "store_key", "prod_key"]
WEEK_END_DAY = "6"
# Most distinct on-hand (or on-order) quantities that are broadcast to the
# end-of-week filter; beyond it the filter is a shuffled semi-join.
VALUE_SET_LIMIT = 1_000_000

FACT_COLUMNS = [
    "yr_wk_num", "store_key", "prod_key", "total_sale_qty", "total_sale_amt",
    "avg_sale_price", "cost_of_wk", "prcnt_store_in_stock", "out_of_stock_inst",
    "low_stock_flg", "tot_low_stock_impact", "no_stock_impact", "no_stock_instances",
    "eow_on_hand", "eow_on_order", "eow_stock_supply", "potential_low_stock_impact",
]


def weekly_sales_sums(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact weekly sums per K of quantity, amount and cost (null when all null)."""
    lines = with_calendar(
        sales.select("trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt", "sales_cost"),
        calendar, "trans_dt", "yr_wk_num")
    return lines.groupBy(*K).agg(
        F.sum("sales_qty").alias("sum_qty"),
        F.sum("sales_amt").alias("sum_amt"),
        F.sum("sales_cost").alias("sum_cost"),
    )


def weekly_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per K with total_sale_qty, total_sale_amt, avg_sale_price and cost_of_wk.

    Lines whose date is null or not in the calendar drop out; null store or
    product keys form their own groups.  The average price is the ratio of
    the exact sums, rounded half away from zero, null for a zero quantity.
    """
    sums = weekly_sales_sums(sales, calendar)
    return sums.select(
        *K,
        F.round("sum_qty", 2).cast(MONEY).alias("total_sale_qty"),
        F.round("sum_amt", 2).cast(MONEY).alias("total_sale_amt"),
        round_ratio("sum_amt", "sum_qty").alias("avg_sale_price"),
        F.col("sum_cost").cast(MONEY).alias("cost_of_wk"),
    )


def daily_sales_by_quantity(sales: DataFrame) -> DataFrame:
    """Sales lines folded per (day, store, product, quantity): line count and amount sum.

    Stock measures compare each line's quantity with the day's on-hand stock,
    so lines of equal quantity are interchangeable; folding them first keeps
    every line's weight while shrinking the join input.  Null keys never join
    and are dropped here.
    """
    return (sales
            .where(F.col("trans_dt").isNotNull() & F.col("store_key").isNotNull()
                   & F.col("prod_key").isNotNull())
            .groupBy(F.col("trans_dt").alias("cal_dt"), "store_key", "prod_key", "sales_qty")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amt").alias("amt")))


def weekly_inventory(inventory: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per K with the stock measures counted over (sales line, stock row) pairs.

    * out_of_stock_inst = no_stock_instances = sum of the flag over pairs;
    * prcnt_store_in_stock = (7 - that sum) / 7, a fraction of a fixed
      seven-day week, unclamped (negative beyond seven flagged lines);
    * low_stock_flg = number of pairs whose on-hand is below the line's quantity;
    * tot_low_stock_impact = low_stock_flg + out_of_stock_inst;
    * no_stock_impact = revenue of lines paired with an out-of-stock row.
    """
    stock = inventory.select(*DAY_KEY, "inventory_on_hand_qty", "out_of_stock_flg")
    pairs = with_calendar(stock.join(daily_sales_by_quantity(sales), DAY_KEY),
                          calendar, "cal_dt", "yr_wk_num")
    flag = F.col("out_of_stock_flg")
    flag_sum = F.sum(F.col("lines") * flag)
    low = F.sum(F.when(F.col("inventory_on_hand_qty") < F.col("sales_qty"), F.col("lines"))
                .otherwise(F.lit(0)))
    agg = pairs.groupBy(*K).agg(
        flag_sum.alias("out_of_stock_inst"),
        low.cast("bigint").alias("low_stock_flg"),
        F.sum(F.when(flag == 1, F.col("amt")).otherwise(F.lit(0).cast(MONEY))).alias("no_stock_impact"),
    )
    return agg.select(
        *K,
        ((7 - F.col("out_of_stock_inst")) / 7).cast("double").alias("prcnt_store_in_stock"),
        "out_of_stock_inst",
        "low_stock_flg",
        (F.col("low_stock_flg") + F.col("out_of_stock_inst")).alias("tot_low_stock_impact"),
        F.col("no_stock_impact").cast(MONEY).alias("no_stock_impact"),
        F.col("out_of_stock_inst").alias("no_stock_instances"),
    )


def week_end_values(inventory: DataFrame, calendar: DataFrame, day: str = WEEK_END_DAY) -> tuple[DataFrame, DataFrame]:
    """The distinct on-hand and on-order quantities of rows dated on calendar day ``day``."""
    week_end = with_calendar(inventory.select("cal_dt", "inventory_on_hand_qty", "inventory_on_order_qty"),
                             calendar.where(F.col("day_of_wk_num") == day), "cal_dt")
    # Both sets come from one pass and are computed once into spark.checkpoint.dir; their size
    # checks and the semi-joins read the small stored result.
    names = ["inventory_on_hand_qty", "inventory_on_order_qty"]
    seen = week_end.unpivot([], names, "name", "value").where(F.col("value").isNotNull()).distinct().checkpoint()
    return tuple(seen.where(F.col("name") == c).select(F.col("value").alias(c)) for c in names)


def week_end_values_since(inventory: DataFrame, calendar: DataFrame, day: str = WEEK_END_DAY) -> dict[str, DataFrame]:
    """For on-hand and on-order quantities, each value of ``week_end_values`` with its first date as ``since``."""
    week_end = with_calendar(inventory.select("cal_dt", "inventory_on_hand_qty", "inventory_on_order_qty"),
                             calendar.where(F.col("day_of_wk_num") == day), "cal_dt")
    return {c: week_end.where(F.col(c).isNotNull()).groupBy(c).agg(F.min("cal_dt").alias("since"))
            for c in ("inventory_on_hand_qty", "inventory_on_order_qty")}


def eow_stock(inventory: DataFrame, calendar: DataFrame, day: str = WEEK_END_DAY,
              values: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """End-of-week stock rows, matched by value against week-end rows.

    A stock row (of any weekday) passes when its on-hand quantity occurs
    among the on-hand quantities of rows dated on calendar day ``day``, and
    independently its on-order quantity occurs among their on-order
    quantities.  The two value sets are tested separately, not as a pair.
    A null in either quantity drops the row; repeated rows are kept.  ``values``
    are the two sets where ``inventory`` holds some weeks only.
    """
    inv = with_calendar(
        inventory.select("cal_dt", "store_key", "prod_key",
                         "inventory_on_hand_qty", "inventory_on_order_qty"),
        calendar, "cal_dt", "yr_wk_num")
    on_hand_values, on_order_values = values or week_end_values(inventory, calendar, day)
    matched = (inv.join(broadcast_if_small(on_hand_values, VALUE_SET_LIMIT),
                        "inventory_on_hand_qty", "left_semi")
               .join(broadcast_if_small(on_order_values, VALUE_SET_LIMIT),
                     "inventory_on_order_qty", "left_semi"))
    return matched.select(
        *K,
        F.col("inventory_on_hand_qty").alias("eow_on_hand"),
        F.col("inventory_on_order_qty").alias("eow_on_order"),
    )


def weekly_fact(sales: DataFrame, inventory: DataFrame, calendar: DataFrame, day: str = WEEK_END_DAY,
                values: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The 17-column weekly sales and stock fact (see the module docstring).

    One row per match of the three parts on K; keys missing from any part
    drop out.  eow_stock_supply = eow_on_hand / total_sale_qty rounded to 2
    places (null for a zero quantity); potential_low_stock_impact =
    total_sale_amt - eow_on_hand when exactly one low-stock pair was
    counted, else 0.  ``values`` are the week-end quantities of the whole
    inventory where the arguments hold some weeks only.
    """
    ws = weekly_sales(sales, calendar)
    wi = weekly_inventory(inventory, sales, calendar)
    eow = eow_stock(inventory, calendar, day, values)
    joined = ws.join(wi, K).join(eow, K)
    return joined.select(
        *FACT_COLUMNS[:15],
        round_ratio("eow_on_hand", "total_sale_qty").alias("eow_stock_supply"),
        F.when(F.col("low_stock_flg") == 1,
               (F.col("total_sale_amt") - F.col("eow_on_hand")).cast(MONEY))
        .otherwise(F.lit(0).cast(MONEY)).alias("potential_low_stock_impact"),
    )


def closing_stock_per_week(inventory: DataFrame, calendar: DataFrame,
                           day: str = WEEK_END_DAY) -> DataFrame:
    """Closing stock of each store and product in each fiscal week.

    Among rows with non-null keys and on-hand quantity, the latest day of the
    week closes it; of several rows on that day the greatest on-hand, then
    the greatest on-order (nulls lowest) wins.  ``is_week_end`` tells whether
    the closing day is the calendar's week-end day; ``rows_in_week`` counts
    the distinct recorded days.
    """
    inv = (inventory
           .where(F.col("cal_dt").isNotNull() & F.col("store_key").isNotNull()
                  & F.col("prod_key").isNotNull() & F.col("inventory_on_hand_qty").isNotNull())
           .select("cal_dt", "store_key", "prod_key", "inventory_on_hand_qty",
                   "inventory_on_order_qty"))
    inv = with_calendar(inv, calendar, "cal_dt", "yr_wk_num", "day_of_wk_num")
    last = F.max(F.struct("cal_dt", "inventory_on_hand_qty", "inventory_on_order_qty",
                          F.trim("day_of_wk_num").alias("dow")))
    agg = inv.groupBy(*K).agg(last.alias("_c"), F.countDistinct("cal_dt").alias("rows_in_week"))
    return agg.select(
        *K,
        F.col("_c.cal_dt").alias("closing_dt"),
        F.col("_c.inventory_on_hand_qty").alias("on_hand"),
        F.col("_c.inventory_on_order_qty").alias("on_order"),
        F.coalesce(F.col("_c.dow") == day, F.lit(False)).alias("is_week_end"),
        "rows_in_week",
    )


def weekly_fact_one_row_per_key(sales: DataFrame, inventory: DataFrame,
                                calendar: DataFrame) -> DataFrame:
    """A weekly fact that is safe to sum: one row per K of ``weekly_sales`` with
    non-null keys, with the week's closing stock (null when no stock row)."""
    ws = weekly_sales(sales, calendar).where(
        F.col("store_key").isNotNull() & F.col("prod_key").isNotNull())
    closing = closing_stock_per_week(inventory, calendar).select(
        *K, F.col("on_hand").alias("eow_on_hand"), F.col("on_order").alias("eow_on_order"))
    out = ws.join(closing, K, "left")
    return out.select(
        *K, "total_sale_qty", "total_sale_amt", "avg_sale_price", "cost_of_wk",
        "eow_on_hand", "eow_on_order",
        round_ratio("eow_on_hand", "total_sale_qty").alias("eow_stock_supply"),
    )


def serving_view(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The weekly fact with store and product attributes, one row per fact row.

    Each dimension is first reduced to one row per key (any one version of a
    key supplies all its attributes), so the left joins never repeat a fact
    row; missing keys give null attributes.  Text is passed through as is.
    """
    store_attrs = (stores.where(F.col("store_key").isNotNull())
                   .groupBy("store_key")
                   .agg(F.min(F.struct("store_desc", "region", "market_name")).alias("_s"))
                   .select("store_key", "_s.*"))
    prod_attrs = (products.where(F.col("prod_key").isNotNull())
                  .groupBy("prod_key")
                  .agg(F.min(F.struct("prod_name", "brand_name", "category_name")).alias("_p"))
                  .select("prod_key", "_p.*"))
    out = fact.join(store_attrs, "store_key", "left").join(prod_attrs, "prod_key", "left")
    return out.select(*FACT_COLUMNS, "store_desc", "region", "market_name",
                      "prod_name", "brand_name", "category_name")


def fact_revenue_reconciliation(sales: DataFrame, inventory: DataFrame,
                                calendar: DataFrame) -> DataFrame:
    """Weekly revenue from raw lines, from ``weekly_sales`` and from the fact.

    The fact repeats weekly totals on each of a key's rows, so ``fact_amt``
    normally exceeds the other two; ``fact_rows`` against ``fact_keys``
    shows by how much.  A key has one fact row for each of its end-of-week stock
    rows, so these are counted instead of building the fact.
    """
    lines = with_calendar(sales.select("trans_dt", "sales_amt"), calendar, "trans_dt", "yr_wk_num")
    source = lines.groupBy("yr_wk_num").agg(F.sum("sales_amt").alias("source_amt"))
    sold = weekly_sales(sales, calendar).select(*K, "total_sale_amt")
    ws = sold.groupBy("yr_wk_num").agg(F.sum("total_sale_amt").alias("weekly_sales_amt"))
    repeats = eow_stock(inventory, calendar).groupBy(*K).agg(F.count(F.lit(1)).alias("_rows"))
    paired = weekly_inventory(inventory, sales, calendar).select(*K)
    fact = (sold.join(paired, K).join(repeats, K).groupBy("yr_wk_num")
            .agg(F.sum(F.col("total_sale_amt") * F.col("_rows")).alias("fact_amt"),
                 F.sum("_rows").alias("fact_rows"), F.count(F.lit(1)).alias("fact_keys")))
    out = join_null_safe(join_null_safe(ws, source, ["yr_wk_num"], "left"), fact, ["yr_wk_num"], "left")
    return out.select(
        "yr_wk_num",
        F.col("source_amt").cast(MONEY).alias("source_amt"),
        F.col("weekly_sales_amt").cast(MONEY).alias("weekly_sales_amt"),
        F.col("fact_amt").cast(MONEY).alias("fact_amt"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("fact_keys", F.lit(0)).cast("bigint").alias("fact_keys"),
    )
