"""Weeks of the fact that change from one day to the next, and the late rows behind them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.joins import broadcast_if_small, with_calendar
from stockroom.functions.numeric import MONEY
from stockroom.operators.stock import DAY_KEY, PAIR, distinct_days
from stockroom.operators.weekly import FACT_COLUMNS, WEEK_END_DAY, weekly_fact
from stockroom.session import saved


def known_rows(table: DataFrame, late: DataFrame, date_col: str, dated: dt.date, arrived: dt.date) -> DataFrame:
    """Rows dated up to ``dated``, with those of ``late`` that had come in by ``arrived``."""
    in_time = table.where(F.col(date_col) <= F.lit(dated))
    came_late = late.where((F.col(date_col) <= F.lit(dated)) & (F.col("arrived_dt") <= F.lit(arrived)))
    return in_time.unionByName(came_late.select(*table.columns))


def changed_weeks(newer: DataFrame, older: DataFrame) -> DataFrame:
    """(yr_wk_num, rows_added, rows_removed) of weeks whose fact rows differ, copies counted."""
    both = newer.withColumn("_n", F.lit(1)).unionByName(older.withColumn("_n", F.lit(-1)))
    rows = both.groupBy(*FACT_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return rows.groupBy("yr_wk_num").agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed"))


@dataclass
class States:
    """What was known at several points in time, each knowing all that the one before it knew.

    A point is a pair of dates: rows dated up to the one that had come in by the other.
    """

    points: list[tuple[dt.date, dt.date]]

    def of(self, date: Column, arrived: Column) -> Column:
        """The numbers of all points at which a row was known; ``arrived`` is null for rows in time."""
        all_ = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(a).alias("dated"), F.lit(b).alias("arrived"))
                         for i, (a, b) in enumerate(self.points)])
        known = F.filter(all_, lambda p: (date <= p["dated"]) & (arrived.isNull() | (arrived <= p["arrived"])))
        return F.transform(known, lambda p: p["i"])

    def rows(self, table: DataFrame, late: DataFrame, date_col: str) -> DataFrame:
        """All rows known at some point, with those points as ``known``."""
        both = table.withColumn("arrived_dt", F.lit(None).cast("date")).unionByName(late.select(*table.columns, "arrived_dt"))
        last = max(dated for dated, _ in self.points)
        return both.where(F.col(date_col) <= F.lit(last)).withColumn(
            "known", self.of(F.col(date_col), F.col("arrived_dt"))).where("size(known) > 0").drop("arrived_dt")

    def apart(self, rows: DataFrame) -> DataFrame:
        """Each row once for every point, under a product key that tells points apart."""
        return rows.withColumn("_at", F.explode("known")).withColumn(
            "prod_key", F.col("prod_key") * len(self.points) + F.col("_at")).drop("known", "_at")

    def together(self, fact: DataFrame) -> DataFrame:
        """``fact`` with its own product keys again and the point as ``state``."""
        state = F.pmod("prod_key", F.lit(len(self.points)))
        return fact.withColumn("state", state).withColumn(
            "prod_key", F.call_function("div", F.col("prod_key") - F.col("state"), F.lit(len(self.points))))


def facts_at(states: States, sales: DataFrame, stock: DataFrame, calendar: DataFrame) -> DataFrame:
    """The weekly fact at each point, with ``state``, of all its keys that may differ between them.

    These are the weeks, stores and products of rows that came in after the first point, and
    of rows with a stock quantity that was only then seen on a week-end day.  All other fact
    rows are the same at each point, so their sales and stock are left out.
    """
    first = F.element_at("known", 1)
    week_ends = calendar.where(F.col("day_of_wk_num") == WEEK_END_DAY)
    quantities = ("inventory_on_hand_qty", "inventory_on_order_qty")
    on_week_end = with_calendar(stock.select("cal_dt", *quantities, first.alias("since")), week_ends, "cal_dt")
    since = {c: saved(on_week_end.where(F.col(c).isNotNull()).groupBy(c).agg(F.min("since").alias("since")), "week-end-values")
             for c in quantities}
    days = [rows.where(first > 0).select(F.col(c).alias("cal_dt"), *PAIR) for rows, c in ((sales, "trans_dt"), (stock, "cal_dt"))]
    days += [stock.join(values.where("since > 0").select(c), c, "left_semi").select(*DAY_KEY) for c, values in since.items()]
    found = saved(with_calendar(reduce(DataFrame.unionByName, days).distinct(), calendar, "cal_dt", "yr_wk_num")
                  .select("yr_wk_num", *PAIR).distinct(), "changing-keys")
    # At most one number for each week of the calendar, and seven days.
    weeks = [r[0] for r in found.where("yr_wk_num is not null").select("yr_wk_num").distinct().collect()]
    part = calendar.where(F.col("yr_wk_num").isin(weeks))
    in_part = [r[0] for r in part.select("cal_dt").distinct().collect()]
    whole_weeks = broadcast_if_small(saved(found.join(distinct_days(part, "yr_wk_num"), "yr_wk_num").select(*DAY_KEY).distinct(),
                                           "changing-days"))

    def changing(rows: DataFrame, date_col: str) -> DataFrame:
        same_day = whole_weeks.withColumnRenamed("cal_dt", date_col)
        return states.apart(rows.where(F.col(date_col).isin(in_part)).join(same_day, [date_col, *PAIR], "left_semi"))

    fact = states.together(weekly_fact(
        changing(sales, "trans_dt"), changing(stock, "cal_dt"), part, values=tuple(since[c].select(c) for c in quantities)))
    # A stock row counts from the point at which both of its quantities are week-end ones.
    for c, name in zip(quantities, ("eow_on_hand", "eow_on_order")):
        fact = fact.join(since[c].withColumnRenamed(c, name), name).where("since <= state").drop("since")
    return saved(fact.select("state", *FACT_COLUMNS), "known-facts")


def weekly_fact_late_lines(sales: DataFrame, inventory: DataFrame, late_sales: DataFrame, late_inventory: DataFrame,
                           calendar: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """One row for each of ``dates`` and each week whose fact differs from the day before.

    Beside the fact rows added and removed stand the late sales lines and stock rows
    of the week that arrived on the date.  ``through_late`` tells whether the week
    also changes when nothing dated on the date itself counts.  Only fact rows that may have
    changed are computed, for all dates at once.
    """
    day = dt.timedelta(days=1)
    states = States(sorted({point for d in dates for point in ((d - day, d - day), (d - day, d), (d, d))}))
    facts = facts_at(states, states.rows(sales, late_sales, "trans_dt"), states.rows(inventory, late_inventory, "cal_dt"), calendar)

    def fact(dated: dt.date, arrived: dt.date) -> DataFrame:
        return facts.where(F.col("state") == states.points.index((dated, arrived))).drop("state")

    days = distinct_days(calendar, "yr_wk_num")

    def compare(as_of: dt.date) -> DataFrame:
        before = as_of - dt.timedelta(days=1)
        old = fact(before, before)
        by_late = changed_weeks(fact(before, as_of), old).select("yr_wk_num", F.lit(True).alias("through_late"))
        arrived = lambda late, date_col: late.where(
            (F.col("arrived_dt") == F.lit(as_of)) & (F.col(date_col) < F.lit(as_of))).withColumn(
            "cal_dt", F.col(date_col)).join(days, "cal_dt").groupBy("yr_wk_num")
        lines = arrived(late_sales, "trans_dt").agg(
            F.count(F.lit(1)).alias("late_sales_lines"), F.sum("sales_amt").alias("late_sales_amt"))
        stock = arrived(late_inventory, "cal_dt").agg(F.count(F.lit(1)).alias("late_stock_rows"))
        weeks = changed_weeks(fact(as_of, as_of), old)
        for part in (lines, stock, by_late):
            weeks = weeks.join(part, "yr_wk_num", "left")
        return weeks.select(
            F.lit(as_of).alias("as_of"), "yr_wk_num", "rows_added", "rows_removed",
            F.coalesce("late_sales_lines", F.lit(0)).cast("long").alias("late_sales_lines"),
            F.coalesce("late_stock_rows", F.lit(0)).cast("long").alias("late_stock_rows"),
            F.coalesce("late_sales_amt", F.lit(0)).cast(MONEY).alias("late_sales_amt"),
            F.coalesce("through_late", F.lit(False)).alias("through_late"))

    return reduce(DataFrame.unionByName, map(compare, dates))
