"""Decisions on stock: moving surplus between stores, and trying reorder policies on past sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.numeric import MONEY
from stockroom.operators.stock import PAIR, latest_stock, recent_demand, replenishment_orders

# Days of sales from which demand is taken, and days from an order to its arrival.
DEMAND_DAYS = 28
LEAD_DAYS = 3
SERIES_AT_ONCE = 2_000


def stock_transfer_plan(sales: DataFrame, inventory: DataFrame, as_of: dt.date, window_days: int = DEMAND_DAYS) -> DataFrame:
    """Units of each product to move from stores with a surplus to stores that would order it.

    A store needs what ``replenishment_orders`` proposes for it.  Its surplus is the stock
    beyond the demand of ``window_days``, in whole units; a store whose last stock row is
    older than that has none.  The largest needs are served first, from the largest surpluses.

    Needs and surpluses of a product are laid end to end along one line each.  Where a
    need and a surplus cover the same stretch, that many units move between the two.
    """
    orders = replenishment_orders(sales, inventory, as_of, window_days).select(*PAIR, F.col("order_qty").alias("need"))
    oldest = as_of - dt.timedelta(days=window_days - 1)
    spare = F.floor(F.col("on_hand") - F.greatest(F.coalesce("demand", F.lit(0)), F.lit(0))).cast("long")
    stores = (latest_stock(inventory, as_of).join(recent_demand(sales, as_of, window_days), PAIR, "left")
              .join(orders, PAIR, "left").select(
                  *PAIR, F.coalesce("need", F.lit(0)).alias("need"),
                  F.when(F.col("stock_dt") >= F.lit(oldest), spare).otherwise(0).alias("spare")))
    gives = F.col("need") == 0
    sides = stores.select(*PAIR, gives.alias("gives"), F.when(gives, F.col("spare")).otherwise(F.col("need")).alias("units")).where("units > 0")
    in_turn = Window.partitionBy("prod_key", "gives").orderBy(F.desc("units"), "store_key")
    ends = sides.withColumn("end", F.sum("units").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    line = Window.partitionBy("prod_key").orderBy("end", "gives")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    covers = lambda side: F.first(F.when(side, F.col("store_key")), ignorenulls=True).over(ahead)
    return ends.select(
        "prod_key", covers(F.col("gives")).alias("from_store"), covers(~F.col("gives")).alias("to_store"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).alias("units"),
    ).where("units > 0 and from_store is not null and to_store is not null")


def _replay(demand: np.ndarray, start: np.ndarray, cover: int) -> tuple[np.ndarray, ...]:
    """(days, demand, lost, ordered, stock) of each series, summed over its replayed days.

    ``demand`` has a row for each series and a column for each day, in hundredths of a unit.
    All quantities are kept in hundredths over DEMAND_DAYS, in which targets are whole numbers.
    """
    unit = 100 * DEMAND_DAYS
    sums = np.cumsum(np.pad(demand, ((0, 0), (DEMAND_DAYS, 0))), axis=1)
    target = cover * (sums[:, DEMAND_DAYS:] - sums[:, :-DEMAND_DAYS])
    n, days = demand.shape
    stock = np.zeros(n, dtype=np.int64)
    orders = np.zeros((n, days + LEAD_DAYS), dtype=np.int64)  # by day of arrival
    coming = np.zeros(n, dtype=np.int64)
    lost, ordered, held = (np.zeros(n, dtype=np.int64) for _ in range(3))
    for day in range(days):
        runs = day >= start
        stock = np.where(day == start, target[:, day - 1], stock) + orders[:, day]
        coming -= orders[:, day]
        wanted = np.where(runs, demand[:, day] * DEMAND_DAYS, 0)
        sold = np.minimum(stock, wanted)
        stock = stock - sold
        short = np.where(runs, np.maximum(target[:, day] - stock - coming, 0), 0)
        new = -(-short // unit) * unit
        orders[:, day + LEAD_DAYS] = new
        coming += new
        lost += wanted - sold
        ordered += new // unit
        held += np.where(runs, stock, 0)
    replayed = np.arange(days) >= start[:, None]
    return replayed.sum(axis=1), (demand * replayed).sum(axis=1), lost, ordered, held


def reorder_policy_replay(sales: DataFrame, first: dt.date, last: dt.date, covers: Sequence[int] = (7, 14, 28)) -> DataFrame:
    """What each store would have lost and held from ``first`` to ``last`` had it ordered by a policy.

    A policy keeps stock and open orders at ``cover`` days of recent demand: each evening the
    shortfall is ordered in whole units, and arrives LEAD_DAYS later.  A product is replayed
    in a store from DEMAND_DAYS after its first sale there, with the target as opening stock.
    Days with more returns than sales have no demand.

    The series of a store and product is one short array, and tasks step through the days
    of many series at once.
    """
    lines = sales.where(F.col("trans_dt").between(F.lit(first), F.lit(last)) & F.col("store_key").isNotNull()
                        & F.col("prod_key").isNotNull())
    sold = F.greatest(F.coalesce(F.sum("sales_qty"), F.lit(0)), F.lit(0))
    daily = lines.groupBy(*PAIR, F.datediff("trans_dt", F.lit(first)).alias("day")).agg((100 * sold).cast("long").alias("sold"))
    series = daily.groupBy(*PAIR).agg(F.sort_array(F.collect_list(F.struct("day", "sold"))).alias("_days")).select(
        "store_key", F.col("_days.day").alias("day"), F.col("_days.sold").alias("sold"))
    length = (last - first).days + 1

    def replay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), SERIES_AT_ONCE):
                part = frame.iloc[at:at + SERIES_AT_ONCE]
                demand = np.zeros((len(part), length), dtype=np.int64)
                rows = np.repeat(np.arange(len(part)), part["day"].map(len))
                demand[rows, np.concatenate(part["day"].to_numpy())] = np.concatenate(part["sold"].to_numpy())
                start = part["day"].map(lambda days: days[0]).to_numpy() + DEMAND_DAYS
                for cover in covers:
                    sums = dict(zip(("days", "demand", "lost", "ordered", "held"), _replay(demand, start, cover)))
                    yield pd.DataFrame({"cover": cover, "store_key": part["store_key"].to_numpy(), **sums}).groupby(
                        ["cover", "store_key"], as_index=False).sum()

    parts = series.mapInPandas(replay, "cover long, store_key long, days long, demand long, lost long, ordered long, held long")
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    unit = 100.0 * DEMAND_DAYS
    return parts.groupBy("cover", "store_key").agg(
        F.sum("days").alias("days"), (total("demand") / 100).cast(MONEY).alias("demand_units"),
        (total("lost").cast("double") / unit).alias("lost_units"), F.sum("ordered").alias("ordered_units"),
        (total("held").cast("double") / unit / F.sum("days")).alias("mean_stock")).where("days > 0")
