"""Transfers between stores, reorder policies, month-end values, revenue causes and upload alerts on small rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from stockroom.operators import quality, stock, stock_flow, stock_policy, trends
from stockroom.sources import files
from tests import frames

AS_OF = dt.date(2024, 6, 30)
SALE = ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt"]
STOCK = ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "inventory_on_order_qty"]


def test_transfers_serve_largest_need_from_largest_surplus(spark):
    lines = frames.sales(spark, SALE, [
        ("2024-06-20", 1, 5, 40, 1), ("2024-06-20", 2, 5, 20, 1),           # 20 and 10 units needed
        ("2024-06-20", 3, 5, 3, 1), ("2024-06-20", 6, 5, -4, 1)])           # returns do not add to a surplus
    rows = frames.inventory(spark, STOCK, [
        ("2024-06-29", 1, 5, 0, 0), ("2024-06-29", 2, 5, 0, None),
        ("2024-06-29", 3, 5, "15.5", 0), ("2024-06-30", 4, 5, 12, 0),       # both spare 12: the lower store gives first
        ("2024-06-02", 5, 5, 99, 0),                                        # counted too long ago
        ("2024-06-03", 6, 5, 2, 0), ("2024-06-30", 7, 6, 50, 0)])
    found = stock_policy.stock_transfer_plan(lines, rows, AS_OF)
    assert frames.as_tuples(found) == [(5, 3, 1, 12), (5, 4, 1, 8), (5, 4, 2, 4), (5, 6, 2, 2)]


def test_transfers_move_all_that_can_be_moved(spark):
    rng = random.Random(2)
    lines = frames.sales(spark, SALE, [
        (AS_OF - dt.timedelta(rng.randrange(40)), rng.randrange(9), rng.randrange(12), rng.randrange(-2, 30), 1) for _ in range(250)])
    rows = frames.inventory(spark, STOCK, [
        (AS_OF - dt.timedelta(rng.randrange(20)), rng.randrange(9), rng.randrange(12), rng.randrange(40), rng.choice([None, 0, 3]))
        for _ in range(120)])
    need = {(r["prod_key"], r["store_key"]): r["order_qty"] for r in stock.replenishment_orders(lines, rows, AS_OF).collect()}
    sold = {(r["prod_key"], r["store_key"]): r["demand"] or 0 for r in stock.recent_demand(lines, AS_OF, 28).collect()}
    held = {(r["prod_key"], r["store_key"]): r["on_hand"] for r in stock.latest_stock(rows, AS_OF).collect()}
    expected = []
    for product in range(12):
        spare = {s: math.floor(q - max(sold.get((p, s), 0), 0)) for (p, s), q in held.items() if p == product and not need.get((p, s))}
        short = {s: n for (p, s), n in need.items() if p == product}
        givers, takers = (sorted(side, key=lambda s: (-side[s], s)) for side in (dict(spare), dict(short)))
        for taker in takers:
            for giver in givers:
                units = min(short[taker], spare[giver])
                if units > 0:
                    expected.append((product, giver, taker, units))
                    short[taker] -= units
                    spare[giver] -= units
    assert frames.as_tuples(stock_policy.stock_transfer_plan(lines, rows, AS_OF)) == sorted(expected) and expected


def replay_one(sold, first, last, cover):
    """One product in one store, day by day with fractions."""
    at = lambda day: max(sold.get(day, 0), 0)
    target = lambda day: Fraction(cover, 28) * sum(at(day - dt.timedelta(k)) for k in range(28))
    day = min(sold) + dt.timedelta(28)
    stock_now, coming, out = target(day - dt.timedelta(1)), {}, [0, 0, 0, 0, 0]
    while day <= last:
        stock_now += coming.pop(day, 0)
        gone = min(stock_now, at(day))
        stock_now -= gone
        new = max(0, math.ceil(target(day) - stock_now - sum(coming.values())))
        coming[day + dt.timedelta(3)] = new
        for i, value in enumerate((1, at(day), at(day) - gone, new, stock_now)):
            out[i] += value
        day += dt.timedelta(1)
    return out


def test_policies_equal_a_replay_of_single_series(spark, monkeypatch):
    monkeypatch.setattr(stock_policy, "SERIES_AT_ONCE", 3)
    rng = random.Random(7)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 4, 9)
    lines = [(first + dt.timedelta(rng.randrange(-3, 103)), rng.randrange(3), rng.randrange(5), rng.choice([None, -2, 1, 2, "3.25", 9]), 1)
             for _ in range(600)] + [(last, 8, 1, 5, 1), (None, 1, 1, 5, 1), (first, None, 1, 5, 1)]
    sold = defaultdict(lambda: defaultdict(Fraction))
    for day, store, product, qty, _ in lines:
        if day and store is not None and first <= day <= last:
            sold[store, product][day] += Fraction(qty or 0)
    expected = defaultdict(lambda: [0] * 5)
    for (store, _), series in sold.items():
        for cover in (7, 14, 28):
            for i, value in enumerate(replay_one(series, first, last, cover)):
                expected[cover, store][i] += value
    expected = {key: sums for key, sums in expected.items() if sums[0]}
    found = {(r["cover"], r["store_key"]): r for r in stock_policy.reorder_policy_replay(
        frames.sales(spark, SALE, lines), first, last).collect()}
    assert found.keys() == expected.keys() and len(found) == 9
    for key, (days, demand, lost, ordered, held) in expected.items():
        row = found[key]
        assert (row["days"], Fraction(row["demand_units"]), row["ordered_units"]) == (days, demand, ordered)
        assert row["lost_units"] == pytest.approx(float(lost)) and row["mean_stock"] == pytest.approx(float(held / days))


def test_month_end_value_uses_costs_known_by_then(spark):
    days = frames.calendar(spark, "2024-01-07", 7).unionByName(
        frames.calendar(spark, "2024-02-04", 7, first_week=202501))  # two fiscal months
    rows = frames.inventory(spark, STOCK, [
        ("2024-01-08", 1, 5, 90, 0), ("2024-01-12", 1, 5, 10, 0), ("2024-01-12", 1, 5, 8, 0), ("2024-01-13", 1, 5, None, 0),
        ("2024-01-09", 1, 6, 4, 0), ("2024-02-05", 1, 6, 2, 0), ("2024-01-20", 1, 7, 1, 0), ("2024-01-09", None, 6, 4, 0)])
    lines = frames.sales(spark, ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_cost"], [
        ("2024-01-01", 1, 5, 1, 100), ("2024-01-10", 1, 5, 2, 5), ("2024-01-10", 2, 5, 2, 7), ("2024-01-13", 1, 5, -1, 50),
        ("2024-01-13", 1, 5, 1, None), ("2024-01-14", 1, 5, 1, 900), ("2024-01-14", 2, 6, 4, 6)])
    found = stock_flow.month_end_stock_value(lines, rows, days)
    # Product 5 costs 12 / 4; product 6 is first sold after the first month.
    assert frames.as_tuples(found) == [(202401, 1, 2, 14, 30.0, 1), (202501, 1, 1, 2, 3.0, 0)]


def test_effects_explain_the_change_in_revenue(spark):
    days = frames.calendar(spark, "2024-01-07", 7).unionByName(frames.calendar(spark, "2025-01-05", 7, first_week=202501))
    lines = frames.sales(spark, SALE, [
        ("2024-01-07", 1, 1, 4, 40), ("2025-01-05", 1, 1, 5, 60),                  # 10 by volume, 10 by price
        ("2024-01-08", 1, 2, 1, 7), ("2025-01-06", 1, 3, 1, 9),                    # dropped and new
        ("2024-01-08", 1, 4, -1, -5), ("2025-01-06", 1, 4, 2, 8),                  # returns only, a year before
        ("2025-01-07", 1, 9, None, None), ("2025-01-07", 1, None, 1, 99), ("2026-01-01", 1, 1, 1, 99)])
    goods = frames.products(spark, ["prod_key", "category_name"], [(1, "a"), (1, "b"), (2, "a"), (3, "a"), (4, "a")])
    found = trends.revenue_change_bridge(lines, days.unionByName(days), goods)
    assert frames.as_tuples(found) == [
        (2025, 1, None, 0, 0, 0, 0, 0.0, 0.0, 0), (2025, 1, "a", 77, 42, 9, -7, 10.0, 10.0, 13)]


def test_alerts_compare_with_the_same_weekday(spark):
    start = dt.date(2024, 1, 7)
    week = lambda n: start + dt.timedelta(7 * n)
    # Revenue of eight weeks: the median is 10.
    history = [(week(n), 1, 5, 1, amount) for n, amount in enumerate([10, 10, 10, 10, 10, 900, 0, 1])]
    lines = frames.sales(spark, SALE, [*history, (week(8), 1, 5, 1, "4.99"), (week(9), 1, 5, 1, 5), (week(10), 1, 5, 1, "20.01"),
                                       (week(12), 1, 5, 1, None), (week(8), 2, 5, 1, 10)])
    found = quality.store_upload_alerts(lines, frames.calendar(spark, "2024-01-07", 100))
    rows = {r["cal_dt"]: (r["alert"], r["lines"], r["usual"]) for r in found.collect()}
    assert rows == {
        week(8): ("low", 1, 10.0),        # 4.99 is below half of 10
        week(10): ("high", 1, 7.5),       # 0 1 4.99 5 10 10 10 900
        week(11): ("missing", 0, 7.5),    # 0 1 4.99 5 10 10 20.01 900
        week(12): ("low", 1, 4.995),      # 0 0 1 4.99 5 10 20.01 900; lines without an amount bring nothing
        week(13): ("missing", 0, 2.995),  # 0 0 0 1 4.99 5 20.01 900
        week(14): ("missing", 0, 0.5),    # 0 0 0 0 1 4.99 5 20.01
    }
