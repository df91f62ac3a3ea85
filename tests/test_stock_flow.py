"""Stock movements and lost sales on rows worked out by hand."""

import datetime as dt
import random
from collections import defaultdict

from stockroom.operators import stock_flow
from tests import frames

STOCK = ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "waste_qty", "out_of_stock_flg"]
SALE = ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt"]


def test_steps_between_counts(spark):
    stock = frames.inventory(spark, STOCK, [
        ("2024-01-07", 1, 5, 10, 3, 0), ("2024-01-07", 1, 5, 8, 4, 0),  # a corrected row: the greatest quantities count
        ("2024-01-08", 1, 5, None, 1, 0),                                # waste of a day without a count
        ("2024-01-10", 1, 5, 4, None, 0),                                # 10 - 1 wasted - 3 sold = 6, so 2 are missing
        ("2024-01-12", 1, 5, 9, 0, 0),                                   # 4 + 1 returned = 5, so 4 were received
        ("2024-01-12", 1, None, 9, 0, 0), ("2024-01-09", 2, 5, 7, 7, 0)])  # a single count makes no step
    lines = frames.sales(spark, SALE, [
        ("2024-01-07", 1, 5, 50, 1), ("2024-01-08", 1, 5, 2, 1), ("2024-01-10", 1, 5, 1, 1), ("2024-01-11", 1, 5, -1, 1),
        ("2024-01-13", 1, 5, 50, 1), ("2024-01-12", 1, 5, None, 1)])
    days = frames.calendar(spark, "2024-01-07", 7)
    found = stock_flow.stock_movement_reconciliation(lines, stock, days.unionByName(days))  # a calendar given twice
    assert frames.as_tuples(found) == [(202401, 1, 2, -1, 2, 1, 4, 2)]


def test_movements_balance_on_random_rows(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2024, 1, 7) + dt.timedelta(days=rng.randrange(40))
    maybe = lambda n: None if rng.random() < 0.2 else n
    stock = [(day(), rng.randrange(2), rng.randrange(3), maybe(rng.randrange(50)), maybe(rng.randrange(4)), 0) for _ in range(150)]
    lines = [(maybe(day()), rng.randrange(3), maybe(rng.randrange(3)), maybe(rng.randrange(-3, 9)), 1) for _ in range(300)]
    found = stock_flow.stock_movement_reconciliation(
        frames.sales(spark, SALE, lines), frames.inventory(spark, STOCK, stock), frames.calendar(spark, "2024-01-07", 42)).collect()
    counts = defaultdict(dict)
    for date, store, product, on_hand, _, _ in stock:
        if on_hand is not None:
            counts[store, product][date] = max(on_hand, counts[store, product].get(date, 0))
    assert sum(r["steps"] for r in found) == sum(len(c) - 1 for c in counts.values())
    assert all(r["stock_change"] == r["received"] - r["missing"] - r["sold"] - r["wasted"] for r in found)
    assert sum(r["stock_change"] for r in found) == sum(c[max(c)] - c[min(c)] for c in counts.values())


def test_lost_sales_look_back_28_days_over_days_in_stock(spark):
    stock = frames.inventory(spark, STOCK, [
        ("2024-01-07", 1, 5, 1, 0, 0),    # 29 days before the stock-out: too early
        ("2024-01-08", 1, 5, 1, 0, 0),    # 28 days before: the first that counts
        ("2024-01-20", 1, 5, 1, 0, 0), ("2024-01-20", 1, 5, 1, 0, None),
        ("2024-02-01", 1, 5, 0, 0, 0), ("2024-02-01", 1, 5, 0, 0, 1),  # one row says out, so the day is out
        ("2024-02-02", 1, 5, 0, 0, None),                                # says neither
        ("2024-02-05", 1, 5, 0, 0, 1),
        ("2024-02-05", 1, 6, 0, 0, 1)])                                  # never in stock before
    lines = frames.sales(spark, SALE, [
        ("2024-01-07", 1, 5, 100, 900), ("2024-01-08", 1, 5, 4, 10), ("2024-01-08", 1, 5, 2, 20), ("2024-02-02", 1, 5, 50, 500),
        ("2024-02-05", 1, 5, 1, 40)])
    found = stock_flow.lost_sales_estimate(lines, stock, frames.calendar(spark, "2024-01-07", 35))
    rows = {r["yr_wk_num"]: tuple(r)[1:] for r in found.collect()}
    # 2024-02-01 expects the mean of three days; 2024-02-05 that of two, 3 units and 15 in revenue, which it exceeds.
    assert rows[202404][:3] == (1, 1, 0) and rows[202405][:3] == (1, 2, 1)
    assert abs(rows[202404][3] - 106 / 3) < 1e-9 and abs(rows[202404][4] - 930 / 3) < 1e-9
    assert rows[202405][3:] == (2.0, 0.0)
