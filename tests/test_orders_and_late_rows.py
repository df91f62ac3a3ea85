"""Proposed orders and late changes of the weekly fact, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.operators import late_rows, stock
from tests import frames

STOCK = ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "inventory_on_order_qty"]
LINES = ["trans_id", "trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt", "sales_cost"]


def test_orders_fill_up_to_two_weeks_of_demand(spark):
    sold = frames.sales(spark, ["trans_dt", "store_key", "prod_key", "sales_qty"], [
        ("2024-06-03", 1, 1, 30), ("2024-06-30", 1, 1, -1), ("2024-06-02", 1, 1, 99), ("2024-06-10", 1, 2, 28),
        ("2024-06-10", 1, 3, 5), ("2024-06-10", None, 1, 5), ("2024-06-11", 2, 1, -3)])
    held = frames.inventory(spark, STOCK, [
        ("2024-06-29", 1, 1, 2, None), ("2024-06-29", 1, 1, 2, 3), ("2024-06-30", 1, 1, None, 50),
        ("2024-07-01", 1, 1, 80, 0), ("2024-06-01", 1, 2, 14, None), ("2024-06-01", 2, 1, 1, 1)])
    got = {r["prod_key"]: r for r in stock.replenishment_orders(sold, held, dt.date(2024, 6, 30)).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["stock_dt"], got[1]["on_order"], got[1]["order_qty"]) == (dt.date(2024, 6, 29), Decimal(3), 10)
    assert (got[2]["days_left"], got[2]["order_qty"]) == (14.0, 0)


def test_late_lines_change_their_week(spark):
    calendar = frames.calendar(spark, "2024-01-01", 14)
    sold = frames.sales(spark, LINES, [(1, "2024-01-02", 1, 1, 2, 10, 1), (2, "2024-01-09", 1, 1, 2, 10, 1)])
    held = frames.inventory(spark, STOCK, [("2024-01-02", 1, 1, 5, 1), ("2024-01-07", 1, 1, 5, 1)])
    late = frames.sales(spark, LINES, [(3, "2024-01-03", 1, 1, 1, 7, 1)]).withColumn(
        "arrived_dt", F.lit(dt.date(2024, 1, 9)))
    none = held.limit(0).withColumn("arrived_dt", F.lit(None).cast("date"))
    got = late_rows.weekly_fact_late_lines(sold, held, late, none, calendar, [dt.date(2024, 1, 8), dt.date(2024, 1, 9)])
    # Both stock rows hold the quantity of the week's end, so the key has two fact rows.
    assert [tuple(r) for r in got.collect()] == [(dt.date(2024, 1, 9), 202401, 2, 2, 1, 0, Decimal(7), True)]
