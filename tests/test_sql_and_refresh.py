"""Spark SQL over registered views, and refresh on arrival with hand-made batches."""

import datetime as dt
import os

from stockroom.operators import weekly
from stockroom.sources import files
from stockroom.sources.tables import sql_over_views
from tests import frames
from tests.test_weekly_golden import INV_COLS, INV_ROWS, SALES_COLS, SALES_ROWS

WEEKLY_SALES_SPARK_SQL = """
WITH lines AS (
    SELECT c.yr_wk_num, s.store_key, s.prod_key, s.sales_qty, s.sales_amt, s.sales_cost
    FROM sales s JOIN calendar c ON s.trans_dt = c.cal_dt
)
SELECT yr_wk_num, store_key, prod_key, sum(sales_qty) AS total_sale_qty,
       sum(sales_amt) AS total_sale_amt, sum(sales_cost) AS cost_of_wk
FROM lines GROUP BY yr_wk_num, store_key, prod_key
"""


def _golden(spark):
    return (frames.sales(spark, SALES_COLS, SALES_ROWS), frames.inventory(spark, INV_COLS, INV_ROWS),
            frames.calendar(spark, "2024-01-01", 14))


def test_sql_over_views_matches_dataframe_operator(spark):
    sales, _, cal = _golden(spark)
    got = sql_over_views(spark, {"sales": sales, "calendar": cal}, WEEKLY_SALES_SPARK_SQL)
    want = weekly.weekly_sales(sales, cal).drop("avg_sale_price")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
