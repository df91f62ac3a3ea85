"""Weekly revenue of raw lines, weekly sales and the fact on rows worked out by hand."""

from stockroom.operators import weekly
from tests import frames


def test_fact_revenue_counts_a_key_once_for_each_week_end_row(spark):
    calendar = frames.calendar(spark, "2024-01-07", 14)
    sales = frames.sales(spark, ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt"], [
        ("2024-01-08", 1, 5, 1, 10), ("2024-01-09", 1, 5, 1, 5),   # paired with stock rows on the 8th
        ("2024-01-08", 1, 6, 1, 7),                                # no stock row
        ("2024-01-08", None, 5, 1, 3), ("2024-01-15", 1, 5, 1, 2), # no store; a week without fact rows
        ("2024-03-01", 1, 5, 1, 99)])                              # not in the calendar
    stock = frames.inventory(spark, ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "inventory_on_order_qty"], [
        ("2024-01-13", 1, 5, 4, 0), ("2024-01-08", 1, 5, 4, 0), ("2024-01-08", 1, 5, 9, 0),  # 9 is on no week-end row
        ("2024-01-10", 1, 5, 4, 0)])
    found = weekly.fact_revenue_reconciliation(sales, stock, calendar)
    assert found.columns == ["yr_wk_num", "source_amt", "weekly_sales_amt", "fact_amt", "fact_rows", "fact_keys"]
    assert frames.as_tuples(found) == [(202401, 25, 25, 45, 3, 1), (202402, 2, 2, None, 0, 0)]
    fact = weekly.weekly_fact(sales, stock, calendar)
    assert frames.as_tuples(fact, ["yr_wk_num", "store_key", "prod_key", "total_sale_amt"]) == [(202401, 1, 5, 15)] * 3
