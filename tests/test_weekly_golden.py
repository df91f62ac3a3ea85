"""Hand-worked weekly fact over a two-week calendar."""

from decimal import Decimal

from stockroom.operators import weekly
from tests import frames

# Sales and stock rows made up for the test; the expected fact was worked out by hand.
SALES_COLS = ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt", "sales_cost"]
SALES_ROWS = [
    ("2024-01-07", 1, 10, 4, 10, 6),
    ("2024-01-02", 1, 11, 5, 50, 30),
    ("2024-01-03", 1, 12, 1, 7, 4),
    ("2024-01-03", 1, 12, 2, 14, 8),
    ("2024-01-07", 1, 13, 2, 8, 5),
    ("2024-01-07", 1, 13, -2, -8, -5),
    ("2024-01-14", 1, 14, 2, "2.01", 1),
    ("2024-01-04", 1, 15, 1, 3, 2),
    ("2024-01-07", 1, 16, 1, 3, 2),
    ("2024-01-15", 1, 17, 1, 3, 2),
    ("2024-01-07", 2, 18, None, None, None),
]
INV_COLS = ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty",
            "inventory_on_order_qty", "out_of_stock_flg"]
INV_ROWS = [
    ("2024-01-01", 1, 10, 0, 5, 1),
    ("2024-01-02", 1, 10, 20, 99, 0),
    ("2024-01-07", 1, 10, 20, 5, 0),
    ("2024-01-02", 1, 11, 3, 5, 0),
    ("2024-01-07", 1, 11, 3, 8, 0),
    ("2024-01-03", 1, 12, 0, 9, 1),
    ("2024-01-07", 1, 12, 6, 8, 0),
    ("2024-01-07", 1, 13, 10, 5, 0),
    ("2024-01-13", 1, 14, 2, 5, 0),
    ("2024-01-14", 1, 14, 2, 5, 0),
    ("2024-01-07", 1, 15, 20, 5, 0),
    ("2024-01-07", 1, 16, 20, None, 0),
    ("2024-01-15", 1, 17, 20, 5, 0),
    ("2024-01-07", 2, 18, 6, 5, None),
]

D = Decimal
EXPECTED = [
    (202401, 1, 10, D("4.00"), D("10.00"), D("2.50"), D("6.00"), 1.0, 0, 0, 0, D("0.00"), 0, D("20.00"), D("5.00"), D("5.00"), D("0.00")),
    (202401, 1, 11, D("5.00"), D("50.00"), D("10.00"), D("30.00"), 1.0, 0, 1, 1, D("0.00"), 0, D("3.00"), D("5.00"), D("0.60"), D("47.00")),
    (202401, 1, 11, D("5.00"), D("50.00"), D("10.00"), D("30.00"), 1.0, 0, 1, 1, D("0.00"), 0, D("3.00"), D("8.00"), D("0.60"), D("47.00")),
    (202401, 1, 12, D("3.00"), D("21.00"), D("7.00"), D("12.00"), 0.7142857142857143, 2, 2, 4, D("21.00"), 2, D("6.00"), D("8.00"), D("2.00"), D("0.00")),
    (202401, 1, 13, D("0.00"), D("0.00"), None, D("0.00"), 1.0, 0, 0, 0, D("0.00"), 0, D("10.00"), D("5.00"), None, D("0.00")),
    (202402, 1, 14, D("2.00"), D("2.01"), D("1.01"), D("1.00"), 1.0, 0, 0, 0, D("0.00"), 0, D("2.00"), D("5.00"), D("1.00"), D("0.00")),
    (202402, 1, 14, D("2.00"), D("2.01"), D("1.01"), D("1.00"), 1.0, 0, 0, 0, D("0.00"), 0, D("2.00"), D("5.00"), D("1.00"), D("0.00")),
    (202401, 2, 18, None, None, None, None, None, None, 0, None, D("0.00"), None, D("6.00"), D("5.00"), None, D("0.00")),
]


def _inputs(spark):
    return (frames.sales(spark, SALES_COLS, SALES_ROWS),
            frames.inventory(spark, INV_COLS, INV_ROWS),
            frames.calendar(spark, "2024-01-01", 14))


def test_golden_weekly_fact(spark):
    sales, inv, cal = _inputs(spark)
    out = weekly.weekly_fact(sales, inv, cal)
    assert out.columns == weekly.FACT_COLUMNS
    assert frames.as_tuples(out) == frames.as_tuples(spark.createDataFrame(EXPECTED, out.schema))


def test_fact_schema_types(spark):
    sales, inv, cal = _inputs(spark)
    types = {f.name: f.dataType.simpleString() for f in weekly.weekly_fact(sales, inv, cal).schema}
    assert types["yr_wk_num"] == "bigint"
    assert types["prcnt_store_in_stock"] == "double"
    assert types["low_stock_flg"] == "bigint"
    for c in ("total_sale_qty", "avg_sale_price", "no_stock_impact", "eow_stock_supply",
              "potential_low_stock_impact"):
        assert types[c] == "decimal(38,2)"


def test_in_stock_fraction_goes_negative(spark):
    rows = [r for r in SALES_ROWS if r[2] != 12] + [("2024-01-03", 1, 12, 1, 1, 1)] * 8
    sales = frames.sales(spark, SALES_COLS, rows)
    _, inv, cal = _inputs(spark)
    out = weekly.weekly_inventory(inv, sales, cal).where("prod_key = 12").collect()
    assert out[0]["prcnt_store_in_stock"] == -1 / 7


def test_rounding_is_exact(spark):
    # 20100.01 / 20000.01 = 1.004999... must round to 1.00, not 1.01.
    sales = frames.sales(spark, SALES_COLS, [("2024-01-02", 1, 1, "20000.01", "20100.01", 1)])
    cal = frames.calendar(spark, "2024-01-01", 7)
    row = weekly.weekly_sales(sales, cal).collect()[0]
    assert row["avg_sale_price"] == Decimal("1.00")


def test_week_end_quantities_come_from_one_pass(spark, monkeypatch):
    _, inv, cal = _inputs(spark)
    passes, checkpoint = [], type(inv).checkpoint
    monkeypatch.setattr(type(inv), "checkpoint", lambda df, *args: (passes.append(df), checkpoint(df, *args))[1])
    on_hand, on_order = weekly.week_end_values(inv, cal)
    assert len(passes) == 1
    assert frames.as_tuples(on_hand) == [(D(n),) for n in (2, 3, 6, 10, 20)]
    assert frames.as_tuples(on_order) == [(D(n),) for n in (5, 8)]
    assert on_hand.columns == ["inventory_on_hand_qty"] and on_order.columns == ["inventory_on_order_qty"]
