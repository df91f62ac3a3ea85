"""Edge rules of the audits and reports, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from stockroom import schemas
from stockroom.operators import dimensions, quality, stock, trends
from tests import frames


def _cal(spark, rows):
    # (cal_dt, day_of_wk_num, yr_wk_num)
    full = [(dt.date.fromisoformat(d), "F", dow, "x", 2024, 1, wk, 1, 202401, 1, 20241) for d, dow, wk in rows]
    return spark.createDataFrame(full, schemas.CALENDAR)


def test_calendar_weeks_overlap_and_shape(spark):
    good = [(f"2024-01-{d:02d}", str(d - 7), 202402) for d in range(7, 14)]
    overlap = [(f"2024-01-{d:02d}", str(d - 12), 202403) for d in range(12, 19)]
    short = [(f"2024-02-{d:02d}", str(d - 1), 202405) for d in range(1, 7)]
    early_end = [(f"2024-03-{d:02d}", "6" if d == 3 else "1", 202409) for d in range(1, 8)]
    out = {r["yr_wk_num"]: r for r in quality.calendar_validation(_cal(spark, good + overlap + short + early_end)).collect()}
    assert not out[202402]["is_valid"] and not out[202403]["is_valid"]
    assert out[202405]["day_rows"] == 6 and not out[202405]["is_valid"]
    assert out[202409]["week_end_rows"] == 1 and not out[202409]["is_valid"]
    ok = [(f"2024-04-{d:02d}", str(d - 1), 202414) for d in range(1, 8)]
    assert quality.calendar_validation(_cal(spark, ok)).first()["is_valid"]


def test_price_changes(spark):
    cols = ["prod_key", "trans_dt", "sales_qty", "sales_price"]
    rows = [(1, "2024-01-01", 1, "0"), (1, "2024-01-02", 1, "2"), (1, "2024-01-02", 1, "1.5"),
            (1, "2024-01-03", 1, "2"), (1, "2024-01-04", -1, "9"), (1, "2024-01-05", 1, "3"),
            (2, "2024-01-01", 1, None), (2, "2024-01-02", 1, "4")]
    out = [(r["change_dt"].isoformat(), r["old_price"], r["new_price"], r["pct_change"])
           for r in trends.price_change_detection(frames.sales(spark, cols, rows)).orderBy("prod_key", "change_dt").collect()]
    assert out == [("2024-01-02", Decimal("0.00"), Decimal("2.00"), None),
                   ("2024-01-05", Decimal("2.00"), Decimal("3.00"), 0.5)]


def test_time_validation_and_amount_tolerance(spark):
    cols = ["store_key", "trans_time", "sales_qty", "sales_price", "sales_amt", "discount"]
    rows = [(1, 0, 2, "1.00", "2.00", None), (1, 235959, 2, "1.00", "1.99", None),
            (1, -5, 2, "1.00", "1.98", None), (1, 240000, 1, "1.00", "0.50", "0.50"),
            (1, 126000, 1, "1.00", "0.49", "0.50"), (1, None, 1, None, "1.00", None)]
    sales = frames.sales(spark, cols, rows)
    v = quality.trans_time_validation(sales).first()
    assert (v["lines"], v["null_times"], v["invalid_times"], v["earliest"], v["latest"]) == (6, 1, 3, 0, 235959)
    flagged = sorted(r["sales_amt"] for r in quality.sales_amount_consistency(sales).collect())
    assert flagged == [Decimal("1.98")]


def test_streaks_break_on_gaps_and_ignore_repeats(spark):
    cols = ["cal_dt", "store_key", "prod_key", "out_of_stock_flg"]
    rows = [("2024-01-01", 1, 1, 1), ("2024-01-02", 1, 1, 1), ("2024-01-02", 1, 1, 1),
            ("2024-01-03", 1, 1, 0), ("2024-01-03", 1, 1, 1), ("2024-01-05", 1, 1, 1),
            ("2024-01-06", 1, 1, None), ("2024-01-07", 1, 1, 1), (None, 1, 1, 1)]
    out = sorted((r["start_dt"].isoformat(), r["days"])
                 for r in stock.out_of_stock_streaks(frames.inventory(spark, cols, rows)).collect())
    assert out == [("2024-01-01", 3), ("2024-01-05", 1), ("2024-01-07", 1)]


def test_store_version_choice(spark):
    cols = ["store_key", "store_num", "store_desc", "region", "store_size", "postal_zip_cd"]
    rows = [(1, " S1 ", "B", " east ", "100", "12345678901"), (1, "S1", "A", "EAST", "100", "1"),
            (1, "S1", "Z", "x", None, "1"), (2, "S2", "C", "west", None, "1"), (None, "S", "D", "n", "5", "1")]
    out = {r["store_key"]: r for r in dimensions.store_dimension_clean(frames.stores(spark, cols, rows)).collect()}
    assert set(out) == {1, 2}
    assert (out[1]["store_desc"], out[1]["region"], out[1]["versions"], out[1]["over_limit"]) == ("A", "EAST", 3, False)
    assert out[2]["region"] == "WEST" and out[2]["versions"] == 1
