"""Reporting tables that other sessions read, and distinct counts from stored summaries."""

import datetime as dt
import random
import uuid

from stockroom.plans import period_counts, star
from tests import frames


def tables(spark, amount):
    sales = frames.sales(spark, ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt"], [
        ("2024-01-07", 1, 5, 1, amount), ("2024-01-15", 9, 5, 1, 7), ("2024-01-15", None, 5, 1, 7)])
    stores = frames.stores(spark, ["store_key", "city"], [(1, "Łódź"), (1, None), (2, "b"), (None, "c")])
    return star.star(sales, frames.inventory(spark, ["cal_dt"], []), frames.calendar(spark, "2024-01-07", 14), stores,
                     frames.products(spark, ["prod_key"], []))


def test_star_is_complete_and_replaced_together(spark, tmp_dir):
    database = f"reporting_{uuid.uuid4().hex[:8]}"
    for run, amount in enumerate((3, 4)):
        found = star.publish(spark, tables(spark, amount), database, f"{tmp_dir}/{run}")
        assert frames.as_tuples(found) == [
            ("fact", 2, 0, 7 + amount), ("fact_view", 2, 0, 7 + amount), ("product", 1, 1, None), ("store", 3, 1, None), ("week", 2, 0, None)]
    other = spark.newSession()
    rows = other.sql(f"SELECT store_key, city, total_sale_amt, yr_qtr_num FROM {database}.fact_view")
    assert frames.as_tuples(rows) == [(1, "Łódź", 4, 20241), (9, None, 7, 20241)]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_periods_are_answered_from_summaries_of_several_loads(spark, tmp_dir):
    rng = random.Random(2)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(30))
    columns = ["trans_dt", "store_key", "trans_id", "prod_key"]
    lines = [(day(), rng.randrange(3), rng.choice([None, *range(400)]), rng.randrange(900)) for _ in range(6000)]
    lines += [(dt.date(2024, 2, 9), 1, None, None), (None, 1, 1, 1), (day(), None, 1, 1)]
    counts = period_counts.PeriodCounts(spark, tmp_dir)
    # The second load has late lines of the same days.
    assert counts.add(frames.sales(spark, columns, lines[:4000]), "first")
    assert counts.add(frames.sales(spark, columns, lines[4000:]), "second")
    assert not counts.add(frames.sales(spark, columns, lines), "second")
    periods = [(dt.date(2024, 1, 1), dt.date(2024, 2, 28)), (dt.date(2024, 1, 9), dt.date(2024, 1, 9)),
               (dt.date(2024, 2, 9), dt.date(2024, 2, 9)), (dt.date(2025, 1, 1), dt.date(2025, 1, 2))]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in counts.answer(periods).collect()}
    expected = set()
    for first, last in periods:
        for store in (None, 0, 1, 2):
            held = [r for r in lines if r[0] and first <= r[0] <= last and r[1] is not None and store in (None, r[1])]
            if held:
                expected.add((first, last, store))
                total, baskets, products = found[first, last, store]
                assert total == len(held)
                for estimate, exact in ((baskets, {r[:3] for r in held if r[2] is not None}),
                                        (products, {r[3] for r in held if r[3] is not None})):
                    assert abs(estimate - len(exact)) <= 0.05 * len(exact)
    assert set(found) == expected and found[periods[2][0], periods[2][1], 1] == (1, 0.0, 0.0)
