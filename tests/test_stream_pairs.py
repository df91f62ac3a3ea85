"""Sales and stock streams paired in any order of arrival give what a join of all rows gives."""

import datetime as dt
import random

import pytest

from stockroom.streaming import pairs
from tests import frames

FIRST = dt.date(2024, 1, 1)


def feed_rows(rng, n):
    """(date, store, product, value, arrival) in order of arrival, some late, some without keys."""
    rows = []
    for value in range(n):
        date = FIRST + dt.timedelta(days=rng.randrange(40))
        arrived = date + dt.timedelta(days=rng.choice([0, 0, 1, 7, 8, 20]))
        rows.append((None if rng.random() < 0.05 else date, rng.choice([1, 2, None]), rng.randrange(3), value, arrived))
    return sorted(rows, key=lambda r: r[4])


@pytest.mark.parametrize("ahead", ["sales", "stock"])
def test_any_stream_may_be_ahead(spark, tmp_dir, ahead):
    rng = random.Random(5)
    sold, held = feed_rows(rng, 300), feed_rows(rng, 150)
    sold.append(sold[-1])
    kinds = {"sales": (pairs.SALES_FEED, ["trans_dt", "store_key", "prod_key", "trans_id", "arrived_dt"], sold),
             "stock": (pairs.STOCK_FEED, ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "arrived_dt"], held)}
    steps = [FIRST, FIRST + dt.timedelta(days=25), pairs.END]
    other = "stock" if ahead == "sales" else "sales"
    # The stream ahead is a step in front of the other one in the first run.
    for turn in ([(ahead, 0), (ahead, 1), (other, 0)], [(other, 1)]):
        for name, step in turn:
            schema, columns, rows = kinds[name]
            part = [r for r in rows if steps[step] <= r[4] < steps[step + 1]]
            frames.frame(spark, schema, columns, part).write.mode("append").parquet(f"{tmp_dir}/{name}")
        if turn[-1][1]:
            for name, (schema, _, _) in kinds.items():
                pairs.end_feed(spark, f"{tmp_dir}/{name}", schema)
        pairs.run_pairs(spark, f"{tmp_dir}/sales", f"{tmp_dir}/stock", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    pairs.run_pairs(spark, f"{tmp_dir}/sales", f"{tmp_dir}/stock", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")

    late = lambda r: r[0] is not None and (r[4] - r[0]).days > pairs.WAIT_DAYS
    expected = [("late_sale", *r[:4], None) for r in sold if late(r)] + [("late_stock", *r[:3], None, r[3]) for r in held if late(r)]
    for row in (r for r in sold if not late(r)):
        found = [h for h in held if not late(h) and None not in row[:3] and h[:3] == row[:3]]
        expected += [("paired", *row[:4], h[3]) for h in found] or [("unpaired", *row[:4], None)]
    order = lambda r: tuple((v is not None, v) for v in r)
    assert frames.as_tuples(spark.read.parquet(f"{tmp_dir}/out"), [
        "outcome", "dt", "store_key", "prod_key", "trans_id", "on_hand"]) == sorted(expected, key=order)


def test_rows_wait_only_while_a_partner_may_come_and_a_repeated_batch_changes_nothing(spark, tmp_dir):
    day = lambda n: FIRST + dt.timedelta(days=n)
    row = lambda is_sale, n, product, value: (is_sale, day(n), 1, product, value, day(n))
    kinds = "is_sale boolean, dt date, store_key bigint, prod_key bigint, {} bigint, arrived_dt date"
    rows = lambda *given: spark.createDataFrame([r for r in given if r[0]], kinds.format("trans_id")).unionByName(
        spark.createDataFrame([r for r in given if not r[0]], kinds.format("on_hand")), allowMissingColumns=True).selectExpr(
        "*", "null sales_qty", "null sales_amt", "null out_of_stock_flg")
    waiting = pairs.WaitingRows(spark, f"{tmp_dir}/waiting", 7)
    batches = [rows(row(True, 0, 1, 10), row(True, 0, 2, 20), row(False, 0, 1, 5)),
               rows(row(True, 30, 1, 11), row(False, 30, 3, 6))]
    for number in (0, 1, 1):
        waiting.pair(batches[number], number, f"{tmp_dir}/out")
    found = frames.as_tuples(pairs.outcomes(spark, f"{tmp_dir}/out"), ["outcome", "trans_id", "on_hand"])
    assert found == [("paired", 10, 5), ("unpaired", 20, None)]
    assert frames.as_tuples(waiting.before(2)[0], ["is_sale", "prod_key"]) == [(False, 3), (True, 1)]
