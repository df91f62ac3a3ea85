"""Raw loads into the catalog, keyed upserts and incremental appends."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans import load, merge
from tests import frames


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_replaces_inserts_and_is_idempotent(spark, tmp_dir):
    # Product rows made up for the test.
    cols = ["prod_key", "prod_name", "status_code"]
    target = frames.products(spark, cols, [(1, "a", 1), (2, "b", 1), (3, "c", 1)])
    batch = frames.products(spark, cols, [(2, "b2", 2), (2, "b3", 1), (4, "d", 3), (None, "x", 1)])
    table = merge.VersionedTable(spark, "products_upsert_test", os.path.join(tmp_dir, "products"))
    table.create(target)
    first = table.upsert(batch, ["prod_key"])
    rows = {r["prod_key"]: (r["prod_name"], r["status_code"]) for r in first.collect()}
    assert rows == {1: ("a", 1), 2: ("b3", 1), 3: ("c", 1), 4: ("d", 3)}
    again = table.upsert(batch, ["prod_key"])
    _same_multiset(again, spark.createDataFrame(first.collect(), first.schema))
    assert table.current_version() == 2


def test_incremental_append_counts_copies(spark, tmp_dir):
    cols = ["trans_id", "trans_dt", "sales_amt"]
    rows = [(1, "2024-06-24", 1), (1, "2024-06-24", 1), (2, "2024-06-25", 2), (3, "2024-06-24", None),
            (4, "2024-06-26", 4), (4, "2024-06-26", 4), (4, "2024-06-26", 4)]
    sales = frames.sales(spark, cols, rows)
    app = merge.IncrementalAppender(spark, os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "log"),
                                    schemas.SALES)
    days = [dt.date(2024, 6, 24), dt.date(2024, 6, 25), dt.date(2024, 6, 26)]

    def cut(d):
        return sales.where(F.col("trans_dt") <= F.lit(d))

    assert app.append(cut(days[0]), days[0]) == 3
    assert app.append(cut(days[1]), days[1]) == 1
    assert app.append(cut(days[1]), days[1]) == 0
    assert app.append(cut(days[2]), days[2]) == 3
    assert app.last_committed() == days[2]
    _same_multiset(app.table(), sales)


def test_replicate_rows_splits_large_counts(spark):
    from stockroom.functions.rows import replicate_rows
    df = spark.createDataFrame([("a", 25), ("b", 0), ("c", 1), ("d", -3)], "k string, n long")
    out = {r["k"]: r["count"] for r in replicate_rows(df, "n", chunk=4).groupBy("k").count().collect()}
    assert out == {"a": 25, "c": 1}


def test_dates_new_to_the_table_are_not_matched(spark, tmp_dir):
    cols = ["trans_id", "trans_dt"]
    old, new = [(1, "2024-06-24"), (2, "2024-06-24")], [(3, "2024-06-25"), (3, "2024-06-25"), (4, None)]
    app = merge.IncrementalAppender(spark, f"{tmp_dir}/t", f"{tmp_dir}/log", schemas.SALES)
    assert app.append(frames.sales(spark, cols, old), dt.date(2024, 6, 24)) == 2
    lines, number, rest = app.missing(frames.sales(spark, cols, old + new))
    assert rest is None and number == 3 and sorted(r[0] for r in lines.select("trans_id").collect()) == [3, 3, 4]
    assert app.append(frames.sales(spark, cols, old + new), dt.date(2024, 6, 25)) == 3
    assert app.append(frames.sales(spark, cols, old + new), dt.date(2024, 6, 25)) == 0


def test_each_file_of_the_table_is_digested_once(spark, tmp_dir, monkeypatch):
    cols = ["trans_id", "trans_dt"]
    lines = [(1, "2024-06-24"), (1, "2024-06-24"), (2, None), (3, "2024-06-25"), (4, "2024-06-26"), (5, "2024-06-27")]
    app = merge.IncrementalAppender(spark, f"{tmp_dir}/t", f"{tmp_dir}/log", schemas.SALES)
    read, digest = [], merge.IncrementalAppender._digest
    monkeypatch.setattr(merge.IncrementalAppender, "_digest", lambda self, rows, *by: (
        read.append(rows.count()) if "file_name" in by else None, digest(self, rows, *by))[1])
    assert [app.append(frames.sales(spark, cols, lines[:n]), dt.date(2024, 6, 24)) for n in (3, 4, 5, 5)] == [3, 1, 1, 0]
    assert read == [3, 1, 1]
    _same_multiset(app.table(), frames.sales(spark, cols, lines[:5]))


def test_lines_written_or_removed_between_runs_are_noticed(spark, tmp_dir):
    cols = ["trans_id", "trans_dt"]
    lines = [(1, "2024-06-24"), (2, None), (3, "2024-06-25"), (3, "2024-06-25")]
    sales, day = frames.sales(spark, cols, lines), dt.date(2024, 6, 25)
    app = merge.IncrementalAppender(spark, f"{tmp_dir}/t", f"{tmp_dir}/log", schemas.SALES)
    assert app.append(sales.where("trans_id = 1").coalesce(1), day) == 1
    assert app.append(sales.where("trans_id <= 2"), day) == 1
    # A run that stopped midway left one of two copies.
    sales.where("trans_id = 3").limit(1).write.mode("append").parquet(f"{tmp_dir}/t")
    assert [app.append(sales, day), app.append(sales, day)] == [1, 0]
    first = app.kept_digests().where("trans_dt = '2024-06-24'").first()["file_name"]
    os.remove(f"{tmp_dir}/t/{first}")
    assert [app.append(sales, day), app.append(sales, day)] == [1, 0]
    _same_multiset(app.table(), sales)
