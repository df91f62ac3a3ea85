"""Models and the serving view on small tables built by the tests."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import weekly
from stockroom.sources.tables import Tables
from tests import frames

# Stock and sales series in this module are made up for the test.
INV_COLS = ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "inventory_on_order_qty",
            "out_of_stock_flg"]


def _day(i):
    return (dt.date(2024, 3, 1) + dt.timedelta(days=i)).isoformat()


def _inventory(spark, flags):
    rows = [(_day(i), 1, 7, 0 if f else 10, 5, f) for i, f in enumerate(flags)]
    return frames.inventory(spark, INV_COLS, rows)


def test_segments_cover_every_store(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    seg = jobs.store_segmentation(spark, root).collect()
    stores = Tables(spark, root).sales.where("store_key IS NOT NULL").select("store_key").distinct().count()
    assert len(seg) == stores and all(r["segment"] is not None for r in seg)


def test_serving_view_keeps_fact_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    view = jobs.serving_view(spark, root)
    fact = weekly.weekly_fact(t.sales, t.inventory, t.calendar)
    assert view.drop("store_desc", "region", "market_name", "prod_name", "brand_name",
                     "category_name").exceptAll(fact).count() == 0
    assert view.count() == fact.count()
    assert spark.table(jobs.SERVING_VIEW).count() == fact.count()
    unknown = view.join(t.products.select("prod_key").distinct(), "prod_key", "left_anti")
    assert unknown.where(F.col("prod_name").isNotNull()).count() == 0
