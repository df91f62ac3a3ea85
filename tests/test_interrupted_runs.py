"""Runs that stop midway, and tables stored in other shapes, lose nothing."""

import datetime as dt
import os
from pyspark.sql import types as T

from stockroom import jobs, schemas
from stockroom.plans.merge import IncrementalAppender
from stockroom.sources.tables import Tables
from tests import frames


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    for name in ("pos_sales", "calendar_days"):
        t.table(name).repartition(3).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    one, other = (jobs.streaming_daily_store_revenue(spark, r) for r in (root, tmp_dir))
    assert one.count() > 0 and one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_line_replaced_on_an_old_date_is_appended_once(spark, tmp_dir):
    cols = ["trans_id", "trans_dt", "sales_qty"]
    first = frames.sales(spark, cols, [(1, "2024-01-01", 1), (2, "2024-01-01", 1)])
    second = frames.sales(spark, cols, [(1, "2024-01-01", 1), (3, "2024-01-01", 5)])
    loader = IncrementalAppender(spark, f"{tmp_dir}/table", f"{tmp_dir}/log", schemas.SALES)
    day = dt.date(2024, 1, 2)
    assert [loader.append(s, day + dt.timedelta(i)) for i, s in enumerate((first, second, second))] == [2, 1, 0]
    assert sorted(r[0] for r in loader.table().select("trans_id").collect()) == [1, 2, 3]
