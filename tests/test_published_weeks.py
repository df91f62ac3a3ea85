"""The published weekly fact, kept current by rewriting only the weeks that changed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom import jobs, schemas
from stockroom.operators import weekly
from stockroom.plans import published_weeks
from stockroom.sources import files
from stockroom.sources.tables import Tables
from tests import frames

SALE = ["trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt", "sales_cost"]
STOCK = ["cal_dt", "store_key", "prod_key", "inventory_on_hand_qty", "inventory_on_order_qty"]


def late(spark, schema, columns, rows):
    known = frames.frame(spark, schema, columns, [row[:-1] for row in rows])
    arrived = dict((row[:-1], dt.date.fromisoformat(row[-1])) for row in rows)
    if not rows:
        return known.withColumn("arrived_dt", F.lit(None).cast("date"))
    assert len(set(arrived.values())) == 1  # one date of arrival is enough for these tests
    return known.withColumn("arrived_dt", F.lit(next(iter(arrived.values()))))


@pytest.fixture()
def sources(spark):
    """Three weeks from 2024-01-07; on the 18th a line of the first week comes in late."""
    return published_weeks.Sources(
        frames.sales(spark, SALE, [("2024-01-07", 1, 5, 2, 10, 4), ("2024-01-15", 1, 5, 1, 5, 2), ("2024-01-17", 1, 6, 1, 9, 2),
                                   ("2024-01-18", 2, 5, 4, 20, 8), (None, 1, 5, 1, 1, 1)]),
        late(spark, schemas.SALES, SALE, [("2024-01-08", 1, 5, 2, 8, 4, "2024-01-18")]),
        frames.inventory(spark, STOCK, [("2024-01-08", 1, 5, 6, 1), ("2024-01-16", 1, 5, 3, 0)]),
        late(spark, schemas.INVENTORY, STOCK, []),
        frames.calendar(spark, "2024-01-07", 21))


def day(number):
    return dt.date(2024, 1, number)


def test_only_weeks_with_new_rows_are_written(spark, tmp_dir, sources):
    published = published_weeks.PublishedWeeks(spark, tmp_dir)
    assert published.table().count() == 0
    assert published.refresh(sources, day(17)) == [202401, 202402]
    first = published.folders()
    assert published.refresh(sources, day(18)) == [202401, 202402]
    second = published.folders()
    assert published.refresh(sources, day(19)) == [] and published.folders() == second
    assert first[202401] != second[202401]
    rows = frames.as_tuples(published.table(), ["yr_wk_num", "store_key", "prod_key", "total_sale_qty", "eow_on_hand", "changed_on"])
    assert rows == [(202401, 1, 5, 4, 6, day(18)), (202402, 1, 5, 1, 3, day(17)), (202402, 1, 6, 1, None, day(17)),
                    (202402, 2, 5, 4, None, day(18))]


def test_untouched_week_keeps_its_files(spark, tmp_dir, sources):
    sources.late_sales = sources.late_sales.limit(0)
    published = published_weeks.PublishedWeeks(spark, tmp_dir)
    published.refresh(sources, day(17))
    before = published.folders()
    assert published.refresh(sources, day(18)) == [202402]
    assert published.folders()[202401] == before[202401]


def test_stopped_and_repeated_runs_lose_and_repeat_nothing(spark, tmp_dir, sources, monkeypatch):
    published = published_weeks.PublishedWeeks(spark, tmp_dir)
    published.refresh(sources, day(17))
    before = frames.as_tuples(published.table())

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(files, "move", stop)
        with pytest.raises(InterruptedError):
            published.refresh(sources, day(18))
    assert frames.as_tuples(published.table()) == before and published.last_date() == day(17)
    published.refresh(sources, day(18))
    after, folders = frames.as_tuples(published.table()), published.folders()
    assert len(after) == len(before) + 1
    assert published.refresh(sources, day(18)) == [] and published.refresh(sources, day(17)) == []
    assert frames.as_tuples(published.table()) == after and published.folders() == folders


def test_daily_runs_equal_the_whole_fact(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "odd")
    last = dt.date(2024, 6, 30)
    dates = [last - dt.timedelta(days=n) for n in (20, 3, 0)]
    published = jobs.weekly_fact_incremental_refresh(spark, root, dates, tmp_dir).drop("changed_on")
    sales, inventory = jobs.known_sources(spark, root).known(last)
    whole = weekly.weekly_fact_one_row_per_key(sales, inventory, Tables(spark, root).calendar).where("yr_wk_num is not null")
    assert published.count() > 1000 and whole.exceptAll(published).isEmpty() and published.exceptAll(whole).isEmpty()
