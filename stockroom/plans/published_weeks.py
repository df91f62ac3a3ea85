"""The weekly fact with one row per key, kept current from day to day.

Each run finds the weeks that gained sales lines or stock rows since the last one,
writes those weeks anew into a folder of its own, and then commits a list that names the
folder of every week.  Readers follow the newest list, so they see a run whole or not at
all.  Weeks that gained nothing keep their files.  A run that stopped left no list and is
simply run again; a date that is committed is not run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.joins import with_calendar
from stockroom.operators.late_rows import known_rows
from stockroom.operators.weekly import K, weekly_fact_one_row_per_key
from stockroom.sources import files

VALUES = ["total_sale_qty", "total_sale_amt", "avg_sale_price", "cost_of_wk", "eow_on_hand", "eow_on_order",
          "eow_stock_supply"]
COLUMNS = "yr_wk_num bigint, store_key bigint, prod_key bigint, " + ", ".join(
    f"{c} decimal(38,2)" for c in VALUES) + ", changed_on date"


@dataclass
class Sources:
    """Sales lines and stock rows, those that came late, and the calendar."""
    sales: DataFrame
    late_sales: DataFrame
    inventory: DataFrame
    late_inventory: DataFrame
    calendar: DataFrame

    def known(self, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
        """Sales lines and stock rows that had come in by ``as_of``."""
        return (known_rows(self.sales, self.late_sales, "trans_dt", as_of, as_of),
                known_rows(self.inventory, self.late_inventory, "cal_dt", as_of, as_of))

    def weeks_touched(self, after: dt.date, as_of: dt.date) -> list[int]:
        """Weeks with rows that came in after the one date and by the other: at most one
        number for each week of the calendar."""
        days = None
        for table, late, day in ((self.sales, self.late_sales, "trans_dt"), (self.inventory, self.late_inventory, "cal_dt")):
            date, arrived = F.col(day), F.col("arrived_dt")
            new = table.where((date > F.lit(after)) & (date <= F.lit(as_of))).select(date.alias("day"))
            came_late = late.where((date <= F.lit(as_of)) & (arrived <= F.lit(as_of))
                                   & ((date > F.lit(after)) | (arrived > F.lit(after)))).select(date.alias("day"))
            both = new.unionByName(came_late)
            days = both if days is None else days.unionByName(both)
        weeks = with_calendar(days.distinct(), self.calendar, "day", "yr_wk_num").select("yr_wk_num").distinct()
        return sorted(r[0] for r in weeks.where("yr_wk_num is not null").collect())


class PublishedWeeks:
    """The published fact under ``root``, with the date of each row's last change."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def last_date(self) -> dt.date | None:
        """The newest date that is committed."""
        names = files.list_children(self.spark, f"{self.root}/commits")
        return dt.date.fromisoformat(max(names)) if names else None

    def folders(self) -> dict[int, str]:
        """The folder that holds each published week."""
        last = self.last_date()
        if last is None:
            return {}
        return dict(map(tuple, self.spark.read.parquet(f"{self.root}/commits/{last}").collect()))

    def table(self, weeks: list[int] | None = None) -> DataFrame:
        """The published rows, of all weeks or only of those given."""
        paths = [f"{self.root}/{folder}/yr_wk_num={week}" for week, folder in sorted(self.folders().items())
                 if weeks is None or week in weeks]
        if not paths:
            return self.spark.createDataFrame([], COLUMNS)
        rows = self.spark.read.schema(COLUMNS).option("basePath", self.root).parquet(*paths)
        return rows.select(*K, *VALUES, "changed_on")

    def write(self, sources: Sources, as_of: dt.date, weeks: list[int] | None) -> str:
        """Write ``weeks`` (all when None) as known on ``as_of`` into a new folder, not yet published."""
        sales, inventory = sources.known(as_of)
        calendar = sources.calendar.where("yr_wk_num is not null")
        if weeks is not None:
            calendar = calendar.where(F.col("yr_wk_num").isin(weeks))
            days = [r[0] for r in calendar.select("cal_dt").distinct().collect()]  # seven for each week
            sales, inventory = sales.where(F.col("trans_dt").isin(days)), inventory.where(F.col("cal_dt").isin(days))
        fact = weekly_fact_one_row_per_key(sales, inventory, calendar)
        before = self.table(weeks).select(*K, F.struct(*VALUES).alias("_was"), F.col("changed_on").alias("_since"))
        same = F.struct(*VALUES).eqNullSafe(F.col("_was"))
        rows = fact.join(before, K, "left").select(
            *K, *VALUES, F.when(same, F.col("_since")).otherwise(F.lit(as_of)).alias("changed_on"))
        folder = f"run={as_of}.{uuid.uuid4().hex[:8]}"
        # Few files for each week, and several where a week is large.
        rows.hint("rebalance", "yr_wk_num").write.partitionBy("yr_wk_num").parquet(f"{self.root}/{folder}")
        return folder

    def refresh(self, sources: Sources, as_of: dt.date) -> list[int]:
        """Bring the published fact to ``as_of``; returns the weeks that were written."""
        last = self.last_date()
        if last is not None and as_of <= last:
            return []
        weeks = None if last is None else sources.weeks_touched(last, as_of)
        folders = self.folders()
        written = []
        if weeks is None or weeks:
            folder = self.write(sources, as_of, weeks)
            written = sorted(int(name.split("=")[1]) for name in files.list_children(self.spark, f"{self.root}/{folder}")
                             if name.startswith("yr_wk_num="))
            folders.update(dict.fromkeys(written, folder))
        aside = f"{self.root}/_writing/{uuid.uuid4().hex}"
        self.spark.createDataFrame(sorted(folders.items()), "yr_wk_num bigint, folder string").coalesce(1).write.parquet(aside)
        files.move(self.spark, aside, f"{self.root}/commits/{as_of}")
        return written
