"""Release of daily snapshot batches to the landing root, whole or not at all.

The five snapshots of a date are written into one folder outside the landing root and
read back.  Sales and inventory snapshots hold all history, so a new one must have every
row of the batch released before it.  To find lost rows, the lines of each date are
first compared by a digest that was kept with that batch.  A date that is gone has lost
all its rows; only dates that differ otherwise are compared row by row.  A good batch then
moves into the landing root as one folder, which also keeps its report and digests.  As
each batch repeats nearly all history, its part files are compressed.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans.export import (CUTOFF_COLUMN, EXPORT_ORDER, SourceFrames, read_snapshot, snapshot_frame,
                                    snapshot_name)
from stockroom.sources import files
from stockroom.sources.csv import write_csv

LOG = logging.getLogger(__name__)
# Hidden from listings, as Spark hides all names that start with an underscore.
REPORT, DIGESTS = "_report", "_digests"
DIGEST_SCHEMA = "day date, n bigint, one decimal(38,0), other decimal(38,0)"
REPORT_SCHEMA = ("batch_date date, table_name string, rows_staged bigint, bytes bigint, over_cap boolean, "
                 "rows_lost bigint, released boolean")


def _day(table: str):
    """The date that splits a snapshot for comparison; dimensions are compared as a whole."""
    return F.col(CUTOFF_COLUMN[table]) if table in CUTOFF_COLUMN else F.lit(None).cast("date")


def digests(snapshot: DataFrame, table: str) -> DataFrame:
    """(day, n, one, other): the number of rows of each date and two sums of their hashes."""
    cols = snapshot.columns
    total = lambda h: F.sum(h.cast("decimal(38,0)"))
    return snapshot.groupBy(_day(table).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), total(F.xxhash64(*cols)).alias("one"),
        total(F.xxhash64(F.lit(1), *cols)).alias("other"))


def rows_lost(before: DataFrame, after: DataFrame) -> int:
    """Rows of ``before`` that ``after`` lacks, copies counted."""
    cols = before.columns
    both = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    lost = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return lost.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


class Releases:
    """Batches released to ``landing_root``, one folder a date; others stay under ``staging_root``."""

    def __init__(self, spark: SparkSession, landing_root: str, staging_root: str):
        self.spark = spark
        self.landing_root, self.staging_root = landing_root.rstrip("/"), staging_root.rstrip("/")

    def dates(self) -> list[dt.date]:
        """Dates of all released batches in order."""
        return sorted(dt.date.fromisoformat(name) for name in files.list_children(self.spark, self.landing_root)
                      if re.fullmatch(r"\d{4}-\d\d-\d\d", name))

    def paths(self, day: dt.date) -> dict[str, str]:
        """The snapshots of a released batch, as the weekly transform takes them."""
        return {table: f"{self.landing_root}/{day}/{snapshot_name(table, day)}" for table in EXPORT_ORDER}

    def _digests(self, folder: str, table: str) -> DataFrame:
        """The digests kept with the batch in ``folder``."""
        return self.spark.read.schema(DIGEST_SCHEMA).parquet(f"{folder}/{DIGESTS}/{table}")

    def _lost(self, table: str, staged: str, day: dt.date, before: dt.date | None) -> int:
        if before is None:
            return 0
        new = self._digests(staged, table).select(F.col("day").alias("_day"), F.struct("n", "one", "other").alias("_new"))
        differs = self._digests(f"{self.landing_root}/{before}", table).join(
            new, F.col("day").eqNullSafe(F.col("_day")), "left").where(
            ~F.struct("n", "one", "other").eqNullSafe(F.col("_new")))
        found = differs.select("day", "n", F.col("_new").isNull().alias("gone")).collect()  # one for each date at most
        gone = sum(r["n"] for r in found if r["gone"])
        days = [r["day"] for r in found if not r["gone"]]
        if not days:
            return gone
        pick = F.lit(True) if table not in CUTOFF_COLUMN else _day(table).isin(days)
        return gone + rows_lost(
            read_snapshot(self.spark, self.paths(before)[table], table).where(pick),
            read_snapshot(self.spark, f"{staged}/{snapshot_name(table, day)}", table).where(pick))

    def release(self, frames: SourceFrames, day: dt.date) -> DataFrame:
        """Stage the batch of ``day``, check it against the newest batch released before
        it, and release it unless sales or inventory lost rows.

        Returns one row for each table.  A snapshot above the size cap is reported, not
        held back.  A date that is released already keeps its batch and report.
        """
        target = f"{self.landing_root}/{day}"
        if files.exists(self.spark, target):
            return self.spark.read.schema(REPORT_SCHEMA).parquet(f"{target}/{REPORT}")
        before = max((d for d in self.dates() if d < day), default=None)
        staged = f"{self.staging_root}/{day}.{uuid.uuid4().hex[:8]}"
        rows = []
        for table in EXPORT_ORDER:
            path = f"{staged}/{snapshot_name(table, day)}"
            write_csv(snapshot_frame(frames, table, day), path, compression="gzip")
            digests(read_snapshot(self.spark, path, table), table).write.parquet(f"{staged}/{DIGESTS}/{table}")
            count = self._digests(staged, table).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            size, lost = files.total_bytes(self.spark, path), self._lost(table, staged, day, before)
            rows.append((day, table, count, size, size > schemas.EXPORT_FILE_CAP_BYTES, lost))
            if rows[-1][4] or lost:
                LOG.warning("%s: %d bytes (cap %d), %d rows lost since %s", path, size, schemas.EXPORT_FILE_CAP_BYTES,
                            lost, before)
        good = not any(lost for _, table, _, _, _, lost in rows if table in CUTOFF_COLUMN)
        report = self.spark.createDataFrame([(*row, good) for row in rows], REPORT_SCHEMA)
        report.coalesce(1).write.parquet(f"{staged}/{REPORT}")
        if good:
            files.move(self.spark, staged, target)
        return self.spark.read.schema(REPORT_SCHEMA).parquet(f"{target if good else staged}/{REPORT}")
