"""Versions of a dimension's rows with their validity dates, merged from full daily snapshots.

Each load writes the versions that it closes and those that are open after it into one
folder and then moves the folder in whole.  The history is what all loads closed and what
the newest one left open, so versions that are closed are never written again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.plans.merge import latest_per_key
from stockroom.sources import files


class DimensionHistory:
    """The history under ``root`` of a dimension with the columns ``schema`` and one ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.columns = schema.fieldNames()
        self.stored = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType()),
                                    T.StructField("valid_to", T.DateType()), T.StructField("load", T.DateType()),
                                    T.StructField("part", T.StringType())])

    def loads(self) -> list[dt.date]:
        """Dates of the loaded snapshots in order."""
        return sorted(dt.date.fromisoformat(name.removeprefix("load="))
                      for name in files.list_children(self.spark, f"{self.root}/loads"))

    def _stored(self) -> DataFrame:
        """Versions with the load that wrote them and whether it closed or left them open;
        both are folder names, so a filter on them reads no other files."""
        if not self.loads():
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(f"{self.root}/loads")

    def _open(self, loads: list[dt.date]) -> DataFrame:
        return self._stored().where((F.col("part") == "open") & (F.col("load") == F.lit(loads[-1] if loads else None)))

    def versions(self) -> DataFrame:
        """All versions; the current ones have no ``valid_to``."""
        rows = self._stored().where(F.col("part") == "closed").unionByName(self._open(self.loads()))
        return rows.drop("load", "part").withColumn("is_current", F.col("valid_to").isNull())

    def load(self, snapshot: DataFrame, day: dt.date) -> bool:
        """Merge the full ``snapshot`` of ``day``; False when that day is loaded already.

        Rows that changed or are missing close their version on ``day``; changed and new
        rows open one.  Rows without a key are left out, and of rows that repeat a key
        the last one by all columns counts.  Snapshots must come in order of dates.
        """
        loads = self.loads()
        if day in loads:
            return False
        if loads and day < loads[-1]:
            raise ValueError(f"the snapshot of {day} comes after that of {loads[-1]}")
        new = latest_per_key(snapshot.select(*self.columns), [self.key]).select(
            F.col(self.key).alias("_key"), F.struct(*self.columns).alias("_new"))
        old = self._open(loads).select(
            F.col(self.key).alias("_old_key"), F.struct(*self.columns).alias("_old"), "valid_from")
        both = new.join(old, F.col("_key") == F.col("_old_key"), "full")
        same = F.col("_new").eqNullSafe(F.col("_old"))
        version = lambda row, since, until, part: F.struct(
            F.col(row).alias("row"), since.alias("valid_from"), until.cast("date").alias("valid_to"), F.lit(part).alias("part"))
        closed = F.when(F.col("_old").isNotNull() & ~same, version("_old", F.col("valid_from"), F.lit(day), "closed"))
        still_open = F.when(F.col("_new").isNotNull(), version(
            "_new", F.when(same, F.col("valid_from")).otherwise(F.lit(day)), F.lit(None), "open"))
        versions = both.select(F.explode(F.array_compact(F.array(closed, still_open))).alias("v"))
        aside = f"{self.root}/writing/{day}.{uuid.uuid4().hex[:8]}"
        versions.select("v.row.*", "v.valid_from", "v.valid_to", "v.part").write.partitionBy("part").parquet(aside)
        files.move(self.spark, aside, f"{self.root}/loads/load={day}")
        return True
