"""Distinct baskets and products of any period, from one small stored summary per day and store.

A summary has the day's number of lines and a sketch of its products and of its baskets.
Sketches merge without counting anything twice, so any days and stores add up to an
answer, and lines that come in later are a further summary of their day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources import files

# 2 ** 14 registers: estimates err by less than one in a hundred on average, in 16 KB at most.
REGISTERS = 14
SCHEMA = "trans_dt date, store_key bigint, lines bigint, baskets binary, products binary"


def summarise(sales: DataFrame) -> DataFrame:
    """One summary per day and store of ``sales``; lines without either are left out."""
    lines = sales.where("trans_dt is not null and store_key is not null")
    basket = F.when(F.col("trans_id").isNotNull(), F.xxhash64("store_key", "trans_dt", "trans_id"))
    return lines.groupBy("trans_dt", "store_key").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg(basket, REGISTERS).alias("baskets"),
        F.hll_sketch_agg("prod_key", REGISTERS).alias("products"))


class PeriodCounts:
    """Summaries stored under ``root``, one folder for each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, sales: DataFrame, load: str) -> bool:
        """Store the summaries of ``sales``, which hold lines of no other load; False when ``load`` is stored."""
        if files.exists(self.spark, f"{self.root}/loads/load={load}"):
            return False
        aside = f"{self.root}/writing/{uuid.uuid4().hex}"
        # Rows of one day lie together, so that a period reads few files.
        summarise(sales).repartitionByRange("trans_dt").sortWithinPartitions("trans_dt").write.parquet(aside)
        files.move(self.spark, aside, f"{self.root}/loads/load={load}")
        return True

    def summaries(self) -> DataFrame:
        """All stored summaries."""
        return self.spark.read.schema(f"{SCHEMA}, load string").parquet(f"{self.root}/loads").drop("load")

    def answer(self, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
        """Lines, baskets and products of each period (both ends included), per store and,
        with store_key null, of all stores together; sales lines are not read."""
        asked = self.spark.createDataFrame(periods, "period_start date, period_end date")
        first, last = min(p[0] for p in periods), max(p[1] for p in periods)
        rows = self.summaries().where(F.col("trans_dt").between(F.lit(first), F.lit(last))).join(
            F.broadcast(asked), F.col("trans_dt").between(F.col("period_start"), F.col("period_end")))
        merged = lambda rows, by: rows.groupBy("period_start", "period_end", *by).agg(
            F.sum("lines").alias("lines"), *[F.hll_union_agg(c).alias(c) for c in ("baskets", "products")])
        stores = merged(rows, ["store_key"])
        everywhere = merged(stores, []).withColumn("store_key", F.lit(None).cast("bigint"))
        number = lambda c: F.hll_sketch_estimate(c).cast("double")
        return stores.unionByName(everywhere).select(
            "period_start", "period_end", "store_key", "lines", number("baskets").alias("approx_baskets"),
            number("products").alias("approx_products"))
