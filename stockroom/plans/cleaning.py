"""Cleaning jobs that write their results as tables.

Outputs are written with overwrite semantics under a caller-given folder,
so a rerun replaces them; the returned DataFrames read the written tables
back, which also cuts the lineage of the cleaning plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import quality
from stockroom.session import saved


def write_dedupe_sales(spark: SparkSession, sales: DataFrame, out_root: str) -> DataFrame:
    """Write ``sales_dedup`` (one copy of each distinct line) and
    ``sales_removed_copies`` (the other copies) under ``out_root``; return the
    de-duplicated table as read back."""
    # Few lines repeat, so grouping them where they are read would hold nearly all of them
    # in memory; they are dealt out first.  The grouping is written once for both outputs.
    dealt = sales.repartition(*quality.SALES_COLUMNS)
    kept, removed = quality.split_copies(saved(quality.line_copies(dealt), "line-copies"))
    kept.write.mode("overwrite").parquet(f"{out_root}/sales_dedup")
    removed.write.mode("overwrite").parquet(f"{out_root}/sales_removed_copies")
    return spark.read.parquet(f"{out_root}/sales_dedup")


def write_quarantine_sales(spark: SparkSession, sales: DataFrame, calendar: DataFrame,
                           stores: DataFrame, products: DataFrame, out_root: str) -> DataFrame:
    """Split sales lines into ``sales_clean`` (no rule broken) and
    ``sales_quarantine`` (with the reasons) under ``out_root``; return every
    line with its reasons, read back from the two tables."""
    labelled = quality.label_invalid_sales(sales, calendar, stores, products)
    path = f"{out_root}/sales_labelled"
    # One pass labels the lines; both tables are then cut from the written result.
    labelled.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    staged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
        f"{out_root}/sales_clean")
    staged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(
        f"{out_root}/sales_quarantine")
    clean = spark.read.parquet(f"{out_root}/sales_clean").withColumn(
        "reasons", F.array().cast("array<string>"))
    return clean.unionByName(spark.read.parquet(f"{out_root}/sales_quarantine"))
