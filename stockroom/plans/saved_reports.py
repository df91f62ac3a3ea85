"""Saved SQL reports over the source tables, each published as a catalog table of its own."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.tables import register, sql_over_views

LOG = logging.getLogger(__name__)


def run_reports(spark: SparkSession, tables: dict[str, DataFrame], reports: dict[str, str], database: str,
                path: str) -> DataFrame:
    """Run every SQL text of ``reports`` and publish its rows as ``<database>.<name>``.

    Texts read ``tables`` by name.  Results are written under the new folder ``path``
    first, and a report's table is replaced only then.  One that fails is logged; it
    publishes nothing, keeps an earlier result and stops no other.

    Returns (report, succeeded, result_rows, total_amount), read from what was published;
    the total is that of a column ``amount``, where there is one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name, text in reports.items():
        try:
            sql_over_views(spark, tables, text).write.parquet(f"{path}/{name}")
        except PySparkException as error:
            LOG.warning("report %s failed: %s", name, error)
            rows.append((name, False, None, None))
            continue
        register(spark, f"{database}.{name}", f"{path}/{name}")
        published = spark.table(f"{database}.{name}")
        total = F.sum("amount").cast("decimal(38,2)") if "amount" in published.columns else F.lit(None)
        rows.append((name, True, *published.agg(F.count(F.lit(1)), total).first()))
    return spark.createDataFrame(rows, "report string, succeeded boolean, result_rows bigint, total_amount decimal(38,2)")
