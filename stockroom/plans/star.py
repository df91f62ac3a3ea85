"""The weekly fact and its dimensions as catalog tables, for reporting tools and other sessions.

Every publication writes all tables into a new folder.  The catalog's tables are pointed
to it once all are written, and the view, which joins that publication's own files, is
replaced in one step.  So readers of the view never see parts of two publications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.weekly import weekly_fact_one_row_per_key
from stockroom.plans.merge import latest_per_key
from stockroom.sources.tables import register

# Key of each dimension in the fact.
DIMENSIONS = {"store": "store_key", "product": "prod_key", "week": "yr_wk_num"}
VIEW = "fact_view"


def with_unknown_keys(dimension: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """One row for each key of ``dimension``, and one that is otherwise null for each key
    that only ``fact`` has; ``_added`` tells them apart."""
    known = latest_per_key(dimension, [key]).withColumn("_added", F.lit(False))
    missing = fact.select(key).distinct().join(known.select(key), key, "left_anti")
    return known.unionByName(missing.withColumn("_added", F.lit(True)), allowMissingColumns=True)


def star(sales: DataFrame, inventory: DataFrame, calendar: DataFrame, stores: DataFrame,
         products: DataFrame) -> dict[str, DataFrame]:
    """The fact with one row per key, and its dimensions."""
    weeks = calendar.select("yr_wk_num", "yr_mnth_num", "yr_qtr_num", "yr_num")
    return {"fact": weekly_fact_one_row_per_key(sales, inventory, calendar).where("yr_wk_num is not null"),
            "store": stores, "product": products, "week": weeks}


def publish(spark: SparkSession, tables: dict[str, DataFrame], database: str, path: str) -> DataFrame:
    """Write ``tables`` under the new folder ``path``, register them and the view in ``database``,
    and report (object_name, row_count, added_keys, revenue) as another session reads them.

    All objects of an earlier publication are replaced; its files stay where they are.
    """
    tables["fact"].write.parquet(f"{path}/fact")
    fact = spark.read.parquet(f"{path}/fact")
    added = {}
    for name, key in DIMENSIONS.items():
        rows = with_unknown_keys(tables[name], fact, key)
        rows.write.partitionBy("_added").parquet(f"{path}/keys/{name}")
        rows = spark.read.schema(rows.schema).parquet(f"{path}/keys/{name}")
        added[name] = rows.where("_added").count()
        rows.drop("_added").write.parquet(f"{path}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in tables:
        register(spark, f"{database}.{name}", f"{path}/{name}")
    joins = " ".join(f"JOIN parquet.`{path}/{name}` AS {name} USING ({key})" for name, key in DIMENSIONS.items())
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{VIEW} AS SELECT * FROM parquet.`{path}/fact` {joins}")
    return report(spark.newSession(), database, added)


def report(spark: SparkSession, database: str, added: dict[str, int]) -> DataFrame:
    """Row count and revenue of every object in ``database``."""
    parts = []
    for name in ("fact", *DIMENSIONS, VIEW):
        revenue = F.lit(None) if name in DIMENSIONS else F.sum("total_sale_amt")
        parts.append(spark.table(f"{database}.{name}").agg(
            F.count(F.lit(1)).alias("row_count"), revenue.cast("decimal(38,2)").alias("revenue")).select(
            F.lit(name).alias("object_name"), "row_count", F.lit(added.get(name, 0)).cast("bigint").alias("added_keys"), "revenue"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
