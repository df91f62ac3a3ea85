"""Streaming out-of-stock alerts from the inventory stream.

Two queries share the stream: one forwards each (day, store, product) the
first time a row flags it out of stock to an append-only alert sink (each
key once, kept by de-duplication state); the other keeps the running count
of flagged rows and the latest scheduled delivery per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources import files
from stockroom.streaming.common import UpdateLog, run_to_completion

KEY = ["cal_dt", "store_key", "prod_key"]
ALERT_COUNTS = T.StructType([
    T.StructField("cal_dt", T.DateType()), T.StructField("store_key", T.LongType()),
    T.StructField("prod_key", T.LongType()), T.StructField("flagged_rows", T.LongType()),
    T.StructField("next_delivery_dt", T.DateType()),
])


def flagged_rows(inventory_stream: DataFrame) -> DataFrame:
    cond = (F.col("out_of_stock_flg") == 1)
    for k in KEY:
        cond = cond & F.col(k).isNotNull()
    return inventory_stream.where(cond)


def run_out_of_stock_alerts(inventory_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    flagged = flagged_rows(inventory_stream)
    first = (flagged.select(*KEY).dropDuplicates(KEY)
             .withColumn("alerted_at", F.current_timestamp()))
    q1 = (first.writeStream.outputMode("append").format("parquet")
          .option("path", f"{out_root}/alerts").option("checkpointLocation", f"{checkpoint}/alerts")
          .trigger(availableNow=True).start())
    counts = flagged.groupBy(*KEY).agg(F.count(F.lit(1)).alias("flagged_rows"),
                                       F.max("next_delivery_dt").alias("next_delivery_dt"))
    log = UpdateLog(f"{out_root}/alert_counts", KEY, ALERT_COUNTS)
    q2 = (counts.writeStream.outputMode("update").foreachBatch(log.write_batch)
          .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start())
    run_to_completion(q1)
    run_to_completion(q2)


def alert_table(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per alerted key with its flagged row count and latest delivery date."""
    counts = UpdateLog(f"{out_root}/alert_counts", KEY, ALERT_COUNTS).current(spark)
    if not files.exists(spark, f"{out_root}/alerts"):
        return spark.createDataFrame([], ALERT_COUNTS)
    alerts = spark.read.parquet(f"{out_root}/alerts").select(*KEY)
    return alerts.join(counts, KEY).select(*KEY, "flagged_rows", "next_delivery_dt")
