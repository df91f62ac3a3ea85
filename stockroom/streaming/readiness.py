"""Streaming readiness of landing batches, as listing rows arrive.

For each (date, table) the stream keeps whether a counted file has been
seen and the earliest modification time of such a file.  Readiness is
derived from these sets, so it does not depend on the order or grouping of
arriving rows; ``ready_at`` is when the last required table first arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators import readiness
from stockroom.streaming.common import UpdateLog, run_to_completion

TABLE_STATE = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("table_name", T.StringType()),
    T.StructField("present", T.BooleanType()), T.StructField("first_at", T.TimestampType()),
])


def table_arrivals(listing_stream: DataFrame) -> DataFrame:
    parsed = readiness.parse_manifest(listing_stream).where(F.col("batch_date").isNotNull())
    counted = ~F.col("is_marker") & (F.col("size_bytes") > 0)
    return parsed.groupBy("batch_date", "table_name").agg(
        F.coalesce(F.max(counted), F.lit(False)).alias("present"),
        F.min(F.when(counted, F.col("modified_at"))).alias("first_at"))


def run_readiness_monitor(listing_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    log = UpdateLog(f"{out_root}/table_arrivals", ["batch_date", "table_name"], TABLE_STATE)
    q = (table_arrivals(listing_stream).writeStream.outputMode("update")
         .foreachBatch(log.write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)


def readiness_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Readiness per date (as the batch gate decides it) plus ``ready_at``."""
    state = UpdateLog(f"{out_root}/table_arrivals", ["batch_date", "table_name"],
                      TABLE_STATE).current(spark)
    req = sorted(readiness.REQUIRED_TABLES)
    req_arr = F.array(*[F.lit(t) for t in req])
    per_date = state.groupBy("batch_date").agg(
        F.collect_set(F.when(F.col("present"), F.col("table_name"))).alias("_p"),
        F.max(F.when(F.col("table_name").isin(req), F.col("first_at"))).alias("_last_first"))
    missing = F.array_sort(F.array_except(req_arr, F.col("_p")))
    ready = F.size(missing) == 0
    return per_date.select(
        "batch_date", ready.alias("is_ready"), missing.alias("missing"),
        F.array_sort(F.array_except(F.col("_p"), req_arr)).alias("unexpected"),
        F.when(ready, F.col("_last_first")).alias("ready_at"))


def alert_feed(spark: SparkSession, out_root: str) -> DataFrame:
    """Dates whose batch is not (yet) complete, with their missing tables."""
    return readiness_table(spark, out_root).where(~F.col("is_ready"))
