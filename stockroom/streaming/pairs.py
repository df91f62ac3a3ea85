"""Sales lines paired with stock rows of the same day while both stream in.

Rows carry the date on which they arrived.  A row that arrives more than a few days after
its own date is late and is only reported.  So the partners of a row arrive within as many
days of it.  Each micro-batch joins what is new with the rows that still wait, and keeps on
disk only those whose partners may yet come.  Which of the streams is ahead makes no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schemas
from stockroom.sources import files
from stockroom.streaming.common import run_to_completion

WAIT_DAYS = 7
ARRIVED = T.StructField("arrived_dt", T.DateType())
SALES_FEED = T.StructType([*schemas.SALES.fields, ARRIVED])
STOCK_FEED = T.StructType([*schemas.INVENTORY.fields, ARRIVED])
# A row that arrived on this date says that its feed is complete.
END = dt.date(9999, 12, 31)
OUTPUT = ["outcome", "dt", "store_key", "prod_key", "trans_id", "sales_qty", "sales_amt", "on_hand", "out_of_stock_flg"]


def end_feed(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Add the row that ends a feed, so that no row waits for a partner any longer."""
    # Its keys are set, as rows without keys are dropped before their date of arrival is seen.
    row = {"trans_dt": END, "cal_dt": END, "arrived_dt": END, "store_key": 0, "prod_key": 0}
    spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(table: DataFrame, is_sale: bool, **columns: str) -> DataFrame:
    """``table`` in the columns that both feeds share; those that it lacks are null."""
    kinds = {"dt": "date", "store_key": "bigint", "prod_key": "bigint", "trans_id": "bigint", "sales_qty": "decimal(38,2)",
             "sales_amt": "decimal(38,2)", "on_hand": "decimal(38,2)", "out_of_stock_flg": "bigint", "arrived_dt": "date"}
    have = {c: c for c in table.columns} | columns
    return table.select(F.lit(is_sale).alias("is_sale"), *[
        (F.col(have[c]) if c in have else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])


def _outcome(rows: DataFrame, outcome: str | Column) -> DataFrame:
    return rows.withColumn("outcome", F.lit(outcome) if isinstance(outcome, str) else outcome).select(*OUTPUT)


class WaitingRows:
    """Rows of both feeds that may still find a partner, kept with each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, wait_days: int):
        self.spark, self.path, self.wait_days = spark, path.rstrip("/"), wait_days

    def before(self, batch_id: int) -> tuple[DataFrame | None, dict[bool, dt.date]]:
        """(rows, newest arrival of each feed) after the micro-batch before ``batch_id``."""
        done = [int(name) for name in files.list_children(self.spark, self.path) if int(name) < batch_id]
        if not done:
            return None, {}
        last = f"{self.path}/{max(done)}"
        return self.spark.read.parquet(f"{last}/rows"), dict(map(tuple, self.spark.read.parquet(f"{last}/newest").collect()))

    def keep(self, rows: DataFrame, newest: dict[bool, dt.date], batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id}/rows")
        self.spark.createDataFrame(list(newest.items()), "is_sale boolean, arrived_dt date").coalesce(1).write.mode(
            "overwrite").parquet(f"{self.path}/{batch_id}/newest")

    def pair(self, new: DataFrame, batch_id: int, out_path: str) -> None:
        """Write the outcomes that ``new`` settles; doing a micro-batch again writes the same rows."""
        waiting, newest = self.before(batch_id)
        for is_sale, day in new.groupBy("is_sale").agg(F.max("arrived_dt")).collect():
            newest[is_sale] = max(day, newest.get(is_sale, day))
        passed = lambda is_sale, days: F.lit(newest.get(is_sale, dt.date.min)) > F.date_add("arrived_dt", days)

        new = new.where(F.col("arrived_dt") < F.lit(END))
        late = F.coalesce(F.date_diff("arrived_dt", "dt") > self.wait_days, F.lit(False))
        keyed = F.col("dt").isNotNull() & F.col("store_key").isNotNull() & F.col("prod_key").isNotNull()
        rows = new.where(keyed & ~late).withColumn("is_new", F.lit(True))
        if waiting is not None:
            rows = rows.unionByName(waiting.withColumn("is_new", F.lit(False)))
        keys = ["dt", "store_key", "prod_key"]
        sales = rows.where("is_sale").drop("is_sale", "on_hand", "out_of_stock_flg")
        stock = rows.where("not is_sale").select(*[F.col(c).alias(f"_{c}") for c in (*keys, "arrived_dt", "is_new")],
                                                 "on_hand", "out_of_stock_flg")
        same = [F.col(c) == F.col(f"_{c}") for c in keys]
        near = F.abs(F.date_diff("arrived_dt", "_arrived_dt")) <= self.wait_days
        found = F.col("_dt").isNotNull()
        joined = sales.join(stock, [*same, near], "left").where(
            F.when(found, F.col("is_new") | F.col("_is_new")).otherwise(passed(False, self.wait_days)))
        outcomes = (_outcome(joined, F.when(found, "paired").otherwise("unpaired"))
                    .unionByName(_outcome(new.where(F.when(F.col("is_sale"), late | ~keyed).otherwise(late)),
                                          F.when(~late, "unpaired").when(F.col("is_sale"), "late_sale").otherwise("late_stock"))))
        outcomes.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        # A stock row stays until every line that it may belong to is settled.
        settled = F.when(F.col("is_sale"), passed(False, self.wait_days)).otherwise(
            passed(True, self.wait_days) & passed(False, 2 * self.wait_days))
        self.keep(rows.where(~settled).drop("is_new"), newest, batch_id)


def run_pairs(spark: SparkSession, sales_feed: str, stock_feed: str, out_path: str, checkpoint: str,
              wait_days: int = WAIT_DAYS) -> None:
    """Process the files that reached both feeds since the last run and add to ``out_path``.

    There is one row for each pair of a sales line and a stock row ('paired'), each line left
    alone ('unpaired') and each late row ('late_sale', 'late_stock').  Without a date of its
    own a row is never late, and a line without date, store or product has no partner.
    Repeated rows count each time.  Each feed must receive its rows in order of arrival, in
    files of any size.
    """
    sales, stock = [spark.readStream.schema(schema).parquet(folder)
                    for folder, schema in ((sales_feed, SALES_FEED), (stock_feed, STOCK_FEED))]
    both = _rows(sales, True, dt="trans_dt").unionByName(_rows(stock, False, dt="cal_dt", on_hand="inventory_on_hand_qty"))
    waiting = WaitingRows(spark, f"{checkpoint}/waiting", wait_days)
    query = (both.writeStream.foreachBatch(lambda new, batch_id: waiting.pair(new, batch_id, out_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)


def outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows that ``run_pairs`` has written to ``out_path``."""
    return spark.read.parquet(out_path).select(*OUTPUT)
