"""Gapless places of rows in a global order, without one task that sees all rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.session import saved

# monotonically_increasing_id() counts a partition's rows in its lower bits.
PARTITION_SHIFT = 33


def numbered(df: DataFrame, order: list[str], within: list[str], name: str = "place") -> DataFrame:
    """``df`` with each row's place by ``order`` (nulls first) among the rows that agree
    in ``within``, counted from 0 without gaps; rows without a value there form a group.

    Rows are dealt by ranges of both, so a large group is spread over many tasks.  Only
    the number of rows that a range has of each group is added up across ranges.
    """
    by = [*within, *order]
    rows = saved(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "_at", F.monotonically_increasing_id()), "numbered-rows").withColumn("_range", F.shiftright("_at", PARTITION_SHIFT))
    runs = rows.groupBy("_range", *within).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(runs.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).select(
        F.col("_range").alias("_r"), *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)], "_first", "_start"),
        "numbered-starts")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_w{i}")) for i, c in enumerate(within)], F.col("_range") == F.col("_r"))
    return rows.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_at") - F.col("_first")).alias(name))
