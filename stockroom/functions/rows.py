"""Row replication that stays balanced when one row must be repeated very often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies produced from one exploded array; larger counts are split into
# chunks of this size first, and the chunks are spread over tasks.
REPLICATE_CHUNK = 10_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with a count of 0
    or less vanish); ``count_col`` is dropped.

    A row is first split into ceil(n / chunk) chunk rows, which are
    redistributed at random over the shuffle partitions, and only then
    expanded, so no array holds more than ``chunk`` elements and a row
    repeated a billion times is expanded by many tasks.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = (df.where(n > 0)
              .select(*cols, n.alias("_n"),
                      F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("bigint"))).alias("_k")))
    spread = chunks.repartition(F.rand())
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_k") * chunk)
    return (spread.select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("_c"))
            .drop("_c"))
