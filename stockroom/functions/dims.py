"""Choosing one set of attributes per key from dimension tables with repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_nulls_last(dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """One row per non-null ``key``: the attributes of the row whose ``attrs`` tuple
    sorts first, each column ascending with nulls last.

    Computed as one aggregate of a sort struct, so it runs as a partial
    (map-side) plus final aggregation with no window or sort.
    """
    sort_key = F.struct(*[c for a in attrs for c in (F.col(a).isNull().alias(f"_n_{a}"), F.col(a))])
    best = F.min(sort_key).alias("_best")
    out = dim.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])
