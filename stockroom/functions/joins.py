"""Join helpers: size-checked broadcasts and calendar lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may hold and still be broadcast.  The
# fiscal calendar holds one row per day (about 365 a year); store and product
# dimensions grow with the business and fall back to a shuffle join above it.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most
    ``max_rows + 1`` of them.  The answer is remembered on the DataFrame."""
    known = getattr(df, "_stockroom_row_bound", None)
    if known is not None and known[0] == max_rows:
        return known[1]
    fits = df.limit(max_rows + 1).count() <= max_rows
    df._stockroom_row_bound = (max_rows, fits)
    return fits


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    ``bounded_by`` names a DataFrame with at least as many rows as ``df``
    (for example the table ``df`` was projected from), whose checked size is
    reused.  Larger inputs are left to the planner, which shuffles both sides
    and splits skewed partitions.
    """
    if fits_rows(bounded_by if bounded_by is not None else df, max_rows):
        return F.broadcast(df)
    return df


def calendar_lookup(calendar: DataFrame, *attrs: str) -> DataFrame:
    """``cal_dt`` and the requested calendar attributes, ready for a broadcast join.

    Repeated calendar dates are kept, so a date listed twice pairs twice, as
    an inner join on the calendar does.
    """
    return broadcast_if_small(calendar.select("cal_dt", *attrs), bounded_by=calendar)


def with_calendar(df: DataFrame, calendar: DataFrame, date_col: str, *attrs: str) -> DataFrame:
    """Inner-join ``df`` to the calendar on ``date_col = cal_dt``, adding ``attrs``.

    Rows whose date is null or missing from the calendar drop out.
    """
    cal = calendar_lookup(calendar, *attrs)
    if date_col == "cal_dt":
        return df.join(cal, "cal_dt")
    cal = cal.withColumnRenamed("cal_dt", "_cal_dt")
    return df.join(cal, F.col(date_col) == F.col("_cal_dt")).drop("_cal_dt")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key; keys appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return out.drop(*[f"_r_{k}" for k in keys])
