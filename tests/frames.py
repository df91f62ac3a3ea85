"""Builders for small typed test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from stockroom import schemas


def _convert(value, dtype):
    if value is None or value == "":
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType):
        return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
    if isinstance(dtype, T.LongType):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return value if isinstance(value, bool) else str(value).lower() == "true"
    if isinstance(dtype, T.DoubleType):
        return float(value)
    return value


def frame(spark, schema: T.StructType, columns: list[str], rows: list[tuple]):
    """A DataFrame of ``schema`` whose listed ``columns`` take the given values;
    other columns are null."""
    fields = {f.name: f.dataType for f in schema.fields}
    data = []
    for row in rows:
        given = dict(zip(columns, row))
        data.append(tuple(_convert(given.get(f), fields[f]) for f in fields))
    return spark.createDataFrame(data, schema)


def sales(spark, columns, rows):
    return frame(spark, schemas.SALES, columns, rows)


def inventory(spark, columns, rows):
    return frame(spark, schemas.INVENTORY, columns, rows)


def stores(spark, columns, rows):
    return frame(spark, schemas.STORE, columns, rows)


def products(spark, columns, rows):
    return frame(spark, schemas.PRODUCT, columns, rows)


def calendar(spark, first: str, days: int, week_end: int = 6, first_week: int = 202401):
    """A calendar of ``days`` consecutive days from ``first``; day numbers run
    0..6 with ``week_end`` the last day of each week."""
    start = dt.date.fromisoformat(first)
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        dow = i % 7
        week = first_week + i // 7
        rows.append((d, "Fiscal", str(dow), d.strftime("%A"), week // 100, week % 100, week,
                     1, (week // 100) * 100 + 1, 1, (week // 100) * 10 + 1))
    return spark.createDataFrame(rows, schemas.CALENDAR)


def as_tuples(df, columns=None):
    """Rows as sorted tuples (None sorts first) for multiset comparison."""
    cols = columns or df.columns
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
