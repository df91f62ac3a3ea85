"""Loading staged header CSV files into typed catalog tables.

The five raw tables are (re)created with their declared types; each staged
file is read skipping one header line and binding columns by position, as
a warehouse bulk load does.  Declared NOT NULL and varchar(n) limits are not
enforced by Spark, so violations are counted over the loaded table (a
columnar scan of the limited columns) and the rows are loaded regardless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.sources.csv import read_csv_by_position

# Raw catalog table -> (schema, source table whose declared limits apply).
RAW_TABLES = {
    "store": (schemas.STORE, "stores"),
    "sales": (schemas.SALES, "pos_sales"),
    "calendar": (schemas.CALENDAR, "calendar_days"),
    "product": (schemas.PRODUCT, "products"),
    "inventory": (schemas.INVENTORY, "inventory"),
}


def create_raw_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace when absent; drop and recreate the five typed tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, (schema, _) in RAW_TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", source="parquet", schema=schema)


def _violation_counts(table: str):
    _, source = RAW_TABLES[table]
    nulls = [F.col(c).isNull() for c in schemas.NOT_NULL.get(source, [])]
    longs = [F.coalesce(F.char_length(c) > n, F.lit(False))
             for c, n in schemas.VARCHAR_LIMITS.get(source, [])]

    def any_of(conds):
        if not conds:
            return F.lit(0)
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        return F.count(F.when(F.coalesce(cond, F.lit(False)), 1))

    return [F.count(F.lit(1)).alias("rows"), any_of(nulls).alias("nulls"),
            any_of(longs).alias("longs")]


def load_raw_table(spark: SparkSession, database: str, table: str, path: str) -> tuple:
    """Overwrite ``database.table`` with the staged file at ``path``; return
    (table, rows loaded, null violations, length violations)."""
    schema, _ = RAW_TABLES[table]
    read_csv_by_position(spark, path, schema).write.insertInto(f"{database}.{table}", overwrite=True)
    got = spark.table(f"{database}.{table}").agg(*_violation_counts(table)).first()
    return table, int(got["rows"]), int(got["nulls"]), int(got["longs"])


def load_raw_tables(spark: SparkSession, stage: dict[str, str], database: str,
                    location: str | None = None) -> DataFrame:
    """Create the raw tables and load each from its staged file; report rows
    loaded and declared-constraint violations per table."""
    create_raw_tables(spark, database, location)
    report = [load_raw_table(spark, database, t, stage[t]) for t in RAW_TABLES]
    return spark.createDataFrame(
        report, "table_name string, rows_loaded bigint, null_violations bigint, length_violations bigint")
