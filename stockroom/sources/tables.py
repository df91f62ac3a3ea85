"""Access to the source tables stored as parquet under one root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened source tables of one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def sales(self) -> DataFrame:
        return self.table("pos_sales")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("calendar_days")

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def landing(self) -> DataFrame:
        return self.table("landing_files")


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run
    ``sql`` (Spark SQL, CTEs allowed) over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def register(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog table ``name`` show the Parquet files at ``path``.

    A table with the same columns is pointed there in one step, so its readers find the
    old rows or the new ones; otherwise it is made anew.
    """
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == spark.read.parquet(path).dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
