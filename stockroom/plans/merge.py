"""Keyed upserts and incremental appends for parquet tables in the catalog.

Parquet files are immutable, so a table that is "updated in place" is kept
as numbered versions under one root: a merge writes the merged rows to the
next version folder and repoints the catalog table to it.  Readers of the
table name always see a complete version, and rerunning a merge with the
same batch produces the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rows import replicate_rows
from stockroom.session import saved
from stockroom.sources import files


def latest_per_key(batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row sorting last by all columns in table order
    (nulls first).  Rows with a null key column are rejected."""
    cols = batch.columns
    valid = batch
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    best = valid.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch's chosen row
    for every batch key (replacing or inserting)."""
    chosen = latest_per_key(batch.select(*target.columns), keys)
    kept = target.join(chosen.select(*keys), keys, "left_anti")
    return kept.unionByName(chosen)


class VersionedTable:
    """A catalog table backed by versioned folders ``<root>/v<n>``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")

    def _version_path(self, n: int) -> str:
        return f"{self.root}/v{n:06d}"

    def current_version(self) -> int:
        loc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where(
            F.col("col_name") == "Location").first()["data_type"]
        return int(loc.rstrip("/").rsplit("/v", 1)[1])

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 and register the table on it."""
        path = self._version_path(0)
        df.write.mode("overwrite").parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.catalog.createTable(self.name, path=path, source="parquet")

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version and repoint the table to it."""
        n = self.current_version() + 1
        path = self._version_path(n)
        if files.exists(self.spark, path):
            raise RuntimeError(f"version folder {path} already exists")
        df.write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name)

    def upsert(self, batch: DataFrame, keys: list[str]) -> DataFrame:
        """Merge ``batch`` into the table on ``keys`` and return the table."""
        self.replace(merge_by_key(self.spark.table(self.name), batch, keys))
        return self.spark.table(self.name)


def missing_copies(snapshot: DataFrame, target: DataFrame) -> DataFrame:
    """Rows of ``snapshot`` not yet in ``target``, counting copies: a row held
    k times by the snapshot and j times by the target yields k - j copies.
    Nulls compare equal.  Both sides are folded to (row, count) first."""
    cols = snapshot.columns
    k = snapshot.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    j = target.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_j"))
    j = j.select(*[F.col(c).alias(f"_t_{c}") for c in cols], "_j")
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        cond = eq if cond is None else cond & eq
    need = (k.join(j, cond, "left")
            .select(*cols, (F.col("_k") - F.coalesce(F.col("_j"), F.lit(0))).alias("_n")))
    return replicate_rows(need, "_n")


# Hidden from readers of the table, as Spark hides all names that start with an underscore.
DIGESTS = "_digests"


class IncrementalAppender:
    """Appends the new lines of cumulative daily snapshots to a parquet table.

    Each run compares a digest of every date's lines first.  The table's digests are kept
    beside its files, so a run reads only those that came since the last comparison.  Dates of
    which the table has nothing are appended as they are.  Rows are matched, with copy counts, only
    on other dates that differ, so a line that replaces another one on an old date is appended too.
    All these dates reach the parquet scans as an ``IN`` filter; appended files are
    clustered by date, so row-group statistics skip the rest of the history.
    Missing lines are appended and the snapshot date is recorded in a commit
    log.  A run stopped midway is completed by rerunning it; rerunning a
    committed date appends nothing.
    """

    def __init__(self, spark: SparkSession, table_path: str, log_path: str, schema,
                 date_col: str = "trans_dt"):
        self.spark, self.table_path, self.log_path, self.schema = spark, table_path, log_path, schema
        self.date_col = date_col

    def table(self) -> DataFrame:
        if files.exists(self.spark, self.table_path):
            return self.spark.read.parquet(self.table_path).select(*self.schema.fieldNames())
        return self.spark.createDataFrame([], self.schema)

    def _digest(self, rows: DataFrame, *by: str) -> DataFrame:
        """The number of lines and two sums of their hashes for each group ``by``."""
        fields = self.schema.fieldNames()
        total = lambda h: F.sum(h.cast("decimal(38,0)"))
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), total(F.xxhash64(*fields)).alias("one"),
                                     total(F.xxhash64(F.lit(1), *fields)).alias("other"))

    def kept_digests(self) -> DataFrame:
        """Digests of files of the table by file and date, as runs kept them."""
        root = f"{self.table_path}/{DIGESTS}"
        folders = [f"{root}/{name}" for name in files.list_children(self.spark, root) if not name.startswith("_")]
        schema = (f"file_name string, {self.date_col} {self.schema[self.date_col].dataType.simpleString()}, "
                  "lines bigint, one decimal(38,0), other decimal(38,0)")
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def table_digests(self) -> DataFrame:
        """Digests of all files of the table by file and date; only files without kept ones are read.

        A file never changes once written.  Files of a stopped run, or those that others added, have
        no digests yet, and digests of files that are gone do not count.
        """
        present = {name for name in files.list_children(self.spark, self.table_path) if name[0] not in "_."}
        known = {r[0] for r in self.kept_digests().select("file_name").distinct().collect()}
        if present - known:
            rows = self.spark.read.parquet(self.table_path).select("*", "_metadata.file_name")
            # Moved in whole, so that a stopped run never leaves a file with some of its dates only.
            root, name = f"{self.table_path}/{DIGESTS}", uuid.uuid4().hex
            self._digest(rows.where(F.col("file_name").isin(present - known)), "file_name", self.date_col).write.parquet(
                f"{root}/_{name}")
            files.move(self.spark, f"{root}/_{name}", f"{root}/{name}")
        return self.kept_digests().where(~F.col("file_name").isin(known - present))

    def changed_dates(self, snapshot: DataFrame) -> DataFrame:
        """Dates (null included) whose lines differ between snapshot and table, by their number
        and two sums of line hashes, with the snapshot's ``lines`` and whether they are ``all_new``."""
        d, parts = self.date_col, ("lines", "one", "other")
        have = self.table_digests().groupBy(F.col(d).alias("_d")).agg(
            F.struct(*[F.sum(c).alias(c) for c in parts]).alias("_t"))
        both = self._digest(snapshot, d).join(have, F.col(d).eqNullSafe(F.col("_d")), "left")
        return both.where(F.col("_t").isNull() | (F.struct(*parts) != F.col("_t"))).select(
            d, "lines", F.col("_t").isNull().alias("all_new"))

    def missing(self, snapshot: DataFrame) -> tuple[DataFrame, int, DataFrame | None]:
        """(lines of dates that the table has nothing of, their number, lines missing on other dates)."""
        d, snap = self.date_col, snapshot.select(*self.schema.fieldNames())
        if not files.exists(self.spark, self.table_path):
            return snap, snap.count(), None
        # One row per calendar date at most: a bounded list, sent as a literal filter.
        dates = self.changed_dates(snap).collect()

        def on(picked: list) -> Column:
            known = [r[0] for r in picked if r[0] is not None]
            keep = F.col(d).isin(known) if known else F.lit(False)
            return keep | F.col(d).isNull() if len(known) < len(picked) else keep

        new, partly = [r for r in dates if r["all_new"]], [r for r in dates if not r["all_new"]]
        rest = missing_copies(snap.where(on(partly)), self.table().where(on(partly))) if partly else None
        return snap.where(on(new)), sum(r["lines"] for r in new), rest

    def last_committed(self):
        if not files.exists(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path).agg(F.max("snapshot_date")).first()[0]

    def append(self, snapshot: DataFrame, snapshot_date) -> int:
        """Append the missing lines of ``snapshot`` and commit ``snapshot_date``.
        Returns the number of lines appended."""
        new, added, rest = self.missing(snapshot)
        if rest is not None:
            # Written aside first, so that no append reads the folder it extends.
            rest = saved(rest, "missing-lines")
        if added:
            new.write.mode("append").parquet(self.table_path)
        if rest is not None:
            added += rest.count()
            rest.write.mode("append").parquet(self.table_path)
        log = self.spark.createDataFrame([(snapshot_date, added)], "snapshot_date date, rows_added bigint")
        log.write.mode("append").parquet(self.log_path)
        return added
