"""File-system steps on any Hadoop-supported store (local, HDFS, object stores).

Listings are Spark jobs over file metadata; renames go through the Hadoop
FileSystem of the session, so the same code runs on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LANDING = "landing/"


def landed_path(root: str, listed: str) -> str:
    """Where a path from ``file_listing(root)`` lies."""
    return f"{root.rstrip('/')}/{listed.removeprefix(LANDING)}"


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every data file under ``root`` (recursively): path as ``landing/`` and the path
    below ``root``, whatever its own name, size in bytes and modification time.
    ``landed_path`` turns such a path back.  File contents are never read.  Names starting with ``_`` or ``.`` are hidden, as Spark
    hides them from all readers."""
    base = root.rstrip("/")
    fs, p = _fs(spark, base)
    qualified = fs.makeQualified(p).toString().rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(base).select("path", "length", "modificationTime"))
    rel = F.expr(f"substring(path, {len(qualified) + 2})")
    return listing.select(F.concat(F.lit(LANDING), rel).alias("path"),
                          F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (atomic on HDFS and local disks); the parent of
    ``dst`` is created when missing."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
