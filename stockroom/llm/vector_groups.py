"""Groups of near-equal embeddings: spherical k-means cells, cosines inside them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.graph import connected_components
from stockroom.session import saved

# A task compares two blocks of so many vectors, and of fewer where vectors are long.
BLOCK_ROWS = 8192
BLOCK_VALUES = 2_000_000
STRIP_ROWS = 512
FIT_ROWS = 50_000
# The centres and their distances travel to every task: at 4,000 cells these take 130 MB.
MOST_CELLS = 4_000
DEALT_ROWS = 1_000


def _matrix(column: pd.Series) -> np.ndarray:
    values = np.stack(column.to_numpy()).astype(np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_cells(vectors: DataFrame, cells: int, seed: int = 0) -> np.ndarray:
    """Unit centres of ``cells`` spherical k-means cells, fitted on about FIT_ROWS
    vectors.  Where the centres lie changes the work of a search, not its result."""
    share = min(1.0, FIT_ROWS / max(1, vectors.count()))
    chosen = vectors.where(F.pmod(F.xxhash64("vec", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    points = saved(chosen.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features")), "cells")
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(points)
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _deal(centres: np.ndarray, least: float):
    """Rows (home, cells, vec, copies, embedding): each vector with its nearest cell, and
    with all cells where it is compared, as a guest in those other than its own.

    Linked unit vectors are at most sqrt(2 - 2 * least) apart.  When they lie on two sides
    of the plane between two centres, neither is farther than that from the plane, so a
    vector that is farther has no links beyond it.  Of two cells, only one sends guests to
    the other, by turns, so each pair of vectors meets once.
    """
    reach, cells = math.sqrt(max(0.0, 2 - 2 * least)), len(centres)
    # The small addition outweighs the rounding of distances between close centres.
    limit = reach * np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + 1e-6
    low, high = np.arange(cells)[:, None], np.arange(cells)
    sends = np.where(low < high, (low + high) % 2 == 0, (low + high) % 2 == 1) & (low != high)
    limit[~sends] = -np.inf

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (whole[at:at + DEALT_ROWS] for whole in frames for at in range(0, len(whole), DEALT_ROWS)):
            near = _matrix(frame["embedding"]) @ centres.T
            home = near.argmax(axis=1)
            inside = near[np.arange(len(near)), home][:, None] - near <= limit[home]
            inside[np.arange(len(near)), home] = True
            out = frame.assign(home=home, cells=[np.flatnonzero(row) for row in inside])
            yield out[["home", "cells", "vec", "copies", "embedding"]]
    return deal


def _lowest(linked: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest label of each row and of the columns it links with."""
    out = own.copy()
    for at in range(0, len(own), STRIP_ROWS):
        part = np.where(linked[at:at + STRIP_ROWS], other, np.iinfo(np.int64).max).min(axis=1)
        out[at:at + STRIP_ROWS] = np.minimum(out[at:at + STRIP_ROWS], part)
    return out


def _compare(least: float):
    """For two blocks of a cell, or one with itself: how many links each vector has
    there, copies counted, and a label that linked vectors share."""
    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        rows, columns = frame[frame["own"] == key[1]], frame[frame["own"] == key[2]]
        if rows.empty or columns.empty:
            return pd.DataFrame({"vec": [], "label": [], "links": []})
        a, b = rows["vec"].to_numpy(), columns["vec"].to_numpy()
        copies_a, copies_b = rows["copies"].to_numpy(), columns["copies"].to_numpy()
        unit_a, unit_b = _matrix(rows["embedding"]), _matrix(columns["embedding"]).T
        linked = np.empty((len(a), len(b)), dtype=bool)
        links_a, links_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        for at in range(0, len(a), STRIP_ROWS):
            strip = slice(at, at + STRIP_ROWS)
            part = unit_a[strip] @ unit_b >= least
            if key[1] == key[2]:
                part &= a[strip, None] < b
            linked[strip] = part
            row, column = np.nonzero(part)
            np.add.at(links_a, row + at, copies_b[column])
            np.add.at(links_b, column, copies_a[row + at])
        some_a, some_b = links_a > 0, links_b > 0
        linked, a, b = linked[some_a][:, some_b], a[some_a], b[some_b]
        label_a, label_b = a, b
        while len(a):
            low_a = _lowest(linked, label_a, label_b)
            low_b = _lowest(linked.T, label_b, low_a)
            if (low_a == label_a).all() and (low_b == label_b).all():
                break
            label_a, label_b = low_a, low_b
        return pd.DataFrame({"vec": np.concatenate([a, b]), "label": np.concatenate([label_a, label_b]),
                             "links": np.concatenate([links_a[some_a], links_b[some_b]])})
    return compare


def near_groups(df: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``df``.

    Two vectors link when their cosine, in double precision, is at least ``least``.
    n_links counts the other vectors that a vector links with; component_id is the
    smallest key that links reach, and the row with that key is the one kept.
    Vectors that are null, empty, zero, or hold null or non-finite values link with
    nothing.  All vectors must otherwise have one length.  Equal vectors are
    compared once.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = df.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("embedding"))
    distinct = saved(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("id").alias("vec"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    count = distinct.count()
    if not count:
        return df.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"),
                         F.lit(True).alias("kept"))
    length = len(distinct.first()["embedding"])
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_VALUES // length))
    cells = min(MOST_CELLS, -(-count // block_rows))
    centres = fit_cells(distinct, cells) if cells > 1 else np.ones((1, length))
    kind = distinct.schema["embedding"].dataType.simpleString()
    dealt = saved(distinct.mapInPandas(
        _deal(centres, least), f"home int, cells array<int>, vec long, copies long, embedding {kind}"), "cells")
    # A cell's own vectors fill its first blocks and guests the others; guests do not meet guests.
    blocks = lambda rows: F.ceil(F.count_if(rows) / block_rows).cast("int")
    sizes = dealt.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
        blocks(F.col("home") == F.col("cell")).alias("_own"), blocks(F.col("home") != F.col("cell")).alias("_guest"))
    placed = dealt.select("home", F.explode("cells").alias("cell"), "vec", "copies", "embedding").join(
        F.broadcast(sizes), "cell").where("_own > 0")
    at_home, drawn = F.col("home") == F.col("cell"), F.xxhash64("vec")
    own = F.when(at_home, F.pmod(drawn, F.col("_own"))).otherwise(F.col("_own") + F.pmod(drawn, F.col("_guest")))
    last = F.when(at_home, F.col("_own") + F.col("_guest")).otherwise(F.col("_own")) - 1
    pairs = placed.select("cell", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"),
                          "vec", "copies", "embedding")
    found = saved(pairs.groupBy("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                  .applyInPandas(_compare(least), "vec long, label long, links long"), "vector-links")
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("vec <> label"), "vec", "label")
    classes = distinct.join(links, "vec", "left").join(groups, distinct["vec"] == groups["node"], "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"))
    return rows.join(classes, "embedding", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id")).withColumn(
        "kept", F.col(key) == F.col("component_id"))
