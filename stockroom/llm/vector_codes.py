"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Components are whole numbers, so a block of vectors holds few distinct ones in each
dimension.  These are listed in a dictionary, and the squared difference of each to every
entry is tabulated once; the distances of all parts are then sums of table rows that the
dictionary codes point to.  All arithmetic is exact, so results do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import saved

# Greater components could overflow 64-bit sums of squares.
LARGEST = 1 << 28
# Vectors whose distances are summed together: few enough to stay in a core's cache.
ROWS = 2048


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part`` the first nearest row of ``entries`` and their squared distance."""
    width = part.shape[1]
    spread = max((int(abs(a).max()) for a in (part, entries) if a.size), default=0)
    exact = np.int32 if (2 * spread) ** 2 * max(width, 1) < 1 << 31 else np.int64
    tables = []
    for values, known in zip(part.T, entries.T):
        codes, dictionary = pd.factorize(values)
        tables.append((codes, ((dictionary[:, None] - known[None, :]) ** 2).astype(exact)))
    best, distance = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
    for at in range(0, len(part), ROWS):
        sums = np.zeros((min(ROWS, len(part) - at), len(entries)), exact)
        for codes, table in tables:
            sums += table[codes[at:at + ROWS]]
        chosen = sums.argmin(axis=1)
        best[at:at + ROWS], distance[at:at + ROWS] = chosen, sums[np.arange(len(sums)), chosen]
    return best, distance


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), width)


def _means(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; entries without any stay."""
    width = sum(book.shape[1] for book in books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in books]
        sums = [np.zeros(book.shape, np.int64) for book in books]
        for batch in batches:
            rows = _matrix(batch[0], width)
            for part, book, count, total in zip(np.split(rows, len(books), axis=1), books, counts, sums):
                best, _ = nearest(part, book)
                order = np.argsort(best, kind="stable")
                used, starts = np.unique(best[order], return_index=True)
                if len(used) and book.shape[1]:
                    count[used] += np.diff(np.append(starts, len(order)))
                    total[used] += np.add.reduceat(part[order], starts, axis=0)
        for number, (count, total) in enumerate(zip(counts, sums)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            seen = count[entry] > 0
            entry, place = entry[seen], place[seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), number)), pa.array(entry), pa.array(place), pa.array(total[entry, place]),
                 pa.array(count[entry])], names=["part", "entry", "place", "total", "parts"])

    schema = "part long, entry long, place long, total long, parts long"
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    # As many rows as the codebooks have numbers, whatever the size of the table.
    moved = vectors.select("_values").mapInArrow(add_up, schema).groupBy("part", "entry", "place").agg(
        exact("total"), exact("parts")).collect()
    after = [book.copy() for book in books]
    for row in moved:
        after[row["part"]][row["entry"], row["place"]] = int(row["total"]) // int(row["parts"])
    return after


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks in order, joined by commas."""
    return hashlib.sha256(",".join(str(n) for book in books for n in book.ravel().tolist()).encode()).hexdigest()


def compress(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
             entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """(key, label, code, error, label_error, codebooks_sha256) for the vectors of ``df``.

    Components are multiplied by ``scale`` and rounded down.  Codebooks start from the
    vectors with the smallest keys and are refined over all rows.  ``code`` has two hex
    digits for each part (``entries`` is 256 at most), ``error`` is the squared distance to what the code stands for,
    and ``label_error`` its sum over all rows with that label, those without one together.

    Vectors that are null or hold null or non-finite components have no row.  Others need
    the commonest length (of equally common ones the greatest) that can be cut into
    ``parts``, and components within LARGEST after scaling; a vector that fails this has
    null in place of a code and errors, and no part in the codebooks.  Rows that repeat a
    key each count.  An empty table gives an empty result.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = df.where(F.col(vector).isNotNull() & finite)
    lengths = kept.groupBy(F.size(vector).alias("n")).count().where(F.col("n") % parts == 0)
    common = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    width = common["n"] if common else 0
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = (F.size(vector) == width) & ~F.exists(vector, lambda x: F.abs(x.cast("double")) * scale >= LARGEST)
    rows = saved(kept.select(F.col(key).alias("_key"), F.col(label).alias("_label"),
                             F.when(fits, scaled).cast("array<int>").alias("_values")), "scaled-vectors")
    usable = rows.where("_values is not null")
    first = usable.orderBy("_key", "_values").limit(entries).select("_values").collect()
    start = np.array([r["_values"] for r in first], dtype=np.int64).reshape(len(first), width)
    books = np.split(start, parts, axis=1)
    for _ in range(rounds if first else 0):
        books = _means(usable, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = np.split(_matrix(batch[2], width), parts, axis=1)
            found = [nearest(part, book) for part, book in zip(pieces, books)]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8).tobytes().hex()
            digits = 2 * parts
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array([codes[i:i + digits] for i in range(0, len(codes), digits)], pa.string()),
                 pa.array(sum(distance for _, distance in found))], names=["_key", "_label", "code", "error"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = usable.mapInArrow(encode, f"_key {kind['_key']}, _label {kind['_label']}, code string, error long")
    others = rows.where("_values is null").select("_key", "_label", F.lit(None).cast("string").alias("code"),
                                                  F.lit(None).cast("long").alias("error"))
    coded = saved(coded.unionByName(others), "vector-codes")
    totals = saved(coded.groupBy(F.col("_label").alias("_same")).agg(F.sum("error").alias("_total")), "label-errors")
    return coded.join(totals, F.col("_label").eqNullSafe(F.col("_same"))).select(
        F.col("_key").alias(key), F.col("_label").alias(label), "code", "error",
        F.when(F.col("error").isNotNull(), F.col("_total")).alias("label_error"),
        F.lit(digest(books)).alias("codebooks_sha256"))
