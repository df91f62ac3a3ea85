"""Shards of near-equal bytes that keep equal texts together.

Texts are dealt to a fixed number of ordered units by their hash, so equal texts
share a unit.  A minimax contiguous partition then cuts the ordered units: the
smallest capacity that lets all units fit into the shards is found by binary
search, each try filling one shard after another.  Within that capacity, every
shard takes its even part of what is left.  A unit of more than an even share has a
shard to itself, and the others are cut as if it were not there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Unit totals are all that reaches the driver: at most so many numbers at any size.
UNITS = 16_384
ROWS_PER_BUCKET = 50_000
# A unit of more than so many times the mean size dwarfs the others.
DWARFS = 4


def _fill(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each unit when every shard takes units while they fit."""
    shard, load, out = 0, 0, []
    for size in sizes:
        if load and load + size > capacity:
            shard, load = shard + 1, 0
        load += size
        out.append(shard)
    return out


def _even(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """The shard of each unit when all shards hold at most ``capacity``, none is empty
    that need not be, and each takes about the mean of what is left for it and later ones."""
    # first[k] is the earliest unit from which k shards can hold all that follows.
    first, load = [len(sizes)], capacity + 1
    for at in range(len(sizes) - 1, -1, -1):
        if load + sizes[at] > capacity:
            first.append(at)
            load = 0
        load += sizes[at]
        first[-1] = at
    first += [0] * (shards + 1 - len(first))
    out, left = [], sum(sizes)
    for later in range(min(shards, len(sizes)) - 1, -1, -1):
        start, load, mean = len(out), 0, left / (later + 1)
        while len(out) < len(sizes) - later:
            size = sizes[len(out)]
            needed = len(out) == start or len(out) < first[later]
            if not needed and (load + size > capacity or load + size / 2 > mean):
                break
            load += size
            out.append(min(shards, len(sizes)) - 1 - later)
        left -= load
    return out


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each ordered unit, with the smallest possible largest shard of runs
    of units.  A unit above an even share that dwarfs the others stands alone, in one of
    the last shards, where the others then need no more room than it."""
    rest, alone = list(range(len(sizes))), {}
    while len(rest) > 1 and shards > 1:
        largest = max(rest, key=sizes.__getitem__)
        total, others = sum(sizes[i] for i in rest), [i for i in rest if i != largest]
        if (sizes[largest] * min(shards, len(rest) / DWARFS) <= total
                or _fill([sizes[i] for i in others], sizes[largest])[-1] >= shards - 1):
            break
        shards -= 1
        alone[largest] = shards
        rest = others
    if rest:
        kept = [sizes[i] for i in rest]
        low, high = max(max(kept), -(-sum(kept) // shards)), sum(kept)
        while low < high:
            middle = (low + high) // 2
            if _fill(kept, middle)[-1] < shards:
                high = middle
            else:
                low = middle + 1
        alone.update(zip(rest, _even(kept, shards, low)))
    return [alone[i] for i in range(len(sizes))]


def shard_by_bytes(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                   units: int = UNITS) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``df``.

    size is the text's UTF-8 bytes plus one; a null text counts as empty.  Rows
    with equal texts share a shard, so one group of copies can make its shard
    larger than the others, which stay near equal.  slot numbers the rows of a shard from 0 without
    gaps, by bucket of the key's hash and then by key.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key), (F.octet_length(whole) + 1).cast("long").alias("size"),
                     F.crc32(whole.cast("binary")).alias("text_crc32"),
                     F.pmod(F.xxhash64(whole), F.lit(units)).cast("int").alias("_unit"))
    totals = rows.groupBy("_unit").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: r["_unit"])
    shard_of = cut([r["size"] for r in totals], shards)
    # Shards are made of few runs of units, so a unit's shard is the sum of the steps between runs up to it.
    steps = [(t["_unit"], shard - last) for t, shard, last in zip(totals, shard_of, [0, *shard_of]) if shard != last]
    shard = sum((F.when(F.col("_unit") >= unit, step).otherwise(0) for unit, step in steps), F.lit(0))
    buckets = 64 + sum(r["rows"] for r in totals) // ROWS_PER_BUCKET
    placed = rows.withColumn("shard", shard).withColumn(
        "_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    counts = placed.groupBy("shard", "_bucket").count()
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_bucket").orderBy(key, "text_crc32")
    return (placed.withColumn("_place", F.row_number().over(inside) - 1).join(starts, ["shard", "_bucket"])
            .select(key, "size", "text_crc32", "shard", (F.col("_start") + F.col("_place")).alias("slot")))
