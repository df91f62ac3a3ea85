"""Mixing sources to target weights with Sainte-Laguë block quotas.

Each source gets a target share of words by weight, at most a given number of
times its own size.  The mix is cut into blocks of equal words, and blocks are
dealt to the sources, and within a source to its shards, by highest quotients:
the next block goes where target / (2 * blocks so far + 1) is largest.  Every
shard then takes its quota of blocks from its documents in a seeded random order,
whole copies of the shard first.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.llm.quality_rules import BLANKS, WHITE_SPACE
from stockroom.session import saved

BLOCK_WORDS = 16
ROWS_PER_SHARD = 20_000
# Sources are configured by name; one row for each shard of each reaches the driver.
MAX_GROUPS = 1_000_000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is
    cut off there is shared again by weight among the others."""
    out, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        each = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else each * weights[i]
        if not full:
            break
        total -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def quotas(shares: Sequence[float], blocks: int) -> list[int]:
    """``blocks`` seats dealt to ``shares`` by Sainte-Laguë's highest quotients."""
    total = sum(shares)
    if not total or not blocks:
        return [0] * len(shares)
    # Seats whose quotient reaches a common bar all come first.  This bar is so high that
    # they can't be too many, and leaves about one for each share to deal singly.
    early = max(0.0, blocks - sum(share > 0 for share in shares) / 2)
    seats = [int(share * early / total + 0.5) if early else 0 for share in shares]
    agenda = [(-share / (2 * n + 1), i) for i, (share, n) in enumerate(zip(shares, seats)) if share]
    heapq.heapify(agenda)
    for _ in range(blocks - sum(seats)):
        _, i = agenda[0]
        seats[i] += 1
        heapq.heapreplace(agenda, (-shares[i] / (2 * seats[i] + 1), i))
    return seats


def mix(df: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.5, most: float = 2.0,
        key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """(key, size, source_size, target, taken) for every row of ``df``.

    ``weigh`` maps the sources, by code point with null last, to their weights.
    size counts the words of the text (null: none); the mix takes ``share`` times
    all words.  taken says how many words the mix takes from the row, repeats
    counted, and never exceeds ``most`` times its size rounded up to whole copies.
    A source without words takes nothing.  The same seed gives the same mix.
    """
    core = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))
    size = F.when(core != "", F.size(F.split(core, WHITE_SPACE))).otherwise(0).cast("long")
    sized = saved(df.select(F.col(key), F.col(source).alias("_source"), size.alias("size")), "mix-sizes")
    shards = 1 + sized.count() // ROWS_PER_SHARD
    sized = sized.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(shards)).cast("int"))
    groups = sized.groupBy("_source", "_shard").agg(F.sum("size").alias("words")).limit(MAX_GROUPS + 1).collect()
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} sources and shards: name fewer sources")
    plan = df.sparkSession.createDataFrame(
        _plan([tuple(g) for g in groups], weigh, share, most),
        "_source string, _shard int, source_size long, target double, _words long, _quota long")
    # Documents come in random order, and a shard's quota is taken from the front.
    order = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), key), key, "size")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = sized.withColumn("_start", start)
    same = placed["_source"].eqNullSafe(plan["_source"]) & (placed["_shard"] == plan["_shard"])
    copies = F.coalesce(F.expr("_quota div nullif(_words, 0)"), F.lit(0))
    rest = F.greatest(F.lit(0), F.least("size", F.col("_quota") - copies * F.col("_words") - F.col("_start")))
    return placed.join(F.broadcast(plan), same).select(
        key, "size", "source_size", "target", (copies * F.col("size") + rest).cast("long").alias("taken"))


def _plan(groups: list[tuple], weigh: Callable, share: float, most: float) -> list[tuple]:
    by_source: dict[str | None, list[tuple[int, int]]] = {}
    for name, shard, words in sorted(groups, key=lambda g: (g[0] is None, g[0] or "", g[1])):
        by_source.setdefault(name, []).append((shard, words))
    sizes = [sum(words for _, words in shards) for shards in by_source.values()]
    wanted = targets(sizes, weigh(list(by_source)), share * sum(sizes), most)
    seats = quotas(wanted, round(sum(wanted) / BLOCK_WORDS))
    return [(name, shard, size, target, words, min(quota * BLOCK_WORDS, int(most * words)))
            for (name, shards), size, target, n in zip(by_source.items(), sizes, wanted, seats)
            for (shard, words), quota in zip(shards, quotas([words for _, words in shards], n))]


def cycle_weights(sources: list[str | None], cycle: Sequence[float] = (5, 2, 1)) -> list[float]:
    """Weights that repeat ``cycle`` over the sources in their order."""
    return [cycle[i % len(cycle)] for i in range(len(sources))]
