"""Texts whose word shingles overlap: an n-gram Jaccard join that returns groups.

Each distinct set of hashed shingles is ordered by hash, which orders it at
random.  Its first shingles, the prefix, lead to possible partners: a shingle that
few sets have in its prefix is an index key by itself, and a frequent one only
together with the next shingle, and only for sets that are mostly made of such.  All
sets under a key of few sets meet, and those that share part of their prefixes form
clusters; the sets under a key of many are one cluster.  Large clusters part again where prefixes have
too little in common.  Within a cluster exact overlaps decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.graph import connected_components
from stockroom.functions.joins import broadcast_if_small
from stockroom.llm.text_arrays import blocks, mix, shingle_hashes
from stockroom.session import saved

# Of linked sets at least three in four of all shingles are common.  That a pair has
# no two common neighbours among its first 48 has a chance below 1e-11.
PREFIX = 48
# Linked sets differ in at most a third as many shingles as either has.  That more than 36 of
# their first 48 differ has a chance below 1e-11 as well.
MOST_DIFFERING = 36
RARE = 16
BLOCK_SETS = 1000


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(number of the first text, sorted distinct shingles of each text), block by block."""
    for at, block in blocks(texts):
        hashes, begin = shingle_hashes(block.hashes(), block.first, width)
        out = []
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
            found = np.sort(hashes[a:b])
            out.append(found[np.append(True, found[1:] != found[:-1])] if b > a else found)
        yield at, out


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def shingle_table(df: DataFrame, width: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n, sum, xor, prefix): the size of each text's shingle set, two 64-bit
    digests that tell sets apart, and the first shingles in order of their hash."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _sets(batch[1], width):
                n = np.array([len(s) for s in sets])
                with np.errstate(over="ignore"):
                    total = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                other = np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(at, len(sets)), pa.array(n), pa.array(total.view(np.int64)),
                     pa.array(other.view(np.int64)), _lists([s[:PREFIX] for s in sets])],
                    names=["id", "n", "sum", "xor", "prefix"])
    return df.select(F.col(key).cast("long").alias("id"), text).mapInArrow(
        measure, "id long, n long, sum long, xor long, prefix array<long>")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """(node, component) for sets (id, n, prefix) that may link with others."""
    # Few shingles are in several prefixes.  Rows travel once to find those, and only those go on.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    found = saved(sets.select("id", "n", F.explode("prefix").alias("shingle")).withColumn("sets", sharing).where("sets > 1")
                  .select("id", "n", "shingle", (F.col("sets") > RARE).alias("frequent")), "shared-shingles")
    # A set with more rare shingles than can differ shares one of them with every partner.  Only
    # the others need frequent keys, so a footer under texts of their own brings none together.
    frequent = found.where("frequent")
    own = F.least("n", F.lit(PREFIX)) - F.count(F.lit(1))
    mostly_common = frequent.groupBy("id", "n").agg(own.alias("own")).where(
        F.col("own") <= F.least(F.col("n") / 3, F.lit(MOST_DIFFERING))).select("id").distinct()
    pairs = F.arrays_zip(F.col("prefix").alias("shingle"), F.slice("prefix", 2, PREFIX).alias("next"))
    both = F.when(F.col("next").isNotNull(), F.xxhash64("shingle", "next"))
    keyed = found.where("not frequent").select("id", "n", F.col("shingle").alias("key")).unionByName(
        sets.join(broadcast_if_small(saved(mostly_common, "mostly-common-sets")), "id", "left_semi")
        .select("id", "n", F.inline(pairs))
        .join(broadcast_if_small(saved(frequent.select("shingle").distinct(), "frequent-shingles")), "shingle", "left_semi")
        .select("id", "n", F.coalesce(both, "shingle").alias("key")))
    # Under a key of many sets, partners that stand next to each other by size join them all.
    # Linked sets differ in size by a quarter at most, so a wider gap parts no linked sets.
    by_size = Window.partitionBy("key").orderBy("n", "id")
    ranked = keyed.select(
        "id", "n", (F.count(F.lit(1)).over(Window.partitionBy("key")) > RARE).alias("many"),
        F.collect_list(F.struct("id", "n")).over(by_size.rowsBetween(1 - RARE, -1)).alias("before"))
    partner = F.explode(F.when(F.col("many"), F.slice("before", -1, 1)).otherwise(F.col("before")))
    met = (ranked.select("id", "n", "many", partner.alias("partner")).where("4 * partner.n >= 3 * n")
           .groupBy("id", F.col("partner.id").alias("other")).agg(F.max("many").alias("many")))
    # Two prefixes have only such shingles in common as are in several prefixes.
    shared = found.groupBy("id").agg(F.least(F.max("n"), F.lit(PREFIX)).alias("n"), F.collect_set("shingle").alias("shingles"))
    known = met.join(shared, "id").join(
        shared.select(F.col("id").alias("other"), F.col("n").alias("_n"), F.col("shingles").alias("_shingles")), "other")
    close = 3 * F.size(F.array_intersect("shingles", "_shingles")) >= F.least("n", "_n")
    clusters = saved(connected_components(known.where(F.col("many") | close), "id", "other"), "candidate-clusters")
    # A large cluster is mostly a chain of sets that only their neighbours resemble.  Prefixes, much
    # smaller than sets, tell which of its sets may link.
    large = saved(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > BLOCK_SETS)
                  .select("component"), "large-clusters")
    if large.isEmpty():
        return clusters
    inside = clusters.join(broadcast_if_small(large), "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"))
    near = linked_in_clusters(shared.join(broadcast_if_small(inside), "id"), inside, 4 * BLOCK_SETS,
                              lambda common, n, others: 3 * common >= np.minimum(n, others))
    return clusters.join(broadcast_if_small(large), "component", "left_anti").select("node", "component").unionByName(
        connected_components(near, "id", "label"))


def _link(links: Callable[[np.ndarray, int, np.ndarray], np.ndarray]):
    """Labels for the sets of one task: equal where links connect them.  ``links`` tells from
    the numbers of common shingles and the sizes of a set and of all others which ones it links with."""
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        ids, sets = frame["id"].to_numpy(), frame["shingles"].tolist()
        n, size = frame["n"].to_numpy(), np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, which = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(which, kind="stable")
        holders, count = owner[order], np.bincount(which)
        begin, first = np.cumsum(count) - count, np.cumsum(size) - size
        label, centre = np.arange(len(sets)), None
        for u in range(len(sets)):
            # Sets that the centre reaches are linked with each other; all others look at every set.
            if centre is not None and label[u] == label[centre]:
                continue
            own = which[first[u]:first[u] + size[u]]
            reach = count[own]
            at = np.repeat(begin[own] - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
            common = np.bincount(holders[at], minlength=len(sets))
            linked = links(common, n[u], n)
            linked[u] = True
            joined = np.unique(label[linked])
            label[np.isin(label, joined)] = joined[0]
            if centre is None and 2 * linked.sum() >= len(sets):
                centre = u
        low = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(low, label, ids)
        return pd.DataFrame({"id": ids, "label": low[label]})
    return link


def linked_in_clusters(sets: DataFrame, clusters: DataFrame, block_sets: int,
                       links: Callable[[np.ndarray, int, np.ndarray], np.ndarray]) -> DataFrame:
    """(id, label) edges that connect linked ones of ``sets`` (id, cluster, n, shingles) within each
    of ``clusters`` (id, cluster).

    Large clusters are compared block against block, so a task holds two blocks at most.
    """
    blocks_of = broadcast_if_small(clusters.groupBy("cluster").agg((F.count(F.lit(1)) / block_sets).cast("int").alias("last")))
    own = F.pmod(F.xxhash64("id"), F.col("last") + 1).cast("int")
    dealt = sets.join(blocks_of, "cluster").select(
        "id", "cluster", "n", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), "last")).alias("other"))
    return saved(dealt.groupBy("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
                 .applyInPandas(_link(links), "id long, label long").where("id <> label"), "shingle-links")


def near_copies(df: DataFrame, least: int = 75, width: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``df``.

    Two texts link when the Jaccard similarity of their sets of ``width``-word
    shingles, in per cent, is at least ``least`` (75 or more).  component_id is the
    smallest key that links reach.  A text of fewer words has its word sequence as
    its one shingle; null and blank texts have none and link with nothing.
    """
    table = saved(shingle_table(df, width, key, text), "shingle-sets")
    same = ["n", "sum", "xor"]
    # Texts with equal sets are one class, which goes by its smallest key.
    repeated = saved(table.where("n > 0").groupBy(*same).agg(F.min(F.struct("id")).alias("first"), F.count(F.lit(1)).alias("texts"))
                     .where("texts > 1").drop("texts"), "repeated-shingle-sets")
    named = table.join(broadcast_if_small(repeated), same, "left").withColumn(
        "class", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")))
    classes = named.where("n > 0 and first is null").unionByName(
        named.where("first is not null and id <=> class").dropDuplicates(["id", *same]))
    clusters = saved(candidate_clusters(classes.select("id", "n", "prefix")), "shingle-clusters").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _sets(batch[2], width):
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(at, len(sets)), batch[1].slice(at, len(sets)),
                     pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                    names=["id", "cluster", "n", "shingles"])
    members = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")).join(broadcast_if_small(clusters), "id")
    full = members.select("id", "cluster", "_text").mapInArrow(gather, "id long, cluster long, n long, shingles array<long>")
    found = linked_in_clusters(full, clusters, BLOCK_SETS,
                               lambda common, n, others: 100 * common >= least * (n + others - common))
    groups = saved(connected_components(found, "id", "label"), "linked-groups")
    return named.join(broadcast_if_small(groups), (F.col("class") == F.col("node")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id"))
