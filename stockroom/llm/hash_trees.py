"""A manifest of rows as a tree of hashes, and what the tree's root becomes when a row changes.

Rows are the leaves.  Every FANOUT consecutive nodes are hashed into one until one is
left: first within each group of rows, then over the groups.  Trees are persistent: a
changed leaf makes a version that has only its own copies of the nodes above that leaf
and shares all others.  A task holds an aligned block, which is all that lies below one node
some levels higher.  It gets the hashes beside the way from its block to the root, so each
version goes on up to the root where it began, and no task sees all versions.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.places import numbered
from stockroom.session import saved

FANOUT = 8
# Levels that a block spans: 4,096 nodes at most and those above them.
LEVELS = 4
NODE = "tree long, place long, node string, size long"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(fields: list[Column]) -> Column:
    """Hash of a row's values, each led by its length in bytes; a null is told from any text."""
    text = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def grow(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """``nodes``, a block of a tree with ``size`` nodes on this level, and up to ``most`` levels above them."""
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        last = levels[-1]
        levels.append([hashed(*last[i:i + FANOUT]) for i in range(0, len(last), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def beside(levels: list[list[str]], at: int) -> list[str]:
    """For each level above leaf ``at``, what its run holds before and after the node on the way up."""
    steps = []
    for nodes in levels[:-1]:
        start = at - at % FANOUT
        steps += ["".join(nodes[start:at]), "".join(nodes[at + 1:start + FANOUT])]
        at //= FANOUT
    return steps


def changed_path(node: str, steps: list[str]) -> list[str]:
    """The nodes that a version has of its own, from its changed leaf up to its root."""
    own = [node]
    for before, after in zip(steps[::2], steps[1::2]):
        own.append(hashed(before, own[-1], after))
    return own


def _block(most: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** most).alias("block")


def climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and, block by block, the nodes ``most`` levels above them, up to one for each tree."""
    wide = FANOUT ** most

    def roots(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        return pd.DataFrame({"tree": block.tree.iloc[:1], "place": block.place.iloc[:1] // wide,
                             "node": grow(block.node.tolist(), size, most)[-1], "size": -(-size // wide)})

    stages = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = stages[-1].select("tree", "place", "node", "size")
        stages.append(saved(below.groupBy("tree", _block(most)).applyInPandas(roots, NODE), "tree-nodes"))
        largest = -(-largest // wide)
    return stages


def descend(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """(tree, place, steps): the hashes beside the way from each of ``nodes`` to the root,
    given those of the blocks ``above``."""
    def extend(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, rest = grow(block.node.tolist(), int(block["size"].iloc[0]), most), list(upper.steps.iloc[0])
        return pd.DataFrame({"tree": block.tree, "place": block.place,
                             "steps": [beside(levels, at) + rest for at in range(len(block))]})

    return saved(_beside_blocks(nodes, above, most).applyInPandas(extend, "tree long, place long, steps array<string>"),
                 "tree-steps")


def _beside_blocks(nodes: DataFrame, above: DataFrame, most: int):
    return nodes.groupBy("tree", _block(most)).cogroup(
        above.withColumnRenamed("place", "block").groupBy("tree", "block"))


def versions(df: DataFrame, fields: list[str], group: str, edits: dict[str, str], key: str = "doc_id",
             block_levels: int = LEVELS) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``df``.

    Leaves are hashes of ``fields``.  They are ordered by ``key`` within each value of
    ``group``; rows without one form a group, which comes first.  Rows that repeat a key
    are ordered by their hash.  ``edits`` names for some fields the column with a changed
    value; where that is null, the field is as it was.  Each row is a version of its own:
    ``folded_root`` is the root with only this row changed, and ``verified`` tells whether
    that is still the root.  ``proof_sha256`` is the hash of all nodes beside the way from
    the row to the root.
    """
    old = [F.col(f) for f in fields]
    new = [F.coalesce(F.col(edits[f]), F.col(f)) if f in edits else F.col(f) for f in fields]
    edited = F.coalesce(*[F.col(c).isNotNull() & (F.col(c) != F.col(f)) for f, c in edits.items()], F.lit(False))
    leaves = saved(df.select(F.col(key).alias("_key"), F.col(group).alias("_group"), leaf_hash(old).alias("node"),
                             F.when(edited, leaf_hash(new)).alias("changed")), "leaves")
    placed = numbered(leaves, ["_key", "node"], ["_group"])
    trees = saved(numbered(placed.groupBy("_group").agg(F.count(F.lit(1)).alias("size")), ["_group"], [], "tree")
                  .withColumnRenamed("_group", "_of"), "trees")
    stages = climb(placed.join(trees, F.col("_group").eqNullSafe(F.col("_of"))).drop("_group", "_of"), block_levels)
    subroots = stages[-1].select("tree", F.col("node").alias("subroot"))
    top = climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.col("subroot").alias("node"), F.lit(trees.count()).cast("long").alias("size")), block_levels)
    root = top[-1].select("node").first()
    steps = top[-1].select("tree", "place", F.array().cast("array<string>").alias("steps"))
    for nodes in top[-2::-1]:
        steps = descend(nodes, steps, block_levels)
    steps = steps.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "steps")
    for nodes in stages[-2:0:-1]:
        steps = descend(nodes, steps, block_levels)

    def fold(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, rest = grow(block.node.tolist(), int(block["size"].iloc[0]), block_levels), list(upper.steps.iloc[0])
        ways = [beside(levels, at) + rest for at in range(len(block))]
        leaf = block.changed.where(block.changed.notna(), block.node)
        return pd.DataFrame({"_key": block._key, "tree": block.tree, "leaf": block.node,
                             "proof_sha256": [hashed(*way) for way in ways],
                             "folded_root": [changed_path(node, way)[-1] for node, way in zip(leaf, ways)]})

    kind = leaves.schema["_key"].dataType.simpleString()
    folded = _beside_blocks(stages[0], steps, block_levels).applyInPandas(
        fold, f"_key {kind}, tree long, leaf string, proof_sha256 string, folded_root string")
    return folded.join(subroots, "tree").select(
        F.col("_key").alias(key), "leaf", "subroot", F.lit(root and root[0]).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root and root[0])).alias("verified"))
