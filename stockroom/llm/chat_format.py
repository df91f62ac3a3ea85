"""Reply trees as training conversations: one formatted text for each chosen branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.session import saved

START, END = "<|im_start|>", "<|im_end|>"
TREE = ["tree", "node"]


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some, so no
    text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread(df: DataFrame, tree: str, order: str, role: str = "role", text: str = "text") -> DataFrame:
    """Messages of plain threads as reply trees without branches.

    Each row answers the one before it, by ``order`` (nulls first), then role and
    text.  The result has the columns that best_paths reads, every score being 0.
    """
    position = F.row_number().over(Window.partitionBy(tree).orderBy(order, role, text)).cast("long")
    rows = df.select(F.col(tree).alias("tree"), position.alias("node"), F.col(role).alias("role"),
                     F.col(text).alias("text"))
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best root-to-leaf paths of each tree, one row for each message.

    ``messages`` has tree, node, parent, score, role and text.  Self-joins double
    the length of the known path above every message until all reach their root,
    so a thread of n messages takes about log2(n) joins.  Paths are ranked by the
    mean score of their messages (null: 0), then length, then leaf.  A message
    whose parent is missing starts a tree's path; messages on a cycle are on none.
    Messages without a tree id form one tree.
    Returns tree, path (from 1), depth (from 1), role and text.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # joins match null inside a struct
    edges = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("total"), "parent")
    known = edges.select("tree", F.col("node").alias("parent")).distinct()
    up = saved(edges.join(known.withColumn("_there", F.lit(True)), ["tree", "parent"], "left").select(
        *TREE, F.when(F.col("_there"), F.col("parent")).alias("above"), "total", F.lit(1).cast("long").alias("depth")),
        "reply-steps")
    # Messages that have reached their root leave the joins, so few long threads cost little.
    steps, longest = [], messages.count()
    finished, open_ = up.where("above is null"), up.where("above is not null")
    while 2 ** len(steps) <= longest and not open_.isEmpty():
        steps.append(open_)
        reached = finished.unionByName(open_).select(
            "tree", F.col("node").alias("above"), F.col("above").alias("_above"), F.col("total").alias("_total"),
            F.col("depth").alias("_depth"))
        up = saved(open_.join(reached, ["tree", "above"]).select(
            *TREE, F.col("_above").alias("above"), (F.col("total") + F.col("_total")).alias("total"),
            (F.col("depth") + F.col("_depth")).alias("depth")), "reply-steps")
        finished, open_ = finished.unionByName(up.where("above is null")), up.where("above is not null")
    answered = edges.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = finished.join(answered, TREE, "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node")
    chosen = leaves.withColumn("path", F.row_number().over(best)).where(F.col("path") <= keep)
    on_path = chosen.select("tree", "node", "path")
    for step in reversed(steps):  # every distance to the leaf is one sum of powers of two
        above = on_path.join(step, TREE).select("tree", F.col("above").alias("node"), "path")
        on_path = saved(on_path.unionByName(above), "reply-paths")
    return (on_path.join(finished.select(*TREE, "depth"), TREE).join(messages.select(*TREE, "role", "text"), TREE)
            .select("tree.tree", "path", "depth", "role", "text"))


def format_paths(paths: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One conversation for each path: tree, path, formatted, loss_spans.

    ``loss_spans`` lists (start, length) in code points of the texts to train on,
    those of ``trained_role``.  Null texts and roles are empty.  Control strings in
    texts are escaped; roles are percent-encoded where they hold other than
    letters, digits and ``.-*_``.
    """
    text = escape(F.coalesce("text", F.lit("")))
    turns = paths.select("tree", "path", "depth", text.alias("text"), F.coalesce("role", F.lit("")).alias("role"),
                         F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"))
    turns = turns.withColumn("turn", F.concat("head", "text", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn").cast("long")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(
        start.alias("start"), F.length("text").cast("long").alias("length")))
    ordered = turns.withColumn("span", span).groupBy("tree", "path").agg(
        F.sort_array(F.collect_list(F.struct("depth", "turn", "span"))).alias("turns"))
    return ordered.select(
        "tree", "path", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were given."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))
    parts = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
