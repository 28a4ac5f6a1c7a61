"""The trie of conversations by their turns, built by bursting containers.

All conversations start in one container under the root.  A container that holds more than
a bounded number of distinct conversations bursts: the next turns become trie heads, counted
by Spark, with smaller containers under them.  What is left is sorted by path, and each
container is swept into nodes in one pass that keeps the current branch only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import checkpoint_root

#: Distinct conversations that a container holds at most.
CONTAINER = 4096
NODE = "a long, b long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning; ``ends``: each conversation with the node (a, b) of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def turn_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path) of each conversation: 128 bits (a, b) that name its beginning up to each turn, and the turn's bytes.

    The first element stands for the beginning without turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "place", F.xxhash64(role, text).alias("u"), F.xxhash64(text, role).alias("v"), F.octet_length(text).cast("long").alias("size")
    )
    so_far = Window.partitionBy("conv_id").orderBy("place", "u", "v").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", F.count("place").over(so_far))
    named = F.when(F.col("depth") > 0, F.struct("depth", *[F.bit_xor(code).over(so_far).alias(name) for name, code in _codes().items()], "size"))
    rows = rows.select("conv_id", named.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("path"))
    root = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in ("a", "b", "size")]))
    return rows.select("conv_id", F.concat(root, F.transform("path", lambda t: F.struct(t["a"], t["b"], t["size"]))).alias("path"))


def _codes() -> dict:
    """Each turn's code depends on its depth, so that the exclusive or of a beginning's codes tells the order too."""
    real = F.col("place").isNotNull()
    return {"a": F.when(real, F.xxhash64("depth", "u")), "b": F.when(real, F.xxhash64("v", "depth"))}


@dataclass
class _Open:
    """A node on the current branch of a sweep."""

    depth: int
    name: tuple
    size: int
    conv: int | None = None
    n: int = 0
    leaves: int = 0
    saved: int = 0
    children: list = field(default_factory=list)


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of sorted containers; a container's head comes without its own bytes and parent (depth -1)."""
    branch, done = [], []

    def close(depth: int) -> None:
        while branch and branch[-1].depth > depth:
            node = branch.pop()
            done.extend((*child[:4], node.conv, *child[4:]) for child in node.children)
            if not branch:
                done.append((*node.name, node.conv, -1, None, node.n, len(node.children), node.leaves, node.saved))
                return
            saved = node.saved + (node.n - 1) * node.size
            above = branch[-1]
            above.children.append((*node.name, node.conv, node.depth, node.n, len(node.children), node.leaves or 1, saved))
            above.n, above.leaves, above.saved = above.n + node.n, above.leaves + (node.leaves or 1), above.saved + saved
            above.conv = node.conv if above.conv is None else min(above.conv, node.conv)

    for frame in frames:
        for conv, n, head, a, b, size in zip(*(frame[c] for c in ("conv_id", "n", "head", "a", "b", "size")), strict=True):
            names = list(zip(a.tolist(), b.tolist(), strict=True))
            common = next((i for i, node in enumerate(branch) if head + i >= len(names) or node.name != names[head + i]), len(branch))
            close(head + common - 1 if common else -1)
            branch.extend(_Open(depth, names[depth], int(size[depth])) for depth in range(head + common, len(names)))
            last = branch[-1]
            last.n += n
            last.conv = conv if last.conv is None else min(last.conv, conv)
        yield pd.DataFrame(done, columns=[c.split()[0] for c in NODE.split(", ")]).astype({"parent_conv_id": "Int64"})
        done.clear()
    close(-1)
    yield pd.DataFrame(done, columns=[c.split()[0] for c in NODE.split(", ")]).astype({"parent_conv_id": "Int64"})


def build(turns: DataFrame, container: int = CONTAINER) -> Trie:
    """The trie of all conversations of ``turns`` (conv_id, place, role, text).

    Turns follow each other by ``place``, ties by content; a row without a place only says
    that the conversation exists.  A null role or text is empty, and rows without a conv_id
    belong to no conversation.  A node's ``conv_id`` is the smallest conversation that starts
    with it; ``saved_bytes`` sums, over its subtree, the text bytes that conversations share.
    An empty table gives no nodes.  One conversation's turns (24 bytes each) fit in a row.
    """
    checkpoint_root(turns.sparkSession)
    paths = turn_paths(turns).withColumn("end", F.element_at("path", -1)).checkpoint()
    ends = paths.select("conv_id", "end.a", "end.b")
    held = paths.groupBy("end.a", "end.b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("path").alias("path"))
    held = held.select("conv_id", "n", "path").checkpoint()

    # Burst the containers that hold too much, by more turns at once in each round.
    heads = [_heads(held, 0, 0)]
    settled, head, step = [], 0, 1
    large = held.count() > container
    while large:
        found = _heads(held, head + 1, head + step).checkpoint()
        heads.append(found)
        settled.append(held.where(F.size("path") <= head + step).withColumn("head", F.size("path") - 1))
        head, step = head + step, step * 2
        held = held.where(F.size("path") > head)
        crowded = found.where((F.col("depth") == head) & (F.col("held") > container)).select("a", "b", F.lit(True).alias("crowded"))
        large = not crowded.isEmpty()
        if large:
            held = held.select("*", F.col("path")[head]["a"].alias("a"), F.col("path")[head]["b"].alias("b")).join(crowded, ["a", "b"], "left").drop("a", "b").checkpoint()
            settled.append(held.where("crowded is null").drop("crowded").withColumn("head", F.lit(head)))
            held = held.where("crowded").drop("crowded")
    settled.append(held.withColumn("head", F.lit(head)))
    rows = reduce(DataFrame.unionByName, settled)

    name = F.col("path")[F.col("head")]
    sorted_rows = rows.repartition(name["a"], name["b"]).sortWithinPartitions("path")
    swept = sorted_rows.select("conv_id", "n", "head", *[F.col(f"path.{c}").alias(c) for c in ("a", "b", "size")]).mapInPandas(_sweep, NODE).checkpoint()
    upper = _finish_heads(reduce(DataFrame.unionByName, heads), swept.where("depth = -1"), rows)
    return Trie(swept.where("depth >= 0").unionByName(upper), ends)


def _heads(held: DataFrame, low: int, high: int) -> DataFrame:
    """The nodes at depths ``low`` to ``high`` of the conversations held, and how many distinct ones each has below it."""
    depth = F.explode(F.sequence(F.lit(low), F.least(F.lit(high), F.size("path") - 1))).alias("depth")
    rows = held.where(F.size("path") > low).select("conv_id", "n", "path", depth)
    at, above = F.col("path")[F.col("depth")], F.get("path", F.col("depth") - 1)
    rows = rows.select("conv_id", "n", "depth", at["a"].alias("a"), at["b"].alias("b"), at["size"].alias("size"), above["a"].alias("up_a"), above["b"].alias("up_b"))
    same = [F.max(c).alias(c) for c in ("depth", "size", "up_a", "up_b")]
    return rows.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.count("*").alias("held"), *same)


def _finish_heads(heads: DataFrame, below: DataFrame, rows: DataFrame) -> DataFrame:
    """Heads with what their containers and the heads under them add up to."""
    zero = F.lit(0).cast("long")
    facts = ["conv_id", "depth", "n_convs", "size", "up_a", "up_b"]
    sums = ["n_children", "n_leaves", "saved_bytes"]
    parts = heads.select("a", "b", *facts, *[zero.alias(c) for c in sums])
    none = [F.lit(None).cast("long").alias(c) for c in facts]
    parts = parts.unionByName(below.select("a", "b", *none, *sums))
    parts = parts.unionByName(heads.where("depth > 0").select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), *none, F.lit(1).cast("long").alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_bytes")))
    own = parts.groupBy("a", "b").agg(*[F.max(c).alias(c) for c in facts], *[F.sum(c).alias(c) for c in sums])
    own = own.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
    own = own.withColumn("saved_bytes", F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("size")).checkpoint()

    # Each head counts once, at the conversation that names it, for all heads on that conversation's path.
    level = F.explode(F.sequence(F.lit(0), F.col("head"))).alias("depth")
    levels = rows.select("conv_id", "path", level).select("conv_id", "depth", F.col("path")[F.col("depth")].alias("node"), zero.alias("n_leaves"), zero.alias("saved_bytes"))
    levels = levels.select("conv_id", "depth", "node.a", "node.b", "n_leaves", "saved_bytes")
    counted = own.select("conv_id", "depth", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"), "n_leaves", "saved_bytes")
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    levels = levels.unionByName(counted).select("a", "b", *[F.sum(c).over(from_here).alias(c) for c in ("n_leaves", "saved_bytes")])
    totals = levels.where("a is not null and n_leaves + saved_bytes > 0").groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    parents = own.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = own.drop("n_leaves", "saved_bytes", "size").join(totals, ["a", "b"]).join(parents, ["up_a", "up_b"], "left")
    return nodes.select(*[c.split()[0] for c in NODE.split(", ")])
