"""Shards by consistent hashing with bounded loads, in DataFrame operations only.

Each shard stands at many points (virtual nodes) of a hash ring and takes the keys up to
the next point.  A shard has room for its even share; keys beyond it go on clockwise to
the next shards with room, so shards are balanced and most keys stay at their own shard
when rows are added.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
POINTS = 64
#: The ring's resolution: points lie on cell borders, and rows are numbered cell by cell.
CELL_BITS = 16


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(cell, shard) of each point, clockwise; a shard's points don't depend on the number of shards."""
    places = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            places.setdefault(int.from_bytes(digest) >> (64 - CELL_BITS), shard)
    return sorted(places.items())


def filled(loads: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each arc go: (arc, first rank, end rank, shard, first slot).

    Shards take their own keys first, then those that found their shard full.
    """
    share, more = divmod(sum(loads.values()), shards)
    room = [share + (shard < more) for shard in range(shards)]
    used, plan, left = [0] * shards, [], []

    def take(arc: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            plan.append((arc, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
        return taken

    for arc, count in sorted(loads.items()):
        taken = take(arc, 0, count, owners[arc])
        left.append((arc, taken, count - taken))
    for arc, rank, count in left:
        step = arc
        while count:
            step = (step + 1) % len(owners)
            taken = take(arc, rank, count, owners[step])
            rank, count = rank + taken, count - taken
        # Every shard has a point and the rooms add up to all keys, so the walk ends.
    return plan


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of few rows as a constant in the plan."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def cell_starts(rows: DataFrame, key: str) -> DataFrame:
    """(key, cell, before): the number of rows of each key in the cells before each of its cells."""
    earlier = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(key, "cell").agg(F.count("*").alias("n"))
    return cells.select(key, "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def numbered(rows: DataFrame, key: str, starts: DataFrame, *order: str) -> DataFrame:
    """The rows with ``rank``, gapless from 0 for each key, by ``cell`` and then in the given order.

    No task sorts more than a cell of a key; further columns of ``starts`` are added.
    """
    at = F.row_number().over(Window.partitionBy(key, "cell").orderBy(*order)) - 1
    return rows.withColumn("at", at).join(starts, [key, "cell"]).withColumn("rank", F.col("before") + F.col("at")).drop("at", "before", "cell")


def assign_shards(rows: DataFrame, salt: Column | None = None, shards: int = SHARDS) -> DataFrame:
    """The rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold equal numbers of rows, or one apart.  Keys are ``doc_id`` with ``salt``, by
    default the text's checksum, so rows without an id and repeated ids spread too; equal
    rows are told apart by order alone.  Columns named shard or slot are replaced; all
    others stay.
    """
    spark = rows.sparkSession
    points = ring(shards)
    owners = [shard for _, shard in points]
    arcs, arc = [], 0
    for cell in range(1 << CELL_BITS):
        arc += arc < len(points) and points[arc][0] < cell
        arcs.append(arc % len(points))
    arc_of = F.from_json(F.lit(json.dumps(arcs)), "array<int>")

    key = F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary")) if salt is None else salt)
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"), key.alias("place"))
    placed = placed.withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int"))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n")).withColumn("arc", arc_of[F.col("cell")])
    loads = {r.arc: r.n for r in cells.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    plan = [dict(zip(("arc", "low", "high", "shard", "slot"), p, strict=True)) for p in filled(loads, owners, shards)]
    plan = small_table(spark, plan, "arc: int, low: long, high: long, shard: int, slot: long")

    earlier = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("cell", "arc", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_cell = Window.partitionBy("cell").orderBy("place", "row.doc_id")
    ranked = placed.withColumn("at", F.row_number().over(in_cell) - 1).join(cells, "cell").withColumn("rank", F.col("before") + F.col("at"))
    found = ranked.join(F.broadcast(plan), "arc").where("rank >= low and rank < high")
    return found.select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
