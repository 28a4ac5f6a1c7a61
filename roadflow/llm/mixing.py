"""Sources interleaved to target weights by Pfair scheduling.

A source's rows form blocks.  Its i-th block may start at i / weight and must end by
(i + 1) / weight, counted in blocks of the mixture; the released block with the earliest
deadline goes next.  Every stretch from the start then holds each source's weight to
within one block, however long the mixture is.

Sources of equal size and weight are scheduled as one stream and take turns in it, which
keeps each of them within a block too.  So the schedule grows with the number of blocks
and of different sizes, not with the number of sources.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.ring_sharding import cell_starts, numbered, small_table

BLOCK_ROWS = 16
#: Target weights are shares of rows to this power: large sources are held back, small ones come earlier.
DAMPING = 0.7
CELLS = 4096
#: Blocks of a stream whose slots are stored together.
RUN = 1024


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, list[int]]:
    """The slots of each stream's blocks; when a stream runs out, the others share its weight.

    Time runs so that each stream gets ``weight`` blocks in a unit; a slot takes longer the
    fewer streams are left.
    """
    ends = sorted((n / weights[s], s) for s, n in blocks.items() if n)
    rates = [0.0]
    for _, s in reversed(ends):
        rates.append(rates[-1] + weights[s])
    slots: dict[str, list[int]] = {s: [] for s in blocks}
    waiting, ready, now, over = [(0.0, s) for _, s in ends], [], 0.0, 0
    heapq.heapify(waiting)
    for slot in range(sum(blocks.values())):
        left = 1.0
        while over < len(ends) and (ends[over][0] - now) * rates[len(ends) - over] <= left:
            left -= (ends[over][0] - now) * rates[len(ends) - over]
            now, over = ends[over][0], over + 1
        if over < len(ends):
            now += left / rates[len(ends) - over]
        # Times that differ by rounding only are equal.
        while waiting and (waiting[0][0] < now * (1 - 1e-12) or not ready):
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, ((len(slots[s]) + 1) / weights[s], s))
        _, s = heapq.heappop(ready)
        slots[s].append(slot)
        if len(slots[s]) < blocks[s]:
            heapq.heappush(waiting, (len(slots[s]) / weights[s], s))
    return slots


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows with their place in a mixture of sources: ``mix_slot`` and ``mix_offset`` within the slot's block.

    ``weights`` are target weights by source; sources not named count by their damped
    share.  Every row appears once; rows of a null source are a source of their own.
    Columns named mix_slot or mix_offset are replaced; all others stay.
    """
    spark = documents.sparkSession
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("mix_slot", "mix_offset")]
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    rows = documents.select(F.struct(*columns).alias("row"), source.alias("stream"), F.xxhash64("doc_id").alias("place"))
    rows = rows.withColumn("cell", F.pmod("place", F.lit(CELLS)).cast("int"))

    named = small_table(spark, [{"stream": f"={s}", "weight": w} for s, w in (weights or {}).items()], "stream: string, weight: double")
    sources = rows.groupBy("stream").agg(F.count("*").alias("size")).join(F.broadcast(named), "stream", "left")
    kind = F.concat_ws("/", F.col("size").cast("string"), F.col("weight").cast("string"))
    sources = sources.select("stream", "size", "weight", kind.alias("kind"), F.pmod(F.xxhash64("stream"), F.lit(CELLS)).cast("int").alias("cell"))
    kinds = sources.groupBy("kind", "size", "weight").agg(F.count("*").alias("members")).collect()
    total = sum(k["size"] * k.members for k in kinds)
    target = {k.kind: k.members * ((k["size"] / total) ** DAMPING if k.weight is None else k.weight) for k in kinds}
    slots = schedule({k.kind: k.members * -(-k["size"] // block_rows) for k in kinds}, target)
    plan = [{"kind": k, "run": i // RUN, "slots": taken[i : i + RUN]} for k, taken in slots.items() for i in range(0, len(taken), RUN)]
    plan = small_table(spark, plan, "kind: string, run: long, slots: array<long>")
    members = small_table(spark, [{"kind": k.kind, "members": k.members} for k in kinds], "kind: string, members: long")

    # Rows of a source are numbered cell by cell, so that a large source spreads over many tasks.
    turns = numbered(sources, "kind", cell_starts(sources, "kind"), "stream").join(members, "kind").select("stream", "kind", "members", F.col("rank").alias("turn"))
    ranked = numbered(rows, "stream", cell_starts(rows, "stream").join(turns, "stream"), "place", "row.doc_id")
    block = F.floor(F.col("rank") / block_rows) * F.col("members") + F.col("turn")
    found = ranked.withColumn("block", block).withColumn("run", F.floor(F.col("block") / RUN)).join(plan, ["kind", "run"])
    slot = F.get("slots", F.pmod("block", F.lit(RUN)).cast("int"))
    return found.select("row.*", slot.alias("mix_slot"), F.pmod("rank", F.lit(block_rows)).cast("int").alias("mix_offset"))
