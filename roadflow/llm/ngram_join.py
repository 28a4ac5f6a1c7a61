"""Near copies by Jaccard similarity of word shingles: a rare-first prefix-filtering join.

Shingles are ordered from the rarest in the corpus to the most frequent.  Two sets that
are similar enough share a shingle among the first few of each, so only documents that
meet in such a prefix are compared; length, positional and suffix filters drop most of
these pairs before the sets are intersected, once per pair.  Links found early join
documents into groups, and pairs within a group need no comparison of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import Block, mix, ranges
from roadflow.llm.chunks import CHUNK_BYTES, chunk_count, dealt, in_order, packed, pieces
from roadflow.llm.components import connected
from roadflow.session import scratch_dir

SPACE = (0x20, *range(0x09, 0x0E))
#: 64-bit words of a set's parity sketch, by which the suffix filter bounds differences.
SKETCH = 4
#: Text hashed at once; hashing takes some fifty times as much memory.
HASHED_BYTES = 256 << 10
#: Shingles before a common one that tell whether the pair has met already.
EARLIER = 3


def shingle_sets(texts: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and their number."""
    found = [_shingles(part["text"], width) for part in pieces(texts.to_frame("text"), HASHED_BYTES)]
    return np.concatenate([np.empty(0, np.uint64), *[codes for codes, _ in found]]), np.concatenate([np.empty(0, np.int64), *[counts for _, counts in found]])


def _shingles(texts: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    block = Block(texts, lower=True)
    starts, ends, first = block.words(SPACE)
    words = block.hasher().spans(starts, ends)
    counts = np.diff(first)
    whole = np.maximum(counts - width + 1, 0)
    at = ranges(first[:-1], whole)
    codes = np.zeros(len(at), np.uint64)
    for k in range(width):
        codes = mix(codes + words[at + k])
    sets, places = [], np.append(0, np.cumsum(whole))
    for i, count in enumerate(counts):
        if count >= width:
            sets.append(np.unique(codes[places[i] : places[i + 1]]))
        else:
            text = b" ".join(block.raw[a:b] for a, b in zip(starts[first[i] : first[i + 1]], ends[first[i] : first[i + 1]], strict=True))
            sets.append(np.frombuffer(hashlib.blake2b(text, digest_size=8).digest() if count else b"", np.uint64))
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.fromiter(map(len, sets), np.int64, len(sets))


def _profiles(documents: DataFrame, width: int, percent: int, chunks: int) -> DataFrame:
    """One row per document: set size, digest, and where its prefix may meet another, the prefix and the set."""
    cells = np.uint64(chunks)

    def counted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes, _ = shingle_sets(in_order(rows)["text"], width)
        found = packed((codes >> np.uint64(32)).astype(np.uint32), (codes % cells).astype(np.int64), chunks)
        return pd.DataFrame({"bucket": [b for b, _ in found], "chunk": key[0], "cells": [v.tobytes() for _, v in found]})

    def frequent(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(rows["cells"]), np.uint32)
        order = np.argsort(values, kind="stable")
        senders = np.repeat(np.arange(len(rows)), rows["cells"].map(len).to_numpy() // 4)[order]
        values = values[order]
        heads = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        counts = np.diff(np.append(heads, len(values)))
        # Eight steps to a doubling order shingles well enough, and alike in every chunk.
        steps = np.repeat(np.minimum(np.round(8 * np.log2(counts)), 255).astype(np.uint8), counts)
        wanted = (steps > 0) & np.concatenate(([True], (values[1:] != values[:-1]) | (senders[1:] != senders[:-1])))
        found = packed(np.flatnonzero(wanted), senders[wanted], len(rows))
        return pd.DataFrame({
            "chunk": [rows["chunk"].iat[b] for b, _ in found], "bucket": key[0],
            "cells": [values[v].tobytes() for _, v in found], "steps": [steps[v].tobytes() for _, v in found],
        })

    def profiled(key: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        rows = in_order(rows)
        codes, counts = shingle_sets(rows["text"], width)
        known = [(np.uint64(b) << np.uint64(32)) | np.frombuffer(c, np.uint32) for b, c in zip(replies["bucket"], replies["cells"], strict=True)]
        known, steps = np.concatenate([*known, np.empty(0, np.uint64)]), np.frombuffer(b"".join(replies["steps"]), np.uint8)
        order = np.argsort(known)
        known, steps = np.append(known[order], ~np.uint64(0)), np.append(steps[order], np.uint8(0))
        cell = ((codes % cells) << np.uint64(32)) | (codes >> np.uint64(32))
        at = np.searchsorted(known, cell)
        steps = np.where(known[at] == cell, steps[at], np.uint8(0))
        result, end = [], 0
        for doc_id, count in zip(rows["doc_id"], counts, strict=True):
            own, often, end = codes[end : end + count], steps[end : end + count], end + count
            prefix = count - -(-percent * count // 100) + 1 if count else 0
            # Shingles of one document alone come first and meet nothing.
            alone = int(np.count_nonzero(often == 0))
            row = [doc_id, count, hashlib.blake2b(own.tobytes(), digest_size=16).digest(), None, alone, None, None]
            if alone < prefix:
                shared = np.flatnonzero(often)
                row[3] = own[shared[np.lexsort((own[shared], often[shared]))[: prefix - alone]]].view(np.int64)
                odd = np.bincount((own % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
                row[5] = np.packbits(odd.astype(np.uint8)).view(np.int64)
                row[6] = own.view(np.int64)
            result.append(row)
        return pd.DataFrame(result, columns=["doc_id", "n_shingles", "digest", "prefix", "alone", "sketch", "shingles"])

    texts = dealt(documents, chunks).groupBy("chunk")
    counts = texts.applyInPandas(counted, "bucket int, chunk int, cells binary").groupBy("bucket")
    replies = counts.applyInPandas(frequent, "chunk int, bucket int, cells binary, steps binary").groupBy("chunk")
    return texts.cogroup(replies).applyInPandas(
        profiled, "doc_id long, n_shingles long, digest binary, prefix array<long>, alone long, sketch array<long>, shingles array<long>"
    )


def _needed(size: Column, other: Column, percent: int) -> Column:
    """Smallest overlap of two sets of these sizes that are similar enough."""
    return F.ceil((size + other) * percent / F.lit(100 + percent) - F.lit(1e-9))


def _may_link(a: str, b: str, percent: int, first: bool) -> Column:
    """Length, positional and suffix filters for two documents that meet at a shingle of their prefixes.

    The sets' parity sketches differ in no more bits than the sets do in shingles.  With
    ``first``, pairs that have met at an earlier shingle are left out: where they first meet,
    all that they have in common lies ahead.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    needed = _needed(n, m, percent)
    left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    before = F.least(F.col(f"{a}.place"), F.col(f"{b}.place"))
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    overlap = (left >= needed) & ~F.arrays_overlap(f"{a}.earlier", f"{b}.earlier") if first else left + before >= needed
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (apart <= n + m - 2 * needed) & overlap


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_copies(documents: DataFrame, width: int = 4, percent: int = 85, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document's group of near copies: (doc_id, n_shingles, component_id).

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is ``percent`` or more; a group is all that links reach, named by its
    smallest ``doc_id``.  Fewer words than ``width`` form one shingle; null texts and
    texts without words have no shingles and link with nothing.  Rows that share a
    ``doc_id`` count as one document in groups; rows without one are left out.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "near-copies")
    _profiles(documents, width, percent, chunk_count(documents, chunk_bytes)).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    classes = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = profiles.where("n_shingles > 0").select("doc_id", "digest").join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    sets = profiles.where("prefix is not null").join(classes.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    met = sets.select("doc_id", F.col("n_shingles").alias("n"), "alone", "sketch", "prefix", F.posexplode("prefix").alias("at", "token"))
    earlier = F.slice("prefix", F.greatest(F.col("at") - EARLIER + 1, F.lit(1)), F.least("at", F.lit(EARLIER)))
    met = met.select("token", "doc_id", "n", (F.col("alone") + F.col("at")).alias("place"), "sketch", earlier.alias("earlier"))
    several = met.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("token")
    met.join(several, "token", "left_semi").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    def compare(now: DataFrame, central: bool) -> DataFrame:
        """Links between groups that meet at a shingle: with its most central document, or all."""
        seen = now.select("token", F.struct("place", "n", "doc_id", "group", "sketch", "earlier").alias("u"))
        several = seen.groupBy("token").agg(F.min("u").alias("v"), F.min("u.group").alias("low"), F.max("u.group").alias("high")).where("low < high")
        others = several.select("token", "v") if central else seen.join(several.select("token"), "token", "left_semi").withColumnRenamed("u", "v")
        pairs = seen.join(others, "token").where((F.col("u.group") != F.col("v.group")) & _may_link("u", "v", percent, first=not central))
        pairs = pairs.select(F.least("u.doc_id", "v.doc_id").alias("a"), F.greatest("u.doc_id", "v.doc_id").alias("b")).distinct()
        _links(pairs, sets, percent).write.parquet(f"{folder}/links-{'central' if central else 'other'}")
        return spark.read.parquet(f"{folder}/links-{'central' if central else 'other'}")

    links = compare(met.withColumn("group", F.col("doc_id")), central=True)
    groups = connected(links).withColumnRenamed("node", "doc_id")
    links = links.union(compare(met.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")), central=False))

    # A document id whose rows hold different texts joins their groups.
    groups = connected(links.union(copies))
    return profiles.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
