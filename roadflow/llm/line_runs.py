"""Repeated runs of lines, found by prefix doubling over sequences of line names.

A line's name comes from its content, and the name of 2, 4, 8, ... lines from those of
its two halves, so any run has a name after a few doublings.  Suffixes that begin with
one run, an interval of the suffix array with that common prefix, meet by its name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import Block, mix
from roadflow.llm.chunks import pieces

#: One whole line is enough, such as "All rights reserved."; lone brackets, rules and one- or two-word lines stay.
MIN_WORDS = 3


def _runs(texts: pd.Series, min_words: int) -> pd.DataFrame:
    """Shortest runs of ``min_words`` words from each line on and up to each line: text, start, end, name.

    Any longer run is a union of these, so runs repeat where all of these do.
    """
    block = Block(texts)
    breaks = np.flatnonzero(block.data == 10)
    begins = np.append(0, breaks[:-1] + 1) if len(breaks) else breaks
    first = np.append(np.searchsorted(breaks, block.ends) + 1, 0)
    first = np.concatenate(([0], first[:-1]))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    words = np.append(0, np.cumsum(np.bincount(np.searchsorted(breaks, block.words((*range(0x21),))[0]), minlength=len(breaks))))
    names = [block.hasher().spans(begins, breaks)]
    lines = np.arange(len(breaks))
    ends = np.searchsorted(words, words[:-1] + min_words)
    starts = np.searchsorted(words, words[1:] - min_words, "right") - 1
    onward = np.stack((lines, ends))[:, ends <= first[owner + 1]]
    upward = np.stack((starts, lines + 1))[:, (words[1:] >= min_words) & (starts >= first[owner])]
    start, end = np.unique(np.concatenate((onward, upward), axis=1), axis=1)
    size = end - start
    codes = np.zeros(len(start), np.uint64)
    level = np.floor(np.log2(np.maximum(size, 1))).astype(int)
    for k in range(level.max() + 1 if len(level) else 0):
        if k:
            names.append(mix(names[-1][: -(1 << (k - 1))] + mix(names[-1][1 << (k - 1) :])))
        at = level == k
        # Two overlapping halves of a power of two name a run of any length.
        codes[at] = mix(names[k][start[at]] + mix(names[k][end[at] - (1 << k)]) + size[at].astype(np.uint64))
    return pd.DataFrame({"row": owner[start], "start": start - first[owner[start]], "end": end - first[owner[start]], "name": codes.view(np.int64)})


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): texts without runs of lines that stand earlier.

    A run of ``min_words`` words or more goes if the same lines also stand in a document
    of smaller id, or further up in its own; the first copy stays.  A null text stays
    null; rows without a ``doc_id`` stay whole; rows that share one are not compared.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in (p for batch in batches for p in pieces(batch)):
            found = _runs(piece["text"], min_words)
            yield found.assign(doc_id=piece["doc_id"].to_numpy()[found["row"]]).drop(columns="row")

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null").mapInPandas(runs, "start long, end long, name long, doc_id long")
    first = named.groupBy("name").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = named.join(first, "name").where("doc_id != first.doc_id or start >= first.end")
    gone = later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    lines = F.split("text", "\n")
    dropped = F.flatten(F.transform("gone", lambda g: F.sequence(g["start"], g["end"] - 1)))
    places = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), dropped)
    kept = F.transform(places, lambda i: F.get(lines, i.cast("int")))
    rows = texts.join(gone, "doc_id", "left").withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
    return rows.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).alias("n_removed"),
    )
