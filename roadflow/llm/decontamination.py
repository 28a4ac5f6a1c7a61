"""Passages of test items in training documents, found through a positional inverted index.

The index is a table: each row holds the word postings of a few megabytes of documents,
so building and searching it need no shuffle, and a stored index serves later test sets.
A search starts from the postings of each window's rarest words, shifted by their offset
in the window, and intersects them with those of the other words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import Block, ranges
from roadflow.llm.chunks import PIECE_BYTES, pieces

SEPARATORS = (*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))
WINDOW = 13
#: Test items are sent to the executors in blocks of about this size, one search each.
ITEM_BLOCK_BYTES = 16 << 20
#: Alignments looked at together in a task.
CANDIDATES = 1 << 21


def _word_codes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    block = Block(texts, lower=True)
    starts, ends, first = block.words(SEPARATORS)
    return block.hasher().spans(starts, ends), first


def build_index(documents: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Postings of every word of every document; each row covers ``doc_ids``.

    ``first`` has the position of each document's first word in the row, and one more;
    ``words``, ``counts`` and ``places`` have each word's code, number and positions.
    A null text has no words.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in (p for batch in batches for p in pieces(batch, piece_bytes)):
            codes, first = _word_codes(piece["text"])
            places = np.argsort(codes, kind="stable")
            words = codes[places]
            heads = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))[: len(words)])
            counts = np.diff(np.append(heads, len(words)))
            yield pd.DataFrame({
                "doc_ids": [[None if pd.isna(i) else i for i in piece["doc_id"]]], "first": [first.astype(np.int32).tobytes()],
                "words": [words[heads].tobytes()], "counts": [counts.astype(np.int32).tobytes()], "places": [places.astype(np.int32).tobytes()],
            })

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(index, "doc_ids array<string>, first binary, words binary, counts binary, places binary")


class _Windows:
    """The windows of a block of items: word numbers, length and item of each."""

    def __init__(self, items: pd.DataFrame, width: int):
        codes, first = _word_codes(items["text"])
        self.vocabulary, words = np.unique(codes, return_inverse=True)
        counts = np.diff(first)
        windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        starts = ranges(first[:-1], windows)
        self.items = np.repeat(np.arange(len(items)), windows)
        self.names = items["item_id"].tolist()
        self.sizes = np.minimum(counts, width)[self.items]
        at = starts[:, None] + np.arange(width)
        inside = np.arange(width) < self.sizes[:, None]
        self.words = np.where(inside, words[np.minimum(at, max(len(words) - 1, 0))] if len(words) else at, -1)


def _occurrences(row: tuple, windows: _Windows, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in one row of the index, and the position where each begins."""
    first, words = np.frombuffer(row.first, np.int32), np.frombuffer(row.words, np.uint64)
    counts, places = np.frombuffer(row.counts, np.int32).astype(np.int64), np.frombuffer(row.places, np.int32)
    at = np.searchsorted(words, windows.vocabulary)
    known = np.flatnonzero(at < len(words))
    known = known[words[at[known]] == windows.vocabulary[known]]
    lists, sizes = np.zeros(len(at), np.int64), np.zeros(len(at) + 1, np.int64)
    lists[known], sizes[known] = (np.cumsum(counts) - counts)[at[known]], counts[at[known]]
    line = np.full(len(places), -1, np.int64)
    line[places[ranges(lists[known], sizes[known])]] = np.repeat(known, sizes[known])

    often = np.where(windows.words >= 0, sizes[windows.words], np.iinfo(np.int64).max)
    possible = np.flatnonzero((often == 0).sum(axis=1) <= slack)
    rarest = np.argsort(often[possible], axis=1, kind="stable")
    found = []
    for turn in range(min(slack + 1, windows.words.shape[1])):
        offsets = rarest[:, turn]
        amounts = np.where(turn < windows.sizes[possible], often[possible, offsets], 0)
        batch = np.cumsum(amounts) // CANDIDATES
        for part in (np.flatnonzero(batch == b) for b in np.unique(batch)):
            own = np.repeat(part, amounts[part])
            begins = places[ranges(lists[windows.words[possible[part], offsets[part]]], amounts[part])] - offsets[own]
            own_sizes = windows.sizes[possible[own]]
            ends = first[np.minimum(np.searchsorted(first, np.maximum(begins, 0), "right"), len(first) - 1)]
            kept = (begins >= 0) & (begins + own_sizes <= ends)
            own, begins = own[kept], begins[kept]
            misses = np.zeros(len(own), np.int64)
            for step in range(windows.words.shape[1]):
                offset = rarest[own, step]
                word = windows.words[possible[own], offset]
                misses += (word >= 0) & (line[np.minimum(begins + offset, len(line) - 1)] != word)
                kept = misses <= slack
                own, begins, misses = own[kept], begins[kept], misses[kept]
            found.append(np.stack((possible[own], begins)))
    pairs = np.unique(np.concatenate([*found, np.empty((2, 0), np.int64)], axis=1), axis=1)
    return pairs[0], pairs[1]


def _matches(row: tuple, windows: _Windows, slack: int) -> list[list]:
    """Document (by place in the row), item, first word and end of each matched range."""
    first = np.frombuffer(row.first, np.int32)
    which, begins = _occurrences(row, windows, slack)
    texts, owners = np.searchsorted(first, begins, "right") - 1, windows.items[which]
    result, last = [], None
    for i in np.lexsort((begins, owners, texts)):
        start = int(begins[i] - first[texts[i]])
        end = start + int(windows.sizes[which[i]])
        if last == (texts[i], owners[i]) and start <= result[-1][3]:
            result[-1][3] = max(end, result[-1][3])
        else:
            result.append([int(texts[i]), windows.names[owners[i]], start, end])
        last = (texts[i], owners[i])
    return result


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where windows of the items occur: (doc_id string, n_words, matches) for every indexed document.

    A window is ``window`` consecutive words of an item's text, or all of a shorter one;
    with ``slack``, so many of its words may differ (near matches).  ``matches`` has the
    ranges of word positions (end exclusive) by item; overlapping ones are joined.
    Items without words match nothing.
    """
    spark = index.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES) + 1
    match = "array<struct<item_id: string, start: int, end: int>>"
    result = index.withColumn("found", F.lit("[]"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast(_Windows(own, window))

        def find(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(found=[json.dumps(json.loads(row.found) + _matches(row, sent.value, slack)) for row in batch.itertuples()])

        result = result.mapInPandas(find, result.schema)

    def by_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            matches = [[] for _ in row.doc_ids]
            for text, item, start, end in json.loads(row.found):
                matches[text].append({"item_id": item, "start": start, "end": end})
            yield pd.DataFrame({"doc_id": row.doc_ids, "n_words": np.diff(np.frombuffer(row.first, np.int32)), "matches": matches})

    return result.select("doc_ids", "first", "found").mapInPandas(by_document, f"doc_id string, n_words long, matches {match}")


def words_hit(matches: Column) -> Column:
    """Number of word positions inside any of the ranges."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    return F.aggregate(
        spans,
        start,
        lambda s, m: F.struct(
            (s["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], s["end"]))).alias("n"), F.greatest(s["end"], m["end"]).alias("end")
        ),
        lambda s: s["n"].cast("long"),
    )


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, hit_share: int = 20) -> DataFrame:
    """Per document, the words inside passages of test items, the items, and whether it is contaminated.

    A document is contaminated when one word in ``hit_share`` or more is inside a
    passage.  Columns: doc_id (of the documents' type), n_words, n_hit, items (sorted),
    contaminated.  Null texts have no words and are clean.
    """
    found = search(build_index(documents), items, window)
    found = found.withColumn("n_hit", words_hit(F.col("matches")))
    return found.select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
        "n_words",
        "n_hit",
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))).alias("items"),
        ((F.col("n_hit") > 0) & (hit_share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
