"""Documents dealt into chunks of bounded size, and packed messages between chunks.

A chunk is the unit of vectorised work.  Chunks exchange what they need through
Spark shuffles as packed arrays: one row per pair of chunk and bucket instead of
one row per value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
#: Text looked at together where rows need no exchange.
PIECE_BYTES = 1 << 20


def chunk_count(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // chunk_bytes) + 1


def dealt(documents: DataFrame, chunks: int) -> DataFrame:
    """(chunk, doc_id, text) of the rows with an id; repeated ids share a chunk."""
    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"), "doc_id", "text")


def in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """A chunk's rows in an order that depends on their content only, so that each pass can name them by position."""
    rows = rows.sort_values("doc_id", kind="stable")
    if rows["doc_id"].duplicated().any():
        rows = rows.assign(key=rows["text"].fillna("")).sort_values(["doc_id", "key"]).drop(columns="key")
    return rows.reset_index(drop=True)


def packed(values: np.ndarray, buckets: np.ndarray, count: int) -> list[tuple[int, np.ndarray]]:
    """The positions of the values of each bucket that has any."""
    order = np.argsort(buckets, kind="stable")
    edges = np.searchsorted(buckets[order], np.arange(count + 1))
    return [(b, values[order[edges[b] : edges[b + 1]]]) for b in range(count) if edges[b] < edges[b + 1]]


def pieces(frame: pd.DataFrame, piece_bytes: int = PIECE_BYTES) -> list[pd.DataFrame]:
    """Rows of an Arrow batch in runs of about ``piece_bytes`` of text, one long text at least."""
    sizes = frame["text"].map(lambda text: len(text or "")).to_numpy(np.int64)
    runs = (np.cumsum(sizes) - sizes) // piece_bytes
    cuts = np.flatnonzero(runs[1:] != runs[:-1]) + 1
    return [frame.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(frame)], strict=True) if a < b]
