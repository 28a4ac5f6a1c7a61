"""Alignment of two tokenizers over the same texts: a byte-level one (A) and a SentencePiece one (B).

Both cut a text, with a space in front, into tokens.  Where a token of A and one of B end at
the same byte, the two are linked and both sequences are cut, so that texts fall into groups
of tokens that cover the same bytes.  The pointers of all documents of a batch advance in
lockstep as one NumPy state vector.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache, cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadflow.llm.blocks import ranges
from roadflow.llm.chunks import pieces
from roadflow.session import scratch_dir

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with longer stretches of white space go through the tokenizers library, which is slower but has no limit on them.
LONG_SPACE = re.compile(r"\s{1000}")
#: Long documents advance as several stretches of so many bytes.
STRETCH = 512


class Tokenizers:
    """Both tokenizers, the bytes of their tokens and every pair of tokens that can be linked.

    The bytes of one token of a linked pair end in those of the other, so the number of
    pairs is at most the number of suffixes in the two vocabularies, whatever the corpus.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_file = byte_file
        with open(byte_file, encoding="utf-8") as file:
            entries = json.load(file)
        special = {token["content"] for token in entries["added_tokens"]}
        # Printable Latin-1 characters stand for their own byte, characters from 256 on for the others in order.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(byte): byte for byte in own}
        letters |= {chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(own)))}
        vocabulary = {bytes(map(letters.__getitem__, text)): i for text, i in entries["model"]["vocab"].items() if text not in special}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.piece_level = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for text, i in vocabulary.items():
            self.a_bytes[i] = text
        model = self.piece_level
        self.b_bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.pairs = self._linkable()

    def _linkable(self) -> np.ndarray:
        """Codes (a * size of B + b), in order, of the pairs in which one token's bytes end in the other's."""
        a_ids, b_ids = {text: [i] for i, text in enumerate(self.a_bytes) if text}, {}
        for i, text in enumerate(self.b_bytes):
            if text:
                b_ids.setdefault(text, []).append(i)
        suffixes = lambda text: (text[k:] for k in range(len(text)))
        codes = [a * len(self.b_bytes) + b for text, found in a_ids.items() for a in found for end in suffixes(text) for b in b_ids.get(end, ())]
        codes += [a * len(self.b_bytes) + b for text, found in b_ids.items() for b in found for end in suffixes(text) for a in a_ids.get(end, ())]
        return np.unique(codes)

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_file(self.byte_file)
        model.encode_special_tokens = True
        return model

    def encode_a(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.byte_level.encode_to_numpy(text)


class Batch(NamedTuple):
    """Tokens of several documents: ids, the byte at which each ends, and where each document's tokens begin (one more at the end)."""

    ids: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


def _batch(flat: np.ndarray, sizes: Sequence[int], lengths: np.ndarray) -> Batch:
    return Batch(flat, np.cumsum(lengths[flat]), np.cumsum([0, *sizes]))


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both of the ends that they share, in order.

    ``borders`` cut the bytes into stretches.  One state vector holds the pointers of all
    stretches; each step emits the pairs whose ends meet, moves the pointer that is behind
    (both, where they meet) and drops finished stretches.
    """
    a, b = (np.searchsorted(ends, borders, "right") for ends in (a_ends, b_ends))
    a, a_stop, b, b_stop = a[:-1], a[1:], b[:-1], b[1:]
    links = []
    while True:
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, a_stop, b, b_stop = a[going], a_stop[going], b[going], b_stop[going]
        if not len(a):
            break
        ahead = a_ends[a] - b_ends[b]
        met = ahead == 0
        links.append((a[met], b[met]))
        a, b = a + (ahead <= 0), b + (ahead >= 0)
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(side) for side in zip(*links, strict=True))
    return np.sort(a), np.sort(b)


def _in_groups(a: Batch, b: Batch, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
    """All tokens group by group, A's before B's, as id * 3 + 0 (more of the side follow), 1 (last of A's) or 2 (last of B's); B's ids follow A's highest."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    tokens = np.empty(len(a.ids) + len(b.ids), np.int64)
    a_codes, b_codes = a.ids * 3, b.ids * 3
    a_codes[a_cuts] += 1
    b_codes[b_cuts] += 2
    begins = np.cumsum(a_sizes + b_sizes) - a_sizes - b_sizes
    tokens[ranges(begins, a_sizes)] = a_codes
    tokens[ranges(begins + a_sizes, b_sizes)] = -1 - b_codes
    return tokens


def align(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) for each document.

    ``groups`` spells the aligned ids (``a1,a2|b1;a3|b2,b3``), and ``links`` holds for each
    linked pair its number in ``Tokenizers.pairs``.  A text that is null or empty, or whose
    tokens don't spell it (the sign that SentencePiece puts for a space stands in it), has
    no tokens: zeros, an empty text and no links.  Repeated rows and null ids stay.
    """
    files = byte_file, piece_file

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = load(*files)
        a_lengths, b_lengths = (np.fromiter(map(len, side), np.int64) for side in (both.a_bytes, both.b_bytes))
        a_names = [f"{i}{sign}" for i in range(len(both.a_bytes)) for sign in ",|?"]
        b_names = [f"{i}{sign}" for i in range(len(both.b_bytes)) for sign in ",?;"]
        names = a_names + b_names[::-1]  # codes of B count down from -1
        for frame in frames:
            for rows in pieces(frame):
                texts = [f" {text}" if text else "" for text in rows["text"].fillna("")]
                b_ids = both.piece_level.encode([text[1:] for text in texts], num_threads=1)
                # A's tokens spell any text, as every byte is one.
                spelled = [b"".join([both.b_bytes[t] for t in ids]) == text.encode() for text, ids in zip(texts, b_ids, strict=True)]
                b_ids = [ids if same else [] for ids, same in zip(b_ids, spelled, strict=True)]
                a_ids = [both.encode_a(text) if text and same else np.empty(0, np.uint32) for text, same in zip(texts, spelled, strict=True)]
                b_sizes = [*map(len, b_ids)]
                a = _batch(np.concatenate(a_ids).astype(np.int64), [*map(len, a_ids)], a_lengths)
                b = _batch(np.fromiter(chain.from_iterable(b_ids), np.int64, sum(b_sizes)), b_sizes, b_lengths)
                size = int(a.ends[-1]) if len(a.ends) else 0
                a_cuts, b_cuts = lockstep(a.ends, b.ends, np.append(np.arange(0, size, STRETCH), size))
                links = np.searchsorted(both.pairs, a.ids[a_cuts] * len(b_lengths) + b.ids[b_cuts]).astype(np.int32)
                tokens = _in_groups(a, b, a_cuts, b_cuts).tolist()
                bounds, cuts = (a.starts + b.starts).tolist(), np.searchsorted(a_cuts, a.starts)
                groups = ["".join([names[t] for t in tokens[i:j]])[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"],
                    "n_a": np.diff(a.starts),
                    "n_b": np.diff(b.starts),
                    "groups": groups,
                    "links": [links[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)],
                })

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(aligned, f"doc_id {kind}, n_a long, n_b long, groups string, links array<int>")


@cache
def load(byte_file: str | None = None, piece_file: str | None = None) -> Tokenizers:
    """The two tokenizers; files default to those in the folder TOKENIZER_DIR, which every executor must hold.  A Python worker loads them once."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Tokenizers(byte_file or os.path.join(folder, "byte_bpe_50k.json"), piece_file or os.path.join(folder, "piece_bpe_32k.model"))


def link_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How many links of the whole corpus hold each of the linkable pairs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(pairs, np.int64)
        for frame in frames:
            counts += np.bincount(np.concatenate([*frame["links"], np.empty(0, np.int64)]).astype(np.int64), minlength=pairs)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": found, "n": counts[found]})

    found = aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(pairs, np.int64)
    counts[found["pair"]] = found["n"]
    return counts


def score_links(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """``align`` with how usual each document's links are in the whole corpus.

    (doc_id, n_a, n_b, n_links, n_best, count_sum, groups_sha256): ``n_best`` counts the links
    whose pair is the most frequent one of its B token, ties included, and ``count_sum`` adds
    up the corpus-wide counts of the document's links.  Groups are kept as their digest.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "alignment") + "/links"
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    align(documents, byte_file, piece_file).select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links").write.parquet(folder)
    stored = spark.read.parquet(folder)
    both = load(byte_file, piece_file)
    counts = link_counts(stored, len(both.pairs))
    partner = both.pairs % len(both.b_bytes)
    highest = np.zeros(len(both.b_bytes), np.int64)
    np.maximum.at(highest, partner, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[partner]))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, best = shared.value
        for frame in frames:
            links = frame.pop("links")
            yield frame.assign(
                n_links=links.map(len).astype("int64"),
                n_best=links.map(lambda some: int(best[some].sum())).astype("int64"),
                count_sum=links.map(lambda some: int(counts[some].sum())).astype("int64"),
            )

    kind = stored.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return stored.mapInPandas(score, columns)
