"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters.  All adjacent pairs whose concatenation is a piece
stand on an agenda ordered by the piece's score, then by position; the first is merged
and its new neighbours join the agenda, until none is left.  No piece holds a space
after another character, so words are merged apart and each distinct word of a batch
only once: short words side by side in NumPy, one merge per step, long ones by a heap.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from roadflow.llm.blocks import ranges
from roadflow.llm.chunks import pieces

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Words up to so many characters are merged side by side.
SHORT = 32
NONE = np.iinfo(np.int32).max
#: Merged words kept for later batches.
KNOWN_WORDS = 400_000
BATCH_BYTES = 4 << 20

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceTokenizer:
    """Encodes and decodes with a model file's vocabulary; no special tokens but an end id on request."""

    def __init__(self, model_file: str, library: SentencePieceProcessor | None = None):
        self.library = library
        self._forget()
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kinds = np.array([piece.type for piece in model.pieces])
        spec = model.normalizer_spec
        plain = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.add_dummy_prefix and spec.escape_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not plain or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{model_file} is not a plain merge-type vocabulary")
        self.end_id = model.trainer_spec.eos_id
        self.size = len(kinds)
        #: Characters without a piece are symbols too: the vocabulary's size plus their code point.
        self.symbols = self.size + 0x110000
        texts = {piece.piece: i for i, piece in enumerate(model.pieces) if piece.type == NORMAL}
        self.byte_ids = np.flatnonzero(kinds == BYTE)
        self.unknown_id = int(np.flatnonzero(kinds == UNKNOWN)[0])
        self.char_ids = np.arange(self.size, self.symbols, dtype=np.int64)
        for text, i in texts.items():
            if len(text) == 1:
                self.char_ids[ord(text)] = i
        ranks = np.unique([-piece.score for piece in model.pieces], return_inverse=True)[1]
        symbol = lambda text: texts.get(text, int(self.char_ids[ord(text)]) if len(text) == 1 else None)
        pairs = {}
        for text, i in texts.items():
            for cut in range(1, len(text)):
                left, right = symbol(text[:cut]), symbol(text[cut:])
                if left is not None and right is not None:
                    pairs[left * self.symbols + right] = (int(ranks[i]), i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[key] for key in self.keys.tolist()], np.int64).T.copy()
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", text) for text in texts)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        shown = {NORMAL: lambda p: p.piece.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p.piece[3:5], 16)]), CONTROL: lambda p: b""}
        self.shown = [shown.get(p.type, lambda p: model.trainer_spec.unk_surface.encode())(p) for p in model.pieces]
        self.spaced = {i for text, i in texts.items() if text[0] == SPACE}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE if the two don't merge) and resulting piece of each pair of symbols."""
        keys = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE), self.merged[at]

    def _merge_short(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, their final symbols) of a matrix of words of equal length, merged in lockstep."""
        rows = np.arange(len(symbols))
        ranks, merged = self._look_up(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1 and len(rows):
            best = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            open_ = ranks[every, best] != NONE
            if not open_.all():
                yield rows[~open_], symbols[~open_]
                rows, symbols, ranks, merged, best = rows[open_], symbols[open_], ranks[open_], merged[open_], best[open_]
                every = np.arange(len(rows))
            symbols[every, best] = merged[every, best]
            width = symbols.shape[1] - 1
            keep = np.arange(symbols.shape[1]) != best[:, None] + 1
            symbols = symbols[keep].reshape(len(rows), width)
            keep = np.arange(width) != best[:, None]
            ranks, merged = ranks[keep].reshape(len(rows), width - 1), merged[keep].reshape(len(rows), width - 1)
            for side in (best - 1, best):
                some = np.flatnonzero((side >= 0) & (side < width - 1))
                at = side[some]
                ranks[some, at], merged[some, at] = self._look_up(symbols[some, at], symbols[some, at + 1])
        if len(rows):
            yield rows, symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Final symbols of one word of any length, by a heap of (rank, position)."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []

        def propose(i: int) -> None:
            if i >= 0 and after[i] < n and (found := self.pairs.get(symbols[i] * self.symbols + symbols[after[i]])):
                agenda.append((found[0], i, symbols[i], symbols[after[i]], found[1]))

        for i in range(n):
            propose(i)
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right, piece = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                size = len(agenda)
                propose(k)
                if len(agenda) > size:
                    heapq.heappush(agenda, agenda.pop())
        return [s for s in symbols if s >= 0]

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's begin (one more at the end)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, starts = self.char_ids[points], np.cumsum(lengths) - lengths
        numbers, counts, found = [], [], []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            if length > SHORT:
                merged = [self._merge_long(symbols[a : a + length].tolist()) for a in starts[rows]]
                numbers.append(rows)
                counts.append(np.fromiter(map(len, merged), np.int64, len(merged)))
                found += map(np.array, merged)
            else:
                for some, final in self._merge_short(symbols[starts[rows][:, None] + np.arange(length)]):
                    numbers.append(rows[some])
                    counts.append(np.full(len(some), final.shape[1]))
                    found.append(final.ravel())
        if not numbers:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        numbers, counts, found = map(np.concatenate, (numbers, counts, found))
        order = np.argsort(numbers)
        ids = found[ranges((np.cumsum(counts) - counts)[order], counts[order])]
        ids, sizes = self._bytes_of_unknown(ids)
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts[order]))]
        return ids, ends

    def _bytes_of_unknown(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes' pieces, or the unknown id; also the number of ids of each symbol."""
        sizes = np.ones(len(symbols), np.int64)
        odd = np.flatnonzero(symbols >= self.size)
        chars, which = np.unique(symbols[odd], return_inverse=True)
        if len(self.byte_ids):
            spelled = [self.byte_ids[list(chr(c - self.size).encode())] for c in chars]
        else:
            spelled = [np.array([self.unknown_id])] * len(chars)
        widths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        sizes[odd] = widths[which]
        ids = np.repeat(symbols, sizes)
        if len(odd):
            places = (np.cumsum(sizes) - sizes)[odd]
            ids[ranges(places, sizes[odd])] = np.concatenate(spelled)[ranges((np.cumsum(widths) - widths)[which], widths[which])]
        return ids, sizes

    def learn(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Numbers of each text's words; words not met before are merged, and compared with the library's ids if it is given."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        known, old = self.known, len(self.known)
        numbers = []
        for text in texts:
            words = self.words.findall(f" {text}".replace(" ", SPACE)) if text else ()
            numbers.append(np.array([known.setdefault(word, len(known)) for word in words], np.int64))
        fresh = list(islice(known, old, None))
        ids, starts = self._encode_words(fresh)
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + starts[1:]))
        if self.library:
            theirs = self.library.encode([word[1:] for word in fresh], num_threads=1)
            flat = ids.tolist()
            self.disputed.update(old + i for i, (a, b) in enumerate(pairwise(starts.tolist())) if flat[a:b] != theirs[i])
        return numbers

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.disputed = np.empty(0, np.int32), np.zeros(1, np.int64), set()

    def spell(self, words: Sequence[np.ndarray], end: bool = False) -> list[np.ndarray]:
        """Ids of texts given by the numbers of their words."""
        used = np.concatenate([*words, np.empty(0, np.int64)])
        sizes = self.starts[used + 1] - self.starts[used]
        tokens = self.ids[ranges(self.starts[used], sizes)]
        cuts = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, words)])]
        tail = np.array([self.end_id] if end else [], np.int32)
        return [np.concatenate((tokens[a:b], tail)) for a, b in pairwise(cuts)]

    def encode(self, texts: Sequence[str | None], end: bool = False) -> list[np.ndarray]:
        """Ids of each text; a null one is empty."""
        return self.spell(self.learn(texts), end)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids; the space that encoding puts in front is taken off."""
        first = next((i for i in ids if self.shown[i]), None)
        text = b"".join([self.shown[i] for i in ids]).decode("utf-8", "each_byte")
        return text[1:] if first in self.spaced else text


def tokenize(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded, agrees) for each document: its ids with an end id, and the text they stand for.

    ``agrees`` tells whether the sentencepiece library gives the same ids for each word of
    the text.  A null text is empty and has the end id only; repeated rows and null ids stay
    as they are.  ``model_file`` defaults to the 32,000-piece vocabulary in the folder
    TOKENIZER_DIR, which every executor must hold.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = PieceTokenizer(path, SentencePieceProcessor(model_file=path))
        for frame in frames:
            for rows in pieces(frame, BATCH_BYTES):
                words = model.learn(rows["text"].fillna("").tolist())
                ids = model.spell(words, end=True)
                agrees = [not model.disputed or model.disputed.isdisjoint(some.tolist()) for some in words]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "decoded": [model.decode(i.tolist()) for i in ids], "agrees": agrees})

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string, agrees boolean")
