"""Vectorised byte, word and hash arithmetic over a block of texts, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers_of(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Block:
    """Texts joined into one byte array, a newline after each.

    ``starts`` and ``ends`` delimit the texts; a null text is empty.
    """

    def __init__(self, texts: Iterable[str | None], lower: bool = False):
        parts = [(text or "").encode("utf-8", "replace") for text in texts]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.raw = b"\n".join([*parts, b""])
        if lower:
            self.raw = self.raw.translate(LOWER)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def hasher(self) -> SpanHasher:
        return SpanHasher(self.data)

    def words(self, separators: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and for each text the index of its first word (one more at the end)."""
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        flags = np.concatenate(([False], inside[self.data], [False]))
        edges = np.flatnonzero(flags[1:] != flags[:-1])
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))


class SpanHasher:
    """64-bit hashes of byte spans that depend on their content only."""

    def __init__(self, data: np.ndarray):
        size = len(data)
        sums = np.cumsum(BYTE_CODES[data] * _powers_of(BASE, max(size, 1))[:size])
        self.sums = np.concatenate((np.zeros(1, np.uint64), sums))
        self.inverse = _powers_of(pow(BASE, -1, 1 << 64), size + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def grams(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position."""
        count = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    total = int(counts.sum())
    shifts = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + shifts
