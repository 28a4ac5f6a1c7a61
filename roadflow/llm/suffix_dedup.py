"""Removal of byte strings that an earlier document already holds, by suffix arrays.

Every window of ``width`` bytes names one short byte string in it, its anchor, by the
window's content alone, so equal windows name equal anchors wherever they stand.
Anchors that two documents share decide which stretches of text are compared: those
stretches meet in shards by anchor, and each shard sorts its suffixes by induced sorting
and finds equal windows from the common prefixes of neighbouring suffixes.  Nothing is
sampled: a window whose anchor no other document names has no copy elsewhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadflow.llm.blocks import Block, SpanHasher, ranges
from roadflow.llm.chunks import CHUNK_BYTES, chunk_count, dealt, in_order, packed

WIDTH = 50
#: Windows that may share one anchor; each has a bit in a 32-bit answer.
REACH = 31
#: Bits of a window's key that hold the anchor's position; the others rank its hash.
PLACE_BITS = np.uint64(30)


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from ordered leftmost-smaller ones.

    Buckets of equal first bytes are filled a wave at a time: one pass upwards for the
    suffixes larger than their successor, one pass downwards for the smaller ones.
    """
    letters = np.unique(text)

    def deal(places: np.ndarray, into: dict[int, list[np.ndarray]]) -> None:
        first = text[places]
        order = np.argsort(first, kind="stable")
        places, first = places[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(places, cuts) if len(places) else ():
            into[int(text[part[0]])].append(part)

    def waves(letter: int, queue: list[np.ndarray], kind: bool, into: dict[int, list[np.ndarray]]) -> np.ndarray:
        found, wave = [], np.concatenate([*queue, np.empty(0, np.int64)])
        while len(wave):
            found.append(wave)
            before = wave[wave > 0] - 1
            before = before[smaller[before] == kind]
            same = text[before] == letter
            deal(before[~same], into)
            wave = before[same]
        return np.concatenate([*found, np.empty(0, np.int64)])

    ups: dict[int, list[np.ndarray]] = {int(c): [] for c in letters}
    downs: dict[int, list[np.ndarray]] = {int(c): [] for c in letters}
    starts: dict[int, list[np.ndarray]] = {int(c): [] for c in letters}
    deal(seeds, starts)
    ups[int(text[-1])].append(np.array([len(text) - 1]))
    larger = {}
    for c in map(int, letters):
        larger[c] = waves(c, ups[c], False, ups)
        for part in starts[c]:
            deal(part - 1, ups)
    result = []
    for c in map(int, letters[::-1]):
        below = waves(c, downs[c], True, downs)
        before = larger[c][::-1]
        before = before[before > 0] - 1
        deal(before[smaller[before]], downs)
        result += [below[::-1], larger[c]]
    return np.concatenate(result[::-1])


def _ranked(names: np.ndarray, enough: int) -> np.ndarray:
    """Rank of each suffix of a sequence of names, told apart by ``enough`` names at least.

    Each level ranks pairs of the spans before it; ranks that are settled take no part.
    """
    order = np.argsort(names)
    heads = np.concatenate(([True], names[order][1:] != names[order][:-1]))
    ranks = np.empty(len(names), np.int64)
    ranks[order] = np.flatnonzero(heads)[np.cumsum(heads) - 1]
    alone = heads & np.append(heads[1:], True)
    open_, reach = order[~alone], 1
    while reach < enough and len(open_):
        after = np.zeros(len(open_), np.int64)
        inside = open_ + reach < len(names)
        after[inside] = ranks[open_[inside] + reach] + 1
        order = np.argsort(ranks[open_] * (len(names) + 1) + after)
        open_, after = open_[order], after[order]
        old = ranks[open_]
        groups = np.concatenate(([True], old[1:] != old[:-1]))
        heads = groups | np.concatenate(([True], after[1:] != after[:-1]))
        at = np.arange(len(open_))
        ranks[open_] = old + at[heads][np.cumsum(heads) - 1] - at[groups][np.cumsum(groups) - 1]
        open_, reach = open_[~(heads & np.append(heads[1:], True))], 2 * reach
    return ranks


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of the suffixes of a byte array in order, by induced sorting.

    With ``depth``, suffixes that agree in so many bytes may stand in any order.
    """
    if not len(text):
        return np.empty(0, np.int64)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[changes] < text[changes + 1], False)
    smaller = np.repeat(rises, np.diff(np.concatenate(([-1], changes, [len(text) - 1]))))
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        order = _induced(text, smaller, seeds)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = (np.cumsum(is_seed) - 1)[order[is_seed[order]]]
        ends = np.append(seeds[1:] + 1, len(text))
        codes = SpanHasher(text).spans(seeds, ends)[order]
        new = codes[1:] != codes[:-1]
        new |= (order[1:] == len(seeds) - 1) | (order[:-1] == len(seeds) - 1)
        names = np.empty(len(seeds), np.int64)
        names[order] = np.concatenate(([0], np.cumsum(new)))
        seeds = seeds[np.argsort(_ranked(names, len(text) if depth is None else depth // 2 + 1))]
    return _induced(text, smaller, seeds)


def equal_to_previous(text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """For each suffix in order, whether it shares ``width`` bytes or more with the one before.

    Tested in text order (a permuted common prefix), where memory is read in sequence.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero((before >= 0) & (np.arange(len(text)) + width <= len(text)) & (before + width <= len(text)))
    if width >= 8:
        eights = np.ndarray(len(text) - 7, np.uint64, text.tobytes(), strides=(1,))
        offsets = [*range(0, width - 7, 8), width - 8]
    else:
        eights, offsets = text, list(range(width))
    for offset in offsets:
        places = places[eights[places + offset] == eights[before[places] + offset]]
    equal = np.zeros(len(text), bool)
    equal[places] = True
    return equal[order]


def _anchored(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """Runs of windows with one anchor: first window, number of windows, text, hash of the anchor."""
    hasher = block.hasher()
    gram = width - REACH + 1
    hashes = hasher.grams(gram)
    keys = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < REACH:
        step = min(span, REACH - span)
        keys = np.minimum(keys[:-step], keys[step:]) if len(keys) > step else keys[:0]
        span += step
    anchors = (keys & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    counts = np.maximum(block.ends - block.starts - width + 1, 0)
    windows = ranges(block.starts, counts)
    texts = np.repeat(np.arange(len(counts)), counts)
    anchors = anchors[windows]
    if not len(windows):
        return windows, windows, texts, hashes[:0], hasher
    first = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1]))))
    return windows[first], np.diff(np.append(first, len(windows))), texts[first], hashes[anchors[first]], hasher


def _copied(text: np.ndarray, counts: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For each stretch, a bit for each of its windows that a stretch of a smaller id also holds."""
    starts = np.cumsum(counts + width - 1) - (counts + width - 1)
    windows, stretch = ranges(starts, counts), np.repeat(np.arange(len(counts)), counts)
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[windows] = ids[stretch]
    order = suffix_array(text, width)
    heads = np.flatnonzero(~equal_to_previous(text, order, width))
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(order))))
    bits = np.where(least[windows] < ids[stretch], np.uint32(1) << (windows - starts[stretch]).astype(np.uint32), np.uint32(0))
    return np.bitwise_or.reduceat(bits, np.cumsum(counts) - counts)


def _bytes(values: np.ndarray, kind: type) -> bytes:
    return values.astype(kind).tobytes()


def _joined(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def repeated_windows(documents: DataFrame, chunks: int, width: int = WIDTH) -> DataFrame:
    """Windows to remove, packed by chunk of the documents dealt into ``chunks``.

    ``places`` holds text positions (row in the chunk's order, byte) and ``masks`` a bit
    for each of the windows from there on that also starts in a document of smaller id.
    """

    def named(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, _, texts, anchors, _ = _anchored(Block(in_order(rows)["text"]), width)
        order = np.lexsort((texts, anchors))
        anchors, texts = anchors[order], texts[order]
        new = np.concatenate(([True], anchors[1:] != anchors[:-1]))[: len(anchors)]
        other = np.concatenate(([False], ~new[1:] & (texts[1:] != texts[:-1])))[: len(anchors)]
        sent = np.concatenate((anchors[new], np.unique(anchors[other])))
        found = packed(sent, (sent % np.uint64(chunks)).astype(np.int64), chunks)
        return pd.DataFrame({"bucket": [b for b, _ in found], "chunk": key[0], "anchors": [_bytes(v, np.uint64) for _, v in found]})

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        anchors = _joined(rows["anchors"], np.uint64)
        senders = np.repeat(np.arange(len(rows)), rows["anchors"].map(len).to_numpy() // 8)
        _, codes, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        kept = counts[codes] > 1
        found = packed(anchors[kept], senders[kept], len(rows))
        return pd.DataFrame({"chunk": [rows["chunk"].iat[b] for b, _ in found], "anchors": [_bytes(v, np.uint64) for _, v in found]})

    def stretches(key: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        rows = in_order(rows)
        block = Block(rows["text"])
        starts, counts, texts, anchors, hasher = _anchored(block, width)
        kept = np.isin(anchors, _joined(replies["anchors"], np.uint64))
        starts, counts, texts, anchors = starts[kept], counts[kept], texts[kept], anchors[kept]
        ends = starts + counts + width - 1
        codes = hasher.spans(starts, ends)
        order = np.argsort(codes, kind="stable")
        heads = np.concatenate(([True], codes[order][1:] != codes[order][:-1]))[: len(order)]
        owners = np.empty(len(order), np.int64)
        owners[order] = order[np.flatnonzero(heads)][np.cumsum(heads) - 1] if len(order) else order
        ids = rows["doc_id"].to_numpy(np.int64)
        # An equal stretch in an earlier document of this chunk settles the later ones.
        settled = ids[texts[owners]] < ids[texts]
        places = (texts << 32) | (starts - block.starts[texts])
        result = []
        for bucket, at in packed(np.arange(len(starts)), (anchors % np.uint64(chunks)).astype(np.int64), chunks):
            done, open_ = at[settled[at]], at[~settled[at]]
            result.append({
                "bucket": bucket, "chunk": key[0],
                "places": _bytes(places[open_], np.int64), "counts": _bytes(counts[open_], np.uint8), "ids": _bytes(ids[texts[open_]], np.int64),
                "text": block.data[ranges(starts[open_], counts[open_] + width - 1)].tobytes(),
                "settled": _bytes(places[done], np.int64), "settled_counts": _bytes(counts[done], np.uint8),
            })
        return pd.DataFrame(result, columns=["bucket", "chunk", "places", "counts", "ids", "text", "settled", "settled_counts"])

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        text, counts = _joined(rows["text"], np.uint8), _joined(rows["counts"], np.uint8).astype(np.int64)
        ids = _joined(rows["ids"], np.int64)
        masks = ((np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
        if len(text):
            # Of equal stretches one is compared, as the earliest document's; the later ones go whole.
            starts = np.cumsum(counts + width - 1) - (counts + width - 1)
            codes = SpanHasher(text).spans(starts, starts + counts + width - 1)
            order = np.lexsort((ids, codes))
            heads = np.concatenate(([True], codes[order][1:] != codes[order][:-1]))
            kept, same = order[heads], np.cumsum(heads) - 1
            found = _copied(text[ranges(starts[kept], counts[kept] + width - 1)], counts[kept], ids[kept], width)
            first = ids[order] == ids[kept][same]
            masks[order[first]] = found[same[first]]
        result, at = [], 0
        for row in rows.itertuples():
            size = len(row.counts)
            own, at = masks[at : at + size], at + size
            done = np.frombuffer(row.settled_counts, np.uint8).astype(np.uint64)
            all_ = ((np.uint64(1) << done) - np.uint64(1)).astype(np.uint32)
            places = np.concatenate((np.frombuffer(row.places, np.int64)[own > 0], np.frombuffer(row.settled, np.int64)))
            result.append((row.chunk, places.tobytes(), np.concatenate((own[own > 0], all_)).tobytes()))
        return pd.DataFrame(result, columns=["chunk", "places", "masks"])

    texts = dealt(documents, chunks).groupBy("chunk")
    names = texts.applyInPandas(named, "bucket int, chunk int, anchors binary")
    replies = names.groupBy("bucket").applyInPandas(shared, "chunk int, anchors binary")
    sent = texts.cogroup(replies.groupBy("chunk")).applyInPandas(
        stretches, "bucket int, chunk int, places binary, counts binary, ids binary, text binary, settled binary, settled_counts binary"
    )
    return sent.groupBy("bucket").applyInPandas(compared, "chunk int, places binary, masks binary")


def remove_repeated_bytes(documents: DataFrame, width: int = WIDTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document without the bytes that an earlier document already holds.

    A byte goes if any ``width``-byte string over it also starts in a document with a
    smaller ``doc_id``.  Returns doc_id, n_bytes, ``removed`` (array of start and end
    offsets in the UTF-8 text) and ``kept`` (the remaining bytes).  Null and empty texts
    have no bytes; rows that share a ``doc_id`` are not compared with each other; rows
    without a ``doc_id`` have no place in the order and are left out; other columns are
    not read.
    """
    if not REACH < width:
        raise ValueError(f"width must be over {REACH}")
    chunks = chunk_count(documents, chunk_bytes)

    def cut(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = in_order(rows)
        block = Block(rows["text"])
        places, masks = _joined(found["places"], np.int64), _joined(found["masks"], np.uint32)
        places = block.starts[places >> 32] + (places & 0xFFFFFFFF)
        covers = np.zeros(len(block.data) + 1, np.int64)
        for bit in range(REACH):
            starts = places[(masks >> np.uint32(bit)) & np.uint32(1) > 0] + bit
            covers[starts] += 1
            covers[starts + width] -= 1
        gone = np.concatenate(([False], np.cumsum(covers[:-1]) > 0, [False]))
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        cuts = np.searchsorted(edges[:, 0], np.append(block.starts, len(block.data)))
        removed, kept = [], []
        for i, (start, end) in enumerate(zip(block.starts, block.ends, strict=True)):
            own = edges[cuts[i] : cuts[i + 1]]
            removed.append([{"start": int(a - start), "end": int(b - start)} for a, b in own])
            stops = np.concatenate(([start], own.ravel(), [end])).reshape(-1, 2)
            kept.append(b"".join(block.raw[a:b] for a, b in stops))
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": block.ends - block.starts, "removed": removed, "kept": kept})

    texts = dealt(documents, chunks).groupBy("chunk")
    windows = repeated_windows(documents, chunks, width).groupBy("chunk")
    return texts.cogroup(windows).applyInPandas(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
