"""Secrets in texts: patterns of known form, extended by a linear-chain conditional random field.

The field tags words as begin, inside or outside of a secret from their shape, their
neighbours and features of the whole text.  It learns from texts whose secrets have a
known form and finds others in like surroundings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{12,}"), re.compile(r"[0-9a-f]{32,}")
DIGIT, WORD = re.compile(r"[0-9]"), re.compile(r"[^\s\"'=:]+|[=:]")
#: Where the field looks: at words of eight characters or more with a digit, at long words of any shape, and at words that introduce secrets.
LIKELY = re.compile(
    r"""(?=[^\s"'=:]*[0-9])[^\s"'=:]{8,}|[^\s"'=:]{16,}"""
    r"|(?<![^\W_])(?:pwd|pass(?:word|wd|phrase|code)?|pin|secret|token|(?:api_?)?key|credential|login|auth)s?(?![^\W_])",
    re.IGNORECASE,
)
TRAINING_LINES = 4000
#: Words before and after a likely one that are tagged with it.
AROUND = 8
BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES = 1 << 12

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """(start, kind, end) of assignments, access keys and long hexadecimal strings, in order."""
    found = []
    if is_named(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if DIGIT.search(text) or re.search("[a-f]{32}", text):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def windows(text: str) -> Iterator[list[re.Match]]:
    """Runs of words around those that may be secrets; a run stays within its line."""
    last = -1
    for likely in LIKELY.finditer(text):
        if likely.start() < last:
            continue
        start = text.rfind("\n", 0, likely.start()) + 1
        start = max(start, last, likely.start() - 40 * AROUND)
        stop = text.find("\n", likely.end())
        stop = min(len(text) if stop < 0 else stop, likely.end() + 40 * AROUND)
        words = list(WORD.finditer(text, start, stop))
        at = next(i for i, w in enumerate(words) if w.end() > likely.start())
        words = words[max(at - AROUND, 0) : at + AROUND + 1]
        last = words[-1].end()
        yield words


def _code(*feature: object) -> int:
    return zlib.crc32(repr(feature).encode("utf-8", "replace")) % FEATURES


def _shape(word: str) -> str:
    kinds = ("a" if c.islower() else "A" if c.isupper() else "9" if c.isdigit() else c for c in word[:64])
    seen: list[str] = []
    for c in kinds:
        if c not in seen:
            seen.append(c)
    return "".join(sorted(seen))[:6]


def is_named(text: str) -> bool:
    """Whether the text speaks of passwords, tokens or keys anywhere."""
    lower = text.lower()
    return any(name in lower for name in NAMES)


def features(plain: list[str], named: bool) -> list[list[int]]:
    """Feature numbers of each word: its shape and size, its neighbours, and whether the whole text is ``named``."""
    rows = []
    for i, word in enumerate(plain):
        size, digits = min(len(word) // 4, 10), sum(c.isdigit() for c in word)
        own = (_shape(word), size, min(4 * digits // len(word), 3))
        near = [plain[i + d].lower()[:12] if 0 <= i + d < len(plain) else "" for d in (-2, -1, 1)]
        rows.append([_code("own", *own), _code("shape", own[0]), _code("size", size, digits > 0), _code("-2", near[0]), _code("-1", near[1]), _code("-2-1", *near[:2]), _code("+1", near[2]), _code("text", named, digits > 0 and size > 1), 0])
    return rows


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(sequences: list[tuple[list[list[int]], list[int]]], epochs: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Word and transition weights by gradient steps on the log-likelihood of tagged sequences."""
    words, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -20.0
    words[0] = (-2, 0, 2)
    rng = np.random.default_rng(0)
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch)
        for k in rng.permutation(len(sequences)):
            rows, tags = np.array(sequences[k][0]), np.array(sequences[k][1])
            scores = words[rows].sum(axis=1)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for i in range(1, len(rows)):
                ahead[i] += _sum_exp(ahead[i - 1][:, None] + moves, 0)
            for i in range(len(rows) - 2, -1, -1):
                behind[i] = _sum_exp(moves + (scores[i + 1] + behind[i + 1])[None, :], 1)
            total = _sum_exp(ahead[-1], 0)
            error = np.eye(3)[tags] - np.exp(ahead + behind - total)
            np.add.at(words, rows, rate * error[:, None, :])
            for i in range(1, len(rows)):
                pair = np.exp(ahead[i - 1][:, None] + moves + (scores[i] + behind[i])[None, :] - total)
                moves -= rate * pair
                moves[tags[i - 1], tags[i]] += rate
    return words, moves


def decode(rows: list[list[int]], model: tuple[np.ndarray, np.ndarray]) -> list[int]:
    """The most likely tags of a sequence (Viterbi)."""
    words, moves = model
    scores = words[np.array(rows)].sum(axis=1)
    best, back = scores[0] + np.array([0, -20.0, 0]), []
    for score in scores[1:]:
        paths = best[:, None] + moves
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + score
    tags = [int(best.argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def tagged_spans(text: str, model: tuple[np.ndarray, np.ndarray], known: list[Span]) -> list[Span]:
    """Secrets that the model finds outside of the known ones."""
    found, named = [], is_named(text)
    for run in windows(text):
        tags, open_ = decode(features([w[0] for w in run], named), model), None
        for word, tag in [*zip(run, tags, strict=True), (None, OUTSIDE)]:
            if tag != INSIDE and open_:
                found.append(open_)
                open_ = None
            if tag == BEGIN and len(word[0]) >= 8:
                open_ = (word.start(), 3, word.end())
            elif tag == INSIDE and open_:
                open_ = (open_[0], 3, word.end())
    return [s for s in found if not any(k[0] < s[2] and s[0] < k[2] for k in known)]


def _least(lines: pd.DataFrame, most: int) -> pd.DataFrame:
    """The different lines of least code, so many with a known secret and so many without."""
    return lines.sort_values("code", kind="stable").drop_duplicates("code").groupby("secret").head(most)


def training_lines(documents: DataFrame, most: int = TRAINING_LINES) -> pd.DataFrame:
    """Different runs of words from the whole corpus, half of the places for those with a known secret: (code, secret, line, named, tags).

    Those whose text has the least hash are taken, whatever the number of copies.  Tasks
    pass on the best of their own, and a fixed number of tasks the best of all.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known, named = known_spans(text), is_named(text)
                for run in windows(text):
                    start, end = run[0].start(), run[-1].end()
                    near = [k for k in known if k[0] < end and start < k[2]]
                    inside = [any(a <= w.start() and w.end() <= b and len(w[0]) >= 8 for a, _, b in near) for w in run] if near else [False] * len(run)
                    tags = [(INSIDE if i and inside[i - 1] else BEGIN) if flag else OUTSIDE for i, flag in enumerate(inside)]
                    line = text[start:end]
                    rows.append((xxhash.xxh64_intdigest(line.encode()) >> 1, any(inside), line, named, bytes(tags)))
            yield pd.DataFrame(rows, columns=["code", "secret", "line", "named", "tags"])

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            kept = _least(frame if kept is None else pd.concat([kept, frame]), most // 2)
        if kept is not None:
            yield kept

    lines = documents.select("text").where("text is not null").mapInPandas(lambda batches: best(found(batches)), "code long, secret boolean, line string, named boolean, tags binary")
    for few in ([], [8]):
        lines = lines.repartition(*few, "code").mapInPandas(best, lines.schema)
    return _least(lines.toPandas(), most // 2)


def train(documents: DataFrame, most: int = TRAINING_LINES) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``most`` runs of words at most; known secrets give the tags."""
    lines = training_lines(documents, most)
    return fit([(features(WORD.findall(line), named), list(tags)) for line, named, tags in zip(lines["line"], lines["named"], lines["tags"], strict=True)])


def find_secrets(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, known, added): secrets of known form, and those that the model tags besides.

    Spans are structs of start, kind (place in ``KINDS``) and end in code points, in
    order.  Null texts are empty; every row is kept, also without an id or repeated.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            known = [known_spans(text) for text in texts]
            added = [tagged_spans(text, model, own) for text, own in zip(texts, known, strict=True)]
            named = lambda spans: [{"start": a, "kind": k, "end": b} for a, k, b in spans]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "known": list(map(named, known)), "added": list(map(named, added))})

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    span = "array<struct<start: int, kind: int, end: int>>"
    found = rows.mapInPandas(scan, f"doc_id string, known {span}, added {span}")
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
