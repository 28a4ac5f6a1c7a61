"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from its characters and
words; gated attention weighs the passages, and the weighted sum is scored.  Only whole
documents have labels: which passages matter is learned from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import Block, ranges
from roadflow.llm.chunks import PIECE_BYTES, pieces

PASSAGE_BYTES = 768
#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 6000
#: Letters, digits, white space and each sign of its own, lower-case letters last.
CLASSES = np.full(256, 4, np.int64)
CLASSES[65:91], CLASSES[48:58], CLASSES[[9, 11, 12, 13, 32]], CLASSES[10], CLASSES[97:123] = 0, 1, 2, 3, 5
SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
CLASSES[SIGNS] = np.arange(6, 6 + len(SIGNS))
FEATURES = 6 + len(SIGNS) + 5


def encode(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the number of passages of each text (one at least)."""
    block = Block(texts)
    sizes = block.ends - block.starts
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    texts_of = np.repeat(np.arange(len(sizes)), counts)
    starts = block.starts[texts_of] + PASSAGE_BYTES * ranges(np.zeros(len(counts), np.int64), counts)
    lengths = np.minimum(starts + PASSAGE_BYTES, block.ends[texts_of]) - starts
    passages = np.repeat(np.arange(len(starts)), lengths)
    classes = CLASSES[block.data[ranges(starts, lengths)]]
    width = 6 + len(SIGNS)
    shares = np.bincount(passages * width + classes, minlength=len(starts) * width).reshape(-1, width) / np.maximum(lengths, 1)[:, None]

    begins, ends, _ = block.words((*range(0x21), *SIGNS))
    codes = block.hasher().spans(begins, ends)
    owner = np.searchsorted(starts, begins, "right") - 1
    words = np.bincount(owner, minlength=len(starts))
    letters = np.bincount(owner, ends - begins, len(starts))
    # A word repeats if its document has it before; long words seldom do in prose.
    order = np.lexsort((texts_of[owner], codes))
    again = np.zeros(len(codes), bool)
    again[order[1:]] = (codes[order][1:] == codes[order][:-1]) & (texts_of[owner][order][1:] == texts_of[owner][order][:-1])
    long = ends - begins > 7
    extra = [
        letters / np.maximum(words, 1) / 10,
        np.bincount(owner, again, len(starts)) / np.maximum(words, 1),
        np.bincount(owner, again & long, len(starts)) / np.maximum(np.bincount(owner, long, len(starts)), 1),
        lengths / PASSAGE_BYTES,
        np.log1p(sizes)[texts_of] / 10,
    ]
    return np.column_stack((np.sqrt(shares), *extra)).astype(np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``w``, attention ``v`` with gate ``u`` and weights ``a``, and classifier ``c``."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.weights, np.cumsum(counts) - counts
        bags = np.repeat(np.arange(len(counts)), counts)
        h = np.maximum(x @ p["w"] + p["wb"], 0)
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bags])
        alpha = e / np.add.reduceat(e, starts)[bags]
        z = np.add.reduceat(alpha[:, None] * h, starts)
        return {"bags": bags, "starts": starts, "h": h, "t": t, "g": g, "alpha": alpha, "z": z, "score": _sigmoid(z @ p["c"] + p["cb"])}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self.forward(x, counts)
        bags, starts, h, t, g, alpha = (f[k] for k in ("bags", "starts", "h", "t", "g", "alpha"))
        error = (f["score"] - labels) / len(labels)
        dz = error[:, None] * p["c"]
        d_alpha = (dz[bags] * h).sum(axis=1)
        de = alpha * (d_alpha - np.add.reduceat(alpha * d_alpha, starts)[bags])
        dt, dg = de[:, None] * p["a"] * g * (1 - t * t), de[:, None] * p["a"] * t * g * (1 - g)
        dh = (alpha[:, None] * dz[bags] + dt @ p["v"].T + dg @ p["u"].T) * (h > 0)
        return {"w": x.T @ dh, "wb": dh.sum(axis=0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ de, "c": f["z"].T @ error, "cb": error.sum()}


def fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 40, hidden: int = 32, gate: int = 16) -> AttentionModel:
    """A model fitted by Adam on bags of passages with one label each."""
    rng = np.random.default_rng(0)
    shapes = {"w": (x.shape[1], hidden), "v": (hidden, gate), "u": (hidden, gate), "a": (gate,), "c": (hidden,)}
    weights = {k: rng.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
    model = AttentionModel(weights | {"wb": np.zeros(hidden), "cb": np.zeros(())})
    if not len(counts):
        return model
    starts, step = np.cumsum(counts) - counts, 0
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(counts)), -(-len(counts) // 128)):
            step += 1
            for k, d in model.gradients(x[ranges(starts[batch], counts[batch])], counts[batch], labels[batch]).items():
                d = d + 1e-5 * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.999 * second[k] + 0.001 * d * d
                model.weights[k] = model.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit on documents with a label (doc_id, label 0 or 1): ``most`` labels at most, those of least hash of doc_id."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in (p for batch in batches for p in pieces(batch)):
            x, counts = encode(piece["text"])
            parts = np.split(x, np.cumsum(counts)[:-1])
            yield pd.DataFrame({"doc_id": piece["doc_id"], "label": piece["label"], "x": [part.tobytes() for part in parts]})

    sample = labels.where("label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(sample, "doc_id").mapInPandas(encoded, "doc_id long, label double, x binary").toPandas().sort_values("doc_id", kind="stable")
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, FEATURES)
    return fit(x, rows["x"].map(len).to_numpy(np.int64) // (4 * FEATURES), rows["label"].to_numpy())


def scorer(model: AttentionModel) -> Callable[[str], Column]:
    """A column function that scores whole texts: how likely their quality is good.

    Null and empty texts count as one passage without characters.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Only a piece of the batch at a time becomes Python strings.
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        runs = (np.cumsum(sizes) - sizes) // PIECE_BYTES
        cuts = np.searchsorted(runs, np.unique(runs))
        parts = [
            model.forward(*encode(texts.slice(a, b - a).to_pylist()))["score"] for a, b in zip(cuts, [*cuts[1:], len(texts)], strict=True)
        ]
        return pa.array(np.concatenate([*parts, np.empty(0)]))

    return score
