import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from sentencepiece import SentencePieceProcessor

from roadflow.llm.token_alignment import align, load, lockstep, score_links

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "Hello world, hello", "Hello world, hello", "a▁b", "naïve café 中文 😀", "<|endoftext|> </s>", "x" * 3000, " " * 5000 + "end", "12345 67\n\n\tz"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["the", "ing", "Über", "中", "42", "\n", "", "qzx", "re-use", "é"]
    return TEXTS + [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]


def plain_groups(text):
    """Groups of (A's ids, B's ids) by walking over every byte; None where the tokens don't spell the text."""
    a_model = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    both = load()
    if not text:
        return []
    a, b = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)
    raw = f" {text}".encode()
    if b"".join(both.a_bytes[i] for i in a) != raw or b"".join(both.b_bytes[i] for i in b) != raw:
        return []
    ends = []
    for ids, table in ((a, both.a_bytes), (b, both.b_bytes)):
        ends.append(np.cumsum([len(table[i]) for i in ids]).tolist())
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return groups


def test_alignment_equals_a_plain_walk(spark, texts):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    expected = [plain_groups(t) for t in texts]
    spelled = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in expected]
    assert {r.doc_id: r.groups for r in align(frame).collect()} == dict(enumerate(spelled))

    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    found = {r.doc_id: r for r in score_links(frame).collect()}
    assert len(found) == len(texts)
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(links))
        assert r.n_best == sum(counts[x] == best[x[1]] for x in links)
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.groups_sha256 == (hashlib.sha256(spelled[i].encode()).hexdigest() if groups else "")


def test_stretches_do_not_change_the_links():
    draw = np.random.default_rng(1)
    a, b = (np.unique(np.append(draw.integers(1, 5000, 2000), 5000)) for _ in range(2))
    for width in (1, 7, 512, 5000):
        i, j = lockstep(a, b, np.append(np.arange(0, 5000, width), 5000))
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_an_empty_table(spark):
    assert score_links(spark.createDataFrame([], "doc_id string, text string")).collect() == []
