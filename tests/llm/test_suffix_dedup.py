import random

import numpy as np
from roadflow.llm.suffix_dedup import remove_repeated_bytes, suffix_array


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for letters, size in ((2, 60), (3, 200), (26, 300), (1, 40), (2, 1)) * 6:
        text = bytes(rng.choice(range(97, 97 + letters)) for _ in range(size))
        expected = sorted(range(size), key=lambda i: text[i:])
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def brute_force(rows, width=50):
    texts = [(i, (t or "").encode()) for i, t in rows if i is not None]
    first = {}
    for i, t in texts:
        for p in range(len(t) - width + 1):
            first[t[p : p + width]] = min(first.get(t[p : p + width], i), i)
    result = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for p in range(len(t) - width + 1):
            if first[t[p : p + width]] < i:
                gone[p : p + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        result.append((i, len(t), kept, sum(gone[p] and not gone[p - 1] for p in range(len(t)))))
    return sorted(result)


def rows_with_copies():
    """Texts made up for the test: shared passages, copies, runs of one letter, odd rows."""
    rng = random.Random(7)
    passages = ["".join(rng.choice("abcde é") for _ in range(rng.randint(30, 160))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("fgh ") for _ in range(40)) for _ in range(rng.randint(0, 6)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "x" * 500), (203, "x" * 300), (204, rows[3][1]), (205, rows[3][1]), (205, rows[5][1]), (205, rows[5][1]), (None, "y" * 80)]
    return rows


def test_matches_brute_force_over_many_chunks(spark):
    rows = rows_with_copies()
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, chunk int").repartition(5)
    for chunk_bytes in (3000, 1 << 20):
        found = remove_repeated_bytes(documents, chunk_bytes=chunk_bytes).collect()
        assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in found) == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
