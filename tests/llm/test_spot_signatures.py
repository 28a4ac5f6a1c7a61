import hashlib
import random

from pyspark.sql import functions as F
from roadflow.llm.queries import fingerprint_documents
from roadflow.llm.spot_signatures import ANCHORS, likeness, signatures, similar_pairs


def prose(rng, count):
    return " ".join(rng.choice(ANCHORS) if rng.random() < 0.4 else f"word{rng.randrange(4000)}" for _ in range(count))


def test_edited_texts_match_a_plain_computation(spark, workdir):
    rng = random.Random(2)
    ids = [*range(250, 265), 511, 512, 70_000, 70_001, 10**9, 10**9 + 1]
    rows = [(i, prose(rng, rng.choice([0, 3, 80, 400])) + rng.choice(["", "é💡"])) for i in ids] + [(5, None), (6, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: r for r in fingerprint_documents(spark, workdir).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_next <= 1
        if len(text) > 500:
            assert found[i].near_edited > 0.3 > found[i].near_next


def test_similar_pairs_match_all_comparisons(spark):
    rng = random.Random(4)
    texts = [prose(rng, 200) for _ in range(12)]
    for k in range(60):
        words = rng.choice(texts[:12]).split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    frame = spark.createDataFrame([*enumerate(texts), (500, None), (501, ""), (502, "the"), (503, texts[0])], "doc_id long, text string")
    sets = {r.doc_id: frozenset(r.s) for r in frame.select("doc_id", signatures(F.col("text")).alias("s")).collect()}
    first = {s: min(i for i in sets if sets[i] == s) for s in sets.values() if s}
    expected = {(min(i, j), max(i, j)) for s, i in first.items() for t, j in first.items() if i != j and len(s & t) >= 0.8 * len(s | t)}
    assert {(r.a, r.b) for r in similar_pairs(frame).collect()} == expected and expected


def test_likeness_of_empty_sets(spark):
    sets = spark.range(1).select(F.array().cast("array<string>").alias("x"), F.array(F.lit("a")).alias("y"))
    assert sets.select(likeness(F.col("x"), F.col("x")), likeness(F.col("x"), F.col("y"))).first()[:] == (1.0, 0.0)
