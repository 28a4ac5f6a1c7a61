import random
import re

from roadflow.llm.decontamination import build_index, contamination, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(documents, items):
    result = []
    for i, text in documents:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            w = words(item)
            size = min(len(w), 13)
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(name))
        result.append((str(i), len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(result)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "Ünd", "x1", "blue", "tree", "stone"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([2, 12, 13, 20, 40])))) for k in range(12)]
    items += [(12, None), (13, "..."), (14, items[3][1]), (15, "unique")]
    documents = []
    for i in range(80):
        parts = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        if i % 3:
            own = words(rng.choice(items)[1])
            parts[5:5] = own[rng.randint(0, 3) :]
        documents.append((i, rng.choice(["-", " ", ", "]).join(parts)))
    documents += [(90, None), (91, ""), (92, "unique"), (93, "not so UNIQUE, " * 30)]
    frame = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, item_id int").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(frame, tests).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in found) == brute_force(documents, items)


def test_near_matches_allow_other_words(spark):
    item = [f"w{k}" for k in range(13)]
    texts = [(1, " ".join(item)), (2, " ".join([*item[:4], "other", *item[5:]])), (3, " ".join([*item[:4], "other", "other", *item[6:]]))]
    index = build_index(spark.createDataFrame(texts, "doc_id long, text string"))
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in search(index, tests, slack=1).collect() if r.matches} == {"1", "2"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(none, tests).count() == 0
    assert [(r.doc_id, r.contaminated) for r in contamination(one, tests).collect()] == [(1, False)]
