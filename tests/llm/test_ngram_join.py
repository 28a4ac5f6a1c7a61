import random

from roadflow.llm.components import connected
from roadflow.llm.ngram_join import near_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = "".join(" " if c in "\t\n\v\f\r" else c for c in (text or "").translate(LOWER)).split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    bases = [[f"v{rng.randrange(300)}" for _ in range(rng.randint(20, 150))] for _ in range(15)]
    texts = [edited(rng, rng.choice(bases), rng.randint(0, 5)) for _ in range(220)]
    texts += [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c", "é a b c", texts[4].upper(), texts[4] + "  "]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, chunk string").repartition(3)
    for chunk_bytes in (9000, 1 << 20):
        found = near_copies(documents, chunk_bytes=chunk_bytes).collect()
        assert sorted(map(tuple, found)) == brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted(map(tuple, near_copies(odd).collect())) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (102, 101)], "a long, b long")
    found = {r.node: r.component for r in connected(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
