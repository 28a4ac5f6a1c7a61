import random

from roadflow.llm.line_runs import remove_repeated_lines


def brute_force(rows, min_words):
    texts = {i: (t or "").split("\n") for i, t in rows}
    first, runs = {}, []
    for i in sorted(texts):
        for a in range(len(texts[i])):
            for b in range(a + 1, len(texts[i]) + 1):
                run = tuple(texts[i][a:b])
                if sum(len(line.split()) for line in run) >= min_words:
                    first.setdefault(run, (i, b))
                    runs.append((i, a, b, run))
    gone = {i: set() for i in texts}
    for i, a, b, run in runs:
        if first[run][0] != i or a >= first[run][1]:
            gone[i] |= set(range(a, b))
    return {i: [line for k, line in enumerate(lines) if k not in gone[i]] for i, lines in texts.items()}


def test_matches_brute_force(spark):
    rng = random.Random(6)
    lines = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([0, 1, 3, 6, 12]))) for _ in range(25)]
    passages = [[rng.choice(lines) for _ in range(rng.randint(1, 7))] for _ in range(8)]
    rows = []
    for i in range(70):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [f"own {i} {k} " + rng.choice(lines)] for k in range(rng.randint(0, 7))]
        rows.append((i, "\n".join(line for part in parts for line in part)))
    rows += [(100, ""), (101, "same line here again\n" * 9), (102, None), (103, rows[3][1])]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    found = {r.doc_id: r for r in remove_repeated_lines(documents, min_words=10).collect()}
    expected = brute_force(rows, 10)
    assert found[102].text is None and len(found) == len(rows)
    for i, text in rows:
        if text is not None:
            assert (found[i].text, found[i].n_removed) == ("\n".join(expected[i]), len(text.split("\n")) - len(expected[i])), i


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in remove_repeated_lines(frame, 3).collect()) == [("1", "a b c"), ("1", "a b c"), ("2", ""), ("None", "a b c"), ("None", "a b c")]
    assert remove_repeated_lines(frame.where("doc_id > 5")).count() == 0


def test_short_lines_that_many_documents_share_stay_once(spark):
    rows = [(i, f"own text of page {i}\n}}\nend of page {i}\nAll rights reserved.") for i in range(40)]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].text, found[0].n_removed) == (rows[0][1], 0)
    assert all((found[i].text, found[i].n_removed) == (f"own text of page {i}\n}}\nend of page {i}", 1) for i in range(1, 40))
