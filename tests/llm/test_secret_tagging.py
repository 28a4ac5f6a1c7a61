"""All credentials here are made up for the tests."""

import hashlib
import random
import re

from roadflow.llm.queries import find_secrets
from roadflow.llm.secret_tagging import find_secrets as find
from roadflow.llm.secret_tagging import train, training_lines


def expected(text):
    rules = [
        (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    found = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m))
    return [sum(k == j for _, k, _ in found) for j in range(3)], hashlib.sha256(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in found).encode()).hexdigest()


def test_known_forms_match_plain_search(spark, workdir):
    rng = random.Random(1)
    bits = ["token", "PassWord", "ſecret", "api_key", "apiKEY", "=", " : ", '"', "'", "abc", "a1b2c3d4", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "abcdefabcdefabcdef", "é💡", " ", "\n"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 25)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, rows[5][1]), (902, rows[6][1]), (None, "token=abcdefgh1")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = find_secrets(spark, workdir).collect()
    key = lambda r: (str(r[0]), r[2])
    assert sorted(((r.doc_id, [r.n_assign, r.n_access, r.n_hex], r.base_sha256) for r in found), key=key) == sorted(((i, *expected(t)) for i, t in rows), key=key)


def test_like_surroundings_reveal_other_secrets(spark):
    rng = random.Random(2)
    value = lambda: "".join(rng.choice("abcdefghij0123456789") for _ in range(24))
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, f'{word()} {word()} token = "{value()}" {word()}') for i in range(150)]
    rows += [(i, f"{word()} size {rng.randrange(10**9)}mm {word()} {word()}") for i in range(200, 350)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    other = spark.createDataFrame([(1, f'see token == "{value()}" here'), (2, "see size 123456789mm here"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in find(other, train(documents)).collect()}
    assert [(s.start, s.end) for s in found[1].added] == [(14, 38)] and not found[1].known
    assert not found[2].added and not found[3].added


def test_secrets_without_digits_are_found_by_their_surroundings(spark):
    rng = random.Random(3)
    word = lambda n=5: "".join(rng.choice("abcdefgh") for _ in range(n))
    secret = lambda: "-".join(word() for _ in range(2))
    rows = [(i, f'{word()} {word()} token = "{secret()}" {word()}') for i in range(150)] + [(i, f"{word()} {word(11)} key {word()} {word()}") for i in range(200, 350)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    other = spark.createDataFrame([(1, 'see token == "horse-stall" here'), (2, "see plain words here")], "doc_id long, text string")
    found = {r.doc_id: r for r in find(other, train(documents)).collect()}
    assert [(s.start, s.end) for s in found[1].added] == [(14, 25)] and not found[1].known
    assert not found[2].added


def test_few_secrets_among_many_lines_are_enough(spark):
    rng = random.Random(4)
    value = lambda: "".join(rng.choice("abcdefghij0123456789") for _ in range(24))
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    common = "\n".join([f"order {value()} shipped"] * 3000)
    rows = [(i, f'{word()} {word()} token = "{value()}" {word()}') for i in range(60)]
    rows += [(i, "\n".join(f"{word()} size {rng.randrange(10**9)}mm {word()}" for _ in range(100)) + f"\n{common}") for i in range(100, 220)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    lines = training_lines(documents, 1000)
    assert lines["secret"].sum() == 60 and len(lines) == 560 and lines["code"].is_unique
    other = spark.createDataFrame([(1, f'see token == "{value()}" here'), (2, "see size 123456789mm here")], "doc_id long, text string")
    found = {r.doc_id: r for r in find(other, train(documents)).collect()}
    assert [(s.start, s.end) for s in found[1].added] == [(14, 38)]
    assert not found[2].added


def test_an_empty_table_and_clashing_names(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, known string, added int, code int")
    assert find(documents, train(documents)).collect() == []
