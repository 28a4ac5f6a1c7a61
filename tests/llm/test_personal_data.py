"""All identifiers here are made up for the tests."""

import hashlib
import random
import re

from roadflow.llm.queries import find_personal_data


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def count(text):
    return len(re.sub("[^0-9]", "", text))


RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count(m) <= 15),
]
NAMES = ("email", "ip", "card", "phone")


def expected(text):
    found = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(RULES) for m in re.finditer(p, text or "") if ok(m[0]))
    joined = ",".join(f"{NAMES[k]}:{a}:{b}" for a, k, b in found)
    return [sum(k == j for _, k, _ in found) for j in range(4)], hashlib.sha256(joined.encode()).hexdigest(), joined


def test_known_forms_match_plain_search(spark, workdir):
    rng = random.Random(1)
    bits = ["a.b@c.example.com", "@", "x@y", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "0001.2.3.4", "99999999999999999999999.1.1.1", "4150940616143001", "4000 0000 0000 0002",
            "4111-1111-1111-1111", "+1 (509) 555-6973", "+12", "+1.2.3.4 555 12 34", "é💡", "word", " ", "\n", "-", "12"]
    rows = [(i, "".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randint(0, 14)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, rows[5][1]), (902, rows[6][1]), (None, "x@y.example")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = find_personal_data(spark, workdir).collect()
    plain = [(i, *expected(t)) for i, t in rows]
    key = lambda r: (str(r[0]), r[2])
    assert sorted(((r.doc_id, [r.n_email, r.n_ip, r.n_card, r.n_phone], r.base_sha256) for r in found), key=key) == sorted(((i, n, h) for i, n, h, _ in plain), key=key)
    spans = {r.doc_id: set(r.spans.split(",")) for r in found if r.doc_id != 902}
    assert all(set(joined.split(",")) - {""} <= spans[i] for i, _, _, joined in plain if i != 902)


def test_very_long_runs(spark, workdir):
    n = 1_000_000
    texts = ["7" * n, "1." * 80_000 + "x", "4 " * n, "4-" * n + "@", "a" * n + "@b" + ".c" * n, "+1" + "(" * n, "a@b.c_d@e.f%g@h.i", "7" * n + "@", " 4111111111111111 " * 300]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: [r.n_email, r.n_ip, r.n_card, r.n_phone] for r in find_personal_data(spark, workdir).collect()}
    assert found == {0: [0] * 4, 1: [0, 20_000, 0, 0], 2: [0] * 4, 3: [0] * 4, 4: [1, 0, 0, 0], 5: [0] * 4, 6: [3, 0, 0, 0], 7: [0] * 4, 8: [0, 0, 300, 0]}


def test_trusted_patterns_reveal_unknown_forms(spark, workdir):
    rows = [(i, f"and reach: user{i}@mail.example for it") for i in range(60)] + [(i, f"bolt size {i}00123 fits") for i in range(100, 120)]
    rows += [(200, "and reach: XK-4711-0815 for it"), (201, "part XK-4711-0816 is sold")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: r.spans for r in find_personal_data(spark, workdir).collect()}
    assert found[200] == "context:11:23"
    assert not any(found[i] for i in (*range(100, 120), 201))


def test_found_identifiers_make_further_patterns_trusted(spark, workdir):
    rows = [(i, f"and reach: user{i}@mail.example for it") for i in range(400)]
    rows += [(i, f"and reach: XK-4711-{i} or passport XK-4711-{i} for it") for i in range(500, 520)]
    rows += [(600, "her passport ZZ-9315-77 is here"), (601, "part ZZ-9315-78 is sold")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: r.spans for r in find_personal_data(spark, workdir).collect()}
    assert (found[600], found[601]) == ("context:13:23", "")
