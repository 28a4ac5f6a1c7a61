from collections import Counter

from roadflow.llm.mixing import DAMPING, mix_sources, schedule
from roadflow.llm.ring_sharding import assign_shards

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, cell int, stream int, arc string"


def documents(spark, counts):
    rows, i = [], 0
    for source, count in counts.items():
        for _ in range(count):
            rows.append((i, f"text {i}", "en", source, 5, "s", 1, 2, "a"))
            i += 1
    rows += [(None, None, None, None, None, None, None, None, None)] * 3 + [rows[0]] * 4 if rows else []
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_shards_are_even_and_slots_gapless(spark):
    frame = documents(spark, {"a": 700, "b": 10})
    rows = assign_shards(frame).collect()
    assert len(rows) == 717
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in frame.collect())


def test_most_rows_stay_when_rows_are_added(spark):
    before = {r.doc_id: r.shard for r in assign_shards(documents(spark, {"a": 3000})).collect() if r.doc_id}
    after = {r.doc_id: r.shard for r in assign_shards(documents(spark, {"a": 3060})).collect() if r.doc_id}
    assert sum(before[i] == after[i] for i in before) > 0.85 * len(before)


def test_each_source_keeps_within_a_block_of_its_weight(spark):
    frame = documents(spark, {"a": 4000, "b": 2000, "c": 1000}).where("source is not null")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = mix_sources(frame, weights, block_rows=4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in frame.collect())
    assert max(Counter((r.mix_slot, r.mix_offset) for r in rows).values()) == 1
    owner = {r.mix_slot: r.source for r in rows}
    assert all(len({r.source for r in rows if r.mix_slot == slot}) == 1 for slot in list(owner)[:50])
    seen = Counter()
    for slot in range(1024):
        seen[owner[slot]] += 1
        for source, weight in weights.items():
            share = sum(owner[s] == source for s in range(1024)) / 1024
            assert abs(share - weight) < 0.005
            assert abs(seen[source] - share * (slot + 1)) < 1


def test_exact_weights_hold_over_a_long_mixture():
    weights = {"big": 0.5} | {f"s{i}": 0.5 / 9 for i in range(9)}
    slots = schedule({s: int(60_000 * w) for s, w in weights.items()}, weights)
    assert sorted(x for taken in slots.values() for x in taken) == list(range(sum(map(len, slots.values()))))
    for source, taken in slots.items():
        # Just before and just after each block.
        assert all(abs(i - weights[source] * slot) < 1 and abs(i + 1 - weights[source] * (slot + 1)) < 1 for i, slot in enumerate(taken[:-2])), source


def test_many_small_sources_keep_their_own_weights(spark):
    frame = documents(spark, {"big": 1500} | {f"s{i}": 3 for i in range(500)}).where("source is not null").dropDuplicates(["doc_id"])
    rows = mix_sources(frame, block_rows=1).collect()
    assert sorted(r.mix_slot for r in rows) == list(range(3000))
    big, small = 0.5**DAMPING, 0.001**DAMPING
    start = Counter(r.source for r in rows if r.mix_slot < 1000)
    assert abs(start["big"] - 1000 * big / (big + 500 * small)) < 1
    assert all(abs(start[f"s{i}"] - 1000 * small / (big + 500 * small)) < 1 for i in range(500))


def test_empty_tables(spark):
    none = documents(spark, {})
    assert assign_shards(none).count() == 0
    assert mix_sources(none).count() == 0
