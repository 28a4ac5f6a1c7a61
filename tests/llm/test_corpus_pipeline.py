from collections import Counter

import corpus_pipeline


def test_copies_that_share_four_fifths_of_their_shingles_go(spark, workdir):
    words = [f"word{i}" for i in range(100)]
    # 96 shingles of 5 words each, 86 of them in both: a similarity of 86 / 106 = 0.81.
    edited = words[:90] + [f"other{i}" for i in range(10)]
    # 84 in both: 84 / 108 = 0.78.
    further = [f"else{i}" for i in range(12)] + words[12:]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(further))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), workdir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_shards_begin_with_the_sources_in_their_weights(spark, workdir):
    rows = [(i, f"text {i}", "large" if i % 10 else "small") for i in range(24_000)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), workdir)
    found = corpus_pipeline.shard(spark, mixed, workdir)
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    found = found.collect()
    assert sorted(r.doc_id for r in found) == list(range(24_000))
    slots = Counter((r.shard, r.slot) for r in found)
    assert set(slots) == {(shard, slot) for shard in range(24) for slot in range(1000)}
    # The small source has a tenth of the rows and 0.177 of the mixture, until it runs out.
    start = Counter((r.shard, r.source) for r in found if r.slot < 400)
    assert abs(sum(start[shard, "small"] for shard in range(24)) / 9600 - 0.177) < 0.01
    assert all(start[shard, "small"] > 45 for shard in range(24))
