import random

import numpy as np
from roadflow.llm.passage_quality import AttentionModel, fit, scorer, train


def texts(count, seed):
    """Invented texts: good ones are plain words, bad ones have a passage full of signs somewhere."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    for i in range(count):
        parts = [" ".join(word() for _ in range(150)) for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] = " ".join(word() + "$$$" for _ in range(150))
        yield i, "\n".join(parts), float(i % 3 > 0)


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, label double"
    labelled = spark.createDataFrame([*texts(400, 1), (900, "unlabelled", None)], schema)
    model = train(labelled.drop("label"), labelled.drop("text"))
    rows = spark.createDataFrame([*texts(150, 2)], schema).withColumn("score", scorer(model)("text")).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in rows) >= 0.95 * len(rows)


def test_odd_texts_have_scores(spark):
    labelled = spark.createDataFrame([*texts(60, 1)], "doc_id long, text string, label double")
    model = train(labelled, labelled)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "é" * 300_000), (4, "a")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in rows.withColumn("score", scorer(model)("text")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]
    assert rows.where("doc_id > 9").withColumn("score", scorer(model)("text")).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, counts, labels = rng.normal(size=(9, 5)), np.array([2, 4, 3]), np.array([1.0, 0.0, 1.0])
    model = fit(x, counts, labels, epochs=1, hidden=4, gate=3)

    def loss(weights):
        p = AttentionModel(weights).forward(x, counts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, counts, labels).items():
        at = (0,) * np.ndim(gradient)
        up, down = (model.weights | {} for _ in range(2))
        up[name], down[name] = np.array(up[name]), np.array(down[name])
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert abs((loss(up) - loss(down)) / 2e-5 - np.asarray(gradient)[at]) < 1e-6
