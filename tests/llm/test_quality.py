import random

import numpy as np
from pyspark.sql import functions as F

from chartflow.llm import quality


def test_gradients():
    rng = np.random.default_rng(1)
    bags = [rng.random((n, quality.WIDTH)).astype(np.float32) for n in (1, 3, 2)]
    y, starts, x = np.array([1.0, 0.0, 1.0]), np.array([0, 1, 4]), np.concatenate(bags)
    model = quality.train(bags, y, epochs=1)
    loss = lambda: float(-np.mean(np.log(np.where(y == 1, p := model.forward(x, starts)["p"], 1 - p))))
    for name, g in model.gradients(model.forward(x, starts), y, starts).items():
        at = tuple(rng.integers(s) for s in g.shape)
        before, values = loss(), model.weights[name]
        values[at] += 1e-5
        assert abs((loss() - before) / 1e-5 - g[at]) < 1e-3, name
        values[at] -= 1e-5


def test_held_out_documents_and_odd_rows(rows, words):
    chosen = random.Random(2)

    def text(good):
        clean = " ".join(chosen.choices(words, k=150)) + "."
        return clean if good else clean + " " + " | ".join(w.upper() + "!!" for w in chosen.choices(words, k=80))

    docs = rows("doc_id long, text string, score string", [(i, text(i % 3 > 0), "clash") for i in range(400)] + [(900, None, ""), (901, "", ""), (None, "x", "")])
    labels = rows("doc_id long, quality int", [(i, int(i % 3 > 0)) for i in range(200)] + [(5, 1), (None, 1), (6, None)])
    got = quality.score_quality(docs, docs.where("doc_id < 200"), labels).select("row.doc_id", F.col("score")).collect()
    own = [r for r in got if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in own]) > 0.95
    assert len(got) == 403 and all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn(rows):
    docs, labels = rows("doc_id long, text string", [(1, "x")]), rows("doc_id long, quality int", [])
    assert quality.score_quality(docs, docs, labels).first().score == 0.5


def test_tells_texts_in_other_scripts_apart(rows):
    """Good and bad texts have the same ASCII characters and differ in their Hindi words, which are put together at random."""
    chosen = random.Random(7)
    good, bad = ["पानी", "छोटा", "घर", "लोग", "समय", "नदी"], ["ढढढ", "णझ", "ऋऋ", "ठठठ", "ङञ", "औऔ"]
    text = lambda own: " ".join(chosen.choices(own, k=120)) + "."
    docs = rows("doc_id long, text string", [(i, text(good if i % 2 else bad)) for i in range(300)])
    labels = rows("doc_id long, quality int", [(i, i % 2) for i in range(200)])
    got = quality.score_quality(docs, docs.where("doc_id < 200"), labels).where("row.doc_id >= 200").select("row.doc_id", "score").collect()
    assert len(got) == 100 and np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in got]) > 0.95
