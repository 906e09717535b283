import numpy as np
import pytest
from pyspark.sql import functions as F

from chartflow.llm import negatives


def plain(rows, anchor_ids):
    """Every anchor against every row."""
    usable = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    size = max(len(v) for _, v in usable.values())
    ids = np.array(sorted(usable))
    labels = np.array([usable[i][0] for i in ids])
    whole = np.array([np.floor(256 * np.array([*usable[i][1], *[0.0] * (size - len(usable[i][1]))])) for i in ids])
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchor_ids)):
        scores = (whole @ whole[a]).astype(int)
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == labels[a] and j != a][:5]
        for p in same:
            fit = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            out |= {(ids[a], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fit, 1)}
    return out


def vectors(kind):
    chosen = np.random.default_rng(4)
    if kind == "clustered":
        centres = chosen.normal(size=(12, 8))
        x = centres[chosen.integers(0, 12, 1500)] + chosen.normal(scale=0.08, size=(1500, 8))
    else:
        x = chosen.normal(size=(1500, 8))
    x[100:160] = x[100]
    return [(i, int(label), row.tolist(), "clash") for i, (label, row) in enumerate(zip(chosen.integers(0, 4, 1500), x.astype(np.float32), strict=True))]


@pytest.mark.parametrize("kind", ["clustered", "scattered"])
def test_equals_every_pair(rows, monkeypatch, kind):
    monkeypatch.setattr(negatives, "TREE_ROWS", 400)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    data = vectors(kind)
    data += data[:3] + [(2000, None, [1.0] * 8, ""), (2010, 1, None, ""), (2020, 1, [1.0, None], ""), (2030, 1, [float("nan")], ""), (2040, 2, [0.0] * 8, ""), (2050, 2, [1.5], ""), (None, 1, [1.0] * 8, "")]
    table = rows("vec_id long, label int, embedding array<float>, tree string", data)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 30 == 0).collect()]
    wanted = plain(data, range(0, 3000, 30))
    assert len(got) == len(wanted) and set(got) == wanted and len(wanted) > 1000


def test_trees_divide_clusters_and_skip_what_is_out_of_reach():
    data = vectors("clustered")
    x = np.floor(256 * np.array([r[2] for r in data]))
    ids, labels = np.arange(len(x)), np.array([r[1] for r in data])
    tree = negatives.CoverTree.build(ids, labels, x)
    leaves = tree.nodes[tree.nodes["first"] == tree.nodes["last"]]
    assert sorted(tree.ids) == ids.tolist() and leaves["end"].sum() - leaves["start"].sum() == len(x) and len(leaves) > 12
    (best,) = tree.search(-1, 0, x[7], np.array([-(1 << 62)]), np.array([1 << 62]), True, 1)
    scores = np.where(labels == 0, x @ x[7], -np.inf)
    assert best == (0, int(scores.argmax()), int(scores.max()))


def test_no_rows(rows):
    table = rows("vec_id long, label int, embedding array<float>", [(1, 1, [1.0])])
    assert negatives.hard_negatives(table, F.col("vec_id") == 1).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0
