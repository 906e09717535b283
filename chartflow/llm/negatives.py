"""Hard negatives: rows of another label that score close to an anchor's positives, but not too close.

Scores are inner products. Blocks of vectors are kept in cover trees: a last
coordinate brings all vectors of a tree to the same length, so that distances
bound inner products, and each node knows how far its vectors lie from its
centre. A search opens the most promising node first, skips nodes outside the
wanted scores, and computes the scores of the leaves it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.common import ARROW, ddl, map_batches, stored

TREE_ROWS = 8192  # vectors in a tree
ANCHORS = 2048  # searched for at a time
LEAF = 64  # vectors that are not divided further
SHRINK = 0.6  # radius of a level against the one above
NODE = np.dtype([("centre", "<i4"), ("start", "<i4"), ("end", "<i4"), ("radius", "<f8"), ("first", "<i4"), ("last", "<i4")])
VECTORS = {"vec_id": "long", "label": "long", "vector": "binary"}
TREES = {"tree": "long", "ids": "binary", "labels": "binary", "vectors": "binary", "nodes": "binary"}
PLANES = 16
FOUND = {"anchor_id": "long", "span": "int", "vec_id": "long", "score": "long"}


class CoverTree:
    """Vectors in the order of the tree's leaves, and its nodes, each a stretch of them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.vectors, self.nodes = ids, labels, vectors, nodes
        self.longest = np.einsum("ij,ij->i", vectors, vectors).max()

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        norms = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        order, nodes = np.arange(len(ids)), []
        distances = np.linalg.norm(points - points[0], axis=1)
        waiting = [(0, order, distances)]
        nodes.append((0, 0, len(ids), distances.max(), 0, 0))
        while waiting:
            number, own, distances = waiting.pop()
            centre, start, end, radius, _, _ = nodes[number]
            children = cls.divide(points, own, centre, distances, SHRINK * radius) if len(own) > LEAF and radius else []
            nodes[number] = (centre, start, end, radius, len(nodes), len(nodes) + len(children))
            for centre, members, distances in children:
                order[start : start + len(members)] = members
                waiting.append((len(nodes), members, distances))
                nodes.append((centre, start, start + len(members), distances.max(), 0, 0))
                start += len(members)
        table = np.array(nodes, NODE)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        table["centre"] = place[table["centre"]]
        return cls(ids[order], labels[order], vectors[order], table)

    @staticmethod
    def divide(points: np.ndarray, own: np.ndarray, centre: int, distances: np.ndarray, reach: float) -> list[tuple]:
        """Centres more than ``reach`` apart, the node's own first, with the vectors that each covers.

        None at all where vectors lie so far apart that hardly any two share a centre.
        """
        children = []
        while len(own):
            near = distances <= reach
            children.append((centre, own[near], distances[near]))
            own = own[~near]
            if len(children) > 16 + (sum(len(c[1]) for c in children)) // 4:
                return []
            if len(own):
                centre = own[0]
                distances = np.linalg.norm(points[own] - points[centre], axis=1)
        return children

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, same_label: bool, most: int) -> Iterator[tuple]:
        """For each span of scores its ``most`` highest, by score, then id: (span, id, score)."""
        size, length = float(np.sqrt(anchor @ anchor)), float(np.sqrt(self.longest))
        scale, slack = size / length if length else 0.0, 1e-6 * size * length + 1e-6
        best: list[list[tuple]] = [[] for _ in lows]
        least = lows.copy()

        def bounds(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # With the anchor brought to the vectors' length, an inner product is length^2 - distance^2 / 2.
            apart = np.sqrt(np.maximum(2 * self.longest - 2 * (self.vectors[nodes["centre"]] @ anchor) / scale, 0)) if scale else np.zeros(len(nodes))
            upper = scale * (self.longest - np.maximum(apart - nodes["radius"], 0) ** 2 / 2) + slack
            return upper, scale * (self.longest - (apart + nodes["radius"]) ** 2 / 2) - slack

        waiting: list[tuple] = []

        def consider(first: int, last: int) -> None:
            upper, lower = bounds(self.nodes[first:last])
            wanted = ((upper[:, None] >= least) & (lower[:, None] <= highs)).any(axis=1)
            for i in np.flatnonzero(wanted):
                heappush(waiting, (-upper[i], first + int(i), lower[i]))

        consider(0, 1)
        while waiting:
            upper, number, lower = heappop(waiting)
            if not ((-upper >= least) & (lower <= highs)).any():
                continue
            node = self.nodes[number]
            if node["first"] < node["last"]:
                consider(node["first"], node["last"])
                continue
            part = slice(node["start"], node["end"])
            scores, ids = np.rint(self.vectors[part] @ anchor).astype(np.int64), self.ids[part]
            allowed = ((self.labels[part] == label) == same_label) & (ids != anchor_id)
            for span, (low, high) in enumerate(zip(least, highs, strict=True)):
                fit = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
                if len(fit) > most:  # with all that tie with the last
                    fit = fit[scores[fit] >= np.partition(scores[fit], -most)[-most]]
                if len(fit):
                    best[span] = sorted([*best[span], *zip((-scores[fit]).tolist(), ids[fit].tolist(), strict=True)])[:most]
                    if len(best[span]) == most:
                        least[span] = -best[span][-1][0]
        return ((span, i, -score) for span, own in enumerate(best) for score, i in own)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with their components as whole numbers, and on which sides of a few planes each vector lies."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", number))
    row = F.struct(F.col("label").cast("long").alias("label"), "embedding")
    usable = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")
    size = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    planes = np.random.default_rng(11).normal(size=(size, PLANES))

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = np.zeros((len(batch), size))
        for row, vector in zip(rows, batch.column("embedding"), strict=True):
            own = np.asarray(vector.as_py(), float)
            row[: len(own)] = np.floor(scale * own)
        sides = (rows @ planes > 0) @ (1 << np.arange(PLANES))
        yield {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "vector": [row.tobytes() for row in rows], "side": sides}

    return map_batches(usable, pack, {**VECTORS, "side": "long"})


def cover_trees(vectors: DataFrame) -> DataFrame:
    """The vectors in trees of about ``TREE_ROWS``, those on the same sides together."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema([(name, ARROW[kind]) for name, kind in VECTORS.items()]))
        if not len(rows):
            return
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(rows), -1)
        tree = CoverTree.build(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors)
        parts = {name: [getattr(tree, name).tobytes()] for name in ("ids", "labels", "vectors", "nodes")}
        schema = pa.schema([(name, ARROW[kind]) for name, kind in TREES.items()])
        yield pa.RecordBatch.from_pydict({"tree": [TaskContext.get().partitionId()], **parts}, schema=schema)

    trees = 1 + vectors.count() // TREE_ROWS
    # The ranges are cut by the id too, so equal vectors need not all meet in one.
    return vectors.repartitionByRange(trees, "side", "vec_id").select(*VECTORS).mapInArrow(build, ddl(TREES))


def best_in_spans(trees: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and span of scores: ``FOUND`` and ``rank``.

    ``anchors`` has the columns of ``VECTORS`` and the arrays ``lows`` and
    ``highs``. Every block of anchors meets every tree; only the best rows of
    a tree leave it.
    """

    def search(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {name: [] for name in FOUND}
        for row in trees.to_pylist():
            ids, labels, nodes = (np.frombuffer(row[name], kind) for name, kind in (("ids", "<i8"), ("labels", "<i8"), ("nodes", NODE)))
            tree = CoverTree(ids, labels, np.frombuffer(row["vectors"]).reshape(len(ids), -1), nodes)
            for a in anchors.to_pylist():
                spans = np.array(a["lows"], np.int64), np.array(a["highs"], np.int64)
                for span, vec_id, score in tree.search(a["vec_id"], a["label"], np.frombuffer(a["vector"]), *spans, same_label, most):
                    for name, value in zip(FOUND, (a["vec_id"], span, vec_id, score), strict=True):
                        out[name].append(value)
        return pa.table(out, schema=pa.schema([(name, ARROW[kind]) for name, kind in FOUND.items()]))

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    blocks, last = 1 + anchors.count() // ANCHORS, trees.agg(F.max("tree")).first()[0] or 0
    in_blocks = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("tree", every(last + 1))
    meeting = trees.withColumn("block", every(blocks)).groupBy("tree", "block").cogroup(in_blocks.groupBy("tree", "block"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "span").orderBy(F.desc("score"), "vec_id"))
    return meeting.applyInArrow(search, ddl(FOUND)).withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a band of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on the first two. A component x counts as floor(``scale`` * x),
    and a score is an inner product, exact below 2^53. An anchor's positives
    are the ``positives`` best other rows of its label. A negative's score is
    between ``band`` per cent of the positive's, so a positive below 0 has none.
    Equal scores are ranked by id.

    Rows without an id, a label or a vector, or with a component that is NULL
    or not finite, take no part. Of rows with the same id the least counts,
    by label and vector. Shorter vectors end in zeros.
    """
    rows = stored(whole_vectors(vectors, scale), "vectors")
    trees, chosen = stored(cover_trees(rows), "cover-trees"), rows.where(anchors).select(*VECTORS)
    every = F.array(F.lit(1 << 62))
    near = best_in_spans(trees, chosen.withColumns({"lows": F.transform(every, lambda x: -x), "highs": every}), True, positives)
    near = stored(near.select("anchor_id", (F.col("rank") - 1).alias("span"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("span", "positive_score"))).alias("own"))
    low, high = band
    part = lambda percent, more: F.transform("own", lambda p: F.call_function("div", p["positive_score"] * percent + more, F.lit(100)))
    spans = scores.select(F.col("anchor_id").alias("vec_id"), part(low, 99).alias("lows"), part(high, 0).alias("highs"))
    found = best_in_spans(trees, chosen.join(spans, "vec_id"), False, negatives)
    return found.join(near, ["anchor_id", "span"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
