"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled. Every passage is encoded, a gated attention
says how much each passage matters, and the weighted mean of the encodings
gives the document's score; all of it is learned together from the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, prepare

PASSAGE = 512
BYTES = 129  # ASCII characters, and one place for all other bytes
SLOTS = 1024
CHARACTERS = 128  # places for hashed characters beyond ASCII
WIDTH = BYTES + 2 + CHARACTERS


def passages(text: str | None) -> np.ndarray:
    """One row per passage of 512 bytes: shares of characters, variety of three-byte sequences, and fullness.

    Characters beyond ASCII are told apart by their hash.

    An empty text is one passage of zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-len(data) // PASSAGE))
    own = np.repeat(np.arange(n, dtype=np.int32), PASSAGE)[: len(data)]
    sizes = np.maximum(np.bincount(own, minlength=n), 1)
    out = np.zeros((n, WIDTH), np.float32)
    out[:, :BYTES] = np.bincount(own * BYTES + np.minimum(data, BYTES - 1), minlength=n * BYTES).reshape(n, BYTES) / sizes[:, None]
    b = data.astype(np.uint32)
    hashed = (((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(22) if len(b) > 2 else b[:0]
    seen = np.zeros(n * SLOTS, bool)
    seen[own[: len(hashed)] * SLOTS + hashed] = True
    out[:, BYTES] = seen.reshape(n, SLOTS).sum(axis=1) / sizes
    out[:, BYTES + 1] = sizes / PASSAGE
    if len(first := np.flatnonzero(data >= 0xC0)):
        b = np.append(data, [0, 0]).astype(np.uint32)
        character = (b[first] << 16) | (b[first + 1] << 8) | np.where(b[first] >= 0xE0, b[first + 2], 0)
        place = own[first] * CHARACTERS + ((character * np.uint32(2654435761)) >> np.uint32(25))
        out[:, BYTES + 2 :] = np.bincount(place, minlength=n * CHARACTERS).reshape(n, CHARACTERS) / sizes[:, None]
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """``encode`` maps passages to encodings; ``look`` and ``gate`` give the attention, ``out`` the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags of passages that begin at ``starts``."""
        w, sizes = self.weights, np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["look"]), sigmoid(h @ w["gate"])
        e = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes, "p": sigmoid(z @ w["out"] + w["bias"][0])}

    def gradients(self, f: dict[str, np.ndarray], y: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w = self.weights
        dp = (f["p"] - y) / len(y)
        dz = np.repeat(dp[:, None] * w["out"], f["sizes"], axis=0)
        pull = (dz * f["h"]).sum(axis=1)
        ds = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, starts), f["sizes"]))
        dtg = ds[:, None] * w["attend"]
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["look"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dh,
            "encode_bias": dh.sum(axis=0),
            "look": f["h"].T @ dt,
            "gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ ds,
            "out": f["z"].T @ dp,
            "bias": np.array([dp.sum()]),
        }


def train(bags: list[np.ndarray], y: np.ndarray, size: int = 24, epochs: int = 30, batch: int = 128) -> AttentionModel:
    """Adam on mini-batches of documents, from fixed random weights."""
    rng, rows = np.random.default_rng(0), np.concatenate(bags)
    shapes = {"encode": (WIDTH, size), "encode_bias": (size,), "look": (size, 12), "gate": (size, 12), "attend": (12,), "out": (size,), "bias": (1,)}
    weights = {k: rng.normal(0, 0.5 / np.sqrt(s[0]), s) if len(s) > 1 or k in ("attend", "out") else np.zeros(s) for k, s in shapes.items()}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, weights)
    first, second, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for own in (order[i : i + batch] for i in range(0, len(order), batch)):
            starts = np.cumsum([0, *(len(bags[i]) for i in own[:-1])])
            grads = model.gradients(model.forward(np.concatenate([bags[i] for i in own]), starts), y[own], starts)
            step += 1
            for k, g in grads.items():
                g = g + 1e-4 * weights[k]
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
                weights[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, most_bytes: int = 1 << 20) -> AttentionModel | None:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    At most ``per_label`` documents of each label teach, chosen by a hash of
    their id, none longer than ``most_bytes``. The scores are set right for how
    common each label is. None if there are no labelled documents.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = docs.select("doc_id").join(known, "doc_id").distinct()
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if not totals:
        return None
    # Thinned to about twice the bound first, so that the exact choice sorts few rows.
    share = F.create_map(*[F.lit(v) for k, n in totals.items() for v in (k, min(1.0, 2 * per_label / n))])
    thin = known.withColumn("key", F.xxhash64("doc_id")).where(F.pmod("key", F.lit(1 << 20)) < share[F.col("quality")] * (1 << 20))
    nth = F.row_number().over(Window.partitionBy("quality").orderBy("key", "doc_id"))
    chosen = thin.withColumn("n", nth).where(F.col("n") <= per_label).select("doc_id", "quality", "key")

    def encode(batch) -> Iterator[dict]:
        texts = batch.column("text").to_pylist()
        yield {
            "quality": batch.column("quality").to_pylist(),
            "key": batch.column("key").to_pylist(),
            "passages": [passages(t).astype(np.float16).tobytes() for t in texts],
        }

    # At most two times per_label rows: small by construction.
    sample = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes).join(F.broadcast(chosen), "doc_id")
    rows = map_batches(sample.select("text", "quality", "key"), encode, {"quality": "int", "key": "long", "passages": "binary"}).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["key"], r["passages"]))
    y = np.array([r["quality"] for r in rows], float)
    bags = [np.frombuffer(r["passages"], np.float16).astype(np.float32).reshape(-1, WIDTH) for r in rows]
    model = train(bags, y)
    if 0 < y.sum() < len(y):
        model.weights["bias"] += np.log(totals[1] / totals[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return model


def score(text: Column, model: AttentionModel | None) -> Column:
    """How likely each text is of good quality, 0 to 1; without a model always 0.5. NULL is scored as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        return pd.Series([float(model.forward(passages(t), np.array([0]))["p"][0]) for t in texts], dtype=float)

    return scored(text)


def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, per_label: int = 1500) -> DataFrame:
    """``docs`` (any columns) as a ``row`` struct beside their ``score``."""
    prepare(docs.sparkSession)
    model = fit(learn_from.select("doc_id", "text"), labels.select("doc_id", "quality"), per_label)
    return docs.select(F.struct("*").alias("row"), score(F.col("text"), model).alias("score"))
