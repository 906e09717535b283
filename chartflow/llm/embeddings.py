"""Near-duplicate embeddings: every two vectors of a label that may be linked are compared.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. Rotated at random and cut into blocks of a few dimensions, they must in
some block lie within that block's part of it, in proportion to its
dimensions. For strict thresholds, each block is joined by range on a grid, and
the vectors that meet there are compared exactly.

For others, a grid's cells would be so wide that most vectors meet anyway. A
label's vectors are then cut into sets, and every two sets meet in one of
several turns. A turn sends each vector once, so that the disk space needed
grows with the vectors, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, stored, transient_shuffles
from chartflow.llm.graph import connected_components, deal_pairs
from chartflow.session import new_work_dir

BLOCK = 8  # dimensions
GRID = 2  # of a block's dimensions lay out its grid
CELL_UNIT = 6000  # vectors of a grid cell compared at a time
UNIT = 100_000  # vectors compared at a time without a grid
TILE = 1024  # of them, multiplied at a time
VECTORS = {"vec_id": "long", "label": "int", "high": "long", "low": "long", "vector": "binary"}
PLACED = {"vec_id": "long", "copies": "long", "label": "int", "vector": "binary", "block": "int", "cell": "long", "corner": "array<long>"}
LINKS = "a long, b long, partners long"


@lru_cache
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def block_starts(size: int) -> list[int]:
    return list(range(0, size, BLOCK))


def radius(size: int, start: int, least: float) -> float:
    """The distance that a block may have, a hair more for rounding."""
    return float(np.sqrt((2 - 2 * least) * min(BLOCK, size - start) / size)) + 1e-9


def grid_pays(least: float) -> bool:
    """Whether cells are narrow against the spread of a unit vector's parts, so that most vectors do not meet."""
    return (2 - 2 * least) * BLOCK <= 0.25


def unit_length(v: np.ndarray) -> np.ndarray:
    """Vectors, or one, at length 1 in double precision."""
    v = v.astype(float)
    v /= np.abs(v).max(axis=-1, keepdims=True)  # no overflow or underflow in the length
    return v / np.sqrt((v * v).sum(axis=-1, keepdims=True))


def number_kind(vectors: DataFrame) -> str:
    """How the parts of a vector are kept as bytes: as wide as they are given."""
    return "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"


def directions(vectors: DataFrame) -> DataFrame:
    """Usable vectors as bytes, with a hash of their direction."""
    kind = number_kind(vectors)

    def scale(batch) -> Iterator[dict]:
        out = {name: [] for name in VECTORS}
        for vec_id, v, label in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "embedding", "label")), strict=True):
            v = np.array([np.nan if x is None else x for x in v or []], float)
            if label is None or not len(v) or not np.isfinite(v).all() or not v.any():
                continue
            high, low = np.frombuffer(xxhash.xxh3_128_digest(unit_length(v).tobytes()), "<i8").tolist()
            for name, x in zip(VECTORS, (vec_id, label, high, low, v.astype(kind).tobytes()), strict=True):
                out[name].append(x)
        yield out

    chosen = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("int"))
    return map_batches(chosen, scale, VECTORS)


def place(vectors: DataFrame, least: float, kind: str) -> DataFrame:
    """Each vector in every block's grid cells that it or its surroundings of half the block's radius touch."""

    def spread(batch) -> Iterator[dict]:
        for vec_id, copies, label, data in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "copies", "label", "vector")), strict=True):
            out = {name: [] for name in PLACED}
            v = unit_length(np.frombuffer(data, kind))
            turned = v @ rotation(len(v))
            for block, start in enumerate(block_starts(len(v))):
                r = radius(len(v), start, least)
                ends = [(int((x - r / 2) // (2 * r)), int((x + r / 2) // (2 * r))) for x in turned[start : min(start + GRID, len(v))]]
                for cell in product(*(sorted(set(e)) for e in ends)):
                    number = xxhash.xxh3_64_intdigest(np.array([len(v), *cell], "<i8").tobytes()) >> 1
                    for name, x in zip(PLACED, (vec_id, copies, label, turned.tobytes(), block, number, cell), strict=True):
                        out[name].append(x)
            yield out

    return map_batches(vectors.select("vec_id", "copies", "label", "vector"), spread, PLACED)


def compared(least: float):
    """A function that finds a unit's links: each vector's number of partners, and one vector that it reaches.

    A pair may meet in several cells and blocks. It counts in the first block
    that has it within its radius, and there in the cell where the vectors'
    surroundings begin to overlap.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, sides = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
        v = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), -1)
        block, corner = table.column("block")[0].as_py(), table.column("corner")[0].as_py()
        starts = block_starts(v.shape[1])
        radii = np.array([radius(v.shape[1], start, least) for start in starts])
        part, r = v[:, starts[block] : starts[block] + BLOCK], radii[block]
        norm = (part * part).sum(axis=1)
        partners, reached = np.zeros(len(ids), np.int64), np.arange(len(ids))

        left = np.flatnonzero(sides == 0)
        right = np.flatnonzero(sides) if sides.any() else left
        step = max(1, 2_000_000 // max(1, len(right)))
        for own in (left[i : i + step] for i in range(0, len(left), step)):
            distance = part[own] @ part[right].T
            distance *= -2
            distance += norm[own, None]
            distance += norm[right]
            i, j = np.nonzero(distance <= r * r)
            i, j = own[i], right[j]
            if not sides.any():
                i, j = i[i < j], j[i < j]
            for k in range(0, len(i), 100_000):  # vectors that are almost equal make many pairs
                a, b = i[k : k + 100_000], j[k : k + 100_000]
                linked = np.einsum("ij,ij->i", v[a], v[b]) >= least
                a, b = a[linked], b[linked]
                apart = np.add.reduceat((v[a] - v[b]) ** 2, starts, axis=1)[:, :block] if block else np.full((len(a), 1), np.inf)
                first = (apart > radii[: max(1, block)] ** 2).all(axis=1)
                for x, c in zip(part[:, : len(corner)].T, corner):
                    first &= (np.maximum(x[a], x[b]) - r / 2) // (2 * r) == c
                a, b = a[first], b[first]
                np.add.at(partners, a, copies[b])
                np.add.at(partners, b, copies[a])
                join_labels(reached, a, b)
        found = np.flatnonzero(partners)
        out = {"a": ids[found], "b": ids[reached[found]], "partners": partners[found]}
        return pa.table(out, schema=pa.schema([(n, pa.int64()) for n in out]))

    return compare


def compared_whole(least: float, kind: str):
    """Like ``compared``, for a unit whose vectors meet nowhere else.

    Products in single precision settle all pairs but those within their
    rounding error of ``least``, which are computed in double precision.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, sides = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
        v = np.frombuffer(b"".join(table.column("vector").to_pylist()), kind).reshape(len(ids), -1)
        rough = np.empty(v.shape, np.float32)
        for k in range(0, len(v), TILE):
            rough[k : k + TILE] = unit_length(v[k : k + TILE])
        error = (v.shape[1] + 10) * float(np.finfo(np.float32).eps)
        partners, reached = np.zeros(len(ids), np.int64), np.arange(len(ids))
        links, waiting = [], 0

        left = np.flatnonzero(sides == 0)
        right = np.flatnonzero(sides) if (crossed := sides.any()) else left
        for i in range(0, len(left), TILE):
            own = left[i : i + TILE]
            for j in range(0 if crossed else i, len(right), TILE):
                other = right[j : j + TILE]
                cosine = rough[own] @ rough[other].T
                if not crossed and i == j:
                    cosine[np.tril_indices(len(own))] = -2  # each pair once, none with itself
                if cosine.max() < least - error:
                    continue
                a, b = np.nonzero(cosine >= least - error)
                linked = cosine[a, b] >= least + error
                a, b = own[a], other[b]
                unsure = np.flatnonzero(~linked)
                for k in range(0, len(unsure), 100_000):
                    few = unsure[k : k + 100_000]
                    linked[few] = np.einsum("ij,ij->i", unit_length(v[a[few]]), unit_length(v[b[few]])) >= least
                a, b = a[linked], b[linked]
                np.add.at(partners, a, copies[b])
                np.add.at(partners, b, copies[a])
                links.append((a, b))
                waiting += len(a)
                if waiting > 1_000_000:
                    join_labels(reached, *map(np.concatenate, zip(*links)))
                    links, waiting = [], 0
        if links:
            join_labels(reached, *map(np.concatenate, zip(*links)))
        found = np.flatnonzero(partners)
        out = {"a": ids[found], "b": ids[reached[found]], "partners": partners[found]}
        return pa.table(out, schema=pa.schema([(n, pa.int64()) for n in out]))

    return compare


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the links from ``a`` to ``b`` join the smallest of their labels."""
    while (differ := label[a] != label[b]).any():
        a, b = label[a[differ]], label[b[differ]]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def links_on_grid(distinct: DataFrame, least: float, kind: str) -> DataFrame:
    placed = place(distinct, least, kind).withColumn("group", F.struct("label", "block", "cell"))
    units = deal_pairs(placed, "group", "vec_id", CELL_UNIT).drop("group", "cell", "label")
    return stored(units.groupBy("unit").applyInArrow(compared(least), LINKS), "vector-links")


def turn_units(distinct: DataFrame, sizes: DataFrame, turn: int) -> DataFrame:
    """Each vector once, in the ``unit`` where its set meets another, or itself, in this turn.

    Sets i and j of a label's n meet in the turn that is i + j modulo n.
    """
    cut = distinct.withColumn("size", F.length("vector")).join(sizes.where(F.col("sets") > turn), ["label", "size"])
    cut = cut.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("sets")))
    cut = cut.withColumn("other", F.pmod(turn - F.col("own"), F.col("sets")))
    unit = F.xxhash64("label", "size", F.least("own", "other"), F.greatest("own", "other"))
    return cut.select(unit.alias("unit"), (F.col("own") > F.col("other")).cast("int").alias("side"), "vec_id", "copies", "vector")


def links_in_turns(distinct: DataFrame, least: float, kind: str) -> DataFrame:
    spark = distinct.sparkSession
    distinct = stored(distinct.select("vec_id", "copies", "label", "vector"), "distinct-vectors")
    sets = F.ceil(2 * F.count("*") / UNIT)
    sizes = distinct.groupBy("label", F.length("vector").alias("size")).agg(F.when(sets > 2, sets).otherwise(1).alias("sets"))
    sizes = stored(sizes, "label-sizes")
    path = new_work_dir(spark, "vector-links")
    for turn in range(sizes.agg(F.max("sets")).first()[0] or 1):
        found = turn_units(distinct, sizes, turn).groupBy("unit").applyInArrow(compared_whole(least, kind), LINKS)
        found.write.mode("append").parquet(path)
    return spark.read.schema(LINKS).parquet(path)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors (vec_id, embedding, label) of the same label are linked when their
    cosine is at least ``least``. A component is what links join, named for its
    smallest id, which is the one kept. Vectors without label, and those that
    are NULL, zero or have parts that are NULL or not finite, have no links;
    nor have vectors of different sizes. Equal vectors are compared once and
    counted as often as they occur. Different vectors under one id give it a row
    for each different outcome.
    """
    usable = stored(directions(vectors), "directions")
    same = ["label", "high", "low"]
    firsts = usable.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = usable.join(firsts, same).where("vec_id = first").dropDuplicates(["vec_id", *same])
    with transient_shuffles(vectors.sparkSession):
        found = (links_on_grid if grid_pays(least) else links_in_turns)(distinct, least, number_kind(vectors))

    partners = found.groupBy(F.col("a").alias("first")).agg(F.sum("partners").alias("partners"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    known = firsts.join(partners, "first", "left").join(components, "first", "left")
    known = known.select(*same, (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    linked = usable.join(known, same).select(F.col("vec_id").alias("id"), "links", "component").distinct()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
