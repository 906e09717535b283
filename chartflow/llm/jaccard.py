"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents and shingles form a sparse matrix, which is multiplied with its own
transpose in blocks. First its columns are dealt by ranges of the shingles'
hashes, to find how many documents have each shingle: one that has too few
shingles in common with any other can have no partner, which leaves few
documents. These are grouped by their rarest shingles, and the product of each
group's rows gives all overlaps in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import ARROW, ddl, map_batches, prepare, stored
from chartflow.llm.graph import connected_components, deal_pairs, spanning_links

WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SHINGLES = 600_000
RANGE_SHINGLES = 4_000_000
ROW_SHINGLES = 96  # of a block in each range, so that the rows' own bytes stay a small part
MOST_BLOCK_SHINGLES = 6_000_000
UNIT_DOCS = 1024
UNIT_SHINGLES = 8_000_000
PART = {"range": "int", "block": "long", "docs": "binary", "owners": "binary", "shingles": "binary", "times": "binary"}
DOCUMENT = np.dtype([("doc_id", "<i8"), ("missing", "<i8"), ("size", "<i8"), ("high", "<i8"), ("low", "<i8")])
SETS = {"doc_id": "long", "n_shingles": "long", "high": "long", "low": "long", "shingles": "binary"}


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of a shorter text, of all its words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(own) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(own.tobytes())], np.uint64)
    out = own[: len(own) - WORDS + 1].copy()
    for k in range(1, WORDS):
        out = out * FACTOR + own[k : len(own) - WORDS + 1 + k]
    out ^= out >> np.uint64(32)
    return np.unique(out * FACTOR)


def matrix_blocks(docs: DataFrame, bits: int) -> DataFrame:
    """The sparse matrix in blocks of documents by ranges of shingles.

    A range gets the shingles that one document of the block has, in order of
    the documents, with pairs of a document's number and how many it has
    (``owners``); then each shingle that several have, once, with how many
    (``times``). So a shingle of all documents costs a range one entry a
    block. One more row for each block has its documents, and which of them
    share the latter shingles.
    """

    def block(number: int, ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        out, sharers, sharing = {name: [] for name in PART}, [], []

        def add(*row) -> None:
            for name, v in zip(PART, row, strict=True):
                out[name].append(v)

        cuts = np.searchsorted(every, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.array([0])
        for r, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(every)], strict=True)):
            if start == end:
                continue
            s, o = every[start:end], owner[start:end]
            first = np.concatenate([[True], s[1:] != s[:-1]])
            times = np.diff(np.append(np.flatnonzero(first), len(s))).astype(np.uint32)
            common = np.repeat(times > 1, times)
            by_owner = np.argsort(o[~common], kind="stable")
            owners = np.column_stack(np.unique(o[~common], return_counts=True)).astype(np.uint32)
            sharers.append(o[common])
            sharing.append(times[times > 1])
            add(r, number, None, owners.tobytes(), np.concatenate([s[~common][by_owner], s[common & first]]).tobytes(), sharing[-1].tobytes())
        about = np.zeros(len(sets), DOCUMENT)
        about["doc_id"], about["missing"], about["size"] = [i or 0 for i in ids], [i is None for i in ids], sizes
        keys = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)
        about["high"], about["low"] = keys[:, 0], keys[:, 1]
        add(number % (1 << bits), number, about.tobytes(), b"".join(o.tobytes() for o in sharers), None, b"".join(t.tobytes() for t in sharing))
        return pa.RecordBatch.from_pydict(out, schema=pa.schema([(n, ARROW[k]) for n, k in PART.items()]))

    most = min(max(BLOCK_SHINGLES, ROW_SHINGLES << bits), MOST_BLOCK_SHINGLES)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, sets, total = WordHashes(), [], [], 0
        number = TaskContext.get().partitionId() << 32  # the same if the task runs again
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                sets.append(shingles(text.as_py(), hashes))
                total += len(sets[-1])
                if total > most:
                    yield block(number, ids, sets)
                    number, ids, sets, total = number + 1, [], [], 0
        if ids:
            yield block(number, ids, sets)

    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, ddl(PART))


def shared_columns(table: pa.Table) -> pa.Table:
    """Of one range of shingles: for each block those that several documents have.

    ``owners`` has the document of each shingle that only one of the block
    has; ``times`` says how many documents have each shingle.
    """
    rows = table.to_pylist()
    parts = [r for r in rows if r["docs"] is None]
    sent = [np.frombuffer(r["shingles"], np.uint64) for r in parts]
    weights = [np.frombuffer(r["times"], np.uint32) for r in parts]
    alone = [len(s) - len(w) for s, w in zip(sent, weights, strict=True)]
    frequency = []
    if parts:
        every, place = np.unique(np.concatenate(sent), return_inverse=True)
        weight = np.concatenate([part for n, w in zip(alone, weights, strict=True) for part in (np.ones(n, np.uint32), w)])
        total = np.bincount(place, weight, minlength=len(every)).astype(np.uint32)
        frequency = np.split(total[place], np.cumsum([len(s) for s in sent])[:-1])
    for r, s, n, f in zip(parts, sent, alone, frequency, strict=True):
        owners, kept = np.frombuffer(r["owners"], np.uint32).reshape(-1, 2), f > 1
        r["owners"] = np.repeat(owners[:, 0], owners[:, 1])[kept[:n]].tobytes()
        r["shingles"], r["times"] = s[kept].tobytes(), f[kept].tobytes()
    return pa.Table.from_pylist(rows, schema=pa.schema([(n, ARROW[k]) for n, k in PART.items()]))


def possible_rows(percent: int):
    """A function that puts a block's documents together again from its ranges.

    Only documents with at least ``percent`` of their shingles in others keep
    these, the rarest first.
    """

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["docs"] is not None)
        docs, sharing = np.frombuffer(own["docs"], DOCUMENT), np.frombuffer(own["times"], np.uint32)
        parts = sorted((r for r in rows if r["docs"] is None), key=lambda r: r["range"])
        owners = [np.frombuffer(r["owners"], np.uint32) for r in parts]

        def every(name: str, kind: type) -> np.ndarray:
            """Of the shingles of single documents, then of each that shares one."""
            found = [np.frombuffer(r[name], kind) for r in parts]
            single = [f[: len(o)] for f, o in zip(found, owners, strict=True)]
            shared = [f[len(o) :] for f, o in zip(found, owners, strict=True)]
            return np.concatenate([*single, np.repeat(np.concatenate([np.zeros(0, kind), *shared]), sharing)])

        owner = np.concatenate([*owners, np.frombuffer(own["owners"], np.uint32)])
        found, times = every("shingles", np.uint64), every("times", np.uint32)
        order = np.lexsort((found, times, owner))
        counts = np.bincount(owner, minlength=len(docs))
        sets = np.split(found[order], np.cumsum(counts)[:-1])
        out = {
            "doc_id": [None if d["missing"] else int(d["doc_id"]) for d in docs],
            "n_shingles": docs["size"].copy(),
            "high": docs["high"].copy(),
            "low": docs["low"].copy(),
            "shingles": [s.tobytes() if n and 100 * len(s) >= percent * n else None for s, n in zip(sets, docs["size"], strict=True)],
        }
        return pa.table(out, schema=pa.schema([(n, ARROW[k]) for n, k in SETS.items()]))

    return merge


def linked_in_unit(percent: int):
    """A function that multiplies a unit's rows and gives each linked document one that it reaches."""

    def multiply(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy().astype(np.float32)
        sides = table.column("side").to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(times > 1) - 1
        kept = times[column] > 1
        owner, column = owner[kept], number[column[kept]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        overlap, width = np.zeros((len(sets), len(sets)), np.float32), 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            i, j = np.searchsorted(column, [start, start + width])
            dense = np.zeros((len(sets), width), np.float32)
            dense[owner[i:j], column[i:j] - start] = 1
            overlap += dense @ dense.T
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        if sides.any():  # two blocks: pairs within one are another unit's
            linked &= sides[:, None] != sides
        a, b = spanning_links(linked)
        return pa.table({"a": ids[a], "b": ids[b]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return multiply


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of shingles have at least
    ``percent`` of their union in common; a component is what links join, named
    for its smallest id. Empty and NULL texts have no shingles and no links.
    Rows with the same id count as one document.

    Copies are reduced to one document before any are compared. No pair of
    documents leaves a task: only links that join two components do.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, size / 6 / RANGE_SHINGLES)))))
    parts = matrix_blocks(docs, bits).groupBy("range").applyInArrow(shared_columns, ddl(PART))
    sets = stored(parts.groupBy("block").applyInArrow(possible_rows(percent), ddl(SETS)), "shingle-sets")

    copies = sets.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    candidates = sets.where("shingles IS NOT NULL").join(copies, ["high", "low"]).where("doc_id = first").select("doc_id", "n_shingles", "shingles")
    candidates = stored(candidates.dropDuplicates(["doc_id", "shingles"]), "candidates")

    # Linked documents share a shingle among the rarest that are more than both can lack.
    def rarest(batch) -> Iterator[dict]:
        for doc_id, n, s in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_shingles", "shingles")), strict=True):
            own = np.frombuffer(s, np.int64)
            own = own[: len(own) - -(-percent * n // 100) + 1]
            yield {"doc_id": [doc_id] * len(own), "shingle": own}

    rare = map_batches(candidates, rarest, {"doc_id": "long", "shingle": "long"})
    rare = stored(rare, "rare-shingles")
    hubs = rare.groupBy("shingle").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("shingle", "a")
    groups = connected_components(rare.join(hubs, "shingle").select("a", F.col("doc_id").alias("b")).distinct())

    # Small groups are multiplied many at a time. In large ones documents meet only if their numbers of shingles allow a link:
    # each is in two classes, and any two within reach of each other have one in common.
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    few = F.pmod(F.xxhash64("component"), F.lit(1 + groups.count() // 128))
    group = F.when(F.col("members") > 64, F.struct(F.lit(1).alias("own"), F.col("component").alias("id"))).otherwise(F.struct(F.lit(0).alias("own"), few.alias("id")))
    members = candidates.join(groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "members", group.alias("group")), "doc_id")
    level = F.floor(F.log("n_shingles") / float(1.001 * np.log(100 / percent))) if percent < 100 else F.col("n_shingles")
    classes = F.when(F.col("members") > UNIT_DOCS, F.array(level, level - 1)).otherwise(F.array(F.lit(0).cast("long")))
    members = members.withColumn("class", F.explode(classes)).withColumn("group", F.struct("group", "class"))
    units = deal_pairs(members, "group", "doc_id", UNIT_DOCS, F.col("n_shingles") / UNIT_SHINGLES).select("unit", "side", "doc_id", "n_shingles", "shingles")
    links = units.groupBy("unit").applyInArrow(linked_in_unit(percent), "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "first")
    firsts = copies.join(components, "first", "left").select("high", "low", F.coalesce("component", "first").alias("component"))
    named = sets.where("n_shingles > 0").join(firsts, ["high", "low"], "left").select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    return named.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
