"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length decides the plan, so one small table
is planned for and the documents themselves are placed by Spark. Long pieces
are grouped by linear grouping: sorted by length, cut into groups of equal
number and rounded up to the longest of their group; the best mixes of these
few sizes are found by linear programming with column generation. Real
lengths then replace the rounded ones and the short pieces go, by best fit,
where the least room is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, stored
from chartflow.llm.tokens import WordIds, text_ids

PIECES = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: its document's ids, closed by ``end_id``, cut every ``capacity`` ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    kept: list[WordIds] = []  # of one task, and gone with it

    def cut_document(doc_id: int, ids: bytes, out: dict[str, list]) -> None:
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            own = ids[at : at + 4 * capacity]
            for name, v in zip(PIECES, (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)), strict=True):
                out[name].append(v)

    def cut(batch) -> Iterator[dict]:
        if not kept:
            kept.append(WordIds(tokenizer.value))
        out = {name: [] for name in PIECES}
        texts = (text.as_py() or "" for text in batch.column("text"))
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), text_ids(texts, kept[0]), strict=True):
            cut_document(doc_id, ids + end, out)
        yield out

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def best_mixes(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Mixes of sizes that fit ``capacity``, each with how many sequences take it, from the rounded-down LP optimum.

    The LP covers every demand with the fewest sequences. A new mix is the one
    worth most at the current prices of the sizes (a knapsack); the search
    ends when none is worth more than a sequence.
    """
    k = len(sizes)
    mixes = np.diag([capacity // s for s in sizes]).astype(float)
    need = np.array(demand, float)
    for _ in range(40 * k):
        inverse = np.linalg.inv(mixes)
        use, price = inverse @ need, inverse.sum(axis=0)
        value, picks = np.zeros(capacity + 1), []
        for _ in range(capacity // min(sizes)):
            better, pick = value.copy(), np.full(capacity + 1, -1)
            for i, s in enumerate(sizes):
                own = value[: capacity + 1 - s] + price[i]
                more = own > better[s:] + 1e-12
                better[s:][more], pick[s:][more] = own[more], i
            picks.append(pick)
            value = better
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(k), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                new[pick[room]] += 1
                room -= sizes[pick[room]]
        step = inverse @ new
        ratio = np.where(step > 1e-9, np.maximum(use, 0) / np.where(step > 1e-9, step, 1), np.inf)
        mixes[:, int(np.argmin(ratio))] = new
    use = np.linalg.solve(mixes, need)
    return [([i for i in range(k) for _ in range(round(mixes[i, j]))], int(use[j] + 1e-6)) for j in range(k)]


class Plan:
    """Places runs of equal lengths; ``rows`` say which pieces of a length go to which sequences.

    A row (length, first, count, sequence, each, offset) places the pieces of
    that length ranked from ``first`` on, ``each`` of them to a sequence,
    starting at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 24, long_share: int = 3):
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.ranked: Counter[int] = Counter()
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        left = Counter(counts)
        long = [n for n in sorted(left, reverse=True) if capacity // long_share < n < capacity]
        for runs, mixes in self.grouped(left, long, groups):
            self.substitute(left, runs, mixes)
        for length in sorted(left, reverse=True):
            self.best_fit(length, left[length])

    def grouped(self, left: Counter, long: list[int], groups: int):
        """Groups of equal number in falling order of length, as runs of [length, count], and the mixes for them."""
        total = sum(left[n] for n in long)
        if total < 4 * groups:
            return
        runs, wanted = [[]], total / groups
        for n in long:
            count = left[n]
            while count:
                room = round(wanted * len(runs)) - sum(c for r in runs for _, c in r)
                if room <= 0:
                    runs.append([])
                    continue
                runs[-1].append([n, min(room, count)])
                count -= runs[-1][-1][1]
        merged: dict[int, list] = {}
        for r in runs:
            merged.setdefault(r[0][0], []).extend(r)
        runs = list(merged.values())
        yield runs, best_mixes([r[0][0] for r in runs], [sum(c for _, c in r) for r in runs], self.capacity)

    def substitute(self, left: Counter, runs: list, mixes: list[tuple[list[int], int]]) -> None:
        """Give each place of a mix the next real lengths of its group, for as many sequences as they stay the same."""
        for mix, count in mixes:
            while count and mix:
                wanted = Counter(mix)
                if any(sum(c for _, c in runs[g]) < n for g, n in wanted.items()):
                    break
                each = min([count, *(max(1, runs[g][0][1] // n) for g, n in wanted.items())])
                used = 0
                for g, n in wanted.items():
                    for _ in range(n):  # places of one group take a run each, so that a run may end between them
                        length = runs[g][0][0]
                        self.place(length, each, self.sequences, 1, used)
                        used += length
                        left[length] -= each
                        runs[g][0][1] -= each
                        if not runs[g][0][1]:
                            runs[g].pop(0)
                self.free(self.capacity - used, self.sequences, each)
                self.sequences += each
                count -= each

    def place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.rows.append((length, self.ranked[length], count, sequence, each, offset))
        self.ranked[length] += count

    def free(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self.room[room]:
                insort(self.rooms, room)
            self.room[room].append((sequence, count))

    def best_fit(self, length: int, count: int) -> None:
        """Fill the sequences with the least sufficient room; open new ones when there are none."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, new = self.capacity, -(-count // (self.capacity // length))
                sequence, have = self.sequences, new
                self.sequences += new
            else:
                room = self.rooms[at]
                sequence, have = self.room[room].pop()
                if not self.room[room]:
                    self.rooms.pop(at)
            each = min(room // length, count)
            used = min(have, count // each)
            self.place(length, used * each, sequence, each, self.capacity - room)
            self.free(room - each * length, sequence, used)
            self.free(room, sequence + used, have - used)
            count -= used * each


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document of ``doc_id`` and ``text`` in sequences of at most ``capacity`` tokens.

    NULL and empty texts are the closing token alone. A document longer than
    ``capacity`` is cut into full pieces and a rest; no other is cut. Columns:
    those of ``PIECES``, ``sequence_id`` and ``offset``; a sequence is filled
    from offset 0 without gaps. Rows with the same id are separate documents.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plans = [Plan(counts, capacity, groups, share) for share in (2, 3, 4) for groups in (24, 96)]
    best = min(plans, key=lambda p: p.sequences)
    plan = pd.DataFrame(best.rows, columns=["length", "first", "count", "sequence", "each", "offset"])
    plan = plan.astype("int64").sort_values(["length", "first"])

    # Ranks within a length, whose pieces may be a large part of all: first within shares of it, then by the
    # number of pieces in the shares before.
    shares = 1 + sum(counts.values()) // 50_000
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)).cast("int"))
    sizes = dealt.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("own", own).join(sizes, ["length", "share"]).withColumn("rank", F.col("before") + F.col("own") - 1)

    columns = {c: plan[c].to_numpy() for c in plan}
    keys = columns["length"] * (1 << 44) + columns["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() * (1 << 44) + rank.to_numpy(), "right") - 1
        nth, each = rank.to_numpy() - columns["first"][row], columns["each"][row]
        return pd.DataFrame({"sequence_id": columns["sequence"][row] + nth // each, "offset": columns["offset"][row] + nth % each * length.to_numpy()})

    return ranked.withColumn("place", locate("length", "rank")).select(*PIECES, "place.sequence_id", "place.offset")
