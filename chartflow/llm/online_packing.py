"""Packing documents into fixed-length sequences in one pass, with bounded memory.

Each task keeps a fixed number of windows open. A document goes into the open
window where it leaves the least room. When none has room for it, the fullest
window is filled up with the document's head and leaves the task. What stays
open at the end is merged, first within the task, then between neighbouring
tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import ARROW, ddl, prepare, stored
from chartflow.llm.tokens import WordIds, text_ids

PLACED = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}
TASK_PIECES = {**PLACED, "task": "long", "ids": "binary"}
MERGED_TASKS = 16
MERGED = 1 << 62  # sequences of the merge are numbered from here


@dataclass
class Piece:
    """Some of a document's ids, four bytes each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def split(self, head: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + head, self.ids[4 * head :], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[: 4 * head], self.doc_tokens), rest


class OpenWindows:
    """At most ``most`` windows of ``capacity`` tokens that are not full yet."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.opened = capacity, most, 0
        self.rooms: list[tuple[int, int]] = []  # (room, window), the fullest first
        self.windows: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that this fills."""
        while len(piece) > self.capacity:
            head, piece = piece.split(self.capacity)
            yield [head]
        at = bisect_left(self.rooms, (len(piece), -1))
        if at == len(self.rooms) and len(self.rooms) == self.most:
            room, window = self.rooms.pop(0)
            head, piece = piece.split(room)
            yield [*self.windows.pop(window), head]
            at = bisect_left(self.rooms, (len(piece), -1))
        if at == len(self.rooms):
            self.opened += 1
            room, window = self.capacity, self.opened
            self.windows[window] = []
        else:
            room, window = self.rooms.pop(at)
        self.windows[window].append(piece)
        if room > len(piece):
            insort(self.rooms, (room - len(piece), window))
        else:
            yield self.windows.pop(window)

    def left(self) -> Iterator[Piece]:
        """The pieces of the open windows, the fullest first."""
        for _, window in self.rooms:
            yield from self.windows[window]


def joined(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Windows filled one after the other, cutting where one is full; only the last may have room."""
    window, room = [], capacity
    for piece in pieces:
        while len(piece) >= room:
            head, piece = piece.split(room)
            yield [*window, head]
            window, room = [], capacity
        if len(piece):
            window.append(piece)
            room -= len(piece)
    if window:
        yield window


def ended_at_powers(window: list[Piece]) -> Iterator[list[Piece]]:
    """A part-full window as sequences whose lengths are powers of two, the longest first."""
    while length := sum(map(len, window)):
        first, *rest = joined(window, 1 << (length.bit_length() - 1))
        yield first
        window = [piece for own in rest for piece in own]


class Rows:
    """Placed pieces as columns."""

    def __init__(self, columns: dict[str, str]):
        self.schema = pa.schema([(name, ARROW[kind]) for name, kind in columns.items()])
        self.columns: dict[str, list] = {name: [] for name in columns}

    def add(self, window: list[Piece], sequence_id: int | None, **more) -> None:
        offset = 0
        for p in window:
            values = (p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset)
            for name, value in {**dict(zip(PLACED, values, strict=True)), **more}.items():
                self.columns[name].append(p.ids if name == "ids" and value else value)
            offset += len(p)

    def table(self) -> pa.Table:
        return pa.table(self.columns, schema=self.schema)


def pack_online(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, most_open: int = 64) -> DataFrame:
    """Place every document of ``doc_id`` and ``text`` in sequences of at most ``capacity`` tokens (a power of two).

    NULL and empty texts are the closing token alone; rows with the same id
    are separate documents. Columns: those of ``PLACED``, where ``start`` and
    ``length`` say which of a document's ``doc_tokens`` ids a piece has, and
    ``offset`` where it lies in its sequence. Sequences are full, but for a
    few whose lengths are smaller powers of two, so none needs padding.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, open_windows, filled = WordIds(tokenizer.value), OpenWindows(capacity, most_open), 0
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = Rows(TASK_PIECES)
            texts = (text.as_py() or "" for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), text_ids(texts, words), strict=True):
                ids += end
                for window in open_windows.add(Piece(doc_id, 0, ids, len(ids) // 4)):
                    rows.add(window, (task << 32) + filled, task=task, ids=None)
                    filled += 1
            yield from rows.table().to_batches()
        rows = Rows(TASK_PIECES)
        for window in joined(open_windows.left(), capacity):
            full = sum(map(len, window)) == capacity
            rows.add(window, (task << 32) + filled if full else None, task=task, ids=None if full else True)
            filled += 1
        yield from rows.table().to_batches()

    def merge_tasks(table: pa.Table) -> pa.Table:
        rows = Rows(PLACED)
        left = sorted(table.to_pylist(), key=lambda r: (r["task"], r["offset"]))
        pieces = (Piece(r["doc_id"], r["start"], r["ids"], r["doc_tokens"]) for r in left)
        number = MERGED + (left[0]["task"] // MERGED_TASKS << 32)
        for window in joined(pieces, capacity):
            for sequence in ended_at_powers(window):
                rows.add(sequence, number)
                number += 1
        return rows.table()

    packed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_task, ddl(TASK_PIECES)), "packed-online")
    # Of each task less than one sequence is left.
    left = packed.where("sequence_id IS NULL").groupBy(F.floor(F.col("task") / MERGED_TASKS)).applyInArrow(merge_tasks, ddl(PLACED))
    return packed.where("sequence_id IS NOT NULL").select(*PLACED).unionByName(left)
