"""Removing text that repeats across documents, by windows of lines.

Every three consecutive lines are hashed, and so are one or two lines of more
than fifty words, and a whole text of fewer than three lines. Of a window that occurs more than
once, the first occurrence stays (in order of document id, then position); the
lines that later occurrences cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, stored

WIDTH = 3
MANY_WORDS = 50  # fewer lines with more words than this are a window too
DIGEST = np.dtype([("high", "<i8"), ("low", "<i8")])


def line_windows(text: str | None) -> tuple[list[str], list[int], list[tuple[int, int]], np.ndarray]:
    """The text's lines, the places of those that aren't blank, and the windows of these: first and end, and a hash of each."""
    lines = (text or "").split("\n")
    full = [(i, s) for i, line in enumerate(lines) if (s := line.strip())]
    own = [s for _, s in full]
    spans = [(i, i + WIDTH) for i in range(len(own) - WIDTH + 1)] or [(0, len(own))] * bool(own)
    words = np.cumsum([0, *(len(s.split()) for s in own)]).tolist()
    for width in range(1, min(WIDTH, len(own))):
        spans += [(i, i + width) for i in range(len(own) - width + 1) if words[i + width] - words[i] > MANY_WORDS]
    digests = b"".join(xxhash.xxh3_128_digest("\n".join(own[i:j]).encode("utf-8", "replace")) for i, j in spans)
    return lines, [i for i, _ in full], spans, np.frombuffer(digests, DIGEST)


def occurrences(docs: DataFrame) -> DataFrame:
    """One row for each document and distinct window in it."""

    def hashed(batch) -> Iterator[dict]:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            windows = np.unique(line_windows(text.as_py())[3])
            if len(windows):
                yield {"doc_id": [doc_id] * len(windows), "high": windows["high"].copy(), "low": windows["low"].copy()}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), hashed, {"doc_id": "long", "high": "long", "low": "long"})


def remove_repeats(text: str | None, earlier: bytes | None) -> tuple[str | None, int, int]:
    """The text without windows in ``earlier`` or seen before in it; how many lines it had, and lost.

    Blank lines go with the line before them.
    """
    lines, places, spans, windows = line_windows(text)
    known, covered = set(np.frombuffer(earlier or b"", DIGEST).tolist()), np.zeros(len(places) + 1, bool)
    for (i, j), window in zip(spans, windows.tolist(), strict=True):
        if window in known:
            covered[i:j] = True
        known.add(window)
    if not covered.any():
        return text, len(places), 0
    owner = np.searchsorted(places, np.arange(len(lines)), "right") - 1
    kept = [line for line, own in zip(lines, owner.tolist(), strict=True) if own < 0 or not covered[own]]
    return "\n".join(kept), len(places), int(covered.sum())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns) as a ``row`` struct beside ``text``, ``n_lines`` and ``n_removed``.

    Blank texts and NULL hold no window and stay as they are. Rows with the same id count as one document: they
    remove nothing from each other. A text may lose all its lines and is then
    empty. Rows without id come after all others.
    """
    found = stored(occurrences(docs), "line-windows")
    repeated = found.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(repeated, ["high", "low"]).where("NOT doc_id <=> first")
    # A document has no more rows here than it has windows.
    as_binary = F.array_join(F.collect_list(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in ("high", "low")])), "")
    per_document = later.groupBy(F.col("doc_id").alias("id")).agg(as_binary.alias("earlier"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(per_document, F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")), "left")

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def clean(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        own = [np.frombuffer(bytes.fromhex(e or ""), ">i8").astype("<i8").tobytes() for e in earlier]
        return pd.DataFrame([remove_repeats(t, e) for t, e in zip(texts, own, strict=True)], columns=["text", "n_lines", "n_removed"])

    # Not to be worked out again by a filter on the result.
    clean = clean.asNondeterministic()
    return joined.select("row", clean("row.text", "earlier").alias("clean")).select("row", "clean.*")
