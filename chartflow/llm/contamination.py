"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Texts are compared as sequences of lower-cased words. Each item gives its
windows of consecutive words; a document's words inside any occurrence of a
window are hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, prepare, stored

# Digits, letters in lower case and all bytes beyond ASCII make words; every other byte parts them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
HIT = "n_words long, n_hit long, item_ids array<long>, word_start array<long>, word_end array<long>, start array<long>, end array<long>"


def normalise(text: str | None) -> bytes:
    """The text's UTF-8 bytes, of unchanged length, with letters in lower case and spaces between words."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES)


def benchmark_texts(benchmark: DataFrame, width: int, length: int = 10_000) -> DataFrame:
    """Distinct normalised texts with the ids of the items that hold them; items without id count as no item.

    Texts of more than ``length`` windows are cut into several, which overlap so that each window stays whole in one.
    """

    def split(batch) -> Iterator[dict]:
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = normalise(text).split()
            starts = range(0, max(1, len(words) - width + 1), length) if words else []
            own = [words[i : i + length + width - 1] for i in starts]
            yield {"words": [b" ".join(w) for w in own], "n_words": [len(w) for w in own], "item_id": [item] * len(own)}

    columns = {"words": "binary", "n_words": "long", "item_id": "long"}
    found = map_batches(benchmark.select(F.col("item_id").cast("long"), "text"), split, columns)
    return found.groupBy("words").agg(F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("item_ids"))


class Scanner:
    """Finds in texts the windows of ``width`` words that benchmark texts hold; a shorter benchmark text is one window.

    The automaton reads words as numbers of two digits. It holds the shorter
    texts, and of the others every piece of ``half`` words that begins at a
    multiple of ``half``: each window has such a piece whole. Where one occurs,
    the windows around it are looked up among all windows, which are sorted by
    a hash and compared word by word. So a benchmark takes two nodes a word, not
    one for every letter of every window.
    """

    def __init__(self, texts: list[tuple[bytes, list[int]]], width: int):
        self.width, self.half = width, (width + 1) // 2
        self.items = [items for _, items in texts]
        self.numbers: dict[bytes, int] = {}
        number = lambda word: self.numbers.setdefault(word, len(self.numbers) + 1)
        numbered = [np.fromiter(map(number, text.split()), np.int32) for text, _ in texts]
        # A node's branches are searched one by one, so both digits have about as many values.
        self.base = math.isqrt(len(self.numbers)) + 1
        self.automaton = ahocorasick.Automaton()
        for n, words in enumerate(numbered):
            digits = self.digits(words)
            if len(words) < width:
                self.automaton.add_word(digits, (len(words), n))
                continue
            for i in range(0, len(words) - self.half + 1, self.half):
                piece = digits[2 * i : 2 * (i + self.half)]
                if piece not in self.automaton:
                    self.automaton.add_word(piece, (self.half, None))
        self.automaton.make_automaton()
        self.longer = [n for n, words in enumerate(numbered) if len(words) >= width]
        longer = [numbered[n] for n in self.longer]
        self.words = np.concatenate([np.empty(0, np.int32), *longer])
        self.begins = np.cumsum([0, *map(len, longer)])[:-1]
        places = np.concatenate([np.empty(0, np.int64), *(b + np.arange(len(w) - width + 1) for b, w in zip(self.begins, longer, strict=True))])
        hashes = self.hashed(self.words, places)
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], places[order]

    def digits(self, words: np.ndarray) -> str:
        """Two characters for each word's number; first and second digits have different ones."""
        pairs = np.stack([words // self.base, self.base + 1 + words % self.base], axis=1)
        return pairs.astype("<u4").tobytes().decode("utf-32-le")

    def hashed(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the window at each place."""
        found = np.zeros(len(places), np.uint64)
        for i in range(self.width):
            found = found * np.uint64(0x9E3779B97F4A7C15) + words[places + i].astype(np.uint64)
        return found

    def windows_at(self, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Those of the places where a benchmark window begins, and the items that hold these windows."""
        hashes = self.hashed(words, places)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        places, low, high = (a[low < high] for a in (places, low, high))
        steps = np.arange(self.width)
        distinct, first, which = np.unique(words[places[:, None] + steps], axis=0, return_index=True, return_inverse=True)
        known, items = np.zeros(len(distinct), bool), set()
        for k, window in enumerate(distinct):
            at = self.places[low[first[k]] : high[first[k]]]
            at = at[(self.words[at[:, None] + steps] == window).all(axis=1)]
            known[k] = len(at) > 0
            for text in np.unique(np.searchsorted(self.begins, at, "right") - 1):
                items.update(self.items[self.longer[text]])
        return places[known[which.reshape(-1)]], items

    def matches(self, words: list[bytes]) -> tuple[list[int], list[int], set[int]]:
        """Where windows begin and end among the words, and the items that hold them."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        found = [(at // 2 + 1, *match) for at, match in self.automaton.iter(self.digits(numbers))] if len(self.automaton) else []
        starts = [end - length for end, length, text in found if text is not None]
        ends = [end for end, _, text in found if text is not None]
        items = set().union(*(self.items[text] for text in {text for _, _, text in found} - {None}))
        pieces = np.array([end - length for end, length, _ in found if length == self.half], np.int64)
        around = np.unique(pieces[:, None] - np.arange(self.width - self.half + 1))
        around = around[(around >= 0) & (around <= len(words) - self.width)]
        if len(around) and len(self.places):
            begin, more = self.windows_at(numbers, around)
            starts, ends, items = starts + begin.tolist(), ends + (begin + self.width).tolist(), items | more
        return starts, ends, items

    def scan(self, text: str | None, earlier: dict) -> tuple:
        """One ``HIT`` row; ``earlier`` holds what other windows have hit in the same text."""
        data = normalise(text)
        words = data.split()
        starts, ends, items = self.matches(words)
        starts, ends, items = starts + list(earlier["word_start"]), ends + list(earlier["word_end"]), items.union(earlier["item_ids"])
        if not starts:
            return len(words), 0, [], [], [], [], []
        change = np.zeros(len(words) + 2, np.int64)
        np.add.at(change, np.array(starts) + 1, 1)
        np.add.at(change, np.array(ends) + 1, -1)
        hit = np.cumsum(change) > 0
        edges = np.flatnonzero(hit[1:] != hit[:-1])
        first, after = edges[::2], edges[1::2]
        begin, end = original_places(text, data, first, after - 1)
        return len(words), int(hit.sum()), sorted(items), first.tolist(), after.tolist(), begin.tolist(), end.tolist()


def original_places(text: str, data: bytes, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words ``first`` begin and words ``last`` end in the original text, in characters."""
    word = np.concatenate([[False], np.frombuffer(data, np.uint8) != 32, [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return characters[edges[::2][first]], characters[edges[1::2][last]]


def scan_column(text: Column, earlier: Column, texts: list[tuple[bytes, list[int]]], width: int, spark) -> Column:
    sent = spark.sparkContext.broadcast(texts)

    @F.pandas_udf(HIT)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(sent.value, width)
        for texts, before in batches:
            rows = [scanner.scan(t, e) for t, e in zip(texts, before.to_dict("records"), strict=True)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in HIT.split(", ")])

    return scan(text, earlier)


def scan_documents(docs: DataFrame, benchmark: DataFrame, width: int = 13, max_words: int = 1_000_000) -> DataFrame:
    """``docs`` (any columns, with ``text``) as a ``row`` struct beside a ``hit`` struct.

    ``hit`` has the number of words, of hit words, the items found, and the hit
    passages as word and as character positions in the original text (ends
    exclusive). NULL and empty texts have no words; empty items match nothing.

    One automaton serves a benchmark of up to ``max_words`` words (about 150 MB in
    each Python worker), and the documents are read once. A larger benchmark is
    dealt to several automata, with one pass over the documents for each; no
    window is left out.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = stored(benchmark_texts(benchmark, width), "benchmark-texts")
    parts = max(1, -(-(texts.agg(F.sum("n_words")).first()[0] or 0) // max_words))
    none = F.from_json(F.lit('{"item_ids": [], "word_start": [], "word_end": []}'), HIT)
    rows = docs.select(F.struct("*").alias("row"), none.alias("hit"))
    for part in range(parts):
        own = texts.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        sent = [(bytes(r["words"]), list(r["item_ids"])) for r in own]
        rows = rows.select("row", scan_column(F.col("row.text"), F.col("hit"), sent, width, spark).alias("hit"))
        if part < parts - 1:
            rows = stored(rows, "scanned")
    return rows


def contaminated(hit: Column, one_in: int = 20) -> Column:
    """Whether benchmark passages cover at least one word, and one of every ``one_in`` words."""
    return (hit["n_hit"] > 0) & (hit["n_hit"] * one_in >= hit["n_words"])
