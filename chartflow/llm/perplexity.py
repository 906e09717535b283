"""Scoring texts with a hierarchical Pitman-Yor language model.

Each word is drawn in the restaurant of the word before it. All these share one
parent, the restaurant of all words, where words seen in training are dishes of
their own and new ones are spelled letter by letter: each byte is drawn in the
restaurant of the two bytes before it, then of one, then of none. Customers of
the word and spelling restaurants are seated by Gibbs sampling, and the
probabilities of several seatings are averaged.

Documents are read in blocks. A block sends its distinct pairs of words to the
tasks that seat their restaurants and gets their probabilities back, so a pair
that every document has costs one entry a block. Every task knows the training
counts of frequent words; those of the others are summed up beforehand and sent
to the tasks that seat them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.common import ARROW, ddl, map_batches, stored

STRENGTH = 1.0
ADDED = 0.1  # to each count of the plain unigram model
END, RARE = 0, 65535  # numbers of a text's end and of all words without a number
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# With more input both blocks and ranges grow up to the second number, so that what a block sends to a range isn't
# mostly the row around it.
BLOCK_TOKENS = (600_000, 2_000_000)
RANGE_TOKENS = (2_000_000, 4_000_000)
MANY_RANGES = 20_000  # from here on ranges grow
ROW_TOKENS = 96
PART = {"range": "int", "block": "long", "docs": "binary", "words": "binary"}
SCORES = {"doc_id": "long", "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


# What blocks and ranges send each other, as named arrays.
WANTED = ("key", "seats", "count")
TOTALS = ("key", "total")
PAIRS = ("context", "before", "dishes", "number", "key", "spell", "count")
ANSWERS = ("score", "known")
BLOCK = ("n_tokens", "n_known", "base_score", "doc", "times", "rare", "doc_id", "no_id")


def packed(names: tuple[str, ...], arrays: dict[str, np.ndarray]) -> bytes:
    """The named arrays as compressed bytes; unsigned ones in the smallest type that holds them."""
    small = [a.astype(np.min_scalar_type(a.max())) if len(a) and a.dtype.kind == "u" else a for a in map(arrays.get, names)]
    heads = (a.dtype.char.encode() + len(a).to_bytes(4, "little") for a in small)
    return zstandard.compress(b"".join((*heads, *(a.tobytes() for a in small))))


def unpacked(names: tuple[str, ...], data: bytes) -> dict[str, np.ndarray]:
    data, out = zstandard.decompress(data), {}
    at = 5 * len(names)
    for head, name in zip(range(0, at, 5), names, strict=True):
        out[name] = np.frombuffer(data, data[head : head + 1].decode(), int.from_bytes(data[head + 1 : head + 5], "little"), at)
        at += out[name].nbytes
    return out


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs."""

    def count(batch) -> Iterator[dict]:
        found: Counter[bytes] = Counter()
        for text in batch.column("text"):
            found.update(words_of(text.as_py()))
        yield {"word": list(found), "count": list(found.values())}

    return map_batches(docs.select("text"), count, {"word": "binary", "count": "long"}).groupBy("word").agg(F.sum("count").alias("count"))


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each byte with the two before it, and where each word's begin and end.

    A space before and after stands for the borders of a word.
    """
    data = np.frombuffer(b"  " + b"  ".join(words) + b"  ", np.uint8).astype(np.int64)
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes + 2) - sizes - 2
    return (data[:-2] << 16) | (data[1:-1] << 8) | data[2:], starts, starts + sizes + 1


def spelling_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes of three bytes in a row, in order, and how often they occur over distinct words.

    There are 2^24 codes at the very most; they come to Spark's driver as one row of arrays for each first byte.
    """

    def count(batch) -> Iterator[dict]:
        words = batch.column("word").to_pylist()
        if words:
            codes, _, ends = spelled(words)
            own = np.ones(len(codes), bool)
            own[ends[:-1]] = False  # from one word's border to the next one's
            code, n = np.unique(codes[own], return_counts=True)
            yield {"code": code, "count": n}

    def joined(table: pa.Table) -> pa.Table:
        own = table.sort_by("code")
        return pa.table({name: [own.column(name).to_numpy().tobytes()] for name in ("code", "count")}, schema=pa.schema([("code", pa.binary()), ("count", pa.binary())]))

    counts = map_batches(words.select("word"), count, {"code": "long", "count": "long"}).groupBy("code").agg(F.sum("count").alias("count"))
    rows = counts.groupBy(F.shiftright("code", 16)).applyInArrow(joined, "code binary, count binary").collect()
    arrays = sorted(([np.frombuffer(r[name], np.int64) for name in ("code", "count")] for r in rows), key=lambda own: own[0][0])
    return np.concatenate([np.zeros(0, np.int64), *(own[0] for own in arrays)]), np.concatenate([np.zeros(0, np.int64), *(own[1] for own in arrays)])


def discount(once: int, twice: int) -> float:
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


def seat(customers: np.ndarray, parent: np.ndarray, others: np.ndarray, d: float, rng: np.random.Generator | None) -> np.ndarray:
    """Tables that each dish gets when its customers come in one after the other.

    The first opens a table; each later one does with the probability of the
    restaurant process, given the ``parent`` probability of the dish and the
    tables of ``others``. Customers come in groups that double in size; without
    ``rng`` the expected number of tables is given.
    """
    tables, seated = np.minimum(customers, 1).astype(float), np.minimum(customers, 1).astype(float)
    while (seated < customers).any():
        group = np.minimum(customers - seated, np.maximum(1, seated // 2))
        new = (STRENGTH + d * (others + tables)) * parent
        chance = new / (np.maximum(seated - d * tables, 1e-9) + new)
        tables += rng.binomial(group.astype(np.int64), chance) if rng else group * chance
        seated += group
    return tables


@dataclass
class Spelling:
    """Averaged log10 probabilities of bytes; ``row`` maps the two bytes before to a row of the table."""

    row: np.ndarray
    table: np.ndarray

    def scores(self, words: list[bytes]) -> np.ndarray:
        codes, starts, ends = spelled(words)
        total = np.concatenate([[0.0], np.cumsum(self.table[self.row[codes >> 8], codes & 255], dtype=float)])
        return total[ends] - total[starts]


def learn_spelling(code: np.ndarray, count: np.ndarray, sweeps: int = 16, burn_in: int = 6, seed: int = 0) -> Spelling:
    """Gibbs sampling of the seating: each sweep clears every dish's tables and seats its customers again."""
    rng = np.random.default_rng(seed)
    context, byte = code >> 8, code & 255
    contexts, place = np.unique(context, return_inverse=True)
    last = contexts & 255
    d2 = discount((count == 1).sum(), (count == 2).sum())
    pair = last[place] * 256 + byte
    tables2, tables1, tables0 = np.minimum(count, 1).astype(float), np.zeros(65536), np.zeros(256)
    total2 = np.bincount(place, count, minlength=len(contexts))
    mean2, mean1 = np.zeros((len(contexts), 256), np.float32), np.zeros((256, 256))
    for sweep in range(sweeps):
        # Customers of a parent are its children's tables.
        count1 = np.bincount(pair, tables2, minlength=65536)
        d1 = discount((count1 == 1).sum(), (count1 == 2).sum())
        count0 = tables1.reshape(256, 256).sum(axis=0)
        p0 = (np.maximum(count0 - 0.5 * tables0, 0) + (STRENGTH + 0.5 * tables0.sum()) / 256) / (count0.sum() + STRENGTH)
        p0 /= p0.sum()
        per1 = tables1.reshape(256, 256).sum(axis=1)
        tables1 = seat(count1, np.tile(p0, 256), np.repeat(per1, 256) - tables1, d1, rng)
        tables0 = seat(tables1.reshape(256, 256).sum(axis=0), np.full(256, 1 / 256), tables0.sum() - tables0, 0.5, rng)
        c1, t1 = count1.reshape(256, 256), tables1.reshape(256, 256)
        p1 = (c1 - d1 * t1 + (STRENGTH + d1 * t1.sum(axis=1, keepdims=True)) * p0) / (c1.sum(axis=1, keepdims=True) + STRENGTH)
        per2 = np.bincount(place, tables2, minlength=len(contexts))
        tables2 = seat(count, p1[last[place], byte], per2[place] - tables2, d2, rng)
        if sweep >= burn_in:
            per2 = np.bincount(place, tables2, minlength=len(contexts))
            scale = (total2 + STRENGTH) * (sweeps - burn_in)
            mean2 += (((STRENGTH + d2 * per2) / scale)[:, None] * p1[last]).astype(np.float32)
            mean2[place, byte] += ((count - d2 * tables2) / scale[place]).astype(np.float32)
            mean1 += p1 / (sweeps - burn_in)
    row = np.tile(np.arange(256), 256) + len(contexts)  # contexts never seen fall back on their last byte
    row[contexts] = np.arange(len(contexts))
    return Spelling(row.astype(np.int32), np.log10(np.concatenate([mean2, mean1.astype(np.float32)])))


@dataclass
class Vocabulary:
    """The restaurant of all words: keys, training counts and probabilities by number, the end's first.

    ``rest`` is the probability of all other words together. Those seen in
    training give up ``d`` customers each, which are shared out by spelling;
    ``scale`` is what a spelling's probability is multiplied with for that.
    """

    number: dict[bytes, int]
    key: np.ndarray
    count: np.ndarray
    chance: np.ndarray
    rest: float
    scale: float
    d: float
    tokens: int
    spelling: Spelling

    @classmethod
    def learn(cls, words: list[bytes], count: list[int], others: int, d: float, tokens: int, spelling: Spelling) -> Vocabulary:
        """``words`` begins with the end, as an empty word; ``others`` more were seen in training."""
        own = np.array(count, float)
        rest = (tokens - own.sum() + 0.5) / (tokens + 1)
        chance = own / (tokens + 1)
        chance[END] += 0.5 / (tokens + 1)
        left = max(1e-6, 1 - float((10.0 ** spelling.scores(words)).sum()))
        key = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
        scale = (d * others + 0.5) / (tokens + 1) / left
        return cls({w: i for i, w in enumerate(words) if i}, key, own, chance, rest, scale, d, tokens, spelling)

    def other_chance(self, count: np.ndarray, spell: np.ndarray) -> np.ndarray:
        """Probabilities of words without a number, from their training counts and the log10 ones of their spelling."""
        return np.maximum(np.maximum(count - self.d, 0) / (self.tokens + 1) + 10.0 ** spell.astype(float) * self.scale, 1e-300)

    def parts(self, most: int) -> np.ndarray:
        """Into how many restaurants that of each word is split, by the next word, to seat about ``most`` customers."""
        return np.maximum(1, np.ceil(self.count / most)).astype(np.uint64)

    def share(self, parts: int) -> np.ndarray:
        """The probability that the next word belongs to each of ``parts``."""
        own = np.bincount((part_hash(self.key) % np.uint64(parts)).astype(np.int64), self.chance, minlength=parts)
        return own + self.rest / parts


def part_hash(key: np.ndarray) -> np.ndarray:
    return (key * FACTOR) >> np.uint64(32)


def range_of(key: np.ndarray, ranges: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def seat_contexts(context: np.ndarray, count: np.ndarray, parent: np.ndarray, sweeps: int = 8, burn_in: int = 3, seed: int = 0) -> np.ndarray:
    """Averaged probabilities of dishes in their restaurants, from the number of customers and the ``parent`` probability of each."""
    rng = np.random.default_rng(seed)
    d = discount((count == 1).sum(), (count == 2).sum())
    customers = np.bincount(context, count)[context]
    tables, mean, many = np.minimum(count, 1).astype(float), np.zeros(len(count)), np.flatnonzero(count > 1)
    for sweep in range(sweeps):
        others = np.bincount(context, tables)[context[many]] - tables[many]
        tables[many] = seat(count[many], parent[many], others, d, rng)
        if sweep >= burn_in:
            new = STRENGTH + d * np.bincount(context, tables)[context]
            mean += (count - d * tables + new * parent) / (customers + STRENGTH) / (sweeps - burn_in)
    return mean


def runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    changed = np.zeros(max(0, len(sorted_keys[0]) - 1), bool)
    for key in sorted_keys:
        changed |= key[1:] != key[:-1]
    return np.flatnonzero(np.concatenate([[True], changed])) if len(sorted_keys[0]) else np.zeros(0, np.int64)


@dataclass
class Tokens:
    """A block's tokens: number, key, and number and restaurant of the word before.

    ``rare`` are the places of words without a number, ``own`` theirs in ``other``, the distinct ones.
    """

    sizes: np.ndarray
    doc: np.ndarray
    number: np.ndarray
    key: np.ndarray
    before: np.ndarray
    context: np.ndarray
    rare: np.ndarray
    own: np.ndarray
    other: list[bytes]

    @classmethod
    def of(cls, words: Vocabulary, texts: list[list[bytes]], most: int) -> Tokens:
        sizes = np.array([len(t) + 1 for t in texts])
        number = np.fromiter((n for t in texts for n in (*map(words.number.get, t, repeat(RARE)), END)), np.int64, sizes.sum())
        doc, rare = np.repeat(np.arange(len(texts)), sizes), np.flatnonzero(number == RARE)
        at: dict[bytes, int] = {}
        own = np.array([at.setdefault(texts[d][i], len(at)) for d, i in zip(doc[rare], rare - (np.cumsum(sizes) - sizes)[doc[rare]], strict=True)], np.int64)
        key = words.key[np.where(number == RARE, END, number)]
        key[rare] = np.array([xxhash.xxh3_64_intdigest(w) for w in at], np.uint64)[own]
        before, before_key = np.append(END, number[:-1]), np.append(words.key[END], key[:-1])
        parts = np.append(words.parts(most), np.uint64(1))[np.minimum(before, len(words.key))]
        return cls(sizes, doc, number, key, before, before_key + part_hash(key) % parts * FACTOR, rare, own, list(at))


def wanted_counts(words: Vocabulary, texts: list[list[bytes]], learn: list[bool], ranges: int, most: int) -> list[tuple[int, dict]]:
    """A block's distinct words without a number, by their own range: training counts, and the ranges that seat them."""
    t = Tokens.of(words, texts, most)
    key, seats, learned = t.key[t.rare], range_of(t.context[t.rare], ranges), np.array(learn, np.int64)[t.doc[t.rare]]
    order = np.lexsort((seats, key))
    key, seats = key[order], seats[order]
    first = runs(key, seats)
    count = np.add.reduceat(learned[order], first) if len(first) else first
    key, seats = key[first], seats[first]
    of = range_of(key, ranges)
    cuts = np.append(runs(of), len(of))
    return [(int(of[i]), {"key": key[i:j], "seats": seats[i:j], "count": count[i:j].astype(np.uint32)}) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def total_counts(parts: list[dict]) -> list[tuple[int, dict]]:
    """From the blocks' parts of one range: training counts of its words for each range that seats them, without those never seen."""
    key, seats, count = (np.concatenate([p[name] for p in parts]) for name in ("key", "seats", "count"))
    one, place = np.unique(key, return_inverse=True)
    total = np.bincount(place, count, minlength=len(one)).astype(np.uint64)
    order = np.lexsort((place, seats))
    order = order[runs(seats[order], place[order])]
    order = order[total[place[order]] > 0]
    cuts = np.append(runs(seats[order]), len(order))
    return [(int(seats[order[i]]), {"key": key[order[i:j]], "total": total[place[order[i:j]]]}) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def block_rows(words: Vocabulary, base: np.ndarray, texts: list[list[bytes]], learn: list[bool], ranges: int, most: int) -> tuple[dict, list[tuple[int, dict]]]:
    """A block's tokens in order of pairs, and for each range its distinct pairs with training counts."""
    t = Tokens.of(words, texts, most)
    number, spell = t.number, np.zeros(len(t.number), np.float32)
    if t.other:
        spell[t.rare] = words.spelling.scores(t.other).astype(np.float32)[t.own]
    order = np.lexsort((t.key, t.context))
    context, key = t.context[order], t.key[order]
    first = runs(context, key)
    pair = order[first]
    counts = np.add.reduceat(np.repeat(np.array(learn, np.int64), t.sizes)[order], first)
    numbered = number != RARE
    plain = np.where(numbered, base[np.where(numbered, number, END)], 0)
    tokens = {
        "n_tokens": t.sizes,
        "n_known": np.bincount(t.doc, numbered & (words.count[np.where(numbered, number, END)] > 0), minlength=len(texts)),
        "base_score": np.bincount(t.doc, plain, minlength=len(texts)),
        "doc": t.doc[order].astype(np.uint16),
        "times": np.diff(np.append(first, len(order))).astype(np.uint32),
        "rare": np.packbits(~numbered[pair]),
    }
    sent, pair_range = [], range_of(context[first], ranges)
    for r in np.unique(pair_range).tolist():
        i, j = np.searchsorted(pair_range, [r, r + 1])
        chosen, begin = pair[i:j], runs(context[first[i:j]])
        unnumbered = chosen[number[chosen] == RARE]
        part = {
            "context": context[first[i:j]][begin],
            "before": t.before[chosen[begin]].astype(np.uint16),
            "dishes": np.diff(np.append(begin, len(chosen))).astype(np.uint32),
            "number": number[chosen].astype(np.uint16),
            "key": t.key[unnumbered],
            "spell": spell[unnumbered],
            "count": counts[i:j].astype(np.uint32),
        }
        sent.append((r, part))
    return tokens, sent


def answers(words: Vocabulary, parts: list[dict], totals: list[dict], most: int) -> list[dict]:
    """For the blocks' parts of one range: log10 probabilities of their pairs, training counts of the words without a number.

    ``totals`` has these counts for all such words that were seen in training.
    """
    joined = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    number, rare = joined["number"].astype(np.int64), joined["number"] == RARE
    plain = np.where(rare, END, number)
    key, parent = words.key[plain], words.chance[plain]
    seen = np.concatenate([np.zeros(0, np.uint64), *(p["key"] for p in totals)]).astype(np.uint64)
    total = np.concatenate([np.zeros(0, np.uint64), *(p["total"] for p in totals)]).astype(np.uint64)
    order = np.argsort(seen)
    seen, total = np.append(seen[order], np.uint64(0)), np.append(total[order], np.uint64(0))
    place = np.searchsorted(seen[:-1], joined["key"])
    known = np.where(seen[place] == joined["key"], total[place], np.uint64(0))
    key[rare], parent[rare] = joined["key"], words.other_chance(known.astype(float), joined["spell"])
    context, before = (np.repeat(joined[name], joined["dishes"]) for name in ("context", "before"))
    _, one, place = np.unique((context ^ (context >> np.uint64(29))) * FACTOR + key, return_index=True, return_inverse=True)
    count = np.bincount(place, joined["count"], minlength=len(one))
    _, first, restaurant = np.unique(context[one], return_index=True, return_inverse=True)

    # A split restaurant: first the part that the next word belongs to, then the word in it.
    share, chance = np.ones(len(first)), np.ones(len(first))
    customers, split = np.bincount(restaurant, count, minlength=len(first)), words.parts(most)
    of = before[one][first].astype(np.int64)
    for i in np.flatnonzero(np.append(split, np.uint64(1))[np.minimum(of, len(split))] > 1):
        n = int(split[of[i]])
        share[i] = words.share(n)[int(part_hash(key[one][first[i : i + 1]])[0]) % n]
        chance[i] = (customers[i] + STRENGTH * share[i]) / (words.count[of[i]] + STRENGTH)
    score = np.log10(seat_contexts(restaurant, count, parent[one] / share[restaurant]) * chance[restaurant])[place].astype(np.float32)
    cut = lambda values, name: np.split(values, np.cumsum([len(p[name]) for p in parts])[:-1])
    return [{"score": s, "known": k} for s, k in zip(cut(score, "number"), cut(known, "key"), strict=True)]


def score_documents(docs: DataFrame, training: Column, most_frequent: int = 65_000, most_customers: int = 1_000_000) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text), learned from the rows where ``training`` holds.

    A text's tokens are its words and one end; NULL is an empty text. Columns:
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (a unigram model with 0.1 added to every count) and score (this
    model), one row for each of ``docs``. With no training rows every
    token is unknown.

    The ``most_frequent`` words (below 65,535) have numbers that every task
    knows; all words and pairs of words count, whether frequent or not. The restaurant of
    a word that occurs more than ``most_customers`` times is split by the word
    that follows.
    """
    if most_frequent >= RARE:
        raise ValueError(f"most_frequent must be below {RARE}")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("learn"))
    counts = stored(word_counts(docs.where("learn")), "word-counts")
    ends, size = docs.agg(F.count_if("learn"), F.sum(F.octet_length("text"))).first()
    distinct, tokens = counts.agg(F.count("*"), F.sum("count")).first()
    distinct, tokens, about = distinct + (ends > 0), (tokens or 0) + ends, (size or 0) // 6
    ranges = 1 + about // int(np.clip(about // MANY_RANGES, *RANGE_TOKENS))
    block_tokens = int(np.clip(ROW_TOKENS * ranges, *BLOCK_TOKENS))
    code, count = spelling_counts(counts)
    spelling = learn_spelling(code, count.astype(float))

    # The least count that no more than so many words reach; far fewer counts differ than words.
    above = F.sum("words").over(Window.orderBy(F.desc("count")))
    reached = counts.groupBy("count").agg(F.count("*").alias("words")).withColumn("above", above)
    having = lambda n: F.coalesce(F.sum(F.when(F.col("count") == n, F.col("words"))), F.lit(0))
    least, once, twice = reached.agg(F.min(F.when(F.col("above") <= most_frequent, F.col("count"))), having(1), having(2)).first()
    frequent = sorted((bytes(r["word"]), r["count"]) for r in counts.where(F.col("count") >= F.lit(least)).collect())
    others = distinct - (ends > 0) - len(frequent)
    words = Vocabulary.learn([b"", *(w for w, _ in frequent)], [ends, *(n for _, n in frequent)], others, discount(once, twice), tokens, spelling)
    sent = spark.sparkContext.broadcast(words)
    base = lambda count: np.log10((count + ADDED) / (tokens + ADDED * (distinct + 1)))

    def block(number: int, ids: list, texts: list[list[bytes]], learn: list[bool]) -> dict:
        about, parts = block_rows(sent.value, base(sent.value.count), texts, learn, ranges, most_customers)
        about["doc_id"], about["no_id"] = np.array([i or 0 for i in ids]), np.array([i is None for i in ids])
        rows = [(number % ranges, number, packed(BLOCK, about), None), *((r, number, None, packed(PAIRS, p)) for r, p in parts)]
        return dict(zip(PART, map(list, zip(*rows, strict=True)), strict=True))

    def wanted(number: int, ids: list, texts: list[list[bytes]], learn: list[bool]) -> dict:
        rows = wanted_counts(sent.value, texts, learn, ranges, most_customers)
        return {"range": [r for r, _ in rows], "words": [packed(WANTED, p) for _, p in rows]}

    def in_blocks(made, columns: dict[str, str]) -> DataFrame:
        schema = pa.schema([(n, ARROW[k]) for n, k in columns.items()])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, texts, learn, total = [], [], [], 0
            number = TaskContext.get().partitionId() << 32  # the same if the task runs again
            for batch in batches:
                for doc_id, text, own in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("learn").to_pylist(), strict=True):
                    ids.append(doc_id)
                    texts.append(words_of(text.as_py()))
                    learn.append(own)
                    total += len(texts[-1])
                    if total > block_tokens or len(ids) == RARE:
                        yield pa.RecordBatch.from_pydict(made(number, ids, texts, learn), schema=schema)
                        number, ids, texts, learn, total = number + 1, [], [], [], 0
            if ids:
                yield pa.RecordBatch.from_pydict(made(number, ids, texts, learn), schema=schema)

        return docs.mapInArrow(read, ddl(columns))

    def counted(table: pa.Table) -> pa.Table:
        rows = total_counts([unpacked(WANTED, w) for w in table.column("words").to_pylist()])
        return table_of([{"range": r, "words": packed(TOTALS, p)} for r, p in rows])

    def table_of(rows: list[dict]) -> pa.Table:
        return pa.Table.from_pylist(rows, pa.schema([(n, ARROW[k]) for n, k in PART.items()]))

    def seated(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        totals = [unpacked(TOTALS, r["words"]) for r in rows if r["block"] is None]
        rows = [r for r in rows if r["block"] is not None]
        asked = sorted((r for r in rows if r["words"]), key=lambda r: r["block"])
        if asked:
            for row, answer in zip(asked, answers(sent.value, [unpacked(PAIRS, r["words"]) for r in asked], totals, most_customers), strict=True):
                row["words"] = packed(ANSWERS, answer)
        return table_of(rows)

    def summed(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["range"])
        about = next(unpacked(BLOCK, r["docs"]) for r in rows if r["docs"])
        parts = [unpacked(ANSWERS, r["words"]) for r in rows if r["words"]]
        score, known = (np.concatenate([p[name] for p in parts]) for name in ("score", "known"))
        rare = np.unpackbits(about["rare"], count=len(about["times"])) > 0
        known, rare_doc = np.repeat(known, about["times"][rare]), about["doc"][np.repeat(rare, about["times"])]
        add = lambda doc, values: np.bincount(doc, values, minlength=len(about["doc_id"]))
        out = {name: about[name] for name in SCORES if name in about}
        out["n_known"] = (out["n_known"] + add(rare_doc, known > 0)).astype(np.int64)
        out["base_score"] = out["base_score"] + add(rare_doc, base(known))
        out["score"] = add(about["doc"], np.repeat(score, about["times"]))
        out["doc_id"] = pa.array(about["doc_id"], mask=about["no_id"])
        return pa.table(out, schema=pa.schema([(n, ARROW[k]) for n, k in SCORES.items()]))

    totals = in_blocks(wanted, {"range": "int", "words": "binary"}).groupBy("range").applyInArrow(counted, ddl(PART))
    parts = in_blocks(block, PART).unionByName(totals)
    scored = parts.groupBy("range").applyInArrow(seated, ddl(PART)).groupBy("block").applyInArrow(summed, ddl(SCORES))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
