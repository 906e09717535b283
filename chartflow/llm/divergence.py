"""How the wording of each source differs from the other sources of its language.

Texts become terms by a translation table: one pass over the bytes lowers
ASCII letters and blanks all that separates words. Term shares are whole
numbers (billionths), so the same corpus gives the same figures in any order
of addition.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.common import ARROW, ddl, prepare, stored

# Letters stay, A to Z in lower case, as do all bytes beyond ASCII; the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
COUNTS = {"lang": "string", "source": "string", "term": "binary", "count": "long", "docs": "long"}
PAIRS = {"lang": "string", "source": "string", "item": "string", "value": "long"}
HELD_TERMS = 1_000_000  # counted in a task before they are handed on
MATRIX = 2_000_000  # shares compared at a time
BUCKET = 100_000  # counts compared in a task


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by ``lang`` and ``source``, and a row without a term for each of these groups."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            schema = pa.schema([(name, ARROW[kind]) for name, kind in COUNTS.items()])
            for (lang, source), own in counts.items():
                terms = [None, *own]
                same = lambda value: pa.array([value], pa.string()).take(pa.array(np.zeros(len(terms), np.int32)))
                numbers = ([0, *c.values()] for c in (own, documents[lang, source]))
                yield pa.RecordBatch.from_arrays([same(lang), same(source), pa.array(terms, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)], schema=schema)

        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.column("text"))
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                own, group = Counter(text.translate(TERM_BYTES).split()), counts[lang, source]
                held -= len(group)
                group.update(own)
                held += len(group)
                documents[lang, source].update(own.keys())
            if held > HELD_TERMS:
                yield from rows()
                counts.clear()
                documents.clear()
                held = 0
        yield from rows()

    prepare(docs.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(text("lang").alias("lang"), text("source").alias("source"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, ddl(COUNTS)).groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: str, terms: str) -> Column:
    """A term's share in billionths, rounded down, plus 1; each of the kept ``terms`` is counted once more than it occurs."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, (F.col(total) + F.col(terms)).cast("decimal(20,0)")) + 1


def divergence(own: Column, other: Column) -> Column:
    return F.call_function("div", (own - other) * (own - other), other)


def compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums, for each ordered pair of a language's sources, over some of its terms."""
    names, absent = sources.column("source").to_pylist(), sources.column("absent").to_numpy()
    place = {name: i for i, name in enumerate(names)}
    source = np.array([place[s] for s in terms.column("source").to_pylist()], np.int64)
    found, term = np.unique(terms.column("term").to_numpy(zero_copy_only=False).astype(object), return_inverse=True) if len(source) else ((), source)
    order, shares = np.argsort(term, kind="stable"), terms.column("share").to_numpy()
    source, term, shares = source[order], term[order], shares[order]
    sums, width = np.zeros((len(names), len(names)), np.int64), max(1, MATRIX // len(names))
    for start in range(0, len(found), width):
        i, j = np.searchsorted(term, [start, start + width])
        own = np.repeat(absent[:, None], min(width, len(found) - start), axis=1)
        own[source[i:j], term[i:j] - start] = shares[i:j]
        for k, other in enumerate(own):
            sums[:, k] += ((own - other) ** 2 // other).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": pa.array([names[i] for i in a], pa.string()), "item": pa.array([names[i] for i in b], pa.string()), "value": sums[a, b]})


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source apart, from ``text``, ``lang`` and ``source``; NULL counts as an empty string.

    A language keeps the terms in at least ``least_docs`` of its documents
    (repeated rows are separate documents). With p a term's :func:`share` in
    a source and q the one it is compared with, they diverge by (p - q)^2 / q,
    rounded down.

    * ``part`` ``pair``: the sum over all kept terms against each other source of the language (``item``);
    * ``part`` ``term``: the terms that a source uses more than its language does, at most ``top_terms``.

    ``rank`` orders the items of a source and part by falling ``value``, then
    by name. There is one row for each ordered pair of a language's sources,
    so their number should stay in the thousands.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    used = stored(counts.join(kept.select("lang", "term", "in_lang"), ["lang", "term"]).select("lang", "source", "term", "count", "in_lang"), "kept-terms")

    langs = used.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select("lang", "source", "lang_total", "terms", F.coalesce("total", F.lit(0)).alias("total"))

    rows = used.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), "total", "terms"))
    in_lang = share(F.col("in_lang"), "lang_total", "terms")
    terms = rows.withColumn("usual", in_lang).where("share > usual").select("lang", "source", F.col("term").alias("item"), divergence(F.col("share"), F.col("usual")).alias("value"))

    buckets = 1 + used.count() // BUCKET
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket")
    absent = F.coalesce(share(F.lit(0), "total", "terms"), F.lit(1)).alias("absent")
    sources = groups.select("lang", "source", absent, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"))
    compared = rows.select("lang", "source", "term", "share", bucket).groupBy("lang", "bucket").cogroup(sources.groupBy("lang", "bucket")).applyInArrow(compare_sources, ddl(PAIRS))
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(items: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))


# The same in DuckDB, over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, k.n AS in_lang, count(w.doc) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
  GROUP BY ALL
),
shares AS (
  SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER g + count(*) OVER g) AS p,
    1 + (1000000000::HUGEINT * (in_lang + 1)) // (sum(in_lang) OVER g + count(*) OVER g) AS q
  FROM counts WINDOW g AS (PARTITION BY lang, source)
),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((p.p - q.p) * (p.p - q.p) // q.p), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares q ON q.lang = b.lang AND q.source = b.source AND q.term = p.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""
