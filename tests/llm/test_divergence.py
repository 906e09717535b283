import random
from collections import Counter

import duckdb
import pytest

from chartflow.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string, count string"


def plain(docs, least_docs, top_terms):
    """The same by counting every term in every source."""
    blanks = {i: " " for i in range(128) if not chr(i).isalpha()}
    terms = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "").translate(blanks).split(" ")
    rows = [(lang or "", source or "", Counter(t for t in terms(text) if t)) for _, text, lang, source, *_ in docs]
    out = []
    for lang in {r[0] for r in rows}:
        own = [(s, c) for l, s, c in rows if l == lang]
        known = Counter(t for _, c in own for t in c)
        kept = [t for t, n in known.items() if n >= least_docs]
        names = sorted({s for s, _ in own})
        count = {s: Counter() for s in names}
        for s, c in own:
            count[s].update({t: c[t] for t in kept if t in c})
        every = sum(count.values(), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept))
        for s in names:
            pairs = [(sum((share(count[s], t) - share(count[o], t)) ** 2 // share(count[o], t) for t in kept), o) for o in names if o != s]
            single = [((share(count[s], t) - share(every, t)) ** 2 // share(every, t), t) for t in kept if count[s][t] and share(count[s], t) > share(every, t)]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", single, top_terms)):
                items.sort(key=lambda i: (-i[0], i[1].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def documents(words):
    chosen = random.Random(3)
    text = lambda: " ".join(chosen.choices([*words[:60], "É", "straße", "don't", "A1b"], k=chosen.randint(0, 40))) + chosen.choice(["", ".", "\n\t\x0b Z z"])
    langs, sources = ["en", "de", None, ""], ["web", "news", None, "books", "é"]
    rows = [(i, text(), chosen.choice(langs), chosen.choice(sources), "clash", "clash") for i in range(240)]
    return rows + rows[:5] + [(900, None, "fr", "web", None, None), (901, "12 - ", "fr", "news", None, None), (902, "one " * 9000, "it", "web", None, None)]


def test_equals_plain_counts_and_sql(rows, documents, monkeypatch):
    docs = rows(COLUMNS, documents)
    monkeypatch.setattr(divergence, "BUCKET", 150)
    got = sorted(tuple(r) for r in divergence.source_divergence(docs).collect())
    assert got == plain(documents, 3, 200) and ("fr", "news", "pair", "web", 0, 1) in got
    db = duckdb.connect()
    db.register("documents", docs.toPandas())
    assert sorted(db.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()) == got


def test_few_terms_and_empty_table(rows, documents):
    docs = rows(COLUMNS, documents)
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, least_docs=9, top_terms=2).collect())
    assert got == plain(documents, 9, 2)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
