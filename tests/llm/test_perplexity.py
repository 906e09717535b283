import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartflow.llm import perplexity


@pytest.mark.parametrize("most_frequent", [65_000, 5, 0])
def test_counts_and_base_scores(rows, words, most_frequent):
    chosen = random.Random(1)
    texts = [" ".join(chosen.choices(words[:300], weights=range(300, 0, -1), k=chosen.randint(1, 80))) for _ in range(60)]
    texts += [None, "", "Unheard-of  ÉLAN\n\x0bwords", texts[0]]
    docs = rows("doc_id long, text string, count string", [(i, t, "clash") for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in perplexity.score_documents(docs, F.col("doc_id") % 4 > 0, most_frequent).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 4 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(got[i].base_score - base) < 1e-6 and got[i].score < 0


def test_pairs_seen_once(rows, words):
    """Where no pair repeats, every table has one customer and the probabilities have a closed form."""
    own = list(dict.fromkeys(words))[:240]
    texts = [" ".join(own[i : i + 12]) for i in range(0, 240, 12)] + [" ".join(own[k::12]) for k in range(1, 11)]
    docs = rows("doc_id long, text string", list(enumerate(texts)))
    tokens = [t.split() + [""] for t in texts]
    counts = Counter(w for own in tokens for w in own)
    pairs = {pair for own in tokens for pair in zip(["", *own], own)}
    assert len(pairs) == sum(map(len, tokens))
    followers, total, d = Counter(u for u, _ in pairs), sum(counts.values()), 0.95
    for r in perplexity.score_documents(docs, F.lit(True)).collect():
        own, score = tokens[r.doc_id], 0.0
        for u, w in zip(["", *own], own):
            parent = (counts[w] + (0 if w else 0.5)) / (total + 1)
            score += math.log10((1 - d + (1 + d * followers[u]) * parent) / (counts[u] + 1))
        assert abs(r.score - score) < 1e-3


def test_words_without_a_number_keep_their_counts(rows, words):
    """A word seen often is likelier than one seen once, also if no task knows either beforehand."""
    texts = [f"{a} brzo {b}" for a, b in zip(words[:100], words[100:200], strict=True)] + ["brzu", "new brzo", "new brzu"]
    docs = rows("doc_id long, text string", list(enumerate(texts)))
    for most in (0, 65_000):
        got = {r.doc_id: r.score for r in perplexity.score_documents(docs, F.col("doc_id") <= 100, most).collect()}
        assert got[101] > got[102] + 1


def test_all_words_are_a_distribution():
    spelling = perplexity.Spelling(np.zeros(65536, np.int32), np.full((1, 256), -np.log10(256), np.float32))
    model = perplexity.Vocabulary.learn([b"", b"a"], [5, 9], 2, 0.6, 20, spelling)
    spelled = spelling.scores([b"", b"a", b"b", b"c"])
    seen = model.other_chance(np.array([4.0, 2.0]), spelled[2:])
    unseen = model.scale * (1 - (10.0**spelled).sum())
    assert abs(model.chance.sum() + seen.sum() + unseen - 1) < 1e-6


def test_word_contexts_are_distributions():
    chosen = np.random.default_rng(3)
    parent = np.tile(chosen.dirichlet(np.ones(50)), 4)
    count = chosen.poisson(parent * 100)
    count[:50] = 0
    found = perplexity.seat_contexts(np.repeat(np.arange(4), 50), count, parent)
    assert np.allclose(np.bincount(np.repeat(np.arange(4), 50), found), 1) and np.allclose(found[:50], parent[:50])


def test_known_pairs_and_split_contexts(rows, words):
    """Held-out texts of pairs seen in training are likelier than by single words, also if contexts are split."""
    chosen = random.Random(4)
    follow = {w: chosen.sample(words[:200], 3) for w in words[:200]}

    def walk(n):
        out = [words[0]]
        while len(out) < n:
            out.append(chosen.choice(follow[out[-1]]))
        return " ".join(out)

    docs = rows("doc_id long, text string", [(i, walk(60)) for i in range(200)])
    total = {}
    for most in (1_000_000, 40):
        got = perplexity.score_documents(docs, F.col("doc_id") % 4 > 0, most_customers=most).where("doc_id % 4 = 0").collect()
        total[most] = sum(r.score for r in got) / sum(r.n_tokens for r in got)
        base = sum(r.base_score for r in got) / sum(r.n_tokens for r in got)
        assert total[most] > base + 1
    assert abs(total[40] - total[1_000_000]) < 0.1


def test_spelling_is_a_distribution():
    codes, _, _ = perplexity.spelled([b"abab", b"abba", b"ba"])
    code, count = np.unique(codes, return_counts=True)
    model = perplexity.learn_spelling(code, count.astype(float))
    assert np.allclose((10.0**model.table).sum(axis=1), 1, atol=1e-3)
    assert model.scores([b"aba"]) > model.scores([b"xyz"])


def test_no_training_rows(rows):
    docs = rows("doc_id long, text string", [(1, "a b"), (2, None)])
    got = perplexity.score_documents(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) and math.isfinite(r.base_score) for r in got)
    assert perplexity.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_blocks_across_batches_and_ranges(spark, rows, words, monkeypatch):
    """How the work is cut changes no count, and scores only by the chance in the seating."""
    chosen = random.Random(5)
    texts = [" ".join(chosen.choices(words[:80], k=chosen.randint(1, 60))) for _ in range(150)]
    docs, got = rows("doc_id long, text string", list(enumerate(texts))), []
    for block, size in ((600_000, 2_000_000), (300, 200)):
        monkeypatch.setattr(perplexity, "BLOCK_TOKENS", (block, block))
        monkeypatch.setattr(perplexity, "RANGE_TOKENS", (size, size))
        got.append({r.doc_id: r for r in perplexity.score_documents(docs, F.col("doc_id") % 3 > 0, 20).collect()})
    for a, b in zip(*(map(g.get, range(150)) for g in got), strict=True):
        assert (a.n_tokens, a.n_known, a.train_tokens) == (b.n_tokens, b.n_known, b.train_tokens)
        assert abs(a.base_score - b.base_score) < 1e-6 and abs(a.score - b.score) < 0.1 * a.n_tokens
