import random

import pytest

from chartflow.llm import jaccard


def brute_force(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} - {()})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("block, shingles", [(400_000, 4_000_000), (700, 500)])
def test_equals_brute_force(rows, words, monkeypatch, block, shingles):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard, "RANGE_SHINGLES", shingles)
    chosen, texts = random.Random(1), [None, "", "  ", "one two", "One  two", "two one", "a b c d e", "a b c d e f"]
    shared = chosen.choices(words, k=60)
    for family in range(12):
        base = chosen.choices(words, k=chosen.choice([30, 80, 200]))
        for _ in range(chosen.choice([1, 2, 12, 40])):
            own = list(base)
            for _ in range(chosen.randint(0, len(own) // 25)):
                own[chosen.randrange(len(own))] = chosen.choice(words)
            texts.append(" ".join(own + (shared if chosen.random() < 0.3 else [])))
    texts += texts[10:16] + [" ".join(shared)] + [" ".join(words[:3000] * 2)]
    docs = rows("doc_id long, text string, high string", [(i, t, "clash") for i, t in enumerate(texts)]).repartition(3)
    assert sorted(tuple(r) for r in jaccard.near_duplicates(docs).collect()) == brute_force(texts)


def test_repeated_ids_and_empty_table(rows):
    docs = rows("doc_id long, text string", [(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (3, None)])
    got = sorted((str(r.doc_id), r.component_id) for r in jaccard.near_duplicates(docs).collect())
    assert got == [("1", 1), ("2", 1), ("2", 1), ("3", 3), ("None", None)]
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_equals_every_pair_whatever_the_blocks(rows, words, monkeypatch):
    """Small blocks, ranges and units, with a passage that all documents share and a large group of near copies."""
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(jaccard, "RANGE_SHINGLES", 3000)
    monkeypatch.setattr(jaccard, "ROW_SHINGLES", 1)
    monkeypatch.setattr(jaccard, "UNIT_DOCS", 24)
    monkeypatch.setattr(jaccard, "UNIT_SHINGLES", 2500)
    chosen = random.Random(12)
    head, long = " ".join(words[:12]), words[100:240]
    texts = [f"{head} {' '.join(chosen.choices(words, k=chosen.randint(1, 60)))}" for _ in range(120)]
    texts += [f"{head} {' '.join(long[: chosen.randint(40, 140)])} {' '.join(chosen.choices(words, k=3))}" for _ in range(90)]
    docs = rows("doc_id long, text string", list(enumerate(texts)))
    assert sorted(tuple(r) for r in jaccard.near_duplicates(docs).collect()) == brute_force(texts)
