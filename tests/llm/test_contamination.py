import random
import re

import pytest

from chartflow.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(text, items, width=13):
    words, hit, found = WORD.findall((text or "").translate(UPPER)), set(), set()
    for item, content in items:
        own = WORD.findall((content or "").translate(UPPER))
        for w in {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} - {()}:
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add(item)
    return len(words), len(hit), sorted(f for f in found if f is not None)


@pytest.mark.parametrize("max_words", [1_000_000, 30])
def test_equals_brute_force(rows, words, max_words):
    passage, short = " ".join(words[:20]), "Élan Vital 7"
    items = [(1, passage), (2, short), (3, None), (4, "--"), (None, " ".join(words[40:60])), (5, passage), (5, passage)]
    texts = [
        None,
        "",
        "!?",
        "élan vital 7",
        "Pélan vital 7 élan vital 77 ÉLAN VITAL 7. élan--vital/7",
        " ".join(words[100:120]) + " (é) (" + ", ".join(words[:20]).upper() + ") " + " ".join(words[100:140]),
        " ".join(words[5:17]),
        " ".join(words[4:17] + words[3:18] + words[40:60]),
        (" ".join(words[200:900]) + " ") * 40 + passage,
    ]
    docs = rows("n long, text string, hit string", [(i, t, "clash") for i, t in enumerate(texts)])
    found = contamination.scan_documents(docs, rows("item_id long, text string", items), max_words=max_words)
    got = {r["row"]["n"]: r["hit"] for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == brute_force(text, items), text
    passages = [texts[5][s:e] for s, e in zip(got[5].start, got[5].end)]
    assert passages == [", ".join(words[:20]).upper()]


@pytest.mark.parametrize("width", [1, 2, 5, 6, 13])
def test_texts_of_few_different_words_equal_brute_force(width):
    pick, none = random.Random(width), {"item_ids": [], "word_start": [], "word_end": []}
    text = lambda most: " ".join(pick.choices("abc", [8, 2, 1], k=pick.randint(1, most)))
    for _ in range(60):
        items = {text(3 * width): [n, n + 100] for n in range(6)}
        scanner = contamination.Scanner([(t.encode(), ids) for t, ids in items.items()], width)
        for searched in (text(8 * width) + " d " + text(8 * width) for _ in range(5)):
            expected = brute_force(searched, [(i, t) for t, ids in items.items() for i in ids], width)
            n_words, n_hit, found, *_ = scanner.scan(searched, none)
            assert (n_words, n_hit, found) == expected, (searched, items)


def test_long_benchmark_texts_are_cut_without_losing_windows(rows, words):
    items = rows("item_id long, text string", [(1, " ".join(words[:47])), (2, " ".join(words[:13])), (3, "one"), (4, None)])
    found = {tuple(r["words"].decode().split()): r["item_ids"] for r in contamination.benchmark_texts(items, 13, length=5).collect()}
    own = [w for w, ids in found.items() if 1 in ids]
    assert max(map(len, found)) == 17
    windows = sorted(w[i : i + 13] for w in own for i in range(len(w) - 12))
    assert windows == sorted(tuple(words[i : i + 13]) for i in range(35))
    assert found[("one",)] == [3]


def test_empty_tables(rows):
    docs, none = rows("text string", [("one two",)]), rows("item_id long, text string", [])
    assert contamination.scan_documents(docs, none).first()["hit"].n_hit == 0
    assert contamination.scan_documents(docs.limit(0), none).count() == 0


def test_one_word_in_twenty_contaminates(rows):
    hits = rows("hit struct<n_words: long, n_hit: long>", [((20, 1),), ((21, 1),), ((0, 0),), ((1, 1),)])
    assert [r[0] for r in hits.select(contamination.contaminated(hits["hit"])).collect()] == [True, False, False, True]
