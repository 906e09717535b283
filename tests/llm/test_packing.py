import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartflow.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece(seed):
    chosen = random.Random(seed)
    counts = Counter(min(100, max(1, int(chosen.lognormvariate(3 + seed / 5, 1)))) for _ in range(3000))
    plan = packing.Plan(dict(counts), 100, groups=10, long_share=2 + seed % 3)
    spans, placed = {}, Counter()
    for length, first, count, sequence, each, offset in plan.rows:
        assert first == placed[length]
        placed[length] += count
        for i in range(count):
            spans.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert placed == counts and len(spans) == plan.sequences
    for own in spans.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    assert plan.sequences <= 1.03 * sum(n * c for n, c in counts.items()) / 100 + 2 or max(counts) > 50


def test_ids_equal_the_tokenizer(rows, words):
    texts = [None, "", " ", "It's we'll, 'tis ½ 12345!! ...", "ΑΣ ΑΣ. İstanbul é ́a", "a\tb\r\nc\n\nd\xa0e", "<|endoftext|> x", "日本語 한국어!?"]
    texts += [" ".join(words[i : i + 40]).title() + "." for i in range(0, 400, 40)] + [" ".join(words * 3)] * 2
    docs = rows("doc_id long, text string, length string", [(i, t, "clash") for i, t in enumerate(texts)])
    got = packing.pack(docs, FILE, capacity=256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    wanted = set()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, own in enumerate(ids[a : a + 256] for a in range(0, len(ids), 256)):
            wanted.add((i, k, k * 256, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
    assert len(got) == len(wanted) and {tuple(r[:5]) for r in got} == wanted
    taken = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == taken[r.sequence_id]
        taken[r.sequence_id] += r.length
    assert max(taken.values()) <= 256


def test_repeated_rows_and_empty_table(rows):
    docs = rows("doc_id long, text string", [(1, "same")] * 5 + [(None, "x")] * 2)
    got = packing.pack(docs, FILE, capacity=4).collect()
    assert len(got) == 7 and len({(r.sequence_id, r.offset) for r in got}) == 7
    assert packing.pack(docs.limit(0), FILE).count() == 0
