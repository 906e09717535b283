import os

import numpy as np
import pytest

from chartflow.llm.tokens import WordIds, text_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = [c for c in map(chr, range(0x110000)) if c.isalpha()]


@pytest.fixture(scope="module")
def word_ids():
    with open(FILE, encoding="utf-8") as f:
        return WordIds(f.read())


@pytest.mark.parametrize("form", ["{}", "a{}b", "x{},"])
def test_every_letter_gives_the_tokenizers_ids(word_ids, form):
    texts = [" ".join(form.format(c) for c in LETTERS[i : i + 500]) for i in range(0, len(LETTERS), 500)]
    for text, ids in zip(texts, text_ids(texts, word_ids), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == word_ids.tokens(text)


def test_letters_that_the_tokenizer_parts(word_ids):
    text = "सड़क ড়ব plain שּ"
    assert np.frombuffer(next(text_ids([text], word_ids)), "<u4").tolist() == word_ids.tokens(text)
