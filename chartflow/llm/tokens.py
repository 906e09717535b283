"""Token ids of whole texts, from the words between their spaces."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np

SIGNS = "!#$%&*,.:;?|"


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str):
    """The tokenizer, and for each id whether it ends a word; loaded once in each Python worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return tokenizer, ends


class WordIds:
    """Token ids (as bytes of unsigned 32-bit numbers) of words between spaces, which no token crosses.

    Nor does a token cross from letters to signs, so ``word`` and ``word,``
    share the ids of their letters. A run of letters ends with a token that
    ends a word, so many runs are tokenised as one text and parted there.
    """

    def __init__(self, tokenizer_json: str, most: int = 600_000):
        self.tokenizer, self.ends = load_tokenizer(tokenizer_json)
        self.most, self.ids = most, {}

    def tokens(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def learn(self, words: set[str]) -> None:
        known, parts = self.ids, []
        for w in words:
            letters = w.rstrip(SIGNS)
            # As the tokenizer first does; it parts some letters into a letter and a mark, which ends a word.
            lower = normalize("NFC", letters).lower()
            # The capital sigma is lower-cased by its place in a word, so such words go whole.
            if lower.isalpha() and "\u03a3" not in w:
                parts.append((w, lower, w[len(letters) :]))
            else:
                known[w] = array("I", self.tokens(w)).tobytes()
        runs = list({letters for _, letters, _ in parts}.difference(known))
        for i in range(0, len(runs), 500):
            own = runs[i : i + 500]
            ids = np.array(self.tokens(" ".join(own)), "<u4")
            data, ends = ids.tobytes(), ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(ends) == len(own):
                known.update(zip(own, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
            else:  # some run is more than one word to the tokenizer
                known.update((w, array("I", self.tokens(w)).tobytes()) for w in own)
        for signs in {signs for _, _, signs in parts}.difference(known):
            known[signs] = array("I", self.tokens(signs)).tobytes()
        for w, letters, signs in parts:
            if w != letters:
                known[w] = known[letters] + known[signs] if signs else known[letters]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; meant for a few texts at a time, whose new words are learned together."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if new := set().union(*words).difference(self.ids):
            if len(self.ids) > self.most:
                self.ids.clear()
                new = set().union(*words)
            self.learn(new)
        return [b"".join(map(self.ids.__getitem__, w)) for w in words]


def parts_of(texts: Iterable[str], size: int = 1 << 18) -> Iterator[list[tuple[str, bool]]]:
    """Texts in groups of about ``size`` characters; longer ones are parted at spaces. True marks a text's last part."""
    group, total = [], 0
    for text in texts:
        at = 0
        while True:
            end = len(text) if len(text) - at <= size else text.find(" ", at + size)
            end = len(text) if end < 0 else end
            group.append((text[at:end], end == len(text)))
            total, at = total + end - at, end
            if total > size:
                yield group
                group, total = [], 0
            if end == len(text):
                break
    if group:
        yield group


def text_ids(texts: Iterable[str], words: WordIds) -> Iterator[bytes]:
    """The ids of each text in turn, however long it is."""
    ids: list[bytes] = []
    for group in parts_of(texts):
        for own, (_, last) in zip(words.encode([part for part, _ in group]), group, strict=True):
            ids.append(own)
            if last:
                yield b"".join(ids)
                ids = []
