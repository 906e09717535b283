"""Finding secrets in texts: known credential forms, and strings that look random.

A string looks random where the Shannon entropy of its characters, taken over
a window that slides along it, is high for its character class.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "entropy")
KEYWORDS = (b"passw", b"secret", b"token", b"api")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings are runs of ``characters`` at least one window long."""

    characters: str
    window: int
    least_bits: float
    needs: tuple[str, ...]


# Random text of these alphabets reaches about 3.6, 4.3 and, in one letter case, 4 bits a character over such windows;
# identifiers and long words stay below, or lack one of the kinds of character that random text nearly always has.
CLASSES = (
    CharacterClass("0123456789abcdefABCDEF", 32, 3.2, ("[0-9]", "[a-fA-F]")),
    CharacterClass("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 24, 3.9, ("[0-9]", "[A-Z]", "[a-z]")),
    CharacterClass("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 24, 3.6, ("[0-9]", "[A-Z]")),
    CharacterClass("0123456789abcdefghijklmnopqrstuvwxyz", 24, 3.6, ("[0-9]", "[a-z]")),
)


def written_out(characters: str, least: int) -> str:
    """A pattern for the first ``least`` of the characters and as many of the next as follow in order."""
    rest = ""
    for c in reversed(characters[least:]):
        rest = f"(?:{c}{rest})?"
    return characters[:least] + rest


# Strings that look random and are harmless: web addresses' parts, UUIDs, placeholders and alphabets written out.
ALLOWED = (
    r"(?i)https?|www",
    r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    r"(?i)example|placeholder|x{6,}",
    f"(?i){written_out('abcdefghijklmnopqrstuvwxyz', 8)}|0?{written_out('1234567890', 8)}",
)


def random_windows(text: str, window: int, least_bits: float) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows with enough entropy; counts are updated one character at a time."""
    term = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts, total, start, end = Counter(), 0.0, -1, -1
    for i, c in enumerate(text):
        total += term[counts[c] + 1] - term[counts[c]] if i < window else 0.0
        if i < window:
            counts[c] += 1
        else:
            gone = text[i - window]
            total -= term[counts[gone]] - term[counts[gone] - 1]
            counts[gone] -= 1
            total += term[counts[c] + 1] - term[counts[c]]
            counts[c] += 1
        if i >= window - 1 and math.log2(window) - total / window >= least_bits:
            if start >= 0 and i - window + 1 > end:
                yield start, end
                start = -1
            start, end = (i - window + 1 if start < 0 else start), i + 1
    if start >= 0:
        yield start, end


class SecretScanner:
    def __init__(self, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED):
        self.allowed = [re.compile(a) for a in allowed]
        self.classes = []
        for c in classes:
            own = frozenset(c.characters.encode())
            marks = bytes(120 if b in own else 32 for b in range(256))
            run = re.compile(f"[{re.escape(c.characters)}]{{{c.window},}}")
            self.classes.append((c, marks, b"x" * c.window, run, [re.compile(n) for n in c.needs]))
        self.hex_marks = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

    def known(self, text: str, data: bytes) -> list[tuple[int, int, int]]:
        """Spans of the known forms as (start, place of the kind, end)."""
        found = []
        lower = data.translate(LOWER)
        if any(k in lower for k in KEYWORDS):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        if b"AKIA" in data:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        if b"x" * 24 in data.translate(self.hex_marks):
            found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
        return found

    def pieces(self, text: str) -> Iterator[tuple[int, int]]:
        """What allowed patterns leave of a text."""
        reached = 0
        for start, end in sorted(m.span() for a in self.allowed for m in a.finditer(text)):
            if start > reached:
                yield reached, start
            reached = max(reached, end)
        yield reached, len(text)

    def random(self, text: str, data: bytes) -> list[tuple[int, int]]:
        found = []
        for c, marks, run, candidates, needs in self.classes:
            if run not in data.translate(marks):
                continue
            for m in candidates.finditer(text):
                for first, last in self.pieces(m[0]):
                    for start, end in random_windows(m[0][first:last], c.window, c.least_bits):
                        if all(n.search(m[0], first + start, first + end) for n in needs):
                            found.append((m.start() + first + start, m.start() + first + end))
        return found

    def scan(self, text: str | None) -> tuple[list[str], list[int], list[int]]:
        """Kinds, starts and ends (exclusive) in order of start, then kind."""
        if not text:
            return [], [], []
        data = text.encode("utf-8", "replace")
        spans = sorted(self.known(text, data))
        starts, furthest = [s for s, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
        reached = -1
        for start, end in sorted(self.random(text, data)):
            if end > reached and end > furthest[bisect_right(starts, start)]:
                spans.append((start, 3, end))
                reached = end
        spans.sort()
        return [KINDS[k] for _, k, _ in spans], [s for s, _, _ in spans], [e for _, _, e in spans]


def find_secrets(text: Column) -> Column:
    """An array of structs of kind, start and end for each text; NULL and empty texts have none.

    Positions count characters and ends are exclusive. Known forms are always
    listed, also inside each other; random-looking strings are listed where no
    known form covers them, without the parts that match an allowed pattern.
    """

    @F.pandas_udf("kind array<string>, start array<long>, end array<long>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = SecretScanner()
        for texts in batches:
            yield pd.DataFrame([scanner.scan(t) for t in texts], columns=["kind", "start", "end"])

    found = scan(text)
    return F.arrays_zip(found["kind"].alias("kind"), found["start"].alias("start"), found["end"].alias("end"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
