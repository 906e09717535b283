"""Language identification in two steps: the language family, then the language.

Texts are histograms of hashed three-byte sequences of their lower-cased
letters. Linear support vector machines separate each pair of families, and
within a family each pair of its languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, prepare

# ISO 639-1 codes by family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "ug", "uz"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
}
UNDETERMINED = "und"
BITS = 13
# Bytes of ASCII digits, signs and white space become spaces.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed three-byte sequence: a vector of length 1."""
    data = f" {text.lower()} ".encode("utf-8", "replace").translate(LETTERS_ONLY)
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    hashed = (((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return np.sqrt(np.bincount(hashed, minlength=1 << BITS) / len(hashed)).astype(np.float32)


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def train_svm(rows: list[tuple[np.ndarray, np.ndarray]], y: list[int], cost: float = 10.0, sweeps: int = 20) -> np.ndarray:
    """Weights (the bias last) of a linear SVM, by dual coordinate descent.

    A row is the places of its features that aren't 0, and their values; ``y`` is 1 or -1.
    """
    norms, alpha, w = [1 + v @ v for _, v in rows], [0.0] * len(rows), np.zeros((1 << BITS) + 1, np.float32)
    order = np.random.default_rng(0)
    for _ in range(sweeps):
        for i in order.permutation(len(rows)).tolist():
            place, value = rows[i]
            new = min(max(alpha[i] - (y[i] * float(w[place] @ value + w[-1]) - 1) / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = np.float32((new - alpha[i]) * y[i])
                w[place] += step * value
                w[-1] += step
                alpha[i] = new
    return w


@dataclass
class OneVersusOne:
    """A linear separator for each pair of classes; the class that wins most pairs is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled: list[tuple[str, tuple[np.ndarray, np.ndarray]]]) -> OneVersusOne:
        by_class = defaultdict(list)
        for label, row in labelled:
            by_class[label].append(row)
        classes = sorted(by_class)
        weights = np.zeros((len(classes) * (len(classes) - 1) // 2, (1 << BITS) + 1), np.float32)
        for own, (a, b) in zip(weights, combinations(classes, 2), strict=True):
            own[:] = train_svm(by_class[a] + by_class[b], [1] * len(by_class[a]) + [-1] * len(by_class[b]))
        return cls(classes, weights)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The winner and the probability-like score of its narrowest win; ties go to the larger margins."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        won = {c: [0, 0.0, 1.0] for c in self.classes}
        for (a, b), m in zip(combinations(self.classes, 2), margins.tolist(), strict=True):
            for c, own in ((a, m), (b, -m)):
                chance = 1 / (1 + np.exp(-4 * own))
                won[c] = [won[c][0] + (own > 0), won[c][1] + own, min(won[c][2], chance)]
        best = max(self.classes, key=lambda c: won[c][:2])
        return best, float(won[best][2])


@dataclass
class LanguageModel:
    families: OneVersusOne | None
    languages: dict[str, OneVersusOne]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letters(text):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self.families.predict(x)
        language, own = self.languages[family].predict(x)
        return language, sure * own


def fit(labelled: DataFrame, per_language: int = 500, most_languages: int = 100, most_texts: int = 20_000) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``: the ``most_languages`` with the most different texts.

    At most ``per_language`` different texts of each language are learned
    from, and about ``most_texts`` of all, which bounds the memory of Spark's
    driver. They are chosen by their hash, so reruns learn the same model. Rows
    without a language or without a letter teach nothing; with no other rows
    the model calls every text undetermined.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    key = F.xxhash64("text")
    sizes = rows.groupBy("lang").agg(F.count_distinct(key).alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages)
    sizes = {r["lang"]: r["n"] for r in sizes.collect()}
    if not sizes:
        return LanguageModel(None, {})
    per_language = min(per_language, 1 + most_texts // len(sizes))
    # Twice the bound on average, so that a thinned language still fills it; the window then holds few rows.
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, 2 * per_language / n))])
    rows = rows.withColumn("key", key).where(F.pmod(F.col("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def encode(batch) -> Iterator[dict]:
        out, seen = {"lang": [], "key": [], "place": [], "value": []}, set()
        for text, lang, hashed in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "key")), strict=True):
            if (lang, hashed) not in seen and has_letters(text):
                seen.add((lang, hashed))
                x = features(text)
                place = np.flatnonzero(x).astype(np.uint16)
                for name, v in zip(out, (lang, hashed, place.tobytes(), x[place].tobytes()), strict=True):
                    out[name].append(v)
        yield out

    encoded = map_batches(rows, encode, {"lang": "string", "key": "long", "place": "binary", "value": "binary"})
    encoded = encoded.groupBy("lang", "key").agg(F.first("place").alias("place"), F.first("value").alias("value"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample = encoded.withColumn("n", first).where(F.col("n") <= per_language).orderBy("lang", "key").collect()
    if not sample:
        return LanguageModel(None, {})
    learned = [(r["lang"], (np.frombuffer(r["place"], np.uint16), np.frombuffer(r["value"], np.float32))) for r in sample]
    families = defaultdict(list)
    for language, row in learned:
        families[family_of(language)].append((language, row))
    return LanguageModel(
        OneVersusOne.fit([(family_of(language), row) for language, row in learned]),
        {family: OneVersusOne.fit(own) for family, own in families.items()},
    )


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    Empty texts, NULL and texts without any letter give ``und`` and 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; NULL has none."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letters(t) for t in texts], dtype=bool)

    return search(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 500) -> DataFrame:
    """``docs`` (any columns) as a ``row`` struct beside its ``language`` struct."""
    prepare(docs.sparkSession)
    model = fit(labelled, per_language)
    return docs.select(F.struct("*").alias("row"), predict(F.col("text"), model).alias("language"))
