import random

from pyspark.sql import functions as F

from chartflow.llm import language

SAMPLES = {
    "en": "the and that with which from this have would there their about when people other through water small house",
    "de": "der und nicht ist das eine für mit sich auch werden über nach zwischen schon wasser klein haus durch",
    "fr": "le et les des une pour dans avec qui est pas plus nous aussi entre toujours eau petite maison jusque",
    "es": "el y los las una para en con que es no más nosotros también entre siempre agua pequeña casa hasta",
}


def texts(lang, n, seed):
    chosen = random.Random(seed)
    return [" ".join(chosen.choices(SAMPLES[lang].split(), k=25)) for _ in range(n)]


def test_held_out_texts_and_odd_rows(rows):
    learn = rows("text string, lang string", [(t, k) for k in SAMPLES for t in texts(k, 40, k)] + [(None, "en"), ("x", None), ("12", "fr")])
    own = [(t, k, 1.0) for k in SAMPLES for t in texts(k, 25, k + "2")]
    odd = [(None, "und", 0.0), ("", "und", 0.0), ("123 !?", "und", 0.0), ("the water and the small house " * 5000, "en", 1.0)]
    found = language.identify_languages(rows("text string, lang string, score double", own + odd), learn, per_language=30)
    got = found.select("row.lang", "row.score", "language.lang_pred", F.col("language.score").alias("sure")).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.sure <= 1 and (r.lang != "und" or r.sure == 0) for r in got)


def test_nothing_to_learn(rows):
    docs = rows("text string, lang string", [("some words", None)])
    assert language.identify_languages(docs, docs).first()["language"]["lang_pred"] == "und"
    assert language.identify_languages(docs.limit(0), docs).count() == 0


def test_one_language(rows):
    docs = rows("text string, lang string", [("some words", "en"), ("more words", "en")])
    assert {r["language"]["lang_pred"] for r in language.identify_languages(docs, docs).collect()} == {"en"}


def test_copies_count_once(rows):
    """A language of few texts with many copies is learned from all of them, whatever their hashes."""
    few = texts("de", 3, "few")
    docs = rows("text string, lang string", [(t, "en") for t in texts("en", 40, "en")] + [(t, "de") for t in few for _ in range(60)])
    learned = language.fit(docs, per_language=2)
    assert learned.languages["germanic"].classes == ["de", "en"]
    # Of the copied texts, those with the smallest hashes are learned, each once.
    first = [r.text for r in rows("text string", [(t,) for t in few]).orderBy(F.xxhash64("text")).limit(2).collect()]
    once = rows("text string, lang string", [(t, "en") for t in texts("en", 40, "en")] + [(t, "de") for t in first])
    assert (learned.languages["germanic"].weights == language.fit(once, per_language=2).languages["germanic"].weights).all()


def test_numbers_and_signs_are_no_letters(rows):
    docs = rows("text string, lang string", [(t, "en") for t in texts("en", 5, "en")] + [(t, "de") for t in ("½", "²", "①", "Ⅷ 12", "_")])
    assert [r["language"]["lang_pred"] for r in language.identify_languages(docs, docs).collect()] == ["en"] * 5 + ["und"] * 5


def test_learns_the_most_common_languages(rows):
    docs = rows("text string, lang string", [(t, k) for k, n in (("en", 9), ("de", 8), ("fr", 7), ("es", 2)) for t in texts(k, n, k)])
    model = language.fit(docs, most_languages=3)
    assert {c for own in model.languages.values() for c in own.classes} == {"en", "de", "fr"}
