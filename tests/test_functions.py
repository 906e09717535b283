import pytest
from pyspark.sql import functions as F

from chartflow.functions import text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,expected",
    [("1,234,567", 1234567.0), (None, 0.0), ("", None), ("n/a", None), (" 12 ", 12.0), ("-3.5", -3.5),
     ("1e5", None), ("NaN", None), ("Infinity", None), ("1d", None), ("1_000", None)],
)
def test_parse_amount(spark, value, expected):
    assert one(spark, text.parse_amount, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("+12.5%", 12.5), ("-40%", -40.0), ("-", 0.0), (None, 0.0), ("+1,234.5%", None), ("<0.1%", None), ("5", 5.0)],
)
def test_parse_percent(spark, value, expected):
    assert one(spark, text.parse_percent, value) == expected


def test_parse_percent_lenient(spark):
    assert one(spark, lambda c: text.parse_percent(c, lenient=True), "+1,234.5%") == 1234.5
    assert one(spark, lambda c: text.parse_percent(c, lenient=True), "<0.1%") == 0.1


@pytest.mark.parametrize(
    "value,expected",
    [("7.5", 7.5), ("7.5 out of 10", 7.51), ("8 out of 10", 810.0), ("null", None), ("Vol. 3 7.9", None),
     ("7.3/10", 7.31), (None, None), (".", None)],
)
def test_parse_rating(spark, value, expected):
    got = one(spark, text.parse_rating, value)
    assert (got is None and expected is None) or got == pytest.approx(expected, rel=1e-6)


def test_parse_rating_is_float(spark):
    df = spark.createDataFrame([("7.1",)], "v string").select(text.parse_rating("v").alias("r"))
    assert df.schema["r"].dataType.simpleString() == "float"


def test_parse_rating_lenient(spark):
    assert one(spark, lambda c: text.parse_rating(c, lenient=True), "7.5 out of 10") == 7.5


@pytest.mark.parametrize(
    "value,expected",
    [("$145 million", 145000000.0), ("$1.1 million", 1100000.023841858), ("$1.4 billion", 1.399999976158142),
     ("$2,500,000", 2.0), ("$5 Million", 5.0), ("null", None), (None, None)],
)
def test_parse_money(spark, value, expected):
    got = one(spark, text.parse_money, value)
    assert (got is None and expected is None) or got == pytest.approx(expected, rel=1e-12)


def test_parse_money_lenient(spark):
    def f(c):
        return text.parse_money(c, lenient=True)

    assert one(spark, f, "$2,500,000") == 2500000.0
    assert one(spark, f, "$1.4 billion") == 1.4e9
    assert one(spark, f, "€8.5 Million") == 8.5e6


def test_strip_phrase(spark):
    assert one(spark, text.strip_phrase, "Its Me, Margaret?Drama") == "Drama"
    assert one(spark, text.strip_phrase, "Its Me, Margaret") == ""
    assert one(spark, text.strip_phrase, None) is None
    assert one(spark, text.strip_phrase, "its me, margaret.") == "its me, margaret."


def test_answer_text(spark):
    assert one(spark, text.answer_text, "Who directed it?Pat O'Neil & Co") == "Pat ONeil & Co"
    assert one(spark, text.answer_text, "no question") == "no question"
    assert one(spark, text.answer_text, "a?b?c") == "b?c"
    assert one(spark, text.answer_text, "line\none?x") == "x"
    assert one(spark, text.answer_text, None) is None


def test_drop_currency_symbol(spark):
    assert one(spark, text.drop_currency_symbol, "$1,234") == "1,234"
    assert one(spark, text.drop_currency_symbol, "€5") == "5"
    assert one(spark, text.drop_currency_symbol, "$") == ""
    assert one(spark, text.drop_currency_symbol, "-") == ""


def test_url_segment(spark):
    assert one(spark, text.url_segment, "https://titles.example.com/title/tt0000001/?ref=x") == "tt0000001"
    assert one(spark, text.url_segment, "https://a/b/c/") == "c"
    assert one(spark, text.url_segment, "https://a/b") is None
