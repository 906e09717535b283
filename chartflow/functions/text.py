"""Parsing of the scraped text columns into typed values.

Every function maps a Column to a Column with Spark built-ins only, so the
expressions stay inside whole-stage code generation and never call Python.
Bad text gives NULL rather than an error, independent of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), surrounded by optional white space. Exponents, hex, "NaN",
# "Infinity", type suffixes and digit separators are not numbers here.
_PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Default phrase whose presence marks a polluted detail row.
DEFAULT_PHRASE = "Its Me, Margaret."
# Default regular expression scrubbed from genre text.
DEFAULT_GENRE_PATTERN = "Its Me, Margaret.?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str, dtype: str = "double") -> Column:
    """Read text as a plain decimal number of ``dtype``; anything else is NULL."""
    number = F.regexp_extract(_col(c), _PLAIN_DECIMAL, 1)
    return F.when(number != "", number.cast(dtype))


def parse_amount(c: Column | str) -> Column:
    """Revenue text to double: NULL gives 0, commas are removed, bad text is NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0.0)).otherwise(plain_decimal(F.regexp_replace(c, ",", "")))


def parse_percent(c: Column | str, lenient: bool = False) -> Column:
    """Percent-change text to double, not divided by 100.

    NULL or exactly ``-`` gives 0; otherwise every ``%`` is removed and the
    rest read as a plain decimal. Commas and ``<`` make the value NULL unless
    ``lenient`` is set, which strips them first.
    """
    c = _col(c)
    body = F.regexp_replace(c, "%", "")
    if lenient:
        body = F.regexp_replace(body, "[,<>]", "")
    return F.when(c.isNull() | (c == "-"), F.lit(0.0)).otherwise(plain_decimal(body))


def parse_rating(c: Column | str, lenient: bool = False) -> Column:
    """Rating text to a 32-bit float.

    Default: every character but ASCII digits and ``.`` is deleted and the
    rest read as a float, so ``7.3/10`` gives 7.31 and ``7 out of 10`` gives
    710. No digit, or more than one dot left, gives NULL. ``lenient`` reads
    the first number instead (``7.3/10`` gives 7.3).
    """
    c = _col(c)
    if lenient:
        first = F.regexp_extract(c, r"([0-9]+(?:\.[0-9]+)?)", 1)
        return F.when(first != "", first.cast("float"))
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    valid = kept.rlike(r"^[0-9]*\.?[0-9]*$") & kept.rlike("[0-9]")
    return F.when(valid, kept.cast("float"))


def parse_money(c: Column | str, lenient: bool = False) -> Column:
    """Budget or gross text to double.

    Default: the first run of ASCII digits, optionally followed by ``.`` and
    digits, read as a 32-bit float, widened, and multiplied by 1,000,000
    when the text contains lower-case ``million``. Commas end the number and
    ``billion`` does not scale. ``lenient`` drops thousands commas, reads in
    double precision and scales by million or billion in any case.
    """
    c = _col(c)
    if lenient:
        text = F.regexp_replace(c, r"(?<=[0-9]),(?=[0-9]{3})", "")
        first = F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?)", 1)
        lower = F.lower(text)
        scale = (
            F.when(lower.contains("billion"), F.lit(1e9))
            .when(lower.contains("million"), F.lit(1e6))
            .otherwise(F.lit(1.0))
        )
        return F.when(first != "", first.cast("double") * scale)
    first = F.regexp_extract(c, r"([0-9]+(?:\.[0-9]+)?)", 1)
    value = first.cast("float").cast("double")
    scale = F.when(c.contains("million"), F.lit(1000000.0)).otherwise(F.lit(1.0))
    return F.when(first != "", value * scale)


def strip_phrase(c: Column | str, pattern: str = DEFAULT_GENRE_PATTERN) -> Column:
    """Delete every non-overlapping match of a regular expression."""
    return F.regexp_replace(_col(c), pattern, "")


def answer_text(c: Column | str) -> Column:
    """FAQ answer: the text after the first ``?`` (all of it if none), apostrophes removed."""
    after = F.regexp_replace(_col(c), r"^[^?]*\?", "")
    return F.translate(after, "'", "")


def drop_currency_symbol(c: Column | str) -> Column:
    """Drop the first character, whatever it is; one character gives ''."""
    return F.substr(_col(c), F.lit(2))


def url_segment(c: Column | str, n: int = 5) -> Column:
    """The n-th '/'-separated piece of a link (1-based), NULL if there are fewer."""
    return F.get(F.split(_col(c), "/", -1), n - 1)
