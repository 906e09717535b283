"""Column -> Column expressions, all built from Spark's own functions."""

from chartflow.functions.text import (
    answer_text,
    drop_currency_symbol,
    parse_amount,
    parse_money,
    parse_percent,
    parse_rating,
    plain_decimal,
    strip_phrase,
    url_segment,
)

__all__ = [
    "answer_text",
    "drop_currency_symbol",
    "parse_amount",
    "parse_money",
    "parse_percent",
    "parse_rating",
    "plain_decimal",
    "strip_phrase",
    "url_segment",
]
