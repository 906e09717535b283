"""Typing and filtering of landing tables into the silver zone.

Both cleaners are row-local (projections and filters only), so they add no
shuffle and fuse into the scan's whole-stage code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions.text import (
    DEFAULT_GENRE_PATTERN,
    DEFAULT_PHRASE,
    parse_amount,
    parse_money,
    parse_percent,
    parse_rating,
    strip_phrase,
)


def type_facts(facts: DataFrame, lenient: bool = False) -> DataFrame:
    """Landing facts with revenue and both percent changes typed as doubles."""
    return facts.withColumns(
        {
            "revenue": parse_amount("revenue"),
            "gross_change_per_day": parse_percent("gross_change_per_day", lenient),
            "gross_change_per_week": parse_percent("gross_change_per_week", lenient),
        }
    )


def type_details(details: DataFrame, lenient: bool = False) -> DataFrame:
    """Landing details with rating as float and budget and gross as doubles."""
    return details.withColumns(
        {
            "rating": parse_rating("rating", lenient),
            "budget": parse_money("budget", lenient),
            "worldwide_gross": parse_money("worldwide_gross", lenient),
        }
    )


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows holding a NULL (or NaN) in any column."""
    return df.na.drop(how="any")


def drop_sparse_rows(df: DataFrame, max_missing: int = 2) -> DataFrame:
    """Drop rows with more than ``max_missing`` NULL or NaN values."""
    return df.na.drop(thresh=max(len(df.columns) - max_missing, 0))


def _contains_any(df: DataFrame, phrase: str) -> Column:
    hits = [F.col(c).cast("string").contains(phrase) for c in df.columns]
    return reduce(lambda a, b: a | b, hits)


def drop_rows_containing(df: DataFrame, phrase: str = DEFAULT_PHRASE, keep_nulls: bool = False) -> DataFrame:
    """Drop rows where any column, read as text, contains ``phrase`` (case-sensitive).

    By default a row with a NULL in any column is dropped too, since the
    test ``NOT (a OR b ...)`` is never true when a column is NULL.
    ``keep_nulls`` treats a NULL column as not containing the phrase.
    """
    if keep_nulls:
        hits = [F.coalesce(F.col(c).cast("string").contains(phrase), F.lit(False)) for c in df.columns]
        return df.where(~reduce(lambda a, b: a | b, hits))
    return df.where(~_contains_any(df, phrase))


def clean_revenue(facts: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver facts: type the three text measures, then drop incomplete rows."""
    return drop_null_rows(type_facts(facts, lenient))


def clean_details(
    details: DataFrame,
    phrase: str = DEFAULT_PHRASE,
    genre_pattern: str = DEFAULT_GENRE_PATTERN,
    max_missing: int = 2,
    lenient: bool = False,
    keep_nulls: bool = False,
) -> DataFrame:
    """Silver details: type rating and money, drop polluted and sparse rows, scrub genre."""
    typed = type_details(details, lenient)
    kept = drop_sparse_rows(drop_rows_containing(typed, phrase, keep_nulls), max_missing)
    return kept.withColumn("genre", strip_phrase("genre", genre_pattern))
