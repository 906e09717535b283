"""Landing revenue that lost its first digit.

Loads drop the first character of a money cell as its currency symbol. Where a
page lacks the symbol, that character is the amount's first digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions.text import parse_amount

CLOSE = 0.05  # changes are rounded to a tenth of a per cent
LEAST_FACTOR = 0.05  # below it that rounding is too coarse to go by
LOWER_RANKS = 3


def change_factor(text: str) -> Column:
    """What a percent change multiplies an amount by; NULL where there is none to go by."""
    number = F.regexp_extract(text, r"^([+-]?[0-9,]+(?:\.[0-9]+)?)%$", 1)
    factor = 1 + F.regexp_replace(number, ",", "").try_cast("double") / 100
    return F.when(factor >= LEAST_FACTOR, factor)


def misread_revenue(facts: DataFrame) -> DataFrame:
    """Landing facts whose revenue probably lacks its first digit, with the amount it probably was.

    A day's chart falls from rank to rank, and each fact says how it changed
    against the day and the week before. An amount is misread if a digit in
    front of it brings it to what the title's facts a day or a week away
    imply, or if it lies below that of a lower rank. A lost digit only makes
    amounts smaller, so the largest of several estimates is taken.
    """
    digits = F.length(F.regexp_replace(F.regexp_extract("revenue", r"^\s*([0-9,]*)", 1), ",", ""))
    amount = parse_amount("revenue")
    rows = facts.where(F.col("revenue").isNotNull()).select(
        "crawled_date", "id", "rank", amount.alias("revenue"), F.pow(F.lit(10.0), digits).alias("unit"),
        change_factor("gross_change_per_day").alias("day"), change_factor("gross_change_per_week").alias("week"),
    ).where("revenue >= 0")

    # One row per title and calendar day.
    by_day = Window.partitionBy("id").orderBy(F.unix_date("crawled_date"))
    away = lambda value, days: F.max(value).over(by_day.rangeBetween(days, days))
    implied = F.greatest(
        *(away(F.col("revenue"), -n) * F.col(c) for c, n in (("day", 1), ("week", 7))),
        *(away(F.col("revenue") / F.col(c), n) for c, n in (("day", 1), ("week", 7))),
    )
    lower = rows.select("crawled_date", F.explode(F.sequence(F.col("rank") - LOWER_RANKS, F.col("rank") - 1)).alias("rank"), "revenue")
    lower = lower.groupBy("crawled_date", "rank").agg(F.max("revenue").alias("lower"))
    rows = rows.withColumn("implied", implied).join(lower, ["crawled_date", "rank"], "left")

    with_digit = lambda digit: F.col("revenue") + F.col("unit") * F.least(F.greatest(digit, F.lit(1)), F.lit(9))
    close = lambda value: F.abs(value - F.col("implied")) <= CLOSE * F.col("implied")
    from_changes = with_digit(F.round((F.col("implied") - F.col("revenue")) / F.col("unit")))
    from_ranks = with_digit(F.ceil((F.col("lower") - F.col("revenue")) / F.col("unit")))
    expected = F.when(close(from_changes), from_changes).when((F.col("lower") > F.col("revenue")) & ~F.coalesce(close(F.col("revenue")), F.lit(False)), from_ranks)
    return rows.withColumn("expected_revenue", expected).where("expected_revenue IS NOT NULL").select("crawled_date", "id", "revenue", "expected_revenue")
