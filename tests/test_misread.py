import os

import pytest
from pyspark.sql import functions as F

from chartflow.functions.text import parse_amount
from chartflow.operators.misread import misread_revenue
from chartflow.sources.tables import load
from tests.helpers import facts_df


@pytest.fixture(scope="module")
def facts(spark):
    return load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "movie_revenue")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_finds_amounts_without_their_first_digit(facts, seed):
    """The text of one amount in a hundred is damaged for the test."""
    true = parse_amount("revenue")
    chosen = (F.pmod(F.xxhash64("id", "crawled_date", F.lit(seed)), F.lit(100)) == 0) & (true >= 10)
    rows = facts.withColumns({"true": true, "damaged": F.coalesce(chosen, F.lit(False))})
    damaged = rows.withColumn("revenue", F.when(F.col("damaged"), F.regexp_replace("revenue", "^[0-9],?", "")).otherwise(F.col("revenue")))
    found = misread_revenue(damaged.select(*facts.columns)).select("crawled_date", "id", "expected_revenue")
    right = F.abs(F.col("expected_revenue") / F.col("true") - 1) <= 0.25
    had, caught, valued, false, others = rows.join(found, ["crawled_date", "id"], "left").agg(
        F.count_if("damaged"),
        F.count_if(F.col("damaged") & F.col("expected_revenue").isNotNull()),
        F.count_if(F.col("damaged") & right),
        F.count_if(~F.col("damaged") & F.col("expected_revenue").isNotNull()),
        F.count_if(~F.col("damaged")),
    ).first()
    print(had, caught, valued, false, others)
    assert had > 20 and caught >= 0.95 * had and valued >= 0.95 * caught and false <= 0.002 * others


def test_clean_facts_are_left_alone(facts):
    assert misread_revenue(facts).count() == 0


def test_estimates_by_change_and_by_rank(spark):
    rows = [
        ("a", 1, "5,000", "-", "-", "2023-08-01"),
        ("a", 1, "500", "+10%", "-", "2023-08-02"),
        ("b", 2, "30", "-", "-", "2023-08-02"),  # was 930; the next rank has 900
        ("c", 3, "900", "-", None, "2023-08-02"),
        ("d", 4, None, "-", None, "2023-08-02"),
        ("e", 5, "unreadable", "x%", None, "2023-08-02"),
    ]
    got = {r.id: (r.revenue, r.expected_revenue) for r in misread_revenue(facts_df(spark, rows, raw=True)).collect()}
    assert got == {"a": (500.0, 5500.0), "b": (30.0, 930.0)}
