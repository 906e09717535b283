"""The revenue forecast on days it has not seen, and on hand cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chartflow.jobs import analysis, core
from chartflow.operators.forecast import revenue_forecast

DAY = dt.timedelta(1)


@pytest.mark.parametrize("weeks", [1, 2, 4])
def test_beats_repeating_last_week(spark, weeks):
    facts = core.silver_facts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).cache()
    cut = facts.agg(F.max("crawled_date")).first()[0] - 7 * weeks * DAY
    seen = {(r.id, r.crawled_date): r.revenue for r in facts.where(F.col("crawled_date") <= cut).orderBy("crawled_date").collect()}
    latest = {title: revenue for (title, _), revenue in seen.items()}
    forecast = {(r.id, r.forecast_date): r.forecast_revenue for r in revenue_forecast(facts.where(F.col("crawled_date") <= cut)).collect()}
    assert len({title for title, _ in forecast}) >= 50
    error = naive = 0.0
    for r in facts.where(F.col("crawled_date").between(cut + DAY, cut + 7 * DAY)).collect():
        if (r.id, r.crawled_date) in forecast:
            error += abs(forecast[r.id, r.crawled_date] - r.revenue)
            naive += abs(seen.get((r.id, r.crawled_date - 7 * DAY), latest[r.id]) - r.revenue)
    assert error <= 0.5 * naive


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_charted_title_has_seven_days(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    facts = core.silver_facts(spark, data_dir).collect()
    newest = max(r.crawled_date for r in facts)
    got = analysis.revenue_forecast(spark, data_dir).collect()
    charted = {r.id for r in facts if r.crawled_date > newest - 7 * DAY}
    assert sorted((r.id, r.forecast_date) for r in got) == sorted((title, newest + n * DAY) for title in charted for n in range(1, 8))
    assert all(0 <= r.forecast_revenue < float("inf") for r in got)


def test_steady_idle_and_no_titles(spark):
    start = dt.date(2023, 10, 1)
    rows = [(title, start + n * DAY, revenue) for n in range(20) for title, revenue in (("steady", 500.0), ("idle", 0.0))]
    facts = spark.createDataFrame(rows, "id string, crawled_date date, revenue double")
    got = {(r.id, round(r.forecast_revenue, 6)) for r in revenue_forecast(facts).collect()}
    assert got == {("steady", 500.0), ("idle", 0.0)}
    assert revenue_forecast(facts.limit(0)).count() == 0
