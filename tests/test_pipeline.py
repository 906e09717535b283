import datetime as dt

from pyspark.sql import functions as F

from chartflow import schemas
from chartflow.operators import cleaning
from chartflow.plans import pipeline
from chartflow.sources.warehouse import Warehouse
from tests.helpers import d, rows_set
from tests.test_report import HAND_FACTS


def raw_facts(spark, rows):
    text = [(i, r, f"{v:,.0f}", "-", f"{w}%", d(t)) for i, r, v, _, w, t in rows]
    return spark.createDataFrame(text, schemas.RAW_FACTS)


def raw_details(spark, ids):
    rows = [(i, f"title {i}", "90 minutes", "7.5", "Pat", "$5 million", "$9 million", "Drama", d("2023-10-01")) for i in ids]
    return spark.createDataFrame(rows, schemas.RAW_DETAILS)


def test_bronze_marker_skips_late_rows(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.bronze_facts.append(spark.createDataFrame([("x", 1, "1", "-", "-", d("2023-10-07"))], schemas.RAW_FACTS))
    landing = spark.createDataFrame(
        [(i, 1, "1", "-", "-", d(t)) for i, t in [("a", "2023-10-06"), ("b", "2023-10-07"), ("c", "2023-10-08")]],
        schemas.RAW_FACTS,
    )
    counts = pipeline.bronze_ingest(wh, landing, raw_details(spark, "a"))
    assert counts["bronze_facts_appended"] == 1
    assert sorted(r.id for r in wh.bronze_facts.read().collect()) == ["c", "x"]
    assert [r.id for r in wh.bronze_details.read().collect()] == ["a"]


def test_landing_to_gold_twice(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.create_tables()
    wh.seed_landing(raw_facts(spark, HAND_FACTS), raw_details(spark, "ABCD"))
    rows, counts = pipeline.landing_to_gold(wh)
    got = sorted((r.id, r.week, r.rank_change, r.weekly_gross_revenue) for r in rows.collect())
    assert got == [("A", 1, 3, 700.0), ("C", 1, -2, 50.0)]
    assert counts["bronze_facts_appended"] == len(HAND_FACTS)
    again, counts2 = pipeline.landing_to_gold(wh)
    assert again.count() == 0 and counts2["bronze_facts_appended"] == 0
    assert wh.report.read().count() == 2


def test_incremental_report_empty_writes_nothing(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.create_tables()
    facts = cleaning.clean_revenue(raw_facts(spark, HAND_FACTS))
    details = cleaning.clean_details(raw_details(spark, "ABCD"))
    first = pipeline.incremental_report(wh, facts, details)
    files = sorted(wh.report.read().inputFiles())
    assert first.count() == 2
    assert pipeline.incremental_report(wh, facts, details).count() == 0
    assert sorted(wh.report.read().inputFiles()) == files


def test_replay_runs_are_successive(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.seed_report(spark.createDataFrame([("Z", "z", 4, 0, 1.0, 1.0, 1.0, d("2023-09-26"))], schemas.REPORT))
    facts = cleaning.clean_revenue(raw_facts(spark, HAND_FACTS))
    details = cleaning.clean_details(raw_details(spark, "ABCD"))
    out = pipeline.replay_weekly_runs(wh, facts, details)
    # Run 1 on 10-03 sees 09-30..10-02; run 2 on 10-10 sees up to 10-09; run 3 on 10-17 sees the rest.
    first = pipeline.report_increment(
        facts.where(F.col("crawled_date") < F.lit(d("2023-10-03"))), details,
        spark.createDataFrame([("Z", "z", 4, 0, 1.0, 1.0, 1.0, d("2023-09-26"))], schemas.REPORT))
    assert rows_set(out.where("week = 5")) == rows_set(first)
    weeks = sorted({r.week for r in out.collect()})
    assert weeks == list(range(5, 5 + len(weeks)))


def test_silver_refresh_only_new_dates(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    landing = raw_facts(spark, HAND_FACTS)
    old = spark.createDataFrame([("A", 9, 1.0, 0.0, 0.0, d("2023-10-01"))], schemas.SILVER_FACTS)
    wh.silver_facts.append(old)
    since = dt.date(2023, 10, 4)
    out = rows_set(pipeline.silver_incremental_refresh(wh, landing, since))
    assert out == rows_set(cleaning.clean_revenue(landing).where(F.col("crawled_date") > F.lit(since)))
    assert rows_set(wh.silver_facts.read().where("crawled_date = DATE'2023-10-01'")) == rows_set(old)
    again = pipeline.silver_incremental_refresh(wh, landing, since)
    assert rows_set(again) == out
