import pytest
from pyspark.sql import functions as F

from chartflow.operators import report
from chartflow.sources import zones
from tests.helpers import d, details_df, facts_df, rows_set, silver_detail

# Facts in 2023 as (id, rank, revenue, day change, week change, date).
HAND_FACTS = [
    ("A", 9, 1000.0, 0.0, 0.0, "2023-10-01"),
    ("A", 5, 100.0, 0.0, 0.0, "2023-10-03"),
    ("A", 4, 200.0, 0.0, 0.0, "2023-10-04"),
    ("A", 1, 400.0, 0.0, 12.5, "2023-10-10"),
    ("B", 2, 500.0, 0.0, 0.0, "2023-10-08"),
    ("B", 2, 300.0, 0.0, 0.0, "2023-10-10"),
    ("C", 1, 900.0, 0.0, 0.0, "2023-10-01"),
    ("C", 3, 50.0, 0.0, -40.0, "2023-10-05"),
    ("D", 2, 800.0, 0.0, 0.0, "2023-10-01"),
    ("D", 1, 700.0, 0.0, 0.0, "2023-10-02"),
    ("E", 1, 10.0, 0.0, 0.0, "2023-09-30"),
    ("E", 1, 10.0, 0.0, 0.0, "2023-10-11"),
]


@pytest.fixture()
def hand(spark):
    facts = facts_df(spark, HAND_FACTS)
    details = details_df(spark, [silver_detail(i, title=f"title {i}", rating=7.5) for i in "ABCD"])
    return facts, details


def test_weekly_report_hand_case(hand):
    facts, details = hand
    out = rows_set(report.weekly_report(facts, details))
    assert out == [
        ("A", "title A", 1, 3, 7.5, 700.0, 12.5, d("2023-10-10")),
        ("C", "title C", 1, -2, 7.5, 50.0, -40.0, d("2023-10-05")),
    ]


def test_weekly_report_after_marker(hand):
    facts, details = hand
    out = rows_set(report.weekly_report(zones.after_marker(facts, d("2023-10-07")), details, week=2))
    assert out == [("B", "title B", 2, 0, 7.5, 800.0, 0.0, d("2023-10-10"))]
    assert report.weekly_report(zones.after_marker(facts, d("2023-10-10")), details).count() == 0


def test_weekly_report_empty_increment(spark, hand):
    _, details = hand
    empty = facts_df(spark, [])
    assert report.weekly_report(empty, details).count() == 0


def test_first_seen_start_includes_mid_week_debut(hand):
    facts, details = hand
    ids = {r.id for r in report.weekly_report(facts, details, start="first_seen").collect()}
    assert "B" in ids


def test_report_pieces_agree_with_report(hand):
    facts, details = hand
    bounds = report.date_bounds(facts, details).first()
    assert (bounds.lo, bounds.hi) == (d("2023-10-01"), d("2023-10-10"))
    rev = dict(rows_set(report.revenue_by_title(facts, details)))
    assert rev == {"A": 700.0, "B": 800.0, "C": 50.0}
    ws = {r.id: (r.end_date, r.start_date) for r in report.window_start(facts, details).collect()}
    assert ws["A"] == (d("2023-10-10"), d("2023-10-04"))
    assert ws["C"] == (d("2023-10-05"), d("2023-10-01"))
    rc = {r.id: r.rank_change for r in report.rank_change(facts, details).collect()}
    assert rc["A"] == 3 and rc["C"] == -2 and "B" not in rc
    ends = {r.id: r.crawled_date for r in report.end_row_lookup(facts).collect()}
    assert ends["E"] == d("2023-10-11")


def test_weekly_history_matches_weekly_runs(hand):
    facts, details = hand
    hist = report.weekly_history(facts, details, first_day="2023-09-30")
    # Week 2 holds 2023-10-07 .. 2023-10-13; running the report on that week alone must agree.
    week2 = facts.where(F.col("crawled_date").between(F.lit(d("2023-10-07")), F.lit(d("2023-10-13"))))
    alone = report.weekly_report(week2, details, week=2)
    assert rows_set(hist.where("week = 2")) == rows_set(alone)


def test_report_does_not_depend_on_partitioning(hand):
    facts, details = hand
    a = rows_set(report.weekly_report(facts.repartition(5), details.repartition(3)))
    b = rows_set(report.weekly_report(facts.coalesce(1), details.coalesce(1)))
    assert a == b


def test_assembly_equals_fused_report(hand):
    facts, details = hand
    fused = report.weekly_report(facts, details, week=3)
    joined = report.report_projection(report.report_assembly(facts, details), 3)
    assert rows_set(joined) == rows_set(fused)


def test_assembly_equals_fused_report_on_tables(spark, data_root):
    import os

    from chartflow.operators import cleaning
    from chartflow.sources.tables import load

    data_dir = os.path.join(data_root, "sf0.1")
    facts = cleaning.clean_revenue(load(spark, data_dir, "movie_revenue"))
    details = cleaning.clean_details(load(spark, data_dir, "movies_detail"))
    fused = rows_set(report.weekly_report(facts, details))
    assert len(fused) > 0
    assert rows_set(report.report_projection(report.report_assembly(facts, details), 1)) == fused


def test_dominant_title(spark):
    import datetime as dt

    # Made-up chart: one title on every day for 400 days, a few others now and then.
    start = dt.date(2022, 1, 1)
    rows = [("HOT", 1 + (k % 5), float(1000 + k), 0.0, float(k % 7), start + dt.timedelta(days=k)) for k in range(400)]
    rows += [(f"T{k}", 2 + k % 3, float(k), 0.0, 0.0, start + dt.timedelta(days=k)) for k in range(380, 400, 2)]
    facts = facts_df(spark, rows)
    details = details_df(spark, [silver_detail("HOT")] + [silver_detail(f"T{k}") for k in range(380, 400, 4)])
    fused = rows_set(report.weekly_report(facts.repartition(7), details))
    joined = rows_set(report.report_projection(report.report_assembly(facts, details), 1))
    assert fused == joined
    hot = [r for r in fused if r[0] == "HOT"][0]
    assert hot[5] == float(sum(1000 + k for k in range(392, 400)))
    history = rows_set(report.weekly_history(facts.repartition(3), details))
    assert len([r for r in history if r[0] == "HOT"]) == len({(k // 7) for k in range(400)})
