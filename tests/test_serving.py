import pytest

from chartflow import schemas
from chartflow.operators import serving
from tests.helpers import d, details_df, rows_set


@pytest.fixture()
def rep(spark):
    rows = [
        ("a", "Alpha", 1, 2, 810.0, 500.0, 10.0, d("2023-10-01")),
        ("b", "Beta", 1, -1, 7.5, 900.0, float("nan"), d("2023-10-01")),
        ("c", "Gamma", 1, 5, None, 900.0, -5.0, d("2023-10-01")),
        ("a", "Alpha", 2, 5, 6.0, None, 3.0, d("2023-10-08")),
        ("b", "Beta", 2, 0, 9.5, 100.0, 20.0, d("2023-10-08")),
    ]
    return spark.createDataFrame(rows, schemas.REPORT)


def test_period_filter(rep):
    assert rep.transform(lambda r: serving.period_filter(r, 2)).count() == 2
    assert serving.period_filter(rep, "ALL").count() == 5


def test_distinct_weeks(rep):
    assert [tuple(r) for r in serving.distinct_weeks(rep).orderBy("position").collect()] == [
        (1, "ALL"), (2, "1"), (3, "2")]


def test_top_n_rating_nulls_last(rep):
    out = [(r.position, r.id, r.week, r.value) for r in serving.top_n(rep, 1, "rating", "highest", 3).collect()]
    assert out == [(1, "a", 1, 810.0), (2, "b", 1, 7.5), (3, "c", 1, None)]
    low = [(r.id, r.value) for r in serving.top_n(rep, 1, "rating", "lowest", 3).collect()]
    assert low == [("b", 7.5), ("a", 810.0), ("c", None)]


def test_top_n_ties_and_all(rep):
    out = [(r.id, r.week) for r in serving.top_n(rep, "ALL", "weekly_gross_revenue", "highest", 10).collect()]
    assert out == [("b", 1), ("c", 1), ("a", 1), ("b", 2), ("a", 2)]
    with pytest.raises(ValueError):
        serving.top_n(rep, "ALL", "rating", "highest", 11)


def test_top_one_and_range(rep):
    assert tuple(serving.top_one(rep, "ALL", "rank_change", "highest").first()) == ("c", "Gamma", 1, 5.0)
    assert tuple(serving.top_one_in_range(rep, 1, "highest").first()) == ("b", "Beta", 1, 7.5)
    assert tuple(serving.top_one(rep, "ALL", "gross_change_per_week", "highest").first())[:2] == ("b", "Beta")
    assert serving.top_one(rep, 9, "rating", "highest").count() == 0


def test_headline_metrics(rep):
    out = {r.metric: (r.id, r.week, r.value) for r in serving.headline_metrics(rep, "ALL", "highest").collect()}
    assert out == {
        "rating": ("b", 2, 9.5),
        "weekly_gross_revenue": ("b", 1, 900.0),
        "rank_change": ("c", 1, 5.0),
        "gross_change_per_week": ("b", 2, 20.0),
    }
    low = {r.metric: (r.id, r.week) for r in serving.headline_metrics(rep, 1, "lowest").collect()}
    assert low == {"rating": ("b", 1), "weekly_gross_revenue": ("a", 1), "rank_change": ("b", 1),
                   "gross_change_per_week": ("c", 1)}


def test_metric_series(rep):
    long = serving.metric_series(rep, 2)
    assert long.count() == 8
    assert long.where("metric = 'weekly_gross_revenue' and id = 'a'").first().value is None


def test_ranking_labels(rep):
    top = serving.top_n(rep, 1, "weekly_gross_revenue", "highest", 2)
    assert [r.label for r in serving.ranking_labels(top, "weekly_gross_revenue").orderBy("position").collect()] == [
        "1. Beta - WEEKLY_GROSS_REVENUE: 900.00", "2. Gamma - WEEKLY_GROSS_REVENUE: 900.00"]
    rtop = serving.top_n(rep, 1, "rating", "highest", 1)
    assert serving.ranking_labels(rtop, "rating").first().label == "1. Alpha"
    gtop = serving.top_n(rep, 2, "weekly_gross_revenue", "highest", 1).withColumnRenamed("value", "value")
    assert serving.ranking_labels(gtop, "gross_change_per_week", headline=True).first().label.endswith("%")


def test_search(spark):
    rows = [
        ("tt0000001", "Drama Queen", "90", 7.51, "x", 1.0, 1.0, "Drama", d("2023-10-01")),
        ("tt0000002", "Éclair", "90", 6.0, "x", 1.0, 1.0, "Melodrama", d("2023-10-01")),
        ("tt0000003", None, "90", 5.0, "x", 1.0, 1.0, None, d("2023-10-01")),
    ]
    det = details_df(spark, rows)
    assert [r.id for r in serving.search_pattern(det, "genre", "^dr.ma").collect()] == ["tt0000001"]
    assert [r.id for r in serving.search_pattern(det, "title", "éCLAIR").collect()] == ["tt0000002"]
    assert serving.search_pattern(det, "title", "").count() == 3
    assert [r.id for r in serving.search_exact(det, "id", "tt0000001").collect()] == ["tt0000001"]
    assert [r.id for r in serving.search_exact(det, "rating", "7.51").collect()] == ["tt0000001"]
    assert serving.search_exact(det, "rating", "abc").count() == 0
    assert serving.search_exact(det, "id", "TT0000001").count() == 0
    assert rows_set(serving.search_exact(det, "id", "")) == rows_set(det)
