from chartflow.operators import cleaning
from tests.helpers import d, rows_set

RAW = "id string, title string, duration string, rating string, director string, budget string, worldwide_gross string, genre string, crawled_date date"


def detail(i, **kw):
    base = dict(title="T", duration="90 minutes", rating="7.5", director="Pat", budget="$5 million",
                worldwide_gross="$9 million", genre="Drama", crawled_date=d("2023-10-01"))
    base.update(kw)
    return (i, base["title"], base["duration"], base["rating"], base["director"], base["budget"],
            base["worldwide_gross"], base["genre"], base["crawled_date"])


def test_clean_details_quirks(spark):
    rows = [
        detail("a"),
        detail("b", budget="null"),
        detail("c", director="null"),
        detail("d", genre="Its Me, Margaret.?Drama"),
        detail("e", genre="Its Me, Margaret?Drama"),
        detail("f", director=None),
    ]
    out = {r.id: r for r in cleaning.clean_details(spark.createDataFrame(rows, RAW)).collect()}
    assert set(out) == {"a", "c", "e"}
    assert out["e"].genre == "Drama"
    assert out["a"].budget == 5000000.0


def test_clean_details_keep_nulls(spark):
    rows = [detail("b", budget="null"), detail("g", budget="null", rating="null", worldwide_gross="null")]
    kept = cleaning.clean_details(spark.createDataFrame(rows, RAW), keep_nulls=True)
    assert {r.id for r in kept.collect()} == {"b"}


def test_drop_sparse_rows(spark):
    df = spark.createDataFrame(
        [("a", None, None, 1.0, "x", "y", "z", "w", "v"), ("b", None, None, None, "x", "y", "z", "w", "v")],
        "c1 string, c2 string, c3 string, c4 double, c5 string, c6 string, c7 string, c8 string, c9 string",
    )
    assert [r.c1 for r in cleaning.drop_sparse_rows(df).collect()] == ["a"]
    nan = spark.createDataFrame([("a", float("nan"), None, None)], "c1 string, c2 double, c3 string, c4 string")
    assert cleaning.drop_sparse_rows(nan, 2).count() == 0


def test_drop_null_rows_drops_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", None)], "id string, v double")
    assert rows_set(cleaning.drop_null_rows(df)) == [("a", 1.0)]


def test_clean_revenue(spark):
    raw = spark.createDataFrame(
        [("a", 1, "1,000", "+5%", "-", d("2023-10-01")), ("b", 2, "", "+5%", "-", d("2023-10-01")),
         ("c", None, "5", "-", "-", d("2023-10-01")), ("e", 3, None, "+1,234.5%", "-", d("2023-10-01")),
         ("f", 4, None, None, None, d("2023-10-02"))],
        "id string, rank int, revenue string, gross_change_per_day string, gross_change_per_week string, crawled_date date",
    )
    out = rows_set(cleaning.clean_revenue(raw))
    assert out == [("a", 1, 1000.0, 5.0, 0.0, d("2023-10-01")), ("f", 4, 0.0, 0.0, 0.0, d("2023-10-02"))]
