"""Writes that fail or run again, tables stored as folders, and markup that few pages have."""

import datetime as dt
import os
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartflow import schemas
from chartflow.jobs import core, loads
from chartflow.operators import extraction, report, serving
from chartflow.operators.html_fields import parse
from chartflow.plans import daily, pipeline
from chartflow.sources.store import RebuiltTable
from chartflow.sources.warehouse import Warehouse
from tests.helpers import details_df, facts_df, rows_set
from tests.test_extraction import CHART, TITLES, chart_page, chart_row, faq_page, pages, release_page  # a made-up crawl and its parts
from tests.test_plans import executed

DAY = dt.date(2023, 10, 1)
assert pages is not None


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", ["stream_ingest", "stream_daily_totals"])
def test_streams_read_tables_stored_as_folders(spark, work_dir, data_dir, name):
    for table in ("chart_batches", "movie_revenue", "movies_detail"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(3).write.parquet(f"{work_dir}/{table}.parquet")
    query = getattr(loads, name)
    of_file = rows_set(query(spark, data_dir))
    assert of_file and rows_set(query(spark, work_dir)) == of_file


def test_unknown_declarations_are_skipped():
    root = parse("<table><tr><td>1</td></tr><![foo bar]><tr><td>2</td></tr><![CDATA[x]]></table>")
    assert [td.text() for td in root.find_all("td")] == ["1", "2"]


IMAGES = [
    "<img alt=Schindler's>",
    "<img alt=5'10\">",
    "<img alt='it's'>",
    '<img alt="5" tall">',
    '<img alt="a > b" src=\'>\'>',
    '<img src=x?a="b>',
    "<img/alt='x>y'/>",
    '<IMG src="https://img.example.net/a.jpg?sig=1&e=2" alt="" hidden width=5 />',
]


@pytest.mark.parametrize("image", IMAGES)
def test_images_hide_no_text_of_their_page(spark, image):
    chart, release, faq = f"{CHART}/date/2023-11-18/?page=1", f"{CHART}/release/rl1/", f"{TITLES}/title/tt1/faq/"
    row = chart_row("1", "$5", "rl1", "-", "+1%").replace("</td>", f"{image}</td>")
    body = {
        chart: chart_page([row, chart_row("2", "$6", "rl2's", "-", "-")]),
        release: release_page("tt0000001").replace("<h1>", f"{image}<h1>"),
        faq: faq_page("It", {"genre": (f"Genre?{image}", "Drama"), "budget": ("What's the budget?", '$5 "million"')}),
    }
    fetches = [(i, url, dt.datetime(2023, 11, 20), 200, html) for i, (url, html) in enumerate(body.items())]
    pages = spark.createDataFrame(fetches, schemas.CRAWL_PAGES)
    assert sorted((r["rank"], r["revenue"]) for r in extraction.extract_chart_rows(pages).collect()) == [("1", "5"), ("2", "6")]
    assert [r["id"] for r in extraction.extract_title_id(pages).collect()] == ["tt0000001"]
    details = extraction.extract_title_details(pages).first()
    assert (details["title"], details["genre"], details["budget"]) == ("It", "Drama", '$5 "million"')


def test_plain_images_are_dropped_before_parsing(spark):
    page = spark.createDataFrame([(f"<td>{IMAGES[-1]}$5<img src=x></td><image>",)], "html string")
    assert page.select(extraction.slim_html("html")).first()[0] == "<td>$5</td><image>"


def test_failed_rebuild_leaves_the_table_readable(spark, work_dir):
    table = RebuiltTable(spark, f"{work_dir}/facts", schemas.SILVER_FACTS, "crawled_date", required="id")
    rows = facts_df(spark, [("a", 1, 5.0, 0.0, 0.0, "2023-10-01"), ("b", 2, 6.0, 0.0, 0.0, "2023-10-02")])
    table.overwrite(rows)
    with pytest.raises(PySparkException):
        table.overwrite(rows.withColumn("id", F.when(F.col("id") == "b", F.raise_error(F.lit("made to fail"))).otherwise("x")))
    assert rows_set(table.read()) == rows_set(rows)
    table.overwrite(table.read().where("id = 'a'"))
    table.append(rows.where("id = 'b'"))
    assert rows_set(table.read()) == rows_set(rows)


def test_silver_refresh_clears_dates_without_clean_rows(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    landed = lambda revenue: spark.createDataFrame(
        [("a", 1, "5", "-", "-", DAY), ("a", 1, "5", "-", revenue, DAY + dt.timedelta(1)), ("a", 1, "7", "-", "-", DAY + dt.timedelta(2))],
        schemas.RAW_FACTS,
    )
    assert pipeline.silver_incremental_refresh(wh, landed("-"), None).count() == 3
    after = pipeline.silver_incremental_refresh(wh, landed("unreadable"), DAY)
    assert [r.crawled_date for r in after.collect()] == [DAY + dt.timedelta(2)]
    assert wh.silver_facts.read().count() == 2
    assert pipeline.silver_incremental_refresh(wh, landed("-"), DAY).count() == 2


def test_silver_refresh_writes_no_other_date(spark, work_dir):
    wh, later = Warehouse(spark, work_dir), DAY + dt.timedelta(1)
    landed = lambda revenue: spark.createDataFrame([("a", 1, "5", "-", "-", DAY), ("a", 1, revenue, "-", "-", later)], schemas.RAW_FACTS)
    pipeline.silver_incremental_refresh(wh, landed("5"), None)
    files = lambda: {r[0] for r in wh.silver_facts.read().where(F.col("crawled_date") == DAY).select(F.input_file_name()).collect()}
    before = files()
    pipeline.silver_incremental_refresh(wh, landed("unreadable"), DAY)
    assert files() == before and wh.silver_facts.read().count() == 1


def test_no_rank_window_without_details(spark):
    facts, none = facts_df(spark, [("a", 1, 5.0, 0.0, 0.0, "2023-10-01")]), details_df(spark, [])
    for query in (report.window_start, report.start_row_lookup, report.rank_change):
        assert query(facts, none).count() == 0


def test_reruns_add_no_rejects(spark, work_dir, pages):
    wh = Warehouse(spark, work_dir)
    wh.create_tables()
    daily.daily_load(wh, pages, dt.date(2023, 11, 18))
    rejects = rows_set(wh.quarantine.read())
    daily.daily_load(wh, pages, dt.date(2023, 11, 18))
    assert rejects and rows_set(wh.quarantine.read()) == rejects


def test_report_reads_only_the_dates_that_matter(spark, data_dir):
    plan = executed(core.weekly_report(spark, data_dir))
    scans = [s for s in re.findall(r"PushedFilters: \[([^\]]*)\]", plan) if "rank" in plan and "crawled_date" in s]
    assert scans and all("GreaterThanOrEqual(crawled_date," in s for s in scans)


def test_rejects_parse_each_page_once(spark, data_dir):
    plan = executed(loads.chart_rejects(spark, data_dir)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bMapInPandas\b", plan)) == 2  # chart pages and release pages


def test_leaders_and_last_rows_need_no_sort(spark):
    facts = facts_df(spark, [("a", 1, 5.0, 0.0, 0.0, "2023-10-01"), ("a", 2, 6.0, 0.0, 0.0, "2023-10-02")])
    last = report.end_row_lookup(facts)
    assert "Sort" not in executed(last) and last.first()["rank"] == 2
    rows = spark.createDataFrame([("a", "A", 1, 2, 7.0, 5.0, 1.0, DAY), ("b", "B", 1, 2, 11.0, 6.0, 1.0, DAY)], schemas.REPORT)
    leaders = serving.headline_metrics(rows)
    assert not re.search(r"\bSort\b|Exchange hash", executed(leaders))
    assert {r.metric: r.id for r in leaders.collect()} == {"rating": "a", "weekly_gross_revenue": "b", "rank_change": "a", "gross_change_per_week": "a"}
