"""Analysis queries over the stored tables, and the whole run from crawl to report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartflow.jobs.core import silver_details, silver_facts
from chartflow.jobs.loads import chart_date_span, seeded_warehouse
from chartflow.operators import analysis, forecast, misread, refetches
from chartflow.plans import daily, landing, pipeline
from chartflow.sources.tables import load
from chartflow.sources.warehouse import Warehouse


def revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's chart revenue can reach the weekly report, and where the rest is lost."""
    return analysis.revenue_coverage(load(spark, data_dir, "movie_revenue"), load(spark, data_dir, "movies_detail"))


def genre_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's revenue and share of the chart per week."""
    return analysis.genre_revenue_share(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def title_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each title's details."""
    return analysis.title_detail_history(load(spark, data_dir, "chart_batches"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart facts on which pages, batches and the landing table disagree."""
    tables = (load(spark, data_dir, name) for name in ("crawl_pages", "chart_batches", "movie_revenue"))
    return analysis.source_reconciliation(*tables)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted title's expected revenue on the seven days after the newest facts."""
    return forecast.revenue_forecast(silver_facts(spark, data_dir))


def misread_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing facts whose revenue probably lost its first digit, with the likely amount."""
    return misread.misread_revenue(load(spark, data_dir, "movie_revenue"))


def refetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often fetching a page again brought new content, by kind of page and days since the fetch before."""
    return refetches.refetch_yield(load(spark, data_dir, "crawl_pages"))


def landed_crawl(spark: SparkSession, data_dir: str, purpose: str, report: bool = False) -> Warehouse:
    """A new warehouse with all batches landed, then every fetched chart date that was still missing."""
    wh = seeded_warehouse(spark, data_dir, purpose, report)
    landing.load_batches(wh, load(spark, data_dir, "chart_batches"))
    pages = load(spark, data_dir, "crawl_pages")
    start, end = chart_date_span(pages)
    if start is not None:
        daily.backfill(wh, pages, start, end)
    return wh


def crawl_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all batches and every fetched chart date still missing, then run landing to gold; the appended report rows."""
    rows, _ = pipeline.landing_to_gold(landed_crawl(spark, data_dir, "crawl_to_report", report=True))
    return rows


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report rows that late and corrected chart figures change; the restated report becomes a table of its own."""
    wh = landed_crawl(spark, data_dir, "report_restatement")
    sources = (load(spark, data_dir, name) for name in ("crawl_pages", "chart_batches", "movie_revenue"))
    return pipeline.restate_report(wh, analysis.latest_facts(*sources))
