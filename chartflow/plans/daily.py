"""Daily loads from stored pages into the landing tables.

A load reads only the pages it needs: chart pages of the requested dates
(date prefix or a join with the small table of dates), then the release
pages those charts link to, then the FAQ pages of the inserted titles.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.operators import extraction as X
from chartflow.plans.landing import dimension_upsert, keyed_insert, quarantine
from chartflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _load_chart_pages(wh: Warehouse, pages: DataFrame, charts: DataFrame, chart_host: str, title_host: str) -> DataFrame:
    """Load the given chart pages' rows; returns the new fact rows (checkpointed)."""
    # Parse each chart page once: the rows feed both the release-page lookup and the classification.
    rows = X.chart_page_rows(X.latest_page_fetch(charts).select("url", "fetch_id", "html")).checkpoint(eager=True)
    release_ids = X.linked_release_ids(rows, pages, chart_host)
    classified = X.classify_chart_rows(rows, release_ids, chart_host).checkpoint(eager=True)
    rejects = classified.where(F.col("reason").isNotNull())
    source, item = F.lit("crawl_pages").alias("source"), F.concat_ws("#", "url", F.col("row_no").cast("string")).alias("item")
    quarantine(wh, rejects.select(source, item, "reason", F.col("chart_date").alias("load_date")))
    facts = X.loadable_facts(classified)
    new = keyed_insert(wh.landing_facts, facts, mode="skip", order=[])
    return new


def _upsert_new_titles(wh: Warehouse, pages: DataFrame, new_facts: DataFrame, title_host: str) -> None:
    ids = new_facts.select("id", "crawled_date")
    if ids.isEmpty():
        return
    details = X.details_for_ids(pages, ids, title_host)
    dimension_upsert(wh.landing_details, details, order=["crawled_date"])


def daily_load(
    wh: Warehouse,
    pages: DataFrame,
    day: dt.date | str,
    chart_host: str = X.CHART_HOST,
    title_host: str = X.TITLE_HOST,
) -> DataFrame:
    """Load one chart date: new fact rows by key, rejects quarantined, details upserted.

    Returns the landing facts of that date after the load.
    """
    day = dt.date.fromisoformat(str(day))
    charts = pages.where(F.col("url").startswith(f"{chart_host}/date/{day.isoformat()}/"))
    new = _load_chart_pages(wh, pages, charts, chart_host, title_host)
    _upsert_new_titles(wh, pages, new, title_host)
    return wh.landing_facts.read().where(F.col("crawled_date") == F.lit(day))


def dates_to_load(wh: Warehouse, start, end) -> DataFrame:
    """Dates in ``[start, end]`` with no landing facts yet (one row per date)."""
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    spark = wh.spark
    span = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("d"))
    loaded = wh.landing_facts.read().where(F.col("crawled_date").between(lo, hi)).select(F.col("crawled_date").alias("d"))
    return span.join(loaded.distinct(), "d", "left_anti")


def backfill(
    wh: Warehouse,
    pages: DataFrame,
    start,
    end,
    chart_host: str = X.CHART_HOST,
    title_host: str = X.TITLE_HOST,
) -> DataFrame:
    """Load every date in ``[start, end]`` that has no landing facts, all in one job.

    Returns the fact rows added. Loaded dates add nothing even if their pages
    changed; running it twice adds nothing the second time.
    """
    todo = dates_to_load(wh, start, end).checkpoint(eager=True)
    # One row per calendar day of the range: a bounded broadcast.
    charts = (
        pages.where(X.chart_url_filter(chart_host))
        .withColumn("d", X.chart_date_of("url"))
        .join(F.broadcast(todo), "d", "left_semi")
        .drop("d")
    )
    new = _load_chart_pages(wh, pages, charts, chart_host, title_host)
    _upsert_new_titles(wh, pages, new, title_host)
    facts = wh.landing_facts.read().where(F.col("crawled_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    added = facts.join(F.broadcast(todo.withColumnRenamed("d", "crawled_date")), "crawled_date", "left_semi")
    return added.select(*facts.columns)
