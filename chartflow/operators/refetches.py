"""Whether fetching pages again was worth it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.operators import extraction as X


def fetched_content(fetches: DataFrame) -> DataFrame:
    """A hash of all that the loads read from each fetch (``fetch_id, content``); fetches without any are absent.

    Runs of white space count as one space, and the tracking query of release links is left out.
    """
    plain = lambda c: F.regexp_replace(c, r"(?U)\s+", " ")
    of_kind = lambda kind: fetches.where(F.col("kind") == kind)
    rows = X.loadable_cells(X.chart_page_rows(of_kind("chart")), "fetch_id").withColumn("release_link", F.regexp_replace("release_link", r"(?s)\?.*$", ""))
    cells = [F.col("row_no"), *(plain(c) for c in ("rank", "revenue", "release_link", "gross_change_per_day", "gross_change_per_week"))]
    charts = rows.groupBy("fetch_id").agg(F.bit_xor(F.xxhash64(*cells)).alias("content"))
    releases = X.release_title_ids(of_kind("release")).where("id IS NOT NULL").select("fetch_id", F.xxhash64(plain("id")).alias("content"))
    details = X.faq_page_details(of_kind("faq"))
    faqs = details.select("fetch_id", F.xxhash64(*(plain(c) for c in X.DETAIL_COLUMNS)).alias("content"))
    return charts.unionByName(releases).unionByName(faqs)


def refetch_yield(pages: DataFrame, chart_host: str = X.CHART_HOST, title_host: str = X.TITLE_HOST) -> DataFrame:
    """Refetches by ``kind`` of page and ``days`` since the fetch before, and how many of them brought new content.

    Only successful fetches count. Fetches of one URL are compared within each
    day first, then from day to day, so a page polled without end doesn't
    gather in one task.
    """
    kind = X.page_kind(chart_host, title_host)
    fetches = pages.where(X.successful(pages)).select("url", "fetch_id", "fetched_at", kind.alias("kind"), "html")
    known = fetches.drop("html").join(fetched_content(fetches), "fetch_id", "left").withColumn("day", F.to_date("fetched_at"))

    fetch = F.struct("fetched_at", "fetch_id", "content")
    changed = lambda a, b: F.count_if(~a.eqNullSafe(b)).alias("changed")
    counted = F.count("*").alias("refetches")

    def before(column: Column, *keys: str) -> Column:
        order = ("fetched_at", "fetch_id") if "day" in keys else ("day",)
        return F.lag(column).over(Window.partitionBy(*keys).orderBy(*order))

    same_day = known.withColumn("before", before(F.struct("content"), "url", "day")).where("before IS NOT NULL")
    same_day = same_day.groupBy("kind", F.lit(0).alias("days")).agg(counted, changed(F.col("content"), F.col("before.content")))
    # One row per URL and calendar day.
    daily = known.groupBy("url", "kind", "day").agg(F.min(fetch).alias("first"), F.max(fetch).alias("last"))
    next_day = daily.withColumns({"before": before(F.col("last"), "url"), "day_before": before(F.col("day"), "url")}).where("before IS NOT NULL")
    next_day = next_day.groupBy("kind", F.date_diff("day", "day_before").alias("days")).agg(counted, changed(F.col("first.content"), F.col("before.content")))
    return same_day.unionByName(next_day).select("kind", "days", "refetches", "changed")
