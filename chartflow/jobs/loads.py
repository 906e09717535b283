"""Queries over stored pages and batches, and the jobs that write zone tables.

Jobs that write work in a fresh warehouse folder under the session's shared
checkpoint root. They read the given landing facts in place and copy the
smaller tables they extend, so the given tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.functions.text import url_segment as url_segment_of
from chartflow.operators import batches as B
from chartflow.operators import cleaning, extraction as X
from chartflow.plans import daily, landing, pipeline
from chartflow.session import new_work_dir
from chartflow.sources import zones
from chartflow.sources.landing_scan import file_landing_scan
from chartflow.sources.tables import load, table_path
from chartflow.sources.warehouse import Warehouse
from chartflow.streaming import ingest


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "crawl_pages")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "chart_batches")


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


def seeded_warehouse(spark: SparkSession, data_dir: str, purpose: str, report: bool = False) -> Warehouse:
    """A new warehouse over the given landing facts, which are read in place, and a copy of the details."""
    wh = Warehouse(spark, new_work_dir(spark, purpose), stored_facts=load(spark, data_dir, "movie_revenue"))
    wh.landing_details.write(load(spark, data_dir, "movies_detail"))
    if report:
        wh.seed_report(load(spark, data_dir, "weekly_movie_report"))
    return wh


def chart_date_span(pages: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Oldest and newest chart date with a successful chart fetch.

    Dates come from the URLs; pages themselves are read only for the dates at
    either end, until one has a body.
    """
    charts = pages.where(X.chart_url_filter() & (F.col("status") == 200))
    found = charts.select(X.chart_date_of("url").alias("d")).where("d IS NOT NULL").distinct().collect()
    dates = sorted(r["d"] for r in found)  # one per calendar day

    def has_body(day: dt.date) -> bool:
        return not charts.where(F.col("url").startswith(f"{X.CHART_HOST}/date/{day}/") & F.col("html").isNotNull()).isEmpty()

    return next(filter(has_body, dates), None), next(filter(has_body, reversed(dates)), None)


# --- pages ----------------------------------------------------------------


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful fetch of every URL, with its number of attempts."""
    return X.latest_page_fetch(_pages(spark, data_dir))


def url_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifth '/'-separated piece of every distinct fetched URL."""
    urls = _pages(spark, data_dir).select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_segment_of("url").alias("segment"))


def extract_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable rows of the latest chart pages."""
    return X.extract_chart_rows(_pages(spark, data_dir))


def drop_currency_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money cells of the loadable chart rows without their first character."""
    return X.extract_chart_rows(_pages(spark, data_dir)).select("url", "row_no", "revenue")


def extract_title_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title id of every latest release page."""
    return X.extract_title_id(_pages(spark, data_dir))


def extract_title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and six answers of every latest FAQ page."""
    return X.extract_title_details(_pages(spark, data_dir))


def resolve_chart_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows with the title id of their release page."""
    return X.resolve_chart_ids(_pages(spark, data_dir))


def details_for_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One detail row per resolved chart row, dated by the chart."""
    return X.details_for_chart(_pages(spark, data_dir))


def chart_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows that cannot be loaded, with the first reason that applies."""
    return X.chart_rejects(_pages(spark, data_dir))


def chart_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart date: pages, rows, loadable rows and rejects by reason."""
    return X.chart_load_health(_pages(spark, data_dir))


def chart_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows whose revenue changed between a page's first and latest fetch."""
    return X.chart_revisions(_pages(spark, data_dir))


def _request_span(pages: DataFrame, facts: DataFrame):
    lo1, hi1 = chart_date_span(pages)
    lo2, hi2 = facts.agg(F.min("crawled_date"), F.max("crawled_date")).first()
    lows = [d for d in (lo1, lo2) if d is not None]
    highs = [d for d in (hi1, hi2) if d is not None]
    return (min(lows), max(highs)) if lows else (None, None)


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs needed to load every date from the oldest landed fact to the newest chart."""
    pages, facts = _pages(spark, data_dir), load(spark, data_dir, "movie_revenue")
    start, end = _request_span(pages, facts)
    return X.page_requests(pages, facts, start, end)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed URLs without a successful fetch, with attempts and last status."""
    pages, facts = _pages(spark, data_dir), load(spark, data_dir, "movie_revenue")
    start, end = _request_span(pages, facts)
    return X.crawl_coverage(X.page_requests(pages, facts, start, end), pages)


# --- batches --------------------------------------------------------------


def parse_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered revenue record as a typed row."""
    return B.parse_record_batches(_batches(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered fact keys already stored or carried more than once."""
    return B.key_conflicts(B.revenue_records(_batches(spark, data_dir)), load(spark, data_dir, "movie_revenue"))


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that arrived more than one day after their chart date."""
    return B.late_batches(_batches(spark, data_dir), 1)


def keyed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-mode insert of every delivered revenue record into a copy of the landing facts."""
    wh = seeded_warehouse(spark, data_dir, "keyed_insert")
    records = B.revenue_records(_batches(spark, data_dir))
    landing.keyed_insert(wh.landing_facts, records, mode="skip")
    return wh.landing_facts.read()


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of every delivered detail record into a copy of the landing details."""
    wh = seeded_warehouse(spark, data_dir, "dimension_upsert")
    landing.dimension_upsert(wh.landing_details, B.detail_records(_batches(spark, data_dir)))
    return wh.landing_details.read()


def load_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered batch landed into copies of the landing tables in one run."""
    wh = seeded_warehouse(spark, data_dir, "load_record_batches")
    landing.load_batches(wh, _batches(spark, data_dir))
    return wh.landing_facts.read()


def _delivered(data_dir: str) -> str:
    """The stored batches as a path pattern, which a stream can read whether the table is one file or a folder."""
    path = table_path(data_dir, "chart_batches")
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered batch landed by a restartable stream into copies of the landing tables."""
    wh = seeded_warehouse(spark, data_dir, "stream_ingest")
    return ingest.stream_ingest(spark, _delivered(data_dir), wh, f"{wh.root}/_checkpoints/stream_ingest")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart date, titles and revenue landed from the batch stream."""
    wh = _warehouse(spark, "stream_daily_totals")
    return ingest.stream_daily_totals(spark, _delivered(data_dir), wh, f"{wh.root}/_checkpoints/stream_daily_totals")


# --- daily loads ----------------------------------------------------------


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest chart date with a successful chart fetch into a copy of the landing tables."""
    pages = _pages(spark, data_dir)
    _, day = chart_date_span(pages)
    wh = seeded_warehouse(spark, data_dir, "daily_load")
    if day is None:
        return wh.landing_facts.read().where(F.lit(False))
    return daily.daily_load(wh, pages, day)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every chart date of the crawl that the landing facts lack."""
    pages = _pages(spark, data_dir)
    start, end = chart_date_span(pages)
    wh = seeded_warehouse(spark, data_dir, "backfill")
    if start is None:
        return wh.landing_facts.read().where(F.lit(False))
    return daily.backfill(wh, pages, start, end)


# --- zones and the report -------------------------------------------------


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing facts read with their declared schema."""
    return file_landing_scan(spark, table_path(data_dir, "movie_revenue"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze facts after a first ingest of the landing tables."""
    wh = _warehouse(spark, "bronze_ingest")
    pipeline.bronze_ingest(wh, load(spark, data_dir, "movie_revenue"), load(spark, data_dir, "movies_detail"))
    return wh.bronze_facts.read()


def incremental_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next report week from the cleaned landing facts, appended to a copy of the report."""
    wh = _warehouse(spark, "incremental_report")
    wh.seed_report(load(spark, data_dir, "weekly_movie_report"))
    facts = cleaning.clean_revenue(load(spark, data_dir, "movie_revenue"))
    details = cleaning.clean_details(load(spark, data_dir, "movies_detail"))
    return pipeline.incremental_report(wh, facts, details)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the report after appending the next week's rows by column name."""
    wh = _warehouse(spark, "append_sink")
    wh.seed_report(load(spark, data_dir, "weekly_movie_report"))
    facts = cleaning.clean_revenue(load(spark, data_dir, "movie_revenue"))
    details = cleaning.clean_details(load(spark, data_dir, "movies_detail"))
    rows = pipeline.report_increment(facts, details, wh.report.read()).checkpoint(eager=True)
    # Columns in another order: the append matches them by name.
    wh.report.append(rows.select(*reversed(rows.columns)))
    return wh.report.read()


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows appended by a whole landing-to-gold run."""
    wh = seeded_warehouse(spark, data_dir, "landing_to_gold", report=True)
    rows, _ = pipeline.landing_to_gold(wh)
    return rows


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver details written twice as new snapshots and read back."""
    wh = _warehouse(spark, "snapshot_overwrite")
    silver = cleaning.clean_details(load(spark, data_dir, "movies_detail"))
    wh.silver_details.write(silver)
    wh.silver_details.write(silver)
    return wh.silver_details.read()


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver facts built up to the report's marker, then refreshed for every later date."""
    facts = load(spark, data_dir, "movie_revenue")
    since = zones.newest_date(load(spark, data_dir, "weekly_movie_report"))
    wh = _warehouse(spark, "silver_incremental_refresh")
    if since is not None:
        wh.silver_facts.append(cleaning.clean_revenue(facts.where(F.col("crawled_date") <= F.lit(since))))
    return pipeline.silver_incremental_refresh(wh, facts, since)


def replay_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly runs replayed from a copy of the stored report.

    The cleaned facts are written once as the warehouse's date-partitioned
    silver table, so each run's increment filter prunes date partitions
    instead of re-reading and re-parsing every landing row.
    """
    wh = _warehouse(spark, "replay_weekly_runs")
    wh.seed_report(load(spark, data_dir, "weekly_movie_report"))
    wh.silver_facts.overwrite(cleaning.clean_revenue(load(spark, data_dir, "movie_revenue")))
    wh.silver_details.write(cleaning.clean_details(load(spark, data_dir, "movies_detail")))
    return pipeline.replay_weekly_runs(wh, wh.silver_facts.read(), wh.silver_details.read())


def html_field_extraction_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every latest chart, release and FAQ page, in long form."""
    return X.extract_page_fields(_pages(spark, data_dir))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone tables of a new deployment: created when absent, existing data untouched.

    Landing is first filled from the stored tables; creating the tables
    afterwards (twice) must leave those rows in place. Returns every table
    with its row count.
    """
    wh = seeded_warehouse(spark, data_dir, "create_tables", report=True)
    wh.create_tables()
    wh.create_tables()
    tables = {
        ("landing", "movie_revenue"): wh.landing_facts,
        ("landing", "movies_detail"): wh.landing_details,
        ("bronze", "movie_revenue"): wh.bronze_facts,
        ("bronze", "movies_detail"): wh.bronze_details,
        ("silver", "movie_revenue"): wh.silver_facts,
        ("silver", "movies_detail"): wh.silver_details,
        ("gold", "weekly_movie_report"): wh.report,
    }
    counts = [
        t.read().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "row_count"
        )
        for (zone, name), t in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
