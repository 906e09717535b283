"""Queries over the landing tables and the report: parsing, cleaning, report, serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow import schemas
from chartflow.functions import text
from chartflow.operators import cleaning, report, serving, validation
from chartflow.session import new_work_dir
from chartflow.sources import zones
from chartflow.sources.tables import load
from chartflow.sources.warehouse import Warehouse


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movie_revenue")


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movies_detail")


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weekly_movie_report")


def silver_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing facts of ``data_dir``, cleaned."""
    return cleaning.clean_revenue(_facts(spark, data_dir))


def silver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing details of ``data_dir``, cleaned."""
    return cleaning.clean_details(_details(spark, data_dir))


# --- scalar parsing -------------------------------------------------------


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing revenue text as a number."""
    return _facts(spark, data_dir).select("crawled_date", "id", text.parse_amount("revenue").alias("amount"))


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing percent changes as numbers (not divided by 100)."""
    return _facts(spark, data_dir).select(
        "crawled_date",
        "id",
        text.parse_percent("gross_change_per_day").alias("day_change"),
        text.parse_percent("gross_change_per_week").alias("week_change"),
    )


def parse_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating text as a 32-bit float, digits and dots only."""
    return _details(spark, data_dir).select("id", text.parse_rating("rating").alias("rating"))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and gross text as numbers."""
    return _details(spark, data_dir).select(
        "id",
        text.parse_money("budget").alias("budget"),
        text.parse_money("worldwide_gross").alias("worldwide_gross"),
    )


def strip_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre with the polluting phrase deleted."""
    return _details(spark, data_dir).select("id", text.strip_phrase("genre").alias("genre"))


def answer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAQ answer cut applied to every detail text column; title only loses apostrophes."""
    d = _details(spark, data_dir)
    cut = ["duration", "rating", "director", "budget", "worldwide_gross", "genre"]
    return d.select(
        "id",
        F.translate("title", "'", "").alias("title"),
        *[text.answer_text(c).alias(c) for c in cut],
        "crawled_date",
    )


# --- cleaning -------------------------------------------------------------


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing facts without rows holding NULL or NaN."""
    return cleaning.drop_null_rows(cleaning.type_facts(_facts(spark, data_dir)))


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing details with at most two missing values."""
    return cleaning.drop_sparse_rows(cleaning.type_details(_details(spark, data_dir)))


def drop_rows_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing details without rows containing the polluting phrase or a NULL."""
    return cleaning.drop_rows_containing(cleaning.type_details(_details(spark, data_dir)))


def clean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver facts from the landing facts, written as the silver table and read back."""
    table = Warehouse(spark, new_work_dir(spark, "clean_revenue")).silver_facts
    table.overwrite(silver_facts(spark, data_dir))
    return table.read()


def clean_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver details from the landing details, written as the silver table and read back."""
    table = Warehouse(spark, new_work_dir(spark, "clean_details")).silver_details
    table.write(silver_details(spark, data_dir))
    return table.read()


# --- report pieces --------------------------------------------------------


def fact_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned facts with their title details attached."""
    return report.fact_dimension_join(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest and newest date of cleaned facts that have details."""
    return report.date_bounds(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned facts with details in the eight days ending at the newest date."""
    return report.trailing_days(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def revenue_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's revenue over the trailing eight days."""
    return report.revenue_by_title(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def last_date_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's last chart date."""
    return report.last_date_by_title(silver_facts(spark, data_dir))


def window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's rank window: last date and window start."""
    return report.window_start(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def end_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's fact row on its last date."""
    return report.end_row_lookup(silver_facts(spark, data_dir))


def start_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's fact row exactly on its window start."""
    return report.start_row_lookup(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start rank minus end rank of every title with both rows."""
    return report.rank_change(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the report over all cleaned facts as one increment, week 1."""
    return report.weekly_report(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seven-day report from the oldest cleaned fact, in one job."""
    return report.weekly_history(silver_facts(spark, data_dir), silver_details(spark, data_dir))


def report_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report assembled join by join from its pieces, week 1."""
    parts = report.report_assembly(silver_facts(spark, data_dir), silver_details(spark, data_dir))
    return report.report_projection(parts, 1)


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled report rows projected as the stored report's next week."""
    parts = report.report_assembly(silver_facts(spark, data_dir), silver_details(spark, data_dir))
    week = validation.next_week_number(_report(spark, data_dir)).select("week").scalar()
    return report.report_projection(parts, week)


def title_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's first and last date, days charted, best rank and total revenue."""
    return validation.title_run_summary(silver_facts(spark, data_dir))


def title_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's weekly revenue series from the oldest cleaned fact."""
    return validation.title_weekly_series(silver_facts(spark, data_dir))


# --- markers and checks ---------------------------------------------------


def next_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report's next week number and its newest date."""
    return validation.next_week_number(_report(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest chart date in the landing facts."""
    return validation.high_water_mark(_facts(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the landing facts, noting an empty table."""
    return validation.row_count(_facts(spark, data_dir), "movie_revenue")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten landing facts in key order."""
    return validation.preview(_facts(spark, data_dir), schemas.FACT_KEY)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column check of the silver details."""
    return validation.schema_report(silver_details(spark, data_dir))


def zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing details read with their declared schema."""
    return _details(spark, data_dir)


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing facts newer than the report's newest date."""
    return zones.incremental_scan(_facts(spark, data_dir), _report(spark, data_dir))


# --- serving --------------------------------------------------------------


def _newest_week(rep: DataFrame):
    return rep.agg(F.max("week")).first()[0]


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored week of the report."""
    rep = _report(spark, data_dir)
    week = _newest_week(rep)
    return serving.period_filter(rep, week if week is not None else serving.ALL)


def distinct_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods a user can choose: ALL, then every stored week."""
    return serving.distinct_weeks(_report(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four charted measures of every report row, in long form."""
    return serving.metric_series(_report(spark, data_dir), serving.ALL)


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest title-weeks by weekly revenue over every week."""
    return serving.top_n(_report(spark, data_dir), serving.ALL, "weekly_gross_revenue", "highest", 10)


def top_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest rank climb over every week."""
    return serving.top_one(_report(spark, data_dir), serving.ALL, "rank_change", "highest")


def top_one_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best valid rating over every week."""
    return serving.top_one_in_range(_report(spark, data_dir), serving.ALL, "highest")


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading title by each report measure over every week."""
    return serving.headline_metrics(_report(spark, data_dir), serving.ALL, "highest")


def ranking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of the ten highest title-weeks by weekly revenue."""
    top = serving.top_n(_report(spark, data_dir), serving.ALL, "weekly_gross_revenue", "highest", 10)
    return serving.ranking_labels(top, "weekly_gross_revenue")


def search_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver titles in a genre matching ``dr.ma`` (Drama, Melodrama, ...)."""
    return serving.search_pattern(silver_details(spark, data_dir), "genre", "dr.ma")


def search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver titles rated exactly 7.3."""
    return serving.search_exact(silver_details(spark, data_dir), "rating", "7.3")
