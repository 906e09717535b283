"""The weekly revenue and rank-movement report.

Report rules, for one increment of cleaned facts:

1. keep facts whose title has a details row; ``lo`` and ``hi`` are the oldest
   and newest chart date of those facts;
2. per title, ``end`` is its own last date and ``start`` the later of
   ``end - 6 days`` and ``lo``;
3. ``weekly_gross_revenue`` sums revenue over dates ``>= hi - 7 days`` (eight
   chart days ending at the global newest date);
4. ``rank_change`` is the rank on ``start`` minus the rank on ``end``, so a
   positive value means the title climbed;
5. ``gross_change_per_week`` is the value on the ``end`` row;
6. a title is reported only with a fact exactly on ``start`` and at least one
   fact in the revenue span; ``crawled_date`` is ``end``.

Plan: every per-title quantity is a decomposable aggregate (min, max,
``max_by``, conditional sum), so Spark combines each title's rows inside every
task before the shuffle and a title holding a large share of all rows costs
no more than any other. The only join on fact rows is the start-row lookup,
keyed by ``(week, id, date)``, which no two fact rows share. Bounds are one
row per week and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "id",
    "title",
    "week",
    "rank_change",
    "rating",
    "weekly_gross_revenue",
    "gross_change_per_week",
    "crawled_date",
]

D = "crawled_date"


def fact_dimension_join(facts: DataFrame, details: DataFrame) -> DataFrame:
    """Attach title details to facts on ``id``; facts without details vanish.

    The fact keeps its own ``crawled_date``; the details' date is dropped.
    """
    dims = details.select("id", "title", "rating", "budget", "worldwide_gross", "genre")
    return facts.select("id", "rank", "revenue", "gross_change_per_week", D).join(dims, "id", "inner")


def _with_details(facts: DataFrame, details: DataFrame) -> DataFrame:
    """Facts whose id has a details row (a semi-join keeps every fact column)."""
    return facts.join(details.select("id"), "id", "left_semi")


def date_bounds(facts: DataFrame, details: DataFrame) -> DataFrame:
    """One row: ``lo`` and ``hi``, the oldest and newest date of facts that have details."""
    return _with_details(facts, details).agg(F.min(D).alias("lo"), F.max(D).alias("hi"))


def _bounds_scalars(df: DataFrame) -> tuple[Column, Column]:
    bounds = df.agg(F.min(D).alias("lo"), F.max(D).alias("hi"))
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def trailing_days(facts: DataFrame, details: DataFrame, days: int = 7) -> DataFrame:
    """Facts with details dated on or after ``hi - days``; none when ``hi`` is NULL."""
    kept = _with_details(facts, details)
    _, hi = _bounds_scalars(kept)
    return kept.where(F.col(D) >= F.date_sub(hi, days))


def revenue_by_title(facts: DataFrame, details: DataFrame, days: int = 7) -> DataFrame:
    """Each title's revenue summed over the trailing span."""
    return trailing_days(facts, details, days).groupBy("id").agg(F.sum("revenue").alias("weekly_gross_revenue"))


def last_date_by_title(facts: DataFrame) -> DataFrame:
    """Last chart date of each title."""
    return facts.groupBy("id").agg(F.max(D).alias("last_date"))


def window_start(facts: DataFrame, details: DataFrame, days: int = 6) -> DataFrame:
    """Each title's rank window: ``end_date`` and ``start_date = max(end_date - days, lo)``."""
    lo, _ = _bounds_scalars(_with_details(facts, details))
    ends = last_date_by_title(facts).select("id", F.col("last_date").alias("end_date"), lo.alias("lo"))
    # Without a fact that has details there is no window; greatest() would skip the NULL.
    ends = ends.where("lo IS NOT NULL AND end_date IS NOT NULL")
    return ends.select("id", "end_date", F.greatest(F.date_sub("end_date", days), "lo").alias("start_date"))


def end_row_lookup(facts: DataFrame) -> DataFrame:
    """Each title's fact row on its last date."""
    # One aggregate per column keeps the buffers fixed-width: a hash aggregate, no sort.
    last = [F.max(D).alias(D), *(F.max_by(c, D).alias(c) for c in facts.columns if c not in ("id", D))]
    return facts.groupBy("id").agg(*last).select(*facts.columns)


def start_row_lookup(facts: DataFrame, details: DataFrame, days: int = 6) -> DataFrame:
    """Each title's fact row exactly on its window start date, if it has one."""
    starts = window_start(facts, details, days).select("id", F.col("start_date").alias(D))
    return facts.join(starts, ["id", D], "inner").select(*facts.columns)


def rank_change(facts: DataFrame, details: DataFrame, days: int = 6) -> DataFrame:
    """Start rank minus end rank for titles with both rows; positive means it climbed."""
    starts = start_row_lookup(facts, details, days).select("id", F.col("rank").alias("start_rank"))
    ends = end_row_lookup(facts).select("id", F.col("rank").alias("end_rank"), F.col(D).alias("end_date"))
    return starts.join(ends, "id", "inner").select(
        "id",
        "start_rank",
        "end_rank",
        (F.col("start_rank") - F.col("end_rank")).alias("rank_change"),
        "end_date",
    )


def report_projection(assembled: DataFrame, week: int | Column) -> DataFrame:
    """Report columns in table order from assembled pieces, with the week number added.

    ``assembled`` carries ``id, title, rating, rank_change,
    weekly_gross_revenue, gross_change_per_week, end_date``; ``end_date``
    becomes ``crawled_date`` and rating is widened to double.
    """
    week_col = week if isinstance(week, Column) else F.lit(week)
    return assembled.select(
        "id",
        "title",
        week_col.cast("int").alias("week"),
        F.col("rank_change").cast("int").alias("rank_change"),
        F.col("rating").cast("double").alias("rating"),
        F.col("weekly_gross_revenue").cast("double").alias("weekly_gross_revenue"),
        F.col("gross_change_per_week").cast("double").alias("gross_change_per_week"),
        F.col("end_date").alias(D),
    )


def report_assembly(facts: DataFrame, details: DataFrame) -> DataFrame:
    """The report's pieces joined by id: title and rating, rank movement, revenue.

    A title must be in all three. This join-style composition states the
    report rules piece by piece; :func:`weekly_report` computes the same rows
    with one shuffle.
    """
    kept = _with_details(facts, details)
    moves = rank_change(kept, details)
    ends = end_row_lookup(kept).select("id", "gross_change_per_week")
    revenue = revenue_by_title(kept, details)
    dims = details.select("id", "title", "rating")
    return (
        dims.join(moves, "id", "inner")
        .join(ends, "id", "inner")
        .join(revenue, "id", "inner")
        .select("id", "title", "rating", "rank_change", "weekly_gross_revenue", "gross_change_per_week", "end_date")
    )


def _report_rows(
    facts: DataFrame,
    details: DataFrame,
    revenue_days: int,
    rank_days: int,
    start: str,
    single: bool = False,
) -> DataFrame:
    """Report rows for facts carrying a ``week`` column, each week a separate increment.

    ``single`` marks one increment (one week value): its bounds are found
    first and become literals. A reported title ends at most ``revenue_days``
    before ``hi`` and starts at most ``rank_days`` earlier, so older facts are
    never read again.

    Steps, each safe when one title holds a large share of the rows:

    1. per (week, id) date span, by partial aggregation;
    2. per-week bounds ``lo``, ``hi`` over titles that have details (one row a
       week, broadcast);
    3. per (week, id) end date, end row, revenue in the span, again by partial
       aggregation, so a title's rows are pre-reduced in every task before
       the shuffle;
    4. the start row, by a join on ``(week, id, date)``, a key each fact row
       holds alone, so no join key is hot.
    """
    rows = facts.select("week", "id", "rank", "revenue", "gross_change_per_week", D)
    dims = details.select("id", "title", "rating")
    spans = rows.groupBy("week", "id").agg(F.min(D).alias("first"), F.max(D).alias("last"))
    bounds = (
        spans.join(dims.select("id"), "id", "left_semi")
        .groupBy("week")
        .agg(F.min("first").alias("lo"), F.max("last").alias("hi"))
    )
    if single:
        lo, hi = bounds.agg(F.min("lo"), F.max("hi")).first()
        if hi is not None:
            rows = rows.where(F.col(D) >= F.lit(hi - dt.timedelta(days=revenue_days + rank_days)))
        rows = rows.withColumns({"lo": F.lit(lo).cast("date"), "hi": F.lit(hi).cast("date")})
    else:
        # One row per week: bounded by the date span, never by the rows.
        rows = rows.join(F.broadcast(bounds), "week", "inner")
    in_revenue = F.col(D) >= F.date_sub("hi", revenue_days)
    # lo and hi depend on the week alone; as grouping keys they keep every
    # aggregation buffer fixed-width, so Spark uses a hash aggregate.
    per_title = rows.groupBy("week", "id", "lo", "hi").agg(
        F.max(D).alias("end"),
        F.max_by("rank", D).alias("end_rank"),
        F.max_by("gross_change_per_week", D).alias("end_change"),
        F.sum(F.when(in_revenue, F.col("revenue"))).alias("weekly_gross_revenue"),
        F.count(F.when(in_revenue, F.lit(1))).alias("n_revenue"),
    )
    per_title = per_title.where(F.col("n_revenue") > 0).join(dims, "id", "inner")
    per_title = per_title.withColumn("start_date", F.greatest(F.date_sub("end", rank_days), F.col("lo")))
    facts_at = rows.select("week", "id", F.col(D).alias("start_date"), F.col("rank").alias("start_rank"))
    if start == "exact":
        starts = per_title.join(facts_at, ["week", "id", "start_date"], "inner")
    elif start == "first_seen":
        window = per_title.select("week", "id", F.col("start_date").alias("from_date"))
        candidates = facts_at.join(window, ["week", "id"], "inner").where(F.col("start_date") >= F.col("from_date"))
        first_rank = candidates.groupBy("week", "id").agg(
            F.min_by("start_rank", "start_date").alias("start_rank")
        )
        starts = per_title.join(first_rank, ["week", "id"], "inner")
    else:
        raise ValueError(f"start must be 'exact' or 'first_seen', not {start!r}")
    return starts.select(
        "id",
        "title",
        F.col("week").cast("int").alias("week"),
        (F.col("start_rank") - F.col("end_rank")).cast("int").alias("rank_change"),
        F.col("rating").cast("double").alias("rating"),
        F.col("weekly_gross_revenue").cast("double").alias("weekly_gross_revenue"),
        F.col("end_change").cast("double").alias("gross_change_per_week"),
        F.col("end").alias(D),
    )


def weekly_report(
    facts: DataFrame,
    details: DataFrame,
    week: int | Column = 1,
    revenue_days: int = 7,
    rank_days: int = 6,
    start: str = "exact",
) -> DataFrame:
    """One report from one increment of cleaned facts.

    ``facts`` and ``details`` are silver tables; ``week`` is the number
    written on every row. ``revenue_days`` and ``rank_days`` set the two
    spans; ``start="first_seen"`` takes a title's first row inside its rank
    window instead of requiring a row exactly on the window start.
    An empty increment gives an empty report.
    """
    week_col = week if isinstance(week, Column) else F.lit(week)
    rows = facts.withColumn("week", week_col.cast("int"))
    return _report_rows(rows, details, revenue_days, rank_days, start, single=True)


def week_of(date_col: Column | str, first_day: Column) -> Column:
    """Seven-day bucket number of a date, counting from 1 at ``first_day``."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.floor(F.datediff(d, first_day) / 7) + 1).cast("int")


def weekly_history(
    facts: DataFrame,
    details: DataFrame,
    first_day=None,
    revenue_days: int = 7,
    rank_days: int = 6,
    start: str = "exact",
) -> DataFrame:
    """In one job, the report table a run every seven days from ``first_day`` would build.

    Facts are bucketed into seven-day weeks from ``first_day`` (default: the
    oldest fact date) and the report rules apply within each week. The
    per-week bounds table has one row per week, so it is broadcast.
    """
    if first_day is None:
        first = facts.agg(F.min(D)).scalar()
    else:
        first = F.lit(first_day).cast("date")
    scoped = facts.where(F.col(D) >= first).withColumn("week", week_of(D, first))
    return _report_rows(scoped, details, revenue_days, rank_days, start)
