"""Questions about the chart data as a whole: coverage, genres, title history, and whether the sources agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions.text import parse_amount
from chartflow.operators import batches as B
from chartflow.operators import cleaning, extraction, report
from chartflow.schemas import FACT_KEY

FACT_TEXTS = ["rank", "revenue", "gross_change_per_day", "gross_change_per_week"]
DETAIL_TEXTS = ["title", "duration", "rating", "director", "budget", "worldwide_gross", "genre"]


def revenue_coverage(facts: DataFrame, details: DataFrame) -> DataFrame:
    """Per chart date, how many landing facts and how much revenue reach the report, or are lost at which step.

    ``incomplete`` facts are dropped by cleaning, ``no_details`` and
    ``details_dropped`` for want of title details; the rest is ``reportable``.
    """
    typed = cleaning.type_facts(facts)
    lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in typed.columns])
    rows = typed.select("crawled_date", "id", lacking.alias("incomplete"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    known = details.select("id", F.lit(True).alias("known")).distinct()
    kept = cleaning.clean_details(details).select("id", F.lit(True).alias("kept")).distinct()
    outcome = (
        F.when(F.col("incomplete"), "incomplete")
        .when(F.col("known").isNull(), "no_details")
        .when(F.col("kept").isNull(), "details_dropped")
        .otherwise("reportable")
    )
    rows = rows.join(known, "id", "left").join(kept, "id", "left").withColumn("outcome", outcome)
    sums = rows.groupBy("crawled_date", "outcome").agg(F.count("*").alias("facts"), F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("crawled_date"))
    return sums.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def genre_revenue_share(facts: DataFrame, details: DataFrame) -> DataFrame:
    """Each genre's titles, revenue and share of the chart, by seven-day week from the oldest cleaned fact.

    ``facts`` and ``details`` are cleaned. A title's revenue is divided equally
    among its genres; a title without any counts as ``unknown``.
    """
    first = facts.agg(F.min("crawled_date")).scalar()
    pieces = F.transform(F.split("genre", ","), lambda g: F.lower(F.regexp_replace(g, r"^[\s ]+|[\s ]+$", "")))
    genres = F.array_distinct(F.filter(pieces, lambda g: ~g.isin("", "null")))
    genres = F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit("unknown")))
    rows = report.fact_dimension_join(facts, details).select(
        "id", report.week_of("crawled_date", first).alias("week"), (F.col("revenue") / F.size(genres)).alias("part"), F.explode(genres).alias("genre")
    )
    # Summed by title first, so that a long run costs one row when titles are counted.
    titles = rows.groupBy("week", "genre", "id").agg(F.sum("part").alias("part"))
    sums = titles.groupBy("week", "genre").agg(F.count("*").alias("titles"), F.sum("part").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("week"))
    return sums.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def title_detail_history(batches: DataFrame) -> DataFrame:
    """Every version of each title's delivered details, with the dates from and to which it held.

    Of several records of a title for one date the last to arrive counts. Going
    back to earlier values makes a new version.
    """
    records = B.detail_records(batches).where("id IS NOT NULL AND crawled_date IS NOT NULL")
    last = F.max(F.struct("arrived_at", "batch_id", "position", F.struct(*DETAIL_TEXTS).alias("texts")))
    daily = records.groupBy("id", "crawled_date").agg(last["texts"].alias("texts"))
    # At most one row per title and calendar day.
    by_date = Window.partitionBy("id").orderBy("crawled_date")
    changed = daily.withColumn("before", F.lag(F.struct("texts")).over(by_date)).where(F.col("before").isNull() | ~F.col("before.texts").eqNullSafe(F.col("texts")))
    return changed.select(
        "id",
        F.row_number().over(by_date).alias("version"),
        "texts.*",
        F.col("crawled_date").alias("valid_from"),
        F.lead("crawled_date").over(by_date).alias("valid_to"),
    )


def sourced_facts(pages: DataFrame, batches: DataFrame, landed: DataFrame) -> DataFrame:
    """Every chart fact as each ``source`` has it, with when it was ``seen`` there.

    The sources are the fetched pages as a load would read them (``page``), the
    delivered batches (``batch``; the last record of a fact counts) and the
    landing facts (``landing``), whose time is not known.
    """
    rows = extraction.classify_chart_rows(extraction.latest_chart_rows(pages), extraction.release_page_ids(pages))
    fetched = pages.where(extraction.chart_url_filter()).select("fetch_id", F.col("fetched_at").alias("seen"))
    loadable = extraction.loadable_facts(rows, "fetch_id").join(fetched, "fetch_id")
    record = F.struct("arrived_at", "batch_id", "position", F.struct(*FACT_TEXTS).alias("texts"))
    records = B.revenue_records(batches).where("crawled_date IS NOT NULL AND id IS NOT NULL")
    delivered = records.groupBy(*FACT_KEY).agg(F.max(record).alias("last")).select(*FACT_KEY, "last.texts.*", F.col("last.arrived_at").alias("seen"))
    sources = {"page": loadable, "batch": delivered, "landing": landed.withColumn("seen", F.lit(None).cast("timestamp_ntz"))}
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("source"), *FACT_KEY, *FACT_TEXTS, "seen") for name, df in sources.items()))


def latest_facts(pages: DataFrame, batches: DataFrame, landed: DataFrame) -> DataFrame:
    """Each chart fact as the source that saw it last has it; landing facts come before the others, and at a tie pages win."""
    last = F.max(F.struct("seen", (F.col("source") == "page").alias("of_page"), F.struct(*FACT_TEXTS).alias("texts")))
    return sourced_facts(pages, batches, landed).groupBy(*FACT_KEY).agg(last.alias("last")).select(*FACT_KEY, "last.texts.*")


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that only one of two reports has, or whose figures differ, with the figures of both."""
    figures = {"rank_change": "rank_change", "revenue": "weekly_gross_revenue", "gross_change": "gross_change_per_week"}
    side = lambda df, which: df.select("week", "id", F.lit(True).alias(f"in_{which}"), F.col("title").alias(f"{which}_title"), *(F.col(c).alias(f"{which}_{n}") for n, c in figures.items()))
    both = side(old, "old").join(side(new, "new"), ["week", "id"], "full")
    same = lambda n: F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    same_revenue = F.coalesce(F.abs(F.col("old_revenue") - F.col("new_revenue")) < 0.005, same("revenue"))
    unchanged = F.coalesce(F.col("in_old") & F.col("in_new"), F.lit(False)) & same("rank_change") & same_revenue & same("gross_change")
    return both.where(~unchanged).select("week", "id", F.coalesce("new_title", "old_title").alias("title"), *(f"{which}_{n}" for n in figures for which in ("old", "new")))


def source_reconciliation(pages: DataFrame, batches: DataFrame, landed: DataFrame) -> DataFrame:
    """Chart facts that one of :func:`sourced_facts` lacks or gives other revenue for, on dates that two or more of them cover."""
    key, sources = FACT_KEY, ("page", "batch", "landing")
    every = sourced_facts(pages, batches, landed).withColumn("amount", parse_amount("revenue"))
    has = {name: F.coalesce(F.max(F.col("source") == name), F.lit(False)) for name in sources}
    facts = every.groupBy(*key).agg(
        *(has[n].alias(f"in_{n}") for n in sources), *(F.max(F.when(F.col("source") == n, F.col("amount"))).alias(f"{n}_revenue") for n in sources)
    )
    facts = facts.checkpoint()  # read twice; its pages are parsed once
    # One row per calendar day: a bounded broadcast.
    dates = facts.groupBy("crawled_date").agg(*(F.max(f"in_{n}").alias(f"covers_{n}") for n in sources))
    facts = facts.join(F.broadcast(dates), "crawled_date")
    covering = sum((F.col(f"covers_{n}").cast("int") for n in sources), F.lit(0))
    lacking = [F.col(f"covers_{n}") & ~F.col(f"in_{n}") for n in sources]
    differing = [
        F.col(f"in_{a}") & F.col(f"in_{b}") & ~F.col(f"{a}_revenue").eqNullSafe(F.col(f"{b}_revenue"))
        for a, b in (("page", "batch"), ("page", "landing"), ("batch", "landing"))
    ]
    return facts.where((covering >= 2) & reduce(lambda a, b: a | b, lacking + differing)).select(
        *key, F.col("in_page").alias("in_pages"), F.col("in_batch").alias("in_batches"), "in_landing", "page_revenue", "batch_revenue", "landing_revenue"
    )
