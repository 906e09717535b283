"""The batch pipeline: landing to bronze, bronze to silver, silver to gold.

Every stage is one or two Spark jobs; progress markers are single scalar
aggregates collected as literals, so date filters reach the scans and prune
date partitions. Errors propagate: a failing stage stops the run before the
report is written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.operators import analysis, cleaning, report, validation
from chartflow.sources import zones
from chartflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def bronze_ingest(wh: Warehouse, landing_facts: DataFrame, landing_details: DataFrame) -> dict:
    """Append landing facts newer than bronze's newest date; replace bronze details.

    Late landing rows dated on or before the bronze marker are never copied.
    Returns the rows copied per table.
    """
    wh.bronze_facts.create_if_absent()
    wh.bronze_details.create_if_absent()
    marker = zones.newest_date(wh.bronze_facts.read())
    wh.bronze_facts.append(zones.after_marker(landing_facts, marker))
    wh.bronze_details.write(landing_details)
    # Counted from what was written: the new date partitions only, and the new snapshot.
    counts = {
        "bronze_facts_appended": zones.after_marker(wh.bronze_facts.read(), marker).count(),
        "bronze_details_written": wh.bronze_details.read().count(),
    }
    log.info("bronze_ingest: %s (marker %s)", counts, marker)
    return counts


def refresh_silver(wh: Warehouse) -> dict:
    """Rebuild both silver tables from bronze."""
    wh.silver_facts.overwrite(cleaning.clean_revenue(wh.bronze_facts.read()))
    wh.silver_details.write(cleaning.clean_details(wh.bronze_details.read()))
    counts = {
        "silver_facts_written": wh.silver_facts.read().count(),
        "silver_details_written": wh.silver_details.read().count(),
    }
    log.info("refresh_silver: %s", counts)
    return counts


def silver_incremental_refresh(wh: Warehouse, landing_facts: DataFrame, since: dt.date | None) -> DataFrame:
    """Replace silver facts date by date for every landing date after ``since``.

    Only the refreshed dates' partitions are overwritten (dynamic partition
    overwrite); other dates stay as stored. A date whose landing rows are all
    dropped is left empty. Returns the refreshed silver rows.
    """
    landed = zones.after_marker(landing_facts, since)
    wh.silver_facts.replace_partitions(cleaning.clean_revenue(landed), landed.select("crawled_date"))
    return zones.after_marker(wh.silver_facts.read(), since)


def report_increment(
    facts: DataFrame, details: DataFrame, stored_report: DataFrame | None, state: tuple[int, dt.date | None] | None = None
) -> DataFrame:
    """The next report week from silver facts newer than the stored report's marker.

    ``state`` is ``(next week, marker)``; when absent, one scalar aggregate
    over ``stored_report`` gives it. The marker becomes a literal date filter
    on the facts, so it reaches the scan.
    """
    if state is None:
        row = validation.next_week_number(stored_report).first()
        state = (int(row["week"]), row["marker"])
    week, marker = state
    increment = zones.after_marker(facts, marker)
    return report.weekly_report(increment, details, week=int(week))


def incremental_report(wh: Warehouse, facts: DataFrame | None = None, details: DataFrame | None = None) -> DataFrame:
    """Report on silver facts newer than the gold report and append them as the next week.

    Returns the appended rows; an empty increment writes nothing.
    """
    facts = facts if facts is not None else wh.silver_facts.read()
    details = details if details is not None else wh.silver_details.read()
    wh.report.create_if_absent()
    # The rows depend on the table they are appended to: materialize them once.
    rows = report_increment(facts, details, wh.report.read()).checkpoint(eager=True)
    if not rows.isEmpty():
        wh.report.append(rows)
    return rows


def landing_to_gold(wh: Warehouse) -> tuple[DataFrame, dict]:
    """Whole batch run over a warehouse whose landing zone is filled.

    Creates absent tables, appends new landing facts to bronze and replaces
    bronze details, rebuilds silver, and appends the next report week.
    Returns the appended report rows and the row counts of every stage.
    """
    wh.create_tables()
    counts = {
        "landing_facts": wh.landing_facts.read().count(),
        "landing_details": wh.landing_details.read().count(),
    }
    counts.update(bronze_ingest(wh, wh.landing_facts.read(), wh.landing_details.read()))
    counts.update(refresh_silver(wh))
    rows = incremental_report(wh)
    counts["report_rows_appended"] = rows.count()
    log.info("landing_to_gold: %s", counts)
    return rows, counts


def replay_weekly_runs(wh: Warehouse, facts: DataFrame, details: DataFrame) -> DataFrame:
    """Replay weekly report runs from the stored report up to the newest fact.

    Run ``k`` happens on day ``m0 + 7k`` (``m0``: the stored report's newest
    date, or the oldest fact date for an empty report) and sees facts dated
    before that day. Each run appends to the report left by the previous one;
    the loop stops after the run whose day passes the newest fact date. The
    loop runs on the driver but carries only two scalars between runs; each
    run is one distributed report over a date-pruned increment.
    Returns every row appended.
    """
    wh.report.create_if_absent()
    start = wh.report.read().agg(F.max("crawled_date"), F.max("week")).first()
    first_fact, last_fact = facts.agg(F.min("crawled_date"), F.max("crawled_date")).first()
    if last_fact is None:
        return wh.report.read().where(F.lit(False))
    m0 = start[0] if start[0] is not None else first_fact
    base_week = start[1] if start[1] is not None else 0
    week, marker = base_week + 1, start[0]
    k = 1
    while True:
        run_day = m0 + dt.timedelta(days=7 * k)
        visible = facts.where(F.col("crawled_date") < F.lit(run_day))
        # The run's rows depend only on the facts and the two scalars, not on
        # the report table, so they are appended directly (a run with no rows
        # appends nothing); its count and newest date are then read from the
        # run's own week partition.
        wh.report.append(report_increment(visible, details, None, (week, marker)))
        written = wh.report.read().where(F.col("week") == F.lit(week))
        n, newest = written.agg(F.count(F.lit(1)), F.max("crawled_date")).first()
        if n:
            week += 1
            marker = newest if marker is None else max(marker, newest)
        log.info("replay run %d on %s: %d rows", k, run_day, n)
        if run_day > last_fact:
            break
        k += 1
    return wh.report.read().where(F.col("week") > F.lit(base_week))


def restate_report(wh: Warehouse, latest_facts: DataFrame) -> DataFrame:
    """Write the weekly report as the latest known facts give it, and list the rows that differ from the landed facts' report.

    Both reports use the landed details and count weeks from the oldest landed fact.
    """
    landed = wh.landing_facts.read()
    first_day, details = landed.agg(F.min("crawled_date")).first()[0], cleaning.clean_details(wh.landing_details.read())
    history = lambda facts: report.weekly_history(cleaning.clean_revenue(facts), details, first_day)
    wh.restated_report.write(history(latest_facts))
    return analysis.report_changes(history(landed), wh.restated_report.read())
