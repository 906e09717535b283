"""Result SQL (DuckDB dialect) for the queries of ``loads`` whose result SQL can state.

HTML extraction and batch decoding have no SQL statement here; they are
checked by round trips and brute-force decoders in the tests.
"""

from chartflow.jobs.core_sql import SILVER_DETAILS, SILVER_FACTS, report_rules_sql

LATEST_PAGE_FETCH_SQL = """
WITH ranked AS (
  SELECT url, fetch_id, fetched_at, html,
    row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM crawl_pages WHERE status = 200 AND html IS NOT NULL),
attempts AS (SELECT url, count(*) AS attempts FROM crawl_pages GROUP BY url)
SELECT r.url, r.fetch_id, r.fetched_at, r.html, a.attempts
FROM ranked r JOIN attempts a ON r.url = a.url WHERE r.rn = 1"""

URL_SEGMENT_SQL = """
SELECT url, CASE WHEN len(string_split(url, '/')) >= 5 THEN string_split(url, '/')[5] END AS segment
FROM (SELECT DISTINCT url FROM crawl_pages WHERE url IS NOT NULL)"""

LATE_BATCHES_SQL = """
SELECT DISTINCT batch_id, kind, logical_date, arrived_at,
  CAST(date_diff('day', logical_date, CAST(arrived_at AS DATE)) AS INTEGER) AS days_late
FROM chart_batches
WHERE date_diff('day', logical_date, CAST(arrived_at AS DATE)) > 1"""

LANDING_SCAN_SQL = "SELECT * FROM movie_revenue"

BRONZE_INGEST_SQL = "SELECT * FROM movie_revenue WHERE crawled_date IS NOT NULL"

_INCREMENT = f"""WITH {SILVER_FACTS}, {SILVER_DETAILS.lstrip()},
state AS (SELECT coalesce(max(week), 0) + 1 AS wk, max(crawled_date) AS marker FROM weekly_movie_report),
increment AS (
  SELECT f.* FROM silver_facts f, state s WHERE s.marker IS NULL OR f.crawled_date > s.marker),"""

INCREMENTAL_REPORT_SQL = f"""{_INCREMENT}
{report_rules_sql("increment", "(SELECT wk FROM state)")}"""

LANDING_TO_GOLD_SQL = INCREMENTAL_REPORT_SQL

APPEND_SINK_SQL = f"""
SELECT * FROM weekly_movie_report
UNION ALL
SELECT * FROM ({INCREMENTAL_REPORT_SQL})"""

SNAPSHOT_OVERWRITE_SQL = f"WITH {SILVER_DETAILS} SELECT * FROM silver_details"

SILVER_INCREMENTAL_REFRESH_SQL = f"""WITH {SILVER_FACTS}
SELECT * FROM silver_facts
WHERE (SELECT max(crawled_date) FROM weekly_movie_report) IS NULL
   OR crawled_date > (SELECT max(crawled_date) FROM weekly_movie_report)"""

CREATE_TABLES_SQL = """
SELECT 'landing' AS zone, 'movie_revenue' AS table_name, count(*) AS row_count FROM movie_revenue
UNION ALL SELECT 'landing', 'movies_detail', count(*) FROM movies_detail
UNION ALL SELECT 'bronze', 'movie_revenue', 0
UNION ALL SELECT 'bronze', 'movies_detail', 0
UNION ALL SELECT 'silver', 'movie_revenue', 0
UNION ALL SELECT 'silver', 'movies_detail', 0
UNION ALL SELECT 'gold', 'weekly_movie_report', count(*) FROM weekly_movie_report"""

LOADS_SQL = {
    "create_tables": CREATE_TABLES_SQL,
    "latest_page_fetch": LATEST_PAGE_FETCH_SQL,
    "url_segment": URL_SEGMENT_SQL,
    "late_batches": LATE_BATCHES_SQL,
    "landing_scan": LANDING_SCAN_SQL,
    "bronze_ingest": BRONZE_INGEST_SQL,
    "incremental_report": INCREMENTAL_REPORT_SQL,
    "landing_to_gold": LANDING_TO_GOLD_SQL,
    "append_sink": APPEND_SINK_SQL,
    "snapshot_overwrite": SNAPSHOT_OVERWRITE_SQL,
    "silver_incremental_refresh": SILVER_INCREMENTAL_REFRESH_SQL,
}
