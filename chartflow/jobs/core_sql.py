"""Result SQL (DuckDB dialect) stating what the queries of ``core`` return.

Each constant is one self-contained query over the stored tables registered
as views under their own names. They are written independently of the
DataFrame code (the report in join style) so the two can check each other.
"""

# Plain decimal with optional sign and surrounding white space.
_DECIMAL = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$'"


def _plain(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {_DECIMAL}, 1), '') AS DOUBLE)"


def _money(c: str) -> str:
    return (
        f"(TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]+(?:\\.[0-9]+)?)', 1), '') AS FLOAT)::DOUBLE"
        f" * CASE WHEN contains({c}, 'million') THEN 1000000.0 ELSE 1.0 END)"
    )


_RATING = (
    "CASE WHEN regexp_full_match(regexp_replace(rating, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')"
    " AND regexp_matches(regexp_replace(rating, '[^0-9.]', '', 'g'), '[0-9]')"
    " THEN CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) END"
)

TYPED_FACTS = f"""
typed_facts AS (
  SELECT id, rank,
    CASE WHEN revenue IS NULL THEN 0.0 ELSE {_plain("replace(revenue, ',', '')")} END AS revenue,
    CASE WHEN gross_change_per_day IS NULL OR gross_change_per_day = '-' THEN 0.0
         ELSE {_plain("replace(gross_change_per_day, '%', '')")} END AS gross_change_per_day,
    CASE WHEN gross_change_per_week IS NULL OR gross_change_per_week = '-' THEN 0.0
         ELSE {_plain("replace(gross_change_per_week, '%', '')")} END AS gross_change_per_week,
    crawled_date
  FROM movie_revenue)"""

SILVER_FACTS = f"""{TYPED_FACTS},
silver_facts AS (
  SELECT * FROM typed_facts
  WHERE id IS NOT NULL AND rank IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
    AND gross_change_per_day IS NOT NULL AND NOT isnan(gross_change_per_day)
    AND gross_change_per_week IS NOT NULL AND NOT isnan(gross_change_per_week)
    AND crawled_date IS NOT NULL)"""

TYPED_DETAILS = f"""
typed_details AS (
  SELECT id, title, duration, {_RATING} AS rating, director,
    {_money("budget")} AS budget, {_money("worldwide_gross")} AS worldwide_gross,
    genre, crawled_date
  FROM movies_detail)"""

_PHRASE = "'Its Me, Margaret.'"
_CONTAINS_ANY = " OR ".join(
    f"contains(CAST({c} AS VARCHAR), {_PHRASE})"
    for c in ["id", "title", "duration", "rating", "director", "budget", "worldwide_gross", "genre", "crawled_date"]
)

SILVER_DETAILS = f"""{TYPED_DETAILS},
unpolluted AS (
  SELECT * FROM typed_details WHERE NOT ({_CONTAINS_ANY})),
silver_details AS (
  SELECT id, title, duration, rating, director, budget, worldwide_gross,
    regexp_replace(genre, 'Its Me, Margaret.?', '', 'g') AS genre, crawled_date
  FROM unpolluted)"""

PARSE_AMOUNT_SQL = f"""
SELECT crawled_date, id,
  CASE WHEN revenue IS NULL THEN 0.0 ELSE {_plain("replace(revenue, ',', '')")} END AS amount
FROM movie_revenue"""

PARSE_PERCENT_SQL = f"""WITH {TYPED_FACTS}
SELECT crawled_date, id, gross_change_per_day AS day_change, gross_change_per_week AS week_change
FROM typed_facts"""

PARSE_RATING_SQL = f"SELECT id, {_RATING} AS rating FROM movies_detail"

PARSE_MONEY_SQL = f"""
SELECT id, {_money("budget")} AS budget, {_money("worldwide_gross")} AS worldwide_gross FROM movies_detail"""

STRIP_PHRASE_SQL = "SELECT id, regexp_replace(genre, 'Its Me, Margaret.?', '', 'g') AS genre FROM movies_detail"


def _answer(c: str) -> str:
    return f"replace(CASE WHEN strpos({c}, '?') > 0 THEN substr({c}, strpos({c}, '?') + 1) ELSE {c} END, '''', '')"


ANSWER_TEXT_SQL = f"""
SELECT id, replace(title, '''', '') AS title, {_answer("duration")} AS duration, {_answer("rating")} AS rating,
  {_answer("director")} AS director, {_answer("budget")} AS budget,
  {_answer("worldwide_gross")} AS worldwide_gross, {_answer("genre")} AS genre, crawled_date
FROM movies_detail"""

CLEAN_REVENUE_SQL = f"WITH {SILVER_FACTS} SELECT * FROM silver_facts"
DROP_NULL_ROWS_SQL = CLEAN_REVENUE_SQL

DROP_SPARSE_ROWS_SQL = f"""WITH {TYPED_DETAILS}
SELECT * FROM typed_details
WHERE (CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN title IS NULL THEN 1 ELSE 0 END
  + CASE WHEN duration IS NULL THEN 1 ELSE 0 END + CASE WHEN rating IS NULL OR isnan(rating) THEN 1 ELSE 0 END
  + CASE WHEN director IS NULL THEN 1 ELSE 0 END + CASE WHEN budget IS NULL OR isnan(budget) THEN 1 ELSE 0 END
  + CASE WHEN worldwide_gross IS NULL OR isnan(worldwide_gross) THEN 1 ELSE 0 END
  + CASE WHEN genre IS NULL THEN 1 ELSE 0 END + CASE WHEN crawled_date IS NULL THEN 1 ELSE 0 END) <= 2"""

DROP_ROWS_CONTAINING_SQL = f"""WITH {TYPED_DETAILS}
SELECT * FROM typed_details WHERE NOT ({_CONTAINS_ANY})"""

CLEAN_DETAILS_SQL = f"WITH {SILVER_DETAILS} SELECT * FROM silver_details"

_WITH_SILVER = f"WITH {SILVER_FACTS}, {SILVER_DETAILS.lstrip()}"

FACT_DIMENSION_JOIN_SQL = f"""{_WITH_SILVER}
SELECT f.id, f.rank, f.revenue, f.gross_change_per_week, f.crawled_date,
  d.title, d.rating, d.budget, d.worldwide_gross, d.genre
FROM silver_facts f JOIN silver_details d ON f.id = d.id"""

_KEPT = """kept AS (SELECT f.* FROM silver_facts f WHERE f.id IN (SELECT id FROM silver_details)),
bounds AS (SELECT min(crawled_date) AS lo, max(crawled_date) AS hi FROM kept)"""

DATE_BOUNDS_SQL = f"""{_WITH_SILVER}, {_KEPT}
SELECT lo, hi FROM bounds"""

TRAILING_DAYS_SQL = f"""{_WITH_SILVER}, {_KEPT}
SELECT k.* FROM kept k, bounds b WHERE k.crawled_date >= b.hi - 7"""

REVENUE_BY_TITLE_SQL = f"""{_WITH_SILVER}, {_KEPT}
SELECT k.id, sum(k.revenue) AS weekly_gross_revenue FROM kept k, bounds b
WHERE k.crawled_date >= b.hi - 7 GROUP BY k.id"""

LAST_DATE_BY_TITLE_SQL = f"""WITH {SILVER_FACTS}
SELECT id, max(crawled_date) AS last_date FROM silver_facts GROUP BY id"""

_WINDOWS = """ends AS (SELECT id, max(crawled_date) AS end_date FROM silver_facts GROUP BY id),
windows AS (
  SELECT e.id, e.end_date, greatest(e.end_date - 6, b.lo) AS start_date
  FROM ends e, bounds b WHERE b.lo IS NOT NULL)"""

WINDOW_START_SQL = f"""{_WITH_SILVER}, {_KEPT}, {_WINDOWS}
SELECT id, end_date, start_date FROM windows"""

END_ROW_LOOKUP_SQL = f"""WITH {SILVER_FACTS}
SELECT f.* FROM silver_facts f
JOIN (SELECT id, max(crawled_date) AS d FROM silver_facts GROUP BY id) e ON f.id = e.id AND f.crawled_date = e.d"""

START_ROW_LOOKUP_SQL = f"""{_WITH_SILVER}, {_KEPT}, {_WINDOWS}
SELECT f.* FROM silver_facts f JOIN windows w ON f.id = w.id AND f.crawled_date = w.start_date"""

RANK_CHANGE_SQL = f"""{_WITH_SILVER}, {_KEPT}, {_WINDOWS}
SELECT s.id, s.rank AS start_rank, e.rank AS end_rank, s.rank - e.rank AS rank_change, e.crawled_date AS end_date
FROM silver_facts s JOIN windows w ON s.id = w.id AND s.crawled_date = w.start_date
JOIN silver_facts e ON e.id = w.id AND e.crawled_date = w.end_date"""


def report_rules_sql(increment: str, week: str) -> str:
    """Join-style statement of the report rules over a CTE named ``increment``.

    ``week`` is an SQL expression for the week number.
    """
    return f"""
joined AS (SELECT f.id, f.rank, f.revenue, f.gross_change_per_week, f.crawled_date, d.title, d.rating
  FROM {increment} f JOIN silver_details d ON f.id = d.id),
rb AS (SELECT min(crawled_date) AS lo, max(crawled_date) AS hi FROM joined),
rev AS (SELECT j.id, sum(j.revenue) AS weekly_gross_revenue FROM joined j, rb WHERE j.crawled_date >= rb.hi - 7 GROUP BY j.id),
last_day AS (SELECT id, max(crawled_date) AS end_date FROM joined GROUP BY id),
span AS (SELECT l.id, l.end_date, greatest(l.end_date - 6, rb.lo) AS start_date FROM last_day l, rb),
moved AS (
  SELECT sp.id, s.rank - e.rank AS rank_change, e.gross_change_per_week, sp.end_date
  FROM span sp
  JOIN joined s ON s.id = sp.id AND s.crawled_date = sp.start_date
  JOIN joined e ON e.id = sp.id AND e.crawled_date = sp.end_date),
titles AS (SELECT DISTINCT id, title, rating FROM joined)
SELECT t.id, t.title, CAST({week} AS INTEGER) AS week, CAST(m.rank_change AS INTEGER) AS rank_change,
  CAST(t.rating AS DOUBLE) AS rating, CAST(r.weekly_gross_revenue AS DOUBLE) AS weekly_gross_revenue,
  CAST(m.gross_change_per_week AS DOUBLE) AS gross_change_per_week, m.end_date AS crawled_date
FROM titles t JOIN moved m ON t.id = m.id JOIN rev r ON t.id = r.id"""


WEEKLY_REPORT_SQL = f"""{_WITH_SILVER},
{report_rules_sql("silver_facts", "1")}"""

REPORT_ASSEMBLY_SQL = WEEKLY_REPORT_SQL

REPORT_PROJECTION_SQL = f"""{_WITH_SILVER},
{report_rules_sql("silver_facts", "(SELECT coalesce(max(week), 0) + 1 FROM weekly_movie_report)")}"""

WEEKLY_HISTORY_SQL = f"""{_WITH_SILVER},
first_day AS (SELECT min(crawled_date) AS d0 FROM silver_facts),
bucketed AS (
  SELECT f.*, CAST(floor((f.crawled_date - fd.d0) / 7) + 1 AS INTEGER) AS wk
  FROM silver_facts f, first_day fd),
joined AS (SELECT f.wk, f.id, f.rank, f.revenue, f.gross_change_per_week, f.crawled_date, d.title, d.rating
  FROM bucketed f JOIN silver_details d ON f.id = d.id),
rb AS (SELECT wk, min(crawled_date) AS lo, max(crawled_date) AS hi FROM joined GROUP BY wk),
rev AS (SELECT j.wk, j.id, sum(j.revenue) AS weekly_gross_revenue FROM joined j JOIN rb ON j.wk = rb.wk
  WHERE j.crawled_date >= rb.hi - 7 GROUP BY j.wk, j.id),
last_day AS (SELECT wk, id, max(crawled_date) AS end_date FROM joined GROUP BY wk, id),
span AS (SELECT l.wk, l.id, l.end_date, greatest(l.end_date - 6, rb.lo) AS start_date FROM last_day l JOIN rb ON l.wk = rb.wk),
moved AS (
  SELECT sp.wk, sp.id, s.rank - e.rank AS rank_change, e.gross_change_per_week, sp.end_date
  FROM span sp
  JOIN joined s ON s.wk = sp.wk AND s.id = sp.id AND s.crawled_date = sp.start_date
  JOIN joined e ON e.wk = sp.wk AND e.id = sp.id AND e.crawled_date = sp.end_date),
titles AS (SELECT DISTINCT id, title, rating FROM joined)
SELECT t.id, t.title, m.wk AS week, CAST(m.rank_change AS INTEGER) AS rank_change,
  CAST(t.rating AS DOUBLE) AS rating, CAST(r.weekly_gross_revenue AS DOUBLE) AS weekly_gross_revenue,
  CAST(m.gross_change_per_week AS DOUBLE) AS gross_change_per_week, m.end_date AS crawled_date
FROM moved m JOIN rev r ON m.wk = r.wk AND m.id = r.id JOIN titles t ON t.id = m.id"""

TITLE_RUN_SUMMARY_SQL = f"""WITH {SILVER_FACTS}
SELECT id, min(crawled_date) AS first_date, max(crawled_date) AS last_date, count(*) AS days,
  min(rank) AS best_rank, sum(revenue) AS total_revenue
FROM silver_facts GROUP BY id"""

TITLE_WEEKLY_SERIES_SQL = f"""WITH {SILVER_FACTS},
first_day AS (SELECT min(crawled_date) AS d0 FROM silver_facts)
SELECT id, CAST(floor((crawled_date - d0) / 7) + 1 AS INTEGER) AS week, min(crawled_date) AS week_start,
  count(*) AS days, min(rank) AS best_rank, sum(revenue) AS revenue
FROM silver_facts, first_day GROUP BY ALL"""

NEXT_WEEK_NUMBER_SQL = """
SELECT CAST(coalesce(max(week), 0) + 1 AS INTEGER) AS week, max(crawled_date) AS marker FROM weekly_movie_report"""

HIGH_WATER_MARK_SQL = "SELECT max(crawled_date) AS mark FROM movie_revenue"

ROW_COUNT_SQL = """
SELECT 'movie_revenue' AS table_name, count(*) AS row_count, count(*) = 0 AS empty FROM movie_revenue"""

PREVIEW_SQL = "SELECT * FROM movie_revenue ORDER BY crawled_date NULLS FIRST, id NULLS FIRST LIMIT 10"

ZONE_SCAN_SQL = "SELECT * FROM movies_detail"

INCREMENTAL_SCAN_SQL = """
SELECT * FROM movie_revenue
WHERE crawled_date IS NOT NULL
  AND ((SELECT max(crawled_date) FROM weekly_movie_report) IS NULL
       OR crawled_date > (SELECT max(crawled_date) FROM weekly_movie_report))"""

PERIOD_FILTER_SQL = """
SELECT * FROM weekly_movie_report WHERE week = (SELECT max(week) FROM weekly_movie_report)"""

DISTINCT_WEEKS_SQL = """
SELECT 1 AS position, 'ALL' AS period
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY week) + 1 AS INTEGER), CAST(week AS VARCHAR)
FROM (SELECT DISTINCT week FROM weekly_movie_report WHERE week IS NOT NULL)"""

METRIC_SERIES_SQL = """
SELECT week, id, title, 'rating' AS metric, CAST(rating AS DOUBLE) AS value FROM weekly_movie_report
UNION ALL SELECT week, id, title, 'weekly_gross_revenue', CAST(weekly_gross_revenue AS DOUBLE) FROM weekly_movie_report
UNION ALL SELECT week, id, title, 'rank_change', CAST(rank_change AS DOUBLE) FROM weekly_movie_report
UNION ALL SELECT week, id, title, 'gross_change_per_week', CAST(gross_change_per_week AS DOUBLE) FROM weekly_movie_report"""


def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


TOP_N_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, week ASC NULLS LAST, id ASC NULLS LAST) AS INTEGER)
    AS position, id, title, week, value
FROM (SELECT id, title, week, {_clean("weekly_gross_revenue")} AS value FROM weekly_movie_report)
ORDER BY value DESC NULLS LAST, week ASC NULLS LAST, id ASC NULLS LAST LIMIT 10"""

TOP_ONE_SQL = f"""
SELECT id, title, week, value
FROM (SELECT id, title, week, {_clean("rank_change")} AS value FROM weekly_movie_report)
ORDER BY value DESC NULLS LAST, week ASC NULLS LAST, id ASC NULLS LAST LIMIT 1"""

TOP_ONE_IN_RANGE_SQL = f"""
SELECT id, title, week, value AS rating
FROM (SELECT id, title, week, {_clean("rating")} AS value FROM weekly_movie_report WHERE rating BETWEEN 0 AND 10)
ORDER BY value DESC NULLS LAST, week ASC NULLS LAST, id ASC NULLS LAST LIMIT 1"""

HEADLINE_METRICS_SQL = f"""
WITH long AS (
  SELECT 'rating' AS metric, id, title, week,
    CASE WHEN {_clean("rating")} BETWEEN 0 AND 10 THEN {_clean("rating")} END AS value FROM weekly_movie_report
  UNION ALL SELECT 'weekly_gross_revenue', id, title, week, {_clean("weekly_gross_revenue")} FROM weekly_movie_report
  UNION ALL SELECT 'rank_change', id, title, week, {_clean("rank_change")} FROM weekly_movie_report
  UNION ALL SELECT 'gross_change_per_week', id, title, week, {_clean("gross_change_per_week")} FROM weekly_movie_report),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, week ASC, id ASC) AS rn
  FROM long WHERE value IS NOT NULL)
SELECT metric, id, title, CAST(week AS INTEGER) AS week, value FROM ranked WHERE rn = 1"""

RANKING_LABELS_SQL = f"""
SELECT position, format('{{}}. {{}} - WEEKLY_GROSS_REVENUE: {{}}', position, title, printf('%.2f', value)) AS label
FROM ({TOP_N_SQL})"""

SEARCH_PATTERN_SQL = f"""WITH {SILVER_DETAILS}
SELECT * FROM silver_details WHERE regexp_matches(genre, 'dr.ma', 'i')"""

SEARCH_EXACT_SQL = f"""WITH {SILVER_DETAILS}
SELECT * FROM silver_details WHERE rating = CAST('7.3' AS FLOAT)"""

SCHEMA_REPORT_SQL = f"""WITH {SILVER_DETAILS}
SELECT * FROM (
  SELECT 1 AS position, 'id' AS column_name, 'string' AS data_type, true AS nullable, count(*) FILTER (WHERE id IS NULL) AS null_count, count(*) AS row_count FROM silver_details
  UNION ALL SELECT 2, 'title', 'string', true, count(*) FILTER (WHERE title IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 3, 'duration', 'string', true, count(*) FILTER (WHERE duration IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 4, 'rating', 'float', true, count(*) FILTER (WHERE rating IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 5, 'director', 'string', true, count(*) FILTER (WHERE director IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 6, 'budget', 'double', true, count(*) FILTER (WHERE budget IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 7, 'worldwide_gross', 'double', true, count(*) FILTER (WHERE worldwide_gross IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 8, 'genre', 'string', true, count(*) FILTER (WHERE genre IS NULL), count(*) FROM silver_details
  UNION ALL SELECT 9, 'crawled_date', 'date', true, count(*) FILTER (WHERE crawled_date IS NULL), count(*) FROM silver_details)"""

# Query name -> result SQL.
CORE_SQL = {
    "parse_amount": PARSE_AMOUNT_SQL,
    "parse_percent": PARSE_PERCENT_SQL,
    "parse_rating": PARSE_RATING_SQL,
    "parse_money": PARSE_MONEY_SQL,
    "strip_phrase": STRIP_PHRASE_SQL,
    "answer_text": ANSWER_TEXT_SQL,
    "drop_null_rows": DROP_NULL_ROWS_SQL,
    "drop_sparse_rows": DROP_SPARSE_ROWS_SQL,
    "drop_rows_containing": DROP_ROWS_CONTAINING_SQL,
    "clean_revenue": CLEAN_REVENUE_SQL,
    "clean_details": CLEAN_DETAILS_SQL,
    "fact_dimension_join": FACT_DIMENSION_JOIN_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "trailing_days": TRAILING_DAYS_SQL,
    "revenue_by_title": REVENUE_BY_TITLE_SQL,
    "last_date_by_title": LAST_DATE_BY_TITLE_SQL,
    "window_start": WINDOW_START_SQL,
    "end_row_lookup": END_ROW_LOOKUP_SQL,
    "start_row_lookup": START_ROW_LOOKUP_SQL,
    "rank_change": RANK_CHANGE_SQL,
    "weekly_report": WEEKLY_REPORT_SQL,
    "weekly_history": WEEKLY_HISTORY_SQL,
    "report_assembly": REPORT_ASSEMBLY_SQL,
    "report_projection": REPORT_PROJECTION_SQL,
    "title_run_summary": TITLE_RUN_SUMMARY_SQL,
    "title_weekly_series": TITLE_WEEKLY_SERIES_SQL,
    "next_week_number": NEXT_WEEK_NUMBER_SQL,
    "high_water_mark": HIGH_WATER_MARK_SQL,
    "row_count": ROW_COUNT_SQL,
    "preview": PREVIEW_SQL,
    "zone_scan": ZONE_SCAN_SQL,
    "incremental_scan": INCREMENTAL_SCAN_SQL,
    "period_filter": PERIOD_FILTER_SQL,
    "distinct_weeks": DISTINCT_WEEKS_SQL,
    "metric_series": METRIC_SERIES_SQL,
    "top_n": TOP_N_SQL,
    "top_one": TOP_ONE_SQL,
    "top_one_in_range": TOP_ONE_IN_RANGE_SQL,
    "headline_metrics": HEADLINE_METRICS_SQL,
    "ranking_labels": RANKING_LABELS_SQL,
    "search_pattern": SEARCH_PATTERN_SQL,
    "search_exact": SEARCH_EXACT_SQL,
    "schema_report": SCHEMA_REPORT_SQL,
}
