"""Analysis queries against plain-Python statements of their rules, over the stored tables and hand cases."""

import ast
import datetime as dt
import os
from collections import defaultdict

import pytest

from chartflow import schemas
from chartflow.jobs import analysis, core, loads
from chartflow.operators import cleaning, extraction, report
from chartflow.operators.analysis import latest_facts, title_detail_history
from chartflow.plans import pipeline
from chartflow.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_coverage_adds_up(spark, data_dir):
    rows = analysis.revenue_coverage(spark, data_dir).collect()
    facts = spark.read.parquet(f"{data_dir}/movie_revenue.parquet")
    per_date, shares = defaultdict(int), defaultdict(float)
    for r in rows:
        per_date[r.crawled_date] += r.facts
        shares[r.crawled_date] += r.share or 0
    assert per_date == {r.crawled_date: r["count"] for r in facts.groupBy("crawled_date").count().collect()}
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    assert sum(r.facts for r in rows if r.outcome == "reportable") == core.fact_dimension_join(spark, data_dir).count()


def test_genre_shares_equal_plain_sums(spark, data_dir):
    first = min(r.crawled_date for r in core.clean_revenue(spark, data_dir).collect())
    revenue, titles = defaultdict(float), defaultdict(set)
    for r in core.fact_dimension_join(spark, data_dir).collect():
        genres = {g.strip().lower() for g in (r.genre or "").split(",")} - {"", "null"} or {"unknown"}
        for g in genres:
            revenue[(r.crawled_date - first).days // 7 + 1, g] += r.revenue / len(genres)
            titles[(r.crawled_date - first).days // 7 + 1, g].add(r.id)
    got = {(r.week, r.genre): r for r in analysis.genre_revenue_share(spark, data_dir).collect()}
    assert got.keys() == revenue.keys()
    assert all(abs(got[k].revenue - v) < 1e-6 * max(1, v) and got[k].titles == len(titles[k]) for k, v in revenue.items())


def test_detail_versions_equal_a_plain_walk(spark, data_dir):
    last = {}
    for b in sorted(spark.read.parquet(f"{data_dir}/chart_batches.parquet").where("kind = 'detail'").collect(), key=lambda b: (b.arrived_at, b.batch_id)):
        try:
            records = ast.literal_eval(b.payload)
        except (ValueError, SyntaxError):
            continue
        for r in records:
            if r.get("id") is not None and r.get("crawled_date"):
                last[r["id"], dt.date.fromisoformat(r["crawled_date"])] = tuple(r.get(c) for c in ("title", "duration", "rating", "director", "budget", "worldwide_gross", "genre"))
    want = {}
    for (title, date), texts in sorted(last.items()):
        versions = want.setdefault(title, [])
        if not versions or versions[-1][0] != texts:
            versions.append((texts, date))
    got = defaultdict(list)
    for r in sorted(analysis.title_detail_history(spark, data_dir).collect(), key=lambda r: (r.id, r.version)):
        assert r.version == len(got[r.id]) + 1
        assert r.valid_to == (want[r.id][r.version][1] if r.version < len(want[r.id]) else None)
        got[r.id].append((tuple(r[2:9]), r.valid_from))
    assert got == want


def test_going_back_is_a_new_version(spark):
    record = lambda day, title: f"[{{'id': 'a', 'title': '{title}', 'crawled_date': '2023-10-0{day}'}}]"
    at = dt.datetime(2023, 10, 9)
    rows = [(n, "detail", dt.date(2023, 10, d), at, record(d, t)) for n, (d, t) in enumerate([(3, "X"), (1, "X"), (2, "Y"), (4, "X"), (2, "Y")])]
    got = title_detail_history(spark.createDataFrame(rows, schemas.CHART_BATCHES)).orderBy("version").collect()
    assert [(r.version, r.title, r.valid_from.day) for r in got] == [(1, "X", 1), (2, "Y", 2), (3, "X", 3)]


def test_reconciliation_finds_every_disagreement(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    amount = lambda text: 0.0 if text is None else float(text.replace(",", "")) if text.strip() else None
    landing = {(r.crawled_date, r.id): amount(r.revenue) for r in read("movie_revenue").collect()}
    batches = {}
    for b in sorted(read("chart_batches").where("kind = 'revenue'").collect(), key=lambda b: (b.arrived_at, b.batch_id)):
        try:
            batches.update({(dt.date.fromisoformat(r["crawled_date"]), r["id"]): amount(r["revenue"]) for r in ast.literal_eval(b.payload)})
        except (ValueError, SyntaxError):
            continue
    resolved = defaultdict(list)
    for r in loads.resolve_chart_ids(spark, data_dir).collect():
        resolved[r.crawled_date, r.id].append(amount(r.revenue.lstrip("$")))
    sources = [{k: v[0] for k, v in resolved.items() if len(v) == 1}, batches, landing]
    dates = [{d for d, _ in s} for s in sources]
    want = {}
    for key in set().union(*sources):
        covering = [s for s, d in zip(sources, dates) if key[0] in d]
        if len(covering) > 1 and (any(key not in s for s in covering) or len({s[key] for s in covering}) > 1):
            want[key] = tuple(s.get(key) for s in sources)
    got = {(r.crawled_date, r.id): (r.page_revenue, r.batch_revenue, r.landing_revenue) for r in analysis.source_reconciliation(spark, data_dir).collect()}
    assert got == want


def test_crawl_to_report_appends_the_next_week(spark, data_dir):
    rows = analysis.crawl_to_report(spark, data_dir)
    newest = spark.read.parquet(f"{data_dir}/weekly_movie_report.parquet").agg({"week": "max"}).first()[0]
    assert rows.columns == [f.name for f in schemas.REPORT.fields]
    assert {r.week for r in rows.collect()} == {newest + 1}


@pytest.mark.parametrize("folder, least", [("sf0.1", 10), ("odd", 0)])
def test_restatement_equals_comparing_both_reports(spark, folder, least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    texts = ("rank", "revenue", "gross_change_per_day", "gross_change_per_week")
    latest = {(r.crawled_date, r.id): tuple(r[t] for t in texts) for r in read("movie_revenue").collect()}
    seen = {}
    for b in sorted(read("chart_batches").where("kind = 'revenue'").collect(), key=lambda b: (b.arrived_at, b.batch_id)):
        try:
            records = ast.literal_eval(b.payload)
        except (ValueError, SyntaxError):
            continue
        for r in records:
            key = dt.date.fromisoformat(r["crawled_date"]), r["id"]
            latest[key], seen[key] = (int(r["rank"]), *(r[t] for t in texts[1:])), b.arrived_at
    fetched = {r.url: r.fetched_at for r in extraction.latest_page_fetch(read("crawl_pages")).collect()}
    ids = {r.url: r.id for r in loads.extract_title_id(spark, data_dir).collect()}
    rows = defaultdict(list)
    for r in loads.extract_chart_rows(spark, data_dir).collect():
        if (title := ids.get(extraction.CHART_HOST + r.release_link.split("?")[0])) is not None:
            rows[r.chart_date, title].append((fetched[r.url], (int(r["rank"]), *(r[t] for t in texts[1:]))))
    for key, own in rows.items():
        if len(own) == 1 and own[0][0] >= seen.get(key, own[0][0]):
            latest[key] = own[0][1]
    wh = analysis.landed_crawl(spark, data_dir, "landed")
    landed, details = wh.landing_facts.read(), cleaning.clean_details(wh.landing_details.read())
    restated = spark.createDataFrame([(i, *values, day) for (day, i), values in latest.items()], schemas.RAW_FACTS)
    first = min(r.crawled_date for r in landed.collect())
    figures = lambda r: (r.rank_change, round(r.weekly_gross_revenue, 2), r.gross_change_per_week)
    reports = [{(r.week, r.id): figures(r) for r in report.weekly_history(cleaning.clean_revenue(f), details, first).collect()} for f in (landed, restated)]
    want = {k: tuple(r.get(k) for r in reports) for k in reports[0].keys() | reports[1].keys() if reports[0].get(k) != reports[1].get(k)}
    side = lambda r, which: None if r[f"{which}_revenue"] is None else (r[f"{which}_rank_change"], round(r[f"{which}_revenue"], 2), r[f"{which}_gross_change"])
    got = {(r.week, r.id): (side(r, "old"), side(r, "new")) for r in analysis.report_restatement(spark, data_dir).collect()}
    assert got == want and len(got) >= least


def test_agreeing_sources_change_nothing(spark, work_dir):
    """One title charted for a week, in the landing facts and, later, in a batch delivered twice."""
    facts = [("a", 1, "1,000", "-", "-", dt.date(2023, 10, d)) for d in range(1, 8)]
    names = [f.name for f in schemas.RAW_FACTS.fields]
    payload = lambda rows: str([{n: str(v) for n, v in zip(names, f)} for f in rows])
    batch = lambda n, rows: (n, "revenue", dt.date(2023, 10, 7), dt.datetime(2023, 10, 9, n), payload(rows))
    details = spark.createDataFrame([("a", "A", "1h", "7.3", "Pat", "$5 million", "$9 million", "Drama", dt.date(2023, 10, 7))], schemas.RAW_DETAILS)
    landed = spark.createDataFrame(facts, schemas.RAW_FACTS)
    wh = Warehouse(spark, work_dir, stored_facts=landed)
    wh.landing_details.write(details)
    none = spark.createDataFrame([], schemas.CRAWL_PAGES)
    changes = lambda *batches: pipeline.restate_report(wh, latest_facts(none, spark.createDataFrame(batches, schemas.CHART_BATCHES), landed)).collect()
    assert changes(batch(1, facts), batch(1, facts)) == []
    (row,) = changes(batch(1, facts), batch(2, [("a", 3, "2,000", "-", "-", dt.date(2023, 10, 7))]))
    assert tuple(row) == (1, "a", "A", 0, -2, 7000.0, 8000.0, 0.0, 0.0)
    assert wh.restated_report.read().first()["weekly_gross_revenue"] == 8000.0
