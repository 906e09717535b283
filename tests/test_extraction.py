"""Round trips: pages rendered from known rows must parse back to those rows.

All page content below is made up for the tests.
"""

import datetime as dt
import html as htmllib

import pytest
from chartflow import schemas
from chartflow.operators import extraction as X
from chartflow.operators.html_fields import parse

CHART = "https://boxoffice.example.com"
TITLES = "https://titles.example.org"
T0 = dt.datetime(2023, 11, 20, 5, 0, 0)


def cell(cls, text):
    return f'<td class="{cls}">{htmllib.escape(text, quote=False)}</td>'


def chart_row(rank, money, rl, day, week, close=True, extra=""):
    cells = [cell("mojo-header-column", rank), extra,
             f'<td class="a-text-left mojo-field-type-release"><a class="a-link-normal" href="/release/{rl}/?ref_=t{rank}">Film</a></td>',
             cell("a-text-right mojo-field-type-money", money)]
    if day is not None:
        cells.append(cell("mojo-field-type-percent_delta", day))
    if week is not None:
        cells.append(cell("mojo-field-type-percent_delta x", week))
    return "<tr>" + "".join(cells) + ("</tr>" if close else "")


def chart_page(rows):
    return ("<html><body><table><tr><th>Rank</th><th>Release</th></tr>" + "".join(rows)
            + "</table><script>var t='<tr><td>';</script></body></html>")


def release_page(tt):
    link = f'<a class="a-link-normal" href="{TITLES}/title/{tt}/?ref_=x">Title</a>' if tt else "<p>none</p>"
    return f'<html><body><div class="a-box-inner"><h1>Film</h1><p>{link}</p></div></body></html>'


def faq_page(title, fields):
    items = "".join(
        f'<li id="{li}"><div>{q}</div><div>{a}</div></li>' for li, (q, a) in fields.items()
    )
    head = f'<h2 data-testid="subtitle">{title}</h2>' if title is not None else ""
    return f"<html><body>{head}<ul>{items}</ul></body></html>"


@pytest.fixture()
def pages(spark):
    day = "2023-11-18"
    rows_ok = [
        chart_row("1", "$1,234", "rl1", "+5.0%", "-"),
        chart_row("2", "$500", "rl2", "<0.1%", "+1,234.5%", close=False,
                  extra='<td class="mojo-field-type-money-total">$999</td>'),
        chart_row("3", "€77", "rl3", "-1%", None),          # one percent cell: missing_cell
        chart_row("4", "$8", "rl4", "-", "-"),               # release page never fetched
        chart_row("5", "$9", "rl5", "-", "-"),               # release page without a title link
        chart_row("6", "$6", "rl6", "-", "-"),               # same id as row 7 -> duplicate_id
        chart_row("7", "$7", "rl7", "-", "-"),
    ]
    fetches = [
        (1, f"{CHART}/date/{day}/?page=1", T0, 200, chart_page([chart_row("1", "$1", "rl1", "-", "-")])),
        (2, f"{CHART}/date/{day}/?page=1", T0 + dt.timedelta(days=1), 200, chart_page(rows_ok)),
        (3, f"{CHART}/date/{day}/?page=1", T0 + dt.timedelta(days=2), 503, None),
        (4, f"{CHART}/date/2023-11-19/?page=1", T0, 200, chart_page([])),
        (5, f"{CHART}/release/rl1/", T0, 200, release_page("tt0000001")),
        (6, f"{CHART}/release/rl2/", T0, 200, release_page("tt0000002")),
        (7, f"{CHART}/release/rl3/", T0, 200, release_page("tt0000003")),
        (8, f"{CHART}/release/rl5/", T0, 200, release_page(None)),
        (9, f"{CHART}/release/rl6/", T0, 200, release_page("tt0000006")),
        (10, f"{CHART}/release/rl7/", T0, 200, release_page("tt0000006")),
        (11, f"{CHART}/release/rl4/", T0, 429, None),
        (12, f"{TITLES}/title/tt0000001/faq/", T0, 200, faq_page("Pat&#39;s Film", {
            "run-time": ("How long?", "1h 52m"),
            "imdb-rating": ("Rating?", "7.3/10"),
            "director": ("<b>Who directed it?</b>", "Pat O'Neil &amp; Co"),
            "budget": ("", "$45&nbsp;million"),
            "box-office-earnings": ("Earned? Really?", "$1.1 billion"),
            "genre": ("Genre?", ""),
        })),
        (13, f"{TITLES}/title/tt0000002/faq/", T0, 200, faq_page(None, {"genre": ("Genre?", "Drame, Comédie")})),
        (14, f"{TITLES}/title/tt0000002/faq/", T0 - dt.timedelta(days=1), 200, faq_page("Old", {})),
        (15, f"{TITLES}/title/tt0000006/faq/", T0, 404, "<html>404</html>"),
    ]
    return spark.createDataFrame(fetches, schemas.CRAWL_PAGES)


def test_latest_page_fetch(pages):
    latest = {r.url: (r.fetch_id, r.attempts) for r in X.latest_page_fetch(pages).collect()}
    assert latest[f"{CHART}/date/2023-11-18/?page=1"] == (2, 3)
    assert latest[f"{TITLES}/title/tt0000002/faq/"] == (13, 2)
    assert f"{CHART}/release/rl4/" not in latest
    assert f"{TITLES}/title/tt0000006/faq/" not in latest


def test_latest_fetch_ties_by_fetch_id(spark):
    rows = [(1, "u", T0, 200, "a"), (2, "u", T0, 200, "b"), (3, "u", T0, 200, None)]
    got = X.latest_page_fetch(spark.createDataFrame(rows, schemas.CRAWL_PAGES)).first()
    assert (got.fetch_id, got.html, got.attempts) == (2, "b", 3)


def test_extract_chart_rows(pages):
    rows = [tuple(r) for r in X.extract_chart_rows(pages).orderBy("row_no").collect()]
    day = dt.date(2023, 11, 18)
    url = f"{CHART}/date/2023-11-18/?page=1"
    assert [r[2] for r in rows] == [1, 2, 4, 5, 6, 7]
    assert rows[0] == (url, day, 1, "1", "1,234", "/release/rl1/?ref_=t1", "+5.0%", "-")
    assert rows[1] == (url, day, 2, "2", "500", "/release/rl2/?ref_=t2", "<0.1%", "+1,234.5%")


def test_header_only_chart_has_no_rows(pages):
    assert X.extract_chart_rows(pages).where("chart_date = DATE'2023-11-19'").count() == 0


def test_extract_title_id(pages):
    ids = {r.url.rsplit("/", 2)[-2]: r.id for r in X.extract_title_id(pages).collect()}
    assert ids == {"rl1": "tt0000001", "rl2": "tt0000002", "rl3": "tt0000003", "rl6": "tt0000006", "rl7": "tt0000006"}


def test_extract_title_details(pages):
    det = {r.id: r for r in X.extract_title_details(pages).collect()}
    one = det["tt0000001"]
    assert one.title == "Pats Film"
    assert one.duration == "1h 52m"
    assert one.rating == "7.3/10"
    assert one.director == "Pat ONeil & Co"
    assert one.budget == "$45 million"
    assert one.worldwide_gross == " Really?$1.1 billion"
    assert one.genre == ""
    two = det["tt0000002"]
    assert (two.title, two.duration, two.genre) == ("null", "null", "Drame, Comédie")
    assert "tt0000006" not in det


def test_resolve_and_rejects(pages):
    resolved = {(r.id, r.rank) for r in X.resolve_chart_ids(pages).collect()}
    assert resolved == {("tt0000001", 1), ("tt0000002", 2), ("tt0000006", 6), ("tt0000006", 7)}
    rejects = {r.row_no: r.reason for r in X.chart_rejects(pages).collect()}
    assert rejects == {3: "missing_cell", 4: "no_release_page", 5: "no_title_id", 6: "duplicate_id", 7: "duplicate_id"}


def test_details_for_chart(pages):
    rows = {(r.id, r.crawled_date): r for r in X.details_for_chart(pages).collect()}
    assert rows[("tt0000006", dt.date(2023, 11, 18))].title == "null"
    assert rows[("tt0000001", dt.date(2023, 11, 18))].director == "Pat ONeil & Co"
    assert len(rows) == 3


def test_chart_revisions(pages):
    got = [tuple(r) for r in X.chart_revisions(pages).collect()]
    assert got == [(f"{CHART}/date/2023-11-18/?page=1", "/release/rl1/", "1", "1,234")]


def test_chart_revisions_compare_the_first_row_of_a_release(spark):
    url = f"{CHART}/date/2023-11-18/?page=1"
    page = lambda *money: chart_page([chart_row(str(i), m, "rl1", "-", "-") for i, m in enumerate(money)])
    fetches = [(1, url, T0, 200, page("$5", "$6")), (2, url, T0 + dt.timedelta(1), 200, page("$7", "$8"))]
    got = X.chart_revisions(spark.createDataFrame(fetches, schemas.CRAWL_PAGES)).collect()
    assert [tuple(r) for r in got] == [(url, "/release/rl1/", "5", "7")]


def test_page_requests_and_coverage(spark, pages):
    facts = spark.createDataFrame([("tt0000009", 1, "5", "-", "-", dt.date(2023, 11, 18))], schemas.RAW_FACTS)
    req = X.page_requests(pages, facts, "2023-11-18", "2023-11-19")
    kinds = sorted((r.kind, r.url) for r in req.collect())
    assert ("chart", f"{CHART}/date/2023-11-19/?page=1") in kinds
    assert ("release", f"{CHART}/release/rl4/") in kinds
    assert ("faq", f"{TITLES}/title/tt0000009/faq/") in kinds
    assert len([k for k in kinds if k[0] == "release"]) == 7
    cov = {r.url: (r.attempts, r.last_status) for r in X.crawl_coverage(req, pages).collect()}
    assert cov[f"{CHART}/release/rl4/"] == (1, 429)
    assert cov[f"{TITLES}/title/tt0000009/faq/"] == (0, None)
    assert f"{CHART}/release/rl1/" not in cov


def test_tree_tolerates_broken_markup():
    root = parse('<div class="a b"><p>one<p>two</div></span><li id="x">a<li id="y">b')
    assert [p.text() for p in root.find_all("p")] == ["one", "two"]
    assert root.find("li", id="y").text() == "b"
    assert root.find("div", "a").text() == "onetwo"
    assert root.find("div", "a-b") is None
    assert parse(None).find("div") is None


def test_chart_scan_is_pruned(spark, pages, work_dir):
    path = f"{work_dir}/crawl_pages.parquet"
    pages.write.parquet(path)
    plan = X.extract_chart_rows(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(url,https://boxoffice.example.com/date/)" in plan


def test_markup_variations():
    # Made-up markup with the faults fetched pages show.
    page = (
        "<HTML><BODY><Div CLASS='a-box-inner'><!-- <a class=\"a-link-normal\" href=\"/wrong/\"> -->"
        "<script>document.write('<a class=\"a-link-normal\" href=\"/x/\">')</script>"
        "<b><i>Caf&eacute; &#233;t&#xE9; &amp Co</b></i>"
        "<A class=a-link-normal href=/title/tt1/>go</A></Div>"
        "<table><tr><th>h<tr><td class='mojo-header-column'>1<td class=\"mojo-field-type-money\">$5</table>"
    )
    root = parse(page)
    box = root.find("div", "a-box-inner")
    assert box.find("a", "a-link-normal").attrs["href"] == "/title/tt1/"
    assert box.find("b").text() == "Café été & Co"
    rows = root.find_all("tr")
    assert len(rows) == 2
    assert rows[1].find("td", "mojo-field-type-money").text() == "$5"


def test_extract_page_fields(pages):
    fields = X.extract_page_fields(pages)
    got = {(r.kind, r.row_no, r.field): r.value for r in fields.collect() if r.url.endswith("2023-11-18/?page=1")}
    assert got[("chart", 1, "money")] == "$1,234"
    assert got[("chart", 3, "week_change")] is None
    faq = {r.field: r.value for r in fields.where("url like '%tt0000002/faq/'").collect()}
    assert faq["title"] is None and faq["genre"] == "Genre?Drame, Comédie"
    kinds = {r.kind for r in fields.select("kind").distinct().collect()}
    assert kinds == {"chart", "release", "faq"}


def test_chart_load_health_agrees_with_rejects(pages):
    health = {r.chart_date: r for r in X.chart_load_health(pages).collect()}
    day = health[dt.date(2023, 11, 18)]
    assert (day.pages, day.rows, day.loadable) == (1, 7, 2)
    assert (day.missing_cell, day.no_release_page, day.no_title_id, day.duplicate_id) == (1, 1, 1, 2)
    assert dt.date(2023, 11, 19) not in health  # a header-only page has no rows to count
    rejects = X.chart_rejects(pages).count()
    assert sum(r.rows - r.loadable for r in health.values()) == rejects
