"""Extraction over the stored pages against a string-splitting brute force.

The brute force never builds a tree: it picks each URL's latest successful
fetch with plain Python, cuts pages at tag boundaries with regular
expressions and decodes entities with the standard library.
"""

import html
import os
import re

import pytest

from chartflow.jobs import loads
from chartflow.sources.tables import load

CHART = re.compile(r"^https://boxoffice\.example\.com/date/(\d{4}-\d{2}-\d{2})/")
RELEASE = re.compile(r"^https://boxoffice\.example\.com/release/[^/?#]+/")
FAQ = re.compile(r"^https://titles\.example\.org/title/([^/?#]+)/faq/")
TAG = re.compile(r"<[^>]*>")
FAQ_IDS = ["run-time", "imdb-rating", "director", "budget", "box-office-earnings", "genre"]


def text_of(fragment):
    fragment = re.sub(r"(?is)<script\b.*?</script>", "", fragment)
    return html.unescape(TAG.sub("", fragment))


def classes(tag):
    m = re.search(r"""class\s*=\s*["']([^"']*)["']""", tag)
    return m.group(1).split() if m else []


def latest_pages(spark, data_dir):
    best = {}
    for r in load(spark, data_dir, "crawl_pages").collect():
        if r.status != 200 or r.html is None:
            continue
        key = (r.fetched_at, r.fetch_id)
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r.html)
    return {u: h for u, (_, h) in best.items()}


def cells(row):
    """(classes, inner html) of each td of a row, an unclosed td ending at the next td."""
    out = []
    for m in re.finditer(r"<td\b[^>]*>", row):
        rest = row[m.end():]
        end = re.search(r"</td>|<td\b|</tr>", rest)
        out.append((classes(m.group(0)), rest[: end.start()] if end else rest))
    return out


def chart_rows(url, page):
    rows = re.split(r"<tr\b[^>]*>", page)[2:]
    out = []
    for i, row in enumerate(rows, start=1):
        row = re.split(r"</table>", row)[0]
        cs = cells(row)
        def first(token):
            return next((inner for cl, inner in cs if token in cl), None)
        rank, money, rel = first("mojo-header-column"), first("mojo-field-type-money"), first("mojo-field-type-release")
        pct = [inner for cl, inner in cs if "mojo-field-type-percent_delta" in cl]
        link = re.search(r"""<a\b[^>]*href\s*=\s*["']([^"']*)["']""", rel) if rel is not None else None
        if rank is None or money is None or link is None or len(pct) < 2:
            continue
        out.append((url, i, text_of(rank), text_of(money)[1:], html.unescape(link.group(1)), text_of(pct[0]), text_of(pct[1])))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def folder(spark, request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, latest_pages(spark, data_dir)


def test_chart_rows(spark, folder):
    data_dir, pages = folder
    want = set()
    for url, page in pages.items():
        if CHART.match(url):
            want.update(chart_rows(url, page))
    got = {(r.url, r.row_no, r.rank, r.revenue, r.release_link, r.gross_change_per_day, r.gross_change_per_week)
           for r in loads.extract_chart_rows(spark, data_dir).collect()}
    assert got == want


def test_title_ids(spark, folder):
    data_dir, pages = folder
    want = set()
    for url, page in pages.items():
        if not RELEASE.match(url):
            continue
        box = re.search(r"""<div\b[^>]*class\s*=\s*["'][^"']*\ba-box-inner\b[^"']*["'][^>]*>""", page)
        if not box:
            continue
        body = page[box.end():]
        body = body[: body.find("</div>")] if "</div>" in body else body
        for a in re.finditer(r"<a\b[^>]*>", body):
            if "a-link-normal" in classes(a.group(0)):
                href = re.search(r"""href\s*=\s*["']([^"']*)["']""", a.group(0))
                parts = html.unescape(href.group(1)).split("/") if href else []
                if len(parts) >= 5 and parts[4]:
                    want.add((url, parts[4]))
                break
    got = {(r.url, r.id) for r in loads.extract_title_id(spark, data_dir).collect()}
    assert got == want


def test_title_details(spark, folder):
    data_dir, pages = folder
    want = set()
    for url, page in pages.items():
        m = FAQ.match(url)
        if not m:
            continue
        h2 = re.search(r"""<h2\b[^>]*data-testid\s*=\s*["']subtitle["'][^>]*>(.*?)</h2>""", page, re.S)
        title = text_of(h2.group(1)).replace("'", "") if h2 else "null"
        values = []
        for li_id in FAQ_IDS:
            li = re.search(rf"""<li\b[^>]*\bid\s*=\s*["']{li_id}["'][^>]*>(.*?)(?:</li>|<li\b|</ul>)""", page, re.S)
            if not li:
                values.append("null")
                continue
            t = text_of(li.group(1))
            values.append((t.split("?", 1)[1] if "?" in t else t).replace("'", ""))
        want.add((m.group(1), title, *values))
    got = {tuple(r) for r in loads.extract_title_details(spark, data_dir).collect()}
    assert got == want
