import datetime as dt
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chartflow import schemas
from chartflow.operators import extraction as X
from chartflow.operators.refetches import refetch_yield
from chartflow.sources.tables import load
from tests.test_extraction import CHART, TITLES, chart_page, chart_row, faq_page, release_page

NIGHT = dt.datetime(2023, 11, 20, 23, 0)


def test_counts_changed_content_only(spark):
    """All pages are made up for the test."""
    chart = lambda money, ref="a": chart_page([chart_row("1", money, "rl1", "-", "-").replace("ref_=t1", f"ref_={ref}")])
    hours = lambda n: NIGHT + dt.timedelta(hours=n)
    urls = f"{CHART}/date/2023-11-18/?page=1", f"{CHART}/release/rl1/", f"{TITLES}/title/tt1/faq/", f"{CHART}/daily/"
    fetches = [
        (urls[0], hours(0), 200, chart("$5")),
        (urls[0], hours(0.5), 200, chart("$5", "b")),  # same day, another tracking query
        (urls[0], hours(0.7), 503, None),
        (urls[0], hours(2), 200, chart("$6")),  # the next day
        (urls[1], hours(0), 200, release_page(None)),
        (urls[1], hours(48), 200, release_page(None) + "<p>more</p>"),
        (urls[1], hours(48.5), 200, release_page("tt1")),
        (urls[2], hours(0), 200, faq_page("It", {"genre": ("Genre?", "Drama  now")})),
        (urls[2], hours(0), 200, faq_page("It", {"genre": ("What genre?", "Drama&nbsp;now")})),
        (urls[2], hours(0.1), 200, faq_page("it", {"genre": ("Genre?", "Drama now")})),
        (urls[3], hours(0), 200, "a"),
        (urls[3], hours(72), 200, "b"),
    ]
    pages = spark.createDataFrame([(i, *f) for i, f in enumerate(fetches)], schemas.CRAWL_PAGES)
    got = sorted(tuple(r) for r in refetch_yield(pages).collect())
    assert got == [("chart", 0, 1, 0), ("chart", 1, 1, 1), ("faq", 0, 2, 1), ("other", 3, 1, 0), ("release", 0, 1, 1), ("release", 2, 1, 0)]


def test_equals_comparing_fetch_by_fetch(spark):
    pages = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "crawl_pages")
    kinds = {r.fetch_id: r.kind for r in pages.select("fetch_id", X.page_kind().alias("kind")).collect()}
    ok = pages.where("status = 200 AND html IS NOT NULL")
    # Each fetch becomes the only one of its page: its number goes into the part of the URL that the extraction ignores.
    alone = ok.withColumn("url", F.concat("url", F.lit("&only="), "fetch_id"))
    content = defaultdict(list)
    cut = lambda v: " ".join(v.split("?ref_=")[0].split()) if isinstance(v, str) else v
    for rows in (X.extract_chart_rows(alone), X.extract_title_id(alone)):
        for r in rows.collect():
            own = r.asDict()
            content[int(own.pop("url").split("&only=")[1])].append(tuple(cut(v) for v in own.values()))
    details = X.faq_page_details(ok.where(X.faq_url_filter()))
    for r in details.collect():
        own = r.asDict()
        content[own.pop("fetch_id")].append(tuple(" ".join(v.split()) for v in own.values()))
    fetches, wanted = defaultdict(list), defaultdict(Counter)
    for r in ok.select("url", "fetched_at", "fetch_id").collect():
        fetches[r.url].append((r.fetched_at, r.fetch_id))
    for own in fetches.values():
        own.sort()
        for (t0, a), (t1, b) in zip(own, own[1:]):
            counts = wanted[kinds[b], (t1.date() - t0.date()).days]
            counts["refetches"] += 1
            counts["changed"] += sorted(content.get(a, [])) != sorted(content.get(b, []))
    got = {(r.kind, r.days): (r.refetches, r.changed) for r in refetch_yield(pages).collect()}
    assert got == {k: (c["refetches"], c["changed"]) for k, c in wanted.items()}
    assert sum(n for n, _ in got.values()) == sum(map(len, fetches.values())) - len(fetches)
