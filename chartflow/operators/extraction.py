"""Extraction of chart rows, title ids and title details from stored pages.

Pages arrive as a table of fetches ``(fetch_id, url, fetched_at, status,
html)``. Every extraction first picks each URL's latest successful fetch with
one aggregate by URL (partial aggregation keeps at most one page per URL per
task before the shuffle, so a URL fetched very often costs no more than one
fetched once), then parses pages with ``mapInPandas``: one Python call per
Arrow batch of pages, each page parsed once. Everything after parsing
(trimming, id from link, joins, rejects) is Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions.text import answer_text, drop_currency_symbol, url_segment
from chartflow.session import ship_package

# Default hosts of the chart site and of the title site.
CHART_HOST = "https://boxoffice.example.com"
TITLE_HOST = "https://titles.example.org"

# Detail fields read from a title FAQ page, with the id of their <li> element.
FAQ_FIELDS = [
    ("duration", "run-time"),
    ("rating", "imdb-rating"),
    ("director", "director"),
    ("budget", "budget"),
    ("worldwide_gross", "box-office-earnings"),
    ("genre", "genre"),
]

DETAIL_COLUMNS = ["id", "title"] + [f for f, _ in FAQ_FIELDS]


def _re_host(host: str) -> str:
    return host.replace(".", r"\.")


def slim_html(c: Column | str = "html") -> Column:
    """Page HTML without plain ``<img>`` tags, removed on the JVM before pages go to Python.

    Images are void elements with no text; their long signed links are a
    large share of page bytes, so dropping them cuts Arrow transfer and parse
    time without changing any extracted field. Only tags of well-formed
    attributes go, since a stray quote or ``<`` may belong to the page's text
    or to another tag; the parser reads the others.
    """
    h = F.col(c) if isinstance(c, str) else c
    attribute = r"""\s++[a-z][a-z0-9_:-]*+(?:="[^"<>]*+"|='[^'<>]*+'|=[^\s"'<>=`]++)?+"""
    return F.regexp_replace(h, rf"(?i)<img(?:{attribute})*+\s*+/?+>", "")


def successful(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def chart_url_filter(host: str = CHART_HOST) -> Column:
    """Daily chart pages ``<host>/date/<YYYY-MM-DD>/...``; the prefix test reaches the scan."""
    url = F.col("url")
    return url.startswith(f"{host}/date/") & url.rlike(f"^{_re_host(host)}/date/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/")


def release_url_filter(host: str = CHART_HOST) -> Column:
    url = F.col("url")
    return url.startswith(f"{host}/release/") & url.rlike(f"^{_re_host(host)}/release/[^/?#]+/")


def faq_url_filter(host: str = TITLE_HOST) -> Column:
    url = F.col("url")
    return url.startswith(f"{host}/title/") & url.rlike(f"^{_re_host(host)}/title/[^/?#]+/faq/")


def chart_date_of(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.try_to_date(F.regexp_extract(u, r"/date/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def faq_id_of(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"/title/([^/?#]+)/faq/", 1)


def faq_url(title_id: Column, host: str = TITLE_HOST) -> Column:
    return F.concat(F.lit(f"{host}/title/"), title_id, F.lit("/faq/"))


def release_url(link: Column, host: str = CHART_HOST) -> Column:
    """Absolute release URL of a chart link: chart host plus the link's path, query removed."""
    path = F.regexp_replace(link, r"[?#].*$", "")
    return F.when(path.rlike("^https?://"), path).otherwise(F.concat(F.lit(host), path))


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """Each URL's latest successful fetch (greatest ``fetched_at``, then ``fetch_id``).

    ``attempts`` counts every fetch row of the URL; URLs without a successful
    fetch are absent.
    """
    ok = successful(pages)
    best = F.max(F.when(ok, F.struct("fetched_at", "fetch_id", "html"))).alias("best")
    agg = pages.groupBy("url").agg(best, F.count(F.lit(1)).alias("attempts"))
    return agg.where(F.col("best").isNotNull()).select(
        "url", "best.fetch_id", "best.fetched_at", "best.html", "attempts"
    )


def _latest(pages: DataFrame, url_filter: Column) -> DataFrame:
    return latest_page_fetch(pages.where(url_filter)).select("url", "fetch_id", "html")


# --- parsing inside tasks ---------------------------------------------------

_CHART_SCHEMA = (
    "url string, fetch_id bigint, row_no int, rank string, money string, release_link string, "
    "day_change string, week_change string"
)


_CHART_CELLS = ["rank", "money", "release_link", "day_change", "week_change"]


def _chart_cells(root) -> Iterator[tuple]:
    """``(row_no, *_CHART_CELLS)`` of every table row after the page's first; None where a cell is absent."""
    for row_no, tr in enumerate(root.find_all("tr")[1:], start=1):
        release = tr.find("td", "mojo-field-type-release")
        link = release.find("a") if release is not None else None
        changes = tr.find_all("td", "mojo-field-type-percent_delta")[:2]
        cells = [tr.find("td", "mojo-header-column"), tr.find("td", "mojo-field-type-money"), *changes, None, None]
        rank, money, day, week = (el.text() if el is not None else None for el in cells[:4])
        yield row_no, rank, money, link.attrs.get("href") if link is not None else None, day, week


def _parse_chart_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from chartflow.operators.html_fields import parse

    for batch in batches:
        pages = zip(batch["url"], batch["fetch_id"], batch["html"])
        out = [(url, fetch_id, *row) for url, fetch_id, html in pages for row in _chart_cells(parse(html))]
        yield pd.DataFrame(out, columns=["url", "fetch_id", "row_no", *_CHART_CELLS])


def _title_link(root) -> str | None:
    """Where a release page's first box links to."""
    box = root.find("div", "a-box-inner")
    link = box.find("a", "a-link-normal") if box is not None else None
    return link.attrs.get("href") if link is not None else None


def _faq_texts(root) -> list[str | None]:
    """The title and the answers of ``FAQ_FIELDS`` on a title page; None where an element is absent."""
    found = [root.find("h2", data_testid="subtitle"), *(root.find("li", id=li_id) for _, li_id in FAQ_FIELDS)]
    return [el.text() if el is not None else None for el in found]


def _parse_release_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from chartflow.operators.html_fields import parse

    for batch in batches:
        pages = zip(batch["url"], batch["fetch_id"], batch["html"])
        out = [(url, fetch_id, _title_link(parse(html))) for url, fetch_id, html in pages]
        yield pd.DataFrame(out, columns=["url", "fetch_id", "href"])


def _parse_faq_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from chartflow.operators.html_fields import parse

    for batch in batches:
        pages = zip(batch["url"], batch["fetch_id"], batch["html"])
        out = [(url, fetch_id, *_faq_texts(parse(html))) for url, fetch_id, html in pages]
        yield pd.DataFrame(out, columns=["url", "fetch_id", "title"] + [f for f, _ in FAQ_FIELDS])


def chart_page_rows(chart_pages: DataFrame) -> DataFrame:
    """Every row of every given chart page, with each cell's raw text (NULL if absent)."""
    ship_package(chart_pages.sparkSession)
    parsed = chart_pages.select("url", "fetch_id", slim_html().alias("html")).mapInPandas(
        _parse_chart_batches, _CHART_SCHEMA
    )
    missing = (
        F.col("rank").isNull()
        | F.col("money").isNull()
        | F.col("release_link").isNull()
        | F.col("day_change").isNull()
        | F.col("week_change").isNull()
    )
    return parsed.withColumns({"chart_date": chart_date_of("url"), "missing_cell": missing})


def latest_chart_rows(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Rows of the latest successful fetch of every chart URL."""
    return chart_page_rows(_latest(pages, chart_url_filter(host)))


def loadable_cells(rows: DataFrame, *keys: str) -> DataFrame:
    """Of :func:`chart_page_rows`, those with every cell: rank, revenue (money minus its first character), link, both changes."""
    return rows.where(~F.col("missing_cell")).select(
        *keys,
        "chart_date",
        "row_no",
        "rank",
        drop_currency_symbol("money").alias("revenue"),
        "release_link",
        F.col("day_change").alias("gross_change_per_day"),
        F.col("week_change").alias("gross_change_per_week"),
    )


def extract_chart_rows(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Loadable rows of the latest fetch of every chart page."""
    return loadable_cells(latest_chart_rows(pages, host), "url")


def release_title_ids(release_pages: DataFrame) -> DataFrame:
    """The title id of every given release page (NULL when it has none)."""
    ship_package(release_pages.sparkSession)
    slim = release_pages.select("url", "fetch_id", slim_html().alias("html"))
    seg = url_segment("href")
    parsed = slim.mapInPandas(_parse_release_batches, "url string, fetch_id bigint, href string")
    return parsed.select("url", "fetch_id", F.when(seg != "", seg).alias("id"))


def release_page_ids(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Every latest release page with its title id (NULL when there is none)."""
    return release_title_ids(_latest(pages, release_url_filter(host))).select("url", "id")


def extract_title_id(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Title id of each release page: fifth '/'-piece of the first box's first title link."""
    return release_page_ids(pages, host).where(F.col("id").isNotNull())


def faq_page_details(faq_pages: DataFrame) -> DataFrame:
    """``fetch_id``, title id, title and six answers of every given FAQ page; an absent element gives the text ``null``."""
    ship_package(faq_pages.sparkSession)
    schema = "url string, fetch_id bigint, title string, " + ", ".join(f"{f} string" for f, _ in FAQ_FIELDS)
    parsed = faq_pages.select("url", "fetch_id", slim_html().alias("html")).mapInPandas(_parse_faq_batches, schema)
    null_text = F.lit("null")
    return parsed.select(
        "fetch_id",
        faq_id_of("url").alias("id"),
        F.coalesce(F.translate("title", "'", ""), null_text).alias("title"),
        *[F.coalesce(answer_text(f), null_text).alias(f) for f, _ in FAQ_FIELDS],
    )


def extract_title_details(pages: DataFrame, host: str = TITLE_HOST) -> DataFrame:
    """Title and six answers of each latest FAQ page; an absent element gives the text ``null``."""
    return faq_page_details(_latest(pages, faq_url_filter(host))).drop("fetch_id")


def _rank_int(c: Column) -> Column:
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def _resolved(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    rows = extract_chart_rows(pages, host).withColumn("release_url", release_url(F.col("release_link"), host))
    ids = extract_title_id(pages, host).withColumnRenamed("url", "release_url")
    return rows.join(ids, "release_url", "inner")


def resolve_chart_ids(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Chart rows with the title id of their release page; rows without one are left out."""
    return _resolved(pages, host).select(
        "id",
        _rank_int(F.col("rank")).alias("rank"),
        "revenue",
        "gross_change_per_day",
        "gross_change_per_week",
        F.col("chart_date").alias("crawled_date"),
    )


def details_for_chart(pages: DataFrame, chart_host: str = CHART_HOST, title_host: str = TITLE_HOST) -> DataFrame:
    """One detail row per resolved chart row, dated by the chart; no FAQ page gives ``null`` texts."""
    chart = resolve_chart_ids(pages, chart_host).select("id", "crawled_date")
    details = extract_title_details(pages, title_host)
    joined = chart.join(details, "id", "left")
    return joined.select(
        "id",
        *[F.coalesce(F.col(c), F.lit("null")).alias(c) for c in DETAIL_COLUMNS[1:]],
        "crawled_date",
    )


def linked_release_ids(rows: DataFrame, pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Title ids of only the release pages the given chart rows link to.

    ``rows`` is read twice (for the links, then by the caller), so pass
    materialized rows to parse each chart page once.
    """
    needed = rows.where(F.col("release_link").isNotNull()).select(
        release_url(F.col("release_link"), host).alias("url")
    ).distinct()
    return release_page_ids(pages.where(release_url_filter(host)).join(needed, "url", "left_semi"), host)


def classify_chart_rows(rows: DataFrame, release_ids: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Chart rows (from :func:`chart_page_rows`) with their title ``id`` and a reject ``reason``.

    ``release_ids`` is ``(url, id)`` of the latest release pages
    (:func:`release_page_ids`). ``reason`` is NULL for a loadable row, else
    the first that applies: ``missing_cell`` (a required cell absent, or
    fewer than two percent cells), ``no_release_page`` (no successful fetch of
    the release URL), ``no_title_id`` (the release page yields no id),
    ``duplicate_id`` (another row of the same date resolves to the same id).
    """
    rows = rows.withColumn("release_url", release_url(F.col("release_link"), host))
    ids = release_ids.select(F.col("url").alias("release_url"), F.lit(True).alias("has_page"), "id")
    joined = rows.join(ids, "release_url", "left")
    loadable = ~F.col("missing_cell") & F.col("id").isNotNull()
    # Rows that fail anyway stand alone in the duplicate test, so a day whose
    # rows all fail never forms one large group.
    alone = F.when(~loadable, F.concat_ws("#", "url", F.col("row_no").cast("string")))
    same_id = F.count(F.lit(1)).over(Window.partitionBy("chart_date", F.when(loadable, F.col("id")), alone))
    return joined.withColumn(
        "reason",
        F.when(F.col("missing_cell"), F.lit("missing_cell"))
        .when(F.col("has_page").isNull(), F.lit("no_release_page"))
        .when(F.col("id").isNull(), F.lit("no_title_id"))
        .when(same_id > 1, F.lit("duplicate_id")),
    )


def chart_rejects(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Chart rows of the latest chart pages that cannot be loaded, each with its reason."""
    rows = classify_chart_rows(latest_chart_rows(pages, host), release_page_ids(pages, host), host)
    return rows.where(F.col("reason").isNotNull()).select("url", "row_no", "reason")


def loadable_facts(classified: DataFrame, *more: str) -> DataFrame:
    """Landing fact rows from classified chart rows that have no reject reason, with ``more`` of their columns."""
    return classified.where(F.col("reason").isNull()).select(
        *more,
        "id",
        _rank_int(F.col("rank")).alias("rank"),
        drop_currency_symbol("money").alias("revenue"),
        F.col("day_change").alias("gross_change_per_day"),
        F.col("week_change").alias("gross_change_per_week"),
        F.col("chart_date").alias("crawled_date"),
    )


def details_for_ids(pages: DataFrame, ids: DataFrame, host: str = TITLE_HOST) -> DataFrame:
    """FAQ details of the given ``(id, crawled_date)`` rows; only their FAQ pages are read.

    An id without a FAQ page gets the text ``null`` in every field.
    """
    needed = ids.select(faq_url(F.col("id"), host).alias("url")).distinct()
    linked = pages.where(faq_url_filter(host)).join(needed, "url", "left_semi")
    details = extract_title_details(linked, host)
    joined = ids.join(details, "id", "left")
    return joined.select(
        "id", *[F.coalesce(F.col(c), F.lit("null")).alias(c) for c in DETAIL_COLUMNS[1:]], "crawled_date"
    )


def chart_page_number(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"[?&]page=([0-9]+)", 1).try_cast("int")


def chart_url(day: Column, page: Column, host: str = CHART_HOST) -> Column:
    return F.concat(F.lit(f"{host}/date/"), F.date_format(day, "yyyy-MM-dd"), F.lit("/?page="), page.cast("string"))


def pages_per_date(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """One row ``n``: the most page numbers seen for any chart date."""
    charts = pages.where(chart_url_filter(host)).select(
        chart_date_of("url").alias("d"), chart_page_number("url").alias("k")
    )
    per_date = charts.groupBy("d").agg(F.count_distinct("k").alias("n"))
    return per_date.agg(F.coalesce(F.max("n"), F.lit(0)).cast("int").alias("n"))


def page_requests(
    pages: DataFrame,
    facts: DataFrame,
    start,
    end,
    n: int | None = None,
    chart_host: str = CHART_HOST,
    title_host: str = TITLE_HOST,
) -> DataFrame:
    """URLs a load of ``[start, end]`` needs: chart pages, their release pages, title FAQ pages."""
    spark = pages.sparkSession
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    # One row per (date, page number): bounded by the date span times pages a day.
    n_pages = F.lit(n) if n is not None else pages_per_date(pages, chart_host).select("n").scalar()
    grid = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("d"))
    grid = grid.select("d", F.explode(F.sequence(F.lit(1), F.greatest(n_pages, F.lit(1)))).alias("k")).where(
        F.col("k") <= n_pages
    )
    charts = grid.select(F.lit("chart").alias("kind"), chart_url(F.col("d"), F.col("k"), chart_host).alias("url"))
    rows = latest_chart_rows(pages.where(chart_date_of("url").between(lo, hi)), chart_host)
    releases = rows.where(F.col("release_link").isNotNull()).select(
        F.lit("release").alias("kind"), release_url(F.col("release_link"), chart_host).alias("url")
    )
    faqs = facts.where(F.col("crawled_date").between(lo, hi) & F.col("id").isNotNull()).select(
        F.lit("faq").alias("kind"), faq_url(F.col("id"), title_host).alias("url")
    )
    return charts.unionByName(releases).unionByName(faqs).distinct()


def crawl_coverage(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requested URLs with no successful fetch: attempts so far and the latest status."""
    ok = successful(pages)
    per_url = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("last"),
        F.max(ok.cast("int")).alias("has_ok"),
    )
    joined = requests.join(per_url, "url", "left")
    return joined.where(F.coalesce(F.col("has_ok"), F.lit(0)) == 0).select(
        "kind",
        "url",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("last.status").alias("last_status"),
    )


def chart_revisions(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Chart rows whose revenue text changed between a page's first and latest successful fetch.

    Rows of the two fetches are paired by release link. Links carry a
    tracking query that changes from fetch to fetch, so the pairing key (and
    the ``release_link`` returned) is the link with its query removed. Of
    several rows of one fetch with the same key the first counts.
    """
    charts = pages.where(chart_url_filter(host))
    ok = successful(charts)
    fetch = F.when(ok, F.struct("fetched_at", "fetch_id", "html"))
    per_url = charts.groupBy("url").agg(
        F.count(F.when(ok, F.lit(1))).alias("n_ok"), F.min(fetch).alias("first"), F.max(fetch).alias("latest")
    )
    both = per_url.where(F.col("n_ok") >= 2).select(
        "url",
        F.inline(
            F.array(
                F.struct(F.lit("first").alias("which"), F.col("first.fetch_id").alias("fetch_id"), F.col("first.html").alias("html")),
                F.struct(F.lit("latest").alias("which"), F.col("latest.fetch_id").alias("fetch_id"), F.col("latest.html").alias("html")),
            )
        ),
    )
    rows = chart_page_rows(both.select("url", "fetch_id", "html"))
    which = both.select("url", "fetch_id", "which")
    rows = rows.where(~F.col("missing_cell")).join(which, ["url", "fetch_id"])
    row = F.struct("row_no", drop_currency_symbol("money").alias("revenue"))
    first_of = lambda fetch: F.min(F.when(F.col("which") == fetch, row))
    paired = rows.groupBy("url", F.regexp_replace("release_link", r"(?s)\?.*$", "").alias("release_link")).agg(
        first_of("first").alias("first"), first_of("latest").alias("latest")
    )
    paired = paired.where("first IS NOT NULL AND latest IS NOT NULL").select(
        "url", "release_link", F.col("first.revenue").alias("first_revenue"), F.col("latest.revenue").alias("latest_revenue")
    )
    return paired.where(~F.col("first_revenue").eqNullSafe(F.col("latest_revenue")))


_FIELDS_SCHEMA = "url string, kind string, row_no int, field string, value string"


def _page_fields_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from chartflow.operators.html_fields import parse

    for batch in batches:
        out = []
        for url, kind, html in zip(batch["url"], batch["kind"], batch["html"]):
            root = parse(html)
            if kind == "chart":
                for row_no, *cells in _chart_cells(root):
                    out.extend((url, kind, row_no, f, v) for f, v in zip(_CHART_CELLS, cells))
            elif kind == "release":
                out.append((url, kind, 0, "title_link", _title_link(root)))
            elif kind == "faq":
                fields = ["title", *(field for field, _ in FAQ_FIELDS)]
                out.extend((url, kind, 0, f, v) for f, v in zip(fields, _faq_texts(root)))
        yield pd.DataFrame(out, columns=["url", "kind", "row_no", "field", "value"])


def page_kind(chart_host: str = CHART_HOST, title_host: str = TITLE_HOST) -> Column:
    """``chart``, ``release``, ``faq`` or ``other`` for a page URL."""
    return (
        F.when(chart_url_filter(chart_host), F.lit("chart"))
        .when(release_url_filter(chart_host), F.lit("release"))
        .when(faq_url_filter(title_host), F.lit("faq"))
        .otherwise(F.lit("other"))
    )


def extract_page_fields(pages: DataFrame, chart_host: str = CHART_HOST, title_host: str = TITLE_HOST) -> DataFrame:
    """Every field of every latest page, in long form: ``(url, kind, row_no, field, value)``.

    Chart pages give one group of fields per table row (``row_no`` from 1);
    release and FAQ pages give page-level fields (``row_no`` 0). ``value`` is
    the raw element text (entities decoded, untrimmed) or NULL when the
    element is absent, so fill rates per field and kind are one aggregate away.
    Pages of other kinds are skipped.
    """
    latest = latest_page_fetch(pages.where(page_kind(chart_host, title_host) != "other"))
    ship_package(pages.sparkSession)
    typed = latest.select("url", page_kind(chart_host, title_host).alias("kind"), slim_html().alias("html"))
    return typed.mapInPandas(_page_fields_batches, _FIELDS_SCHEMA)


REJECT_REASONS = ["missing_cell", "no_release_page", "no_title_id", "duplicate_id"]


def chart_load_health(pages: DataFrame, host: str = CHART_HOST) -> DataFrame:
    """Per chart date: rows on the latest chart pages, rows loadable, and rejects by reason.

    One aggregate by date over the classified rows; watching it over time
    shows when the chart layout or the release pages change.
    """
    rows = classify_chart_rows(latest_chart_rows(pages, host), release_page_ids(pages, host), host)
    per_reason = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return rows.groupBy("chart_date").agg(
        F.count_distinct("url").cast("long").alias("pages"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("loadable"),
        *per_reason,
    )
