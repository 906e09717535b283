"""Keyed loads of delivered batches against a plain-Python brute force over the same tables."""

import ast
import datetime as dt
import os
import re

import pytest

from chartflow.jobs import loads
from chartflow.sources.tables import load
from tests.helpers import rows_set

FACT_COLS = ["id", "rank", "revenue", "gross_change_per_day", "gross_change_per_week", "crawled_date"]
DETAIL_ATTRS = ["title", "duration", "rating", "director", "budget", "worldwide_gross", "genre"]


def as_int(text):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text or "")
    return int(m.group(1)) if m else None


def as_date(text):
    try:
        return dt.date.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def amount(text):
    if text is None:
        return 0.0
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*", text.replace(",", ""))
    return float(m.group(1)) if m else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    batches = sorted(
        {r.batch_id: r for r in load(spark, data_dir, "chart_batches").collect()}.values(),
        key=lambda r: (r.arrived_at, r.batch_id),
    )
    records = {"revenue": [], "detail": []}
    for b in batches:
        try:
            recs = ast.literal_eval(b.payload)
        except (ValueError, SyntaxError):
            continue
        records.setdefault(b.kind, []).extend(recs)
    facts = [tuple(r) for r in load(spark, data_dir, "movie_revenue").collect()]
    details = {r.id: tuple(r) for r in load(spark, data_dir, "movies_detail").collect()}
    return data_dir, records, facts, details


def expected_facts(records, facts):
    table = list(facts)
    keys = {(f[5], f[0]) for f in facts}
    for rec in records["revenue"]:
        key = (as_date(rec.get("crawled_date")), rec.get("id"))
        if key[0] is None or key[1] is None or key in keys:
            continue
        keys.add(key)
        table.append((rec["id"], as_int(rec.get("rank")), rec.get("revenue"), rec.get("gross_change_per_day"),
                      rec.get("gross_change_per_week"), key[0]))
    return table


def test_keyed_insert(spark, tables):
    data_dir, records, facts, _ = tables
    assert rows_set(loads.keyed_insert(spark, data_dir)) == rows_set(expected_facts(records, facts))


def test_load_and_stream_equal_brute_force(spark, tables):
    data_dir, records, facts, _ = tables
    want = rows_set(expected_facts(records, facts))
    assert rows_set(loads.load_record_batches(spark, data_dir)) == want
    assert rows_set(loads.stream_ingest(spark, data_dir)) == want


def test_dimension_upsert(spark, tables):
    data_dir, records, _, details = tables
    table = dict(details)
    for rec in records["detail"]:
        i = rec.get("id")
        if i is None:
            continue
        if i not in table:
            table[i] = (i, *[rec.get(a) for a in DETAIL_ATTRS], None)
        table[i] = (*table[i][:-1], as_date(rec.get("crawled_date")))
    assert rows_set(loads.dimension_upsert(spark, data_dir)) == rows_set(list(table.values()))


def test_stream_daily_totals(spark, tables):
    data_dir, records, _, _ = tables
    seen, totals = set(), {}
    for rec in records["revenue"]:
        key = (as_date(rec.get("crawled_date")), rec.get("id"))
        if key[0] is None or key[1] is None or key in seen:
            continue
        seen.add(key)
        titles, total = totals.get(key[0], (0, None))
        a = amount(rec.get("revenue"))
        totals[key[0]] = (titles + 1, total if a is None else (a if total is None else total + a))
    want = [(d, n, t) for d, (n, t) in totals.items()]
    assert rows_set(loads.stream_daily_totals(spark, data_dir)) == rows_set(want)
