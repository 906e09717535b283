"""Replayed weekly runs against a plain-Python statement of the cleaning and report rules."""

import datetime as dt
import os
import re

import numpy as np
import pytest

from chartflow.jobs import loads
from chartflow.sources.tables import load
from tests.helpers import rows_set

DEC = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*")
PHRASE = "Its Me, Margaret."


def decimal(text):
    m = DEC.fullmatch(text)
    return float(m.group(1)) if m else None


def amount(t):
    return 0.0 if t is None else decimal(t.replace(",", ""))


def percent(t):
    return 0.0 if t is None or t == "-" else decimal(t.replace("%", ""))


def rating(t):
    if t is None:
        return None
    kept = re.sub(r"[^0-9.]", "", t)
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", kept) or not re.search(r"[0-9]", kept):
        return None
    return float(np.float32(kept))


def money(t):
    if t is None:
        return None
    m = re.search(r"[0-9]+(?:\.[0-9]+)?", t)
    if not m:
        return None
    return float(np.float32(m.group(0))) * (1000000.0 if "million" in t else 1.0)


def silver(spark, data_dir):
    facts = []
    for r in load(spark, data_dir, "movie_revenue").collect():
        row = (r.id, r.rank, amount(r.revenue), percent(r.gross_change_per_day), percent(r.gross_change_per_week), r.crawled_date)
        if all(v is not None for v in row):
            facts.append(row)
    details = {}
    for r in load(spark, data_dir, "movies_detail").collect():
        typed = [r.id, r.title, r.duration, rating(r.rating), r.director, money(r.budget), money(r.worldwide_gross), r.genre, r.crawled_date]
        if any(v is None for v in typed):
            continue
        as_text = [str(v) for v in typed]
        if any(PHRASE in t for t in as_text):
            continue
        details[r.id] = (r.title, typed[3])
    return facts, details


def report(increment, details, week):
    kept = [f for f in increment if f[0] in details]
    if not kept:
        return []
    lo, hi = min(f[5] for f in kept), max(f[5] for f in kept)
    by_id = {}
    for f in kept:
        by_id.setdefault(f[0], {})[f[5]] = f
    out = []
    for i, days in by_id.items():
        end = max(days)
        start = max(end - dt.timedelta(days=6), lo)
        recent = [f[2] for d, f in days.items() if d >= hi - dt.timedelta(days=7)]
        if start not in days or not recent:
            continue
        title, rate = details[i]
        out.append((i, title, week, days[start][1] - days[end][1], rate, sum(recent), days[end][4], end))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_weekly_runs(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    facts, details = silver(spark, data_dir)
    stored = load(spark, data_dir, "weekly_movie_report").collect()
    marker = max((r.crawled_date for r in stored if r.crawled_date), default=None)
    week = max((r.week for r in stored if r.week is not None), default=0)
    m0 = marker if marker is not None else min(f[5] for f in facts)
    last = max(f[5] for f in facts)
    want, k = [], 1
    while True:
        day = m0 + dt.timedelta(days=7 * k)
        inc = [f for f in facts if f[5] < day and (marker is None or f[5] > marker)]
        rows = report(inc, details, week + 1)
        if rows:
            want.extend(rows)
            week += 1
            marker = max([marker] + [r[7] for r in rows]) if marker else max(r[7] for r in rows)
        if day > last:
            break
        k += 1
    got = loads.replay_weekly_runs(spark, data_dir)
    assert len(want) > 0
    assert rows_set(got) == rows_set(want)
