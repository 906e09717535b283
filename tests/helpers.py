"""Small builders shared by the tests."""

import datetime as dt
import math

from chartflow import schemas


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def facts_df(spark, rows, raw=False):
    """Facts from (id, rank, revenue, day, week, date) tuples."""
    schema = schemas.RAW_FACTS if raw else schemas.SILVER_FACTS
    return spark.createDataFrame([(i, r, v, dc, wc, d(t) if isinstance(t, str) else t) for i, r, v, dc, wc, t in rows], schema)


def details_df(spark, rows, raw=False):
    schema = schemas.RAW_DETAILS if raw else schemas.SILVER_DETAILS
    return spark.createDataFrame(rows, schema)


def silver_detail(i, title="T", rating=7.0):
    return (i, title, "90 minutes", rating, "Pat", 1.0, 2.0, "Drama", d("2023-10-01"))


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def rows_set(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
