"""Incremental reads by date marker."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_date(df: DataFrame, date_col: str = "crawled_date") -> dt.date | None:
    """The newest date in a table (one scalar aggregate), or None when empty."""
    return df.agg(F.max(date_col)).first()[0]


def after_marker(source: DataFrame, marker: dt.date | None, date_col: str = "crawled_date") -> DataFrame:
    """Source rows dated strictly after ``marker``; every dated row when it is None.

    The marker is a literal, so the predicate reaches the Parquet scan (and
    prunes date partitions of a partitioned table).
    """
    if marker is None:
        return source.where(F.col(date_col).isNotNull())
    return source.where(F.col(date_col) > F.lit(marker))


def incremental_scan(source: DataFrame, target: DataFrame, date_col: str = "crawled_date") -> DataFrame:
    """Source rows newer than the target's newest date; everything when the target is empty.

    Late rows dated on or before the marker are never returned.
    """
    return after_marker(source, newest_date(target, date_col), date_col)
