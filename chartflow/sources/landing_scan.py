"""Parallel reads of the landing facts from a relational database or from files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow import schemas
from chartflow.sources.tables import conform


def jdbc_landing_scan(
    spark: SparkSession,
    url: str,
    table: str = "movie_revenue",
    properties: dict | None = None,
    marker: dt.date | None = None,
    num_partitions: int = 64,
    fetchsize: int = 10000,
) -> DataFrame:
    """Read landing facts over JDBC in ``num_partitions`` parallel range reads on ``crawled_date``.

    The date bounds come from one small aggregate query; the marker filter
    is pushed to the database as a ``WHERE`` clause.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    where = f" WHERE crawled_date > DATE '{marker.isoformat()}'" if marker else ""
    bounds_sql = f"(SELECT MIN(crawled_date) AS lo, MAX(crawled_date) AS hi FROM {table}{where}) b"
    lo, hi = spark.read.jdbc(url, bounds_sql, properties=props).first()
    if lo is None:
        return spark.createDataFrame([], schemas.RAW_FACTS)
    df = spark.read.jdbc(
        url,
        table,
        column="crawled_date",
        lowerBound=str(lo),
        upperBound=str(hi + dt.timedelta(days=1)),
        numPartitions=max(1, min(num_partitions, (hi - lo).days + 1)),
        properties=props,
    )
    if marker:
        df = df.where(F.col("crawled_date") > F.lit(marker))
    return conform(df, schemas.RAW_FACTS, table)


def file_landing_scan(spark: SparkSession, path: str, marker: dt.date | None = None) -> DataFrame:
    """Read landing facts stored as Parquet; the marker filter reaches the scan."""
    df = conform(spark.read.parquet(path), schemas.RAW_FACTS, "movie_revenue")
    if marker:
        df = df.where(F.col("crawled_date") > F.lit(marker))
    return df
