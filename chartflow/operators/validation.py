"""Table checks between pipeline stages: counts, markers, schema and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name, its row count and whether it is empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        (F.col("row_count") == 0).alias("empty"),
    )


def high_water_mark(df: DataFrame, date_col: str = "crawled_date") -> DataFrame:
    """One row: ``mark``, the newest date already in a table; NULL when empty."""
    return df.agg(F.max(date_col).alias("mark"))


def next_week_number(report: DataFrame) -> DataFrame:
    """One row: the next report ``week`` (1 for an empty report) and the ``marker`` date."""
    return report.agg(
        (F.coalesce(F.max("week"), F.lit(0)) + 1).cast("int").alias("week"),
        F.max("crawled_date").alias("marker"),
    )


def preview(df: DataFrame, key: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order, for a look at a table."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in key]).limit(n)


def schema_report(df: DataFrame) -> DataFrame:
    """Each column's position, name, type, nullability and NULL count, plus the row count.

    All counts come from one aggregate over the table; NaN is not NULL.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col(f"__n{i}").cast("long").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("__rows").cast("long").alias("row_count"))


def title_run_summary(facts: DataFrame) -> DataFrame:
    """Each title's chart run: first and last date, days charted, best rank, total revenue."""
    return facts.groupBy("id").agg(
        F.min("crawled_date").alias("first_date"),
        F.max("crawled_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.min("rank").alias("best_rank"),
        F.sum("revenue").alias("total_revenue"),
    )


def title_weekly_series(facts: DataFrame, first_day=None) -> DataFrame:
    """Each title's revenue, days charted and best rank per seven-day week.

    Weeks count from ``first_day`` (default: the oldest fact date) as in the
    weekly history, so the series covers a title's whole run rather than one
    report window. Partial aggregation pre-reduces each title in every task.
    """
    first = facts.agg(F.min("crawled_date")).scalar() if first_day is None else F.lit(first_day).cast("date")
    week = (F.floor(F.datediff("crawled_date", first) / 7) + 1).cast("int")
    scoped = facts.where(F.col("crawled_date") >= first).withColumn("week", week)
    return scoped.groupBy("id", "week").agg(
        F.min("crawled_date").alias("week_start"),
        F.count(F.lit(1)).alias("days"),
        F.min("rank").alias("best_rank"),
        F.sum("revenue").alias("revenue"),
    )
