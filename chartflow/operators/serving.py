"""Serving queries over the gold report and the silver details.

Everything returns a lazy DataFrame; top-k requests plan as
``TakeOrderedAndProject`` (a per-partition top-k followed by a merge of at
most ``n`` rows per partition), never a full sort of the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The four report measures a user can rank or chart, in display order.
METRICS = ["rating", "weekly_gross_revenue", "rank_change", "gross_change_per_week"]

ALL = "ALL"


def period_filter(report: DataFrame, period: int | str = ALL) -> DataFrame:
    """Rows of one week, or every row for ``ALL``."""
    if str(period).upper() == ALL:
        return report
    return report.where(F.col("week") == F.lit(int(period)))


def distinct_weeks(report: DataFrame) -> DataFrame:
    """Periods a user can choose: ``ALL`` at position 1, then each week ascending."""
    weeks = report.where(F.col("week").isNotNull()).select("week").distinct()
    # The distinct weeks are few (one per weekly run), so numbering them in
    # one ordered window is cheap.
    numbered = weeks.select(
        (F.row_number().over(Window.orderBy("week")) + 1).cast("int").alias("position"),
        F.col("week").cast("string").alias("period"),
    )
    head = report.sparkSession.createDataFrame([(1, ALL)], "position int, period string")
    return head.unionByName(numbered)


def metric_series(report: DataFrame, period: int | str = ALL) -> DataFrame:
    """The per-row values charted for each measure, in long form (NULL kept)."""
    rows = period_filter(report, period).select(
        "week", "id", "title", *[F.col(m).cast("double").alias(m) for m in METRICS]
    )
    return rows.unpivot(["week", "id", "title"], METRICS, "metric", "value").select(
        "week", "id", "title", "metric", "value"
    )


def _value(column: str) -> Column:
    """The measure as a double with NaN turned into NULL, so it sorts last."""
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v), v)


def _order(direction: str) -> list[Column]:
    if direction == "highest":
        first = F.col("value").desc_nulls_last()
    elif direction == "lowest":
        first = F.col("value").asc_nulls_last()
    else:
        raise ValueError(f"direction must be 'highest' or 'lowest', not {direction!r}")
    return [first, F.col("week").asc_nulls_last(), F.col("id").asc_nulls_last()]


def top_n(
    report: DataFrame,
    period: int | str = ALL,
    column: str = "weekly_gross_revenue",
    direction: str = "highest",
    n: int = 10,
) -> DataFrame:
    """The ``n`` highest or lowest rows by a measure, numbered from 1.

    Ties go to the smaller week, then the smaller id; NULL and NaN come last
    in both directions. Under ``ALL`` a title may appear once per week.
    """
    if not 1 <= int(n) <= 10:
        raise ValueError("n must be between 1 and 10")
    rows = period_filter(report, period).select("id", "title", "week", _value(column).alias("value"))
    top = rows.orderBy(*_order(direction)).limit(int(n))
    # At most ten rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*_order(direction))).cast("int").alias("position"),
        "id",
        "title",
        "week",
        "value",
    )


def top_one(
    report: DataFrame,
    period: int | str = ALL,
    metric: str = "weekly_gross_revenue",
    direction: str = "highest",
) -> DataFrame:
    """Title and value of the leading row by a measure (no row for an empty period)."""
    rows = period_filter(report, period).select("id", "title", "week", _value(metric).alias("value"))
    return rows.orderBy(*_order(direction)).limit(1)


def top_one_in_range(
    report: DataFrame,
    period: int | str = ALL,
    direction: str = "highest",
    low: float = 0.0,
    high: float = 10.0,
) -> DataFrame:
    """As :func:`top_one` for rating, counting only ratings in ``[low, high]``."""
    rows = period_filter(report, period).where(F.col("rating").between(low, high))
    top = rows.select("id", "title", "week", _value("rating").alias("value")).orderBy(*_order(direction)).limit(1)
    return top.select("id", "title", "week", F.col("value").alias("rating"))


def headline_metrics(report: DataFrame, period: int | str = ALL, direction: str = "highest") -> DataFrame:
    """The leading title by each of the four measures, in one pass over the period.

    Rating only counts values from 0 to 10. NULL and NaN never lead; ties go
    to the smaller week, then the smaller id. A metric with no candidate has
    no row.
    """
    rows = period_filter(report, period)
    if direction not in ("highest", "lowest"):
        raise ValueError(f"direction must be 'highest' or 'lowest', not {direction!r}")
    # The leader has the least (signed value, week, id): one min over structs
    # per metric, all in one ungrouped aggregate.
    leaders = []
    for m in METRICS:
        v = _value(m).cast("double")
        if m == "rating":
            v = F.when(v.between(0.0, 10.0), v)
        key = -v if direction == "highest" else v
        row = F.struct(key.alias("k"), F.col("week").cast("int").alias("week"), "id", "title", v.alias("value"))
        leaders.append(F.min(F.when(v.isNotNull(), row)).alias(m))
    best = rows.agg(*leaders).select(F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("r")) for m in METRICS))).alias("m"))
    return best.where("m.r IS NOT NULL").select("m.metric", "m.r.id", "m.r.title", "m.r.week", "m.r.value")


def ranking_labels(top: DataFrame, column: str = "weekly_gross_revenue", headline: bool = False) -> DataFrame:
    """Display labels for a top-n list: ``<position>. <title> - <METRIC>: <value>``.

    Values have two decimals; a rating list shows only ``<position>. <title>``.
    With ``headline`` a gross-change value gets a ``%`` suffix.
    """
    if column == "rating":
        label = F.format_string("%d. %s", F.col("position"), F.col("title"))
    else:
        suffix = "%" if headline and column == "gross_change_per_week" else ""
        label = F.format_string(
            "%d. %s - %s: %.2f" + suffix.replace("%", "%%"),
            F.col("position"),
            F.col("title"),
            F.lit(column.upper()),
            F.col("value"),
        )
    return top.select(F.col("position").cast("int").alias("position"), label.alias("label"))


def search_pattern(details: DataFrame, column: str = "title", text: str = "") -> DataFrame:
    """Case-insensitive regular-expression search of silver ``title`` or ``genre``.

    The pattern matches anywhere in the value with Unicode case folding;
    NULL never matches; empty text returns every row.
    """
    if column not in ("title", "genre"):
        raise ValueError("column must be 'title' or 'genre'")
    if text == "":
        return details
    return details.where(F.col(column).rlike("(?iu)" + text))


def search_exact(details: DataFrame, column: str = "id", text: str = "") -> DataFrame:
    """Equality search of silver ``id`` or ``rating``, converting the text to the column's type.

    Text that does not convert matches nothing; empty text returns every row.
    """
    if column not in ("id", "rating"):
        raise ValueError("column must be 'id' or 'rating'")
    if text == "":
        return details
    dtype = details.schema[column].dataType
    probe = F.lit(text).try_cast(dtype)
    return details.where(F.col(column) == probe)
