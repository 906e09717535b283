"""Forecasting the daily revenue of the titles on the chart."""

from __future__ import annotations

import datetime as dt
import math
import sys
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue_forecast(
    facts: DataFrame, days: int = 7, history_days: int = 56, title_days: int = 28, half_life: float = 7.0, pull: float = 10.0
) -> DataFrame:
    """``id``, ``forecast_date`` and ``forecast_revenue`` for each title charted in the newest week of cleaned ``facts``.

    Log revenue is the title's own line plus an effect of the weekday. Weekday
    effects and the usual trend are medians over all titles of the last
    ``history_days``. A title's line is fitted to its last ``title_days``, where
    a day counts half as much as one ``half_life`` later; ``pull`` draws its
    slope to the usual trend, so that a title with few days follows the others.
    Titles that earned nothing are expected to earn nothing.
    """
    newest = facts.agg(F.max("crawled_date")).first()[0] or dt.date(1970, 1, 1)
    recent = facts.where(F.col("crawled_date") > F.lit(newest - dt.timedelta(history_days)))
    daily = recent.groupBy("id", F.datediff("crawled_date", F.lit(newest)).alias("day")).agg(F.max("revenue").alias("revenue"))
    daily = daily.withColumn("log", F.when(F.col("revenue") > 0, F.log("revenue")))

    # A title has one row a day here, so its window is small.
    by_day = Window.partitionBy("id").orderBy("day")
    since = lambda n: F.col("log") - F.first("log").over(by_day.rangeBetween(-n, -n))
    changes = daily.select("day", since(1).alias("step"), since(7).alias("week"))
    median = lambda c: F.percentile_approx(c, 0.5)
    week, *steps = changes.agg(median("week"), *(median(F.when(F.pmod("day", F.lit(7)) == k, F.col("step"))) for k in range(7))).first()
    trend = (week or 0.0) / 7
    steps = [0.0 if s is None else s - trend for s in steps]
    effects = list(accumulate(s - math.fsum(steps) / 7 for s in steps))
    effects = F.array(*(F.lit(e - math.fsum(effects) / 7) for e in effects))

    def usual(day: Column) -> Column:
        return F.get(effects, F.pmod(day, F.lit(7))) + trend * day

    day = F.col("day")
    weight = F.when(F.col("log").isNotNull() & (day > -title_days), F.pow(F.lit(0.5), -day / half_life))
    own = F.col("log") - usual(day)
    sums = {"w": weight, "wt": weight * day, "wtt": weight * day * day, "wy": weight * own, "wty": weight * day * own}
    titles = daily.groupBy("id").agg(F.max("day").alias("last"), *(F.sum(c).alias(name) for name, c in sums.items())).where("last > -7")
    slope = (F.col("wty") - F.col("wt") * F.col("wy") / F.col("w")) / (F.col("wtt") - F.col("wt") * F.col("wt") / F.col("w") + pull)
    lines = titles.withColumn("slope", slope).withColumn("level", (F.col("wy") - F.col("slope") * F.col("wt")) / F.col("w"))
    ahead = lines.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    expected = F.exp(F.col("level") + F.col("slope") * F.col("ahead") + usual(F.col("ahead")))
    return ahead.select(
        "id",
        F.date_add(F.lit(newest), F.col("ahead")).alias("forecast_date"),
        F.least(F.coalesce(expected, F.lit(0.0)), F.lit(sys.float_info.max)).alias("forecast_revenue"),
    )
