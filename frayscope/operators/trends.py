"""How unrest moves over time, and with the economy: surges against a country's
own past, indicators carried forward, and correlations with earlier indicators.

All of it works on monthly counts, so it is bounded by countries x months
whatever the size of the event log.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frayscope.functions.dates import month_number, period_end_month
from frayscope.operators import events as ev
from frayscope.operators import indicators as ind


def unrest_surges(events: DataFrame) -> DataFrame:
    """Country-months against the country's own mean of the twelve months before.

    Months without events count as 0 in ``baseline``. The first twelve months
    of the log have no full year before them and are left out. ``surge`` marks
    more than twice the baseline.
    """
    counts = ev.monthly_incidents(events).withColumn("_month", month_number("year_month"))
    year_before = Window.partitionBy("iso").orderBy("_month").rangeBetween(-12, -1)
    first = counts.agg(F.min("_month")).scalar()
    baseline = F.coalesce(F.sum("incidents").over(year_before), F.lit(0)) / 12
    return (
        counts.withColumn("baseline", baseline)
        .where(F.col("_month") >= first + 12)
        .select("iso", "year_month", "incidents", "baseline", (F.col("incidents") > 2 * F.col("baseline")).alias("surge"))
    )


def with_latest_known(rows: DataFrame, indicators: DataFrame, registry: DataFrame, month: str = "year_month") -> DataFrame:
    """``rows`` of countries and months with each feature from the latest period
    that had ended by the row's ``month``.

    Monthly, quarterly and annual periods count from the month they end in;
    among several values of that month the smallest is taken. A value may be of
    any age, and later periods never influence a row.
    """
    ended = indicators.withColumn("TIME_PERIOD", period_end_month("TIME_PERIOD"))
    wide = ind.clean_indicators(ended, registry).where(F.col("year_month").isNotNull()).withColumnRenamed("year_month", "_until")
    so_far = Window.partitionBy("iso").orderBy("_until").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    features = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in wide.columns if c not in ("iso", "_until")]
    months = rows.withColumns({"_until": F.col(month), "_row": F.lit(True)}).join(wide, ["iso", "_until"], "full")
    return months.select(*rows.columns, *features, "_row").where("_row").drop("_row")


def latest_known_panel(events: DataFrame, indicators: DataFrame, registry: DataFrame) -> DataFrame:
    """The panel with each feature from the latest period that ended by then."""
    return with_latest_known(ev.monthly_incidents(events).select("iso", "year_month", "incidents"), indicators, registry)


def lead_correlations(events: DataFrame, indicators: DataFrame, registry: DataFrame, longest: int = 12) -> DataFrame:
    """Correlation of monthly incidents with each indicator 0 to ``longest`` months earlier.

    Incidents and values are centred on their means over the same country's
    pairs, so level differences between countries do not matter. The
    correlation is null where either does not vary within any country.
    """
    rows = ind.mapped_rows(indicators, registry).where(F.col("Measure").isNotNull())
    leads = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(longest).cast("long"))).alias("lead")
    values = rows.where(F.col("OBS_VALUE").isNotNull()).groupBy("iso", "Measure", "TIME_PERIOD").agg(F.min("OBS_VALUE").alias("value"))
    shifted = values.select("iso", "Measure", "value", month_number("TIME_PERIOD").alias("_at"), leads)
    counts = ev.monthly_incidents(events).select("iso", "incidents", month_number("year_month").alias("_month"))
    pairs = shifted.withColumn("_month", F.col("_at") + F.col("lead")).join(counts, ["iso", "_month"])

    def varies(c: str):
        return F.min(c) < F.max(c)

    n = F.count(F.lit(1))
    by_country = pairs.groupBy("Measure", "lead", "iso").agg(
        n.alias("n"),
        F.when(varies("incidents"), n * F.var_pop("incidents")).otherwise(0.0).alias("x"),
        F.when(varies("value"), n * F.var_pop("value")).otherwise(0.0).alias("y"),
        F.when(varies("incidents") & varies("value"), n * F.covar_pop("incidents", "value")).otherwise(0.0).alias("xy"),
    )
    pooled = by_country.groupBy("Measure", "lead").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xy")])
    spread = F.sqrt("x") * F.sqrt("y")
    return (
        rows.select("Measure").distinct().select("Measure", leads)
        .join(pooled, ["Measure", "lead"], "left")
        .select(F.col("Measure").alias("measure"), "lead", F.coalesce("n", F.lit(0)).cast("long").alias("pairs"), F.when(spread > 0, F.col("xy") / spread).alias("correlation"))
    )


def _best_cuts(series: list[int], shortest: int) -> list[int]:
    """Where a series is cut into runs of steady level; empty if nowhere.

    The least squared distance from the runs' means is the greatest sum of
    squared run totals over run lengths. These are compared as whole numbers, in
    multiples of 1/``unit``, so equal costs are found equal.
    """
    n = len(series)
    unit = math.lcm(*range(1, n + 1))
    before = [0, *itertools.accumulate(series)]
    gain = {(i, j): (before[j] - before[i]) ** 2 * (unit // (j - i)) for i in range(n) for j in range(i + shortest, n + 1)}
    # best[k][i]: the most that months from i on can gain with k cuts, and the first of them.
    best = [{i: (gain[i, n], n) for i in range(n) if (i, n) in gain}]
    while any(0 in part for part in best[-1:]):
        last = best[-1]
        options = {i: [(gain[i, j] + last[j][0], -j) for j in last if (i, j) in gain] for i in range(n)}
        best.append({i: (most[0], -most[1]) for i, found in options.items() if found for most in [max(found)]})
    variance = sum((b - a) ** 2 for a, b in itertools.pairwise(series)) / max(n - 1, 1) / 2
    squares = sum(v * v for v in series)
    costs = [(float(Fraction(squares * unit - part[0][0], unit)) + 6 * variance * math.log(n) * k, k) for k, part in enumerate(best) if 0 in part]
    if not costs:
        return []
    cuts, at = [], 0
    for k in range(min(costs)[1], 0, -1):
        at = best[k][at][1]
        cuts.append(at)
    return cuts


def turning_points(events: DataFrame, shortest: int = 6) -> DataFrame:
    """(iso, year_month, level_before, level_after): the months in which a
    country's incidents moved to a lasting new level.

    Each country's months, with 0 where nothing happened, are cut into runs of
    at least ``shortest`` months so that squared distances from the runs' means
    plus a penalty for each cut are least. Every country is solved on its own;
    its series has one number a month.
    """
    counts = ev.monthly_incidents(events).select("iso", "incidents", month_number("year_month").alias("month"))
    first, last = counts.agg(F.min("month"), F.max("month")).first()

    columns = ["iso", "year_month", "level_before", "level_after"]

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        by_month = dict(zip(rows["month"], rows["incidents"], strict=True))
        series = [int(by_month.get(m, 0)) for m in range(first, last + 1)]
        ends = [0, *_best_cuts(series, shortest), len(series)]
        levels = [sum(series[a:b]) / (b - a) for a, b in itertools.pairwise(ends)]
        months = [f"{(first + at - 1) // 12:04d}-{(first + at - 1) % 12 + 1:02d}" for at in ends[1:-1]]
        return pd.DataFrame([(rows["iso"].iloc[0], *cut) for cut in zip(months, levels[:-1], levels[1:], strict=True)], columns=columns)

    return counts.groupBy("iso").applyInPandas(solve, "iso string, year_month string, level_before double, level_after double")
