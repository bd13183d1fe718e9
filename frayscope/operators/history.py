"""The event log and the panel as they stood on a past day.

Two times matter: when something happened (``event_date``, ``TIME_PERIOD``) and
when it was published (``updated_at``, ``LAST_UPDATE``). What is known on a day
depends only on rows published before it, so later revisions never change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscope.functions import event_year_month, measure_column_name, pad_iso
from frayscope.functions.codes import measure_column_name_py
from frayscope.functions.dates import month_number
from frayscope.operators import events as ev
from frayscope.operators.countries import with_numeric_iso


def day(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def known_incidents(events: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """(iso, year_month, incidents): each event once, in its latest version
    published before ``cutoff`` (or of the whole log), in the month of its date."""
    published = events if cutoff is None else events.where(F.col("updated_at") < cutoff)
    latest = ev.latest_versions(published.select("event_id_cnty", "updated_at", "event_date", "iso"))
    return ev.monthly_incidents(latest).select("iso", "year_month", "incidents")


def incidents_known_by_month(events: DataFrame, first: int, last: int) -> DataFrame:
    """(known_at, iso, year_month, incidents) as known at the start of each month
    from ``first`` to ``last`` (month numbers), and in the whole log at ``last + 1``.

    One scan serves all months. Of an event's versions only the latest of each
    month stays before its versions meet, so an event that is delivered very
    often is reduced where it is read.
    """
    visible = F.greatest(F.least(month_number(F.date_format("updated_at", "yyyy-MM")) + 1, F.lit(last + 1)), F.lit(first))
    monthly = events.groupBy("event_id_cnty", visible.alias("visible")).agg(F.max_by(F.struct("event_date", "iso"), "updated_at").alias("event"))
    versions = monthly.groupBy("event_id_cnty").agg(F.collect_list(F.struct("visible", "event")).alias("versions"))
    at = versions.withColumn("known_at", F.explode(F.sequence(F.lit(first), F.lit(last + 1))))
    known = at.select("known_at", F.array_max(F.filter("versions", lambda v: v["visible"] <= F.col("known_at")))["event"].alias("event"))
    dated = known.select("known_at", pad_iso("event.iso").alias("iso"), event_year_month("event.event_date").alias("year_month"))
    return dated.where(F.col("year_month").isNotNull()).groupBy("known_at", "iso", "year_month").agg(F.count(F.lit(1)).alias("incidents"))


def panel_as_of(events: DataFrame, indicators: DataFrame, registry: DataFrame, cutoff: str) -> DataFrame:
    """The country-month panel from what was published before ``cutoff``.

    A cell comes from the latest of those releases that holds it, where the
    smallest value counts. There is a column for every measure of the whole
    export, so panels of different days have the same columns.
    """
    labels = [r[0] for r in indicators.select("Measure").where(F.col("Measure").isNotNull()).distinct().collect()]
    released = with_numeric_iso(indicators.where(F.col("LAST_UPDATE") < day(cutoff)), registry).where(F.col("iso").isNotNull())
    # The greatest pair has the latest release and in it the smallest value; nulls come last.
    newest = F.struct("LAST_UPDATE", (-F.col("OBS_VALUE")).alias("negative"))
    feature = measure_column_name("Measure")
    cells = [(-F.max(F.when(feature == name, newest))["negative"]).alias(name) for name in sorted(map(measure_column_name_py, set(labels)))]
    keys = ["iso", F.col("TIME_PERIOD").alias("year_month")]
    wide = released.groupBy(*keys).agg(*cells) if cells else released.select(*keys).distinct()
    return known_incidents(events, day(cutoff)).join(wide, ["iso", "year_month"], "left")


def nowcast_incidents(events: DataFrame, cutoff: str, recent: int = 12, basis: int = 24) -> DataFrame:
    """Incidents of the ``recent`` months before ``cutoff``, corrected for late reports.

    An event counts from its first version. Completeness is the share of events
    of the ``basis`` months before the recent ones, known at the cutoff, that
    were published by the same age in months; it depends on a month's age alone.
    """
    first = events.groupBy("event_id_cnty").agg(
        F.min_by(F.struct("event_date", "iso"), "updated_at").alias("event"), F.min("updated_at").alias("published")
    )
    month = event_year_month("event.event_date")
    delay = month_number(F.date_format("published", "yyyy-MM")) - month_number(month)
    now = month_number(F.date_format(day(cutoff), "yyyy-MM"))
    # Few groups remain: countries x months x delays.
    counts = (
        first.groupBy(
            pad_iso("event.iso").alias("iso"), month.alias("year_month"), (now - month_number(month)).alias("age"),
            delay.alias("delay"), (F.col("published") < day(cutoff)).alias("known"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("age") >= 1)
    )
    past = counts.where(F.col("known") & F.col("age").between(recent + 1, recent + basis))
    ages = past.sparkSession.range(1, recent + 1).select(F.col("id").cast("int").alias("age"))
    by_delay = past.groupBy("delay").agg(F.sum("n").alias("n"))
    shares = ages.join(F.broadcast(by_delay), F.lit(True)).groupBy("age").agg(
        (F.sum(F.when(F.col("delay") < F.col("age"), F.col("n")).otherwise(0)) / F.sum("n")).alias("completeness")
    )
    months = counts.where(F.col("age") <= recent).groupBy("iso", "year_month", "age").agg(
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("reported"), F.sum("n").alias("final_count")
    )
    return months.where(F.col("reported") > 0).join(F.broadcast(shares), "age", "left").select(
        "iso", "year_month", "reported", "completeness",
        (F.col("reported") / F.nullif("completeness", F.lit(0.0))).alias("estimated"), "final_count",
    )


def numbered(rows: DataFrame, *order: Column | str) -> Column:
    """Position of a row from 0 in an order over all rows; for tables bounded by countries x months."""
    return F.row_number().over(Window.orderBy(*order)) - 1
