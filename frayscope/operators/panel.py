"""The country-month panel: monthly event counts left-joined to the wide
indicators, and the operators that slice, reshape and refresh it.

The panel has one row per (country, month) with at least one event, so its
size is bounded by countries x months however large the event log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frayscope.functions import month_start
from frayscope.operators.events import monthly_incidents
from frayscope.operators.indicators import clean_indicators

BASE_COLUMNS = ["iso", "year_month", "incidents"]


def feature_names(panel: DataFrame) -> list[str]:
    """Every panel column except the three base columns, in panel order."""
    return [c for c in panel.columns if c not in BASE_COLUMNS]


def join_panel(counts: DataFrame, wide: DataFrame) -> DataFrame:
    """Left equi-join of monthly counts to wide indicators on (iso, month).

    Both sides are aggregates keyed by (iso, year_month), so the join reuses
    their hash partitioning. Periods that are not ``yyyy-MM`` never match; a
    month without indicators keeps null features; a month without events has
    no row.
    """
    features = [c for c in wide.columns if c not in ("iso", "year_month")]
    joined = counts.join(wide, ["iso", "year_month"], "left")
    return joined.select("year_month", "iso", "incidents", *features)


def order_panel_columns(panel: DataFrame) -> DataFrame:
    """Base columns first, then features in code-point order of their names."""
    return panel.select(*BASE_COLUMNS, *sorted(feature_names(panel)))


def build_panel(events: DataFrame, indicators: DataFrame, registry: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Raw event log and raw indicators to the ordered panel, in one plan."""
    return order_panel_columns(
        join_panel(monthly_incidents(events), clean_indicators(indicators, registry, measures))
    )


def with_lagged_features(panel: DataFrame, wide: DataFrame, lags: tuple[int, ...] = (1,)) -> DataFrame:
    """The panel with every feature also taken from ``k`` calendar months
    earlier, as ``<feature>_lag<k>``, so a model can forecast a month from
    the indicators before it.

    The earlier month is computed from ``year_month`` and matched in the
    wide indicator table by an equi-join on (iso, month), so a month without
    events still supplies its indicators and no window runs over a country.
    """
    features = [c for c in wide.columns if c not in ("iso", "year_month")]
    out = panel
    for k in lags:
        shifted = wide.select(
            F.col("iso").alias("_lag_iso"),
            F.col("year_month").alias("_lag_month"),
            *[F.col(f"`{f}`").alias(f"{f}_lag{k}") for f in features],
        )
        month = F.try_to_date(F.col("year_month"), "yyyy-MM")
        out = out.withColumn("_month_before", F.date_format(F.add_months(month, -k), "yyyy-MM"))
        cond = (out["iso"] == shifted["_lag_iso"]) & (out["_month_before"] == shifted["_lag_month"])
        out = out.join(shifted, cond, "left").drop("_lag_iso", "_lag_month", "_month_before")
    return out


def filter_panel(panel: DataFrame, iso: str, start: str, end: str) -> DataFrame:
    """Panel rows of one country in the inclusive text range [start, end]."""
    return panel.where((F.col("iso") == iso) & F.col("year_month").between(start, end))


def panel_time_order(panel: DataFrame, iso: str) -> DataFrame:
    """One country's series with a 1-based position in month order. One
    country has at most one row per month, so the window is bounded."""
    w = Window.partitionBy("iso").orderBy("year_month")
    return panel.where(F.col("iso") == iso).select(
        F.row_number().over(w).cast("long").alias("position"), "iso", "year_month", "incidents"
    )


def coverage_report(panel: DataFrame) -> DataFrame:
    """Per country: panel months, months with any feature, months with none."""
    features = feature_names(panel)
    any_feature = F.lit(False)
    for f in features:
        any_feature = any_feature | F.col(f).isNotNull()
    return panel.groupBy("iso").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(any_feature, 1)).alias("with_features"),
        F.count(F.when(~any_feature, 1)).alias("without_features"),
    )


def feature_means(panel_slice: DataFrame) -> DataFrame:
    """(feature, mean_value) over a slice: one aggregation for all features,
    unpivoted, with features that have no non-null cell left out."""
    features = feature_names(panel_slice)
    if not features:
        return panel_slice.sparkSession.createDataFrame([], "feature string, mean_value double")
    means = panel_slice.agg(*[F.avg(F.col(f)).alias(f) for f in features])
    long = means.unpivot([], features, "feature", "mean_value")
    return long.where(F.col("mean_value").isNotNull())


def melt_series(scored: DataFrame, prediction_col: str = "predicted") -> DataFrame:
    """Actual and predicted counts of a slice to (year_month, Series,
    Incidents), the month as a timestamp. ``unpivot`` keeps null values."""
    wide = scored.select(
        month_start("year_month").alias("year_month"),
        F.col("incidents").cast("double").alias("Actual"),
        F.col(prediction_col).cast("double").alias("Predicted"),
    )
    return wide.unpivot(["year_month"], ["Actual", "Predicted"], "Series", "Incidents")


def stand_in_prediction(panel: DataFrame) -> DataFrame:
    """Panel rows with ``predicted`` = the country's mean incidents over all
    of its panel rows; a simple baseline that needs no model."""
    means = panel.groupBy("iso").agg(F.avg("incidents").alias("predicted"))
    return panel.join(means, "iso", "left")


def refresh_panel(stored: DataFrame, new_events: DataFrame, wide: DataFrame) -> DataFrame:
    """Upsert a stored panel with newly arrived events.

    Counts are additive, so only the (iso, month) keys the new rows touch are
    recomputed: stored count plus new count, features taken afresh from the
    wide indicators. Untouched rows are carried over as stored.
    """
    delta = monthly_incidents(new_events).withColumnRenamed("incidents", "_new")
    features = feature_names(stored)
    touched = (
        delta.join(stored.select("iso", "year_month", F.col("incidents").alias("_old")), ["iso", "year_month"], "left")
        .select("iso", "year_month", (F.coalesce("_old", F.lit(0)) + F.col("_new")).alias("incidents"))
    )
    wide_cols = [F.col(f) if f in wide.columns else F.lit(None).cast("double").alias(f) for f in features]
    recomputed = touched.join(wide.select("iso", "year_month", *wide_cols), ["iso", "year_month"], "left")
    kept = stored.join(delta.select("iso", "year_month"), ["iso", "year_month"], "left_anti")
    return kept.unionByName(recomputed.select(*stored.columns))
