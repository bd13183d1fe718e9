"""Operators over the long indicator export: area-code mapping, cleaning,
deduplication and the pivot to one row per country and period.

The pivot has a data-dependent schema. Its column list is the set of measure
labels, a small bounded set, taken with one ``distinct`` over the pruned
``Measure`` column unless the caller passes it. Each cell is then one
conditional aggregate inside a single ``groupBy``, so the pivot costs one
shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscope.functions import measure_column_name, normalize_area_code, period_year
from frayscope.functions.codes import measure_column_name_py
from frayscope.operators.countries import with_numeric_iso

LONG_COLUMNS = ["iso", "TIME_PERIOD", "Measure", "OBS_VALUE"]


def area_codes(indicators: DataFrame) -> DataFrame:
    """Distinct raw ``REF_AREA`` with its normalized ``area_code``."""
    return indicators.select("REF_AREA").distinct().withColumn(
        "area_code", normalize_area_code("REF_AREA")
    )


def mapped_rows(indicators: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose area maps to a registry country, projected to
    (iso, TIME_PERIOD, Measure, OBS_VALUE); repeats and null values kept."""
    return with_numeric_iso(indicators, registry).where(F.col("iso").isNotNull()).select(*LONG_COLUMNS)


def dedup_observations(long_rows: DataFrame) -> DataFrame:
    """Distinct observation tuples; two nulls are equal."""
    return long_rows.distinct()


def with_period_key(indicators: DataFrame, registry: DataFrame) -> DataFrame:
    """(TIME_PERIOD, iso, date_iso) with ``date_iso`` = period '-' iso, null
    when either part is null (``concat`` propagates nulls)."""
    return with_numeric_iso(indicators, registry).select(
        "TIME_PERIOD", "iso", F.concat("TIME_PERIOD", F.lit("-"), "iso").alias("date_iso")
    )


def period_years(indicators: DataFrame) -> DataFrame:
    """Distinct TIME_PERIOD with its year (text before the first hyphen)."""
    return indicators.select("TIME_PERIOD").distinct().withColumn("year", period_year("TIME_PERIOD"))


def indicator_years(long_rows: DataFrame) -> list[str]:
    """Sorted distinct years of the indicator periods (a few dozen values)."""
    years = long_rows.select(period_year("TIME_PERIOD").alias("year")).distinct().collect()
    return sorted(r[0] for r in years if r[0] is not None)


def coverage_grid(long_rows: DataFrame) -> DataFrame:
    """Every mapped country paired with every year of the mapped rows.

    The years are a short list taken once; each distinct country row is
    expanded over it, so the grid costs one pass over the distinct countries
    and no join.
    """
    years = indicator_years(long_rows)
    isos = long_rows.select("iso").distinct()
    if not years:
        return isos.select("iso", F.lit(None).cast("string").alias("year")).limit(0)
    return isos.select("iso", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))


def measure_names(long_rows: DataFrame) -> list[tuple[str, str]]:
    """Sorted distinct (column name, label) pairs of the non-null measures.

    Runs one small job over the ``Measure`` column only. Labels that differ
    but share a column name are merged into that one column.
    """
    labels = [r[0] for r in long_rows.select("Measure").where(F.col("Measure").isNotNull()).distinct().collect()]
    pairs = sorted({(measure_column_name_py(m), m) for m in labels})
    return pairs


def feature_columns(long_rows: DataFrame, measures: list[str] | None = None) -> list[str]:
    """Sorted distinct feature-column names of the measures."""
    if measures is not None:
        return sorted({measure_column_name_py(m) for m in measures})
    return sorted({name for name, _ in measure_names(long_rows)})


def pivot_smallest(long_rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per (iso, TIME_PERIOD as year_month), one double per feature:
    the smallest non-null value of the cell, null if none."""
    keyed = long_rows.withColumn("_feature", measure_column_name("Measure"))
    aggs = [
        F.min(F.when(F.col("_feature") == f, F.col("OBS_VALUE"))).cast("double").alias(f)
        for f in features
    ]
    return (
        keyed.groupBy("iso", F.col("TIME_PERIOD").alias("year_month"))
        .agg(*aggs)
        .select("iso", "year_month", *features)
    )


def pivot_earliest_release(rows: DataFrame, features: list[str]) -> DataFrame:
    """Pivot taking each cell from its earliest release.

    Input: mapped rows with LAST_UPDATE. A cell's candidates are ordered by
    (LAST_UPDATE, value is null, value); the minimum of that struct is the
    earliest release's smallest non-null value, or null when all of that
    release's values are null. One aggregation, combined map-side.
    """
    keyed = rows.withColumn("_feature", measure_column_name("Measure")).withColumn(
        "_cand",
        F.struct(
            F.col("LAST_UPDATE").alias("t"),
            F.col("OBS_VALUE").isNull().alias("n"),
            F.col("OBS_VALUE").alias("v"),
        ),
    )
    aggs = [
        F.min(F.when(F.col("_feature") == f, F.col("_cand")))["v"].cast("double").alias(f)
        for f in features
    ]
    return (
        keyed.groupBy("iso", F.col("TIME_PERIOD").alias("year_month"))
        .agg(*aggs)
        .select("iso", "year_month", *features)
    )


def clean_indicators(indicators: DataFrame, registry: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Raw long export to the wide table: map codes, drop non-countries and
    pivot, each cell the smallest non-null value over rows and releases.

    Deduplication is implied: ``min`` is unchanged by repeats, so no separate
    ``distinct`` shuffle is planned.
    """
    rows = mapped_rows(indicators, registry)
    return pivot_smallest(rows, feature_columns(rows, measures))


def cell_conflicts(long_rows: DataFrame) -> DataFrame:
    """Cells (iso, TIME_PERIOD, Measure) with two or more distinct non-null
    values, with their number, smallest and largest."""
    return (
        long_rows.where(F.col("OBS_VALUE").isNotNull())
        .groupBy("iso", "TIME_PERIOD", "Measure")
        .agg(
            F.count_distinct("OBS_VALUE").cast("long").alias("n_values"),
            F.min("OBS_VALUE").alias("min_value"),
            F.max("OBS_VALUE").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def unmapped_area_codes(indicators: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw area codes that map to no registry country, with their row counts.

    Rows are counted per raw code first (map-side), then only the distinct
    codes are matched against the registry.
    """
    per_code = indicators.groupBy("REF_AREA").agg(F.count(F.lit(1)).alias("rows"))
    mapped = with_numeric_iso(per_code, registry)
    return mapped.where(F.col("iso").isNull()).select("REF_AREA", "rows")
