"""Jobs over the long indicator export: code normalization and mapping,
cleaning, the pivot, coverage and data-quality reports, night lights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscope.operators import events as ev
from frayscope.operators import indicators as ind
from frayscope.operators.countries import with_numeric_iso as attach_numeric_iso
from frayscope.plans.common import (
    AREA_CODE_SQL,
    CLEAN_INDICATORS_SQL,
    INDICATORS_WITH_ISO_SQL,
    MAPPED_INDICATORS_SQL,
    MEASURE_NAME_SQL,
    PADDED_ISO_SQL,
)
from frayscope.sources.storage import output_dir
from frayscope.sources.tables import (
    EVENT_COLUMNS,
    INDICATOR_COLUMNS,
    read_events,
    read_indicators,
    read_night_lights,
    read_registry,
)


def normalize_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw area code with its normalized alpha-3 candidate."""
    return ind.area_codes(read_indicators(spark, data_dir))


NORMALIZE_AREA_CODES_SQL = f"SELECT DISTINCT REF_AREA, {AREA_CODE_SQL} AS area_code FROM indicator_obs"


def with_numeric_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator row with the numeric code of its area (null if none)."""
    rows = read_indicators(spark, data_dir)
    return attach_numeric_iso(rows, read_registry(spark, data_dir)).select(*INDICATOR_COLUMNS, "iso")


WITH_NUMERIC_ISO_SQL = INDICATORS_WITH_ISO_SQL


def drop_unmapped_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows of registry countries, projected to code, period,
    measure and value; repeats and null values kept."""
    return ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir))


DROP_UNMAPPED_AREAS_SQL = MAPPED_INDICATORS_SQL


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mapped observation tuples."""
    return ind.dedup_observations(
        ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir))
    )


DEDUP_OBSERVATIONS_SQL = f"SELECT DISTINCT * FROM ({MAPPED_INDICATORS_SQL})"


def ingest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map, drop non-countries, deduplicate and store the clean long table;
    returns the stored rows."""
    clean = ind.dedup_observations(
        ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir))
    )
    path = output_dir(spark, data_dir, "indicators_long")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ind.LONG_COLUMNS)


INGEST_INDICATORS_SQL = DEDUP_OBSERVATIONS_SQL


def pivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table taking each cell from its earliest release."""
    rows = attach_numeric_iso(read_indicators(spark, data_dir), read_registry(spark, data_dir)).where(
        F.col("iso").isNotNull()
    )
    return ind.pivot_earliest_release(rows, ind.feature_columns(rows))


PIVOT_INDICATORS_SQL = f"""
PIVOT (
  SELECT iso, TIME_PERIOD AS year_month, feature,
         arg_min(OBS_VALUE, (LAST_UPDATE, OBS_VALUE IS NULL, OBS_VALUE)) AS v
  FROM (SELECT iso, TIME_PERIOD, LAST_UPDATE, OBS_VALUE, {MEASURE_NAME_SQL} AS feature
        FROM ({INDICATORS_WITH_ISO_SQL}) WHERE iso IS NOT NULL AND Measure IS NOT NULL)
  GROUP BY ALL)
ON feature USING first(v) GROUP BY iso, year_month
"""


def clean_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table: one row per country and period, one column per measure,
    each cell the smallest non-null value."""
    return ind.clean_indicators(read_indicators(spark, data_dir), read_registry(spark, data_dir))


CLEAN_INDICATORS_QUERY_SQL = CLEAN_INDICATORS_SQL


def with_period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator row's period, numeric code and period-code key."""
    return ind.with_period_key(read_indicators(spark, data_dir), read_registry(spark, data_dir))


WITH_PERIOD_KEY_SQL = f"""
SELECT TIME_PERIOD, iso, TIME_PERIOD || '-' || iso AS date_iso FROM ({INDICATORS_WITH_ISO_SQL})
"""


def with_period_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct period with its year."""
    return ind.period_years(read_indicators(spark, data_dir))


WITH_PERIOD_YEAR_SQL = "SELECT DISTINCT TIME_PERIOD, split_part(TIME_PERIOD, '-', 1) AS year FROM indicator_obs"


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped indicator country with every indicator year."""
    return ind.coverage_grid(ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir)))


COVERAGE_GRID_SQL = f"""
SELECT i.iso, y.year
FROM (SELECT DISTINCT iso FROM ({MAPPED_INDICATORS_SQL})) i
CROSS JOIN (SELECT DISTINCT split_part(TIME_PERIOD, '-', 1) AS year FROM ({MAPPED_INDICATORS_SQL})) y
"""


def select_covered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose country and year are in the indicator coverage grid."""
    rows = ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir))
    return ev.select_covered(read_events(spark, data_dir), rows)


_EVENT_COLUMNS_PADDED_SQL = ", ".join(f"{PADDED_ISO_SQL} AS iso" if c == "iso" else c for c in EVENT_COLUMNS)

SELECT_COVERED_EVENTS_SQL = f"""
SELECT {_EVENT_COLUMNS_PADDED_SQL} FROM conflict_events
WHERE ({PADDED_ISO_SQL}, CAST(year AS VARCHAR)) IN (SELECT (iso, year) FROM ({COVERAGE_GRID_SQL}))
"""


def indicator_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells carrying two or more distinct non-null values."""
    return ind.cell_conflicts(ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir)))


INDICATOR_CELL_CONFLICTS_SQL = f"""
SELECT iso, TIME_PERIOD, Measure, count(DISTINCT OBS_VALUE) AS n_values,
       min(OBS_VALUE) AS min_value, max(OBS_VALUE) AS max_value
FROM ({MAPPED_INDICATORS_SQL}) WHERE OBS_VALUE IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT OBS_VALUE) >= 2
"""


def unmapped_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw area codes that map to no country, with the rows each drops."""
    return ind.unmapped_area_codes(read_indicators(spark, data_dir), read_registry(spark, data_dir))


UNMAPPED_AREA_CODES_SQL = f"""
SELECT REF_AREA, count(*) AS rows FROM ({INDICATORS_WITH_ISO_SQL}) WHERE iso IS NULL GROUP BY REF_AREA
"""


def night_lights_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean night-light sum per country and month from the raw text values;
    the token ``NA`` (and any other non-number) is missing."""
    lights = read_night_lights(spark, data_dir)
    values = lights.select(
        "ISO_A3",
        F.substring("date", 1, 7).alias("year_month"),
        F.when(F.col("ntl_sum") != "NA", F.col("ntl_sum").try_cast("double")).alias("ntl_sum"),
    )
    return values.groupBy("ISO_A3", "year_month").agg(F.avg("ntl_sum").alias("ntl_sum"))


NIGHT_LIGHTS_MONTHLY_SQL = """
SELECT ISO_A3, substr(date, 1, 7) AS year_month,
       avg(CASE WHEN ntl_sum <> 'NA' THEN try_cast(ntl_sum AS DOUBLE) END) AS ntl_sum
FROM night_lights GROUP BY 1, 2
"""


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = (
    "normalize_area_codes",
    "with_numeric_iso",
    "drop_unmapped_areas",
    "dedup_observations",
    "ingest_indicators",
    "pivot_indicators",
    "clean_indicators",
    "with_period_key",
    "with_period_year",
    "coverage_grid",
    "select_covered_events",
    "indicator_cell_conflicts",
    "unmapped_area_codes",
    "night_lights_monthly",
)
