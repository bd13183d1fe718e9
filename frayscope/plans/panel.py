"""Jobs that build, store, load, slice and refresh the country-month panel."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscope.operators import events as ev
from frayscope.operators import indicators as ind
from frayscope.operators import panel as pn
from frayscope.plans.common import (
    CLEAN_INDICATORS_SQL,
    DEFAULT_END,
    DEFAULT_ISO,
    DEFAULT_START,
    MONTHLY_INCIDENTS_SQL,
    PANEL_SQL,
)
from frayscope.sources.archives import scan_event_archives, scan_indicator_archives
from frayscope.sources.panel_store import read_panel as load_panel
from frayscope.sources.panel_store import write_panel as store_panel
from frayscope.sources.storage import files_state, output_dir
from frayscope.sources.tables import read_events, read_indicators, read_registry, table_path
from frayscope.sources.versioned import VersionedTable


def panel_of(spark: SparkSession, data_dir: str, iso: str | None = None) -> DataFrame:
    """The panel as a lazy plan over the raw tables of a data folder; with
    ``iso``, only that country's events are read and counted."""
    events = read_events(spark, data_dir)
    return pn.build_panel(
        events if iso is None else ev.filter_country(events, iso), read_indicators(spark, data_dir), read_registry(spark, data_dir)
    )


def panel_path(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, data_dir, "panel")


def _inputs_state(spark: SparkSession, data_dir: str) -> str | None:
    return files_state(spark, *[table_path(data_dir, name) for name in ("conflict_events", "indicator_obs", "country_registry")])


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from both raw inputs, store it (replacing any earlier
    one) and return the stored rows. The state of the input files is recorded
    last, so a panel cut off half-way is built again."""
    path, state = panel_path(spark, data_dir), _inputs_state(spark, data_dir)
    store_panel(panel_of(spark, data_dir), path)
    spark.range(1).select(F.lit(state).alias("state")).coalesce(1).write.mode("overwrite").parquet(output_dir(spark, data_dir, "panel_inputs"))
    return load_panel(spark, path)


BUILD_PANEL_SQL = PANEL_SQL


def build_panel_from_files(spark: SparkSession, event_files: list[str], indicator_files: list[str], registry: DataFrame, path: str) -> DataFrame:
    """Build the panel from raw CSV exports, each plain or as ``.xz`` archive,
    store it at ``path`` (replacing any earlier one) and return the stored rows."""
    panel = pn.build_panel(scan_event_archives(spark, event_files), scan_indicator_archives(spark, indicator_files), registry)
    store_panel(panel, path)
    return load_panel(spark, path)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored panel; fails naming the path when none is stored."""
    return load_panel(spark, panel_path(spark, data_dir))


READ_PANEL_SQL = PANEL_SQL


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel; built and stored first when none is there yet or the
    input files have changed since."""
    try:
        built_from = spark.read.schema("state string").parquet(output_dir(spark, data_dir, "panel_inputs")).first()
        if built_from and built_from["state"] == _inputs_state(spark, data_dir):
            return read_panel(spark, data_dir)
    except (AnalysisException, FileNotFoundError):
        pass  # no panel yet
    return build_panel(spark, data_dir)


def write_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel as bzip2-compressed header CSV in its own folder and
    return the rows read back from the files."""
    path = output_dir(spark, data_dir, "panel_export")
    store_panel(panel_of(spark, data_dir), path)
    return load_panel(spark, path)


WRITE_PANEL_SQL = PANEL_SQL


def join_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts left-joined to the wide indicators, before ordering."""
    events = read_events(spark, data_dir)
    wide = ind.clean_indicators(read_indicators(spark, data_dir), read_registry(spark, data_dir))
    return pn.join_panel(ev.monthly_incidents(events), wide)


JOIN_PANEL_SQL = f"""
SELECT c.year_month, c.iso, c.incidents, COLUMNS(w.* EXCLUDE (iso, year_month))
FROM ({MONTHLY_INCIDENTS_SQL}) c
LEFT JOIN ({CLEAN_INDICATORS_SQL}) w USING (iso, year_month)
"""


def order_panel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined panel with base columns first and features by name."""
    return pn.order_panel_columns(join_panel(spark, data_dir))


ORDER_PANEL_COLUMNS_SQL = PANEL_SQL


def filter_panel(
    spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Panel rows of one country in an inclusive month range."""
    return pn.filter_panel(panel_of(spark, data_dir, iso), iso, start, end)


FILTER_PANEL_SQL = f"""
SELECT * FROM ({PANEL_SQL})
WHERE iso = '{DEFAULT_ISO}' AND year_month BETWEEN '{DEFAULT_START}' AND '{DEFAULT_END}'
"""


def panel_time_order(spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO) -> DataFrame:
    """One country's panel series with its position in month order."""
    return pn.panel_time_order(panel_of(spark, data_dir, iso), iso)


PANEL_TIME_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY year_month) AS position, iso, year_month, incidents
FROM ({MONTHLY_INCIDENTS_SQL}) WHERE iso = '{DEFAULT_ISO}'
"""


def panel_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: panel months, months with indicators, months without."""
    return pn.coverage_report(panel_of(spark, data_dir))


PANEL_COVERAGE_REPORT_SQL = f"""
WITH p AS ({PANEL_SQL}),
c AS (SELECT iso, coalesce(*COLUMNS(* EXCLUDE (iso, year_month, incidents))) AS first_value FROM p),
f AS (SELECT iso, first_value IS NOT NULL AS has_any FROM c)
SELECT iso, count(*) AS months, count(*) FILTER (WHERE has_any) AS with_features,
       count(*) FILTER (WHERE NOT has_any) AS without_features
FROM f GROUP BY iso
"""


def feature_means(
    spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Mean of each feature over one country's slice, one row per feature."""
    return pn.feature_means(pn.filter_panel(panel_of(spark, data_dir, iso), iso, start, end))


FEATURE_MEANS_SQL = f"""
SELECT feature, mean_value FROM (
  UNPIVOT (SELECT avg(COLUMNS(* EXCLUDE (iso, year_month, incidents)))
           FROM ({PANEL_SQL}) WHERE iso = '{DEFAULT_ISO}' AND year_month BETWEEN '{DEFAULT_START}' AND '{DEFAULT_END}')
  ON COLUMNS(*) INTO NAME feature VALUE mean_value)
WHERE mean_value IS NOT NULL
"""


def melt_series(
    spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Actual counts of a slice and the country-mean stand-in prediction as
    one long series table."""
    scored = pn.stand_in_prediction(panel_of(spark, data_dir, iso).select("iso", "year_month", "incidents"))
    return pn.melt_series(pn.filter_panel(scored, iso, start, end))


MELT_SERIES_SQL = f"""
WITH m AS ({MONTHLY_INCIDENTS_SQL}),
s AS (SELECT iso, year_month, incidents, avg(incidents) OVER (PARTITION BY iso) AS predicted FROM m)
SELECT strptime(year_month || '-01', '%Y-%m-%d') AS year_month, 'Actual' AS Series, CAST(incidents AS DOUBLE) AS Incidents
FROM s WHERE iso = '{DEFAULT_ISO}' AND year_month BETWEEN '{DEFAULT_START}' AND '{DEFAULT_END}'
UNION ALL
SELECT strptime(year_month || '-01', '%Y-%m-%d'), 'Predicted', predicted
FROM s WHERE iso = '{DEFAULT_ISO}' AND year_month BETWEEN '{DEFAULT_START}' AND '{DEFAULT_END}'
"""

# Event rows published from this moment on are the refresh's new arrivals.
REFRESH_CUTOFF = "2024-01-01 00:00:00"


def incremental_panel_refresh(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Store the panel of the rows published before ``cutoff``, then upsert
    the country-months that the later rows touch; returns the refreshed
    stored panel, which equals the panel over the whole log."""
    events = read_events(spark, data_dir)
    indicators = read_indicators(spark, data_dir)
    registry = read_registry(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    earlier = events.where(F.col("updated_at") < cut)
    later = events.where(F.col("updated_at") >= cut)

    rows = ind.mapped_rows(indicators, registry)
    measures = [label for _, label in ind.measure_names(rows)]
    wide = ind.pivot_smallest(rows, ind.feature_columns(rows, measures))

    table = VersionedTable(spark, output_dir(spark, data_dir, "panel_refresh"))
    first = table.write(pn.order_panel_columns(pn.join_panel(ev.monthly_incidents(earlier), wide)))
    refreshed = pn.refresh_panel(table.read(first), later, wide)
    version = table.write(refreshed, first + 1)
    return table.read(version)


INCREMENTAL_PANEL_REFRESH_SQL = PANEL_SQL


def lagged_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with each feature of the previous calendar month beside it."""
    events = read_events(spark, data_dir)
    rows = ind.mapped_rows(read_indicators(spark, data_dir), read_registry(spark, data_dir))
    wide = ind.pivot_smallest(rows, ind.feature_columns(rows))
    panel = pn.order_panel_columns(pn.join_panel(ev.monthly_incidents(events), wide))
    return pn.with_lagged_features(panel, wide, (1,))


LAGGED_PANEL_FEATURES_SQL = f"""
WITH p AS ({PANEL_SQL}),
w AS ({CLEAN_INDICATORS_SQL})
SELECT p.*, COLUMNS(l.* EXCLUDE (iso, year_month)) AS "\\0_lag1"
FROM p LEFT JOIN w l
  ON l.iso = p.iso AND l.year_month = strftime(strptime(p.year_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = (
    "filter_panel",
    "feature_means",
    "melt_series",
    "build_panel",
    "read_panel",
    "write_panel",
    "join_panel",
    "order_panel_columns",
    "panel_time_order",
    "panel_coverage_report",
    "incremental_panel_refresh",
    "lagged_panel_features",
)
