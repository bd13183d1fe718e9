"""Shared pieces of the jobs: default request parameters and the SQL
fragments the reference SQL of each job is written from.

The SQL is DuckDB dialect over views named after the raw tables; it states
what a job returns independently of the Spark plan, and the tests compare
the two.
"""

from __future__ import annotations

# The country and month range the single-country jobs use by default.
DEFAULT_ISO = "048"
DEFAULT_START = "2019-01"
DEFAULT_END = "2021-01"

# Padded numeric country code of an event row.
PADDED_ISO_SQL = "CASE WHEN length(iso) < 3 THEN lpad(iso, 3, '0') ELSE iso END"

# A real calendar date written exactly as yyyy-MM-dd.
VALID_DATE_SQL = (
    r"coalesce(regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}') "
    r"AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL, false)"
)

# Normalized indicator area code: outer white space, then outer double
# quotes, then outer single quotes removed, then upper-cased.
AREA_CODE_SQL = (
    r"upper(trim(trim(regexp_replace(REF_AREA, '^\s+|\s+$', '', 'g'), '\"'), ''''))"
)

# Feature-column name of a measure label.
MEASURE_NAME_SQL = "trim(regexp_replace(lower(Measure), '[^a-z0-9]+', '_', 'g'), '_')"

# Validly dated events with padded iso and year_month.
CLEAN_EVENTS_SQL = f"""
SELECT * REPLACE ({PADDED_ISO_SQL} AS iso), substr(event_date, 1, 7) AS year_month
FROM conflict_events
WHERE {VALID_DATE_SQL}
"""

# Indicator rows with the registry numeric code of their area (null if none).
INDICATORS_WITH_ISO_SQL = f"""
SELECT i.*, r.numeric AS iso
FROM indicator_obs i
LEFT JOIN country_registry r ON {AREA_CODE_SQL.replace('REF_AREA', 'i.REF_AREA')} = r.alpha_3
"""

# Mapped rows projected to (iso, TIME_PERIOD, Measure, OBS_VALUE).
MAPPED_INDICATORS_SQL = f"""
SELECT iso, TIME_PERIOD, Measure, OBS_VALUE
FROM ({INDICATORS_WITH_ISO_SQL}) WHERE iso IS NOT NULL
"""

# Monthly incident counts.
MONTHLY_INCIDENTS_SQL = f"""
SELECT year_month, iso, count(*) AS incidents
FROM ({CLEAN_EVENTS_SQL}) GROUP BY year_month, iso
"""

# The wide indicator table: smallest non-null value per cell.
CLEAN_INDICATORS_SQL = f"""
PIVOT (SELECT iso, TIME_PERIOD AS year_month, {MEASURE_NAME_SQL} AS feature, OBS_VALUE
       FROM ({MAPPED_INDICATORS_SQL}) WHERE Measure IS NOT NULL)
ON feature USING min(OBS_VALUE) GROUP BY iso, year_month
"""

# The panel: counts left-joined to the wide table, features in name order.
PANEL_SQL = f"""
SELECT c.iso, c.year_month, c.incidents, COLUMNS(w.* EXCLUDE (iso, year_month))
FROM ({MONTHLY_INCIDENTS_SQL}) c
LEFT JOIN ({CLEAN_INDICATORS_SQL}) w USING (iso, year_month)
"""
