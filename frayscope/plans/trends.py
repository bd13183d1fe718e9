"""Jobs on how unrest moves over time and with the economy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frayscope.operators import trends as tr
from frayscope.plans.common import INDICATORS_WITH_ISO_SQL, MEASURE_NAME_SQL, MONTHLY_INCIDENTS_SQL
from frayscope.sources.tables import read_events, read_indicators, read_registry, read_table


def unrest_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-months with their incidents, the mean of the year before, and
    whether the month is more than twice that."""
    return tr.unrest_surges(read_events(spark, data_dir))


UNREST_SURGES_SQL = f"""
WITH c AS (SELECT *, CAST(year_month[1:4] AS INT) * 12 + CAST(year_month[6:7] AS INT) AS m FROM ({MONTHLY_INCIDENTS_SQL})),
b AS (SELECT c.iso, c.year_month, c.m, c.incidents, coalesce(sum(p.incidents), 0) / 12 AS baseline
      FROM c LEFT JOIN c p ON p.iso = c.iso AND p.m BETWEEN c.m - 12 AND c.m - 1 GROUP BY ALL)
SELECT iso, year_month, incidents, baseline, incidents > 2 * baseline AS surge
FROM b WHERE m >= (SELECT min(m) FROM c) + 12
"""


def latest_known_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with every indicator carried forward from its latest period."""
    return tr.latest_known_panel(read_events(spark, data_dir), read_indicators(spark, data_dir), read_registry(spark, data_dir))


LATEST_KNOWN_PANEL_SQL = f"""
WITH c AS ({MONTHLY_INCIDENTS_SQL}),
o AS (SELECT iso, {MEASURE_NAME_SQL} AS feature, OBS_VALUE AS v,
             CASE WHEN regexp_full_match(TIME_PERIOD, '\\d{{4}}-(0[1-9]|1[0-2])') THEN TIME_PERIOD
                  WHEN regexp_full_match(TIME_PERIOD, '\\d{{4}}-Q[1-4]')
                  THEN TIME_PERIOD[1:4] || '-' || ['03', '06', '09', '12'][CAST(TIME_PERIOD[7:7] AS INT)]
                  WHEN regexp_full_match(TIME_PERIOD, '\\d{{4}}') THEN TIME_PERIOD || '-12' END AS ended
      FROM ({INDICATORS_WITH_ISO_SQL}) WHERE iso IS NOT NULL AND Measure IS NOT NULL),
k AS (SELECT c.iso, c.year_month, c.incidents, f.feature,
             (SELECT min(struct_pack(age := -CAST(replace(o.ended, '-', '') AS INT), v := o.v)) FROM o
              WHERE o.iso = c.iso AND o.feature = f.feature AND o.ended <= c.year_month AND o.v IS NOT NULL).v AS v
      FROM c CROSS JOIN (SELECT DISTINCT feature FROM o) f)
PIVOT k ON feature USING min(v) GROUP BY iso, year_month, incidents
"""


def indicator_lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each economic indicator correlates with incidents up to twelve months later."""
    return tr.lead_correlations(read_events(spark, data_dir), read_table(spark, data_dir, "indicator_history"), read_registry(spark, data_dir))


_HISTORY_SQL = INDICATORS_WITH_ISO_SQL.replace("indicator_obs", "indicator_history")

INDICATOR_LEAD_CORRELATIONS_SQL = f"""
WITH c AS (SELECT iso, incidents, strptime(year_month, '%Y-%m') AS m FROM ({MONTHLY_INCIDENTS_SQL})),
r AS (SELECT * FROM ({_HISTORY_SQL}) WHERE iso IS NOT NULL AND Measure IS NOT NULL),
v AS (SELECT iso, Measure, try_strptime(TIME_PERIOD, '%Y-%m') AS m, min(OBS_VALUE) AS v
      FROM r WHERE OBS_VALUE IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT Measure, lead FROM r, range(13) t(lead)),
p AS (SELECT l.Measure, l.lead, c.incidents - avg(c.incidents) OVER g AS x, v.v - avg(v.v) OVER g AS y
      FROM l JOIN v USING (Measure) JOIN c ON c.iso = v.iso AND c.m = v.m + to_months(CAST(l.lead AS INT))
      WINDOW g AS (PARTITION BY l.Measure, l.lead, c.iso))
SELECT l.Measure AS measure, l.lead, count(p.x) AS pairs, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS correlation
FROM l LEFT JOIN p ON p.Measure = l.Measure AND p.lead = l.lead GROUP BY l.Measure, l.lead
"""


def unrest_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a country's unrest moved to a lasting new level."""
    return tr.turning_points(read_events(spark, data_dir))


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = ("unrest_surges", "latest_known_panel", "indicator_lead_correlations", "unrest_turning_points")
