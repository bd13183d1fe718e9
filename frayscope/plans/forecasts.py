"""Jobs that forecast incidents, test the forecasts, and explain the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frayscope.operators import forecasts as fc
from frayscope.operators import history
from frayscope.plans.common import INDICATORS_WITH_ISO_SQL, MEASURE_NAME_SQL, PADDED_ISO_SQL, VALID_DATE_SQL
from frayscope.sources.storage import output_dir
from frayscope.sources.tables import read_events, read_registry, read_table

# The month that forecasts are for, the months they are tested on, and the day
# on which past states are taken.
FORECAST_MONTH = "2025-01"
BACKTEST_MONTHS = [f"2024-{m:02d}" for m in range(1, 13)]
PAST_DAY = "2024-07-01 00:00:00"


def _inputs(spark: SparkSession, data_dir: str, indicators: str = "indicator_history") -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_events(spark, data_dir), read_table(spark, data_dir, indicators), read_registry(spark, data_dir)


def forecast_incidents(spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH) -> DataFrame:
    """Every country's incidents in the coming month, beside its whole history."""
    return fc.forecast_incidents(*_inputs(spark, data_dir), month)


def forecast_ranges(spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH) -> DataFrame:
    """Forecasts with ranges that hold nine true counts in ten."""
    return fc.forecast_ranges(*_inputs(spark, data_dir), month)


def forecast_backtest(spark: SparkSession, data_dir: str, months: list[str] = BACKTEST_MONTHS) -> DataFrame:
    """Forecasts of past months, each made only from what was published by then."""
    return fc.forecast_backtest(*_inputs(spark, data_dir, "indicator_obs"), months, output_dir(spark, data_dir, "backtest"))


def shuffled_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on unseen months that the model loses when an indicator is shuffled."""
    return fc.shuffled_importances(*fc.measure_panel(*_inputs(spark, data_dir)))


def prediction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each indicator adds to or takes from every prediction."""
    return fc.prediction_drivers(*fc.measure_panel(*_inputs(spark, data_dir)), output_dir(spark, data_dir, "models", "explained_forest"))


def indicator_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each indicator on incidents with all others unchanged."""
    return fc.indicator_effects(*_inputs(spark, data_dir))


def panel_as_of(spark: SparkSession, data_dir: str, cutoff: str = PAST_DAY) -> DataFrame:
    """The panel as it stood on a past day."""
    return history.panel_as_of(*_inputs(spark, data_dir, "indicator_obs"), cutoff)


PANEL_AS_OF_SQL = f"""
WITH latest AS (SELECT event_date, {PADDED_ISO_SQL} AS iso FROM conflict_events WHERE updated_at < '{PAST_DAY}'
                QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY updated_at DESC) = 1),
c AS (SELECT iso, event_date[1:7] AS year_month, count(*) AS incidents FROM latest WHERE {VALID_DATE_SQL} GROUP BY ALL),
v AS (SELECT iso, TIME_PERIOD AS year_month, {MEASURE_NAME_SQL} AS feature, OBS_VALUE
      FROM ({INDICATORS_WITH_ISO_SQL}) WHERE LAST_UPDATE < '{PAST_DAY}'
      QUALIFY rank() OVER (PARTITION BY iso, TIME_PERIOD, Measure ORDER BY LAST_UPDATE DESC) = 1),
k AS (SELECT c.*, f.feature, v.OBS_VALUE
      FROM c CROSS JOIN (SELECT DISTINCT {MEASURE_NAME_SQL} AS feature FROM indicator_obs) f
      LEFT JOIN v ON v.iso = c.iso AND v.year_month = c.year_month AND v.feature = f.feature)
PIVOT k ON feature USING min(OBS_VALUE) GROUP BY iso, year_month, incidents
"""


def nowcast_incidents(spark: SparkSession, data_dir: str, cutoff: str = PAST_DAY) -> DataFrame:
    """The latest months' incidents, corrected for events not yet reported."""
    return history.nowcast_incidents(read_events(spark, data_dir), cutoff)


NOWCAST_INCIDENTS_SQL = f"""
WITH f AS (SELECT {PADDED_ISO_SQL} AS iso, event_date, updated_at FROM conflict_events
           QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY updated_at) = 1),
e AS (SELECT iso, event_date[1:7] AS year_month, date_trunc('month', CAST(event_date AS DATE)) AS month, updated_at AS published
      FROM f WHERE {VALID_DATE_SQL}),
m AS (SELECT iso, year_month, month, count(*) FILTER (WHERE published < '{PAST_DAY}') AS reported, count(*) AS final_count
      FROM e WHERE month >= TIMESTAMP '{PAST_DAY}' - INTERVAL 12 MONTH AND month < '{PAST_DAY}' GROUP BY ALL),
a AS (SELECT a, avg(CAST(published < month + to_months(CAST(a AS INT)) AS INT)) AS completeness FROM e, range(1, 13) t(a)
      WHERE published < '{PAST_DAY}' AND month >= TIMESTAMP '{PAST_DAY}' - INTERVAL 36 MONTH
        AND month < TIMESTAMP '{PAST_DAY}' - INTERVAL 12 MONTH GROUP BY a)
SELECT iso, year_month, reported, completeness, reported / nullif(completeness, 0) AS estimated, final_count
FROM m LEFT JOIN a ON a.a = datediff('month', m.month, TIMESTAMP '{PAST_DAY}') WHERE reported > 0
"""


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = (
    "forecast_incidents",
    "forecast_ranges",
    "forecast_backtest",
    "shuffled_importances",
    "prediction_drivers",
    "indicator_effects",
    "panel_as_of",
    "nowcast_incidents",
)
