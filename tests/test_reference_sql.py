"""Every job that has reference SQL returns the same rows as that SQL run by
DuckDB over the same tables."""

from __future__ import annotations

import pytest

from frayscope.plans import events as pe
from frayscope.plans import indicators as pi
from frayscope.plans import panel as pp
from tests.conftest import assert_same_rows

CASES = [
    ("filter_country", pe.filter_country, pe.FILTER_COUNTRY_SQL),
    ("filter_events", pe.filter_events, pe.FILTER_EVENTS_SQL),
    ("event_records", pe.event_records, pe.EVENT_RECORDS_SQL),
    ("with_year_month", pe.with_year_month, pe.WITH_YEAR_MONTH_SQL),
    ("with_month_start", pe.with_month_start, pe.WITH_MONTH_START_SQL),
    ("clean_admin_names", pe.clean_admin_names, pe.CLEAN_ADMIN_NAMES_SQL),
    ("event_points", pe.event_points, pe.EVENT_POINTS_SQL),
    ("with_country_name", pe.with_country_name, pe.WITH_COUNTRY_NAME_SQL),
    ("country_catalog", pe.country_catalog, pe.COUNTRY_CATALOG_SQL),
    ("list_countries", pe.list_countries, pe.LIST_COUNTRIES_SQL),
    ("distinct_admin2", pe.distinct_admin2, pe.DISTINCT_ADMIN2_SQL),
    ("monthly_incidents", pe.monthly_incidents, pe.MONTHLY_INCIDENTS_QUERY_SQL),
    ("quarantine_bad_event_dates", pe.quarantine_bad_event_dates, pe.QUARANTINE_BAD_EVENT_DATES_SQL),
    ("normalize_area_codes", pi.normalize_area_codes, pi.NORMALIZE_AREA_CODES_SQL),
    ("with_numeric_iso", pi.with_numeric_iso, pi.WITH_NUMERIC_ISO_SQL),
    ("drop_unmapped_areas", pi.drop_unmapped_areas, pi.DROP_UNMAPPED_AREAS_SQL),
    ("dedup_observations", pi.dedup_observations, pi.DEDUP_OBSERVATIONS_SQL),
    ("ingest_indicators", pi.ingest_indicators, pi.INGEST_INDICATORS_SQL),
    ("pivot_indicators", pi.pivot_indicators, pi.PIVOT_INDICATORS_SQL),
    ("clean_indicators", pi.clean_indicators, pi.CLEAN_INDICATORS_QUERY_SQL),
    ("with_period_key", pi.with_period_key, pi.WITH_PERIOD_KEY_SQL),
    ("with_period_year", pi.with_period_year, pi.WITH_PERIOD_YEAR_SQL),
    ("coverage_grid", pi.coverage_grid, pi.COVERAGE_GRID_SQL),
    ("select_covered_events", pi.select_covered_events, pi.SELECT_COVERED_EVENTS_SQL),
    ("indicator_cell_conflicts", pi.indicator_cell_conflicts, pi.INDICATOR_CELL_CONFLICTS_SQL),
    ("unmapped_area_codes", pi.unmapped_area_codes, pi.UNMAPPED_AREA_CODES_SQL),
    ("night_lights_monthly", pi.night_lights_monthly, pi.NIGHT_LIGHTS_MONTHLY_SQL),
    ("build_panel", pp.build_panel, pp.BUILD_PANEL_SQL),
    ("read_panel", pp.read_panel, pp.READ_PANEL_SQL),
    ("write_panel", pp.write_panel, pp.WRITE_PANEL_SQL),
    ("join_panel", pp.join_panel, pp.JOIN_PANEL_SQL),
    ("order_panel_columns", pp.order_panel_columns, pp.ORDER_PANEL_COLUMNS_SQL),
    ("filter_panel", pp.filter_panel, pp.FILTER_PANEL_SQL),
    ("panel_time_order", pp.panel_time_order, pp.PANEL_TIME_ORDER_SQL),
    ("panel_coverage_report", pp.panel_coverage_report, pp.PANEL_COVERAGE_REPORT_SQL),
    ("feature_means", pp.feature_means, pp.FEATURE_MEANS_SQL),
    ("melt_series", pp.melt_series, pp.MELT_SERIES_SQL),
    ("incremental_panel_refresh", pp.incremental_panel_refresh, pp.INCREMENTAL_PANEL_REFRESH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir), sql, duck)


@pytest.mark.parametrize("name,job,sql", CASES[:14], ids=[c[0] for c in CASES[:14]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    from tests.conftest import duck_for

    assert_same_rows(job(spark, odd_dir), sql, duck_for(odd_dir))


def test_ingest_event_log_and_latest_versions(spark, data_dir, duck):
    assert_same_rows(pe.ingest_event_log(spark, data_dir), pe.INGEST_EVENT_LOG_SQL, duck)
    assert_same_rows(pe.ingest_event_log(spark, data_dir), pe.INGEST_EVENT_LOG_SQL, duck)
    first = pe.latest_event_versions(spark, data_dir)
    assert_same_rows(first, pe.LATEST_EVENT_VERSIONS_SQL, duck)
    assert_same_rows(pe.latest_event_versions(spark, data_dir), pe.LATEST_EVENT_VERSIONS_SQL, duck)


def test_added_domain_jobs(spark, data_dir, duck):
    assert_same_rows(pe.monthly_fatalities(spark, data_dir), pe.MONTHLY_FATALITIES_SQL, duck)
    assert_same_rows(pp.lagged_panel_features(spark, data_dir), pp.LAGGED_PANEL_FEATURES_SQL, duck)
