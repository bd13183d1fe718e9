"""Spatial jobs against their reference SQL."""

from __future__ import annotations

import pytest

from frayscope.plans import spatial as ps
from tests.conftest import assert_same_rows

CASES = [
    ("ingest_boundaries", ps.ingest_boundaries, ps.INGEST_BOUNDARIES_SQL),
    ("assign_event_regions", ps.assign_event_regions, ps.ASSIGN_EVENT_REGIONS_SQL),
    ("region_incident_counts", ps.region_incident_counts, ps.REGION_INCIDENT_COUNTS_SQL),
    ("region_choropleth_table", ps.region_choropleth_table, ps.REGION_CHOROPLETH_TABLE_SQL),
    ("events_outside_regions", ps.events_outside_regions, ps.EVENTS_OUTSIDE_REGIONS_SQL),
    ("region_monthly_incidents", ps.region_monthly_incidents, ps.REGION_MONTHLY_INCIDENTS_SQL),
    ("place_events", ps.place_events, ps.PLACE_EVENTS_SQL),
    ("unrest_hot_spots", ps.unrest_hot_spots, ps.UNREST_HOT_SPOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_spatial_job_matches_reference_sql(spark, data_dir, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir), sql, duck)
