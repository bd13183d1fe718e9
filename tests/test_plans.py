"""Physical plans: no pair explosion, no Python in the relational jobs,
partial aggregation before the shuffle, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from frayscope.plans import events as pe
from frayscope.plans import spatial as sg


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_event_counts_aggregate_before_the_shuffle(spark, small_dir):
    plan = plan_of(pe.monthly_incidents(spark, small_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<event_date:string,iso:string>" in plan


def test_country_slice_pushes_its_filter_to_the_scan(spark, small_dir):
    plan = plan_of(pe.filter_country(spark, small_dir))
    assert "PushedFilters: [In(iso, [048,48])]" in plan


def test_region_counts_scan_events_once(spark, small_dir):
    plan = plan_of(sg.region_incident_counts(spark, small_dir))
    assert plan.count("conflict_events.parquet") == 1
