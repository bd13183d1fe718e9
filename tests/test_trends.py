"""Surges, carried-forward indicators and lead correlations: against reference
SQL, and on small made-up logs whose results can be counted by hand."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from frayscope.operators import trends as tr
from frayscope.plans import trends as pt
from tests.conftest import assert_same_rows

CASES = [
    ("unrest_surges", pt.unrest_surges, pt.UNREST_SURGES_SQL),
    ("latest_known_panel", pt.latest_known_panel, pt.LATEST_KNOWN_PANEL_SQL),
    ("indicator_lead_correlations", pt.indicator_lead_correlations, pt.INDICATOR_LEAD_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_trend_job_matches_reference_sql(spark, data_dir, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir), sql, duck)


def _events(spark, months: dict[str, int], iso: str = "36"):
    return spark.createDataFrame([(iso, f"{m}-05") for m, n in months.items() for _ in range(n)], "iso string, event_date string")


def _indicators(spark, rows):
    return spark.createDataFrame([("AUS", "Share prices", p, v) for p, v in rows], "REF_AREA string, Measure string, TIME_PERIOD string, OBS_VALUE double")


@pytest.fixture
def registry(spark):
    return spark.createDataFrame([("AUS", "036", "Australia")], "alpha_3 string, numeric string, name string")


def test_surge_needs_a_full_year_before_and_counts_empty_months(spark):
    rows = tr.unrest_surges(_events(spark, {"2020-01": 12, "2020-12": 9, "2021-01": 3, "2022-06": 1})).collect()
    got = {r["year_month"]: (r["incidents"], r["baseline"], r["surge"]) for r in rows}
    assert got == {"2021-01": (3, 21 / 12, False), "2022-06": (1, 0.0, True)}


def test_features_come_from_the_latest_period_that_has_ended(spark, registry):
    seen = [("2020", 1.0), ("2021-Q1", 3.0), ("2021-03", 2.0), ("2021-05", None), ("2021-13", 9.0), ("2022-01", 7.0)]
    rows = tr.latest_known_panel(_events(spark, {"2020-11": 1, "2021-02": 1, "2021-03": 2, "2021-12": 1}), _indicators(spark, seen), registry).collect()
    assert {r["year_month"]: r["share_prices"] for r in rows} == {"2020-11": None, "2021-02": 1.0, "2021-03": 2.0, "2021-12": 2.0}


def test_incidents_that_follow_an_indicator_correlate_at_that_lead(spark, registry):
    values = [3, 1, 4, 1, 5, 9, 2, 6]
    months = {f"2021-{k + 3:02}": v for k, v in enumerate(values)}
    rows = tr.lead_correlations(_events(spark, months), _indicators(spark, [(f"2021-{k + 1:02}", float(v)) for k, v in enumerate(values)]), registry).collect()
    by_lead = {r["lead"]: r for r in rows}
    assert sorted(by_lead) == list(range(13))
    assert by_lead[2]["pairs"] == 8 and by_lead[2]["correlation"] == pytest.approx(1.0)
    assert by_lead[12]["pairs"] == 0 and by_lead[12]["correlation"] is None
    assert all(abs(by_lead[k]["correlation"]) < 0.99 for k in (0, 1, 3))


def _cheapest(series, shortest):
    """Every way to cut a series, compared one by one."""
    n = len(series)
    variance = sum((b - a) ** 2 for a, b in itertools.pairwise(series)) / (n - 1) / 2
    found = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), count):
            runs = [series[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if min(map(len, runs)) >= shortest:
                cost = sum(sum(v * v for v in run) - sum(run) ** 2 / len(run) for run in runs)
                found.append((round(cost + 6 * variance * math.log(n) * count, 6), count, cuts))
    return list(min(found)[2])


def test_cuts_equal_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(60):
        level = [rng.randint(0, 9) for _ in range(3)]
        series = [rng.randint(0, 2) + 4 * level[k // 5] for k in range(14)]
        assert tr._best_cuts(series, 3) == _cheapest(series, 3), series
    assert tr._best_cuts([5] * 40, 6) == [] and tr._best_cuts([1, 2], 6) == []


def test_planted_level_shift_is_found_and_a_flat_series_has_none(spark):
    shift = {f"{2020 + k // 12}-{k % 12 + 1:02}": 2 + k % 2 + (20 if k >= 17 else 0) for k in range(36)}
    flat = {month: 3 for month in shift}
    rows = tr.turning_points(_events(spark, shift).union(_events(spark, flat, "37"))).collect()
    assert [(r["iso"], r["year_month"]) for r in rows] == [("036", "2021-06")]
    assert rows[0]["level_before"] == pytest.approx(42 / 17) and rows[0]["level_after"] > 20
