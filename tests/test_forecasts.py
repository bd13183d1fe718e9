"""Past states of the panel, forecasts and explanations: against reference SQL,
and on small made-up data with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from frayscope.operators import forecasts as fc
from frayscope.operators import history
from frayscope.operators import model as md
from frayscope.plans import forecasts as pf
from frayscope.sources.tables import read_events
from tests.conftest import assert_same_rows

MONTHS = [f"{year}-{month:02}" for year in range(2019, 2025) for month in range(1, 13)]
COUNTRIES = {f"C{k:02}": f"{k:03}" for k in range(1, 13)}


@pytest.mark.parametrize("job,sql", [(pf.panel_as_of, pf.PANEL_AS_OF_SQL), (pf.nowcast_incidents, pf.NOWCAST_INCIDENTS_SQL)], ids=["panel_as_of", "nowcast_incidents"])
def test_job_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), sql, duck)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(a, n, a) for a, n in COUNTRIES.items()], "alpha_3 string, numeric string, name string")


@pytest.fixture(scope="module")
def tables(spark, registry):
    """Made-up data: incidents follow the signal of the same and the month before; noise and a constant do nothing."""
    rng = np.random.default_rng(8)
    events, indicators = [], []
    for area, iso in COUNTRIES.items():
        signal = np.repeat(rng.integers(0, 12, len(MONTHS) // 3), 3)
        for month, value, noise in zip(MONTHS, signal, rng.normal(size=len(MONTHS)), strict=True):
            indicators += [(area, "Signal, %", month, float(value)), (area, "Noise", month, float(noise)), (area, "Steady", month, 1.0)]
            events += [(iso, f"{month}-11")] * int(2 + 2 * value + rng.integers(0, 2))
    indicators = spark.createDataFrame(indicators, "REF_AREA string, Measure string, TIME_PERIOD string, OBS_VALUE double").persist()
    return spark.createDataFrame(events, "iso string, event_date string").persist(), indicators, registry


def _rows(frame):
    return {(r["iso"], r["year_month"]): r for r in frame.collect()}


def test_no_later_month_reaches_training(spark, tables):
    events, indicators, registry = tables
    before = _rows(fc.forecast_incidents(*tables, "2025-01"))
    assert {part: sum(r["part"] == part for r in before.values()) for part in ("train", "backtest", "forecast")} == {"train": 720, "backtest": 144, "forecast": 12}
    late = events.where("event_date >= '2024-01'")
    after = _rows(fc.forecast_incidents(events.union(late).union(late), indicators, registry, "2025-01"))
    assert {k: r["predicted"] for k, r in before.items()} == {k: r["predicted"] for k, r in after.items()}
    assert all(r["incidents"] is None for r in before.values() if r["part"] == "forecast")


def test_ranges_hold_nine_in_ten(tables):
    rows = fc.forecast_ranges(*tables, "2025-01").collect()
    test = [r for r in rows if r["part"] == "test"]
    held = sum(r["lower"] <= r["incidents"] <= r["upper"] for r in test) / len(test)
    assert len(test) > 150 and 0.8 < held <= 1.0
    assert all(0 <= r["lower"] <= r["predicted"] <= r["upper"] for r in rows)


def test_planted_signal_ranks_first_and_explains_predictions(tables, tmp_path):
    panel, labels = fc.measure_panel(*tables)
    assert labels == ["Noise", "Signal, %", "Steady"]
    importance = {r["feature"]: r for r in fc.shuffled_importances(panel, labels).collect()}
    assert importance["Signal, %"]["importance"] > 1 > 0.1 > abs(importance["Noise"]["importance"])
    assert abs(importance["Steady"]["importance"]) < 1e-9 and importance["Steady"]["r2_test"] > 0.9

    drivers = fc.prediction_drivers(panel, labels, str(tmp_path / "forest")).toPandas()
    assert len(drivers) == len(MONTHS) * len(COUNTRIES) * 3
    sums = drivers.groupby(["iso", "year_month"]).agg({"contribution": "sum", "baseline": "first", "predicted": "first"})
    assert np.allclose(sums["contribution"] + sums["baseline"], sums["predicted"], atol=1e-9)
    spread = drivers.groupby("feature")["contribution"].std()
    assert spread["Signal, %"] > 5 * spread["Noise"] and spread["Steady"] == 0


def test_effects_equal_a_regression_with_country_constants(tables):
    got = {r["measure"]: (r["effect"], r["std_error"]) for r in fc.indicator_effects(*tables).collect()}
    events, indicators, _ = tables
    counts = {(r["iso"], r["m"]): r["count"] for r in events.groupBy("iso", F.substring("event_date", 1, 7).alias("m")).count().collect()}
    values = {(COUNTRIES[r["REF_AREA"]], r["TIME_PERIOD"], r["Measure"]): r["OBS_VALUE"] for r in indicators.collect()}
    keys = [(iso, month) for iso in COUNTRIES.values() for month in MONTHS]
    y = np.array([counts.get(k, 0) for k in keys], float)
    x = np.array([[values[(*k, m)] for m in ("Noise", "Signal, %")] for k in keys]).reshape(len(COUNTRIES), len(MONTHS), 2)
    x = ((x - x.mean(axis=1, keepdims=True)) / x.std(axis=1, keepdims=True)).reshape(-1, 2)
    design = np.column_stack([x, np.repeat(np.eye(len(COUNTRIES)), len(MONTHS), axis=0)])
    b = np.r_[0, 0, np.full(len(COUNTRIES), np.log(y.mean()))]
    for _ in range(30):
        rate = np.exp(design @ b)
        bread = np.linalg.inv(design.T @ (design * rate[:, None]))
        b = b + bread @ design.T @ (y - rate)
    scores = (design * (y - np.exp(design @ b))[:, None]).reshape(len(COUNTRIES), len(MONTHS), -1).sum(axis=1)
    errors = np.sqrt(np.diag(bread @ scores.T @ scores @ bread))
    assert got["Noise"] == pytest.approx((b[0], errors[0]), rel=1e-6) and got["Signal, %"] == pytest.approx((b[1], errors[1]), rel=1e-6)
    assert got["Steady"] == (None, None)


def test_a_later_revision_never_changes_what_was_known(spark, small_dir):
    events = read_events(spark, small_dir)
    cutoff = history.day("2023-01-01 00:00:00")
    later = events.withColumns({"updated_at": F.lit(dt.datetime(2025, 9, 9)).cast("timestamp_ntz"), "event_date": F.lit("2020-02-02")})
    known = {tuple(r) for r in history.known_incidents(events, cutoff).collect()}
    assert known == {tuple(r) for r in history.known_incidents(events.union(later), cutoff).collect()}

    first = 2023 * 12 + 1
    by_month = history.incidents_known_by_month(events, first, first + 2).collect()
    for at, day in ((first, cutoff), (first + 2, history.day("2023-03-01 00:00:00")), (first + 3, None)):
        assert {tuple(r)[1:] for r in by_month if r["known_at"] == at} == {tuple(r) for r in history.known_incidents(events, day).collect()}


def test_backtest_uses_what_was_published(spark, small_dir, tmp_path):
    events, indicators, registry = pf._inputs(spark, small_dir, "indicator_obs")
    events = events.where("iso = '048' or iso = '48'")
    rows = fc.forecast_backtest(events, indicators, registry, ["2024-01", "2024-02"], str(tmp_path / "backtest")).collect()
    known = _rows(history.known_incidents(events, history.day("2024-02-01 00:00:00")))
    actual = _rows(history.known_incidents(events))
    assert [r["year_month"] for r in sorted(rows, key=lambda r: r["year_month"])] == ["2024-01", "2024-02"]
    second = next(r for r in rows if r["year_month"] == "2024-02")
    assert second["previous"] == (known["048", "2024-01"]["incidents"] if ("048", "2024-01") in known else 0)
    assert second["incidents"] == (actual["048", "2024-02"]["incidents"] if ("048", "2024-02") in actual else 0)
    assert md.PREDICTION in rows[0].asDict()
