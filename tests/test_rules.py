"""Small hand-built tables for the rules every job relies on."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest
from pyspark.sql import functions as F

from frayscope.functions import (
    clean_admin_name,
    event_year_month,
    is_valid_event_date,
    measure_column_name,
    month_start,
    normalize_area_code,
    pad_iso,
    period_year,
)
from frayscope.functions.codes import measure_column_name_py
from frayscope.operators import events as ev
from frayscope.operators import indicators as ind
from frayscope.operators import model as md
from frayscope.operators import panel as pn
from tests.conftest import writable_copy
from frayscope.sources.panel_store import read_panel, write_panel


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_pad_iso_pads_only_shorter_codes(spark):
    got = _one(spark, [("36",), ("036",), ("1234",), ("5",), (None,)], "c string", pad_iso("c"))
    assert got == ["036", "036", "1234", "005", None]


def test_area_code_normalization_order(spark):
    rows = [("\tcze",), ('"cze"',), ('" cze "',), ("'CZE'",), (" OECD ",), (None,)]
    got = _one(spark, rows, "c string", normalize_area_code("c"))
    assert got == ["CZE", "CZE", " CZE ", "CZE", "OECD", None]


def test_measure_column_names(spark):
    labels = ["Industrial production, s.a.", "Household debt, % of disposable income", "Composite leading indicator (CLI)"]
    got = _one(spark, [(x,) for x in labels], "c string", measure_column_name("c"))
    assert got == ["industrial_production_s_a", "household_debt_of_disposable_income", "composite_leading_indicator_cli"]
    assert [measure_column_name_py(x) for x in labels] == got


def test_event_dates_and_months(spark):
    dates = ["2020-02-29", "2021-02-30", "24/11/2024", "2021-7-4", "", "2021-13-01", None, "2021-12-31"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    valid = [r[0] for r in df.select(is_valid_event_date("d")).collect()]
    assert valid == [True, False, False, False, False, False, False, True]
    months = [r[0] for r in df.select(event_year_month("d")).collect()]
    assert months == ["2020-02", None, None, None, None, None, None, "2021-12"]
    ts = _one(spark, [("2021-03",)], "m string", month_start("m"))
    assert ts == [dt.datetime(2021, 3, 1)]


def test_period_year_and_admin_names(spark):
    assert _one(spark, [("2021-03",), ("2021-Q1",), ("2021",)], "p string", period_year("p")) == ["2021"] * 3
    got = _one(spark, [("  North   Kané ",), ("NORTH KANÉ",), (None,)], "a string", clean_admin_name("a"))
    assert got == ["north kané", "north kané", None]


def _indicator_rows(spark, rows):
    schema = "iso string, TIME_PERIOD string, Measure string, OBS_VALUE double, LAST_UPDATE timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_pivot_takes_smallest_and_earliest_release(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    rows = [
        ("036", "2021-01", "Share prices", 5.0, t2),
        ("036", "2021-01", "Share prices", 7.0, t1),
        ("036", "2021-01", "Share prices", None, t1),
        ("036", "2021-01", "Unemployment rate", None, t1),
        ("036", "2021-Q1", "Unemployment rate", 3.0, t1),
    ]
    long = _indicator_rows(spark, rows)
    features = ind.feature_columns(long)
    assert features == ["share_prices", "unemployment_rate"]
    smallest = {(r["year_month"]): r for r in ind.pivot_smallest(long, features).collect()}
    assert smallest["2021-01"]["share_prices"] == 5.0 and smallest["2021-01"]["unemployment_rate"] is None
    assert smallest["2021-Q1"]["unemployment_rate"] == 3.0
    earliest = {(r["year_month"]): r for r in ind.pivot_earliest_release(long, features).collect()}
    assert earliest["2021-01"]["share_prices"] == 7.0


def test_panel_invariants(spark, data_dir):
    from frayscope.plans.panel import panel_of
    from frayscope.sources.tables import read_events

    panel = panel_of(spark, data_dir)
    stats = panel.agg(F.count(F.lit(1)).alias("n"), F.sum("incidents").alias("s"), F.min("incidents").alias("lo")).first()
    keys = panel.select("iso", "year_month").distinct().count()
    valid = read_events(spark, data_dir).where(is_valid_event_date("event_date")).count()
    assert keys == stats["n"] and stats["s"] == valid and stats["lo"] >= 1
    assert panel.columns[:3] == ["iso", "year_month", "incidents"]
    assert panel.columns[3:] == sorted(panel.columns[3:])


def test_panel_result_does_not_depend_on_partitioning(spark, data_dir):
    from frayscope.plans.panel import panel_of

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, panel_of(spark, data_dir).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, panel_of(spark, data_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_panel_csv_round_trip_keeps_codes_and_nulls(spark, tmp_path):
    # Made-up panel rows with leading-zero codes, nulls and a dotted label.
    rows = [("036", "2021-01", 3, None, 1.5), ("004", "2021-02", 1, 0.1, None)]
    panel = spark.createDataFrame(rows, "iso string, year_month string, incidents bigint, `a.b` double, c double")
    path = str(tmp_path / "panel")
    write_panel(panel, path)
    back = read_panel(spark, path)
    assert back.dtypes == panel.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(FileNotFoundError, match="missing"):
        read_panel(spark, str(tmp_path / "missing"))


def test_latest_versions_independent_of_batch_split(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [("e1", t[0], 1), ("e1", t[2], 3), ("e1", t[1], 2), ("e2", t[3], 9), ("e2", t[3], 9)]
    df = spark.createDataFrame(rows, "event_id_cnty string, updated_at timestamp_ntz, fatalities bigint")
    whole = sorted(map(tuple, ev.latest_versions(df).collect()))
    late_first = ev.latest_versions(df.where("fatalities = 3"))
    merged = ev.merge_latest(late_first, df.where("fatalities != 3"))
    again = ev.merge_latest(merged, df.where("fatalities != 3"))
    assert sorted(map(tuple, merged.collect())) == whole == sorted(map(tuple, again.collect()))
    assert whole == [("e1", t[2], 3), ("e2", t[3], 9)]


def test_union_batches_rules(spark):
    empty = spark.createDataFrame([], "")
    with pytest.raises(ValueError):
        ev.union_batches([])
    with pytest.raises(ValueError):
        ev.union_batches([empty, empty])
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n bigint, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n bigint")
    got = sorted(map(tuple, ev.union_batches([empty, a, b]).collect()))
    assert got == [(1, "x"), (1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        ev.union_batches([a.limit(0)])


def test_r2_rules(spark):
    def r2(rows):
        df = spark.createDataFrame(rows, "incidents double, predicted double")
        return md.r2_score(df).first()["r2"]

    assert r2([(2.0, 2.0), (2.0, 2.0)]) == 1.0
    assert r2([(2.0, 2.0), (2.0, 3.0)]) == 0.0
    assert r2([(1.0, 1.0)]) is None
    assert abs(r2([(1.0, 1.5), (3.0, 2.5)]) - 0.75) < 1e-12


def test_split_depends_on_key_only(spark):
    rows = [("036", f"2020-{m:02d}", 1) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "iso string, year_month string, incidents bigint")
    a = {(r[0], r[1]): r[2] for r in md.train_test_split(df).collect()}
    b = {(r[0], r[1]): r[2] for r in md.train_test_split(df.repartition(5).orderBy(F.desc("year_month"))).collect()}
    assert a == b
    import hashlib

    for (iso, ym), split in a.items():
        h = int(hashlib.md5(f"42|{iso}|{ym}".encode()).hexdigest()[:2], 16)
        assert split == ("train" if h < 0xC0 else "test")


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([("036", "2021-01", 2, None)], "iso string, year_month string, incidents bigint, predicted double")
    got = sorted(map(tuple, pn.melt_series(df).collect()), key=repr)
    assert got == [(dt.datetime(2021, 1, 1), "Actual", 2.0), (dt.datetime(2021, 1, 1), "Predicted", None)]


def test_command_line_job_list_is_complete():
    from frayscope.__main__ import MODULES, jobs, main

    table = jobs()
    helpers = {"model_location", "panel_of", "panel_path", "regions_of", "stored_model", "stored_panel"}
    public = {
        name
        for module in MODULES
        for name, f in vars(module).items()
        if callable(f) and getattr(f, "__module__", "") == module.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"] and name[0] != "_"
    }
    assert set(table) == public - helpers
    assert main(["list"]) == 0


def test_reapplied_deliveries_write_no_new_version(spark, small_dir, tmp_path):
    from frayscope.plans.events import latest_event_versions, _latest_events_table

    data = writable_copy(small_dir, str(tmp_path / "data"))
    first = sorted(map(tuple, latest_event_versions(spark, data).collect()), key=repr)
    table = _latest_events_table(spark, data)
    version = table.latest_version()
    second = sorted(map(tuple, latest_event_versions(spark, data).collect()), key=repr)
    assert first == second and table.latest_version() == version == 1
