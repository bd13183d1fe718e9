"""Approximate jobs stay within their error bounds of the exact results."""

from __future__ import annotations

from frayscope.operators import spatial as sp
from frayscope.plans import events as pe
from frayscope.plans import spatial as sg


def test_approx_region_counts_close_to_exact(spark, data_dir):
    exact = {(r["iso"], r["shape_name"]): r["incident_count"] for r in sg.region_incident_counts(spark, data_dir).collect()}
    approx = {(r["iso"], r["shape_name"]): r["incident_count"] for r in sg.approx_region_counts(spark, data_dir).collect()}
    big = [k for k, v in exact.items() if v >= 100]
    assert big
    errors = [abs(approx.get(k, 0) - exact[k]) / exact[k] for k in big]
    assert max(errors) <= 0.01


def test_hot_towns_beside_borders_stay_in_their_regions(spark):
    # Made-up regions: a border at x = 0.504 runs through a column of cells,
    # and a slanted one from there to (1.5, 1).
    west = [[0.0, 0.0], [0.504, 0.0], [0.504, 1.0], [0.0, 1.0], [0.0, 0.0]]
    east = [[0.504, 0.0], [1.5, 1.0], [0.504, 1.0], [0.504, 0.0]]
    regions = spark.createDataFrame(
        [("001", "w", "West", [[west]]), ("001", "e", "East", [[east]])],
        "iso string, shape_id string, shape_name string, polygons array<array<array<array<double>>>>",
    )
    # On the slanted border y = (x - 0.504) / 0.996; one town on each side of it.
    towns = [(0.5035, 0.503, 5000), (0.5045, 0.503, 3000), (1.002, 0.5005, 2000), (1.002, 0.4995, 1000), (0.2, 0.2, 10)]
    points = spark.createDataFrame(towns, "longitude double, latitude double, n int")
    events = points.selectExpr("'1' AS iso", "'2021-01-02' AS event_date", "longitude", "latitude", "explode(sequence(1, n))")
    got = {r["shape_name"]: r["incident_count"] for r in sp.approx_region_counts(events, regions).collect()}
    assert got == {"West": 5010, "East": 5000}


def test_approx_distinct_admin2_close_to_exact(spark, data_dir):
    exact = {}
    for r in pe.distinct_admin2(spark, data_dir).where("admin2 IS NOT NULL").groupBy("iso").count().collect():
        exact[r["iso"]] = r["count"]
    approx = {r["iso"]: r["admin2_count"] for r in pe.approx_distinct_admin2(spark, data_dir).collect()}
    for iso, n in exact.items():
        assert abs(approx[iso] - n) <= (2 if n < 40 else 0.05 * n)
