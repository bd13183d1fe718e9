"""Point-in-polygon placement against closed-form inequalities on a
hand-built set of regions, edges and vertices included."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from frayscope.operators import spatial as sp
from frayscope.sources.boundaries import parse_boundaries


def _feature(name: str, shape_id: str, kind: str, coords) -> str:
    return json.dumps(
        {
            "type": "Feature",
            "properties": {"shapeName": name, "shapeISO": "T-" + shape_id, "shapeID": shape_id},
            "geometry": {"type": kind, "coordinates": coords},
        }
    )


def _box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


FEATURES = [
    # A box with a square hole.
    ("West", "w", "Polygon", [_box(0, 0, 4, 8), _box(1, 1, 2, 2)]),
    # A triangle sharing the edge x = 4 with West.
    ("East", "e", "Polygon", [[[4, 0], [8, 0], [4, 8], [4, 0]]]),
    # Two separate boxes.
    ("Islands", "i", "MultiPolygon", [[_box(7, 6, 9, 8)], [_box(0, 9, 2, 10)]]),
    # Overlaps West.
    ("Disputed", "d", "Polygon", [_box(3, 3, 5, 5)]),
    # Two features with one name.
    ("Twin", "t1", "Polygon", [_box(10, 0, 11, 1)]),
    ("Twin", "t2", "Polygon", [_box(10, 2, 11, 3)]),
]


def _inside(name: str, x: float, y: float) -> bool:
    if name == "West":
        return 0 < x < 4 and 0 < y < 8 and not (1 <= x <= 2 and 1 <= y <= 2)
    if name == "East":
        return x > 4 and y > 0 and 2 * x + y < 16
    if name == "Islands":
        return (7 < x < 9 and 6 < y < 8) or (0 < x < 2 and 9 < y < 10)
    if name == "Disputed":
        return 3 < x < 5 and 3 < y < 5
    if name == "Twin":
        return (10 < x < 11 and 0 < y < 1) or (10 < x < 11 and 2 < y < 3)
    raise AssertionError(name)


def _regions(spark):
    rows = [("777", f"T/{sid}.geojson", _feature(n, sid, k, c)) for n, sid, k, c in FEATURES]
    return parse_boundaries(spark.createDataFrame(rows, "iso string, source_file string, feature_json string"))


def _points():
    pts = []
    steps = [i * 0.25 for i in range(-4, 48)]
    for x in steps:
        for y in steps:
            pts.append((x, y))
    return pts


def test_grid_points_match_inequalities(spark):
    regions = _regions(spark)
    pts = _points()
    points = spark.createDataFrame([("777", x, y) for x, y in pts], "iso string, x double, y double")
    got = {(r["x"], r["y"], r["shape_name"]) for r in sp.point_regions(points, regions, band=0.5).collect()}
    names = sorted({f[0] for f in FEATURES})
    want = {(x, y, n) for x, y in pts for n in names if _inside(n, x, y)}
    assert got == want


def test_band_height_does_not_change_the_answer(spark):
    regions = _regions(spark)
    points = spark.createDataFrame([("777", x, y) for x, y in _points()[::7]], "iso string, x double, y double")
    a = {tuple(r) for r in sp.point_regions(points, regions, band=0.1).collect()}
    b = {tuple(r) for r in sp.point_regions(points, regions, band=3.0).collect()}
    assert a == b


def test_events_left_join_and_counts(spark):
    regions = _regions(spark)
    # Made-up events: inside, on an edge, in a hole, in an overlap, in both
    # twins, without coordinates, and of another country.
    rows = [
        ("a1", "2021-01-05", "777", 0.5, 0.5),
        ("a1", "2021-01-05", "777", 0.5, 0.5),
        ("a2", "2021-01-06", "777", 4.0, 1.0),
        ("a3", "2021-02-01", "777", 1.5, 1.5),
        ("a4", "2021-02-02", "777", 3.5, 3.5),
        ("a5", "2021-02-03", "777", 10.5, 0.5),
        ("a6", "2021-02-04", "777", 10.5, 2.5),
        ("a7", "2021-02-05", "777", None, 1.0),
        ("a8", "2021-02-06", "778", 0.5, 0.5),
        ("a9", "2021-02-30", "777", 0.5, 0.5),
    ]
    events = spark.createDataFrame(
        [(i, d, c, lat, lon, None) for i, d, c, lon, lat in rows],
        "event_id_cnty string, event_date string, iso string, latitude double, longitude double, updated_at timestamp_ntz",
    )
    assigned = sp.assign_regions(events, regions).collect()
    by_id = {}
    for r in assigned:
        by_id.setdefault(r["event_id_cnty"], []).append(r["shape_name"])
    assert sorted(by_id["a1"]) == ["West", "West"]
    assert by_id["a2"] == [None]
    assert by_id["a3"] == [None]
    assert sorted(by_id["a4"]) == ["Disputed", "West"]
    assert by_id["a7"] == [None] and by_id["a8"] == [None]
    counts = {(r["iso"], r["shape_name"]): r["incident_count"] for r in sp.region_counts(events, regions).collect()}
    assert counts == {("777", "West"): 3, ("777", "Disputed"): 1, ("777", "Twin"): 2}
    table = {r["shape_name"]: r["incident_count"] for r in sp.choropleth_table(sp.region_counts(events, regions), regions).collect()}
    assert table["East"] == 0 and table["Islands"] == 0 and table["West"] == 3
    outside = {r["iso"]: (r["no_coordinates"], r["outside"]) for r in sp.outside_counts(events, regions).collect()}
    assert outside == {"777": (1, 2), "778": (0, 1)}


def test_unclosed_ring_is_closed(spark):
    rows = [("777", "T/x.geojson", _feature("Open", "o", "Polygon", [[[0, 0], [2, 0], [2, 2], [0, 2]]]))]
    regions = parse_boundaries(spark.createDataFrame(rows, "iso string, source_file string, feature_json string"))
    points = spark.createDataFrame([("777", 1.0, 1.0), ("777", 3.0, 1.0)], "iso string, x double, y double")
    got = [(r["x"], r["shape_name"]) for r in sp.point_regions(points, regions).collect()]
    assert got == [(1.0, "Open")]
    assert regions.select(F.size(F.col("polygons")[0][0])).first()[0] == 4


def test_hot_spot_on_a_grid_of_regions(spark):
    # Made-up country: 5 x 5 unit squares, named by column and row, with all
    # unrest around one corner.
    rows = [("777", f"T/{i}{j}.geojson", _feature(f"r{i}{j}", f"{i}{j}", "Polygon", [_box(i, j, i + 1, j + 1)])) for i in range(5) for j in range(5)]
    regions = parse_boundaries(spark.createDataFrame(rows, "iso string, source_file string, feature_json string"))
    counts = {(0, 0): 20, (0, 1): 10, (1, 0): 10, (4, 4): 5}
    events = [("777", "2021-03-04", j + 0.5, i + 0.5) for (i, j), n in counts.items() for _ in range(n)]
    events = spark.createDataFrame(events, "iso string, event_date string, latitude double, longitude double")
    got = {r["shape_name"]: r for r in sp.unrest_hot_spots(events, regions).collect()}
    assert len(got) == 25 and {r["year"] for r in got.values()} == {"2021"}
    # Corners touch two squares by an edge, inner squares four; a shared vertex does not count.
    assert [got[name]["neighbours"] for name in ("r00", "r01", "r22")] == [2, 3, 4]
    mean, deviation = 45 / 25, (625 / 25 - (45 / 25) ** 2) ** 0.5
    assert abs(got["r00"]["z_score"] - (40 - 3 * mean) / (deviation * ((25 * 3 - 9) / 24) ** 0.5)) < 1e-9
    assert got["r00"]["hot_spot"] and not got["r44"]["hot_spot"] and got["r22"]["z_score"] < 0


def test_events_without_a_position_are_placed_by_name(spark):
    regions = _regions(spark)
    # Made-up events: inside East though named West, nowhere but named, and lost.
    rows = [("b1", "777", 5.0, 1.0, "West"), ("b2", "777", None, 1.0, " TWIN "), ("b3", "777", 90.0, 1.0, "Nowhere"), ("b4", "778", None, None, "West")]
    events = spark.createDataFrame(rows, "event_id_cnty string, iso string, longitude double, latitude double, admin1 string")
    got = {r["event_id_cnty"]: (r["shape_name"], r["placed_by"]) for r in sp.place_events(events, regions).collect()}
    assert got == {"b1": ("East", "position"), "b2": ("Twin", "name"), "b3": (None, None), "b4": (None, None)}
