"""A hot country and a hot coordinate: results equal brute-force counts and
do not depend on partitioning."""

from __future__ import annotations

import json
from collections import Counter

from frayscope.operators import events as ev
from frayscope.operators import spatial as sp
from frayscope.sources.boundaries import parse_boundaries


def _events(spark, n=3000):
    # Made-up events: a third in country 001, most of those on one centroid.
    rows = []
    for i in range(n):
        if i % 3 == 0:
            iso, lon, lat = "1", (0.5 if i % 6 == 0 else 0.25 + (i % 7) * 0.1), 0.5
        else:
            iso, lon, lat = f"{2 + i % 5:03d}", 0.1 + (i % 9) * 0.1, 0.1 + (i % 4) * 0.2
        rows.append((f"E{i}", f"2021-{i % 12 + 1:02d}-01", iso, lat, lon))
    return spark.createDataFrame(rows, "event_id_cnty string, event_date string, iso string, latitude double, longitude double")


def _regions(spark):
    box = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    feats = [
        (f"{c:03d}", f"T/{c}.geojson", json.dumps({"type": "Feature", "properties": {"shapeName": "Box", "shapeISO": "B", "shapeID": f"b{c}"},
                                                    "geometry": {"type": "Polygon", "coordinates": box}}))
        for c in range(1, 7)
    ]
    return parse_boundaries(spark.createDataFrame(feats, "iso string, source_file string, feature_json string"))


def test_hot_keys_count_exactly(spark):
    events = _events(spark)
    rows = events.collect()
    want_monthly = Counter((r["event_date"][:7], r["iso"].zfill(3)) for r in rows)
    want_regions = Counter(r["iso"].zfill(3) for r in rows if 0 < r["longitude"] < 1 and 0 < r["latitude"] < 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            monthly = {(r["year_month"], r["iso"]): r["incidents"] for r in ev.monthly_incidents(events).collect()}
            regions = {r["iso"]: r["incident_count"] for r in sp.region_counts(events, _regions(spark)).collect()}
            assert monthly == dict(want_monthly)
            assert regions == dict(want_regions)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
