"""Jobs that place events in first-level regions and count them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frayscope.operators import spatial as sp
from frayscope.operators.events import latest_versions
from frayscope.plans.common import PADDED_ISO_SQL, VALID_DATE_SQL
from frayscope.sources.boundaries import REGION_COLUMNS, parse_boundaries
from frayscope.sources.tables import read_boundaries, read_events


def regions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_boundaries(read_boundaries(spark, data_dir))


def ingest_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per GeoJSON feature with its properties and polygons."""
    return regions_of(spark, data_dir).select(*REGION_COLUMNS)


# Regions parsed from the GeoJSON text, Polygons wrapped as one-polygon lists.
REGIONS_SQL = """
SELECT iso,
       json_extract_string(feature_json, '$.properties.shapeID') AS shape_id,
       json_extract_string(feature_json, '$.properties.shapeName') AS shape_name,
       json_extract_string(feature_json, '$.properties.shapeISO') AS shape_iso,
       json_extract_string(feature_json, '$.geometry.type') AS geometry_type,
       CASE WHEN json_extract_string(feature_json, '$.geometry.type') = 'Polygon'
            THEN [from_json(json_extract(feature_json, '$.geometry.coordinates'), '[[["DOUBLE"]]]')]
            ELSE from_json(json_extract(feature_json, '$.geometry.coordinates'), '[[[["DOUBLE"]]]]') END AS polygons
FROM adm1_boundaries
"""

INGEST_BOUNDARIES_SQL = REGIONS_SQL

# Every ring edge of every polygon.
EDGES_SQL = f"""
WITH polys AS (
  SELECT iso, shape_id, shape_name, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS poly
  FROM ({REGIONS_SQL})),
rings AS (SELECT iso, shape_id, shape_name, poly, unnest(rings) AS ring FROM polys)
SELECT iso, shape_id, shape_name, poly,
       ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
FROM rings, range(1, len(ring)) t(i)
"""


def point_regions_sql(points_sql: str) -> str:
    """SQL of (iso, x, y, shape_id, shape_name) for the points of a query
    returning distinct (iso, x, y)."""
    return f"""
WITH e AS ({EDGES_SQL}),
p AS ({points_sql}),
pe AS (
  SELECT p.iso, p.x, p.y, e.shape_id, e.shape_name, e.poly, e.x1, e.y1, e.x2, e.y2,
         (e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1) AS cr
  FROM p JOIN e ON p.iso = e.iso AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
inside AS (
  SELECT iso, x, y, shape_id, shape_name, poly FROM pe GROUP BY ALL
  HAVING sum(CASE WHEN (y1 > y) <> (y2 > y) AND (CASE WHEN y2 > y1 THEN cr > 0 ELSE cr < 0 END)
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or(cr = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                     AND y BETWEEN least(y1, y2) AND greatest(y1, y2)))
SELECT DISTINCT iso, x, y, shape_id, shape_name FROM inside
"""


_ALL_POINTS_SQL = f"""
SELECT DISTINCT {PADDED_ISO_SQL} AS iso, longitude AS x, latitude AS y FROM conflict_events
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

_VALID_POINTS_SQL = f"""
SELECT DISTINCT {PADDED_ISO_SQL} AS iso, longitude AS x, latitude AS y FROM conflict_events
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND {VALID_DATE_SQL}
"""


def assign_event_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row with each region of its country that contains it."""
    return sp.assign_regions(read_events(spark, data_dir), regions_of(spark, data_dir))


ASSIGN_EVENT_REGIONS_SQL = f"""
WITH m AS ({point_regions_sql(_ALL_POINTS_SQL)})
SELECT ev.event_id_cnty, ev.updated_at, ev.iso, m.shape_id, m.shape_name
FROM (SELECT event_id_cnty, updated_at, {PADDED_ISO_SQL} AS iso, longitude, latitude FROM conflict_events) ev
LEFT JOIN m ON m.iso = ev.iso AND m.x = ev.longitude AND m.y = ev.latitude
"""


def region_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validly dated events per region name; events in no region drop out."""
    return sp.region_counts(read_events(spark, data_dir), regions_of(spark, data_dir))


REGION_INCIDENT_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT iso, x, y, shape_name FROM ({point_regions_sql(_VALID_POINTS_SQL)})),
ev AS (SELECT {PADDED_ISO_SQL} AS iso, longitude AS x, latitude AS y FROM conflict_events WHERE {VALID_DATE_SQL})
SELECT m.iso, m.shape_name, count(*) AS incident_count
FROM ev JOIN m USING (iso, x, y) GROUP BY m.iso, m.shape_name
"""


def region_choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region name of every country with its event count, 0 if none."""
    regions = regions_of(spark, data_dir)
    return sp.choropleth_table(sp.region_counts(read_events(spark, data_dir), regions), regions)


REGION_CHOROPLETH_TABLE_SQL = f"""
WITH c AS ({REGION_INCIDENT_COUNTS_SQL}),
n AS (SELECT DISTINCT iso, shape_name FROM ({REGIONS_SQL}))
SELECT n.iso, n.shape_name, coalesce(c.incident_count, 0) AS incident_count
FROM n LEFT JOIN c USING (iso, shape_name)
"""


def events_outside_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: rows without coordinates and rows placed in no region."""
    return sp.outside_counts(read_events(spark, data_dir), regions_of(spark, data_dir))


EVENTS_OUTSIDE_REGIONS_SQL = f"""
WITH m AS (SELECT DISTINCT iso, x, y FROM ({point_regions_sql(_ALL_POINTS_SQL)})),
ev AS (SELECT {PADDED_ISO_SQL} AS iso, longitude AS x, latitude AS y FROM conflict_events)
SELECT ev.iso,
       count(*) FILTER (WHERE ev.x IS NULL OR ev.y IS NULL) AS no_coordinates,
       count(*) FILTER (WHERE ev.x IS NOT NULL AND ev.y IS NOT NULL AND m.iso IS NULL) AS outside
FROM ev LEFT JOIN m ON m.iso = ev.iso AND m.x = ev.x AND m.y = ev.y
GROUP BY ev.iso
"""


def region_monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validly dated events per region name and month."""
    return sp.region_monthly_counts(read_events(spark, data_dir), regions_of(spark, data_dir))


REGION_MONTHLY_INCIDENTS_SQL = f"""
WITH m AS (SELECT DISTINCT iso, x, y, shape_name FROM ({point_regions_sql(_VALID_POINTS_SQL)})),
ev AS (SELECT {PADDED_ISO_SQL} AS iso, longitude AS x, latitude AS y, substr(event_date, 1, 7) AS year_month
       FROM conflict_events WHERE {VALID_DATE_SQL})
SELECT m.iso, m.shape_name, ev.year_month, count(*) AS incident_count
FROM ev JOIN m USING (iso, x, y) GROUP BY ALL
"""


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate events per region name: 0.05-degree cells away from borders
    are placed as a whole, other events by their points."""
    return sp.approx_region_counts(read_events(spark, data_dir), regions_of(spark, data_dir))


def place_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event in a region: by its position, else by its region's name."""
    latest = latest_versions(read_events(spark, data_dir).select("event_id_cnty", "updated_at", "iso", "admin1", "longitude", "latitude"))
    return sp.place_events(latest, regions_of(spark, data_dir))


def _plain_name_sql(name: str) -> str:
    return f"lower(trim(regexp_replace({name}, '\\s+', ' ', 'g')))"


PLACE_EVENTS_SQL = f"""
WITH e AS (SELECT event_id_cnty, {PADDED_ISO_SQL} AS iso, longitude AS x, latitude AS y, {_plain_name_sql("admin1")} AS name FROM conflict_events
           QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY updated_at DESC) = 1),
m AS (SELECT DISTINCT iso, x, y, shape_name FROM ({point_regions_sql(_ALL_POINTS_SQL)})),
n AS (SELECT DISTINCT iso, {_plain_name_sql("shape_name")} AS name, shape_name FROM ({REGIONS_SQL})),
p AS (SELECT e.event_id_cnty, m.shape_name FROM e JOIN m USING (iso, x, y))
SELECT e.event_id_cnty, e.iso, coalesce(p.shape_name, n.shape_name) AS shape_name,
       CASE WHEN p.shape_name IS NOT NULL THEN 'position' WHEN n.shape_name IS NOT NULL THEN 'name' END AS placed_by
FROM e LEFT JOIN p USING (event_id_cnty) LEFT JOIN n ON p.shape_name IS NULL AND n.iso = e.iso AND n.name = e.name
"""


def unrest_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions that see far more events, with their neighbours, than the rest of their country."""
    return sp.unrest_hot_spots(read_events(spark, data_dir), regions_of(spark, data_dir))


UNREST_HOT_SPOTS_SQL = f"""
WITH c AS (SELECT iso, shape_name, year_month[1:4] AS year, sum(incident_count) AS n FROM ({REGION_MONTHLY_INCIDENTS_SQL}) GROUP BY ALL),
e AS (SELECT iso, shape_name, least((x1, y1), (x2, y2)) AS a, greatest((x1, y1), (x2, y2)) AS b FROM ({EDGES_SQL})),
l AS (SELECT DISTINCT e.iso, e.shape_name, o.shape_name AS other FROM e JOIN e o
      ON o.iso = e.iso AND o.a = e.a AND o.b = e.b AND o.shape_name <> e.shape_name WHERE e.a <> e.b),
g AS (SELECT r.iso, r.shape_name, y.year, coalesce(c.n, 0) AS own FROM (SELECT DISTINCT iso, shape_name FROM e) r
      JOIN (SELECT DISTINCT iso, year FROM c) y USING (iso) LEFT JOIN c USING (iso, shape_name, year)),
s AS (SELECT iso, year, count(*) AS n, avg(own) AS a, stddev_pop(own) AS s FROM g GROUP BY ALL),
t AS (SELECT g.iso, g.shape_name, g.year, g.own, count(o.own) AS k, g.own + coalesce(sum(o.own), 0) AS t
      FROM g LEFT JOIN l ON l.iso = g.iso AND l.shape_name = g.shape_name
      LEFT JOIN g o ON o.iso = g.iso AND o.year = g.year AND o.shape_name = l.other
      GROUP BY g.iso, g.shape_name, g.year, g.own),
z AS (SELECT t.*, (t - (k + 1) * a) / nullif(s * sqrt((n * (k + 1) - (k + 1) * (k + 1)) / nullif(n - 1, 0)), 0) AS z FROM t JOIN s USING (iso, year))
SELECT iso, shape_name, year, CAST(own AS BIGINT) AS incident_count, k AS neighbours, z AS z_score, coalesce(z > 1.96, false) AS hot_spot FROM z
"""


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = (
    "ingest_boundaries",
    "assign_event_regions",
    "region_incident_counts",
    "region_choropleth_table",
    "events_outside_regions",
    "region_monthly_incidents",
    "approx_region_counts",
    "place_events",
    "unrest_hot_spots",
)
