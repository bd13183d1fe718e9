"""Point-in-polygon placement of events in first-level regions.

A point is *within* a region when it lies strictly inside one of the
region's polygons: inside the outer ring, not inside or on a hole, and not
on any edge or vertex. Only regions of the event's own country are tested,
null coordinates match nothing, and a point in two overlapping regions
matches both.

Plan, all in DataFrame expressions (no Python on executors):

1. Every polygon is cut into latitude bands of height ``band``; each band keeps
   only the edges that reach into it. Boundaries do not grow with the event
   log, so this table is small, and adaptive execution broadcasts it when its
   bytes are few.
2. Events are reduced to *distinct* points per country first. Repeated and
   centroid-coded events collapse here, map-side, so a country or a single
   coordinate holding a third of all rows costs no more than one point.
3. Points join the regions of their country and band. A horizontal ray from the
   point crosses only edges of that band, so each joined row decides on its own
   whether the point is inside: an odd number of crossings over all rings (outer
   ring and holes alike) and no edge contact. No shuffle follows the join.
   The cross product finds crossings and contacts without division, so ANSI
   mode never sees a zero divisor.

Counting jobs aggregate events by point first and carry the per-point counts
through the join, so the events are scanned once and the shuffles carry one row
per distinct point, never one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscope.functions import is_valid_event_date, pad_iso

# Latitude band height in degrees for the edge join.
DEFAULT_BAND = 0.1


def _ring_edges(ring: Column) -> Column:
    """Edges of a ring as structs (x1, y1, x2, y2); an open ring is closed."""
    closed = F.when(ring[0] != F.element_at(ring, -1), F.concat(ring, F.slice(ring, 1, 1))).otherwise(ring)

    def edge(a: Column, b: Column) -> Column:
        return F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2"))

    return F.zip_with(F.slice(closed, 1, F.size(closed) - 1), F.slice(closed, 2, F.size(closed) - 1), edge)


def polygon_edges(regions: DataFrame) -> DataFrame:
    """(iso, shape_id, shape_name, xmin, xmax, ymin, ymax, edges): every polygon
    with the bounding box of its outer ring and the edges of all its rings."""
    polygons = regions.select("iso", "shape_id", "shape_name", F.explode("polygons").alias("rings"))
    xs, ys = F.transform(F.col("rings")[0], lambda v: v[0]), F.transform(F.col("rings")[0], lambda v: v[1])
    return polygons.select(
        "iso",
        "shape_id",
        "shape_name",
        F.array_min(xs).alias("xmin"),
        F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"),
        F.array_max(ys).alias("ymax"),
        F.flatten(F.transform(F.filter("rings", lambda ring: F.size(ring) >= 2), _ring_edges)).alias("edges"),
    )


def region_bands(regions: DataFrame, band: float, keys: tuple[str, ...]) -> DataFrame:
    """(iso, band, *keys, polygons): for each latitude band of a region, its
    polygons there, each with its bounding box and the edges that reach into the band."""
    cut = polygon_edges(regions).withColumn("band", F.explode(F.sequence(F.floor(F.col("ymin") / band), F.floor(F.col("ymax") / band))))
    near = F.filter(
        "edges",
        lambda e: (F.floor(F.least(e["y1"], e["y2"]) / band) <= F.col("band")) & (F.floor(F.greatest(e["y1"], e["y2"]) / band) >= F.col("band")),
    )
    return cut.groupBy("iso", "band", *keys).agg(F.collect_list(F.struct("xmin", "xmax", "ymin", "ymax", near.alias("edges"))).alias("polygons"))


def _inside(x: Column, y: Column, polygon: Column) -> Column:
    """Whether a point lies strictly inside a polygon, from the edges of its band."""

    def step(state: Column, e: Column) -> Column:
        # The state is the parity of the crossings so far, or -1 after a contact.
        x1, y1, x2, y2 = (e[c] for c in ("x1", "y1", "x2", "y2"))
        cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        crosses = ((y1 > y) != (y2 > y)) & F.when(y2 > y1, cross > 0).otherwise(cross < 0)
        return (
            F.when((state < 0) | ~y.between(F.least(y1, y2), F.greatest(y1, y2)), state)
            .when((cross == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)), -1)
            .when(crosses, 1 - state)
            .otherwise(state)
        )

    in_box = (x > polygon["xmin"]) & (x < polygon["xmax"]) & (y > polygon["ymin"]) & (y < polygon["ymax"])
    return in_box & (F.aggregate(polygon["edges"], F.lit(0), step) == 1)


def point_regions(
    points: DataFrame,
    regions: DataFrame,
    band: float = DEFAULT_BAND,
    carry: tuple[str, ...] = (),
    keys: tuple[str, ...] = ("shape_id", "shape_name"),
) -> DataFrame:
    """For distinct points (iso, x, y): one row per region strictly containing
    the point, (iso, x, y, *carry, *keys). Features with equal ``keys`` count
    as one region. ``carry`` columns ride along, so counts need no join back to
    the events."""
    located = points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).withColumn("band", F.floor(F.col("y") / F.lit(band)))
    near = located.join(region_bands(regions, band, keys), ["iso", "band"])
    return near.where(F.exists("polygons", lambda p: _inside(F.col("x"), F.col("y"), p))).select("iso", "x", "y", *carry, *keys)


def event_point_keys(events: DataFrame) -> DataFrame:
    """Events with padded iso and point columns x (longitude), y (latitude)."""
    return events.withColumn("iso", pad_iso("iso")).withColumn("x", F.col("longitude")).withColumn(
        "y", F.col("latitude")
    )


def distinct_points(keyed: DataFrame) -> DataFrame:
    return keyed.select("iso", "x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()


def assign_regions(events: DataFrame, regions: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """Left spatial join: each event row (repeats kept) once per region that
    contains its point, or once with null shape_id and shape_name. Adaptive
    execution broadcasts the point-to-region matches when their bytes are few,
    and otherwise splits a hot point."""
    keyed = event_point_keys(events)
    matches = point_regions(distinct_points(keyed), regions, band)
    joined = keyed.join(matches, ["iso", "x", "y"], "left")
    return joined.select("event_id_cnty", "updated_at", "iso", "shape_id", "shape_name")


def _named_counts(per_point: DataFrame, regions: DataFrame, band: float) -> DataFrame:
    """(iso, shape_name, incident_count) from per-point counts ``n``: each
    point counts once per region name containing it."""
    placed = point_regions(per_point, regions, band, carry=("n",), keys=("shape_name",))
    return placed.groupBy("iso", "shape_name").agg(F.sum("n").cast("long").alias("incident_count"))


def region_counts(events: DataFrame, regions: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """(iso, shape_name, incident_count) over validly dated events; events
    in no region drop out. Events are counted per point first (map-side),
    and the counts ride through the point-in-polygon join: one scan."""
    keyed = event_point_keys(events.where(is_valid_event_date("event_date")))
    per_point = (
        keyed.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("iso", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _named_counts(per_point, regions, band)


def region_monthly_counts(events: DataFrame, regions: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """(iso, shape_name, year_month, incident_count) over validly dated events."""
    keyed = event_point_keys(events.where(is_valid_event_date("event_date"))).withColumn(
        "year_month", F.substring("event_date", 1, 7)
    )
    monthly = keyed.groupBy("iso", "x", "y", "year_month").agg(F.count(F.lit(1)).alias("n"))
    # A point's months travel together, so it is placed once.
    per_point = monthly.groupBy("iso", "x", "y").agg(F.collect_list(F.struct("year_month", "n")).alias("months"))
    placed = point_regions(per_point, regions, band, carry=("months",), keys=("shape_name",))
    return (
        placed.select("iso", "shape_name", F.inline("months"))
        .groupBy("iso", "shape_name", "year_month")
        .agg(F.sum("n").cast("long").alias("incident_count"))
    )


def region_names(regions: DataFrame) -> DataFrame:
    """Distinct (iso, shape_name) of the boundaries."""
    return regions.select("iso", "shape_name").distinct()


def choropleth_table(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region name of every country with its count, 0 when none. Both
    sides are bounded by the number of regions."""
    return (
        region_names(regions)
        .join(counts, ["iso", "shape_name"], "left")
        .select("iso", "shape_name", F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"))
    )


def outside_counts(events: DataFrame, regions: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """Per padded iso: rows without coordinates and rows whose point lies in
    no region of the country. All rows count, repeats included."""
    keyed = event_point_keys(events)
    missing = F.col("x").isNull() | F.col("y").isNull()
    per_point = keyed.groupBy("iso", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    placed = (
        point_regions(per_point.where(~missing), regions, band, carry=("n",))
        .select("iso", "x", "y", "n")
        .distinct()
        .groupBy("iso")
        .agg(F.sum("n").alias("_placed"))
    )
    totals = per_point.groupBy("iso").agg(
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("no_coordinates"),
        F.coalesce(F.sum(F.when(~missing, F.col("n"))), F.lit(0)).alias("_located"),
    )
    return totals.join(placed, "iso", "left").select(
        "iso",
        F.col("no_coordinates").cast("long").alias("no_coordinates"),
        (F.col("_located") - F.coalesce("_placed", F.lit(0))).cast("long").alias("outside"),
    )


def border_cells(regions: DataFrame, cell: float) -> DataFrame:
    """Distinct (iso, cx, cy) of the grid cells that an edge of the country's regions touches."""
    edges = polygon_edges(regions).select("iso", F.inline("edges"))
    lowest, highest = (F.floor(side("y1", "y2") / F.lit(cell)) for side in (F.least, F.greatest))
    edges = edges.withColumn("band", F.explode(F.sequence(lowest, highest)))
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    slope = (x2 - x1) / F.nullif(y2 - y1, F.lit(0.0))

    def x_at(row):
        # Where the edge meets the lower or upper side of its row of cells.
        y = F.greatest(F.least(row * F.lit(cell), F.greatest(y1, y2)), F.least(y1, y2))
        return x1 + (y - y1) * slope

    enter, leave = F.coalesce(x_at(F.col("band")), x1), F.coalesce(x_at(F.col("band") + 1), x2)
    margin = 1e-9  # for rounding
    first = F.floor((F.least(enter, leave) - margin) / F.lit(cell))
    last = F.floor((F.greatest(enter, leave) + margin) / F.lit(cell))
    return edges.select("iso", F.explode(F.sequence(first, last)).alias("cx"), F.col("band").alias("cy")).distinct()


def approx_region_counts(events: DataFrame, regions: DataFrame, cell: float = 0.05, band: float = DEFAULT_BAND) -> DataFrame:
    """(iso, shape_name, incident_count) from a grid of ``cell`` degrees.

    A cell that no border touches lies in the same regions as a whole, so its
    events are placed together, by its centre. Events in the other cells are
    placed by their own points. What remains approximate is rounding at the
    sides of cells. Every validly dated event is counted."""
    keyed = event_point_keys(events.where(is_valid_event_date("event_date")))
    per_point = (
        keyed.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("iso", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"cx": F.floor(F.col("x") / F.lit(cell)), "cy": F.floor(F.col("y") / F.lit(cell))})
    )
    keys = ["iso", "cx", "cy"]
    border = per_point.join(border_cells(regions, cell).withColumn("border", F.lit(True)), keys, "left")

    def place(point: str, row: str):
        return F.when(F.col("border"), F.col(point)).otherwise((F.col(row) + 0.5) * cell).alias(point)

    placed = border.select("iso", place("x", "cx"), place("y", "cy"), "n").groupBy("iso", "x", "y").agg(F.sum("n").alias("n"))
    return _named_counts(placed, regions, band)


def _plain_name(name: str) -> Column:
    """A name without outer white space, inner runs as one blank, in lower case."""
    return F.lower(F.btrim(F.regexp_replace(name, r"(?U)\s+", " ")))


def place_events(latest: DataFrame, regions: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """(event_id_cnty, iso, shape_name, placed_by) for the latest version of each event.

    An event is placed by its position; only where no region holds that, by the
    regions of its country that are named like its ``admin1``. An event placed
    nowhere has one row with nulls.
    """
    keyed = event_point_keys(latest).select("event_id_cnty", "iso", "x", "y", "admin1")
    inside = point_regions(distinct_points(keyed), regions, band, keys=("shape_name",))
    found = inside.groupBy("iso", "x", "y").agg(F.collect_set("shape_name").alias("inside"))
    named = regions.select("iso", _plain_name("shape_name").alias("name"), "shape_name").groupBy("iso", "name").agg(F.collect_set("shape_name").alias("named"))
    placed = keyed.withColumn("name", _plain_name("admin1")).join(found, ["iso", "x", "y"], "left").join(F.broadcast(named), ["iso", "name"], "left")
    return placed.select(
        "event_id_cnty",
        "iso",
        F.explode_outer(F.coalesce("inside", "named")).alias("shape_name"),
        F.when(F.col("inside").isNotNull(), "position").when(F.col("named").isNotNull(), "name").alias("placed_by"),
    )


def neighbouring_regions(regions: DataFrame) -> DataFrame:
    """(iso, shape_name, neighbour): region names of a country that share a border edge."""
    edges = polygon_edges(regions).select("iso", "shape_name", F.explode("edges").alias("e"))
    a, b = F.struct("e.x1", "e.y1"), F.struct(F.col("e.x2").alias("x1"), F.col("e.y2").alias("y1"))
    sides = edges.where(a != b).groupBy("iso", F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).agg(F.collect_set("shape_name").alias("names"))
    # An edge lies between a few regions; all others drop out here.
    pairs = sides.where(F.size("names") > 1).select("iso", F.explode("names").alias("shape_name"), "names")
    return pairs.select("iso", "shape_name", F.explode("names").alias("neighbour")).where("shape_name != neighbour").distinct()


def unrest_hot_spots(events: DataFrame, regions: DataFrame, band: float = DEFAULT_BAND, threshold: float = 1.96) -> DataFrame:
    """Getis-Ord statistic of every region name and year: how far a region and its
    neighbours together exceed what the country's mean would give them.

    (iso, shape_name, year, incident_count, neighbours, z_score, hot_spot), for
    the years in which the country has events within its regions. ``z_score`` is
    null where all regions have equal counts, or where a region borders all others.
    """
    monthly = region_monthly_counts(events, regions, band)
    counts = monthly.groupBy("iso", "shape_name", F.substring("year_month", 1, 4).alias("year")).agg(F.sum("incident_count").alias("incident_count"))
    links = neighbouring_regions(regions)
    degree = links.groupBy("iso", "shape_name").agg(F.count(F.lit(1)).alias("neighbours"))
    years = counts.select("iso", "year").distinct()
    grid = region_names(regions).join(degree, ["iso", "shape_name"], "left").join(years, "iso").join(counts, ["iso", "shape_name", "year"], "left")
    grid = grid.fillna(0, ["neighbours", "incident_count"])
    beside = links.join(counts.withColumnRenamed("shape_name", "neighbour"), ["iso", "neighbour"])
    beside = beside.groupBy("iso", "shape_name", "year").agg(F.sum("incident_count").alias("beside"))
    country = Window.partitionBy("iso", "year")
    n, m = F.count(F.lit(1)).over(country), F.col("neighbours") + 1
    expected, spread = m * F.avg("incident_count").over(country), F.stddev_pop("incident_count").over(country)
    around = F.col("incident_count") + F.coalesce("beside", F.lit(0))
    scale = spread * F.sqrt((n * m - m * m) / F.nullif(n - 1, F.lit(0)))
    varies = F.min("incident_count").over(country) < F.max("incident_count").over(country)
    scored = grid.join(beside, ["iso", "shape_name", "year"], "left").withColumn("z_score", F.when(varies, (around - expected) / F.nullif(scale, F.lit(0.0))))
    hot = F.coalesce(F.col("z_score") > threshold, F.lit(False))
    return scored.select("iso", "shape_name", "year", "incident_count", "neighbours", "z_score", hot.alias("hot_spot"))
