"""Operators over the event log: cleaning, slicing, counting and merging
deliveries.

The event log is the large fact table. Every aggregation here is a plain
``groupBy`` whose partial aggregates are combined map-side, so a country (or
a repeated event) holding a large share of the rows is reduced before the
shuffle instead of being collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscope.functions import (
    clean_admin_name,
    is_valid_event_date,
    pad_iso,
    point,
)
from frayscope.sources.tables import EVENT_COLUMNS

# Columns of the event view, in the order it shows them.
EVENT_VIEW_COLUMNS = [
    "iso",
    "year_month",
    "event_date",
    "admin1",
    "location",
    "event_type",
    "sub_event_type",
    "fatalities",
    "notes",
    "latitude",
    "longitude",
]

# Fields of the event record served for each event.
EVENT_RECORD_FIELDS = [
    "event_date",
    "admin1",
    "location",
    "event_type",
    "sub_event_type",
    "fatalities",
    "notes",
]


def with_padded_iso(events: DataFrame) -> DataFrame:
    """Replace ``iso`` by its zero-padded three-character form, in place."""
    return events.withColumn("iso", pad_iso("iso"))


def clean_events(events: DataFrame) -> DataFrame:
    """Validly dated rows with padded ``iso`` and ``year_month`` placed right
    after ``iso``; all other values unchanged, repeats and revisions kept."""
    cols = []
    for c in events.columns:
        if c == "iso":
            cols += [pad_iso("iso").alias("iso"), F.substring("event_date", 1, 7).alias("year_month")]
        else:
            cols.append(F.col(c))
    return events.where(is_valid_event_date("event_date")).select(*cols)


def layout_by_country(clean: DataFrame) -> DataFrame:
    """Rebalance rows by ``iso`` before a write partitioned by it: each task
    writes few country folders, and adaptive execution splits a country by
    its size."""
    return clean.hint("rebalance", "iso")


def quarantined_events(events: DataFrame) -> DataFrame:
    """Rows whose ``event_date`` is not a valid date, values as written."""
    return events.where(~is_valid_event_date("event_date"))


def filter_country(events: DataFrame, iso: str) -> DataFrame:
    """All rows of one country, matched on the padded code (``48`` is ``048``).

    The predicate on the padded code is kept next to a plain ``IN`` on the
    written forms so the Parquet scan can skip row groups of other countries.
    """
    written = {iso}
    if len(iso) == 3:
        zeros = len(iso) - len(iso.lstrip("0"))
        written |= {iso[i:] for i in range(1, min(zeros, 2) + 1)}
    return with_padded_iso(events.where(F.col("iso").isin(*sorted(written)))).where(
        F.col("iso") == iso
    )


def filter_events(events: DataFrame, iso: str, start: str, end: str) -> DataFrame:
    """Validly dated events of one country whose month lies in the inclusive
    text range [start, end], projected to the event-view columns."""
    return (
        clean_events(filter_country(events, iso))
        .where(F.col("year_month").between(start, end))
        .select(*EVENT_VIEW_COLUMNS)
    )


def event_records(events: DataFrame) -> DataFrame:
    """(event_id_cnty, record) with the seven-field record of each validly
    dated row; a null date reaching the record raises."""
    dated = events.where(is_valid_event_date("event_date"))
    checked_date = F.when(
        F.col("event_date").isNull(), F.raise_error(F.lit("event_date is required"))
    ).otherwise(F.col("event_date"))
    fields = [checked_date.alias("event_date")] + [F.col(c) for c in EVENT_RECORD_FIELDS[1:]]
    return dated.select("event_id_cnty", F.struct(*fields).alias("record"))


def monthly_incidents(events: DataFrame) -> DataFrame:
    """(year_month, iso, incidents): validly dated rows per country and month.

    Repeated rows and revisions each count; the sum of ``incidents`` equals
    the number of validly dated rows.
    """
    return (
        clean_events(events.select("iso", "event_date"))
        .groupBy("iso", "year_month")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .select("year_month", "iso", "incidents")
    )


def monthly_fatalities(events: DataFrame) -> DataFrame:
    """(year_month, iso, events, fatalities, fatalities_reported) over the
    latest version of each event id: revisions replace earlier versions and
    exact repeats collapse, so each event counts once, in the month of its
    latest date. ``fatalities`` sums the reported values (0 when none)."""
    latest = latest_versions(events.select("event_id_cnty", "updated_at", "event_date", "iso", "fatalities"))
    return (
        clean_events(latest)
        .groupBy("iso", "year_month")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("fatalities"), F.lit(0)).cast("long").alias("fatalities"),
            F.count("fatalities").alias("fatalities_reported"),
        )
        .select("year_month", "iso", "events", "fatalities", "fatalities_reported")
    )


def distinct_admin2(events: DataFrame) -> DataFrame:
    """Distinct (padded iso, admin2); null is a value, names compare exactly."""
    return events.select(pad_iso("iso").alias("iso"), "admin2").distinct()


def approx_distinct_admin2(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null admin2 names per country, with a
    HyperLogLog++ sketch merged map-side (relative error ``rsd``)."""
    return events.groupBy(pad_iso("iso").alias("iso")).agg(
        F.approx_count_distinct("admin2", rsd).cast("long").alias("admin2_count")
    )


def admin_names(events: DataFrame) -> DataFrame:
    """Distinct (padded iso, admin1) with ``admin1_clean`` beside the raw name."""
    return (
        events.select(pad_iso("iso").alias("iso"), "admin1")
        .distinct()
        .withColumn("admin1_clean", clean_admin_name("admin1"))
    )


def event_points(events: DataFrame) -> DataFrame:
    """(event_id_cnty, updated_at, point) for every row, repeats kept."""
    return events.select("event_id_cnty", "updated_at", point("longitude", "latitude").alias("point"))


def latest_versions(events: DataFrame, key: str = "event_id_cnty", order: str = "updated_at") -> DataFrame:
    """One row per event id: the version with the greatest ``updated_at``.

    ``max_by`` over a struct of all columns is a partial aggregate, so the
    reduction happens map-side: an id delivered many times never has all of
    its versions gathered in one task, unlike a window with ``row_number``.
    """
    others = [c for c in events.columns if c != key]
    latest = events.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    )
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in others]).select(*events.columns)


def merge_latest(stored: DataFrame | None, batch: DataFrame, key: str = "event_id_cnty", order: str = "updated_at") -> DataFrame:
    """Upsert a batch of deliveries into a table of latest versions.

    A stored row is replaced only by a strictly later version; reapplying a
    batch, or applying batches in another split, gives the same rows.
    """
    if stored is None:
        return latest_versions(batch, key, order)
    return latest_versions(stored.unionByName(batch.select(*stored.columns)), key, order)


def union_batches(batches: list[DataFrame], require_rows: bool = True) -> DataFrame:
    """Concatenate event batches by column name, keeping duplicates.

    Batches without columns are skipped and batches without rows add
    nothing. Having no batch with columns is an error; so is, when
    ``require_rows`` is set, a concatenation without any row (checked with a
    one-row probe, not a count).
    """
    usable = [b for b in batches if len(b.columns) > 0]
    if not usable:
        raise ValueError("no event batch has columns to concatenate")
    first = usable[0].columns
    level = [b.select(*first) for b in usable]
    # Pairwise rounds keep the plan balanced: each round analyses every
    # batch once, so many batches cost n log n analysis instead of n squared.
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    result = level[0]
    if require_rows and result.isEmpty():
        raise ValueError("no event batch has rows")
    return result


def select_covered(events: DataFrame, long_rows: DataFrame) -> DataFrame:
    """Events whose (padded iso, year as text) is a pair of the coverage
    grid of the mapped indicator rows.

    The grid is every covered country times every covered year, so a pair is
    in it exactly when the country is covered and the year is covered: two
    semi-joins against small distinct sets (countries, years), both
    broadcast, and the grid itself is never built.
    """
    from frayscope.functions import period_year

    padded = with_padded_iso(events)
    isos = F.broadcast(long_rows.select(F.col("iso").alias("_giso")).distinct())
    years = F.broadcast(long_rows.select(period_year("TIME_PERIOD").alias("_gyear")).distinct())
    by_country = padded.join(isos, padded["iso"] == isos["_giso"], "left_semi")
    by_year = by_country.join(years, F.col("year").cast("string") == years["_gyear"], "left_semi")
    return by_year.select(*EVENT_COLUMNS)
