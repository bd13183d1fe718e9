"""Jobs over the event log: slices, records, derived columns, the country
catalogue and counts. Each job reads its tables from a data folder and
returns a lazy DataFrame; the ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from frayscope.functions import event_year_month, month_start, pad_iso
from frayscope.operators import countries, events as ev
from frayscope.plans.common import (
    CLEAN_EVENTS_SQL,
    DEFAULT_END,
    DEFAULT_ISO,
    DEFAULT_START,
    MONTHLY_INCIDENTS_SQL,
    PADDED_ISO_SQL,
    VALID_DATE_SQL,
)
from frayscope.sources.storage import output_dir
from frayscope.sources.tables import EVENT_COLUMNS, read_events, read_registry
from frayscope.sources.versioned import BucketedTable
from frayscope.streaming.events import read_ingested

_EVENT_COLUMNS_PADDED_SQL = ", ".join(
    f"{PADDED_ISO_SQL} AS iso" if c == "iso" else c for c in EVENT_COLUMNS
)


def filter_country(spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO) -> DataFrame:
    """All event rows of one country (padded code), every column kept."""
    return ev.filter_country(read_events(spark, data_dir), iso)


FILTER_COUNTRY_SQL = f"""
SELECT {_EVENT_COLUMNS_PADDED_SQL} FROM conflict_events WHERE {PADDED_ISO_SQL} = '{DEFAULT_ISO}'
"""


def filter_events(
    spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Validly dated events of one country in an inclusive month range,
    projected to the eleven event-view columns."""
    return ev.filter_events(read_events(spark, data_dir), iso, start, end)


FILTER_EVENTS_SQL = f"""
SELECT iso, year_month, event_date, admin1, location, event_type, sub_event_type,
       fatalities, notes, latitude, longitude
FROM ({CLEAN_EVENTS_SQL})
WHERE iso = '{DEFAULT_ISO}' AND year_month BETWEEN '{DEFAULT_START}' AND '{DEFAULT_END}'
"""


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-field record served for each validly dated event."""
    return ev.event_records(read_events(spark, data_dir))


EVENT_RECORDS_SQL = f"""
SELECT event_id_cnty,
       struct_pack(event_date := event_date, admin1 := admin1, location := location,
                   event_type := event_type, sub_event_type := sub_event_type,
                   fatalities := fatalities, notes := notes) AS record
FROM conflict_events WHERE {VALID_DATE_SQL}
"""


def with_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event date string with its yyyy-MM month (null if the
    date is not valid)."""
    dates = read_events(spark, data_dir).select("event_date").distinct()
    return dates.withColumn("year_month", event_year_month("event_date"))


WITH_YEAR_MONTH_SQL = f"""
SELECT DISTINCT event_date, CASE WHEN {VALID_DATE_SQL} THEN substr(event_date, 1, 7) END AS year_month
FROM conflict_events
"""


def with_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event month with the timestamp of its first midnight."""
    months = ev.clean_events(read_events(spark, data_dir).select("iso", "event_date")).select("year_month").distinct()
    return months.withColumn("month_start", month_start("year_month"))


WITH_MONTH_START_SQL = f"""
SELECT DISTINCT year_month, strptime(year_month || '-01', '%Y-%m-%d') AS month_start
FROM ({CLEAN_EVENTS_SQL})
"""


def clean_admin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (iso, admin1) with a normalized name beside the raw one."""
    return ev.admin_names(read_events(spark, data_dir))


CLEAN_ADMIN_NAMES_SQL = f"""
SELECT DISTINCT {PADDED_ISO_SQL} AS iso, admin1,
       lower(regexp_replace(regexp_replace(admin1, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS admin1_clean
FROM conflict_events
"""


def event_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row with its coordinates as an (x, y) point."""
    return ev.event_points(read_events(spark, data_dir))


EVENT_POINTS_SQL = """
SELECT event_id_cnty, updated_at,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN struct_pack(x := longitude, y := latitude) END AS point
FROM conflict_events
"""


def with_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct padded event country code with its registry name."""
    isos = read_events(spark, data_dir).select(pad_iso("iso").alias("iso")).distinct()
    return countries.with_country_name(isos, read_registry(spark, data_dir)).select("iso", "name")


WITH_COUNTRY_NAME_SQL = f"""
SELECT e.iso, r.name
FROM (SELECT DISTINCT {PADDED_ISO_SQL} AS iso FROM conflict_events) e
LEFT JOIN (SELECT numeric, min(name) AS name FROM country_registry GROUP BY numeric) r ON r.numeric = e.iso
"""


def country_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per country code, the greatest of its event-log names."""
    return countries.country_catalog(read_events(spark, data_dir))


COUNTRY_CATALOG_SQL = f"""
SELECT {PADDED_ISO_SQL} AS iso, max(country COLLATE "C") AS name FROM conflict_events GROUP BY 1
"""


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue ordered by name in code-point order, with its position."""
    return countries.list_countries(countries.country_catalog(read_events(spark, data_dir)))


LIST_COUNTRIES_SQL = f"""
SELECT row_number() OVER (ORDER BY name COLLATE "C", iso COLLATE "C") AS position, iso, name
FROM ({COUNTRY_CATALOG_SQL})
"""


def distinct_admin2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct district names per country, null included."""
    return ev.distinct_admin2(read_events(spark, data_dir))


DISTINCT_ADMIN2_SQL = f"SELECT DISTINCT {PADDED_ISO_SQL} AS iso, admin2 FROM conflict_events"


def approx_distinct_admin2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct district names per country (HyperLogLog++,
    one percent relative standard deviation)."""
    return ev.approx_distinct_admin2(read_events(spark, data_dir))


def monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validly dated event rows per country and month."""
    return ev.monthly_incidents(read_events(spark, data_dir))


def quarantine_bad_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows whose date is not a valid yyyy-MM-dd calendar date."""
    bad = ev.quarantined_events(read_events(spark, data_dir))
    return bad.select("event_id_cnty", "event_date", "iso", "updated_at")


QUARANTINE_BAD_EVENT_DATES_SQL = f"""
SELECT event_id_cnty, event_date, iso, updated_at FROM conflict_events WHERE NOT {VALID_DATE_SQL}
"""

MONTHLY_INCIDENTS_QUERY_SQL = MONTHLY_INCIDENTS_SQL



_INGESTED_COLUMNS_SQL = ", ".join(
    (f"{PADDED_ISO_SQL} AS iso, substr(event_date, 1, 7) AS year_month" if c == "iso" else c) for c in EVENT_COLUMNS
)

# Validly dated rows with padded iso and year_month right after it.
INGESTED_EVENTS_SQL = f"SELECT {_INGESTED_COLUMNS_SQL} FROM conflict_events WHERE {VALID_DATE_SQL}"


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean event table partitioned by iso and the quarantine of
    undated rows, replacing earlier output; returns the clean table.

    Partitioning by country lets later country slices prune whole folders;
    rows are first shuffled by country and a hash spread, so each country's
    folder gets a few large files and a country holding most rows is still
    written by many tasks.
    """
    events = read_events(spark, data_dir)
    base = output_dir(spark, data_dir, "event_log")
    ev.layout_by_country(ev.clean_events(events)).write.mode("overwrite").partitionBy("iso").parquet(f"{base}/clean")
    ev.quarantined_events(events).write.mode("overwrite").parquet(f"{base}/quarantine")
    return read_ingested(spark, f"{base}/clean")


INGEST_EVENT_LOG_SQL = INGESTED_EVENTS_SQL


def _latest_events_table(spark: SparkSession, data_dir: str) -> BucketedTable:
    return BucketedTable(spark, output_dir(spark, data_dir, "latest_events_by_id"), "event_id_cnty")


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log into the stored table of latest versions (one
    row per event id, the greatest updated_at winning) and return it.

    Only events with a version newer than the stored one are merged, and only
    the buckets they fall in are written. Reapplying the same deliveries finds
    none and writes nothing."""
    table = _latest_events_table(spark, data_dir)
    events = read_events(spark, data_dir)
    current = table.read()
    if current is not None:
        newest = events.groupBy("event_id_cnty").agg(F.max("updated_at").alias("_incoming"))
        stored = current.select("event_id_cnty", F.col("updated_at").alias("_stored"))
        newer = newest.join(stored, "event_id_cnty", "left").where(
            F.col("_stored").isNull() | (F.col("_incoming") > F.col("_stored"))
        )
        events = events.join(newer, "event_id_cnty", "left_semi")
        if events.isEmpty():
            return current
    merged = table.read(table.merge(events, ev.merge_latest))
    return ev.latest_versions(events) if merged is None else merged


LATEST_EVENT_VERSIONS_SQL = """
SELECT * FROM conflict_events
QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY updated_at DESC) = 1
"""


def monthly_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and reported fatalities per country and month, each event
    counted once in its latest version."""
    return ev.monthly_fatalities(read_events(spark, data_dir))


MONTHLY_FATALITIES_SQL = f"""
WITH latest AS ({LATEST_EVENT_VERSIONS_SQL})
SELECT substr(event_date, 1, 7) AS year_month, {PADDED_ISO_SQL} AS iso, count(*) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities, count(fatalities) AS fatalities_reported
FROM latest WHERE {VALID_DATE_SQL} GROUP BY 1, 2
"""


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = (
    "filter_events",
    "filter_country",
    "event_records",
    "with_year_month",
    "with_month_start",
    "clean_admin_names",
    "event_points",
    "with_country_name",
    "country_catalog",
    "list_countries",
    "distinct_admin2",
    "approx_distinct_admin2",
    "monthly_incidents",
    "quarantine_bad_event_dates",
    "ingest_event_log",
    "latest_event_versions",
    "monthly_fatalities",
)
