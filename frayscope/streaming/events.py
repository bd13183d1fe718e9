"""Structured Streaming versions of the ingest, count and merge jobs.

Event deliveries arrive as Parquet files in a landing folder, in any batch
sizes and long after their event month. Nothing is dropped for lateness:
no watermark is set, and every total is kept per key for good.

* Ingest writes two file sinks (clean rows partitioned by iso, and the
  quarantine of rows with an invalid date). File sinks are exactly-once:
  their commit log records which files belong to the table, so a restart
  after a stop neither loses nor repeats a row.
* Monthly counts, region counts and latest versions are merged per
  micro-batch into a :class:`VersionedTable` from ``foreachBatch``. Batch
  ``b`` reads the latest committed version below ``b + 1``, merges its rows
  and writes version ``b + 1``. A replayed batch
  (after a failure between writing and committing) recomputes the same
  version from the same prior state, so totals are never counted twice.

Progress lives in the checkpoint folder of each query, under the shared
folder of the session.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from frayscope.operators import events as ev
from frayscope.operators import spatial as sp
from frayscope.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from frayscope.sources.versioned import BucketedTable, VersionedTable


def event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of event deliveries landing as Parquet files."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_writers(stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint_dir: str) -> list[DataStreamWriter]:
    """Writers of the clean table (partitioned by iso) and the quarantine."""
    clean = (
        ev.clean_events(stream)
        .writeStream.format("parquet")
        .partitionBy("iso")
        .option("path", clean_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .outputMode("append")
    )
    quarantine = (
        ev.quarantined_events(stream)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
    )
    return [clean, quarantine]


def _versioned_merge(table: VersionedTable, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """foreachBatch function writing version batch_id + 1 from the latest
    committed version below it."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prior = table.latest_version(below=version)
        current = table.read(prior) if prior is not None else None
        table.write(merge(current, batch), version)

    return apply


def _add_totals(keys: list[str], value: str, delta_of: Callable[[DataFrame], DataFrame]):
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        delta = delta_of(batch)
        both = delta if current is None else current.unionByName(delta)
        return both.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))

    return merge


def monthly_incidents_writer(stream: DataFrame, table: VersionedTable, checkpoint_dir: str) -> DataStreamWriter:
    """Keep (year_month, iso, incidents) totals up to date; each batch's counts
    are added to the stored totals, so a row arriving years late still updates
    its month. A batch costs its own rows and one small table (bounded by
    countries x months)."""
    merge = _add_totals(["year_month", "iso"], "incidents", ev.monthly_incidents)
    return stream.select("iso", "event_date").writeStream.foreachBatch(_versioned_merge(table, merge)).option("checkpointLocation", checkpoint_dir)


def region_counts_writer(stream: DataFrame, regions: DataFrame, table: VersionedTable, checkpoint_dir: str) -> DataStreamWriter:
    """Keep (iso, shape_name, incident_count) totals up to date; each batch's
    rows are placed in regions with the batch point-in-polygon join."""
    merge = _add_totals(["iso", "shape_name"], "incident_count", lambda b: sp.region_counts(b, regions))
    return stream.writeStream.foreachBatch(_versioned_merge(table, merge)).option("checkpointLocation", checkpoint_dir)


def latest_versions_writer(stream: DataFrame, table: BucketedTable, checkpoint_dir: str) -> DataStreamWriter:
    """Keep one current row per event id; an older delivery never replaces
    a newer one, whatever the arrival order. A micro-batch writes only to the
    buckets of its own events; a table with layers is read with ``merge_latest``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, ev.merge_latest, batch_id + 1)

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)


def read_ingested(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean table written by the ingest stream, in event-table order
    with year_month after iso; iso is read as text."""
    schema = StructType(EVENT_SCHEMA.fields + [StructField("year_month", StringType())])
    cols = []
    for c in EVENT_COLUMNS:
        cols.append(c)
        if c == "iso":
            cols.append("year_month")
    return spark.read.schema(schema).parquet(clean_dir).select(*cols)
