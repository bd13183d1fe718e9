"""Stored tables and models: replays and restarts never double-count, and a
stale model is refitted."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frayscope.operators import events as ev
from frayscope.operators import model as md
from frayscope.plans import model as pm
from frayscope.sources.versioned import BucketedTable, VersionedTable
from frayscope.streaming import events as st
from tests.conftest import writable_copy


def _events(spark, rows):
    from frayscope.sources.tables import EVENT_SCHEMA

    full = [
        {"event_id_cnty": i, "event_date": d, "iso": c, "updated_at": None, "year": 2021} for i, d, c in rows
    ]
    df = spark.createDataFrame(full, "event_id_cnty string, event_date string, iso string, updated_at timestamp_ntz, year bigint")
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def test_replayed_batch_does_not_double_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "counts"))
    merge = st._add_totals(["year_month", "iso"], "incidents", st.ev.monthly_incidents)
    # Region counts use additive totals from each batch's rows.
    apply = st._versioned_merge(table, merge)
    first = _events(spark, [("a", "2021-01-02", "48"), ("b", "2021-01-03", "048")])
    second = _events(spark, [("c", "2021-01-09", "048"), ("d", "2021-02-30", "048")])
    apply(first, 0)
    apply(first, 0)
    apply(second, 1)
    apply(second, 1)
    got = {(r["year_month"], r["iso"]): r["incidents"] for r in table.read().collect()}
    assert got == {("2021-01", "048"): 3}


def test_monthly_stream_keeps_its_totals_in_the_table_alone(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), tmp_path / "checkpoint"
    table = VersionedTable(spark, str(tmp_path / "table"))
    deliveries = [("a", "2021-01-02", "48"), ("b", "2021-02-03", "048")], [("c", "2021-01-09", "048"), ("d", "no date", "048")]
    for rows in deliveries:
        _events(spark, rows).write.mode("append").parquet(landing)
        for _ in range(2):  # started again without new rows
            st.run_available(st.monthly_incidents_writer(st.event_stream(spark, landing), table, str(checkpoint)))
    assert {tuple(r) for r in table.read().collect()} == {("2021-01", "048", 2), ("2021-02", "048", 1)}
    # A state store would be read and written whole for every batch, however small.
    assert checkpoint.exists() and not (checkpoint / "state").exists()


def test_stale_model_is_refitted(spark, small_dir, tmp_path):
    data = writable_copy(small_dir, str(tmp_path / "data"))
    fitted, meta, action = pm.stored_model(spark, data)
    assert action == "fitted"
    assert pm.stored_model(spark, data)[2] == "loaded"
    stale = md.FittedModel(
        fitted.model,
        md.Preparation(fitted.prep.features[:-1], fitted.prep.means, fitted.prep.scales, fitted.prep.training_rows),
        fitted.training_rows,
        fitted.test_rows,
    )
    stale_meta = meta.withColumn("features", F.slice("features", 1, len(fitted.prep.features) - 1))
    md.save_model(stale, stale_meta, pm.model_location(spark, data))
    assert pm.stored_model(spark, data)[2] == "fitted"
    assert pm.load_or_fit_model(spark, data).first()["action"] == "loaded"


def test_small_batch_rewrites_only_its_buckets(spark, tmp_path):
    def deliver(version, *rows):
        schema = "event_id_cnty string, updated_at timestamp_ntz, fatalities long"
        batch = spark.createDataFrame([(i, dt.datetime(2021, 1, day), n) for i, day, n in rows], schema)
        table.merge(batch, ev.merge_latest, version)
        return {r["event_id_cnty"]: r["fatalities"] for r in table.read().collect()}

    table = BucketedTable(spark, str(tmp_path / "latest"), "event_id_cnty", buckets=16)
    first = deliver(1, *[(f"E{k}", 5, k) for k in range(200)])
    assert first == {f"E{k}": k for k in range(200)}
    change = [("E7", 6, 70), ("E8", 4, 80), ("new", 1, 1)]  # newer, older and unknown
    want = first | {"E7": 70, "new": 1}
    assert deliver(2, *change) == want and deliver(2, *change) == want
    written = [name for name in os.listdir(tmp_path / "latest" / "v000000000002") if name.startswith("_bucket=")]
    assert 1 <= len(written) <= 3
    assert deliver(3) == want and table.read(1).count() == 200


def test_layers_are_combined_and_rarely_written_again(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "latest"), "event_id_cnty", buckets=2, layers=3)
    want, written = {}, 0
    for version in range(1, 10):
        # Every delivery renews ten events, sends an old version of another ten and adds twenty.
        sent = {f"E{k}": 100 - version if k < 10 else 100 + version for k in range(20)} | {f"V{version}-{k}": 1 for k in range(20)}
        rows = [(i, dt.datetime(2021, 1, 1) + dt.timedelta(days=day), day) for i, day in sent.items()]
        batch = spark.createDataFrame(rows, "event_id_cnty string, updated_at timestamp_ntz, fatalities long")
        for _ in range(2 if version in (4, 9) else 1):  # merging a batch again changes nothing
            table.merge(batch, ev.merge_latest, version)
        want |= {i: max(day, want.get(i, 0)) for i, day in sent.items()}
        current = table.read(combine=ev.merge_latest).collect()
        assert len(current) == len(want) and {r["event_id_cnty"]: r["fatalities"] for r in current} == want
        written += spark.read.parquet(str(tmp_path / "latest" / f"v{version:012d}")).count()
    assert written < 2 * 9 * 40
    with pytest.raises(ValueError, match="layers"):
        table.read()
