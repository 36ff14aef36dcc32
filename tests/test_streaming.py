"""Streaming jobs over small made-up arriving files, compared with the batch operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orewatch.operators import kpis, quality, sequences
from orewatch.schemas import DATA_QUALITY, TELEMETRY_INGESTED
from orewatch.session import scratch_dir
from orewatch.streaming import telemetry as st


def _made_up_readings():
    """Readings of two machines, with repeats, late rows, a gap and out-of-range values (made up for the test)."""
    rng = random.Random(5)
    start = dt.datetime(2025, 8, 1, 22, 0)
    rows = []
    for i in range(60):
        t = start + dt.timedelta(minutes=5 * i)
        for eq in ("A", "B"):
            if eq == "B" and 20 <= i < 26:
                continue
            status = 0 if (eq == "A" and i % 17 == 5) else 1
            tph = -5.0 if i == 7 else round(rng.uniform(100, 200), 3)
            delay = dt.timedelta(hours=9) if i % 13 == 3 else dt.timedelta(seconds=30)
            rows.append((t, eq, "Crusher", tph, 800.0 + i, 40.0, 200.0, status, t + delay))
    rows.append(rows[10])
    rows.append(rows[11][:3] + (999.0,) + rows[11][4:8] + (rows[11][8] + dt.timedelta(hours=1),))
    return rows


def _arrive(spark, root, rows, parts=4):
    """Write rows as files in ingestion order; returns the glob a stream reads."""
    rows = sorted(rows, key=lambda r: r[8])
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, TELEMETRY_INGESTED).coalesce(1).write.parquet(f"{root}/in/part-{i:03d}")
    return f"{root}/in/part-*/*.parquet"


def _stream(spark, glob):
    return st.telemetry_stream(spark, glob, files_per_trigger=1)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_append_restart_late_and_alerts(spark):
    rows = _made_up_readings()
    root = scratch_dir(spark, "test-stream")
    glob = _arrive(spark, root, rows)
    batch = spark.createDataFrame(rows, TELEMETRY_INGESTED)
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    q = st.start_file_append(_stream(spark, glob), sink, ckpt, available_now=True)
    q.awaitTermination()
    st.run_to_end(lambda: st.start_file_append(_stream(spark, glob), sink, ckpt))
    _same(st.read_sink(spark, sink, TELEMETRY_INGESTED), batch)
    st.run_to_end(lambda: st.start_file_append(st.late_rows(_stream(spark, glob)), f"{root}/late", f"{root}/c2"))
    late = spark.read.parquet(f"{root}/late")
    assert late.count() == sum(1 for r in rows if (r[8] - r[0]) > dt.timedelta(hours=6))
    st.run_to_end(lambda: st.start_file_append(st.range_alerts(_stream(spark, glob)), f"{root}/alerts", f"{root}/c3"))
    _same(spark.read.parquet(f"{root}/alerts"), quality.range_violations(batch))


def test_daily_kpis_dedup_and_findings(spark):
    rows = _made_up_readings()
    root = scratch_dir(spark, "test-stream")
    glob = _arrive(spark, root, rows)
    batch = spark.createDataFrame(rows, TELEMETRY_INGESTED)
    st.run_to_end(lambda: st.start_daily_kpis(spark, _stream(spark, glob), f"{root}/kpis", f"{root}/c1"))
    got = st.read_sink(spark, f"{root}/kpis", st.KPI_SCHEMA).select("day", "equipment_id", "readings")
    expect = kpis.daily_machine_totals(batch).select("day", "equipment_id", F.col("rows").alias("readings"))
    _same(got, expect)
    st.run_to_end(lambda: st.start_dedup(spark, _stream(spark, glob), f"{root}/dedup", f"{root}/c2"))
    dedup = spark.read.parquet(f"{root}/dedup")
    first = batch.groupBy("timestamp", "equipment_id").agg(F.min("ingested_at").alias("ingested_at"))
    _same(dedup.select("timestamp", "equipment_id", "ingested_at"), first)
    st.run_to_end(lambda: st.start_audit_findings(spark, _stream(spark, glob), f"{root}/store", f"{root}/dq",
                                                  f"{root}/c3"))
    log = spark.read.schema(DATA_QUALITY).parquet(f"{root}/dq")
    cols = ["table_name", "record_key", "check_name", "check_result", "severity"]
    _same(log.select(*cols), quality.duplicate_findings(batch).unionByName(quality.range_findings(batch)))
    assert log.select("dq_id").distinct().count() == log.count()


def test_hourly_windows_and_sessions(spark):
    rows = _made_up_readings()
    future = rows[0][0] + dt.timedelta(days=900)
    rows.append((future, "A", *rows[0][2:8], rows[20][8]))  # a wrong clock must not close the windows of others
    root = scratch_dir(spark, "test-stream")
    glob = _arrive(spark, root, rows)
    batch = spark.createDataFrame(rows, TELEMETRY_INGESTED)
    st.run_to_end(lambda: st.start_run_sessions(spark, _stream(spark, glob), f"{root}/store", f"{root}/sessions",
                                                f"{root}/c1"))
    _same(st.read_sessions(spark, f"{root}/sessions").drop("day"), sequences.run_sessions(batch))
    st.run_to_end(lambda: st.start_hourly_energy(spark, _stream(spark, glob), f"{root}/hourly", f"{root}/c2"))
    hourly = st.read_sink(spark, f"{root}/hourly", st.HOURLY_SCHEMA)
    on_time = batch.where(F.col("ingested_at") <= F.col("timestamp") + F.expr("INTERVAL 6 HOURS"))
    expect = kpis.hourly_kpis(on_time).select(F.col("hour").alias("window_start"), "equipment_id", "readings")
    _same(hourly.select("window_start", "equipment_id", "readings"), expect)


def test_late_stop_removes_the_only_session(spark):
    at, root = dt.datetime(2026, 3, 4, 10), scratch_dir(spark, "test-stream")
    rows = [(at, "A", "Crusher", 100.0, 800.0, 40.0, 200.0, status, at + dt.timedelta(hours=late)) for status, late in ((1, 0), (0, 3))]
    glob = _arrive(spark, root, rows, parts=2)
    st.run_to_end(lambda: st.start_run_sessions(spark, _stream(spark, glob), f"{root}/store", f"{root}/sessions", f"{root}/c1"))
    assert st.read_sessions(spark, f"{root}/sessions").count() == 0


def test_a_stream_stopped_between_batches_goes_on(spark, monkeypatch):
    rows = _made_up_readings()
    root = scratch_dir(spark, "test-stream")
    glob = _arrive(spark, root, rows)
    start = lambda: st.start_daily_kpis(spark, _stream(spark, glob), f"{root}/kpis", f"{root}/ckpt")
    replace, calls = st.replace_keys, []

    def stopping(*args):
        replace(*args)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped after writing, before the batch was marked as done")

    with monkeypatch.context() as patch:
        patch.setattr(st, "replace_keys", stopping)
        with pytest.raises(Exception, match="stopped after writing"):
            st.run_to_end(start)
    st.run_to_end(start)
    got = st.read_sink(spark, f"{root}/kpis", st.KPI_SCHEMA).select("day", "equipment_id", "readings")
    whole = kpis.daily_machine_totals(spark.createDataFrame(rows, TELEMETRY_INGESTED))
    _same(got, whole.select("day", "equipment_id", F.col("rows").alias("readings")))
