"""Warehouse loads, reloads, day overwrites, upserts and exports, read back from storage."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from orewatch.operators import kpis, quality
from orewatch.plans import loads, reports, warehouse
from orewatch.session import scratch_dir
from orewatch.sources.tables import read_table
from tests import rows as R

LANDING = [
    ("landing/b1/equipment_metadata.csv", 1, "nameplate_tph,equipment_id,area,commissioned_date"),
    ("landing/b1/equipment_metadata.csv", 2, "620,BM-02,Ball_Mill,2019-06-30"),
    ("landing/b1/telemetry.csv", 1, "equipment_id,timestamp,status,area,throughput_tph,power_kw,temperature_c,pressure_kpa"),
    ("landing/b1/telemetry.csv", 2, "BM-02,2026-03-04T10:00:00,1,Ball_Mill,210,900,55,310"),
    ("landing/b1/telemetry.csv", 3, "BM-02,2026-03-04T10:05:00,1,Ball_Mill,1500,900,55,310"),
    ("landing/b1/telemetry.csv", 4, "BM-02,2026-03-04T10:00:00,1,Ball_Mill,210,900,55,310"),
    ("landing/b1/downtime_events.csv", 1, "equipment_id,start_ts,end_ts,duration_min,reason"),
    ("landing/b1/downtime_events.csv", 2, "BM-02,2026-03-04T13:10:00,2026-03-04T13:55:00,45,Liner Change"),
    ("landing/b1/lab_assays.csv", 1, "date,moisture_pct,ore_grade_pct,bond_work_index_kwhpt"),
    ("landing/b1/lab_assays.csv", 2, "2026-03-04,0.11,0.73,12.1"),
    ("landing/b1/power_prices.csv", 1, "date,usd_per_mwh"),
    ("landing/b1/power_prices.csv", 2, "2026-03-04,61.5"),
    ("landing/b1/benchmarks.csv", 1, "equipment_id,min_throughput_tph,max_specific_energy_kwhpt,target_utilization_pct"),
    ("landing/b1/benchmarks.csv", 2, "BM-02,700,1.5,85"),
]


def _lines(spark):
    return spark.createDataFrame(LANDING, "file_path string, line_no int, line string")


def test_load_reports_counts_and_keeps_bad_rows(spark):
    wh = scratch_dir(spark, "test-wh")
    counts = {r["table_name"]: r["row_count"] for r in warehouse.load_all(spark, _lines(spark), wh).collect()}
    assert counts == {"dim_equipment": 1, "fact_telemetry": 3, "fact_downtime": 1, "fact_lab_assays": 1,
                      "fact_power_price": 1, "benchmarks": 1, "data_quality": 2}
    log = warehouse.read_warehouse_table(spark, wh, "data_quality").orderBy("dq_id").collect()
    assert [(r["dq_id"], r["check_name"], r["record_key"]) for r in log] == [
        (1, "duplicate_key", "2026-03-04 10:00:00|BM-02"), (2, "out_of_range", "2026-03-04 10:05:00|BM-02")]


def test_reload_replaces_tables_and_appends_findings(spark):
    wh = scratch_dir(spark, "test-wh")
    warehouse.load_all(spark, _lines(spark), wh)
    counts = {r["table_name"]: r["row_count"] for r in warehouse.load_all(spark, _lines(spark), wh).collect()}
    assert counts["fact_telemetry"] == 3 and counts["data_quality"] == 4
    ids = [r["dq_id"] for r in warehouse.read_warehouse_table(spark, wh, "data_quality").collect()]
    assert sorted(ids) == [1, 2, 3, 4]


def test_missing_feed_stops_before_any_write(spark):
    wh = scratch_dir(spark, "test-wh")
    partial = _lines(spark).where(~F.col("file_path").endswith("power_prices.csv"))
    try:
        warehouse.load_all(spark, partial, wh)
        raise AssertionError("expected a missing-feed error")
    except FileNotFoundError as e:
        assert "power_prices.csv" in str(e)
    assert not os.path.exists(wh.replace("file:", "", 1))


def test_day_overwrite_replaces_only_present_days(spark):
    wh = scratch_dir(spark, "test-wh")
    old = R.telemetry(spark, [("2025-07-31T00:00:00", "A", 1.0, 1.0, 1), ("2025-08-01T00:00:00", "A", 2.0, 1.0, 1),
                              ("2025-08-01T00:00:00", "B", 3.0, 1.0, 1)]).drop("ingested_at")
    warehouse.overwrite_table(old, wh, "fact_telemetry")
    new = R.telemetry(spark, [("2025-08-01T00:05:00", "A", 9.0, 1.0, 1)]).drop("ingested_at")
    got = sorted(r["throughput_tph"] for r in warehouse.overwrite_telemetry_days(spark, new, wh).collect())
    assert got == [1.0, 9.0]


def test_upsert_keeps_latest_and_is_idempotent(spark):
    wh = scratch_dir(spark, "test-wh")
    schema = "timestamp timestamp_ntz, equipment_id string, area string, throughput_tph double, power_kw double, " \
             "temperature_c double, pressure_kpa double, status int, ingested_at timestamp_ntz"
    t0 = dt.datetime(2025, 8, 1)
    b1 = spark.createDataFrame([(t0, "A", "x", 1.0, 1.0, 1.0, 1.0, 1, t0), (t0, "A", "x", 1.0, 1.0, 1.0, 1.0, 1, t0)], schema)
    b2 = spark.createDataFrame([(t0, "A", "x", 2.0, 1.0, 1.0, 1.0, 1, t0 + dt.timedelta(hours=1)),
                                (t0 + dt.timedelta(days=1), "A", "x", 5.0, 1.0, 1.0, 1.0, 1, t0)], schema)
    for batch in (b1, b2, b2):
        warehouse.merge_latest(spark, batch, wh)
    got = sorted((r["timestamp"], r["throughput_tph"]) for r in warehouse.read_upserted(spark, wh).collect())
    assert got == [(t0, 2.0), (t0 + dt.timedelta(days=1), 5.0)]


def test_upsert_job_equals_latest_per_key(spark, sf001):
    got = loads.telemetry_upsert(spark, sf001)
    expect = warehouse.latest_per_key(read_table(spark, sf001, "telemetry"))
    assert got.count() == expect.count()
    assert got.exceptAll(expect).count() == 0


def test_export_round_trip_and_day_replacement(spark, sf001):
    out = scratch_dir(spark, "test-export")
    summary = kpis.daily_summary(read_table(spark, sf001, "telemetry"))
    reports.export_daily_summary(summary, out)
    back = reports.read_daily_summary_export(spark, out)
    assert back.count() == summary.count()
    assert back.exceptAll(summary).count() == 0
    local = out.replace("file:", "", 1)
    first = sorted(os.listdir(local))[0]
    with open(os.path.join(local, first, [f for f in os.listdir(os.path.join(local, first)) if f.endswith(".csv")][0])) as fh:
        assert fh.readline().strip() == "equipment_id,avg_tph,total_tons,total_kwh,specific_energy_kwhpt"
    one_day = summary.where(F.col("day") == F.lit("2026-05-02").cast("date")).limit(1)
    reports.export_daily_summary(one_day, out)
    back = reports.read_daily_summary_export(spark, out)
    assert back.where(F.col("day") == F.lit("2026-05-02").cast("date")).count() == 1
    assert back.where(F.col("day") != F.lit("2026-05-02").cast("date")).count() == summary.where(
        F.col("day") != F.lit("2026-05-02").cast("date")).count()


def test_audit_log_append_ids(spark, sf001):
    log = loads.audit_log_append(spark, sf001)
    n = log.count()
    assert sorted(r["dq_id"] for r in log.collect()) == list(range(1, n + 1))
    tel = read_table(spark, sf001, "telemetry")
    assert n == quality.duplicate_findings(tel).count() + quality.range_findings(tel).count()


def test_sql_query_with_named_and_positional_parameters(spark, sf001):
    named = loads.run_sql(spark, sf001, "SELECT count(*) AS n FROM telemetry WHERE status = :s", {"s": 1}).first()["n"]
    positional = loads.run_sql(spark, sf001, "SELECT count(*) AS n FROM telemetry WHERE status = ?", [1]).first()["n"]
    assert named == positional == read_table(spark, sf001, "telemetry").where("status = 1").count()


def test_second_day_load_keeps_rows_without_timestamp(spark):
    wh = scratch_dir(spark, "test-wh")
    first = R.telemetry(spark, [(None, "A", 1.0, 1.0, 1), ("2026-03-04T00:00:00", "A", 2.0, 1.0, 1)])
    second = R.telemetry(spark, [(None, "B", 3.0, 1.0, 1), ("2026-03-04T00:00:00", "A", 4.0, 1.0, 1)])
    warehouse.overwrite_telemetry_days(spark, first, wh)
    got = warehouse.overwrite_telemetry_days(spark, second, wh)
    assert sorted(r["throughput_tph"] for r in got.collect()) == [1.0, 3.0, 4.0]


def test_a_large_day_is_written_by_several_tasks(spark, sf001):
    wh, size = scratch_dir(spark, "test-wh"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    day = read_table(spark, sf001, "telemetry").withColumn("timestamp", F.expr("timestamp_ntz'2026-03-04 00:00:00'"))
    spark.conf.set(size, "64k")
    try:
        warehouse.overwrite_table(day.drop("ingested_at").repartition(8), wh, "fact_telemetry")
    finally:
        spark.conf.unset(size)
    stored = spark.read.parquet(warehouse.table_location(wh, "fact_telemetry"))
    assert len(stored.inputFiles()) > 1 and stored.count() == day.count()
