"""Work on readings is spread over more tasks as there are more of them, with the same results. All readings are made up."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orewatch.operators import condition, production, sequences
from orewatch.plans import reports
from orewatch.session import scratch_dir
from orewatch.streaming import telemetry as streams


@pytest.fixture(scope="module")
def telemetry(spark):
    """Two machines with a reading every 5 minutes for two days, gaps, stops and a stuck stretch."""
    minutes = spark.range(2 * 576).selectExpr("id % 2 AS machine", "cast(id / 2 AS int) * 5 AS minute")
    return minutes.where("minute % 700 > 20").selectExpr(
        "timestamp_ntz '2026-02-01 00:00:00' + make_dt_interval(0, 0, minute) AS timestamp", "concat('M', machine) AS equipment_id",
        "if(minute < 300, 7D, minute * 1D) AS throughput_tph", "50D AS power_kw", "20D AS temperature_c", "90D AS pressure_kpa",
        "if(minute % 400 = 0, 0, 1) AS status").cache()


def spread_alike(monkeypatch, telemetry, operator):
    """The rows with the usual task size, after checking that small tasks give the same and are more."""
    expected = sorted(map(tuple, operator(telemetry).collect()))
    monkeypatch.setattr(sequences, "TASK_READINGS", 20)
    assert sequences.by_machine_hour(telemetry).rdd.getNumPartitions() == telemetry.count() // 20
    assert sorted(map(tuple, operator(telemetry).collect())) == expected
    return expected


def test_tasks_are_not_merged_with_many_shuffle_partitions(spark, monkeypatch, telemetry):
    monkeypatch.setattr(sequences, "TASK_READINGS", 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert sequences.by_machine_hour(telemetry).rdd.getNumPartitions() == telemetry.count() // 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_reading_gaps(monkeypatch, telemetry):
    assert len(spread_alike(monkeypatch, telemetry, sequences.reading_gaps)) == 8


def test_series_have_a_folder_for_each_day_only(spark, telemetry, tmp_path):
    series, folder = sequences.rolling_specific_energy(telemetry), str(tmp_path / "series")
    reports.write_series(series, folder)
    assert {path.parent.name for path in tmp_path.rglob("*.parquet")} == {"day=2026-02-01", "day=2026-02-02"}
    # Writing one machine and day again leaves the others.
    reports.write_series(series.where("equipment_id = 'M1' AND day = '2026-02-01'").withColumn("kwh", F.lit(-1.0)), folder)
    stored = reports.read_series(spark, folder)
    assert stored.count() == series.count()
    assert [tuple(r) for r in stored.where("kwh = -1").select("day", "equipment_id").distinct().collect()] == [(date(2026, 2, 1), "M1")]


def test_reading_cadence_profile(monkeypatch, telemetry):
    assert [row[3] for row in spread_alike(monkeypatch, telemetry, sequences.reading_cadence_profile)] == [300.0, 300.0]


def test_run_sessions(monkeypatch, telemetry):
    assert len(spread_alike(monkeypatch, telemetry, sequences.run_sessions)) > 8
    assert sequences.run_sessions(telemetry).rdd.getNumPartitions() == telemetry.count() // 20


def test_observed_stops(monkeypatch, telemetry):
    assert len(spread_alike(monkeypatch, telemetry, condition.observed_stops)) == 12
    assert condition.observed_stops(telemetry).rdd.getNumPartitions() == telemetry.count() // 20


def test_time_weighted_production(monkeypatch, telemetry):
    rounded = lambda readings: production.time_weighted_production(readings).select("day", "equipment_id", F.round("covered_hours", 6), F.round("tons", 6))
    assert len(spread_alike(monkeypatch, telemetry, rounded)) == 4
    plan = production.time_weighted_production(telemetry)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_stale_sensor_runs(monkeypatch, telemetry):
    assert [row[3] for row in spread_alike(monkeypatch, telemetry, sequences.stale_sensor_runs)] == [55, 55]
    assert sequences.stale_sensor_runs(telemetry).rdd.getNumPartitions() == telemetry.count() // 20


def test_stuck_runs_join_only_neighbouring_hours(spark):
    """A value that comes back isn't the same run, whether a short run or an hour of unreadable values lies between."""
    def value(minute):
        return None if 180 <= minute < 240 else 2.0 if minute in (70, 75) else 1.0

    readings = [(datetime(2026, 2, 1) + timedelta(minutes=m), "M", value(m), 1.0, 1.0, 1.0) for m in range(0, 420, 5)]
    runs = sequences.stale_sensor_runs(spark.createDataFrame(
        readings, "timestamp timestamp_ntz, equipment_id string, throughput_tph double, power_kw double, temperature_c double, pressure_kpa double"))
    found = sorted((r.run_start.hour * 60 + r.run_start.minute, r.run_end.hour * 60 + r.run_end.minute, r.readings) for r in runs.collect())
    assert found == [(0, 65, 14), (80, 175, 20), (240, 415, 36)]


def test_first_arrivals_shuffle_readings_once(spark, telemetry):
    sink = scratch_dir(spark, "dedup-test")
    batch = telemetry.selectExpr("*", "'Crusher' AS area", "timestamp AS ingested_at").select(*streams.TELEMETRY_COLUMNS)
    streams.first_arrivals(spark, batch.where("equipment_id = 'M0'"), sink).write.partitionBy("day").parquet(sink)
    fresh = streams.first_arrivals(spark, batch.unionByName(batch), sink)
    assert sorted(fresh.select(*batch.columns).collect()) == sorted(batch.where("equipment_id = 'M1'").collect())
    assert "Join" not in fresh._jdf.queryExecution().executedPlan().toString()
