"""Alarms and stoppage checks on streams stopped midway. All readings are made up for the test."""

import datetime as dt

from orewatch.schemas import DOWNTIME, EQUIPMENT, TELEMETRY_INGESTED
from orewatch.session import scratch_dir
from orewatch.streaming import telemetry as st
from orewatch.streaming import watch


def at(minutes):
    return dt.datetime(2026, 5, 1, 23) + dt.timedelta(minutes=minutes)


def reading(machine, minute, delay=0, status=1):
    return (at(minute), machine, "Mill", 1.0, 1.0, 1.0, 1.0, status, at(minute + delay))


def deliver(spark, folder, rows, schema=TELEMETRY_INGESTED):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_silent_machines_raise_one_alarm_across_restarts(spark):
    root = scratch_dir(spark, "silence")
    equipment = spark.createDataFrame([("A", None, None, None), ("B", None, None, None)], EQUIPMENT)

    def run():
        alarms = watch.silence_alarms(st.telemetry_stream(spark, f"{root}/in"), equipment)
        st.run_to_end(lambda: st.start_file_append(alarms, f"{root}/alarms", f"{root}/ckpt"))
        return sorted((r.equipment_id, r.last_reading_ts) for r in spark.read.parquet(f"{root}/alarms").collect())

    deliver(spark, f"{root}/in", [reading("A", 0), reading("A", 0), reading("B", 1), reading("B", 10)])
    assert run() == []
    deliver(spark, f"{root}/in", [reading("?", 16)])  # only an unregistered machine shows that time has passed
    assert run() == [("A", at(0))]
    # A backfilled reading withdraws nothing, and one that arrives after its own alarm time raises none.
    deliver(spark, f"{root}/in", [reading("A", 5, delay=13), reading("B", 20), reading("A", 19, delay=20), reading("?", 60)])
    assert run() == [("A", at(0)), ("A", at(5)), ("B", at(20))]
    deliver(spark, f"{root}/in", [reading("?", 600)])
    assert run() == [("A", at(0)), ("A", at(5)), ("B", at(20))]


def test_late_readings_correct_a_verdict(spark):
    root = scratch_dir(spark, "stoppages")
    deliver(spark, f"{root}/stops", [("A", at(0), at(120), None, None)] * 2 + [("A", at(0), at(-5), None, None), (None, at(0), at(9), None, None)], DOWNTIME)
    deliver(spark, f"{root}/in", [reading("B", 0)])

    def run():
        stops = spark.readStream.schema(DOWNTIME).parquet(f"{root}/stops")
        st.run_to_end(lambda: watch.start_stoppage_check(spark, stops, st.telemetry_stream(spark, f"{root}/in"), f"{root}/store", f"{root}/out", f"{root}/ckpt"))
        return sorted((r.equipment_id, r.readings, r.running_readings, r.verdict) for r in spark.read.schema(watch.VERDICTS).parquet(f"{root}/out").collect())

    assert run() == [("A", 0, 0, "unseen")]
    deliver(spark, f"{root}/in", [reading("A", 5, 9000), reading("A", 5, 9000, 0), reading("A", 120)])
    assert run() == [("A", 1, 1, "contradicted")]
    deliver(spark, f"{root}/in", [reading("A", 100, 9000, 0)])
    deliver(spark, f"{root}/stops", [("B", at(0), at(1), None, None)], DOWNTIME)
    assert run() == [("A", 2, 1, "confirmed"), ("B", 1, 1, "contradicted")]


def test_updates_replace_rows_without_a_machine(spark):
    table = scratch_dir(spark, "kpis") + "/kpis"
    for readings in (1, 2, 3):
        update = spark.createDataFrame([(None, readings, None, None, None, None, at(0).date())], st.KPI_SCHEMA)
        st.replace_keys(spark, update, table, ["day", "equipment_id"], st.KPI_SCHEMA)
    assert [r.readings for r in spark.read.parquet(table).collect()] == [3]
