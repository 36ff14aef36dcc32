"""Hand-built scenarios for the KPI, quality and downtime rules, including odd rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orewatch.operators import downtime as dt_ops
from orewatch.operators import kpis, quality, sequences
from tests import rows as R


def _one(df):
    got = df.collect()
    assert len(got) == 1, got
    return got[0].asDict()


def test_duplicate_keys_returns_key_columns_only(spark):
    df = spark.createDataFrame([("noon", "K9", 7), ("dusk", "K9", 8), ("noon", "K4", 7), ("noon", "K9", 9)], "timestamp string, equipment_id string, v long")
    out = quality.duplicate_keys(df, ["timestamp", "equipment_id"])
    assert out.columns == ["timestamp", "equipment_id"]
    assert [tuple(r) for r in out.collect()] == [("noon", "K9")]


def test_range_violations_on_long_columns(spark):
    df = spark.createDataFrame([(412, 18), (1001, 9), (1000, 3), (-1, 7)], "throughput_tph long, power_kw long")
    out = quality.range_violations(df, {"throughput_tph": (0, 1000)}).orderBy("power_kw").collect()
    assert [(r["throughput_tph"], r["_col"], r["_lo"], r["_hi"]) for r in out] == [
        (-1, "throughput_tph", 0.0, 1000.0), (1001, "throughput_tph", 0.0, 1000.0)]


def test_range_rules_bounds_null_nan_and_absent_column(spark):
    tel = R.telemetry(spark, [
        ("2025-08-01T00:00:00", "CR-01", 0.0, 5000.0, 1, -10.0, 500.0),
        ("2025-08-01T00:05:00", "CR-01", None, float("nan"), None, None, None),
        ("2025-08-01T00:10:00", "CR-01", 1000.0, 0.0, 0, 120.0, 0.0),
    ])
    assert quality.range_violations(tel).count() == 0
    out = quality.range_violations(tel, {"not_a_column": (0, 1)})
    assert out.count() == 0 and out.columns[-3:] == ["_col", "_lo", "_hi"]


def test_one_row_breaking_two_rules(spark):
    tel = R.telemetry(spark, [("2026-02-11T13:35:00", "FL-07", -4.5, 5600.0, 1)])
    assert sorted(r["_col"] for r in quality.range_violations(tel).collect()) == ["power_kw", "throughput_tph"]
    assert quality.range_findings(tel).count() == 1


def _shift_start(spark):
    tel = R.telemetry(spark, [
        ("2026-03-04T10:00:00", "BM-02", 210.0, 900.0, 1),
        ("2026-03-04T10:05:00", "BM-02", 1500.0, 900.0, 1),
        ("2026-03-04T10:00:00", "BM-02", 210.0, 900.0, 1),
    ])
    return tel, R.targets(spark, [("BM-02", 85.0, 1.5, 700.0)])


def test_findings_for_duplicate_and_bad_reading(spark):
    tel, _ = _shift_start(spark)
    got = sorted(tuple(r) for r in quality.duplicate_findings(tel).unionByName(quality.range_findings(tel)).collect())
    assert got == [
        ("fact_telemetry", "2026-03-04 10:00:00|BM-02", "duplicate_key", "FAIL", "HIGH"),
        ("fact_telemetry", "2026-03-04 10:05:00|BM-02", "out_of_range", "FAIL", "MEDIUM"),
    ]


def test_daily_kpis_counts_bad_and_repeated_rows(spark):
    r = _one(kpis.daily_kpis(*_shift_start(spark)))
    assert (r["utilization_pct"], r["avg_throughput_tph"]) == (100.0, 640.0)
    assert math.isclose(r["total_tonnage_t"], 160.0) and math.isclose(r["total_energy_kwh"], 225.0)
    assert math.isclose(r["specific_energy_kwhpt"], 1.40625)
    assert r["meets_min_throughput"] is False and r["meets_max_specific_energy"] is True


def test_each_row_counts_as_five_minutes_however_close(spark):
    tel = R.telemetry(spark, [(f"2026-03-04T10:{2 * m:02d}:00", "BM-02", 240.0, 1080.0, 1) for m in range(6)])
    r = _one(kpis.daily_kpis(tel, R.targets(spark, [("BM-02", 85.0, 5.0, 240.0)])))
    assert math.isclose(r["total_tonnage_t"], 120.0) and math.isclose(r["total_energy_kwh"], 540.0)
    assert math.isclose(r["specific_energy_kwhpt"], 4.5)
    assert r["meets_min_throughput"] and r["meets_max_specific_energy"]


def test_nan_sorts_like_null_among_equal_timestamps(spark):
    at = "2026-03-04T10:00:00"
    tel = R.telemetry(spark, [(at, "A", 100.0, 50.0, 1), (at, "A", float("nan"), 80.0, 1)])
    got = {r["power_kw"]: r["roll_spec_energy_kwhpt"] for r in sequences.rolling_specific_energy(tel).collect()}
    assert got[80.0] is None and math.isclose(got[50.0], 1.3)  # the NaN row comes first


def test_missing_or_partial_targets_drop_from_kpis_but_stay_in_dashboard(spark):
    tel = R.telemetry(spark, [("2025-08-01T00:00:00", "A", 100.0, 500.0, 1), ("2025-08-01T00:00:00", "B", 100.0, 500.0, 1)])
    tg = R.targets(spark, [("B", 92.0, None, 50.0)])
    eq = R.equipment(spark, [("A", "Crusher", 450), ("B", "Crusher", 450)])
    assert kpis.daily_kpis(tel, tg).count() == 0
    ek = {r["equipment_id"]: r for r in kpis.equipment_kpis(tel, tg, eq).collect()}
    assert set(ek) == {"A", "B"} and ek["B"]["max_specific_energy_kwhpt"] is None
    tc = {r["equipment_id"]: r for r in kpis.target_compliance(tel, tg).collect()}
    assert tc["B"]["meets_max_specific_energy"] is False and tc["B"]["meets_min_throughput"] is True


def test_repeated_and_conflicting_targets(spark):
    tel = R.telemetry(spark, [("2025-08-01T00:00:00", "A", 120.0, 600.0, 1)])
    same = R.targets(spark, [("A", 92.0, 10.0, 50.0), ("A", 92.0, 10.0, 50.0)])
    r = _one(kpis.daily_kpis(tel, same))
    assert math.isclose(r["total_tonnage_t"], 2 * 120.0 * 5 / 60)
    assert r["avg_throughput_tph"] == 120.0
    conflicting = R.targets(spark, [("A", 92.0, 10.0, 50.0), ("A", 92.0, 3.0, 500.0)])
    assert kpis.daily_kpis(tel, conflicting).count() == 2


def test_all_null_and_all_zero_throughput(spark):
    tel = R.telemetry(spark, [("2025-08-01T00:00:00", "N", None, None, 1), ("2025-08-01T00:00:00", "Z", 0.0, 50.0, 1)])
    tg = R.targets(spark, [("N", 92.0, 5.0, 1.0), ("Z", 92.0, 5.0, 0.0)])
    k = {r["equipment_id"]: r for r in kpis.daily_kpis(tel, tg).collect()}
    assert k["N"]["total_tonnage_t"] == 0.0 and k["N"]["total_energy_kwh"] == 0.0
    assert k["N"]["specific_energy_kwhpt"] is None and k["N"]["avg_throughput_tph"] is None
    assert k["Z"]["specific_energy_kwhpt"] is None and k["Z"]["meets_max_specific_energy"] is False
    assert k["Z"]["meets_min_throughput"] is True
    s = {r["equipment_id"]: r for r in kpis.daily_summary(tel).collect()}
    assert s["N"]["total_tons"] is None and s["N"]["total_kwh"] is None


def test_nan_counts_as_null(spark):
    tel = R.telemetry(spark, [("2025-08-01T00:00:00", "A", float("nan"), 100.0, 1), ("2025-08-01T00:05:00", "A", 60.0, 100.0, 1)])
    s = _one(kpis.daily_summary(tel))
    assert s["avg_tph"] == 60.0 and math.isclose(s["total_tons"], 5.0)


def test_thresholds_equal_to_values_pass(spark):
    tel = R.telemetry(spark, [("2025-08-01T00:00:00", "A", 120.0, 600.0, 1)])
    tg = R.targets(spark, [("A", 92.0, 5.0, 120.0)])
    r = _one(kpis.daily_kpis(tel, tg))
    assert r["meets_min_throughput"] and r["meets_max_specific_energy"]


def test_fleet_headline_is_unweighted(spark):
    kp = spark.createDataFrame([
        (dt.date(2026, 3, 4), "BM-02", 1200.0, 5400.0, 90.0, 4.5),
        (dt.date(2026, 3, 4), "PU-07", 300.0, 2100.0, 40.0, 7.0),
    ], "day date, equipment_id string, total_tons double, total_kwh double, utilization_pct double, specific_energy_kwhpt double")
    r = _one(kpis.fleet_headline(kp))
    assert math.isclose(r["avg_specific_energy_kwhpt"], 5.75) and r["equipment_count"] == 2
    empty = kp.where(F.lit(False))
    assert kpis.fleet_headline(empty).count() == 0


def test_record_key_keeps_wall_clock_in_a_daylight_saving_gap(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    tel = R.telemetry(spark, [("2025-03-09T02:30:00", "E", 1.0, 1.0, 1), ("2025-03-09T02:30:00", "E", 1.0, 1.0, 1)])
    assert _one(quality.duplicate_findings(tel))["record_key"] == "2025-03-09 02:30:00|E"


def test_record_key_fraction_and_null_parts(spark):
    tel = R.telemetry(spark, [(dt.datetime(2026, 5, 1, 0, 0, 6, 348000), None, 1.0, 1.0, 1)] * 2)
    assert _one(quality.duplicate_findings(tel))["record_key"] == "2026-05-01 00:00:06.348|<null>"


def test_rolling_window_restarts_each_day(spark):
    day1 = [(f"2025-08-01T{h:02d}:00:00", "CR-01", float(10 + h), float(100 + h), 1) for h in range(14)]
    tel = R.telemetry(spark, day1 + [("2025-08-02T00:00:00", "CR-01", 50.0, 500.0, 1)])
    rows = sequences.rolling_specific_energy(tel).orderBy("timestamp").collect()
    r13 = rows[12]
    expect = sum(100 + h for h in range(1, 13)) / sum(10 + h for h in range(1, 13))
    assert math.isclose(r13["roll_spec_energy_kwhpt"], expect)
    assert rows[14]["roll_spec_energy_kwhpt"] == 10.0
    warm = sequences.rolling_specific_energy_warm(tel).orderBy("timestamp").collect()
    assert warm[0]["roll_kwhpt"] is None and warm[1]["roll_kwhpt"] is None and warm[2]["roll_kwhpt"] is not None
    assert warm[14]["roll_kwhpt"] is None


def test_rolling_window_chunks_give_the_same_result(spark):
    rows = [(f"2025-08-01T{h:02d}:{m:02d}:00", "CR-01", float((h * 7 + m) % 13), float((h * 5 + m) % 11), 1)
            for h in range(3) for m in range(0, 60, 3)]
    rows += [("2025-08-01T01:03:00", "CR-01", None, 4.0, 1), ("2025-08-01T01:03:00", "CR-01", 2.0, None, 0)]
    tel = R.telemetry(spark, rows)
    def key(t):
        return [str(x) for x in t[:6]]

    whole = sorted((tuple(r) for r in sequences.rolling_specific_energy(tel).collect()), key=key)
    chunked = sorted((tuple(r) for r in sequences.rolling_specific_energy(tel, chunk_rows=5).collect()), key=key)
    assert len(whole) == len(rows)
    for a, b in zip(whole, chunked):
        assert a[:-1] == b[:-1]
        assert (a[-1] is None and b[-1] is None) or math.isclose(a[-1], b[-1])


def test_downtime_belongs_to_start_day_but_calendar_split_apportions(spark):
    d = R.downtime(spark, [("CR-01", "2025-08-01T23:30:00", "2025-08-02T00:30:00", 60.0, "Breakdown")])
    s = _one(dt_ops.daily_downtime_summary(d))
    assert (s["day"], s["events"], s["total_downtime_min"]) == (dt.date(2025, 8, 1), 1, 60.0)
    split = {r["day"]: r["downtime_min"] for r in dt_ops.downtime_minutes_by_calendar_day(d).collect()}
    assert split == {dt.date(2025, 8, 1): 30.0, dt.date(2025, 8, 2): 30.0}


def test_downtime_null_rules(spark):
    d = R.downtime(spark, [
        ("FL-11", "2026-03-04T14:20:00", "2026-03-04T15:00:00", None, "Blocked Chute"),
        (None, "2026-03-04T02:00:00", "2026-03-04T02:12:00", 12.0, "Power Outage"),
        (None, "2026-03-04T09:00:00", "2026-03-04T09:05:00", None, "Power Outage"),
    ])
    s = _one(dt_ops.daily_downtime_summary(d))
    assert (s["equipment_id"], s["events"], s["total_downtime_min"]) == ("FL-11", 1, 0.0)
    roll = {r["equipment_id"]: r for r in dt_ops.downtime_rollup(d).collect()}
    assert roll["FL-11"]["total_downtime_min"] is None and roll[None]["total_downtime_min"] == 12.0


def test_availability_counts_overlapping_reports_once_and_splits_at_midnight(spark):
    d = R.downtime(spark, [("A", "2026-03-04T18:00:00", "2026-03-05T06:00:00", 720.0, "Breakdown"),
                           ("A", "2026-03-04T21:00:00", "2026-03-05T12:00:00", 900.0, "Maintenance")])
    tel = R.telemetry(spark, [("2026-03-04T10:00:00", "A", 1.0, 1.0, 1), ("2026-03-06T10:00:00", "A", 1.0, 1.0, 1)])
    got = {r["day"].day: (r["outage_min"], r["availability_pct"]) for r in dt_ops.machine_availability(tel, d).collect()}
    assert got == {4: (360.0, 75.0), 5: (720.0, 50.0), 6: (0.0, 100.0)}


def test_interval_union_and_incidents(spark):
    d = R.downtime(spark, [
        ("A", "2025-08-01T00:00:00", "2025-08-01T01:00:00", 60.0, "Breakdown"),
        ("A", "2025-08-01T01:00:00", "2025-08-01T02:00:00", 60.0, " breakdown - crew note, made up for the test"),
        ("A", "2025-08-01T02:05:00", "2025-08-01T02:10:00", 5.0, "Maintenance"),
        ("A", "2025-08-01T03:00:00", "2025-08-01T02:00:00", 5.0, "Maintenance"),
        ("A", "2025-08-01T05:00:00", None, None, "Maintenance"),
    ])
    periods = sorted((r["period_start"], r["reports"], r["minutes"]) for r in dt_ops.downtime_interval_union(d).collect())
    assert periods == [(R.ts("2025-08-01T00:00:00"), 2, 120.0), (R.ts("2025-08-01T02:05:00"), 1, 5.0)]
    inc = _one(dt_ops.downtime_incident_groups(d))
    assert (inc["reports"], inc["reasons"], inc["incident_end"]) == (3, 2, R.ts("2025-08-01T02:10:00"))
    issues = {r["start_ts"]: r["issue"] for r in dt_ops.downtime_duration_mismatch(d).collect()}
    assert issues == {R.ts("2025-08-01T03:00:00"): "end_before_start"}


def test_reason_pareto_normalizes_text(spark):
    d = R.downtime(spark, [
        ("A", "2025-08-01T00:00:00", None, 10.0, " Operator  Delay "),
        ("A", "2025-08-01T01:00:00", None, 30.0, "operator delay - long crew note made up for the test"),
        ("A", "2025-08-01T02:00:00", None, 5.0, None),
    ])
    got = [(r["reason_key"], r["events"], r["total_min"], r["rank"]) for r in dt_ops.downtime_reason_pareto(d).orderBy("rank").collect()]
    assert got == [("operator delay", 2, 40.0, 1), (None, 1, 5.0, 2)]


def test_readings_during_stoppage_range_join(spark):
    tel = R.telemetry(spark, [
        ("2025-08-01T05:59:59", "A", 1.0, 1.0, 1),
        ("2025-08-01T06:00:00", "A", 2.0, 1.0, 1),
        ("2025-08-01T07:30:00", "A", 3.0, 1.0, 1),
        ("2025-08-01T07:30:00", "A", 4.0, 1.0, 0),
        ("2025-08-01T08:00:00", "A", 5.0, 1.0, 1),
        ("2025-08-01T07:00:00", "B", 6.0, 1.0, 1),
    ])
    d = R.downtime(spark, [("A", "2025-08-01T06:00:00", "2025-08-01T08:00:00", 120.0, "Breakdown")])
    got = sorted(r["throughput_tph"] for r in dt_ops.telemetry_during_downtime(tel, d).collect())
    assert got == [2.0, 3.0]


def test_run_sessions_gaps_and_stops(spark):
    tel = R.telemetry(spark, [
        ("2025-08-01T23:50:00", "A", 1.0, 1.0, 1),
        ("2025-08-02T00:05:00", "A", 1.0, 1.0, 1),
        ("2025-08-02T00:05:00", "A", 1.0, 1.0, 1),
        ("2025-08-02T00:21:00", "A", 1.0, 1.0, 1),
        ("2025-08-02T00:25:00", "A", 1.0, 1.0, 0),
        ("2025-08-02T00:30:00", "A", 1.0, 1.0, 1),
        ("2025-08-02T00:30:00", "A", 1.0, 1.0, None),
        ("2025-08-02T00:35:00", "A", 1.0, 1.0, 1),
    ])
    got = sorted((r["session_start"], r["readings"], r["duration_min"]) for r in sequences.run_sessions(tel).collect())
    assert got == [(R.ts("2025-08-01T23:50:00"), 2, 15.0), (R.ts("2025-08-02T00:21:00"), 1, 0.0),
                   (R.ts("2025-08-02T00:35:00"), 1, 0.0)]
    gaps = [(r["gap_start"], r["gap_minutes"]) for r in sequences.reading_gaps(tel).collect()]
    assert gaps == [(R.ts("2025-08-02T00:05:00"), 16.0)]


def test_stale_sensor_runs(spark):
    stuck = [(f"2025-08-01T00:{m:02d}:00", "A", 5.0, 6.0, 1, 7.0, 8.0) for m in range(0, 60, 5)]
    moving = [(f"2025-08-01T01:{m:02d}:00", "A", float(m), 6.0, 1, 7.0, 8.0) for m in range(0, 60, 5)]
    short = [(f"2025-08-01T02:{m:02d}:00", "A", 5.0, 6.0, 1, 7.0, 8.0) for m in range(0, 55, 5)]
    broken = [("2025-08-01T02:55:00", "A", 5.0, 6.0, 1, None, 8.0)]
    tel = R.telemetry(spark, stuck + moving + short + broken)
    got = [(r["run_start"], r["readings"], r["throughput_tph"]) for r in sequences.stale_sensor_runs(tel).collect()]
    assert got == [(R.ts("2025-08-01T00:00:00"), 12, 5.0)]


def test_rolling_24h_utilization_frame(spark):
    tel = R.telemetry(spark, [
        ("2025-08-01T00:00:00", "A", 1.0, 1.0, 1),
        ("2025-08-01T12:00:00", "A", 1.0, 1.0, 0),
        ("2025-08-02T00:00:00", "A", 1.0, 1.0, 1),
        ("2025-08-02T00:00:00", "A", 1.0, 1.0, 1),
    ])
    got = sorted((r["timestamp"], r["readings_24h"], r["utilization_24h_pct"])
                 for r in sequences.rolling_24h_utilization(tel).collect())
    assert got == [(R.ts("2025-08-01T00:00:00"), 1, 100.0), (R.ts("2025-08-01T12:00:00"), 2, 50.0),
                   (R.ts("2025-08-02T00:00:00"), 3, 200 / 3), (R.ts("2025-08-02T00:00:00"), 3, 200 / 3)]


def test_number_findings_is_dense_and_ordered(spark):
    dup = spark.createDataFrame([("t", f"k{i:03d}", "duplicate_key", "FAIL", "HIGH") for i in range(50)],
                                "table_name string, record_key string, check_name string, check_result string, severity string")
    rng = dup.withColumn("check_name", F.lit("out_of_range"))
    ids = quality.number_findings([dup, rng], start_after=10, buckets=7).collect()
    assert sorted(r["dq_id"] for r in ids) == list(range(11, 111))
    assert max(r["dq_id"] for r in ids if r["check_name"] == "duplicate_key") < min(
        r["dq_id"] for r in ids if r["check_name"] == "out_of_range")


def test_single_day_argument_and_invalid_day(spark):
    tel = R.telemetry(spark, [("2025-08-01T23:30:00", "A", 100.0, 500.0, 1), ("2025-08-02T00:00:00", "A", 50.0, 500.0, 1)])
    tg = R.targets(spark, [("A", 92.0, 10.0, 50.0)])
    r = _one(kpis.daily_kpis(tel, tg, day="2025-08-01"))
    assert r["avg_throughput_tph"] == 100.0
    for bad in ("junk", "2025-08", "2025-02-30"):
        assert kpis.daily_kpis(tel, tg, day=bad).count() == 0
    assert kpis.daily_summary(tel, day=dt.date(2025, 8, 2)).count() == 1
    d = R.downtime(spark, [("A", "2025-08-01T23:30:00", "2025-08-02T00:30:00", 60.0, "Breakdown")])
    assert dt_ops.daily_downtime_summary(d, day="2025-08-02").count() == 0
    assert sequences.rolling_specific_energy(tel, day="2025-08-02", equipment_id="A").count() == 1


def test_night_shift_crossing_midnight_belongs_to_its_start_date(spark):
    tel = R.telemetry(spark, [("2025-08-01T05:59:00", "A", 1.0, 1.0, 1), ("2025-08-01T06:00:00", "A", 2.0, 1.0, 1),
                              ("2025-08-01T18:00:00", "A", 3.0, 1.0, 1), ("2025-08-02T02:00:00", "A", 4.0, 1.0, 1)])
    got = sorted((r["shift_date"], r["shift"], r["readings"]) for r in kpis.shift_kpis(tel).collect())
    assert got == [(dt.date(2025, 7, 31), "night", 1), (dt.date(2025, 8, 1), "day", 1), (dt.date(2025, 8, 1), "night", 2)]


def test_stoppage_open_far_into_the_future_is_clipped(spark):
    tel = R.telemetry(spark, [("2025-08-01T06:30:00", "A", 2.0, 1.0, 1)])
    d = R.downtime(spark, [("A", "2025-08-01T06:00:00", "2999-01-01T00:00:00", None, "Breakdown"),
                           ("A", "2030-01-01T00:00:00", "2030-01-02T00:00:00", None, "Breakdown")])
    got = dt_ops.telemetry_during_downtime(tel, d).collect()
    assert [(r["throughput_tph"], r["end_ts"]) for r in got] == [(2.0, R.ts("2999-01-01T00:00:00"))]
    empty = tel.where(F.lit(False))
    assert dt_ops.telemetry_during_downtime(empty, d).count() == 0
