"""Production accounting, quality and trend operators on small tables with results worked out by hand."""

import datetime as dt

import pytest

from orewatch.operators import production, quality
from orewatch.operators.downtime import mtbf_mttr
from orewatch.schemas import LAB_ASSAYS, POWER_PRICES, TELEMETRY_INGESTED
from tests import rows as R

NAN = float("nan")


def only(frame):
    return tuple(frame.collect()[0])


def test_readings_count_for_the_time_they_cover(spark):
    telemetry = R.telemetry(spark, [("2026-03-04T23:58:00", "A", 120.0, 60.0, 1), ("2026-03-05T00:00:00", "A", 60.0, 120.0, 1),
                                    ("2026-03-05T00:00:00", "A", 60.0, 120.0, 1), ("2026-03-05T00:01:00", "A", NAN, 12.0, 0)])
    first, second = sorted(map(tuple, production.time_weighted_production(telemetry).collect()))
    assert first[2:] == pytest.approx((1 / 30, 1 / 30, 4.0, 2.0, 0.5))
    assert second[2:] == pytest.approx((0.1, 1 / 60, 1.0, 3.0, 3.0))


def test_restated_days_show_late_and_corrected_readings(spark):
    reading = lambda hour, tph, kw, arrived: (dt.datetime(2026, 3, 4, hour), "A", "Pump", tph, kw, 1.0, 1.0, 1, R.ts(arrived))
    telemetry = spark.createDataFrame([reading(10, 120.0, 12.0, "2026-03-04T10:01:00"), reading(10, None, 24.0, "2026-03-05T00:00:00"),
                                       reading(11, 60.0, 60.0, "2026-03-06T00:00:00")], TELEMETRY_INGESTED)
    assert only(production.kpi_restatements(telemetry))[2:] == pytest.approx((1, 2, 10.0, 5.0, 1.0, 7.0))


def test_lost_tonnes_count_overlapping_reports_once(spark):
    at = "2026-03-04T{}:00".format
    downtime = R.downtime(spark, [("A", at("10:00"), at("11:00"), 1.0, "Breakdown"), ("A", at("10:30"), at("12:00"), 1.0, " breakdown - belt"),
                                  ("A", at("10:00"), at("10:30"), 1.0, None), ("A", at("10:30"), at("10:45"), 1.0, None)])
    telemetry = R.telemetry(spark, [(at("09:00"), "A", 60.0, 1.0, 1), (at("09:05"), "A", NAN, 1.0, 1), (at("09:10"), "A", 9.0, 1.0, 0)])
    assert set(map(tuple, production.lost_tonnes_by_reason(telemetry, downtime).collect())) == {
        ("A", "breakdown", 120.0, 60.0, 120.0), ("A", None, 45.0, 60.0, 45.0)}


def test_overrun_of_days_without_price_is_apart(spark):
    telemetry = R.telemetry(spark, [("2026-03-04T10:00:00", "A", 120.0, 240.0, 1), ("2026-03-05T10:00:00", "A", 120.0, 240.0, 1)])
    targets = R.targets(spark, [("A", 1.0, 1.5, 1.0), ("A", 2.0, 1.5, 1.0), ("A", 1.0, None, 1.0)])
    prices = spark.createDataFrame([(dt.date(2026, 3, 4), 100.0), (dt.date(2026, 3, 5), None)], POWER_PRICES)
    got = only(production.energy_overrun_cost(telemetry, targets, prices))
    assert got[:3] == (dt.date(2026, 3, 1), "A", 1.5) and got[3:] == pytest.approx((40.0, 10.0, 0.5, 5.0))


def test_maintenance_is_judged_by_the_day_before_and_after(spark):
    downtime = R.downtime(spark, [("A", "2026-03-04T10:30:00", "2026-03-04T11:00:00", 30.0, "Liner  Change")] * 2
                          + [("B", "2026-03-04T10:30:00", "2026-03-04T11:00:00", 30.0, "maintenance")])
    telemetry = R.telemetry(spark, [
        ("2026-03-03T10:29:00", "A", 1.0, 1.0, 1), ("2026-03-03T10:30:00", "A", 100.0, 50.0, 1), ("2026-03-04T09:00:00", "A", 200.0, 50.0, 1),
        ("2026-03-04T10:30:00", "A", 1.0, 1.0, 1), ("2026-03-04T11:00:00", "A", 300.0, 30.0, 1), ("2026-03-05T10:59:00", "A", NAN, 30.0, 1),
        ("2026-03-05T11:00:00", "A", 1.0, 1.0, 1)])
    got = {r[0]: tuple(r)[3:] for r in production.maintenance_effect(telemetry, downtime).collect()}
    assert got["A"] == pytest.approx((2, 2, 150.0, 300.0, 1 / 3, 0.2))
    assert got["B"] == (0, 0, None, None, None, None)


def test_time_between_breakdowns(spark):
    start = "2026-03-0{}T{}:00:00".format
    downtime = R.downtime(spark, [("A", start(1, "00"), None, 10.0, "Breakdown"), ("A", start(1, "10"), None, 20.0, "breakdown"),
                                  ("A", start(1, "10"), None, None, "breakdown"), ("A", start(2, "06"), None, 60.0, "BREAKDOWN - pump"),
                                  ("A", start(3, "06"), None, 60.0, "Maintenance")])
    assert only(mtbf_mttr(downtime)) == ("A", 3, 15.0, 30.0)


def test_broken_constraints_and_near_misses(spark):
    equipment = R.equipment(spark, [("A-1", "Pump", 1), ("B-1", None, 1)])
    telemetry = R.telemetry(spark, [("2026-03-04T10:00:00", "a-1 ", 1.0, 1.0, 1), ("2026-03-04T10:00:00", "A-1", 1.0, 1.0, 1),
                                    ("2026-03-04T10:00:00", "A-1", 2.0, 1.0, 1)])
    downtime = R.downtime(spark, [(None, "2026-03-04T10:00:00", "2026-03-04T11:00:00", 60.0, None)])
    assays = spark.createDataFrame([(dt.date(2026, 3, 4), 1.0, 1.0, 1.0)] * 2, LAB_ASSAYS)
    found = quality.constraint_violations(equipment, telemetry, downtime, assays, spark.createDataFrame([], POWER_PRICES),
                                          R.targets(spark, [("C-1", 1.0, 1.0, 1.0)]))
    assert set(map(tuple, found.select("table_name", "check_name", "record_key").collect())) == {
        ("telemetry", "duplicate_key", "2026-03-04 10:00:00|A-1"), ("lab_assays", "duplicate_key", "2026-03-04"),
        ("equipment", "not_null", "B-1"), ("downtime", "not_null", "<null>|2026-03-04 10:00:00"),
        ("telemetry", "foreign_key", "2026-03-04 10:00:00|a-1 "), ("equipment_targets", "foreign_key", "C-1")}
    assert only(quality.id_near_misses(telemetry, downtime, equipment)) == ("telemetry", "a-1 ", "A-1", 1)
