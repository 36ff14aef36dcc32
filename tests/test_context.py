"""Readings before samples, announced stops and report levels on hand-worked rows."""

import datetime as dt

from orewatch.operators import production, sequences

DAY = dt.datetime(2026, 5, 1)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_latest_reading_before_a_sample(spark):
    readings = [("A", at(0), 1.0, 10.0, at(1)), ("A", at(0), 3.0, None, at(2)), ("A", at(0), 5.0, float("nan"), at(2)), ("A", at(3000), 9.0, 9.0, at(3000)),
                ("B", at(50), 7.0, 7.0, at(50))]
    telemetry = spark.createDataFrame(readings, "equipment_id string, timestamp timestamp_ntz, throughput_tph double, power_kw double, ingested_at timestamp_ntz")
    samples = spark.createDataFrame([(at(0), "A", 1.0, 1.0), (at(2999), "A", 2.0, None), (at(2999), "A", 2.0, None), (at(3000), "A", 3.0, 1.0), (at(49), "B", 4.0, 1.0)],
                                    "sampled_at timestamp_ntz, equipment_id string, sample_kg double, on_spec_kg double")
    got = sorted(map(tuple, sequences.latest_readings_at(samples, telemetry).collect()), key=lambda r: (r[2], r[1]))
    old = (at(2999), "A", 2.0, None, at(0), 2999.0, 4.0, None)
    assert got == [(at(0), "A", 1.0, 1.0, at(0), 0.0, 4.0, None), old, old, (at(3000), "A", 3.0, 1.0, at(3000), 0.0, 9.0, 9.0),
                   (at(49), "B", 4.0, 1.0, None, None, None, None)]


def test_announced_stops(spark):
    """Stops just after midnight announced before it, too late after the rise, and without a rise before the drop."""
    def machine(name, start, steps):
        return [(name, at(start + 5 * n), 50.0 + t, 300.0 + p, s) for n, (t, p, s) in enumerate(steps)]
    good = [(0, 0, 1), (2, 0, 1), (2, -5, 1), (2, -5, 0), (2, -5, 0)]
    late = [(0, 0, 1), (2, 0, 1), *[(2, 0, 1)] * 5, (2, -5, 1), (2, -5, 0)]
    rows = machine("good", 1430, good) + machine("late", 0, late) + machine("wrong order", 0, [(0, 0, 1), (0, -5, 1), (2, -5, 1), (2, -5, 0)])
    telemetry = spark.createDataFrame(rows, "equipment_id string, timestamp timestamp_ntz, temperature_c double, pressure_kpa double, status int")
    assert [tuple(r) for r in sequences.fault_signatures(telemetry).collect()] == [("good", at(1445), at(1435), at(1440))]


def test_unregistered_machines_stay_apart_from_totals(spark):
    rows = [("A", at(0), 12.0, 24.0, 1), ("?", at(0), 12.0, None, 0), ("!", at(0), None, None, 0)]
    telemetry = spark.createDataFrame(rows, "equipment_id string, timestamp timestamp_ntz, throughput_tph double, power_kw double, status int")
    equipment = spark.createDataFrame([("A", " Pump ")], "equipment_id string, area string")
    got = {tuple(r)[:2] + tuple(r)[3:5]: (r.machines, r.readings, r.total_tons, r.total_kwh)
           for r in production.production_report(telemetry, equipment).collect()}
    assert len(got) == 12
    assert got["area", "month", None, None] == (2, 2, 1.0, None) and got["plant", "month", None, None] == (3, 3, 2.0, 2.0)
    assert got["area", "day", "pump", None] == (1, 1, 1.0, 2.0) and got["machine", "day", None, "!"] == (1, 1, None, None)
