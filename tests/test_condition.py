"""Shifts in power draw, sensor bands and feed columns, on readings and files made up for the test."""

import datetime as dt
import random

import pytest

from orewatch.operators import condition, production
from orewatch.sources import feeds

START = dt.datetime(2026, 5, 1)
READING = "equipment_id string, timestamp timestamp_ntz, throughput_tph double, power_kw double, temperature_c double, pressure_kpa double, status int"


def _readings(seed, shifts, n=900):
    """Power near twice the throughput, with ``shifts`` of (first reading, extra kW), and repeated, odd and stopped readings."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        tph = draw.uniform(300, 500)
        extra = sum(kw for at, kw in shifts if i >= at)
        row = (f"M{seed}", START + dt.timedelta(minutes=5 * i), tph, 2 * tph + extra + draw.gauss(0, 10), None, None, 1)
        rows += [row] * (2 if i % 50 == 0 else 1)
        if i % 70 == 0:
            rows += [row[:3] + (9000.0, None, None, 1), row[:3] + (0.0, None, None, 0), row[:2] + (None, 1.0, None, None, 1)]
    return rows


def _plain_scan(residuals):
    found, up, down = [], [], []
    for at, r, deviation in residuals:
        up, down = up + [(at, r)], down + [(at, r)]
        for name, sign, run in (("up", 1, up), ("down", -1, down)):
            total = sum(sign * kw / deviation - 0.5 for _, kw in run)
            if total <= 0:
                run.clear()
            elif total > 10:
                found.append((at, name, run[0][0], pytest.approx(sum(kw for _, kw in run) / len(run))))
                up, down = [], []
                break
    return found


@pytest.mark.parametrize("segment_readings", [7, 10_000])
def test_efficiency_shifts_equal_a_plain_scan(spark, segment_readings):
    flat = [("flat", START + dt.timedelta(minutes=i), float(i), 2.0 * i, None, None, 1) for i in range(20)]
    telemetry = spark.createDataFrame(_readings(1, [(600, 40.0)]) + _readings(2, [(300, -40.0), (700, 60.0)]) + flat, READING)
    got = {}
    for row in condition.efficiency_shifts(telemetry, segment_readings=segment_readings).orderBy("detected_at").collect():
        got.setdefault(row[0], []).append(tuple(row)[1:])
    residuals = {}
    for row in condition.power_residuals(telemetry).orderBy("timestamp").collect():
        residuals.setdefault(row.equipment_id, []).append((row.timestamp, row.residual, row.deviation))
    assert set(residuals) == {"M1", "M2"} and {"up", "down"} == {shift[1] for shift in got["M2"]}
    assert got == {machine: _plain_scan(rows) for machine, rows in residuals.items()}


def test_sensor_bands_stay_within_their_rank_error(spark):
    draw = random.Random(3)
    values = [round(draw.gauss(50, 10), 1) for _ in range(20_000)]
    rows = [("A", START + dt.timedelta(minutes=i % 40_000), v, float("nan") if i else 5.0, None, None, 1) for i, v in enumerate(values)]
    rows += [("A", START, 1e9, 1e9, 1e9, 1e9, 0)]
    got = {r.column_name: r for r in condition.monthly_envelopes(condition.daily_sensor_sketches(spark.createDataFrame(rows, READING))).collect()}
    assert set(got) == {"throughput_tph", "power_kw"} and tuple(got["power_kw"])[3:] == (1, 5.0, 5.0, 5.0)
    band = got["throughput_tph"]
    for p, v in ((0.01, band.p01), (0.5, band.p50), (0.99, band.p99)):
        assert sum(x < v for x in values) / len(values) - 0.005 <= p <= sum(x <= v for x in values) / len(values) + 0.005


def test_feed_columns_that_moved_came_or_went(spark):
    files = {"in/1/power_prices.csv": ["﻿usd_per_mwh,date,Note, date\r", "NA,2026-05-01,\"a,b\",x\r", "7,2026-05-02", "bad,,c,"],
             "in/2/power_prices.csv": ["date,date"], "in/2/other.csv": ["a", "1"]}
    lines = spark.createDataFrame([(f, i + 1, line) for f, text in files.items() for i, line in enumerate(text)], "file_path string, line_no int, line string")
    cells = feeds.feed_cells(lines)
    assert {tuple(r) for r in cells.where("NOT declared").drop("declared").collect()} == {
        ("in/1/power_prices.csv", 2, "Note", "a,b"), ("in/1/power_prices.csv", 4, "Note", "c"), ("in/1/power_prices.csv", 2, " date", "x")}
    assert {tuple(r) for r in feeds.feed_column_drift(lines, cells).collect()} == {
        ("in/1/power_prices.csv", "usd_per_mwh", 1, True, 2), ("in/1/power_prices.csv", "date", 2, True, 2), ("in/1/power_prices.csv", "Note", 3, False, 2),
        ("in/1/power_prices.csv", " date", 4, False, 1), ("in/2/power_prices.csv", "date", 1, True, 0), ("in/2/power_prices.csv", "usd_per_mwh", None, True, 0)}


def test_load_changes_compare_what_arrived_last(spark):
    nan, day = float("nan"), lambda n, hour=0: START + dt.timedelta(days=n, hours=hour)
    row = lambda at, tph, kw, loaded: (START + dt.timedelta(minutes=at), "A", None, tph, kw, 1.0, 1.0, 1, loaded)
    rows = [row(0, nan, None, day(0)), row(0, nan, None, day(0)), row(0, nan, None, day(1)), row(0, None, None, day(2)), row(0, nan, None, day(3)), row(0, None, None, day(3, 1)),
            row(5, 0.0, 1.0, day(1)), row(5, -0.0, 1.0, day(2))]
    telemetry = spark.createDataFrame(rows, "timestamp timestamp_ntz, equipment_id string, area string, throughput_tph double, power_kw double, "
                                            "temperature_c double, pressure_kpa double, status int, ingested_at timestamp_ntz")
    got = {(r.load_date - START.date()).days: tuple(r)[3:] for r in production.load_changes(telemetry).collect()}
    assert got == {0: (1, 0, 0), 1: (1, 0, 1), 2: (0, 1, 1), 3: (0, 0, 1)}
