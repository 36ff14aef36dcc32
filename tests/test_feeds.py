"""The landing-feed parser against a plain-Python CSV parser of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import duckdb
import pytest

from orewatch.schemas import FEEDS
from orewatch.sources import feeds

MISSING = {"", "NA", "N/A", "null", "NaN"}
NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$")
DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _value(text, dtype):
    if text is None or text in MISSING:
        return None
    name = dtype.simpleString()
    if name == "double":
        return float(text) if NUM.match(text) else None
    if name == "int":
        if not NUM.match(text):
            return None
        v = float(text)
        return int(v) if v == math.floor(v) and abs(v) < 2 ** 31 else None
    if name == "timestamp_ntz":
        m = TS.match(text)
        if not m:
            return None
        try:
            return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
        except ValueError:
            return None
    if name == "date":
        if not DAY.match(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return text


def brute_force(lines, feed_name):
    """Parse (file_path, line_no, line) rows the slow way, one file at a time."""
    schema = FEEDS[feed_name][1]
    by_file = {}
    for path, no, line in lines:
        if path.endswith("/" + feed_name):
            by_file.setdefault(path, {})[no] = line
    out = []
    for path, numbered in by_file.items():
        def clean(s):
            s = s[1:] if s.startswith("﻿") else s
            return s[:-1] if s.endswith("\r") else s
        header = [h.strip() for h in next(csv.reader([clean(numbered[1])]))] if 1 in numbered else []
        for no, line in numbered.items():
            if no == 1:
                continue
            fields = next(csv.reader([clean(line)]), [])
            row = [path, no]
            for f in schema.fields:
                text = fields[header.index(f.name)] if f.name in header and header.index(f.name) < len(fields) else None
                row.append(_value(text, f.dataType))
            out.append(tuple(row))
    return sorted(out, key=lambda r: (r[0], r[1]))


def _spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v), (x, y)
            else:
                assert u == v, (x, y)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("feed_name", list(FEEDS))
def test_parser_matches_brute_force_on_landing_tables(spark, data_root, folder, feed_name):
    path = os.path.join(data_root, folder, "feed_lines.parquet")
    lines = duckdb.connect().execute(f"SELECT file_path, line_no, line FROM read_parquet('{path}')").fetchall()
    got = _spark_rows(feeds.parse_feed(spark.read.parquet(path), feed_name, FEEDS[feed_name][1]))
    _same(got, brute_force(lines, feed_name))


# Made-up landing lines with the dirt the parser must handle.
DIRTY = [
    ("landing/b1/telemetry.csv", 1, "﻿status,area,equipment_id,timestamp,throughput_tph,power_kw,temperature_c,pressure_kpa\r"),
    ("landing/b1/telemetry.csv", 2, "1.0,Pump,PU-31,2026-07-09T00:00:00Z,212,845,33,118\r"),
    ("landing/b1/telemetry.csv", 3, "1.5,Pump,PU-31,2026-07-09 00:05:00-05:00,ERR,--,#VALUE!,NA"),
    ("landing/b1/telemetry.csv", 4, "N/A,,PU-31,2025-02-30 00:00:00,NaN,null,1e2,-1"),
    ("landing/b1/telemetry.csv", 5, "1,Pump,PU-31,not a time,1.,.5,+3,7"),
    ("landing/b1/telemetry.csv", 6, "1,Pump,PU-31,not a time,1.,.5,+3,7"),
    ("landing/b1/downtime_events.csv", 1, "reason,equipment_id,start_ts,end_ts,duration_min"),
    ("landing/b1/downtime_events.csv", 2, '"Breakdown - belt, ""torn""",PU-31,2026-07-09T06:00:00,2026-07-09T06:30:00+08:00,30'),
    ("landing/b1/equipment_metadata.csv", 1, "equipment_id,area,commissioned_date,nameplate_tph"),
    ("landing/b1/equipment_metadata.csv", 2, " PU-31 ,Pump ,2017-11-23,265.0"),
]


@pytest.mark.parametrize("feed_name", ["telemetry.csv", "downtime_events.csv", "equipment_metadata.csv"])
def test_parser_handles_dirty_lines(spark, feed_name):
    df = spark.createDataFrame(DIRTY, "file_path string, line_no int, line string")
    got = _spark_rows(feeds.parse_feed(df, feed_name, FEEDS[feed_name][1]))
    _same(got, brute_force(DIRTY, feed_name))


def test_dirty_values_become_null_and_rows_stay(spark):
    df = spark.createDataFrame(DIRTY, "file_path string, line_no int, line string")
    rows = {r["line_no"]: r for r in feeds.parse_telemetry_feed(df).collect()}
    assert len(rows) == 5
    assert rows[2]["status"] == 1 and rows[2]["timestamp"] == dt.datetime(2026, 7, 9)
    assert rows[3]["status"] is None and rows[3]["timestamp"] == dt.datetime(2026, 7, 9, 0, 5)
    assert rows[3]["throughput_tph"] is None and rows[3]["pressure_kpa"] is None
    assert rows[4]["timestamp"] is None and rows[4]["area"] is None and rows[4]["temperature_c"] == 100.0
    reason = feeds.parse_downtime_feed(df).first()["reason"]
    assert reason == 'Breakdown - belt, "torn"'
    eq = feeds.parse_equipment_feed(df).first()
    assert eq["equipment_id"] == " PU-31 " and eq["nameplate_tph"] == 265


def test_whole_file_rows_parse_like_lines(spark):
    df = spark.createDataFrame(DIRTY, "file_path string, line_no int, line string")
    text = "\n".join(line for p, _, line in DIRTY if p.endswith("telemetry.csv")) + "\n"
    files = spark.createDataFrame([("landing/b1/telemetry.csv", text)], "file_path string, value string")
    from orewatch.schemas import TELEMETRY

    assert _spark_rows(feeds.parse_whole_files(files, TELEMETRY)) == _spark_rows(feeds.parse_telemetry_feed(df))


def test_landing_files_on_storage_read_like_landing_lines(spark, tmp_path):
    for path, no, line in DIRTY:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "a", encoding="utf-8", newline="") as fh:
            fh.write(line + "\n")
    lines = feeds.read_landing_lines(spark, str(tmp_path / "landing" / "*" / "*.csv"), str(tmp_path))
    expect = spark.createDataFrame(DIRTY, "file_path string, line_no int, line string")
    assert lines.count() == len(DIRTY)
    assert lines.exceptAll(expect).count() == 0


def test_columns_after_many_others_are_read(spark):
    others = [f"extra{i}" for i in range(40)]
    lines = [("in/b1/power_prices.csv", 1, ",".join(others + ["date", "usd_per_mwh"])),
             ("in/b1/power_prices.csv", 2, ",".join(['"x, ""y"""'] * 40 + ["2026-03-04", "61.5"]))]
    row = feeds.parse_price_feed(spark.createDataFrame(lines, "file_path string, line_no int, line string")).first()
    assert (str(row["date"]), row["usd_per_mwh"]) == ("2026-03-04", 61.5)
