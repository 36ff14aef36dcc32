"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt

from orewatch.schemas import DOWNTIME, EQUIPMENT, TARGETS, TELEMETRY_INGESTED


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def telemetry(spark, rows):
    """Rows of (timestamp, equipment_id, throughput, power, status[, temperature, pressure, area])."""
    out = []
    for r in rows:
        t, eq, tph, kw, status = r[:5]
        temp = r[5] if len(r) > 5 else 40.0
        press = r[6] if len(r) > 6 else 200.0
        area = r[7] if len(r) > 7 else "Crusher"
        stamp = ts(t) if isinstance(t, str) else t
        out.append((stamp, eq, area, tph, kw, temp, press, status, stamp))
    return spark.createDataFrame(out, TELEMETRY_INGESTED)


def targets(spark, rows):
    return spark.createDataFrame([(eq, util, max_e, min_t) for eq, util, max_e, min_t in rows], TARGETS)


def equipment(spark, rows):
    return spark.createDataFrame([(eq, area, dt.date(2020, 1, 1), cap) for eq, area, cap in rows], EQUIPMENT)


def downtime(spark, rows):
    return spark.createDataFrame(
        [(eq, ts(s) if s else None, ts(e) if e else None, d, reason) for eq, s, e, d, reason in rows], DOWNTIME)
