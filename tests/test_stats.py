"""Statistics and models: bounds of approximations, brute-force checks and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from orewatch.operators import models
from tests import rows as R


def test_breakdown_model_has_held_out_skill(spark):
    rng = random.Random(11)
    tel_rows, stops = [], []
    start = dt.date(2025, 1, 1)
    for m in range(12):
        eq = f"M{m:02d}"
        for d in range(60):
            day = start + dt.timedelta(days=d)
            hot = rng.random() < 0.3
            temp = 90.0 if hot else 45.0
            for h in range(6):
                t = dt.datetime.combine(day, dt.time(h * 4))
                tel_rows.append((t, eq, 300.0, 1200.0, 1, temp + rng.gauss(0, 3), 200.0))
            if hot:
                nxt = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(10))
                stops.append((eq, nxt.isoformat(), (nxt + dt.timedelta(hours=1)).isoformat(), 60.0, "Breakdown"))
    scored = models.breakdown_risk(R.telemetry(spark, tel_rows), R.downtime(spark, stops)).where("split = 'test'")
    pairs = [(r["risk_score"], r["label"]) for r in scored.collect()]
    pos = [s for s, lab in pairs if lab == 1.0]
    neg = [s for s, lab in pairs if lab == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.9


def test_tonnage_forecast_extends_a_linear_trend(spark):
    rows = [(dt.date(2025, 8, 1) + dt.timedelta(days=d), "A", 100.0 + 10 * d, 1.0, 1.0) for d in range(10)]
    summary = spark.createDataFrame(rows, "day date, equipment_id string, total_tons double, total_kwh double, avg_tph double")
    out = {r["day"]: r for r in models.tonnage_forecast(summary).collect()}
    last = out[dt.date(2025, 8, 10)]
    assert math.isclose(last["forecast_tons"], 200.0) and last["actual_tons"] is None
    assert math.isclose(out[dt.date(2025, 8, 5)]["error_tons"], 0.0, abs_tol=1e-9)
    assert out[dt.date(2025, 8, 1)]["forecast_tons"] == 100.0
