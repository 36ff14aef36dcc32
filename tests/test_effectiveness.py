"""Overall equipment effectiveness on a hand-built day."""

import datetime as dt

import pytest

from orewatch.operators.effectiveness import oee_daily
from tests import rows as R


def test_factors_and_their_product(spark):
    telemetry = R.telemetry(spark, [("2026-03-04T10:00:00", "A", 300.0, 1.0, 1), ("2026-03-04T11:00:00", "A", 0.0, 1.0, 0),
                                    ("2026-03-04T10:00:00", "B", 300.0, 1.0, 1)])
    downtime = R.downtime(spark, [("A", "2026-03-03T23:00:00", "2026-03-04T06:00:00", 420.0, "Breakdown"),
                                  ("A", "2026-03-04T05:00:00", "2026-03-04T06:00:00", 60.0, "Maintenance")])
    at, nan = dt.datetime(2026, 3, 4, 12), float("nan")
    weighed = [(10.0, 8.0), (10.0, 10.0), (10.0, 8.0), (10.0, 11.0), (0.0, 0.0), (None, 1.0), (5.0, None), (5.0, nan), (nan, 1.0), (5.0, -1.0)]
    samples = spark.createDataFrame([(at, "A", *w) for w in weighed],
                                    "sampled_at timestamp_ntz, equipment_id string, sample_kg double, on_spec_kg double")
    equipment = R.equipment(spark, [("A", "Pump", 400), ("B", "Pump", 300)])
    got = {r["equipment_id"]: tuple(r)[2:] for r in oee_daily(telemetry, downtime, equipment, samples).collect()}
    assert got["A"] == pytest.approx((75.0, 75.0, 260 / 3, 48.75))
    assert got["B"] == (100.0, 100.0, None, None)
