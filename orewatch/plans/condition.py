"""Machine condition jobs over the plant tables, with reference SQL where the result is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import condition
from orewatch.plans.downtime import DOWNTIME_INTERVAL_UNION_SQL
from orewatch.session import written
from orewatch.sources.tables import Tables


def stop_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return condition.stop_reconciliation(t.telemetry, t.downtime)


STOP_RECONCILIATION_SQL = f"""
WITH i AS (SELECT equipment_id, "timestamp" AS ts, bool_and(coalesce(status = 0, false)) AS stopped FROM telemetry GROUP BY 1, 2),
n AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(stopped) OVER w AS prev_stopped, lead(ts) OVER w AS next_ts
      FROM i WINDOW w AS (PARTITION BY equipment_id ORDER BY ts)),
r AS (SELECT *, sum(CASE WHEN prev_stopped AND ts <= prev_ts + INTERVAL 15 MINUTE THEN 0 ELSE 1 END)
                  OVER (PARTITION BY equipment_id ORDER BY ts) AS run FROM n WHERE stopped),
s AS (SELECT equipment_id, min(ts) AS stop_start, count(*) AS readings,
             max(least(coalesce(next_ts, ts + INTERVAL 5 MINUTE), ts + INTERVAL 5 MINUTE)) AS stop_end
      FROM r GROUP BY equipment_id, run),
m AS (SELECT s.equipment_id, stop_start, stop_end, readings, (epoch_us(stop_end) - epoch_us(stop_start)) / 6e7 AS stop_min,
             coalesce(sum(epoch_us(least(stop_end, period_end)) - epoch_us(greatest(stop_start, period_start)))
                      FILTER (WHERE period_start IS NOT NULL), 0) / 6e7 AS logged_min
      FROM s LEFT JOIN ({DOWNTIME_INTERVAL_UNION_SQL}) u
        ON u.equipment_id = s.equipment_id AND period_start < stop_end AND period_end > stop_start
      GROUP BY s.equipment_id, stop_start, stop_end, readings)
SELECT *, 100 * logged_min / stop_min AS logged_pct FROM m
"""


def efficiency_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition.efficiency_shifts(Tables(spark, tables_dir).telemetry)


def sensor_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary per machine, day and sensor, and build the monthly bands from these."""
    return condition.monthly_envelopes(written(condition.daily_sensor_sketches(Tables(spark, tables_dir).telemetry), "sensor-sketches"))
