"""Jobs over ordered per-machine sequences, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import kpis, sequences
from orewatch.sources.tables import Tables, read_table

_H = "(CAST(5 AS DOUBLE) / 60)"

_SERIES = f"""
series AS (
  SELECT CAST("timestamp" AS DATE) AS day, "timestamp", equipment_id, throughput_tph, power_kw, status,
         CASE WHEN isnan(throughput_tph) THEN NULL ELSE throughput_tph END * {_H} AS tons,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END * {_H} AS kwh
  FROM telemetry),
framed AS (
  SELECT *, sum(kwh) OVER w AS s_k, sum(tons) OVER w AS s_t, count(kwh) OVER w AS n_k, count(tons) OVER w AS n_t
  FROM series
  WINDOW w AS (PARTITION BY equipment_id, day
               ORDER BY "timestamp", CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END NULLS FIRST,
                        CASE WHEN NOT isnan(power_kw) THEN power_kw END NULLS FIRST, status NULLS FIRST
               ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))"""


def rolling_specific_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.rolling_specific_energy(Tables(spark, tables_dir).telemetry)


ROLLING_SPECIFIC_ENERGY_SQL = f"""
WITH {_SERIES}
SELECT day, "timestamp", equipment_id, throughput_tph, power_kw, status, tons, kwh,
       CASE WHEN s_t = 0 THEN NULL ELSE s_k / s_t END AS roll_spec_energy_kwhpt
FROM framed
"""


def rolling_specific_energy_warm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.rolling_specific_energy_warm(Tables(spark, tables_dir).telemetry)


ROLLING_SPECIFIC_ENERGY_WARM_SQL = f"""
WITH {_SERIES}
SELECT day, "timestamp", equipment_id, throughput_tph, power_kw, status, tons, kwh,
       CASE WHEN n_k >= 3 AND n_t >= 3 AND s_t <> 0 THEN s_k / s_t END AS roll_kwhpt
FROM framed
"""


def rolling_24h_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.rolling_24h_utilization(Tables(spark, tables_dir).telemetry)


ROLLING_24H_UTILIZATION_SQL = """
WITH k AS (SELECT DISTINCT equipment_id, "timestamp" AS ts FROM telemetry),
f AS (SELECT k.equipment_id, k.ts, count(*) AS c, count(*) FILTER (WHERE t.status = 1) AS r
      FROM k JOIN telemetry t ON t.equipment_id = k.equipment_id
                             AND t."timestamp" > k.ts - INTERVAL 24 HOUR AND t."timestamp" <= k.ts
      GROUP BY 1, 2)
SELECT t."timestamp", t.equipment_id, f.c AS readings_24h, 100.0 * f.r / f.c AS utilization_24h_pct
FROM telemetry t JOIN f ON t.equipment_id = f.equipment_id AND t."timestamp" = f.ts
"""

_DISTINCT_TS = """
d AS (SELECT equipment_id, "timestamp" AS ts,
             lag("timestamp") OVER (PARTITION BY equipment_id ORDER BY "timestamp") AS prev_ts
      FROM (SELECT DISTINCT equipment_id, "timestamp" FROM telemetry))"""


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.reading_gaps(Tables(spark, tables_dir).telemetry)


READING_GAPS_SQL = f"""
WITH {_DISTINCT_TS}
SELECT equipment_id, prev_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 AS gap_minutes
FROM d WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 > 15
"""


def reading_cadence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.reading_cadence_profile(Tables(spark, tables_dir).telemetry)


READING_CADENCE_PROFILE_SQL = f"""
WITH {_DISTINCT_TS},
m AS (SELECT equipment_id, count(*) AS distinct_timestamps,
             quantile_cont((epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0, 0.5) AS median_interval_s
      FROM d GROUP BY equipment_id),
r AS (SELECT equipment_id, count(*) AS readings FROM telemetry GROUP BY equipment_id)
SELECT r.equipment_id, r.readings, m.distinct_timestamps, m.median_interval_s
FROM r JOIN m ON r.equipment_id = m.equipment_id
"""


def run_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.run_sessions(Tables(spark, tables_dir).telemetry)


RUN_SESSIONS_SQL = """
WITH k AS (SELECT equipment_id, "timestamp" AS ts, bool_and(coalesce(status = 1, false)) AS running
           FROM telemetry GROUP BY 1, 2),
p AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(running) OVER w AS prev_running
      FROM k WINDOW w AS (PARTITION BY equipment_id ORDER BY ts)),
s AS (SELECT *, sum(CASE WHEN running AND (prev_ts IS NULL OR NOT prev_running
                                           OR epoch_us(ts) - epoch_us(prev_ts) > 15 * 60000000) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY equipment_id ORDER BY ts) AS session_no
      FROM p)
SELECT equipment_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS duration_min
FROM s WHERE running GROUP BY equipment_id, session_no
"""


def stale_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.stale_sensor_runs(Tables(spark, tables_dir).telemetry)


STALE_SENSOR_RUNS_SQL = """
WITH k AS (
  SELECT equipment_id, "timestamp" AS ts,
         count(*) FILTER (WHERE throughput_tph IS NULL OR isnan(throughput_tph) OR power_kw IS NULL OR isnan(power_kw)
                          OR temperature_c IS NULL OR isnan(temperature_c) OR pressure_kpa IS NULL
                          OR isnan(pressure_kpa)) = 0
         AND min(throughput_tph) = max(throughput_tph) AND min(power_kw) = max(power_kw)
         AND min(temperature_c) = max(temperature_c) AND min(pressure_kpa) = max(pressure_kpa) AS valid,
         min(throughput_tph) AS tph, min(power_kw) AS kw, min(temperature_c) AS tc, min(pressure_kpa) AS pk
  FROM telemetry GROUP BY 1, 2),
p AS (SELECT *, lag(valid) OVER w AS pv, lag(tph) OVER w AS ptph, lag(kw) OVER w AS pkw, lag(tc) OVER w AS ptc,
             lag(pk) OVER w AS ppk
      FROM k WINDOW w AS (PARTITION BY equipment_id ORDER BY ts)),
s AS (SELECT *, sum(CASE WHEN valid AND NOT (coalesce(pv, false) AND ptph = tph AND pkw = kw AND ptc = tc AND ppk = pk)
                         THEN 1 ELSE 0 END) OVER (PARTITION BY equipment_id ORDER BY ts) AS run_no
      FROM p)
SELECT equipment_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings, min(tph) AS throughput_tph,
       min(kw) AS power_kw
FROM s WHERE valid GROUP BY equipment_id, run_no HAVING count(*) >= 12
"""


def specific_energy_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.specific_energy_drift(kpis.daily_summary(Tables(spark, tables_dir).telemetry))


def _summary_sql() -> str:
    from orewatch.plans.kpis import DAILY_SUMMARY_SQL
    return DAILY_SUMMARY_SQL


SPECIFIC_ENERGY_DRIFT_SQL = f"""
WITH s AS ({_summary_sql()}),
t AS (SELECT a.day, a.equipment_id, a.specific_energy_kwhpt, avg(b.specific_energy_kwhpt) AS trail
      FROM s a LEFT JOIN s b ON a.equipment_id = b.equipment_id AND b.day >= a.day - 7 AND b.day <= a.day - 1
      GROUP BY 1, 2, 3)
SELECT day, equipment_id, specific_energy_kwhpt, trail AS trailing_avg_kwhpt,
       CASE WHEN trail = 0 THEN NULL ELSE 100.0 * (specific_energy_kwhpt - trail) / trail END AS drift_pct
FROM t
"""


def target_breach_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sequences.target_breach_streaks(kpis.target_compliance(t.telemetry, t.equipment_targets))


def _compliance_sql() -> str:
    from orewatch.plans.kpis import TARGET_COMPLIANCE_SQL
    return TARGET_COMPLIANCE_SQL


TARGET_BREACH_STREAKS_SQL = f"""
WITH c AS ({_compliance_sql()}),
b AS (SELECT DISTINCT equipment_id, day FROM c WHERE NOT meets_min_throughput OR NOT meets_max_specific_energy),
g AS (SELECT equipment_id, day,
             day - CAST(row_number() OVER (PARTITION BY equipment_id ORDER BY day) AS INTEGER) AS grp FROM b)
SELECT equipment_id, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY equipment_id, grp
"""


def sample_operating_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.latest_readings_at(read_table(spark, tables_dir, "product_samples"), Tables(spark, tables_dir).telemetry)


SAMPLE_OPERATING_POINT_SQL = """
WITH v AS (SELECT equipment_id, "timestamp" AS ts, avg(CASE WHEN NOT isnan(throughput_tph) THEN throughput_tph END) AS throughput_tph,
                  avg(CASE WHEN NOT isnan(power_kw) THEN power_kw END) AS power_kw
           FROM (SELECT *, rank() OVER (PARTITION BY equipment_id, "timestamp" ORDER BY ingested_at DESC) AS age FROM telemetry)
           WHERE age = 1 GROUP BY 1, 2)
SELECT s.sampled_at, s.equipment_id, s.sample_kg, s.on_spec_kg, v.ts AS reading_ts,
       (epoch_us(s.sampled_at) - epoch_us(v.ts)) / 6e7 AS age_min, v.throughput_tph, v.power_kw
FROM product_samples s ASOF LEFT JOIN v ON s.equipment_id = v.equipment_id AND s.sampled_at >= v.ts
"""


def fault_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.fault_signatures(Tables(spark, tables_dir).telemetry)


FAULT_SIGNATURES_SQL = """
WITH i AS (SELECT equipment_id, "timestamp" AS ts, avg(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS t,
                  avg(CASE WHEN NOT isnan(pressure_kpa) THEN pressure_kpa END) AS p,
                  bool_and(coalesce(status = 1, false)) AS running, bool_and(coalesce(status = 0, false)) AS stopped
           FROM telemetry GROUP BY 1, 2),
f AS (SELECT equipment_id, ts, round(t - lag(t) OVER w, 3) >= 2 AS rises, round(lag(p) OVER w - p, 3) >= 5 AS drops,
             stopped AND lag(running) OVER w AS stops
      FROM i WINDOW w AS (PARTITION BY equipment_id ORDER BY ts)),
r AS (SELECT *, max(CASE WHEN rises THEN ts END) OVER (PARTITION BY equipment_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_rise,
             max(CASE WHEN drops THEN ts END) OVER (PARTITION BY equipment_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_drop
      FROM f)
SELECT s.equipment_id, s.ts AS stop_ts, d.last_rise AS rise_ts, s.last_drop AS drop_ts
FROM r s JOIN r d ON s.equipment_id = d.equipment_id AND s.last_drop = d.ts
WHERE s.stops AND d.last_rise >= s.ts - INTERVAL 30 MINUTE
"""
