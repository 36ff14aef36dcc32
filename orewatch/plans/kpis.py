"""KPI jobs over the plant tables, with reference SQL for each computable result.

Each ``*_SQL`` constant states the same result in plain SQL over views named
like the tables (``telemetry``, ``equipment_targets``, ...); tests run it on
DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import kpis
from orewatch.sources.tables import Tables

# Readings with day, NaN turned into NULL; shared by the SQL below.
_READINGS = """
readings AS (
  SELECT CAST("timestamp" AS DATE) AS day, "timestamp" AS ts, equipment_id, area, status,
         CASE WHEN isnan(throughput_tph) THEN NULL ELSE throughput_tph END AS tph,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS kw
  FROM telemetry)"""

_H = "(CAST(5 AS DOUBLE) / 60)"


def telemetry_with_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.telemetry_with_targets(t.telemetry, t.equipment_targets)


TELEMETRY_WITH_TARGETS_SQL = """
SELECT CAST(t."timestamp" AS DATE) AS day, t."timestamp", t.equipment_id, t.area, t.throughput_tph, t.power_kw,
       t.temperature_c, t.pressure_kpa, t.status, t.ingested_at, b.min_throughput_tph, b.max_specific_energy_kwhpt
FROM telemetry t LEFT JOIN equipment_targets b ON t.equipment_id = b.equipment_id
"""


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.daily_kpis(t.telemetry, t.equipment_targets)


DAILY_KPIS_SQL = f"""
WITH {_READINGS},
targets AS (
  SELECT equipment_id,
         CASE WHEN isnan(min_throughput_tph) THEN NULL ELSE min_throughput_tph END AS min_t,
         CASE WHEN isnan(max_specific_energy_kwhpt) THEN NULL ELSE max_specific_energy_kwhpt END AS max_e
  FROM equipment_targets),
g AS (
  SELECT r.day, r.equipment_id, b.min_t, b.max_e, count(*) AS n, count(*) FILTER (WHERE r.status = 1) AS running,
         coalesce(sum(r.tph), 0) * {_H} AS tons, coalesce(sum(r.kw), 0) * {_H} AS kwh, avg(r.tph) AS avg_tph
  FROM readings r JOIN targets b ON r.equipment_id = b.equipment_id
  WHERE b.min_t IS NOT NULL AND b.max_e IS NOT NULL
  GROUP BY r.day, r.equipment_id, b.min_t, b.max_e)
SELECT day, equipment_id, min_t AS min_throughput_tph, max_e AS max_specific_energy_kwhpt,
       100.0 * running / n AS utilization_pct, tons AS total_tonnage_t, kwh AS total_energy_kwh,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt,
       avg_tph AS avg_throughput_tph,
       coalesce(avg_tph >= min_t, false) AS meets_min_throughput,
       coalesce(CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END <= max_e, false) AS meets_max_specific_energy
FROM g
"""


def target_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.target_compliance(t.telemetry, t.equipment_targets)


TARGET_COMPLIANCE_SQL = f"""
WITH {_READINGS},
targets AS (
  SELECT equipment_id,
         CASE WHEN isnan(min_throughput_tph) THEN NULL ELSE min_throughput_tph END AS min_t,
         CASE WHEN isnan(max_specific_energy_kwhpt) THEN NULL ELSE max_specific_energy_kwhpt END AS max_e
  FROM equipment_targets),
g AS (
  SELECT r.day, r.equipment_id, b.min_t, b.max_e,
         coalesce(sum(r.tph), 0) * {_H} AS tons, coalesce(sum(r.kw), 0) * {_H} AS kwh, avg(r.tph) AS avg_tph
  FROM readings r LEFT JOIN targets b ON r.equipment_id = b.equipment_id
  GROUP BY r.day, r.equipment_id, b.min_t, b.max_e)
SELECT day, equipment_id, min_t AS min_throughput_tph, max_e AS max_specific_energy_kwhpt,
       avg_tph AS avg_throughput_tph,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt,
       coalesce(avg_tph >= min_t, false) AS meets_min_throughput,
       coalesce(CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END <= max_e, false) AS meets_max_specific_energy
FROM g
"""


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_summary(Tables(spark, tables_dir).telemetry)


DAILY_SUMMARY_SQL = f"""
WITH {_READINGS},
g AS (SELECT day, equipment_id, avg(tph) AS avg_tph, sum(tph) * {_H} AS tons, sum(kw) * {_H} AS kwh
      FROM readings GROUP BY day, equipment_id)
SELECT day, equipment_id, avg_tph, tons AS total_tons, kwh AS total_kwh,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt
FROM g
"""


def equipment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.equipment_kpis(t.telemetry, t.equipment_targets, t.equipment)


EQUIPMENT_KPIS_SQL = f"""
WITH {_READINGS},
targets AS (
  SELECT equipment_id,
         CASE WHEN isnan(min_throughput_tph) THEN NULL ELSE min_throughput_tph END AS min_t,
         CASE WHEN isnan(max_specific_energy_kwhpt) THEN NULL ELSE max_specific_energy_kwhpt END AS max_e
  FROM equipment_targets),
g AS (
  SELECT r.day, r.equipment_id, b.min_t, b.max_e, count(*) AS n, count(*) FILTER (WHERE r.status = 1) AS running,
         sum(r.tph) * {_H} AS tons, sum(r.kw) * {_H} AS kwh, avg(r.tph) AS avg_tph
  FROM readings r LEFT JOIN targets b ON r.equipment_id = b.equipment_id
  WHERE r.equipment_id IN (SELECT equipment_id FROM equipment)
  GROUP BY r.day, r.equipment_id, b.min_t, b.max_e)
SELECT day, equipment_id, avg_tph, tons AS total_tons, kwh AS total_kwh, 100.0 * running / n AS utilization_pct,
       min_t AS min_throughput_tph, max_e AS max_specific_energy_kwhpt,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt
FROM g
"""


def fleet_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.fleet_headline(kpis.equipment_kpis(t.telemetry, t.equipment_targets, t.equipment))


FLEET_HEADLINE_SQL = f"""
WITH k AS ({EQUIPMENT_KPIS_SQL})
SELECT day, count(*) AS equipment_count, avg(utilization_pct) AS avg_utilization_pct,
       coalesce(sum(total_tons), 0) AS total_tons, avg(specific_energy_kwhpt) AS avg_specific_energy_kwhpt
FROM k GROUP BY day
"""


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_kpis(Tables(spark, tables_dir).telemetry)


HOURLY_KPIS_SQL = f"""
WITH {_READINGS},
g AS (SELECT date_trunc('hour', ts) AS hour, equipment_id, count(*) AS n, count(*) FILTER (WHERE status = 1) AS running,
             sum(tph) * {_H} AS tons, sum(kw) * {_H} AS kwh
      FROM readings GROUP BY 1, 2)
SELECT hour, equipment_id, n AS readings, 100.0 * running / n AS utilization_pct, tons, kwh,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt
FROM g
"""


def shift_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.shift_kpis(Tables(spark, tables_dir).telemetry)


SHIFT_KPIS_SQL = f"""
WITH {_READINGS},
s AS (SELECT *, ts - INTERVAL 6 HOUR AS shifted FROM readings),
g AS (SELECT CAST(shifted AS DATE) AS shift_date, CASE WHEN hour(shifted) < 12 THEN 'day' ELSE 'night' END AS shift,
             equipment_id, count(*) AS n, count(*) FILTER (WHERE status = 1) AS running,
             sum(tph) * {_H} AS tons, sum(kw) * {_H} AS kwh
      FROM s GROUP BY 1, 2, 3)
SELECT shift_date, shift, equipment_id, n AS readings, 100.0 * running / n AS utilization_pct, tons, kwh,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt
FROM g
"""


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_kpis(Tables(spark, tables_dir).telemetry)


MONTHLY_KPIS_SQL = f"""
WITH {_READINGS},
g AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, equipment_id, count(*) AS n,
             count(*) FILTER (WHERE status = 1) AS running, sum(tph) * {_H} AS tons, sum(kw) * {_H} AS kwh,
             avg(tph) AS avg_tph
      FROM readings GROUP BY 1, 2)
SELECT month, equipment_id, 100.0 * running / n AS utilization_pct, tons AS total_tons, kwh AS total_kwh,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt, avg_tph
FROM g
"""


def area_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.area_daily_kpis(t.telemetry, t.equipment)


AREA_DAILY_KPIS_SQL = f"""
WITH {_READINGS},
g AS (SELECT r.day, lower(trim(e.area)) AS area, count(DISTINCT r.equipment_id) AS machines, count(*) AS n,
             count(*) FILTER (WHERE r.status = 1) AS running, sum(r.tph) * {_H} AS tons, sum(r.kw) * {_H} AS kwh
      FROM readings r JOIN equipment e ON r.equipment_id = e.equipment_id GROUP BY 1, 2)
SELECT day, area, machines, 100.0 * running / n AS utilization_pct, tons AS total_tons, kwh AS total_kwh,
       CASE WHEN tons = 0 THEN NULL ELSE kwh / tons END AS specific_energy_kwhpt
FROM g
"""


def daily_energy_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.daily_energy_cost(t.telemetry, t.power_prices)


_PRICE = """
price AS (SELECT date AS day, avg(CASE WHEN isnan(usd_per_mwh) THEN NULL ELSE usd_per_mwh END) AS usd_per_mwh
          FROM power_prices GROUP BY date)"""

DAILY_ENERGY_COST_SQL = f"""
WITH s AS ({DAILY_SUMMARY_SQL}), {_PRICE}
SELECT s.day, s.equipment_id, s.total_kwh, p.usd_per_mwh, s.total_kwh / 1000 * p.usd_per_mwh AS energy_cost_usd
FROM s LEFT JOIN price p ON s.day = p.day
"""


def plant_daily_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.plant_daily_cost(t.telemetry, t.power_prices)


_PLANT = f"""
plant AS (SELECT day, sum(tph) * {_H} AS total_tons, sum(kw) * {_H} AS total_kwh FROM readings GROUP BY day)"""

PLANT_DAILY_COST_SQL = f"""
WITH {_READINGS}, {_PLANT}, {_PRICE}
SELECT a.day, a.total_tons, a.total_kwh, p.usd_per_mwh, a.total_kwh / 1000 * p.usd_per_mwh AS energy_cost_usd,
       CASE WHEN a.total_tons = 0 THEN NULL ELSE a.total_kwh / 1000 * p.usd_per_mwh / a.total_tons END
         AS cost_per_tonne_usd
FROM plant a LEFT JOIN price p ON a.day = p.day
"""


def hardness_vs_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.hardness_vs_energy(t.telemetry, t.lab_assays)


HARDNESS_VS_ENERGY_SQL = f"""
WITH {_READINGS}, {_PLANT},
assay AS (SELECT date AS day,
                 avg(CASE WHEN isnan(bond_work_index_kwhpt) THEN NULL ELSE bond_work_index_kwhpt END) AS bwi,
                 avg(CASE WHEN isnan(ore_grade_pct) THEN NULL ELSE ore_grade_pct END) AS grade
          FROM lab_assays GROUP BY date)
SELECT a.day, a.total_tons, a.total_kwh,
       CASE WHEN a.total_tons = 0 THEN NULL ELSE a.total_kwh / a.total_tons END AS specific_energy_kwhpt,
       s.bwi AS bond_work_index_kwhpt, s.grade AS ore_grade_pct
FROM plant a LEFT JOIN assay s ON a.day = s.day
"""


def downtime_vs_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.downtime_vs_utilization(t.telemetry, t.downtime)


DOWNTIME_VS_UTILIZATION_SQL = f"""
WITH {_READINGS},
u AS (SELECT day, equipment_id, 100.0 * count(*) FILTER (WHERE status = 1) / count(*) AS utilization_pct
      FROM readings GROUP BY 1, 2),
d AS (SELECT CAST(start_ts AS DATE) AS day, equipment_id, count(*) AS events, sum(duration_min) AS mins
      FROM downtime WHERE equipment_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(u.day, d.day) AS day, coalesce(u.equipment_id, d.equipment_id) AS equipment_id, u.utilization_pct,
       coalesce(d.events, 0) AS events, coalesce(d.mins, 0) AS total_downtime_min
FROM u FULL OUTER JOIN d ON u.day = d.day AND u.equipment_id = d.equipment_id
"""


def nameplate_capacity_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.nameplate_capacity_factor(t.telemetry, t.equipment)


NAMEPLATE_CAPACITY_FACTOR_SQL = f"""
WITH {_READINGS},
g AS (SELECT day, equipment_id, avg(tph) FILTER (WHERE status = 1) AS running_avg_tph FROM readings GROUP BY 1, 2)
SELECT g.day, g.equipment_id, e.nameplate_tph, g.running_avg_tph,
       CASE WHEN e.nameplate_tph = 0 THEN NULL ELSE 100.0 * g.running_avg_tph / e.nameplate_tph END
         AS capacity_factor_pct
FROM g JOIN equipment e ON g.equipment_id = e.equipment_id
WHERE e.nameplate_tph IS NOT NULL
"""


def target_utilization_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.target_utilization_gap(t.telemetry, t.equipment_targets)


TARGET_UTILIZATION_GAP_SQL = f"""
WITH {_READINGS},
u AS (SELECT day, equipment_id, 100.0 * count(*) FILTER (WHERE status = 1) / count(*) AS utilization_pct
      FROM readings GROUP BY 1, 2),
tg AS (SELECT DISTINCT equipment_id, target_utilization_pct FROM equipment_targets
       WHERE target_utilization_pct IS NOT NULL AND NOT isnan(target_utilization_pct))
SELECT u.day, u.equipment_id, tg.target_utilization_pct, u.utilization_pct,
       u.utilization_pct - tg.target_utilization_pct AS gap_pct,
       u.utilization_pct >= tg.target_utilization_pct AS meets_target
FROM u JOIN tg ON u.equipment_id = tg.equipment_id
"""


def interval_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.interval_quantities(Tables(spark, tables_dir).telemetry)


INTERVAL_QUANTITIES_SQL = f"""
WITH {_READINGS}
SELECT t."timestamp", t.equipment_id, t.throughput_tph, t.power_kw,
       CASE WHEN isnan(t.throughput_tph) THEN NULL ELSE t.throughput_tph END * {_H} AS tons,
       CASE WHEN isnan(t.power_kw) THEN NULL ELSE t.power_kw END * {_H} AS kwh
FROM telemetry t
"""


def top_specific_energy_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_specific_energy_machines(kpis.daily_summary(Tables(spark, tables_dir).telemetry))


TOP_SPECIFIC_ENERGY_MACHINES_SQL = f"""
WITH s AS ({DAILY_SUMMARY_SQL}),
r AS (SELECT day, equipment_id, specific_energy_kwhpt,
             row_number() OVER (PARTITION BY day ORDER BY specific_energy_kwhpt DESC, equipment_id ASC) AS rank
      FROM s WHERE specific_energy_kwhpt IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, equipment_id, specific_energy_kwhpt FROM r WHERE rank <= 10
"""
