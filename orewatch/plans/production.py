"""Production and energy accounting over the stored tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import production
from orewatch.plans.downtime import DOWNTIME_INTERVAL_UNION_SQL, NORMALIZED_REASON
from orewatch.plans.kpis import AREA_DAILY_KPIS_SQL, DAILY_ENERGY_COST_SQL, DAILY_SUMMARY_SQL
from orewatch.session import scratch_dir
from orewatch.sources.tables import Tables

_VALID = "equipment_id IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts"
_TPH = "CASE WHEN isnan(throughput_tph) THEN NULL ELSE throughput_tph END"
_KW = "CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END"


def time_weighted_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.time_weighted_production(Tables(spark, tables_dir).telemetry)


TIME_WEIGHTED_PRODUCTION_SQL = f"""
WITH i AS (SELECT equipment_id, "timestamp" AS ts, avg(DISTINCT {_TPH}) AS tph, avg(DISTINCT {_KW}) AS kw,
                  bool_and(coalesce(status = 1, false)) AS running
           FROM telemetry GROUP BY 1, 2),
h AS (SELECT *, least(coalesce((epoch_us(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts)) - epoch_us(ts)) / 3.6e9,
                               CAST(5 AS DOUBLE) / 60), CAST(5 AS DOUBLE) / 60) AS hours FROM i)
SELECT CAST(ts AS DATE) AS day, equipment_id, sum(hours) AS covered_hours,
       sum(CASE WHEN running THEN hours ELSE 0 END) AS running_hours, sum(tph * hours) AS tons, sum(kw * hours) AS kwh,
       CASE WHEN sum(tph * hours) = 0 THEN NULL ELSE sum(kw * hours) / sum(tph * hours) END AS specific_energy_kwhpt
FROM h GROUP BY 1, 2
"""


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.kpi_restatements(Tables(spark, tables_dir).telemetry)


def _latest_readings(condition: str) -> str:
    return f"""
SELECT CAST("timestamp" AS DATE) AS day, equipment_id, count(*) AS readings, sum(tph) * 5 / 60 AS tons, sum(kw) * 5 / 60 AS kwh
FROM (SELECT "timestamp", equipment_id, avg({_TPH}) AS tph, avg({_KW}) AS kw
      FROM (SELECT *, rank() OVER (PARTITION BY "timestamp", equipment_id ORDER BY ingested_at DESC) AS age
            FROM telemetry WHERE {condition})
      WHERE age = 1 GROUP BY 1, 2)
GROUP BY 1, 2"""


KPI_RESTATEMENTS_SQL = f"""
SELECT f.day, f.equipment_id, coalesce(c.readings, 0) AS closing_readings, f.readings AS final_readings,
       c.tons AS closing_tons, f.tons AS final_tons, c.kwh AS closing_kwh, f.kwh AS final_kwh
FROM ({_latest_readings("true")}) f
LEFT JOIN ({_latest_readings('CAST(ingested_at AS DATE) <= CAST("timestamp" AS DATE)')}) c
  ON f.day = c.day AND f.equipment_id = c.equipment_id
"""


def lost_tonnes_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.lost_tonnes_by_reason(t.telemetry, t.downtime)


# Each start or end of an interval moves the number of open stoppages; time with any open one is an outage.
LOST_TONNES_BY_REASON_SQL = f"""
WITH v AS (SELECT *, {NORMALIZED_REASON} AS reason_key FROM downtime WHERE {_VALID}),
e AS (SELECT equipment_id, reason_key, moment, sum(step) AS step
      FROM (SELECT equipment_id, reason_key, start_ts AS moment, 1 AS step FROM v
            UNION ALL SELECT equipment_id, reason_key, end_ts, -1 FROM v) GROUP BY 1, 2, 3),
o AS (SELECT *, sum(step) OVER w AS open, lead(moment) OVER w AS until
      FROM e WINDOW w AS (PARTITION BY equipment_id, reason_key ORDER BY moment)),
m AS (SELECT equipment_id, reason_key, sum(CASE WHEN open > 0 THEN (epoch_us(until) - epoch_us(moment)) / 6e7 ELSE 0 END) AS outage_min
      FROM o GROUP BY 1, 2),
r AS (SELECT equipment_id, avg({_TPH}) AS running_avg_tph FROM telemetry WHERE status = 1 GROUP BY 1)
SELECT m.equipment_id, reason_key, outage_min, running_avg_tph, running_avg_tph * outage_min / 60 AS lost_tons
FROM m LEFT JOIN r ON m.equipment_id = r.equipment_id
"""


def energy_overrun_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.energy_overrun_cost(t.telemetry, t.equipment_targets, t.power_prices)


ENERGY_OVERRUN_COST_SQL = f"""
WITH limits AS (SELECT DISTINCT equipment_id, max_specific_energy_kwhpt FROM equipment_targets
                WHERE max_specific_energy_kwhpt IS NOT NULL AND NOT isnan(max_specific_energy_kwhpt)),
price AS (SELECT date AS day, avg(CASE WHEN isnan(usd_per_mwh) THEN NULL ELSE usd_per_mwh END) AS usd FROM power_prices GROUP BY 1),
d AS (SELECT s.day, l.*, s.total_kwh, greatest(s.total_kwh - s.total_tons * l.max_specific_energy_kwhpt, 0) AS overrun, p.usd
      FROM ({DAILY_SUMMARY_SQL}) s JOIN limits l ON s.equipment_id = l.equipment_id LEFT JOIN price p ON s.day = p.day
      WHERE s.total_tons IS NOT NULL AND s.total_kwh IS NOT NULL)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, equipment_id, max_specific_energy_kwhpt, sum(total_kwh) AS total_kwh,
       sum(overrun) AS overrun_kwh, coalesce(sum(overrun / 1000 * usd), 0) AS overrun_cost_usd,
       coalesce(sum(overrun) FILTER (WHERE usd IS NULL), 0) AS unpriced_overrun_kwh
FROM d GROUP BY 1, 2, 3
"""


def maintenance_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.maintenance_effect(t.telemetry, t.downtime)


def _around(name: str, low: str, high: str) -> str:
    return f"""
{name} AS (SELECT s.equipment_id, s.start_ts, s.end_ts, count(r.ts) AS readings, avg(r.tph) AS avg_tph,
                  CASE WHEN sum(r.tph) = 0 THEN NULL ELSE sum(r.kw) / sum(r.tph) END AS kwhpt
           FROM stops s LEFT JOIN r ON r.equipment_id = s.equipment_id AND r.ts >= {low} AND r.ts < {high} GROUP BY 1, 2, 3)"""


MAINTENANCE_EFFECT_SQL = f"""
WITH stops AS (SELECT DISTINCT equipment_id, start_ts, end_ts FROM downtime
               WHERE {_VALID} AND {NORMALIZED_REASON} IN ('maintenance', 'liner change')),
r AS (SELECT equipment_id, "timestamp" AS ts, {_TPH} AS tph, {_KW} AS kw FROM telemetry WHERE status = 1),
{_around("b", "s.start_ts - INTERVAL 24 HOUR", "s.start_ts")},
{_around("a", "s.end_ts", "s.end_ts + INTERVAL 24 HOUR")}
SELECT b.equipment_id, b.start_ts, b.end_ts, b.readings AS before_readings, a.readings AS after_readings,
       b.avg_tph AS before_avg_tph, a.avg_tph AS after_avg_tph, b.kwhpt AS before_kwhpt, a.kwhpt AS after_kwhpt
FROM b JOIN a ON a.equipment_id = b.equipment_id AND a.start_ts = b.start_ts AND a.end_ts = b.end_ts
"""


def production_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.production_report(t.telemetry, t.equipment)


PRODUCTION_REPORT_SQL = f"""
WITH r AS (SELECT CAST("timestamp" AS DATE) AS day, CAST(date_trunc('month', "timestamp") AS DATE) AS month, t.equipment_id,
                  lower(trim(e.area)) AS area, {_TPH} AS tph, {_KW} AS kw, coalesce(status = 1, false) AS running
           FROM telemetry t LEFT JOIN equipment e ON t.equipment_id = e.equipment_id),
g AS (SELECT grouping(day) AS by_month, grouping(area) AS no_area, grouping(equipment_id) AS no_machine, day, month, area, equipment_id,
             count(*) AS readings, sum(CAST(running AS INTEGER)) AS running, sum(tph) * 5 / 60 AS tons, sum(kw) * 5 / 60 AS kwh
      FROM r GROUP BY GROUPING SETS ((day, area, equipment_id), (day, area), (day), (month, area, equipment_id), (month, area), (month))),
m AS (SELECT day AS start, false AS monthly, area, count(DISTINCT equipment_id) AS n, false AS plant FROM r GROUP BY day, area
      UNION ALL SELECT day, false, NULL, count(DISTINCT equipment_id), true FROM r GROUP BY day
      UNION ALL SELECT month, true, area, count(DISTINCT equipment_id), false FROM r GROUP BY month, area
      UNION ALL SELECT month, true, NULL, count(DISTINCT equipment_id), true FROM r GROUP BY month)
SELECT CASE WHEN no_machine = 0 THEN 'machine' WHEN no_area = 0 THEN 'area' ELSE 'plant' END AS scope,
       CASE WHEN by_month = 1 THEN 'month' ELSE 'day' END AS period, coalesce(g.day, g.month) AS period_start, g.area, equipment_id,
       CASE WHEN no_machine = 0 THEN 1 ELSE m.n END AS machines, readings, 100.0 * running / readings AS utilization_pct,
       tons AS total_tons, kwh AS total_kwh, CASE WHEN tons <> 0 THEN kwh / tons END AS specific_energy_kwhpt
FROM g LEFT JOIN m ON m.start = coalesce(g.day, g.month) AND m.monthly = (by_month = 1) AND m.plant = (no_area = 1)
                  AND m.area IS NOT DISTINCT FROM g.area
"""


def metal_production_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.metal_production_daily(t.telemetry, t.equipment, t.lab_assays)


METAL_PRODUCTION_DAILY_SQL = f"""
WITH a AS (SELECT date AS day, avg(CASE WHEN NOT isnan(moisture_pct) THEN moisture_pct END) AS moisture,
                  avg(CASE WHEN NOT isnan(ore_grade_pct) THEN ore_grade_pct END) AS grade FROM lab_assays GROUP BY 1),
m AS (SELECT k.day, area, total_kwh, total_tons * (1 - moisture) AS dry_tons, total_tons * (1 - moisture) * grade / 100 AS metal_tons
      FROM ({AREA_DAILY_KPIS_SQL}) k LEFT JOIN a ON a.day = k.day)
SELECT *, CASE WHEN metal_tons <> 0 THEN total_kwh / metal_tons END AS kwh_per_metal_ton FROM m
"""


def peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.peak_demand(t.telemetry, t.equipment)


PEAK_DEMAND_SQL = """
WITH m AS (SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") AS interval_start, equipment_id, avg(power_kw) AS machine_kw
           FROM telemetry WHERE power_kw BETWEEN 0 AND 5000 AND equipment_id IN (SELECT equipment_id FROM equipment) GROUP BY 1, 2),
p AS (SELECT *, sum(machine_kw) OVER (PARTITION BY interval_start) AS plant_kw FROM m),
r AS (SELECT *, rank() OVER (PARTITION BY CAST(interval_start AS DATE) ORDER BY round(plant_kw, 6) DESC, interval_start) AS place FROM p)
SELECT CAST(interval_start AS DATE) AS day, equipment_id, interval_start, plant_kw, machine_kw,
       CASE WHEN plant_kw <> 0 THEN 100 * machine_kw / plant_kw END AS share_pct
FROM r WHERE place = 1
"""


def write_machine_day_mart(spark: SparkSession, tables_dir: str, table: str) -> None:
    """Write the dashboards' fact table, laid out by day, in place of an earlier one."""
    t = Tables(spark, tables_dir)
    mart = production.machine_day_mart(t.telemetry, t.equipment, t.downtime, t.power_prices, t.lab_assays)
    (mart.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(table))


def machine_day_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = scratch_dir(spark, "machine-day-mart")
    write_machine_day_mart(spark, tables_dir, table)
    stored = spark.read.parquet(table)
    return stored.select("day", *[c for c in stored.columns if c != "day"])


MACHINE_DAY_MART_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
           FROM telemetry),
r AS (SELECT CAST("timestamp" AS DATE) AS day, equipment_id, count(*) AS readings, 100.0 * count(*) FILTER (WHERE status = 1) / count(*) AS util
      FROM telemetry GROUP BY 1, 2),
o AS (SELECT d.day, u.equipment_id,
             sum(epoch_us(least(period_end, d.day + INTERVAL 1 DAY)) - epoch_us(greatest(period_start, CAST(d.day AS TIMESTAMP)))) / 6e7 AS minutes
      FROM d JOIN ({DOWNTIME_INTERVAL_UNION_SQL}) u ON u.period_start < d.day + INTERVAL 1 DAY AND u.period_end > d.day GROUP BY 1, 2),
a AS (SELECT date AS day, avg(CASE WHEN NOT isnan(bond_work_index_kwhpt) THEN bond_work_index_kwhpt END) AS bond,
             avg(CASE WHEN NOT isnan(ore_grade_pct) THEN ore_grade_pct END) AS grade FROM lab_assays GROUP BY 1)
SELECT d.day, e.equipment_id, lower(trim(e.area)) AS area, coalesce(readings, 0) AS readings, util AS utilization_pct, s.total_tons, s.total_kwh,
       s.specific_energy_kwhpt, c.energy_cost_usd, coalesce(minutes, 0) AS outage_min, bond AS bond_work_index_kwhpt, grade AS ore_grade_pct
FROM equipment e CROSS JOIN d
LEFT JOIN r ON r.day = d.day AND r.equipment_id = e.equipment_id
LEFT JOIN ({DAILY_SUMMARY_SQL}) s ON s.day = d.day AND s.equipment_id = e.equipment_id
LEFT JOIN ({DAILY_ENERGY_COST_SQL}) c ON c.day = d.day AND c.equipment_id = e.equipment_id
LEFT JOIN o ON o.day = d.day AND o.equipment_id = e.equipment_id LEFT JOIN a ON a.day = d.day
"""


def load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.load_changes(Tables(spark, tables_dir).telemetry)


LOAD_CHANGES_SQL = """
WITH v AS (SELECT equipment_id, "timestamp" AS ts, ingested_at,
                  list_sort(list(DISTINCT (area, throughput_tph, power_kw, temperature_c, pressure_kpa, status)::VARCHAR)) AS content
           FROM telemetry GROUP BY 1, 2, 3),
l AS (SELECT equipment_id, ts, CAST(ingested_at AS DATE) AS load_date, arg_max(content, ingested_at) AS content FROM v GROUP BY 1, 2, 3),
b AS (SELECT *, lag(content) OVER (PARTITION BY equipment_id, ts ORDER BY load_date) AS before FROM l)
SELECT load_date, CAST(ts AS DATE) AS day, equipment_id, count(*) FILTER (WHERE before IS NULL) AS added,
       count(*) FILTER (WHERE before <> content) AS changed, count(*) FILTER (WHERE before = content) AS unchanged
FROM b GROUP BY 1, 2, 3
"""
