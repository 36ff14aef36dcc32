"""Data-quality jobs over the plant tables, with reference SQL where the result is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import quality
from orewatch.schemas import TELEMETRY_KEY
from orewatch.sources.tables import Tables


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(Tables(spark, tables_dir).telemetry, TELEMETRY_KEY)


DUPLICATE_KEYS_SQL = """
SELECT "timestamp", equipment_id FROM telemetry GROUP BY "timestamp", equipment_id HAVING count(*) > 1
"""


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.range_violations(Tables(spark, tables_dir).telemetry)


# Default range rules: column, low, high (inclusive).
_RULES = """
rules(_col, _lo, _hi) AS (VALUES ('throughput_tph', 0.0, 1000.0), ('power_kw', 0.0, 5000.0),
                                 ('temperature_c', -10.0, 120.0), ('pressure_kpa', 0.0, 500.0), ('status', 0.0, 1.0))"""

RANGE_VIOLATIONS_SQL = f"""
WITH {_RULES},
cells AS (
  SELECT t.*, r._col, CAST(r._lo AS DOUBLE) AS _lo, CAST(r._hi AS DOUBLE) AS _hi,
         CASE r._col WHEN 'throughput_tph' THEN t.throughput_tph WHEN 'power_kw' THEN t.power_kw
                     WHEN 'temperature_c' THEN t.temperature_c WHEN 'pressure_kpa' THEN t.pressure_kpa
                     ELSE CAST(t.status AS DOUBLE) END AS _v
  FROM telemetry t, rules r)
SELECT "timestamp", equipment_id, area, throughput_tph, power_kw, temperature_c, pressure_kpa, status, ingested_at,
       _col, _lo, _hi
FROM cells WHERE _v IS NOT NULL AND NOT isnan(_v) AND (_v < _lo OR _v > _hi)
"""


def duplicate_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_findings(Tables(spark, tables_dir).telemetry)


DUPLICATE_FINDINGS_SQL = """
SELECT 'fact_telemetry' AS table_name,
       CAST("timestamp" AS VARCHAR) || '|' || coalesce(equipment_id, '<null>') AS record_key,
       'duplicate_key' AS check_name, 'FAIL' AS check_result, 'HIGH' AS severity
FROM telemetry GROUP BY "timestamp", equipment_id HAVING count(*) > 1
"""


def range_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.range_findings(Tables(spark, tables_dir).telemetry)


RANGE_FINDINGS_SQL = f"""
WITH v AS ({RANGE_VIOLATIONS_SQL})
SELECT DISTINCT 'fact_telemetry' AS table_name,
       CAST("timestamp" AS VARCHAR) || '|' || coalesce(equipment_id, '<null>') AS record_key,
       'out_of_range' AS check_name, 'FAIL' AS check_result, 'MEDIUM' AS severity
FROM v
"""


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.constraint_violations(t.equipment, t.telemetry, t.downtime, t.lab_assays, t.power_prices,
                                         t.equipment_targets)


CONSTRAINT_VIOLATIONS_SQL = """
WITH f AS (
  SELECT 'equipment' AS t, coalesce(equipment_id, '<null>') AS k, 'duplicate_key' AS c, 'HIGH' AS s
  FROM equipment GROUP BY equipment_id HAVING count(*) > 1
  UNION ALL
  SELECT 'telemetry', coalesce(CAST("timestamp" AS VARCHAR), '<null>') || '|' || coalesce(equipment_id, '<null>'),
         'duplicate_key', 'HIGH'
  FROM telemetry GROUP BY "timestamp", equipment_id HAVING count(*) > 1
  UNION ALL
  SELECT 'lab_assays', coalesce(CAST(date AS VARCHAR), '<null>'), 'duplicate_key', 'HIGH'
  FROM lab_assays GROUP BY date HAVING count(*) > 1
  UNION ALL
  SELECT 'power_prices', coalesce(CAST(date AS VARCHAR), '<null>'), 'duplicate_key', 'HIGH'
  FROM power_prices GROUP BY date HAVING count(*) > 1
  UNION ALL
  SELECT 'equipment_targets', coalesce(equipment_id, '<null>'), 'duplicate_key', 'HIGH'
  FROM equipment_targets GROUP BY equipment_id HAVING count(*) > 1
  UNION ALL
  SELECT 'equipment', coalesce(equipment_id, '<null>'), 'not_null', 'MEDIUM' FROM equipment WHERE area IS NULL
  UNION ALL
  SELECT 'telemetry', coalesce(CAST("timestamp" AS VARCHAR), '<null>') || '|' || coalesce(equipment_id, '<null>'),
         'not_null', 'MEDIUM'
  FROM telemetry WHERE "timestamp" IS NULL OR equipment_id IS NULL OR area IS NULL
  UNION ALL
  SELECT 'downtime', coalesce(equipment_id, '<null>') || '|' || coalesce(CAST(start_ts AS VARCHAR), '<null>'),
         'not_null', 'MEDIUM'
  FROM downtime WHERE equipment_id IS NULL OR start_ts IS NULL OR end_ts IS NULL
  UNION ALL
  SELECT 'telemetry', coalesce(CAST("timestamp" AS VARCHAR), '<null>') || '|' || equipment_id, 'foreign_key', 'MEDIUM'
  FROM telemetry WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment)
  UNION ALL
  SELECT 'downtime', equipment_id || '|' || coalesce(CAST(start_ts AS VARCHAR), '<null>'), 'foreign_key', 'MEDIUM'
  FROM downtime WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment)
  UNION ALL
  SELECT 'equipment_targets', equipment_id, 'foreign_key', 'MEDIUM'
  FROM equipment_targets WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment))
SELECT DISTINCT t AS table_name, k AS record_key, c AS check_name, 'FAIL' AS check_result, s AS severity FROM f
"""


def unregistered_equipment_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unregistered_equipment_readings(t.telemetry, t.equipment)


UNREGISTERED_EQUIPMENT_READINGS_SQL = """
SELECT equipment_id, count(*) AS readings, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM telemetry WHERE equipment_id NOT IN (SELECT equipment_id FROM equipment) GROUP BY equipment_id
"""


def area_mismatch_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.area_mismatch_readings(t.telemetry, t.equipment)


AREA_MISMATCH_READINGS_SQL = """
SELECT t.equipment_id, t.area AS reported_area, e.area AS registered_area, count(*) AS readings
FROM telemetry t JOIN equipment e ON t.equipment_id = e.equipment_id
WHERE t.area IS NOT NULL AND lower(trim(t.area)) <> lower(trim(e.area))
GROUP BY 1, 2, 3
"""


def id_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.id_near_misses(t.telemetry, t.downtime, t.equipment)


ID_NEAR_MISSES_SQL = """
WITH raw AS (
  SELECT 'telemetry' AS source_table, equipment_id AS raw_id, count(*) AS rows FROM telemetry
  WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment) GROUP BY 2
  UNION ALL
  SELECT 'downtime', equipment_id, count(*) FROM downtime
  WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment) GROUP BY 2)
SELECT r.source_table, r.raw_id, e.equipment_id AS registered_id, r.rows
FROM raw r JOIN equipment e ON lower(trim(r.raw_id)) = lower(trim(e.equipment_id))
"""


def target_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.target_conflicts(t.equipment_targets, t.equipment)


TARGET_CONFLICTS_SQL = """
SELECT equipment_id, count(*) AS rows,
       count(DISTINCT {'u': target_utilization_pct, 'e': max_specific_energy_kwhpt, 't': min_throughput_tph})
         AS versions,
       equipment_id IN (SELECT equipment_id FROM equipment) AS registered
FROM equipment_targets GROUP BY equipment_id HAVING count(*) >= 2
"""


def duplicate_reading_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_reading_conflicts(Tables(spark, tables_dir).telemetry)


DUPLICATE_READING_CONFLICTS_SQL = """
SELECT "timestamp", equipment_id, count(*) AS copies,
       count(DISTINCT {'a': area, 't': throughput_tph, 'p': power_kw, 'c': temperature_c, 'k': pressure_kpa,
                       's': status}) AS versions
FROM telemetry GROUP BY "timestamp", equipment_id HAVING count(*) > 1
"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(Tables(spark, tables_dir).telemetry)


def _profile_sql() -> str:
    doubles = {"throughput_tph", "power_kw", "temperature_c", "pressure_kpa"}
    parts = []
    for c in quality.TELEMETRY_PROFILE_COLUMNS:
        nans = f'count(*) FILTER (WHERE isnan("{c}"))' if c in doubles else "CAST(0 AS BIGINT)"
        parts.append(
            f"""SELECT CAST("timestamp" AS DATE) AS day, '{c}' AS column_name, count(*) AS rows,
                       count(*) FILTER (WHERE "{c}" IS NULL) AS nulls, {nans} AS nans
                FROM telemetry GROUP BY 1""")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_completeness(Tables(spark, tables_dir).telemetry)


DAILY_COMPLETENESS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, equipment_id, count(*) AS readings,
       count(DISTINCT (hour("timestamp") * 60 + minute("timestamp")) // 5) AS filled_slots,
       100.0 * count(DISTINCT (hour("timestamp") * 60 + minute("timestamp")) // 5) / 288 AS completeness_pct
FROM telemetry GROUP BY 1, 2
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(Tables(spark, tables_dir).telemetry)


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT CAST("timestamp" AS DATE) AS day, equipment_id,
                  (epoch_us(ingested_at) - epoch_us("timestamp")) / 60000000.0 AS delay
           FROM telemetry)
SELECT day, equipment_id, count(*) AS late_readings, max(delay) AS max_delay_min
FROM d WHERE delay > 60 GROUP BY 1, 2
"""


def available_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.available_days(Tables(spark, tables_dir).telemetry)


AVAILABLE_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM telemetry)
SELECT day, day = (SELECT max(day) FROM d) AS is_latest FROM d
"""


def equipment_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.equipment_list(Tables(spark, tables_dir).equipment)


EQUIPMENT_LIST_SQL = "SELECT equipment_id, area FROM equipment"


def equipment_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.equipment_timeseries(Tables(spark, tables_dir).telemetry)


EQUIPMENT_TIMESERIES_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, "timestamp", equipment_id, throughput_tph, power_kw, status FROM telemetry
"""
