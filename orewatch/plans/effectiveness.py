"""Overall equipment effectiveness over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import effectiveness
from orewatch.plans.downtime import MACHINE_AVAILABILITY_SQL
from orewatch.plans.kpis import NAMEPLATE_CAPACITY_FACTOR_SQL
from orewatch.sources.tables import Tables, read_table


def oee_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return effectiveness.oee_daily(t.telemetry, t.downtime, t.equipment, read_table(spark, tables_dir, "product_samples"))


OEE_DAILY_SQL = f"""
SELECT p.day, p.equipment_id, a.availability_pct, p.capacity_factor_pct AS performance_pct, q.quality_pct,
       a.availability_pct * p.capacity_factor_pct * q.quality_pct / 10000 AS oee_pct
FROM ({NAMEPLATE_CAPACITY_FACTOR_SQL}) p
LEFT JOIN ({MACHINE_AVAILABILITY_SQL}) a ON a.day = p.day AND a.equipment_id = p.equipment_id
LEFT JOIN (SELECT CAST(sampled_at AS DATE) AS day, equipment_id, 100 * sum(on_spec_kg) / sum(sample_kg) AS quality_pct
           FROM product_samples
           WHERE sample_kg > 0 AND NOT isnan(sample_kg) AND NOT isnan(on_spec_kg) AND on_spec_kg BETWEEN 0 AND sample_kg
           GROUP BY 1, 2) q ON q.day = p.day AND q.equipment_id = p.equipment_id
"""
