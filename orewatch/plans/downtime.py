"""Stoppage-log jobs, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import downtime as dt
from orewatch.sources.tables import Tables

NORMALIZED_REASON = "lower(regexp_replace(trim(split_part(reason, ' - ', 1)), '\\s+', ' ', 'g'))"


def downtime_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_events_by_day(Tables(spark, tables_dir).downtime)


DOWNTIME_EVENTS_BY_DAY_SQL = """
SELECT CAST(start_ts AS DATE) AS day, equipment_id, start_ts, end_ts, duration_min, reason FROM downtime
"""


def daily_downtime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.daily_downtime_summary(Tables(spark, tables_dir).downtime)


DAILY_DOWNTIME_SUMMARY_SQL = """
SELECT CAST(start_ts AS DATE) AS day, equipment_id, count(*) AS events,
       coalesce(sum(duration_min), 0) AS total_downtime_min
FROM downtime WHERE equipment_id IS NOT NULL GROUP BY 1, 2
"""


def downtime_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_rollup(Tables(spark, tables_dir).downtime)


DOWNTIME_ROLLUP_SQL = """
SELECT CAST(start_ts AS DATE) AS day, equipment_id, count(*) AS events, sum(duration_min) AS total_downtime_min
FROM downtime GROUP BY 1, 2
"""


def downtime_duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_duration_mismatch(Tables(spark, tables_dir).downtime)


DOWNTIME_DURATION_MISMATCH_SQL = """
WITH c AS (SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS computed_min FROM downtime),
i AS (SELECT *, CASE WHEN end_ts < start_ts THEN 'end_before_start'
                     WHEN duration_min < 0 THEN 'negative_duration'
                     WHEN abs(duration_min - computed_min) > 1 THEN 'mismatch' END AS issue FROM c)
SELECT equipment_id, start_ts, end_ts, duration_min, reason, computed_min, issue FROM i WHERE issue IS NOT NULL
"""


def downtime_reason_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_reason_pareto(Tables(spark, tables_dir).downtime)


DOWNTIME_REASON_PARETO_SQL = f"""
WITH g AS (SELECT {NORMALIZED_REASON} AS reason_key, count(*) AS events, coalesce(sum(duration_min), 0) AS total_min
           FROM downtime GROUP BY 1)
SELECT reason_key, events, total_min,
       CASE WHEN sum(total_min) OVER () = 0 THEN NULL ELSE 100.0 * total_min / sum(total_min) OVER () END AS share_pct,
       CAST(row_number() OVER (ORDER BY total_min DESC, reason_key ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""


def mtbf_mttr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.mtbf_mttr(Tables(spark, tables_dir).downtime)


MTBF_MTTR_SQL = f"""
WITH b AS (SELECT * FROM downtime WHERE equipment_id IS NOT NULL AND {NORMALIZED_REASON} = 'breakdown'),
s AS (SELECT equipment_id, start_ts, lag(start_ts) OVER (PARTITION BY equipment_id ORDER BY start_ts) AS prev
      FROM (SELECT DISTINCT equipment_id, start_ts FROM b)),
g AS (SELECT equipment_id, count(*) AS failures,
             avg((epoch_us(start_ts) - epoch_us(prev)) / 3600000000.0) AS mtbf_hours FROM s GROUP BY 1)
SELECT g.equipment_id, g.failures, g.mtbf_hours, r.mttr_min
FROM g JOIN (SELECT equipment_id, avg(duration_min) AS mttr_min FROM b GROUP BY 1) r
  ON g.equipment_id = r.equipment_id
"""

_VALID = """
v AS (SELECT * FROM downtime WHERE equipment_id IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts)"""


def downtime_interval_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_interval_union(Tables(spark, tables_dir).downtime)


def _chains(slack_minutes: int) -> str:
    return f"""
c AS (SELECT *, max(end_ts) OVER (PARTITION BY equipment_id ORDER BY start_ts, end_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
k AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end + INTERVAL {slack_minutes} MINUTE
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY equipment_id ORDER BY start_ts, end_ts
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM c)"""


DOWNTIME_INTERVAL_UNION_SQL = f"""
WITH {_VALID}, {_chains(0)}
SELECT equipment_id, min(start_ts) AS period_start, max(end_ts) AS period_end, count(*) AS reports,
       (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60000000.0 AS minutes
FROM k GROUP BY equipment_id, chain
"""


def downtime_incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_incident_groups(Tables(spark, tables_dir).downtime)


DOWNTIME_INCIDENT_GROUPS_SQL = f"""
WITH {_VALID}, {_chains(10)}
SELECT equipment_id, min(start_ts) AS incident_start, max(end_ts) AS incident_end, count(*) AS reports,
       count(DISTINCT {NORMALIZED_REASON}) AS reasons
FROM k GROUP BY equipment_id, chain
"""


def downtime_minutes_by_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt.downtime_minutes_by_calendar_day(Tables(spark, tables_dir).downtime)


DOWNTIME_MINUTES_BY_CALENDAR_DAY_SQL = f"""
WITH {_VALID},
days AS (SELECT DISTINCT CAST(d AS DATE) AS day
         FROM (SELECT unnest(generate_series(CAST(min(start_ts) AS DATE), CAST(max(end_ts) AS DATE),
                                             INTERVAL 1 DAY)) AS d FROM v)),
p AS (SELECT days.day, v.equipment_id,
             (epoch_us(least(v.end_ts, CAST(days.day + 1 AS TIMESTAMP)))
              - epoch_us(greatest(v.start_ts, CAST(days.day AS TIMESTAMP)))) / 60000000.0 AS m
      FROM v JOIN days ON v.start_ts < CAST(days.day + 1 AS TIMESTAMP) AND v.end_ts > CAST(days.day AS TIMESTAMP))
SELECT day, equipment_id, sum(m) AS downtime_min FROM p GROUP BY 1, 2 HAVING sum(m) > 0
"""


def telemetry_during_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dt.telemetry_during_downtime(t.telemetry, t.downtime)


TELEMETRY_DURING_DOWNTIME_SQL = f"""
WITH {_VALID}
SELECT t."timestamp", t.equipment_id, t.throughput_tph, v.start_ts, v.end_ts, v.reason
FROM telemetry t JOIN v ON t.equipment_id = v.equipment_id AND v.start_ts <= t."timestamp" AND t."timestamp" < v.end_ts
WHERE t.status = 1
"""


def machine_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dt.machine_availability(t.telemetry, t.downtime)


MACHINE_AVAILABILITY_SQL = f"""
WITH {_VALID}, {_chains(0)},
periods AS (SELECT equipment_id, min(start_ts) AS s, max(end_ts) AS e FROM k GROUP BY equipment_id, chain),
days AS (SELECT DISTINCT CAST(d AS DATE) AS day
         FROM (SELECT unnest(generate_series(CAST(min(s) AS DATE), CAST(max(e) AS DATE), INTERVAL 1 DAY)) AS d
               FROM periods)),
o AS (SELECT days.day, p.equipment_id,
             sum((epoch_us(least(p.e, CAST(days.day + 1 AS TIMESTAMP)))
                  - epoch_us(greatest(p.s, CAST(days.day AS TIMESTAMP)))) / 60000000.0) AS mins
      FROM periods p JOIN days ON p.s < CAST(days.day + 1 AS TIMESTAMP) AND p.e > CAST(days.day AS TIMESTAMP)
      GROUP BY 1, 2),
u AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day, equipment_id FROM telemetry)
SELECT coalesce(u.day, o.day) AS day, coalesce(u.equipment_id, o.equipment_id) AS equipment_id,
       coalesce(o.mins, 0) AS outage_min, (1440 - least(coalesce(o.mins, 0), 1440)) * 100.0 / 1440 AS availability_pct
FROM u FULL OUTER JOIN o ON u.day = o.day AND u.equipment_id = o.equipment_id
"""
