"""Load, export and SQL jobs: each writes under a fresh folder and returns what it reads back.

The folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orewatch.operators import kpis, quality
from orewatch.plans import refresh, reports, warehouse
from orewatch.schemas import TELEMETRY
from orewatch.session import scratch_dir
from orewatch.sources import feeds
from orewatch.sources.tables import Tables, read_table


def _feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def parse_telemetry_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_telemetry_feed(_feed_lines(spark, tables_dir))


def parse_downtime_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_downtime_feed(_feed_lines(spark, tables_dir))


def parse_equipment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_equipment_feed(_feed_lines(spark, tables_dir))


def parse_targets_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_targets_feed(_feed_lines(spark, tables_dir))


def parse_assay_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_assay_feed(_feed_lines(spark, tables_dir))


def parse_price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parse_price_feed(_feed_lines(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_rejects(_feed_lines(spark, tables_dir))


def feed_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the values of all feed columns, unknown ones under their own names too, and describe each file's columns."""
    lines = _feed_lines(spark, tables_dir)
    table = scratch_dir(spark, "feed-cells")
    feeds.feed_cells(lines).write.partitionBy("declared").parquet(table)
    return feeds.feed_column_drift(lines, spark.read.schema("file_path string, column_name string").parquet(table))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landing batches in turn into a new, empty warehouse; its KPI table afterwards."""
    wh = scratch_dir(spark, "refreshed")
    refresh.load_new_batches(spark, _feed_lines(spark, tables_dir), wh)
    return refresh.current_kpis(spark, wh)


def load_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landing feed into a new warehouse; row counts per table."""
    wh = scratch_dir(spark, "warehouse")
    return warehouse.load_all(spark, _feed_lines(spark, tables_dir), wh)


def load_all_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load twice into one warehouse, as after a restart; the audit log afterwards."""
    wh = scratch_dir(spark, "warehouse")
    lines = _feed_lines(spark, tables_dir)
    warehouse.load_all(spark, lines, wh)
    warehouse.load_all(spark, lines, wh)
    log = warehouse.read_warehouse_table(spark, wh, warehouse.AUDIT_TABLE)
    return log.drop("created_ts")


def audit_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the telemetry findings to a new, empty audit log; the log afterwards."""
    wh = scratch_dir(spark, "warehouse")
    warehouse.init_tables(spark, wh)
    telemetry = Tables(spark, tables_dir).telemetry
    warehouse.append_findings(spark, wh, quality.telemetry_findings(telemetry))
    return warehouse.read_warehouse_table(spark, wh, warehouse.AUDIT_TABLE)


def telemetry_day_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a warehouse with the telemetry table, then replace the days present in the feeds."""
    wh = scratch_dir(spark, "warehouse")
    current = Tables(spark, tables_dir).telemetry.select(*[f.name for f in TELEMETRY.fields])
    warehouse.overwrite_table(current, wh, warehouse.TELEMETRY_TABLE)
    parsed = feeds.parse_telemetry_feed(_feed_lines(spark, tables_dir))
    return warehouse.overwrite_telemetry_days(spark, parsed, wh)


def telemetry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge telemetry into a keyed table batch by batch in arrival order; latest version wins."""
    wh = scratch_dir(spark, "warehouse")
    telemetry = Tables(spark, tables_dir).telemetry
    for _, batch in warehouse.ingest_batches(telemetry):
        warehouse.merge_latest(spark, batch, wh)
    return warehouse.read_upserted(spark, wh)


def daily_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily summary as per-day CSV folders and read the files back."""
    out = scratch_dir(spark, "daily-summary")
    reports.export_daily_summary(kpis.daily_summary(Tables(spark, tables_dir).telemetry), out)
    return reports.read_daily_summary_export(spark, out)


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rolling-energy series of registered machines and the summary export; the series."""
    t = Tables(spark, tables_dir)
    series_dir = scratch_dir(spark, "series")
    export_dir = scratch_dir(spark, "daily-summary")
    reports.daily_report(t.telemetry, t.equipment, series_dir, export_dir)
    return reports.read_series(spark, series_dir)


def run_sql(spark: SparkSession, tables_dir: str, text: str, args=None) -> DataFrame:
    """Run SQL with named (``:name``, dict) or positional (``?``, list) parameters over the tables."""
    Tables(spark, tables_dir).register_views()
    return spark.sql(text, args=args)


# A parameterized report over the loaded tables: per day and area, running readings and mean throughput.
AREA_RUNNING_SQL = """
SELECT CAST(t.timestamp AS DATE) AS day, lower(trim(e.area)) AS area,
       count(*) AS readings, count_if(t.status = :running) AS running_readings,
       avg(CASE WHEN t.status = :running THEN nanvl(t.throughput_tph, NULL) END) AS running_avg_tph
FROM telemetry t JOIN equipment e ON t.equipment_id = e.equipment_id
GROUP BY 1, 2
"""


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User SQL with parameters over the tables: the per-area running report."""
    return run_sql(spark, tables_dir, AREA_RUNNING_SQL, {"running": 1})


def _series_sql() -> str:
    from orewatch.plans.sequences import ROLLING_SPECIFIC_ENERGY_SQL
    return ROLLING_SPECIFIC_ENERGY_SQL


def _summary_sql() -> str:
    from orewatch.plans.kpis import DAILY_SUMMARY_SQL
    return DAILY_SUMMARY_SQL


DAILY_REPORT_SQL = f"""
WITH s AS ({_series_sql()})
SELECT * FROM s WHERE equipment_id IN (SELECT equipment_id FROM equipment)
"""

DAILY_SUMMARY_EXPORT_SQL = _summary_sql()
