"""Scheduled loading of landing batches, with KPIs kept current.

Every batch writes only folders of its own: its readings and targets, one row per key, its
quarantined rows, its findings, and the KPIs it changed. The current tables are views over
these folders in which the latest row of a key counts. A batch is done once it is listed in
``loads``, the last thing written. A stopped run can therefore start again anywhere: a batch that isn't
listed writes its folders anew, and none of another batch's rows is ever at risk.

Waiting batches are loaded in passes, in order. The first pass takes one batch and each further one twice as
many, so even thousands of batches need few passes, and a stop loses about half of the work at most.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orewatch.functions import day_of
from orewatch.operators import kpis, quality
from orewatch.plans.warehouse import table_location
from orewatch.schemas import TARGETS, TELEMETRY, TELEMETRY_KEY
from orewatch.session import path_exists
from orewatch.sources import feeds

BATCH = T.StructField("batch", T.StringType())
DAY = T.StructField("day", T.DateType())
READINGS = T.StructType([*TELEMETRY.fields, DAY, BATCH])
BATCH_TARGETS = T.StructType([*TARGETS.fields, BATCH])
LOADS = T.StructType([T.StructField("load", T.LongType()), BATCH])

THRESHOLDS = ["min_throughput_tph", "max_specific_energy_kwhpt"]
MEASURES = ["utilization_pct", "total_tonnage_t", "total_energy_kwh", "specific_energy_kwhpt", "avg_throughput_tph"]
FLAGS = ["meets_min_throughput", "meets_max_specific_energy"]
KPI_COLUMNS = ["day", "equipment_id", *THRESHOLDS, *MEASURES, *FLAGS]
KPIS = T.StructType([DAY, T.StructField("equipment_id", T.StringType()),
                     *[T.StructField(c, T.DoubleType()) for c in THRESHOLDS + MEASURES],
                     *[T.StructField(c, T.BooleanType()) for c in FLAGS], T.StructField("load", T.LongType())])


def _stored(spark: SparkSession, warehouse: str, table: str, schema: T.StructType) -> DataFrame:
    path = table_location(warehouse, table)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write(rows: DataFrame, warehouse: str, table: str, *partitions: str) -> None:
    """Write partitions of one batch, replacing what an unfinished run left in them."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
     .parquet(table_location(warehouse, table)))


def latest(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The row with the largest ``version`` of each key, whole, NULLs included."""
    others = [c for c in rows.columns if c not in keys and c != version]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("_newest"))
    return newest.select(*keys, "_newest.*")


def current_readings(spark: SparkSession, warehouse: str, days: list | None = None) -> DataFrame:
    """The merged readings, of all days or of some."""
    stored = _stored(spark, warehouse, "readings", READINGS)
    return latest(stored if days is None else stored.where(F.col("day").isin(days)), TELEMETRY_KEY, "batch")


def current_targets(spark: SparkSession, warehouse: str) -> DataFrame:
    return latest(_stored(spark, warehouse, "targets", BATCH_TARGETS), ["equipment_id"], "batch")


def current_kpis(spark: SparkSession, warehouse: str) -> DataFrame:
    """The KPI table as the last finished load left it."""
    done = _stored(spark, warehouse, "loads", LOADS).select("load").distinct()
    rows = _stored(spark, warehouse, "kpis", KPIS).join(done, "load", "left_semi")
    return latest(rows, ["day", "equipment_id"], "load").select(*KPI_COLUMNS)


def refreshed_kpis(spark: SparkSession, warehouse: str, batches: list[str]) -> DataFrame:
    """KPIs of the machine-days that have readings in the batches, or whose machine has a target in them."""
    machine_days = ["day", "equipment_id"]
    touched = _stored(spark, warehouse, "readings", READINGS).where(F.col("batch").isin(batches)).select(*machine_days).distinct()
    days = [row["day"] for row in touched.select("day").distinct().collect()]
    readings = current_readings(spark, warehouse, days).join(touched, machine_days, "left_semi")
    retargeted = _stored(spark, warehouse, "targets", BATCH_TARGETS).where(F.col("batch").isin(batches)).select("equipment_id")
    unread = (current_kpis(spark, warehouse).join(retargeted, "equipment_id", "left_semi")
              .join(touched, machine_days, "left_anti"))
    measures = kpis.machine_day_kpis(readings).unionByName(unread.select(*machine_days, *MEASURES))
    targets = current_targets(spark, warehouse).select("equipment_id", *THRESHOLDS)
    return kpis.with_target_flags(measures.join(targets, "equipment_id", "left")).select(*KPI_COLUMNS)


def batch_of(path: str) -> Column:
    """The folder of a landing file; files delivered together share it."""
    return F.regexp_extract(path, "^(.*)/", 1)


def load_batches(spark: SparkSession, feed_lines: DataFrame, warehouse: str, batches: list[str], load: int) -> None:
    """Load the files of some batches in one pass; doing it again changes nothing.

    Rows are merged and checked within their batch, and stored under it, as if the batches came one by one.
    """
    lines = feed_lines.where(batch_of("file_path").isin(batches))
    # Each parsed feed serves several tables, whose writes don't depend on each other.
    readings, targets = [parse(lines).withColumn("batch", batch_of("file_path")).persist()
                         for parse in (feeds.parse_telemetry_feed, feeds.parse_targets_feed)]
    has_key = F.col("timestamp").isNotNull() & F.col("equipment_id").isNotNull()
    complete = readings.where(has_key)
    duplicates, out_of_range = quality.telemetry_findings(complete, ["batch"])
    merged = latest(complete.drop("file_path"), [*TELEMETRY_KEY, "batch"], "line_no").withColumn("day", day_of("timestamp"))
    merged_targets = latest(targets.where("equipment_id IS NOT NULL").drop("file_path"), ["equipment_id", "batch"], "line_no")
    outputs = [(merged, "readings", "day", "batch"), (merged_targets, "targets", "batch"),
               (duplicates.unionByName(out_of_range), "findings", "batch"),
               (readings.where(~has_key), "quarantined_readings", "batch"),
               (targets.where("equipment_id IS NULL"), "quarantined_targets", "batch")]
    try:
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            for done in [pool.submit(_write, rows.hint("rebalance", *table[1:]), warehouse, *table) for rows, *table in outputs]:
                done.result()
    finally:
        readings.unpersist()
        targets.unpersist()
    _write(refreshed_kpis(spark, warehouse, batches).withColumn("load", F.lit(load).cast("long")), warehouse, "kpis", "load")
    # One file, so that the batches of a pass are listed together or not at all.
    (spark.createDataFrame([(load, batch) for batch in batches], LOADS).coalesce(1)
     .write.mode("append").parquet(table_location(warehouse, "loads")))


def load_new_batches(spark: SparkSession, feed_lines: DataFrame, warehouse: str) -> list[str]:
    """Load every batch that isn't loaded yet, in ascending order of its folder; returns these batches.

    The batch names, one per delivery, are all that the driver holds.
    """
    done = {row["batch"]: row["load"] for row in _stored(spark, warehouse, "loads", LOADS).collect()}
    pending = sorted({row["batch"] for row in feed_lines.select(batch_of("file_path").alias("batch")).distinct().collect()} - set(done))
    load, start, size = max(done.values(), default=0), 0, 1
    while start < len(pending):
        batches = pending[start:start + size]
        # A load's number counts the batches so far, so another division into passes never mixes up KPIs.
        load += len(batches)
        load_batches(spark, feed_lines, warehouse, batches, load)
        start, size = start + size, 2 * size
    return pending
