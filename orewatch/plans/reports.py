"""Report writers: the per-day summary CSV export and the batch rolling-energy report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orewatch.operators import kpis, sequences
from orewatch.session import path_exists, written

EXPORT_COLUMNS = ["equipment_id", "avg_tph", "total_tons", "total_kwh", "specific_energy_kwhpt"]
EXPORT_SCHEMA = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("avg_tph", T.DoubleType()),
    T.StructField("total_tons", T.DoubleType()),
    T.StructField("total_kwh", T.DoubleType()),
    T.StructField("specific_energy_kwhpt", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def export_daily_summary(summary: DataFrame, out_dir: str) -> None:
    """Write summary rows as headered CSV, one ``day=YYYY-MM-DD`` folder per day.

    Rewriting a day replaces only that day's folder (dynamic partition
    overwrite); days without rows get no folder.  NULL is written as an empty field.
    """
    (summary.select(*EXPORT_COLUMNS, "day")
     .hint("rebalance", "day").sortWithinPartitions("day", "equipment_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("day").csv(out_dir))


def read_daily_summary_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported rows read back, with ``day`` taken from the folder name."""
    df = (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(out_dir))
    return df.select("day", *EXPORT_COLUMNS)


def write_series(series: DataFrame, series_dir: str) -> None:
    """Write a series per machine and day, replacing those already there for the same machine and day.

    Each day is a folder.  In it, the readings of a machine lie together and in time order, so that reading
    one machine skips the others, without a folder for each machine and day.
    """
    spark = series.sparkSession
    if path_exists(spark, series_dir):
        series = written(series, "series")
        stored = read_series(spark, series_dir).join(series.select("day").distinct(), "day", "left_semi")
        others = stored.join(series.select("day", "equipment_id").distinct(), ["day", "equipment_id"], "left_anti")
        # Written apart first, since these rows come from the files that are replaced.
        series = series.unionByName(written(others, "series"))
    (series.hint("rebalance", "day", "equipment_id").sortWithinPartitions("day", "equipment_id", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(series_dir))


def daily_report(telemetry: DataFrame, equipment: DataFrame, series_dir: str, export_dir: str,
                 equipment_ids: list[str] | None = None, day=None) -> None:
    """Batch report: the rolling-energy series of registered (or chosen) machines, plus the export.

    The series is computed for all selected machines and days in one window
    pass; the summary export covers every machine with readings.  With ``day``, only that day's
    folders are written.
    """
    selected = equipment.select("equipment_id")
    if equipment_ids is not None:
        selected = selected.where(selected["equipment_id"].isin(list(equipment_ids)))
    series = sequences.rolling_specific_energy(telemetry.join(selected, "equipment_id", "left_semi"), day=day)
    write_series(series, series_dir)
    export_daily_summary(kpis.daily_summary(telemetry, day=day), export_dir)


SERIES_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("throughput_tph", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("tons", T.DoubleType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("roll_spec_energy_kwhpt", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def read_series(spark: SparkSession, series_dir: str) -> DataFrame:
    df = spark.read.schema(SERIES_SCHEMA).parquet(series_dir)
    return df.select("day", *[f.name for f in SERIES_SCHEMA.fields if f.name != "day"])
