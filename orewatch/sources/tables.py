"""Reading the plant tables from a folder of Parquet tables.

A tables folder holds one Parquet table per name (``telemetry.parquet`` or a
directory ``telemetry``).  Reads are lazy: Catalyst prunes columns and pushes
filters into the scan of whatever the caller selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PLANT_TABLES = (
    "equipment",
    "equipment_targets",
    "telemetry",
    "downtime",
    "lab_assays",
    "power_prices",
    "feed_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``; ``name.parquet`` if it exists."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    return candidate if os.path.exists(local) else f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one plant table."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the plant tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in PLANT_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def register_views(self, names=PLANT_TABLES) -> None:
        """Expose the tables as temporary views for SQL."""
        for name in names:
            read_table(self.spark, self.tables_dir, name).createOrReplaceTempView(name)
