"""Table schemas, feed names and data-quality rules shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Hours represented by one reading: every row stands for one 5-minute sample,
# whatever the real spacing of the readings.
SAMPLE_MINUTES = 5
SAMPLE_HOURS = SAMPLE_MINUTES / 60.0

# Default inclusive range rules for telemetry: column -> (low, high).
DEFAULT_RANGE_RULES: dict[str, tuple[float, float]] = {
    "throughput_tph": (0.0, 1000.0),
    "power_kw": (0.0, 5000.0),
    "temperature_c": (-10.0, 120.0),
    "pressure_kpa": (0.0, 500.0),
    "status": (0.0, 1.0),
}

# Telemetry key and the value columns compared when judging repeated keys.
TELEMETRY_KEY = ["timestamp", "equipment_id"]
TELEMETRY_VALUES = ["area", "throughput_tph", "power_kw", "temperature_c", "pressure_kpa", "status"]

EQUIPMENT = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("commissioned_date", T.DateType()),
    T.StructField("nameplate_tph", T.IntegerType()),
])

TELEMETRY = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("throughput_tph", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("pressure_kpa", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
])

TELEMETRY_INGESTED = T.StructType(TELEMETRY.fields + [T.StructField("ingested_at", T.TimestampNTZType())])

DOWNTIME = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("duration_min", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])

LAB_ASSAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ore_grade_pct", T.DoubleType()),
    T.StructField("moisture_pct", T.DoubleType()),
    T.StructField("bond_work_index_kwhpt", T.DoubleType()),
])

POWER_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("usd_per_mwh", T.DoubleType()),
])

TARGETS = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("target_utilization_pct", T.DoubleType()),
    T.StructField("max_specific_energy_kwhpt", T.DoubleType()),
    T.StructField("min_throughput_tph", T.DoubleType()),
])

DATA_QUALITY = T.StructType([
    T.StructField("dq_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("check_result", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

FINDING_COLUMNS = ["table_name", "record_key", "check_name", "check_result", "severity"]

# Landing feed file name -> warehouse table name and typed schema.
FEEDS: dict[str, tuple[str, T.StructType]] = {
    "equipment_metadata.csv": ("dim_equipment", EQUIPMENT),
    "telemetry.csv": ("fact_telemetry", TELEMETRY),
    "downtime_events.csv": ("fact_downtime", DOWNTIME),
    "lab_assays.csv": ("fact_lab_assays", LAB_ASSAYS),
    "power_prices.csv": ("fact_power_price", POWER_PRICES),
    "benchmarks.csv": ("benchmarks", TARGETS),
}
