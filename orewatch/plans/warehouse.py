"""The warehouse: Parquet tables under one folder, loaded from the landing feeds.

* Feed tables are replaced on every load; the audit log ``data_quality`` is
  only ever appended to, so a reload logs its findings again with new ids.
* ``fact_telemetry`` is laid out by ``day`` so incremental loads can replace
  single days (dynamic partition overwrite) and day filters prune files.
* Tables are addressed by path; reads always pass the declared schema, so an
  empty table (a folder without data files) still reads with its columns.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orewatch.functions import day_of
from orewatch.operators import quality
from orewatch.schemas import DATA_QUALITY, FEEDS, TELEMETRY, TELEMETRY_KEY
from orewatch.session import path_exists
from orewatch.sources import feeds

AUDIT_TABLE = "data_quality"
TELEMETRY_TABLE = "fact_telemetry"

# Warehouse table -> (feed file, schema).
FEED_TABLES = {table: (feed, schema) for feed, (table, schema) in FEEDS.items()}
TABLE_SCHEMAS = {**{t: s for t, (_, s) in FEED_TABLES.items()}, AUDIT_TABLE: DATA_QUALITY}
PARTITIONED = {TELEMETRY_TABLE: "day"}


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _stored_schema(name: str) -> T.StructType:
    schema = TABLE_SCHEMAS[name]
    if name in PARTITIONED:
        schema = T.StructType(schema.fields + [T.StructField(PARTITIONED[name], T.DateType())])
    return schema


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A warehouse table with its declared columns (partition column last)."""
    path = table_location(warehouse, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], _stored_schema(name))
    return spark.read.schema(_stored_schema(name)).parquet(path)


def init_tables(spark: SparkSession, warehouse: str, names=None) -> None:
    """Create missing tables empty (all of them by default); existing tables are left alone."""
    for name in names or TABLE_SCHEMAS:
        path = table_location(warehouse, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], _stored_schema(name)).write.mode("ignore").parquet(path)


def overwrite_table(df: DataFrame, warehouse: str, name: str) -> None:
    """Replace a whole table with ``df`` (static overwrite, even for a partitioned table)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if name in PARTITIONED:
        col = PARTITIONED[name]
        df = df.withColumn(col, day_of("timestamp")) if col not in df.columns else df
        writer = df.hint("rebalance", col).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.partitionBy(col)
    writer.parquet(table_location(warehouse, name))


def overwrite_days(df: DataFrame, warehouse: str, name: str = TELEMETRY_TABLE) -> None:
    """Replace only the days present in ``df``; every other day of the table stays as it was.

    Rows without a timestamp belong to no day: they are appended and replace nothing.
    """
    col = PARTITIONED[name]
    out = df.withColumn(col, day_of("timestamp")) if col not in df.columns else df
    (out.where(F.col(col).isNotNull()).hint("rebalance", col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(col).parquet(table_location(warehouse, name)))
    out.where(F.col(col).isNull()).write.mode("append").partitionBy(col).parquet(table_location(warehouse, name))


def append_rows(df: DataFrame, warehouse: str, name: str) -> None:
    """Append rows, matching the table's columns by name."""
    cols = [f.name for f in TABLE_SCHEMAS[name].fields]
    df.select(*cols).write.mode("append").parquet(table_location(warehouse, name))


def max_audit_id(spark: SparkSession, warehouse: str) -> int:
    """The largest ``dq_id`` in the audit log, 0 when empty."""
    row = read_warehouse_table(spark, warehouse, AUDIT_TABLE).agg(F.max("dq_id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def _id_buckets(spark: SparkSession) -> int:
    return max(16, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def append_findings(spark: SparkSession, warehouse: str, findings: list[DataFrame]) -> None:
    """Append findings to the audit log with new increasing ids and the load time.

    Ids continue after the log's current maximum, so a single writer never
    reuses one.
    """
    start = max_audit_id(spark, warehouse)
    rows = quality.audit_rows(findings, start_after=start, buckets=_id_buckets(spark))
    append_rows(rows, warehouse, AUDIT_TABLE)


def missing_feeds(feed_lines: DataFrame) -> list[str]:
    """Feed files absent from the landing lines (a small aggregate of file names)."""
    names = feed_lines.select(F.substring_index("file_path", "/", -1).alias("feed")).distinct()
    present = {r["feed"] for r in names.collect()}
    return [feed for feed in FEEDS if feed not in present]


def parsed_feed_tables(feed_lines: DataFrame) -> dict[str, DataFrame]:
    """Warehouse table -> parsed rows of its feed across all batches."""
    out = {}
    for table, (feed, schema) in FEED_TABLES.items():
        parsed = feeds.parse_feed(feed_lines, feed, schema)
        out[table] = parsed.select(*[f.name for f in schema.fields])
    return out


def load_all(spark: SparkSession, feed_lines: DataFrame, warehouse: str) -> DataFrame:
    """Whole load: parse the six feeds, replace their tables, append telemetry findings.

    Checks report and never clean: every parsed row is loaded.  Returns
    ``(table_name, row_count)`` for the seven tables after the load.
    """
    missing = missing_feeds(feed_lines)
    if missing:
        raise FileNotFoundError(f"landing feeds missing: {', '.join(missing)}")
    init_tables(spark, warehouse, [AUDIT_TABLE])
    # The six table writes are independent jobs; submitting them together lets the
    # scheduler run the small feeds beside the large telemetry write.
    parsed = parsed_feed_tables(feed_lines)
    with ThreadPoolExecutor(max_workers=len(parsed)) as pool:
        for done in [pool.submit(overwrite_table, df, warehouse, table) for table, df in parsed.items()]:
            done.result()
    telemetry = read_warehouse_table(spark, warehouse, TELEMETRY_TABLE).drop("day")
    append_findings(spark, warehouse, quality.telemetry_findings(telemetry))
    return table_row_counts(spark, warehouse)


def table_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(table_name, row_count)`` of every warehouse table.

    Counts come from the Parquet footers, so no data pages are read.
    """
    counts = [(name, read_warehouse_table(spark, warehouse, name).count()) for name in TABLE_SCHEMAS]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def overwrite_telemetry_days(spark: SparkSession, parsed: DataFrame, warehouse: str) -> DataFrame:
    """Incremental load: replace each day of ``fact_telemetry`` present in ``parsed``."""
    overwrite_days(parsed.select(*[f.name for f in TELEMETRY.fields]), warehouse)
    return read_warehouse_table(spark, warehouse, TELEMETRY_TABLE).drop("day")


UPSERT_COLUMNS = [f.name for f in TELEMETRY.fields] + ["ingested_at"]


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per telemetry key: the row with the largest ``ingested_at``.

    ``max`` over a struct led by ``ingested_at`` picks the latest version and
    breaks ties on the remaining columns, so the choice is deterministic and
    identical rows collapse to one.
    """
    others = [c for c in UPSERT_COLUMNS if c not in TELEMETRY_KEY and c != "ingested_at"]
    best = F.max(F.struct("ingested_at", *others)).alias("_best")
    g = df.groupBy(*TELEMETRY_KEY).agg(best)
    return g.select(*TELEMETRY_KEY, *[F.col("_best")[c].alias(c) for c in others], F.col("_best.ingested_at"))


def merge_latest(spark: SparkSession, batch: DataFrame, warehouse: str, name: str = "telemetry_latest") -> None:
    """Upsert ``batch`` into a day-partitioned table keyed by (timestamp, equipment_id).

    Only the days the batch touches are read, merged and rewritten.  The merged
    days are checkpointed before the write so the job never reads the files it
    replaces.  Merging the same batch again changes nothing.
    """
    path = table_location(warehouse, name)
    schema = T.StructType(TELEMETRY.fields + [T.StructField("ingested_at", T.TimestampNTZType()),
                                              T.StructField("day", T.DateType())])
    batch = batch.select(*UPSERT_COLUMNS).withColumn("day", day_of("timestamp"))
    days = [r["day"] for r in batch.select("day").distinct().collect()]
    if path_exists(spark, path):
        current = spark.read.schema(schema).parquet(path)
        known = [d for d in days if d is not None]
        current = current.where(F.col("day").isin(known) | (F.col("day").isNull() if None in days else F.lit(False)))
        merged = latest_per_key(current.drop("day").unionByName(batch.drop("day")))
    else:
        merged = latest_per_key(batch.drop("day"))
    merged = merged.withColumn("day", day_of("timestamp")).checkpoint(eager=True)
    (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_upserted(spark: SparkSession, warehouse: str, name: str = "telemetry_latest") -> DataFrame:
    schema = T.StructType(TELEMETRY.fields + [T.StructField("ingested_at", T.TimestampNTZType()),
                                              T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(table_location(warehouse, name)).select(*UPSERT_COLUMNS)


def ingest_batches(telemetry: DataFrame, days_per_batch: int = 7) -> list[tuple[int, DataFrame]]:
    """Telemetry cut into batches of ``days_per_batch`` days of ``ingested_at``, in arrival order."""
    key = F.floor(F.unix_date(F.to_date("ingested_at")) / days_per_batch)
    keys = sorted(r[0] for r in telemetry.select(key.alias("k")).distinct().collect())
    first_day = lambda k: F.lit((dt.date(1970, 1, 1) + dt.timedelta(days=k * days_per_batch)).isoformat()).cast("timestamp_ntz")
    return [(k, telemetry.where((F.col("ingested_at") >= first_day(k)) & (F.col("ingested_at") < first_day(k + 1))))
            for k in keys]

