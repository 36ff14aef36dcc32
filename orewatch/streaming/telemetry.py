"""Structured Streaming versions of the telemetry load, checks and KPIs.

Sources are file streams (new Parquet telemetry files, or new landing CSV
files read whole).  Progress lives in each query's checkpoint folder, so a
stopped query restarts where it left off.

Two sink styles keep results exact under restarts:

* Stateless jobs append through Spark's file sink, whose commit log makes
  every micro-batch appear exactly once.
* Jobs whose output depends on earlier batches use ``foreachBatch`` and write
  idempotently: a replayed batch overwrites its own partitions
  (``batch_id``) or is filtered against what the sink already holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orewatch.functions import day_of, hour_start, minutes_between, present, ratio
from orewatch.operators import kpis, quality, sequences
from orewatch.schemas import DATA_QUALITY, SAMPLE_HOURS, TELEMETRY, TELEMETRY_INGESTED, TELEMETRY_KEY
from orewatch.session import path_exists
from orewatch.sources import feeds

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_INGESTED.fields]


def telemetry_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """New telemetry Parquet files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(TELEMETRY_INGESTED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def landing_file_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """New landing CSV files under ``source`` (a folder or glob), one row per whole file.

    The file source remembers every path it has read, so a file that arrives
    again under the same path is not read twice.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(source).select(F.col("_metadata.file_path").alias("file_path"), "value")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def start_file_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder, exactly once per row."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer.outputMode("append"), available_now).start()


def start_feed_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str, path_prefix: str,
                      files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse arriving landing ``telemetry.csv`` files and append their readings once.

    ``file_path`` is stored relative to ``path_prefix`` (the landing root).
    """
    files = landing_file_stream(spark, landing, files_per_trigger)
    files = files.where(F.col("file_path").endswith("/telemetry.csv"))
    prefix = path_prefix.rstrip("/") + "/"
    at = F.instr(F.col("file_path"), prefix)
    relative = F.expr(f"substr(file_path, instr(file_path, '{prefix}') + {len(prefix)})")
    files = files.withColumn("file_path", F.when(at > 0, relative).otherwise(F.col("file_path")))
    parsed = feeds.parse_whole_files(files, TELEMETRY)
    return start_file_append(parsed, sink, checkpoint, available_now)


def late_rows(stream: DataFrame, max_delay_minutes: float = 360.0) -> DataFrame:
    """Rows stored more than ``max_delay_minutes`` after their timestamp, with the delay."""
    delay = minutes_between("timestamp", "ingested_at")
    return stream.select(*TELEMETRY_COLUMNS, delay.alias("delay_min")).where(F.col("delay_min") > max_delay_minutes)


def range_alerts(stream: DataFrame) -> DataFrame:
    """One alert per (arriving reading, broken default range rule)."""
    return quality.range_violations(stream.select(*TELEMETRY_COLUMNS))


def hourly_energy(stream: DataFrame, max_delay_hours: int = 6) -> DataFrame:
    """Clock-hour windows of energy and tonnes per machine over on-time rows.

    Rows stored more than ``max_delay_hours`` after their timestamp are left
    out.  Every other row counts, whatever the timestamps of the rows before it: there is
    no watermark that a future-dated reading could push ahead.  State is one row per
    machine-hour.
    """
    on_time = stream.where(minutes_between("timestamp", "ingested_at") <= max_delay_hours * 60.0)
    g = (on_time.groupBy(hour_start("timestamp").alias("window_start"), "equipment_id")
         .agg(F.count(F.lit(1)).alias("readings"),
              F.sum(present("power_kw")).alias("_kw"), F.sum(present("throughput_tph")).alias("_tph")))
    return g.select("window_start", "equipment_id", "readings", (F.col("_kw") * SAMPLE_HOURS).alias("kwh"),
                    (F.col("_tph") * SAMPLE_HOURS).alias("tons"), day_of("window_start").alias("day"))


def daily_kpi_updates(stream: DataFrame) -> DataFrame:
    """Running per machine-day totals; every row counts however late it arrives.

    No watermark: state is one row per machine-day, so it grows with machines
    and days, not with readings.
    """
    totals = kpis.daily_machine_totals(stream)
    return totals.select(
        "day", "equipment_id", F.col("rows").alias("readings"),
        ratio(F.col("running_rows") * 100.0, "rows").alias("utilization_pct"),
        (F.col("tph_sum") * SAMPLE_HOURS).alias("total_tons"),
        (F.col("kw_sum") * SAMPLE_HOURS).alias("total_kwh"),
        ratio(F.col("kw_sum") * SAMPLE_HOURS, F.col("tph_sum") * SAMPLE_HOURS).alias("specific_energy_kwhpt"),
    )


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _held(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` with its micro-batch kept for as long as it runs, since it is used several times."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def without_keys(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` don't occur in ``others``; NULL equals NULL."""
    others = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_other_{k}"))
    return rows.join(others, same, "left_anti")


def replace_keys(spark: SparkSession, updates: DataFrame, table: str, keys: list[str], schema: T.StructType,
                 partition: str = "day") -> None:
    """Upsert ``updates`` into a Parquet table laid out by ``partition``, replacing rows by ``keys``.

    Only partitions the updates touch are read and rewritten.  The merged rows
    are checkpointed first so the write never reads the files it replaces.
    """
    parts = [r[0] for r in updates.select(partition).distinct().collect()]
    current = _read_or_empty(spark, table, schema)
    current = current.where(F.col(partition).isin(parts))
    merged = without_keys(current, updates, keys).unionByName(updates.select(*schema.fieldNames()))
    merged = merged.checkpoint(eager=True)
    (merged.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table))


KPI_SCHEMA = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("readings", T.LongType()),
    T.StructField("utilization_pct", T.DoubleType()),
    T.StructField("total_tons", T.DoubleType()),
    T.StructField("total_kwh", T.DoubleType()),
    T.StructField("specific_energy_kwhpt", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def start_daily_kpis(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep a day-partitioned KPI table current: each trigger upserts the machine-days it changed."""
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        replace_keys(spark, batch, table, ["day", "equipment_id"], KPI_SCHEMA)

    writer = daily_kpi_updates(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(_held(upsert)), available_now).start()


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("readings", T.LongType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("tons", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def start_hourly_energy(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, max_delay_hours: int = 6,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a day-partitioned table of hourly windows current: each trigger upserts the machine-hours it changed."""
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        replace_keys(spark, batch, table, ["window_start", "equipment_id"], HOURLY_SCHEMA)

    writer = (hourly_energy(stream, max_delay_hours).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer.foreachBatch(_held(upsert)), available_now).start()


STORE_SCHEMA = T.StructType(TELEMETRY_INGESTED.fields + [T.StructField("day", T.DateType()),
                                                         T.StructField("batch_id", T.LongType())])


def store_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Write a micro-batch into the raw store under its own ``batch_id``.

    Dynamic partition overwrite makes a replay of the same batch replace its
    own files instead of adding a second copy.
    """
    (batch.select(*TELEMETRY_COLUMNS).withColumn("day", day_of("timestamp"))
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(store))


def first_arrivals(spark: SparkSession, batch: DataFrame, sink: str) -> DataFrame:
    """Rows of ``batch`` whose key the sink does not hold yet, earliest ``ingested_at`` per key.

    The keys held join the batch in one grouping, so its readings cross the network once.
    """
    others = [c for c in TELEMETRY_COLUMNS if c not in TELEMETRY_KEY and c != "ingested_at"]
    arrived = batch.select(*TELEMETRY_KEY, F.struct("ingested_at", *others).alias("_b"), F.lit(False).alias("_held"))
    days = [r[0] for r in batch.select(day_of("timestamp").alias("day")).distinct().collect()]
    schema = T.StructType(TELEMETRY_INGESTED.fields + [T.StructField("day", T.DateType())])
    held = _read_or_empty(spark, sink, schema).where(F.col("day").isin(days)).select(
        *TELEMETRY_KEY, F.lit(None).cast(arrived.schema["_b"].dataType).alias("_b"), F.lit(True).alias("_held"))
    best = arrived.unionByName(held).groupBy(*TELEMETRY_KEY).agg(F.min("_b").alias("_b"), F.max("_held").alias("_held"))
    return best.where("NOT _held").select(*TELEMETRY_KEY, *[F.col("_b")[c].alias(c) for c in others], F.col("_b.ingested_at"),
                                          day_of("timestamp").alias("day"))


def start_dedup(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Pass each telemetry key through once: the first-arriving reading, later repeats dropped.

    Each micro-batch keeps its earliest row per key and drops keys the sink
    already holds (only the days the batch touches are looked up), so a
    replayed batch adds nothing.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        fresh = first_arrivals(spark, batch, sink)
        fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(sink)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_held(write))
    return _trigger(writer, available_now).start()


def _audit_ids_start(spark: SparkSession, log: str) -> int:
    row = _read_or_empty(spark, log, DATA_QUALITY).agg(F.max("dq_id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def new_findings(spark: SparkSession, store: str, log: str, batch: DataFrame) -> list[DataFrame]:
    """Findings that the rows stored so far support and the log does not hold yet.

    A key's duplicate finding appears once its stored rows number two or more;
    an out-of-range finding once any stored row breaks a rule.  Only the days
    the batch touches are looked up.
    """
    days = [r[0] for r in batch.select(day_of("timestamp").alias("d")).distinct().collect()]
    stored = _read_or_empty(spark, store, STORE_SCHEMA).where(F.col("day").isin(days)).drop("day", "batch_id")
    keys = batch.select(*TELEMETRY_KEY).distinct()
    touched = stored.join(keys, TELEMETRY_KEY, "left_semi")
    # Record keys start with the reading's date, so only key ranges of the batch's days can
    # collide; as plain string ranges they reach the Parquet scan for row-group skipping.
    in_days = F.lit(False)
    for d in days:
        if d is not None:
            text = d.isoformat()
            in_days = in_days | ((F.col("record_key") >= text) & (F.col("record_key") < text + "~"))
    logged = _read_or_empty(spark, log, DATA_QUALITY).where(in_days).select("check_name", "record_key")
    found = []
    for f in (quality.duplicate_findings(touched), quality.range_findings(touched)):
        found.append(f.join(logged, ["check_name", "record_key"], "left_anti"))
    return found


def start_audit_findings(spark: SparkSession, stream: DataFrame, store: str, log: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append duplicate-key and out-of-range findings to the audit log as telemetry arrives.

    Each batch is first stored idempotently; findings are then derived from the
    stored rows of the touched keys and filtered against the log, so no
    finding is logged twice, even when a batch is replayed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, store, batch_id)
        found = new_findings(spark, store, log, batch)
        rows = quality.audit_rows(found, start_after=_audit_ids_start(spark, log)).checkpoint(eager=True)
        rows.write.mode("append").parquet(log)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_held(write))
    return _trigger(writer, available_now).start()


SESSION_SCHEMA = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()),
    T.StructField("duration_min", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def affected_ranges(batch: DataFrame, sessions: DataFrame, gap_minutes: float) -> DataFrame:
    """Per machine in ``batch``, the time range whose sessions the new readings can change.

    New readings between ``tmin`` and ``tmax`` can only touch sessions that come
    within the gap of that span; the range runs from the earliest start to the
    latest end of those sessions (or the new readings themselves).  Readings
    just outside the range cannot join a session inside it, so recomputing the
    range alone is exact.
    """
    span = batch.groupBy("equipment_id").agg(F.min("timestamp").alias("tmin"), F.max("timestamp").alias("tmax"))
    gap = F.make_dt_interval(mins=F.lit(0), secs=F.lit(gap_minutes * 60.0))
    hit = sessions.join(span, "equipment_id").where(
        (F.col("session_end") + gap >= F.col("tmin")) & (F.col("session_start") - gap <= F.col("tmax")))
    reach = hit.groupBy("equipment_id").agg(F.min("session_start").alias("s_lo"), F.max("session_end").alias("s_hi"))
    return span.join(reach, "equipment_id", "left").select(
        "equipment_id", F.least("tmin", "s_lo").alias("lo"), F.greatest("tmax", "s_hi").alias("hi"))


def start_run_sessions(spark: SparkSession, stream: DataFrame, store: str, sessions: str, checkpoint: str,
                       gap_minutes: float = 15.0, available_now: bool = True) -> StreamingQuery:
    """Keep running sessions current as readings arrive out of order and late.

    Each micro-batch is stored idempotently, then only the affected time range
    of each touched machine is recomputed from the stored readings (pruned to
    the days of the ranges), and the sessions intersecting those ranges are
    replaced.  The session table is laid out by the day a session starts, and only
    days on which a session came, went or changed are rewritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, store, batch_id)
        span = batch.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if span["lo"] is None:
            return
        gap = dt.timedelta(minutes=gap_minutes)
        current = read_sessions(spark, sessions)
        near = current.where((F.col("session_end") >= F.lit(span["lo"] - gap).cast("timestamp_ntz"))
                             & (F.col("day") <= F.lit((span["hi"] + gap).date())))
        ranges = affected_ranges(batch, near, gap_minutes).checkpoint(eager=True)
        bounds = ranges.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
        stored = _read_or_empty(spark, store, STORE_SCHEMA).where(
            F.col("day").between(F.lit(bounds["lo"].date()), F.lit(bounds["hi"].date())))
        in_range = stored.drop("day", "batch_id").join(ranges, "equipment_id").where(
            F.col("timestamp").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
        fresh = (sequences.run_sessions(in_range, gap_minutes).withColumn("day", day_of("session_start"))
                 .checkpoint(eager=True))
        outside = F.col("lo").isNull() | (F.col("session_end") < F.col("lo")) | (F.col("session_start") > F.col("hi"))
        replaced = near.join(ranges, "equipment_id").where(~outside)
        days = [r["day"] for r in fresh.select("day").unionByName(replaced.select("day")).distinct().collect()]
        keep = current.where(F.col("day").isin(days)).join(ranges, "equipment_id", "left").where(outside)
        # A row without a session for each of these days, so that one left without sessions is replaced too.
        marks = spark.createDataFrame([(None, None, None, None, None, day) for day in days], SESSION_SCHEMA)
        result = keep.select(*SESSION_SCHEMA.fieldNames()).unionByName(fresh).unionByName(marks).checkpoint(eager=True)
        (result.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(sessions))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_held(write))
    return _trigger(writer, available_now).start()


def read_sessions(spark: SparkSession, sessions: str) -> DataFrame:
    """The running sessions found so far."""
    return _read_or_empty(spark, sessions, SESSION_SCHEMA).where(F.col("session_start").isNotNull())


def read_sink(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A sink folder read back (file-sink folders honour their commit log)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait for it to finish."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))

