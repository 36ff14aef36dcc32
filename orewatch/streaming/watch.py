"""Watching machines as data arrives: alarms for silent machines, and stoppage reports checked against readings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orewatch.functions import day_of, wall_clock_from_instant, wall_clock_instant
from orewatch.operators.downtime import stoppage_verdicts, valid_intervals
from orewatch.streaming.telemetry import _held, _read_or_empty, _trigger, replace_keys


def silence_alarms(readings: DataFrame, equipment: DataFrame, minutes: int = 15) -> DataFrame:
    """One alarm when a registered machine has sent nothing newer than its last reading for ``minutes``.

    Time passes with the arrival (``ingested_at``) of any machine's readings, so an alarm doesn't wait for the
    silent machine. The state is one row a machine: its latest reading, and whether an alarm for it may still come.
    Readings that arrive after their own alarm time raise none, and ones that arrive later withdraw none.
    """
    wait = minutes * 60_000_000
    arrivals = readings.select("equipment_id", F.unix_micros(wall_clock_instant("timestamp")).alias("read"),
                               wall_clock_instant("ingested_at").alias("arrived")).withWatermark("arrived", "0 seconds")
    # Joined after the watermark, so that unregistered tags move the time as well.
    known = arrivals.join(equipment.select("equipment_id").distinct(), "equipment_id").withColumn("at", F.unix_micros("arrived"))

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest, waiting = state.get if state.exists else (None, False)
        alarms = []
        if state.hasTimedOut:
            alarms, waiting = [latest], False
        else:
            rows = pd.concat(batches)[["at", "read"]].drop_duplicates().sort_values(["at", "read"])
            for at, read in rows.itertuples(index=False, name=None):
                if waiting and at > latest + wait:
                    alarms.append(latest)
                    waiting = False
                if latest is None or read > latest:
                    latest, waiting = int(read), at <= read + wait
        state.update((latest, waiting))
        if waiting:
            state.setTimeoutTimestamp((latest + wait) // 1000)
        yield pd.DataFrame({"equipment_id": [key[0]] * len(alarms), "read": pd.Series(alarms, dtype="int64")})

    alarms = known.groupBy("equipment_id").applyInPandasWithState(
        follow, "equipment_id string, read long", "latest long, waiting boolean", "append", GroupStateTimeout.EventTimeTimeout)
    last = wall_clock_from_instant(F.timestamp_micros("read"))
    return alarms.select("equipment_id", last.alias("last_reading_ts"), (last + F.make_dt_interval(mins=F.lit(minutes))).alias("alarm_ts"))


STOPS = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])
READINGS = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("day", T.DateType()),
])
VERDICTS = T.StructType(STOPS.fields[:3] + [
    T.StructField("readings", T.LongType()),
    T.StructField("running_readings", T.LongType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("day", T.DateType()),
])


def start_stoppage_check(spark: SparkSession, downtime: DataFrame, telemetry: DataFrame, store: str, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a table of stoppages with their verdicts while reports and readings both arrive, in any order.

    Each micro-batch is stored by day under its own number, so a replay replaces it. Then the stoppages it reports and
    those its readings fall into are judged again, from the readings of their days.
    """
    reports = valid_intervals(downtime).select("equipment_id", "start_ts", "end_ts", F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                                               F.lit(None).cast("int").alias("status"))
    readings = telemetry.select("equipment_id", F.lit(None).cast("timestamp_ntz").alias("start_ts"),
                                F.lit(None).cast("timestamp_ntz").alias("end_ts"), "timestamp", "status")

    def keep(rows: DataFrame, schema: T.StructType, name: str, batch_id: int) -> None:
        (rows.select(*schema.fieldNames()).distinct().withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{store}/{name}"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        new_stops = batch.where("start_ts IS NOT NULL").withColumn("day", day_of("start_ts"))
        new_readings = batch.where("timestamp IS NOT NULL").withColumn("day", day_of("timestamp"))
        keep(new_stops, STOPS, "stops", batch_id)
        keep(new_readings, READINGS, "readings", batch_id)
        touched = new_readings.groupBy("equipment_id").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
        stops = _read_or_empty(spark, f"{store}/stops", STOPS)
        late = stops.join(touched, "equipment_id").where("start_ts <= hi AND end_ts > lo").select(STOPS.fieldNames())
        affected = late.unionByName(new_stops.select(STOPS.fieldNames())).distinct().checkpoint(eager=True)
        span = affected.agg(F.min("day").alias("lo"), day_of(F.max("end_ts")).alias("hi")).first()
        if span["lo"] is None:
            return
        known = _read_or_empty(spark, f"{store}/readings", READINGS).where(F.col("day").between(F.lit(span["lo"]), F.lit(span["hi"])))
        verdicts = stoppage_verdicts(affected, known).withColumn("day", day_of("start_ts")).checkpoint(eager=True)
        replace_keys(spark, verdicts, table, ["equipment_id", "start_ts", "end_ts"], VERDICTS)

    writer = reports.unionByName(readings).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_held(judge))
    return _trigger(writer, available_now).start()
