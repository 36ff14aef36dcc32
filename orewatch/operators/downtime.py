"""Stoppage-log operators: daily totals, reason Pareto, MTBF/MTTR and interval logic.

The log's own ``duration_min`` is trusted for the daily totals, where a
stoppage belongs wholly to its start day.  The interval operators use
``[start_ts, end_ts)`` instead and need a machine, an end and a positive span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orewatch.functions import day_of, hour_start, minutes_between, on_day, reason_key
from orewatch.operators.sequences import running_total


def started_on(downtime: DataFrame, day=None) -> DataFrame:
    """Stoppages that start on ``day`` (all of them when None; none for an invalid day)."""
    return downtime if day is None else downtime.where(on_day("start_ts", day))


def downtime_events_by_day(downtime: DataFrame, day=None) -> DataFrame:
    """Every stoppage row with the day it started."""
    return started_on(downtime, day).select(day_of("start_ts").alias("day"), "equipment_id", "start_ts", "end_ts", "duration_min",
                           "reason")


def downtime_rollup(downtime: DataFrame, day=None) -> DataFrame:
    """Per start day and tag (NULL tag included): stoppages and summed minutes, SQL NULL rules."""
    return started_on(downtime, day).groupBy(day_of("start_ts").alias("day"), "equipment_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration_min").alias("total_downtime_min"))


def daily_downtime_summary(downtime: DataFrame, day=None) -> DataFrame:
    """Per start day and machine: stoppages and minutes (0 when none recorded); NULL tags dropped."""
    r = downtime_rollup(downtime.where(F.col("equipment_id").isNotNull()), day)
    return r.withColumn("total_downtime_min", F.coalesce("total_downtime_min", F.lit(0.0)))


def downtime_duration_mismatch(downtime: DataFrame, tolerance_min: float = 1.0) -> DataFrame:
    """Stoppage rows whose recorded duration contradicts their start and end."""
    computed = minutes_between("start_ts", "end_ts")
    issue = (
        F.when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start"))
        .when(F.col("duration_min") < 0, F.lit("negative_duration"))
        .when(F.abs(F.col("duration_min") - F.col("computed_min")) > tolerance_min, F.lit("mismatch"))
    )
    out = downtime.select("equipment_id", "start_ts", "end_ts", "duration_min", "reason",
                          computed.alias("computed_min"))
    return out.withColumn("issue", issue).where(F.col("issue").isNotNull())


def downtime_reason_pareto(downtime: DataFrame) -> DataFrame:
    """Reasons (normalized) ranked by recorded minutes, with counts and share of all minutes.

    The ranking window runs over one row per normalized reason.
    """
    from pyspark.sql import Window

    g = downtime.groupBy(reason_key("reason").alias("reason_key")).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("total_min"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("total_min").desc(), F.col("reason_key").asc_nulls_last())
    return g.select(
        "reason_key", "events", "total_min",
        F.try_divide(F.col("total_min") * 100.0, F.sum("total_min").over(everything)).alias("share_pct"),
        F.row_number().over(ranked).alias("rank"),
    )


def mtbf_mttr(downtime: DataFrame, failure_reason: str = "breakdown") -> DataFrame:
    """Per machine: breakdowns, mean hours between distinct breakdown starts, mean repair minutes.

    The mean gap between consecutive distinct starts equals
    (last start - first start) / (starts - 1), so no ordering is needed.
    """
    b = downtime.where(F.col("equipment_id").isNotNull() & (reason_key("reason") == failure_reason))
    g = b.groupBy("equipment_id").agg(
        F.count_distinct("start_ts").alias("failures"),
        F.min("start_ts").alias("_first"),
        F.max("start_ts").alias("_last"),
        F.avg("duration_min").alias("mttr_min"),
    )
    span_h = minutes_between("_first", "_last") / 60.0
    return g.select(
        "equipment_id", "failures",
        F.when(F.col("failures") >= 2, span_h / (F.col("failures") - 1)).alias("mtbf_hours"),
        "mttr_min",
    )


def valid_intervals(downtime: DataFrame) -> DataFrame:
    """Stoppages usable as intervals: a machine, an end, and end after start."""
    return downtime.where(
        F.col("equipment_id").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))


def _chain_intervals(intervals: DataFrame, slack_minutes: float, keys: Sequence[str] = ("equipment_id",)) -> DataFrame:
    """Label each interval with the id of its chain of overlapping intervals of the same ``keys``.

    Intervals are sorted by start; a new chain starts when an interval starts
    more than ``slack_minutes`` after the latest end seen so far.  The running
    maximum end is stitched across start days so one machine's history never
    has to sit in a single window partition.
    """
    d = intervals.withColumn("_seg", day_of("start_ts"))
    order = ["start_ts", "end_ts"]
    d = running_total(d, keys, "_seg", order, F.col("end_ts"), "_max_end_before", how="max", inclusive=False)
    reach = F.col("_max_end_before") + F.make_dt_interval(mins=F.lit(0), secs=F.lit(slack_minutes * 60.0))
    new_chain = F.col("_max_end_before").isNull() | (F.col("start_ts") > reach)
    d = d.withColumn("_new", new_chain.cast("long"))
    # Of identical intervals, the one that opens the chain comes first again.
    return running_total(d, keys, "_seg", [*order, F.col("_new").desc()], F.col("_new"), "_chain")


def outage_periods(downtime: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overlapping or touching stoppages of the same ``keys`` (never NULL) merged into periods."""
    c = _chain_intervals(valid_intervals(downtime), 0.0, keys)
    g = c.groupBy(*keys, "_chain").agg(
        F.min("start_ts").alias("period_start"), F.max("end_ts").alias("period_end"),
        F.count(F.lit(1)).alias("reports"))
    return g.select(*keys, "period_start", "period_end", "reports",
                    minutes_between("period_start", "period_end").alias("minutes"))


def downtime_interval_union(downtime: DataFrame) -> DataFrame:
    """Per machine, overlapping or touching stoppages merged into outage periods."""
    return outage_periods(downtime, ["equipment_id"])


def downtime_incident_groups(downtime: DataFrame, link_minutes: float = 10.0) -> DataFrame:
    """Per machine, chains of stoppages that overlap or follow within ``link_minutes``."""
    c = _chain_intervals(valid_intervals(downtime), link_minutes)
    g = c.groupBy("equipment_id", "_chain").agg(
        F.min("start_ts").alias("incident_start"), F.max("end_ts").alias("incident_end"),
        F.count(F.lit(1)).alias("reports"), F.count_distinct(reason_key("reason")).alias("reasons"))
    return g.select("equipment_id", "incident_start", "incident_end", "reports", "reasons")


def minutes_per_calendar_day(intervals: DataFrame, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Per (day, equipment_id), the minutes of ``[start, end)`` intervals that fall on each day.

    Each interval is split at wall-clock midnights; a piece counts on its own day.
    """
    last_day = day_of(F.col(end) - F.make_dt_interval(secs=F.lit(0.000001)))
    pieces = intervals.select("equipment_id", F.col(start).alias("_s"), F.col(end).alias("_e"),
                              F.explode(F.sequence(day_of(start), last_day)).alias("day"))
    lo = F.greatest("_s", F.col("day").cast("timestamp_ntz"))
    hi = F.least("_e", F.date_add("day", 1).cast("timestamp_ntz"))
    minutes = pieces.select("day", "equipment_id", minutes_between(lo, hi).alias("m"))
    return minutes.groupBy("day", "equipment_id").agg(F.sum("m").alias("minutes"))


def downtime_minutes_by_calendar_day(downtime: DataFrame) -> DataFrame:
    """Per machine and calendar day, stoppage minutes split at midnights onto the days covered."""
    g = minutes_per_calendar_day(valid_intervals(downtime)).withColumnRenamed("minutes", "downtime_min")
    return g.where(F.col("downtime_min") > 0)


def machine_availability(telemetry: DataFrame, downtime: DataFrame) -> DataFrame:
    """Per machine and calendar day: merged outage minutes and availability.

    Overlapping or touching stoppage reports are merged first, so a stoppage
    reported twice counts once; periods are then split at midnight.  Rows cover
    every machine-day with readings or outage; availability_pct =
    100 x (1440 - outage_min) / 1440, outage capped at the day's 1440 minutes.
    """
    periods = downtime_interval_union(downtime)
    outage = minutes_per_calendar_day(periods, "period_start", "period_end").where(F.col("minutes") > 0)
    seen = telemetry.select(day_of("timestamp").alias("day"), "equipment_id").distinct()
    j = seen.join(outage, ["day", "equipment_id"], "full")
    mins = F.coalesce("minutes", F.lit(0.0))
    return j.select("day", "equipment_id", mins.alias("outage_min"),
                    ((1440.0 - F.least(mins, F.lit(1440.0))) * 100.0 / 1440.0).alias("availability_pct"))


def _hours_with_readings(stops: DataFrame, readings: DataFrame) -> DataFrame:
    """``stops`` once per clock hour (``hour``) they cover, clipped to the hours in which their machine has ``readings``."""
    span = readings.groupBy("equipment_id").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    first = F.greatest(hour_start("start_ts"), F.col("_lo"))
    last = F.least(hour_start(F.col("end_ts") - F.make_dt_interval(secs=F.lit(0.000001))), F.col("_hi"))
    covered = stops.join(span, "equipment_id").where(first <= last)
    return covered.withColumn("hour", F.explode(F.sequence(first, last, F.make_dt_interval(hours=F.lit(1))))).drop("_lo", "_hi")


def stoppage_verdicts(downtime: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each distinct stoppage with the readings during it: unseen without any, contradicted if most say running, else confirmed."""
    stop = ["equipment_id", "start_ts", "end_ts"]
    stops = valid_intervals(downtime).select(*stop).distinct()
    instants = telemetry.groupBy("equipment_id", "timestamp").agg(
        F.bool_or(F.coalesce(F.col("status") == 1, F.lit(False))).alias("running")).withColumn("hour", hour_start("timestamp"))
    during = _hours_with_readings(stops, instants).join(instants, ["equipment_id", "hour"]).where("start_ts <= timestamp AND timestamp < end_ts")
    counts = during.groupBy(*stop).agg(F.count("*").alias("readings"), F.count_if(F.col("running")).alias("running_readings"))
    judged = stops.join(counts, stop, "left").na.fill(0, ["readings", "running_readings"])
    verdict = F.when(F.col("readings") == 0, "unseen").when(F.col("running_readings") * 2 > F.col("readings"), "contradicted").otherwise("confirmed")
    return judged.withColumn("verdict", verdict)


def telemetry_during_downtime(telemetry: DataFrame, downtime: DataFrame) -> DataFrame:
    """Running readings taken while their machine had a stoppage in progress.

    A range join done as an equi-join on (machine, clock hour): each stoppage is
    listed once per hour it covers and each reading lies in exactly one hour,
    so pairs are found once and a busy machine's readings are spread over its
    hours instead of meeting all of its stoppages.  A stoppage's hours are
    clipped to the first and last running hour of its machine (a small
    per-machine table), so a stoppage left open far into the future does not
    expand into hours no reading can fall in.
    """
    readings = telemetry.where(F.col("status") == 1).select(
        "timestamp", "equipment_id", "throughput_tph", hour_start("timestamp").alias("_hour"))
    span = readings.groupBy(F.col("equipment_id").alias("_eq")).agg(
        F.min("_hour").alias("_lo"), F.max("_hour").alias("_hi"))
    stops = valid_intervals(downtime).select(F.col("equipment_id").alias("_eq"), "start_ts", "end_ts", "reason")
    stops = stops.join(span, "_eq")
    first_hour = F.greatest(hour_start("start_ts"), F.col("_lo"))
    last_hour = F.least(hour_start(F.col("end_ts") - F.make_dt_interval(secs=F.lit(0.000001))), F.col("_hi"))
    stops = stops.where(first_hour <= last_hour).select(
        "_eq", "start_ts", "end_ts", "reason",
        F.explode(F.sequence(first_hour, last_hour, F.make_dt_interval(hours=F.lit(1)))).alias("_hour"))
    j = readings.join(stops, (readings["equipment_id"] == stops["_eq"]) & (readings["_hour"] == stops["_hour"]))
    j = j.where((F.col("start_ts") <= F.col("timestamp")) & (F.col("timestamp") < F.col("end_ts")))
    return j.select("timestamp", "equipment_id", "throughput_tph", "start_ts", "end_ts", "reason")
