"""Ordered per-machine sequences: rolling windows, gaps, running sessions, stuck sensors.

A window partitioned by machine alone would put a high-rate machine's whole
history into one task.  These operators instead partition windows by machine
*and* a time segment (the clock hour by default) and stitch the segments
together through small per-segment summary tables:

* ``consecutive_pairs`` lists each row with the row before it: pairs inside a
  segment from a window, pairs across segments from the per-segment table.
* ``consecutive_runs`` finds runs (sessions, stuck stretches) along the whole
  history: first inside each segment, then, from one row for each of these
  parts, across segments.
* ``running_total`` gives a cumulative sum (or max) over the whole ordered
  history as the sum of a within-segment window and the totals of all earlier
  segments.
* ``ordinal`` numbers rows within a partition the same way, which lets a
  fixed-size row window run on bounded chunks with a small overlap.

Each summary table holds one row per (machine, segment), so the only windows
partitioned by machine alone run over those summaries.  The rolling results sum
readings up for their summaries before these cross the network, so that only the
segment windows shuffle whole readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orewatch.functions import day_of, hour_start, minutes_between, present, ratio, seconds_between
from orewatch.schemas import SAMPLE_HOURS

ROLLING_ROWS = 12
CHUNK_ROWS = 50_000
TASK_READINGS = 200_000  # readings a task takes at a time, so that its memory stays the same however many there are


def running_totals(df: DataFrame, partition: Sequence[str], segment: str, order: Sequence[Column | str],
                   values: dict[str, Column], how: str = "sum", inclusive: bool = True,
                   peers: bool = False) -> DataFrame:
    """Add, for each ``out: value``, the running sum (or max) of ``value`` over ``order``.

    The running aggregate covers the whole ordered ``partition``; ``segment``
    must be non-decreasing along ``order``.  With ``inclusive`` the current row
    counts, otherwise only the rows before it; with ``peers`` (a single order
    column) rows tied with the current one count too.  Sums start at 0; a max
    with no earlier value is NULL.
    """
    agg = F.sum if how == "sum" else F.max
    ordered = Window.partitionBy(*partition, segment).orderBy(*order)
    if peers:
        local_w = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        local_w = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    names = list(values)
    base = df.select("*", *[v.alias(f"_rv_{n}") for n, v in values.items()])
    with_local = base.select("*", *[agg(f"_rv_{n}").over(local_w).alias(f"_local_{n}") for n in names])
    seg_tot = base.groupBy(*partition, segment).agg(*[agg(f"_rv_{n}").alias(f"_segv_{n}") for n in names])
    earlier = Window.partitionBy(*partition).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    seg_before = seg_tot.select(*partition, segment,
                                *[agg(f"_segv_{n}").over(earlier).alias(f"_before_{n}") for n in names])
    j = with_local.join(seg_before, [*partition, segment], "left")
    outs = []
    for n in names:
        if how == "sum":
            outs.append((F.coalesce(f"_local_{n}", F.lit(0)) + F.coalesce(f"_before_{n}", F.lit(0))).alias(n))
        else:
            outs.append(F.greatest(f"_local_{n}", f"_before_{n}").alias(n))
    return j.select(*df.columns, *outs)


def running_total(df: DataFrame, partition: Sequence[str], segment: str, order: Sequence[Column | str],
                  value: Column, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """``running_totals`` for a single value."""
    return running_totals(df, partition, segment, order, {out: value}, how, inclusive)


def segment_bounds(df: DataFrame, partition: Sequence[str], segment: str, order_col: str,
                   cols: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per (partition, segment): its first and last row (``_first``, ``_last``) and the previous
    segment's last row (``_prev``), each a struct of ``order_col`` and ``cols``.

    ``order_col`` must be unique within ``partition``.  The window over this
    table runs over one row per segment.
    """
    rec = F.struct(*[F.col(c).alias(c) for c in [order_col, *cols]])
    seg = df.groupBy(*partition, segment).agg(
        F.min_by(rec, F.col(order_col)).alias("_first"), F.max_by(rec, F.col(order_col)).alias("_last"), *extra)
    return seg.withColumn("_prev", F.lag("_last").over(Window.partitionBy(*partition).orderBy(segment)))


def consecutive_runs(df: DataFrame, partition: Sequence[str], segment: str, order_col: str, cols: Sequence[str],
                     continues, keep: Column, readings: int) -> DataFrame:
    """Runs of consecutive rows as one row each: ``run_start``, ``run_end``, ``readings`` (its rows) and ``cols``.

    ``continues(prev, cur)`` gets two dicts of Columns (the previous row's and
    this row's ``order_col`` and ``cols``; the previous values are NULL for the
    first row) and says whether this row belongs to the previous one's run.
    ``cols`` must be the same throughout a run.  ``keep`` says which runs are
    wanted; it must hold for a run if it holds for a part of it.

    Runs are found within their segment first.  Of these parts, only wanted ones
    and those at the edges of a segment are then joined across segments, in
    more tasks the more ``readings`` there are.  Rows without a ``partition``
    or ``order_col`` value are left out.
    """
    def joined(prev, cur):
        return F.coalesce(continues(prev, cur), F.lit(False))

    w = Window.partitionBy(*partition, segment).orderBy(order_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = [order_col, *cols]
    rows = df.dropna(subset=[*partition, order_col]).select(
        *partition, segment, *names, F.row_number().over(w).alias("_nth"), F.lag(order_col).over(w).alias("_before"),
        F.max(order_col).over(whole).alias("_last"), F.count(F.lit(1)).over(whole).alias("_rows"),
        joined({c: F.lag(c).over(w) for c in names}, {c: F.col(c) for c in names}).alias("_joined"))
    next_start = F.lead("_nth").over(w)
    parts = rows.where(~F.col("_joined")).select(
        *partition, *cols, F.col(order_col).alias("run_start"), F.coalesce(F.lead("_before").over(w), "_last").alias("run_end"),
        (F.coalesce(next_start, F.col("_rows") + 1) - F.col("_nth")).alias("readings"),
        (F.col("_nth") == 1).alias("_first"), next_start.isNull().alias("_final"))
    parts = spread(parts.where(keep | F.col("_first") | F.col("_final")), readings, *partition)

    w = Window.partitionBy(*partition).orderBy("run_start")
    prev = {order_col: F.lag("run_end").over(w)} | {c: F.lag(c).over(w) for c in cols}
    cur = {order_col: F.col("run_start")} | {c: F.col(c) for c in cols}
    parts = parts.withColumn("_new", (~(F.col("_first") & joined(prev, cur))).cast("int"))
    runs = parts.withColumn("_run", F.sum("_new").over(w)).groupBy(*partition, "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("readings").alias("readings"),
        *[F.first(c).alias(c) for c in cols])
    return runs.where(keep).drop("_run")


def consecutive_pairs(df: DataFrame, partition: Sequence[str], segment: str, order_col: str) -> DataFrame:
    """Every pair of consecutive ``order_col`` values within ``partition`` as (``prev_<c>``, ``<c>``).

    Pairs inside a segment come from a window; pairs across segments come from
    the per-segment table alone, so no join is needed.
    """
    w = Window.partitionBy(*partition, segment).orderBy(order_col)
    inside = df.select(*partition, F.lag(order_col).over(w).alias(f"prev_{order_col}"), order_col).where(
        F.col(f"prev_{order_col}").isNotNull())
    seg = segment_bounds(df, partition, segment, order_col, [])
    across = seg.where(F.col("_prev").isNotNull()).select(
        *partition, F.col("_prev")[order_col].alias(f"prev_{order_col}"), F.col("_first")[order_col].alias(order_col))
    return inside.unionByName(across)


def ordinal(df: DataFrame, partition: Sequence[str], segment: str, order: Sequence[Column | str],
            out: str = "_ord") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within ``partition``."""
    w = Window.partitionBy(*partition, segment).orderBy(*order)
    local = df.withColumn("_local_rn", F.row_number().over(w))
    counts = df.groupBy(*partition, segment).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*partition).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, segment, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    j = local.join(offsets, [*partition, segment], "left")
    return j.withColumn(out, F.col("_off") + F.col("_local_rn")).drop("_local_rn", "_off")


def trailing_rows(df: DataFrame, partition: Sequence[str], ord_col: str, rows: int,
                  aggregates: dict[str, Column], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add window aggregates over each row and up to ``rows - 1`` rows before it.

    The ordered partition is cut into chunks of ``chunk_rows`` positions.  A
    row is needed by itself and the ``rows - 1`` rows after it, so it is copied
    into every chunk those rows fall in; each chunk's window then sees every
    row it needs, and copies are dropped afterwards.  ``aggregates`` maps
    output names to aggregate expressions to run over the frame.
    """
    pos = F.col(ord_col) - 1
    home = F.floor(pos / chunk_rows)
    last = F.floor((pos + (rows - 1)) / chunk_rows)
    expanded = df.select("*", home.alias("_home"), F.explode(F.sequence(home, last)).alias("_chunk"))
    w = Window.partitionBy(*partition, "_chunk").orderBy(ord_col).rowsBetween(-(rows - 1), 0)
    out = expanded.select("*", *[agg.over(w).alias(name) for name, agg in aggregates.items()])
    return out.where(F.col("_chunk") == F.col("_home")).drop("_chunk", "_home")


def _series_input(telemetry: DataFrame) -> DataFrame:
    return telemetry.select(
        day_of("timestamp").alias("day"), "timestamp", "equipment_id", "throughput_tph", "power_kw", "status",
        (present("throughput_tph") * SAMPLE_HOURS).alias("tons"),
        (present("power_kw") * SAMPLE_HOURS).alias("kwh"),
        hour_start("timestamp").alias("_seg"),
    )


def series_order() -> list[Column]:
    """Reading order within a machine-day: time, then throughput, power, status with NULLs (and NaNs) first."""
    return [F.col("timestamp").asc(), present("throughput_tph").asc_nulls_first(),
            present("power_kw").asc_nulls_first(), F.col("status").asc_nulls_first()]


def rolling_series(telemetry: DataFrame, rows: int = ROLLING_ROWS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each reading with tons, kWh and the window sums/counts over the last ``rows`` readings of its day.

    Windows restart each day per machine; ties on timestamp are ordered by
    throughput, power and status, NULLs first.
    """
    numbered = ordinal(_series_input(telemetry), ["equipment_id", "day"], "_seg", series_order())
    aggs = {
        "_kwh_sum": F.sum("kwh"), "_tons_sum": F.sum("tons"),
        "_kwh_n": F.count("kwh"), "_tons_n": F.count("tons"),
    }
    return trailing_rows(numbered, ["equipment_id", "day"], "_ord", rows, aggs, chunk_rows).drop("_seg", "_ord")


def _narrow(telemetry: DataFrame, day, equipment_id: str | None) -> DataFrame:
    from orewatch.operators.kpis import one_day

    telemetry = one_day(telemetry, day)
    if equipment_id is not None:
        telemetry = telemetry.where(F.col("equipment_id") == equipment_id)
    return telemetry


SERIES_COLUMNS = ["day", "timestamp", "equipment_id", "throughput_tph", "power_kw", "status", "tons", "kwh"]


def rolling_specific_energy(telemetry: DataFrame, rows: int = ROLLING_ROWS,
                            chunk_rows: int = CHUNK_ROWS, day=None, equipment_id: str | None = None) -> DataFrame:
    """Per reading: rolling kWh / tonnes over the last ``rows`` readings of the machine-day.

    ``day`` and ``equipment_id`` optionally narrow the series to one day or machine.
    """
    s = rolling_series(_narrow(telemetry, day, equipment_id), rows, chunk_rows)
    return s.select(*SERIES_COLUMNS, ratio("_kwh_sum", "_tons_sum").alias("roll_spec_energy_kwhpt"))


def rolling_specific_energy_warm(telemetry: DataFrame, rows: int = ROLLING_ROWS, min_values: int = 3,
                                 chunk_rows: int = CHUNK_ROWS, day=None, equipment_id: str | None = None) -> DataFrame:
    """As ``rolling_specific_energy`` but NULL until both sums hold ``min_values`` values."""
    s = rolling_series(_narrow(telemetry, day, equipment_id), rows, chunk_rows)
    warm = (F.col("_kwh_n") >= min_values) & (F.col("_tons_n") >= min_values)
    return s.select(*SERIES_COLUMNS, F.when(warm, ratio("_kwh_sum", "_tons_sum")).alias("roll_kwhpt"))


def rolling_24h_utilization(telemetry: DataFrame, hours: int = 24) -> DataFrame:
    """Per reading, the machine's utilization over readings in (t - hours, t].

    With C(x) the count of a machine's readings at or before x, the frame
    holds C(t) - C(t - hours) readings.  Each reading contributes a real point
    at t and a probe at t - hours; one running sum over both, ordered by time
    with ties counted (a RANGE frame), yields C at every point.  Only running
    sums are kept, so no window buffers a frame, and the points are spread by
    (machine, hour) so a busy machine's history is split across tasks.
    """
    base = telemetry.select("equipment_id", "timestamp",
                            F.coalesce(F.col("status") == 1, F.lit(False)).cast("long").alias("r"))
    shifted = F.col("timestamp") - F.make_dt_interval(hours=F.lit(hours))
    points = base.select(
        "equipment_id", F.col("timestamp").alias("key_ts"),
        F.inline(F.array(
            F.struct(F.col("timestamp").alias("pos"), F.lit(0).alias("kind"), F.lit(1).cast("long").alias("dn"),
                     F.col("r").alias("dr")),
            F.struct(shifted.alias("pos"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("dn"),
                     F.lit(0).cast("long").alias("dr")),
        )),
    ).withColumn("_seg", hour_start("pos"))
    c = running_totals(points, ["equipment_id"], "_seg", ["pos"], {"cn": F.col("dn"), "cr": F.col("dr")},
                       peers=True)
    per_key = c.groupBy("equipment_id", "key_ts").agg(
        F.max(F.when(F.col("kind") == 0, F.col("cn"))).alias("cn_t"),
        F.max(F.when(F.col("kind") == 1, F.col("cn"))).alias("cn_p"),
        F.max(F.when(F.col("kind") == 0, F.col("cr"))).alias("cr_t"),
        F.max(F.when(F.col("kind") == 1, F.col("cr"))).alias("cr_p"),
        F.count_if(F.col("kind") == 0).alias("copies"),
    )
    readings = (F.col("cn_t") - F.col("cn_p")).cast("long")
    out = per_key.select(
        F.col("key_ts").alias("timestamp"), "equipment_id",
        readings.alias("readings_24h"),
        ratio((F.col("cr_t") - F.col("cr_p")) * 100.0, readings).alias("utilization_24h_pct"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    )
    return out.drop("_copy")


def spread(rows: DataFrame, readings: int, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned by ``keys``, into more tasks the more ``readings`` there are.

    The number of tasks is a fixed one, as Spark would otherwise merge them by compressed size,
    and a few MB of readings hold millions of rows.
    """
    tasks = readings // TASK_READINGS
    if tasks < 2:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def by_machine_hour(telemetry: DataFrame, readings: int | None = None) -> DataFrame:
    """Readings with their hour segment, hash-partitioned by (machine, hour).

    Without their number, ``readings``, they are counted; stored ones from their files' footers.
    """
    readings = telemetry.count() if readings is None else readings
    return spread(telemetry.withColumn("_seg", hour_start("timestamp")), readings, "equipment_id", "_seg")


def distinct_timestamps(telemetry: DataFrame) -> DataFrame:
    """One row per (equipment_id, timestamp) with its row count and hour segment."""
    return by_machine_hour(telemetry).groupBy("equipment_id", "_seg", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"))


def reading_gaps(telemetry: DataFrame, gap_minutes: float = 15.0) -> DataFrame:
    """Consecutive distinct readings of a machine more than ``gap_minutes`` apart."""
    pairs = consecutive_pairs(distinct_timestamps(telemetry), ["equipment_id"], "_seg", "timestamp")
    gap = minutes_between("prev_timestamp", "timestamp")
    return pairs.where(gap > gap_minutes).select(
        "equipment_id", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.alias("gap_minutes"))


def reading_cadence_profile(telemetry: DataFrame) -> DataFrame:
    """Per machine: readings, distinct timestamps and the median gap between distinct timestamps.

    The median is exact and computed by rank selection over value buckets, so
    a machine with billions of irregular intervals never gathers them in one place.
    """
    from orewatch.operators.stats import exact_percentiles

    d = distinct_timestamps(telemetry)
    counts = d.groupBy("equipment_id").agg(F.sum("rows").alias("readings"),
                                           F.count(F.lit(1)).alias("distinct_timestamps"))
    pairs = consecutive_pairs(d, ["equipment_id"], "_seg", "timestamp").select(
        "equipment_id", seconds_between("prev_timestamp", "timestamp").alias("interval_s"))
    median = exact_percentiles(pairs, ["equipment_id"], "interval_s", [0.5]).select(
        "equipment_id", F.col("p0").alias("median_interval_s"))
    return counts.join(median, "equipment_id", "left").select(
        "equipment_id", "readings", "distinct_timestamps", "median_interval_s")


def run_sessions(telemetry: DataFrame, gap_minutes: float = 15.0) -> DataFrame:
    """Running sessions per machine: consecutive running timestamps at most ``gap_minutes`` apart.

    A timestamp is running when every row at it has status 1.  A stopped
    timestamp or a longer gap ends a session; sessions cross midnight.
    """
    count = telemetry.count()
    d = by_machine_hour(telemetry, count).groupBy("equipment_id", "_seg", "timestamp").agg(
        F.bool_and(F.coalesce(F.col("status") == 1, F.lit(False))).alias("running"))

    def continues(prev, cur):
        return prev["running"] & cur["running"] & (minutes_between(prev["timestamp"], cur["timestamp"]) <= gap_minutes)

    s = consecutive_runs(d, ["equipment_id"], "_seg", "timestamp", ["running"], continues, F.col("running"), count)
    return s.select("equipment_id", F.col("run_start").alias("session_start"), F.col("run_end").alias("session_end"), "readings",
                    minutes_between("run_start", "run_end").alias("duration_min"))


STUCK_COLUMNS = ["throughput_tph", "power_kw", "temperature_c", "pressure_kpa"]


def stale_sensor_runs(telemetry: DataFrame, min_readings: int = 12) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive timestamps with identical sensor values.

    A timestamp carries a value tuple only if all its rows agree on the four
    sensor values and none is NULL or NaN; otherwise it breaks runs.
    """
    aggs = []
    for c in STUCK_COLUMNS:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"),
                 F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"bad_{c}")]
    count = telemetry.count()
    d = by_machine_hour(telemetry, count).groupBy("equipment_id", "_seg", "timestamp").agg(*aggs)
    valid = None
    for c in STUCK_COLUMNS:
        ok = (F.col(f"bad_{c}") == 0) & (F.col(f"lo_{c}") == F.col(f"hi_{c}"))
        valid = ok if valid is None else valid & ok
    d = d.select("equipment_id", "_seg", "timestamp", valid.alias("valid"),
                 *[F.col(f"lo_{c}").alias(c) for c in STUCK_COLUMNS])

    def continues(prev, cur):
        same = prev["valid"] & cur["valid"]
        for c in STUCK_COLUMNS:
            same = same & (prev[c] == cur[c])
        return same

    wanted = F.col("valid") & (F.col("readings") >= min_readings)
    runs = consecutive_runs(d, ["equipment_id"], "_seg", "timestamp", ["valid", *STUCK_COLUMNS], continues, wanted, count)
    return runs.select("equipment_id", "run_start", "run_end", "readings", "throughput_tph", "power_kw")


def specific_energy_drift(summary: DataFrame, days: int = 7) -> DataFrame:
    """Per machine-day specific energy against the machine's mean over the previous ``days`` days.

    The window runs over one row per machine-day, so its partitions hold days,
    not readings.
    """
    w = Window.partitionBy("equipment_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    trailing = F.avg("specific_energy_kwhpt").over(w)
    out = summary.select("day", "equipment_id", "specific_energy_kwhpt", trailing.alias("trailing_avg_kwhpt"))
    drift = ratio((F.col("specific_energy_kwhpt") - F.col("trailing_avg_kwhpt")) * 100.0, "trailing_avg_kwhpt")
    return out.withColumn("drift_pct", drift)


def target_breach_streaks(compliance: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days on which a machine missed a target."""
    breach = ~F.col("meets_min_throughput") | ~F.col("meets_max_specific_energy")
    days = compliance.where(breach).select("equipment_id", "day").distinct()
    w = Window.partitionBy("equipment_id").orderBy("day")
    grp = F.unix_date("day") - F.row_number().over(w)
    runs = days.withColumn("_grp", grp).groupBy("equipment_id", "_grp").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.count(F.lit(1)).alias("days"))
    return runs.select("equipment_id", "streak_start", "streak_end", F.col("days").cast("int").alias("days"))


def latest_readings_at(samples: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each product sample with its machine's latest reading at or before it, however old.

    Samples and readings form one sequence, along which the last reading is carried; across hours by one
    row per machine and hour, so no task holds a machine's history. Of rows sharing a timestamp the one
    ingested last counts, and the mean of present values if several were ingested together.
    """
    measures = ["throughput_tph", "power_kw"]
    versions = (telemetry.where(F.col("timestamp").isNotNull()).groupBy("equipment_id", "timestamp", "ingested_at")
                .agg(*[F.avg(present(c)).alias(c) for c in measures]))
    newest = F.max_by(F.struct(*measures), F.coalesce("ingested_at", F.lit("0001-01-01").cast("timestamp_ntz")))
    readings = versions.groupBy("equipment_id", F.col("timestamp").alias("at")).agg(newest.alias("value"))
    readings = readings.select("equipment_id", "at", F.struct(F.col("at").alias("reading_ts"), "value.*").alias("reading"),
                               F.lit(None).cast(samples.schema).alias("sample"))
    asked = samples.select("equipment_id", F.col("sampled_at").alias("at"), F.lit(None).cast(readings.schema["reading"].dataType).alias("reading"),
                           F.struct(*samples.columns).alias("sample"))
    sequence = readings.unionByName(asked).withColumn("_seg", hour_start("at"))
    carried = running_total(sequence, ["equipment_id"], "_seg", ["at", F.col("sample").isNotNull()], F.col("reading"), "latest", "max")
    return carried.where("sample IS NOT NULL").select(
        "sample.sampled_at", "sample.equipment_id", "sample.sample_kg", "sample.on_spec_kg", "latest.reading_ts",
        minutes_between("latest.reading_ts", "sample.sampled_at").alias("age_min"), *[f"latest.{c}" for c in measures])


def fault_signatures(telemetry: DataFrame, rise: float = 2.0, drop: float = 5.0, minutes: int = 30) -> DataFrame:
    """Stops that were announced: the temperature rose, then the pressure dropped, then the machine stopped within ``minutes``.

    Each timestamp is compared with the machine's previous one, carried across hours. What is left are a few
    events, and as ``minutes`` is at most an hour, those of two neighbouring hours decide about a stop.
    """
    if not 0 < minutes <= 60:
        raise ValueError("minutes must be between 1 and 60")
    instants = telemetry.where(F.col("timestamp").isNotNull()).groupBy("equipment_id", "timestamp").agg(
        F.avg(present("temperature_c")).alias("temperature"), F.avg(present("pressure_kpa")).alias("pressure"),
        *[F.bool_and(F.coalesce(F.col("status") == code, F.lit(False))).alias(name) for name, code in (("running", 1), ("stopped", 0))])
    instants = instants.withColumn("_seg", hour_start("timestamp"))
    row = F.struct("timestamp", "temperature", "pressure", "running")
    compared = running_total(instants, ["equipment_id"], "_seg", ["timestamp"], row, "before", "max", inclusive=False)
    events = compared.select(
        "equipment_id", "timestamp", "_seg", (F.round(F.col("temperature") - F.col("before.temperature"), 3) >= rise).alias("rises"),
        (F.round(F.col("before.pressure") - F.col("pressure"), 3) >= drop).alias("drops"), (F.col("stopped") & F.col("before.running")).alias("stops"))
    hours = F.array("_seg", F.col("_seg") + F.make_dt_interval(hours=F.lit(1)))
    events = events.where("rises OR drops OR stops").withColumn("_hour", F.explode(hours))
    earlier = Window.partitionBy("equipment_id", "_hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    last_rise = F.max(F.when(F.col("rises"), F.col("timestamp"))).over(earlier)
    last_drop = F.max(F.when(F.col("drops"), F.struct(F.col("timestamp").alias("drop_ts"), "rise_ts"))).over(earlier)
    found = events.withColumn("rise_ts", last_rise).withColumn("last", last_drop).where("stops AND _hour = _seg")
    return found.where(minutes_between("last.rise_ts", "timestamp") <= minutes).select(
        "equipment_id", F.col("timestamp").alias("stop_ts"), "last.rise_ts", "last.drop_ts")
