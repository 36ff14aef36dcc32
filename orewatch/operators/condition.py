"""Machine condition: observed stops against the log, shifts in power draw, usual sensor bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orewatch.functions import day_of, hour_start, minutes_between, present
from orewatch.operators.downtime import downtime_interval_union
from orewatch.operators.sequences import by_machine_hour, consecutive_runs, ordinal
from orewatch.operators.stats import line_fit, running_power_points
from orewatch.schemas import DEFAULT_RANGE_RULES, SAMPLE_MINUTES
from orewatch.session import written

SENSORS = ["throughput_tph", "power_kw", "temperature_c", "pressure_kpa"]
SKETCH_SIZE = 2000  # keeps the rank error of merged quantile sketches near 0.1 %


def observed_stops(telemetry: DataFrame, gap_minutes: float = 15.0) -> DataFrame:
    """Stretches of consecutive timestamps at which all of a machine's readings have status 0.

    A stop lasts until the machine's next reading, but at most one sample beyond its last one. Running
    stretches are found along with the stops, so the next reading is the start of the next stretch.
    """
    count = telemetry.count()
    instants = by_machine_hour(telemetry, count).groupBy("equipment_id", "_seg", "timestamp").agg(
        F.bool_and(F.coalesce(F.col("status") == 0, F.lit(False))).alias("stopped"))
    continues = lambda before, now: (before["stopped"] == now["stopped"]) & (
        ~now["stopped"] | (minutes_between(before["timestamp"], now["timestamp"]) <= gap_minutes))
    stretches = consecutive_runs(instants, ["equipment_id"], "_seg", "timestamp", ["stopped"], continues, F.lit(True), count)
    following = F.lead("run_start").over(Window.partitionBy("equipment_id").orderBy("run_start"))
    end = F.least(following, F.col("run_end") + F.make_dt_interval(mins=F.lit(SAMPLE_MINUTES)))
    return stretches.withColumn("stop_end", end).where("stopped").select(
        "equipment_id", F.col("run_start").alias("stop_start"), "stop_end", "readings")


def stop_reconciliation(telemetry: DataFrame, downtime: DataFrame) -> DataFrame:
    """Each stop that the sensors show, with the part of it that the stoppage log covers.

    Stops and logged periods are cut at midnights and meet on machine and day. Periods
    are first clipped to the days on which their machine has stops, so one left open costs no more than others.
    """
    stops = written(observed_stops(telemetry), "observed-stops")
    days = stops.groupBy("equipment_id").agg(F.min("stop_start").alias("lo"), F.max("stop_end").alias("hi"))
    periods = downtime_interval_union(downtime).join(days, "equipment_id").select(
        "equipment_id", F.greatest("period_start", "lo").alias("period_start"), F.least("period_end", "hi").alias("period_end"))
    periods = periods.where("period_start < period_end").withColumn("day", F.explode(F.sequence(day_of("period_start"), day_of("period_end"))))
    pieces = stops.withColumn("day", F.explode(F.sequence(day_of("stop_start"), day_of("stop_end"))))
    low = F.greatest("stop_start", "period_start", F.col("day").cast("timestamp_ntz"))
    high = F.least("stop_end", "period_end", F.date_add("day", 1).cast("timestamp_ntz"))
    shared = pieces.join(periods, ["equipment_id", "day"]).where(low < high).groupBy("equipment_id", "stop_start").agg(
        F.sum(minutes_between(low, high)).alias("logged"))
    length, logged = minutes_between("stop_start", "stop_end"), F.coalesce("logged", F.lit(0.0))
    return stops.join(shared, ["equipment_id", "stop_start"], "left").select(
        "equipment_id", "stop_start", "stop_end", "readings", length.alias("stop_min"), logged.alias("logged_min"),
        (logged * 100 / length).alias("logged_pct"))


def power_residuals(telemetry: DataFrame) -> DataFrame:
    """Per machine and timestamp, the mean distance of power from the machine's line of power over throughput, and its deviation.

    Only running readings within the default ranges count. Machines whose readings lie on their line have no rows.
    """
    points = running_power_points(telemetry)
    for column in ("throughput_tph", "power_kw"):
        points = points.where(F.col(column).between(*DEFAULT_RANGE_RULES[column]))
    fits = line_fit(points, ["equipment_id"], "throughput_tph", "power_kw").where("n > 2")
    fits = fits.select("equipment_id", "intercept", "slope", F.sqrt(F.col("ss_res") / (F.col("n") - 2)).alias("deviation"))
    # A deviation below a milliwatt is what rounding leaves of a perfect fit.
    fits = written(fits.where("deviation > 1e-6"), "power-fits")
    residual = F.col("power_kw") - F.col("intercept") - F.col("slope") * F.col("throughput_tph")
    return points.join(fits, "equipment_id").groupBy("equipment_id", "timestamp").agg(
        F.avg(residual).alias("residual"), F.first("deviation").alias("deviation"))


SUMS = "struct<up:struct<sum:double,start:timestamp_ntz,total:double,n:bigint>,down:struct<sum:double,start:timestamp_ntz,total:double,n:bigint>>"
SHIFTS = "array<struct<detected_at:timestamp_ntz,direction:string,shift_start:timestamp_ntz,mean_shift_kw:double>>"


def follow_sums(state, deviation: float, readings, slack: float, limit: float):
    """Carry both sums along ordered (timestamp, residual) readings; the sums afterwards (None if both are 0) and the shifts found."""
    signs, zero = {"up": 1.0, "down": -1.0}, (0.0, None, 0.0, 0)
    sums = {name: tuple(state[name]) if state else zero for name in signs}
    shifts = []
    for at, residual in readings:
        for name, sign in signs.items():
            total, start, kw, n = sums[name]
            total = total + sign * residual / deviation - slack
            sums[name] = (total, start or at, kw + residual, n + 1) if total > 0 else zero
        found = max(signs, key=lambda name: sums[name][0])
        total, start, kw, n = sums[found]
        if total > limit:
            shifts.append((at, found, start, kw / n))
            sums = dict.fromkeys(signs, zero)
    return (sums if any(s[0] for s in sums.values()) else None), shifts


def efficiency_shifts(telemetry: DataFrame, slack: float = 0.5, limit: float = 10.0, segment_readings: int = 10_000) -> DataFrame:
    """Times at which a machine has come to draw lastingly more or less power than its throughput explains.

    Two cumulative sums of standardized residuals, one for each direction, restart at 0 when one exceeds ``limit``.
    A machine's history is cut into segments of ``segment_readings`` timestamps that are followed side by side, each as if the
    sums were 0 at its start. Segments whose predecessor ended with other sums are then followed again from these, until
    none changes. As sums often return to 0, this soon settles; the result doesn't depend on the length of segments.
    """
    numbered = ordinal(power_residuals(telemetry).withColumn("_seg", hour_start("timestamp")), ["equipment_id"], "_seg", ["timestamp"])
    segments = numbered.groupBy("equipment_id", F.floor((F.col("_ord") - 1) / segment_readings).alias("segment")).agg(
        F.first("deviation").alias("deviation"), F.sort_array(F.collect_list(F.struct("timestamp", "residual"))).alias("readings"))
    segments = written(segments, "residual-segments")
    follow = F.udf(lambda state, deviation, readings: follow_sums(state, deviation, readings, slack, limit),
                   f"struct<state:{SUMS},shifts:{SHIFTS}>")

    def followed(rows: DataFrame) -> DataFrame:
        return rows.select("equipment_id", "segment", "before", follow("before", "deviation", "readings").alias("after"))

    done = written(followed(segments.withColumn("before", F.lit(None).cast(SUMS))), "followed")
    while True:
        previous = F.lag("after.state").over(Window.partitionBy("equipment_id").orderBy("segment"))
        stale = done.withColumn("previous", previous).where(~F.col("previous").eqNullSafe(F.col("before")))
        stale = written(stale.select("equipment_id", "segment", F.col("previous").alias("before")), "stale")
        if stale.isEmpty():
            break
        again = followed(segments.join(stale, ["equipment_id", "segment"]))
        done = written(done.join(stale, ["equipment_id", "segment"], "left_anti").unionByName(again), "followed")
    return done.select("equipment_id", F.inline("after.shifts"))


def daily_sensor_sketches(telemetry: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per day, machine and sensor, a mergeable quantile sketch of the values while running."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), present(c).alias("value")) for c in SENSORS])
    values = telemetry.where("status = 1").select(day_of("timestamp").alias("day"), "equipment_id", F.inline(cells)).where("value IS NOT NULL")
    return values.groupBy("day", "equipment_id", "column_name").agg(
        F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch"))


def monthly_envelopes(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per month, machine and sensor: count, median and the band that holds 98 % of the values, from daily sketches alone."""
    months = sketches.groupBy(F.trunc("day", "month").alias("month"), "equipment_id", "column_name").agg(
        F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch"))
    bounds = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99))]
    return months.select("month", "equipment_id", "column_name", F.kll_sketch_get_n_double("sketch").alias("n"), *bounds)
