"""Production and energy accounting: true running time, restated days, losses and overruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orewatch.functions import day_of, hour_start, minutes_between, present, ratio, reason_key, strip_ws
from orewatch.operators import kpis
from orewatch.operators.downtime import minutes_per_calendar_day, outage_periods, valid_intervals
from orewatch.operators.sequences import spread
from orewatch.schemas import DEFAULT_RANGE_RULES, SAMPLE_HOURS, SAMPLE_MINUTES, TELEMETRY_VALUES

PLANNED_WORK = ["maintenance", "liner change"]
NUMBERS = ["throughput_tph", "power_kw", "temperature_c", "pressure_kpa"]


def time_weighted_production(telemetry: DataFrame, longest_minutes: int = SAMPLE_MINUTES) -> DataFrame:
    """Per machine and day: covered and running hours, tonnes and energy over the time readings really cover.

    A timestamp stands for the time until the machine's next one, at most ``longest_minutes``.
    Windows run within a clock hour of a machine.  Since nothing after ``longest_minutes`` matters, each
    hour only needs to see the first minutes of the next, so those readings are copied into it.
    """
    longest = F.make_dt_interval(mins=F.lit(longest_minutes))
    hour = hour_start("timestamp")
    near_start = F.col("timestamp") < hour + longest
    hours = F.when(near_start, F.array(hour, hour - F.make_dt_interval(hours=F.lit(1)))).otherwise(F.array(hour))
    readings = telemetry.where(F.col("timestamp").isNotNull()).select(
        "equipment_id", "timestamp", present("throughput_tph").alias("tph"), present("power_kw").alias("kw"),
        F.coalesce(F.col("status") == 1, F.lit(False)).alias("running"), F.explode(hours).alias("_hour"))
    # Distinct values, so that a reading sent twice changes nothing. Adding 0 makes one value of 0 and -0.
    values = lambda c: F.collect_set(F.col(c) + 0.0)
    mean = lambda c: ratio(F.aggregate(c, F.lit(0.0), lambda total, value: total + value), F.size(c)).alias(c)
    instants = spread(readings, telemetry.count(), "equipment_id", "_hour").groupBy("equipment_id", "_hour", "timestamp").agg(
        values("tph").alias("tph"), values("kw").alias("kw"), F.bool_and("running").alias("running"))
    instants = instants.select("equipment_id", "_hour", "timestamp", mean("tph"), mean("kw"), "running")
    following = F.lead("timestamp").over(Window.partitionBy("equipment_id", "_hour").orderBy("timestamp"))
    minutes = F.least(F.coalesce(minutes_between("timestamp", following), F.lit(float(longest_minutes))),
                      F.lit(float(longest_minutes)))
    covered = instants.withColumn("hours", minutes / 60.0).where(F.col("_hour") == hour)
    totals = covered.groupBy(day_of("timestamp").alias("day"), "equipment_id").agg(
        F.sum("hours").alias("covered_hours"),
        F.sum(F.when(F.col("running"), F.col("hours")).otherwise(0.0)).alias("running_hours"),
        F.sum(F.col("tph") * F.col("hours")).alias("tons"), F.sum(F.col("kw") * F.col("hours")).alias("kwh"))
    return totals.withColumn("specific_energy_kwhpt", ratio("kwh", "tons"))


def kpi_restatements(telemetry: DataFrame) -> DataFrame:
    """Per machine and day: readings, tonnes and energy as known at the day's end, and after all later arrivals.

    Rows with the same machine and timestamp are versions of one reading; the latest-ingested one
    counts, or the mean of those that arrived together.
    """
    keys = ["equipment_id", "timestamp"]
    versions = telemetry.groupBy(*keys, "ingested_at").agg(
        F.avg(present("throughput_tph")).alias("tph"), F.avg(present("power_kw")).alias("kw"))
    in_time = F.when(F.col("ingested_at") < F.date_add(day_of("timestamp"), 1).cast("timestamp_ntz"), F.col("ingested_at"))
    readings = versions.groupBy(*keys).agg(
        F.count(in_time).alias("versions_in_time"),
        F.max_by("tph", in_time).alias("closing_tph"), F.max_by("tph", "ingested_at").alias("final_tph"),
        F.max_by("kw", in_time).alias("closing_kw"), F.max_by("kw", "ingested_at").alias("final_kw"))
    amount = lambda c: F.sum(c) * SAMPLE_HOURS
    return readings.groupBy(day_of("timestamp").alias("day"), "equipment_id").agg(
        F.count_if(F.col("versions_in_time") > 0).alias("closing_readings"), F.count(F.lit(1)).alias("final_readings"),
        amount("closing_tph").alias("closing_tons"), amount("final_tph").alias("final_tons"),
        amount("closing_kw").alias("closing_kwh"), amount("final_kw").alias("final_kwh"))


def lost_tonnes_by_reason(telemetry: DataFrame, downtime: DataFrame) -> DataFrame:
    """Per machine and stoppage reason: minutes stopped, and the tonnes its mean running rate would have made.

    Overlapping reports of one reason count once; time reported under two reasons counts for each.
    """
    # Normalized reasons are lower case, so this text stands for a missing one only.
    missing = F.lit("MISSING")
    stops = downtime.withColumn("reason_key", F.coalesce(reason_key("reason"), missing))
    lost = outage_periods(stops, ["equipment_id", "reason_key"]).groupBy("equipment_id", "reason_key").agg(
        F.sum("minutes").alias("outage_min"))
    rates = telemetry.where("status = 1").groupBy("equipment_id").agg(
        F.avg(present("throughput_tph")).alias("running_avg_tph"))
    return lost.join(rates, "equipment_id", "left").select(
        "equipment_id", F.nullif("reason_key", missing).alias("reason_key"), "outage_min", "running_avg_tph",
        (F.col("running_avg_tph") * F.col("outage_min") / 60.0).alias("lost_tons"))


def energy_overrun_cost(telemetry: DataFrame, targets: DataFrame, power_prices: DataFrame) -> DataFrame:
    """Per machine and month: energy used beyond the target kWh per tonne, and its cost at each day's price.

    Conflicting targets of a machine give a row each. The overrun of days without a price is listed apart.
    """
    days = kpis.daily_summary(telemetry).where("total_tons IS NOT NULL AND total_kwh IS NOT NULL")
    limit = "max_specific_energy_kwhpt"
    limits = targets.select("equipment_id", present(limit).alias(limit)).where(F.col(limit).isNotNull()).distinct()
    overrun = F.greatest(F.col("total_kwh") - F.col("total_tons") * F.col(limit), F.lit(0.0))
    priced = (days.join(limits, "equipment_id").withColumn("overrun", overrun)
              .join(kpis.daily_price(power_prices), "day", "left"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return priced.groupBy(F.trunc("day", "month").alias("month"), "equipment_id", limit).agg(
        total(F.col("total_kwh")).alias("total_kwh"), total(F.col("overrun")).alias("overrun_kwh"),
        total(F.col("overrun") / 1000.0 * F.col("usd_per_mwh")).alias("overrun_cost_usd"),
        total(F.when(F.col("usd_per_mwh").isNull(), F.col("overrun"))).alias("unpriced_overrun_kwh"))


def maintenance_effect(telemetry: DataFrame, downtime: DataFrame, hours: int = 24) -> DataFrame:
    """Per maintenance stop: running readings, mean throughput and kWh per tonne in the ``hours`` before and after it.

    Hours that lie wholly inside a stop's span are taken from hourly totals; readings themselves are
    joined only in the two hours at its edges.
    """
    stop = ["equipment_id", "start_ts", "end_ts"]
    stops = valid_intervals(downtime).where(reason_key("reason").isin(PLANNED_WORK)).select(*stop).distinct()
    span, one_hour = F.make_dt_interval(hours=F.lit(hours)), F.make_dt_interval(hours=F.lit(1))
    side = lambda name, lo, hi: F.struct(F.lit(name).alias("side"), lo.alias("lo"), hi.alias("hi"))
    sides = stops.select(*stop, F.inline(F.array(side("before", F.col("start_ts") - span, F.col("start_ts")),
                                                 side("after", F.col("end_ts"), F.col("end_ts") + span))))
    last = hour_start(F.col("hi") - F.make_dt_interval(secs=F.lit(0.000001)))
    by_hour = sides.select("*", F.explode(F.sequence(hour_start("lo"), last, one_hour)).alias("hour"))
    whole = (F.col("hour") >= F.col("lo")) & (F.col("hour") + one_hour <= F.col("hi"))

    running = telemetry.where("status = 1").select(
        "equipment_id", "timestamp", hour_start("timestamp").alias("hour"), F.lit(1).cast("long").alias("readings"),
        present("throughput_tph").alias("tph"), present("throughput_tph").isNotNull().cast("long").alias("tph_n"),
        present("power_kw").alias("kw"))
    measures = ["readings", "tph", "tph_n", "kw"]
    hourly = running.groupBy("equipment_id", "hour").agg(*[F.sum(m).alias(m) for m in measures])
    at_edges = by_hour.where(~whole).join(running, ["equipment_id", "hour"]).where(
        (F.col("timestamp") >= F.col("lo")) & (F.col("timestamp") < F.col("hi")))
    columns = [*stop, "side", *measures]
    parts = by_hour.where(whole).join(hourly, ["equipment_id", "hour"]).select(*columns).unionByName(at_edges.select(*columns))

    of = lambda name, measure: F.sum(F.when(F.col("side") == name, F.col(measure)))
    counts = [F.coalesce(of(s, "readings"), F.lit(0)).alias(f"{s}_readings") for s in ("before", "after")]
    means = [ratio(of(s, "tph"), of(s, "tph_n")).alias(f"{s}_avg_tph") for s in ("before", "after")]
    energy = [ratio(of(s, "kw"), of(s, "tph")).alias(f"{s}_kwhpt") for s in ("before", "after")]
    # Every stop takes part once without readings, so that it has a row of its own in any case.
    bare = stops.select(*stop, F.lit(None).cast("string").alias("side"),
                        *[F.lit(None).cast(parts.schema[m].dataType).alias(m) for m in measures])
    return parts.unionByName(bare).groupBy(*stop).agg(*counts, *means, *energy)


def production_report(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Tonnes, energy and utilization by day and by month, each per machine, process area and whole plant.

    Readings are summed per machine and day in one scan; grouping sets over these few rows make all six levels.
    ``scope`` and ``period`` tell totals from groups whose area is unknown.
    """
    areas = equipment.select("equipment_id", F.lower(strip_ws("area")).alias("area"))
    readings = kpis.reading_measures(telemetry)
    days = readings.groupBy("day", "equipment_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("running").alias("running"), F.sum("tph").alias("tph"), F.sum("kw").alias("kw"))
    days = days.join(areas, "equipment_id", "left").withColumn("month", F.trunc("day", "month"))
    levels = [[period, *scope] for period in ("day", "month") for scope in (["area", "equipment_id"], ["area"], [])]
    # The count of machines needs their tags as a measure beside the grouping column.
    sums = days.withColumn("tag", F.col("equipment_id")).groupingSets(levels, "day", "month", "area", "equipment_id").agg(
        F.grouping("day").alias("by_month"), F.grouping("area").alias("all_areas"), F.grouping("equipment_id").alias("all_machines"),
        F.count_distinct("tag").alias("machines"), *[F.sum(c).alias(c) for c in ("readings", "running", "tph", "kw")])
    scope = F.when(F.col("all_machines") == 0, "machine").when(F.col("all_areas") == 0, "area").otherwise("plant")
    total = lambda c: F.col(c) * SAMPLE_HOURS
    return sums.select(
        scope.alias("scope"), F.when(F.col("by_month") == 1, "month").otherwise("day").alias("period"),
        F.when(F.col("by_month") == 1, F.col("month")).otherwise(F.col("day")).alias("period_start"), "area", "equipment_id", "machines", "readings",
        (F.col("running") * 100.0 / F.col("readings")).alias("utilization_pct"), total("tph").alias("total_tons"), total("kw").alias("total_kwh"),
        ratio("kw", "tph").alias("specific_energy_kwhpt"))


def metal_production_daily(telemetry: DataFrame, equipment: DataFrame, lab_assays: DataFrame) -> DataFrame:
    """Per process area and day: dry tonnes, contained metal and energy per tonne of metal, by the day's mean assays.

    ``moisture_pct`` holds a fraction, ``ore_grade_pct`` a percentage. Days without assays keep their rows.
    """
    assays = lab_assays.groupBy(F.col("date").alias("day")).agg(
        F.avg(present("moisture_pct")).alias("moisture"), F.avg(present("ore_grade_pct")).alias("grade"))
    dry = F.col("total_tons") * (1 - F.col("moisture"))
    metal = dry * F.col("grade") / 100
    return kpis.area_daily_kpis(telemetry, equipment).join(assays, "day", "left").select(
        "day", "area", "total_kwh", dry.alias("dry_tons"), metal.alias("metal_tons"), ratio("total_kwh", metal).alias("kwh_per_metal_ton"))


def peak_demand(telemetry: DataFrame, equipment: DataFrame, minutes: int = 15) -> DataFrame:
    """Per day, the interval in which registered machines together drew the most power, and what each drew then.

    Readings outside the default range of power are left out, since a single false one would make the peak.
    """
    valid = telemetry.where(F.col("power_kw").between(*DEFAULT_RANGE_RULES["power_kw"])).join(
        equipment.select("equipment_id"), "equipment_id", "left_semi")
    start = hour_start("timestamp") + F.make_dt_interval(mins=F.floor(F.minute("timestamp") / minutes).cast("int") * minutes)
    demand = valid.groupBy(start.alias("interval_start"), "equipment_id").agg(F.avg("power_kw").alias("machine_kw"))
    plant = demand.groupBy("interval_start").agg(F.sum("machine_kw").alias("plant_kw"))
    # Rounded, so that sums that differ by the order of their terms only still tie.
    earliest_highest = F.struct(-F.round("plant_kw", 6), "interval_start")
    peaks = plant.groupBy(day_of("interval_start").alias("day")).agg(F.min_by(F.struct("interval_start", "plant_kw"), earliest_highest).alias("peak"))
    return demand.join(peaks.select("day", "peak.*"), "interval_start").select(
        "day", "equipment_id", "interval_start", "plant_kw", "machine_kw", ratio(F.col("machine_kw") * 100, "plant_kw").alias("share_pct"))


def machine_day_mart(telemetry: DataFrame, equipment: DataFrame, downtime: DataFrame, power_prices: DataFrame,
                     lab_assays: DataFrame) -> DataFrame:
    """One row per registered machine and calendar day of the telemetry's span, also for days without readings."""
    span = telemetry.agg(day_of(F.min("timestamp")).alias("first"), day_of(F.max("timestamp")).alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    machines = equipment.select("equipment_id", F.lower(strip_ws("area")).alias("area"))
    rows = machines.withColumn("day", F.explode(F.sequence(first, last)))
    totals = kpis.daily_machine_totals(telemetry)
    utilization = (F.col("running_rows") * 100.0 / F.col("rows")).alias("utilization_pct")
    kwh, tons = F.col("kw_sum") * SAMPLE_HOURS, F.col("tph_sum") * SAMPLE_HOURS
    made = totals.join(kpis.daily_price(power_prices), "day", "left").select(
        "day", "equipment_id", F.col("rows").alias("readings"), utilization, tons.alias("total_tons"), kwh.alias("total_kwh"),
        ratio(kwh, tons).alias("specific_energy_kwhpt"), (kwh / 1000 * F.col("usd_per_mwh")).alias("energy_cost_usd"))
    # Outages are clipped to the span first, so one left open for years isn't cut into all its days.
    periods = outage_periods(downtime, ["equipment_id"]).select(
        "equipment_id", F.greatest("period_start", first.cast("timestamp_ntz")).alias("period_start"),
        F.least("period_end", F.date_add(last, 1).cast("timestamp_ntz")).alias("period_end")).where("period_start < period_end")
    outages = minutes_per_calendar_day(periods, "period_start", "period_end")
    assays = lab_assays.groupBy(F.col("date").alias("day")).agg(
        *[F.avg(present(c)).alias(c) for c in ("bond_work_index_kwhpt", "ore_grade_pct")])
    return rows.join(made, ["day", "equipment_id"], "left").join(outages, ["day", "equipment_id"], "left").join(assays, "day", "left").select(
        "day", "equipment_id", "area", F.coalesce("readings", F.lit(0)).alias("readings"), "utilization_pct", "total_tons", "total_kwh",
        "specific_energy_kwhpt", "energy_cost_usd", F.coalesce("minutes", F.lit(0.0)).alias("outage_min"), "bond_work_index_kwhpt", "ore_grade_pct")


def load_changes(telemetry: DataFrame) -> DataFrame:
    """Per load date and machine-day, how many readings a load added, changed or sent again unchanged.

    A reading's content is the set of distinct values that arrived last. All steps need a reading's versions
    together, so one shuffle by reading serves them all.
    """
    number = lambda c: present(c) + F.lit(0.0)  # one zero instead of two
    values = [F.struct(number(c).alias("value"), F.isnan(c).alias("nan")).alias(c) if c in NUMBERS else F.col(c) for c in TELEMETRY_VALUES]
    versions = telemetry.repartition("equipment_id", "timestamp").groupBy("equipment_id", "timestamp", "ingested_at").agg(
        F.sort_array(F.collect_set(F.struct(*values))).alias("content"))
    loads = versions.groupBy("equipment_id", "timestamp", day_of("ingested_at").alias("load_date")).agg(
        F.max_by("content", "ingested_at").alias("content"))
    before = F.lag("content").over(Window.partitionBy("equipment_id", "timestamp").orderBy("load_date"))
    kinds = loads.select("load_date", day_of("timestamp").alias("day"), "equipment_id", before.isNull().alias("new"),
                         (before == F.col("content")).alias("same"))
    return kinds.groupBy("load_date", "day", "equipment_id").agg(
        F.count_if(F.col("new")).alias("added"), F.count_if(F.expr("NOT new AND NOT same")).alias("changed"), F.count_if(F.expr("NOT new AND same")).alias("unchanged"))
