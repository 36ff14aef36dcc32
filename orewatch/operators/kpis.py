"""Production KPIs: utilization, tonnes, energy and specific energy.

Every KPI follows one plan shape: readings are reduced per group with partial
(map-side) aggregation first, and only the small per-group result is joined to
targets, the asset register or prices.  A machine that holds a large share of
all readings therefore never concentrates in one join task; the aggregation
pre-combines its rows inside every scan task.

Two sets of NULL rules exist side by side:

* KPI rules (``daily_kpis``): a sum without any value is 0.
* SQL rules (``daily_summary``, ``equipment_kpis`` and most reports): a sum
  without any value is NULL.

Every reading stands for one 5-minute sample (``SAMPLE_HOURS``) whatever the
actual spacing, and a NULL status counts as not running.  NaN counts as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orewatch.functions import day_of, hour_start, on_day, parse_day, present, ratio, strip_ws
from orewatch.schemas import SAMPLE_HOURS, TELEMETRY_INGESTED

H = SAMPLE_HOURS


def reading_measures(telemetry: DataFrame) -> DataFrame:
    """Readings with ``day`` plus NaN-free ``tph`` and ``kw`` and a ``running`` flag.

    A stored ``day`` column (a day-partitioned table) is replaced by the derived one.
    """
    return telemetry.drop("day").select(
        "*",
        day_of("timestamp").alias("day"),
        present("throughput_tph").alias("tph"),
        present("power_kw").alias("kw"),
        F.coalesce(F.col("status") == 1, F.lit(False)).alias("running"),
    )


def _reading_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("running")).alias("running_rows"),
        F.sum("tph").alias("tph_sum"),
        F.count("tph").alias("tph_n"),
        F.sum("kw").alias("kw_sum"),
    ]


def aggregate_readings(telemetry: DataFrame, *keys: Column | str) -> DataFrame:
    """Per-group reading totals: rows, running rows, throughput and power sums.

    ``keys`` may refer to ``day`` and the other columns of ``reading_measures``.
    """
    return reading_measures(telemetry).groupBy(*keys).agg(*_reading_aggs())


def one_day(telemetry: DataFrame, day=None, column: str = "timestamp") -> DataFrame:
    """Readings of one reporting day, or all readings when ``day`` is None.

    An invalid day gives an empty result rather than an error.  On a table laid
    out by ``day`` the same day also prunes partitions.
    """
    if day is None:
        return telemetry
    cond = on_day(column, day)
    d = parse_day(day)
    if "day" in telemetry.columns and d is not None:
        cond = cond & (F.col("day") == F.lit(d.isoformat()).cast("date"))
    return telemetry.where(cond)


def daily_machine_totals(telemetry: DataFrame, day=None) -> DataFrame:
    """One row per (day, equipment_id) with reading totals, tags as stored."""
    return aggregate_readings(one_day(telemetry, day), "day", "equipment_id")


def _utilization(rows: str = "rows", running: str = "running_rows") -> Column:
    return ratio(F.col(running) * 100.0, F.col(rows))


def _sql_tons(m: Column | None = None) -> Column:
    total = F.col("tph_sum") if m is None else F.col("tph_sum") * m
    return total * H


def _sql_kwh(m: Column | None = None) -> Column:
    total = F.col("kw_sum") if m is None else F.col("kw_sum") * m
    return total * H


def target_thresholds(targets: DataFrame) -> DataFrame:
    """Distinct (equipment_id, min, max) threshold pairs with their row multiplicity.

    A reading joined to targets appears once per matching target row, so equal
    repeated target rows multiply every sum by ``multiplicity`` while leaving
    means and shares unchanged.  NULL thresholds group as one value.
    """
    return (
        targets.select(
            "equipment_id",
            present("min_throughput_tph").alias("min_throughput_tph"),
            present("max_specific_energy_kwhpt").alias("max_specific_energy_kwhpt"),
        )
        .groupBy("equipment_id", "min_throughput_tph", "max_specific_energy_kwhpt")
        .agg(F.count(F.lit(1)).alias("multiplicity"))
    )


def telemetry_with_targets(telemetry: DataFrame, targets: DataFrame, day=None) -> DataFrame:
    """Every reading, or those of one ``day``, with its machine's min throughput and max specific energy.

    A reading appears once per exactly matching target row and once with NULL
    thresholds when nothing matches.
    """
    tg = targets.select("equipment_id", "min_throughput_tph", "max_specific_energy_kwhpt")
    return (
        one_day(telemetry, day).drop("day").join(tg, "equipment_id", "left")
        .select(
            day_of("timestamp").alias("day"),
            *[c for c in TELEMETRY_INGESTED.fieldNames() if c in telemetry.columns],
            "min_throughput_tph", "max_specific_energy_kwhpt",
        )
    )


def _with_thresholds(totals: DataFrame, targets: DataFrame, keep_unmatched: bool) -> DataFrame:
    joined = totals.join(target_thresholds(targets), "equipment_id", "left" if keep_unmatched else "inner")
    return joined.withColumn("multiplicity", F.coalesce("multiplicity", F.lit(1)))


def with_target_flags(rows: DataFrame) -> DataFrame:
    """Add whether mean throughput and specific energy meet their thresholds; false if either side is NULL."""
    return rows.select(
        "*",
        F.coalesce(F.col("avg_throughput_tph") >= F.col("min_throughput_tph"), F.lit(False)).alias(
            "meets_min_throughput"),
        F.coalesce(F.col("specific_energy_kwhpt") <= F.col("max_specific_energy_kwhpt"), F.lit(False)).alias(
            "meets_max_specific_energy"),
    )


def _kpi_measures(multiplicity: Column) -> list[Column]:
    """KPI columns of grouped readings, KPI NULL rules."""
    tons = F.coalesce(_sql_tons(multiplicity), F.lit(0.0))
    kwh = F.coalesce(_sql_kwh(multiplicity), F.lit(0.0))
    return [_utilization().alias("utilization_pct"), tons.alias("total_tonnage_t"), kwh.alias("total_energy_kwh"),
            ratio(kwh, tons).alias("specific_energy_kwhpt"), ratio("tph_sum", "tph_n").alias("avg_throughput_tph")]


def machine_day_kpis(telemetry: DataFrame) -> DataFrame:
    """The columns of ``daily_kpis`` that need no targets, for every machine-day with readings."""
    return daily_machine_totals(telemetry).select("day", "equipment_id", *_kpi_measures(F.lit(1)))


def daily_kpis(telemetry: DataFrame, targets: DataFrame, day=None) -> DataFrame:
    """Flagship per machine-day KPIs with target compliance, KPI NULL rules.

    Groups are (day, equipment_id, min_throughput_tph, max_specific_energy_kwhpt);
    a group with a NULL threshold (or a machine without targets) is dropped and
    conflicting target rows give one row each.
    """
    m = F.col("multiplicity")
    rows = _with_thresholds(daily_machine_totals(telemetry, day), targets, keep_unmatched=False).where(
        F.col("min_throughput_tph").isNotNull() & F.col("max_specific_energy_kwhpt").isNotNull()
    )
    out = rows.select(
        "day", "equipment_id", "min_throughput_tph", "max_specific_energy_kwhpt",
        *_kpi_measures(m),
    )
    return with_target_flags(out)


def target_compliance(telemetry: DataFrame, targets: DataFrame, day=None) -> DataFrame:
    """Per machine-day target flags for every machine with readings.

    As ``daily_kpis`` but NULL thresholds are kept as a group value and machines
    without targets get NULL thresholds; a comparison with a NULL side is false.
    """
    m = F.col("multiplicity")
    rows = _with_thresholds(daily_machine_totals(telemetry, day), targets, keep_unmatched=True)
    tons = F.coalesce(_sql_tons(m), F.lit(0.0))
    kwh = F.coalesce(_sql_kwh(m), F.lit(0.0))
    out = rows.select(
        "day", "equipment_id", "min_throughput_tph", "max_specific_energy_kwhpt",
        ratio("tph_sum", "tph_n").alias("avg_throughput_tph"),
        ratio(kwh, tons).alias("specific_energy_kwhpt"),
    )
    return with_target_flags(out)


def daily_summary(telemetry: DataFrame, day=None) -> DataFrame:
    """Per machine-day mean throughput, tonnes, energy and specific energy, SQL NULL rules."""
    t = daily_machine_totals(telemetry, day)
    return t.select(
        "day", "equipment_id",
        ratio("tph_sum", "tph_n").alias("avg_tph"),
        _sql_tons().alias("total_tons"),
        _sql_kwh().alias("total_kwh"),
        ratio(_sql_kwh(), _sql_tons()).alias("specific_energy_kwhpt"),
    )


def equipment_kpis(telemetry: DataFrame, targets: DataFrame, equipment: DataFrame,
                   equipment_ids: list[str] | None = None, day=None) -> DataFrame:
    """Dashboard KPI table for registered (or the chosen) machines, SQL NULL rules.

    Machines without complete targets are kept with NULL thresholds; repeated
    target rows multiply sums.
    """
    registered = equipment.select("equipment_id")
    if equipment_ids is not None:
        registered = registered.where(F.col("equipment_id").isin(list(equipment_ids)))
    totals = daily_machine_totals(telemetry, day).join(registered, "equipment_id", "left_semi")
    m = F.col("multiplicity")
    rows = _with_thresholds(totals, targets, keep_unmatched=True)
    return rows.select(
        "day", "equipment_id",
        ratio("tph_sum", "tph_n").alias("avg_tph"),
        _sql_tons(m).alias("total_tons"),
        _sql_kwh(m).alias("total_kwh"),
        _utilization().alias("utilization_pct"),
        "min_throughput_tph", "max_specific_energy_kwhpt",
        ratio(_sql_kwh(m), _sql_tons(m)).alias("specific_energy_kwhpt"),
    )


def fleet_headline(kpis: DataFrame) -> DataFrame:
    """Per-day headline over ``equipment_kpis`` rows: unweighted means of machine values."""
    return kpis.groupBy("day").agg(
        F.count(F.lit(1)).alias("equipment_count"),
        F.avg("utilization_pct").alias("avg_utilization_pct"),
        F.coalesce(F.sum("total_tons"), F.lit(0.0)).alias("total_tons"),
        F.avg("specific_energy_kwhpt").alias("avg_specific_energy_kwhpt"),
    )


def hourly_kpis(telemetry: DataFrame) -> DataFrame:
    """Per machine and clock hour: readings, utilization, tonnes, energy, specific energy."""
    t = aggregate_readings(telemetry, hour_start("timestamp").alias("hour"), "equipment_id")
    return t.select(
        "hour", "equipment_id",
        F.col("rows").alias("readings"),
        _utilization().alias("utilization_pct"),
        _sql_tons().alias("tons"),
        _sql_kwh().alias("kwh"),
        ratio(_sql_kwh(), _sql_tons()).alias("specific_energy_kwhpt"),
    )


def shift_of(ts: str = "timestamp", day_start_hour: int = 6, shift_hours: int = 12):
    """(shift_date, shift) of a reading: 12-hour day and night shifts starting at ``day_start_hour``.

    A night shift that crosses midnight belongs to the date it started, so a
    reading at 02:00 is on the previous date's night shift.
    """
    shifted = F.col(ts) - F.make_dt_interval(hours=F.lit(day_start_hour))
    return day_of(shifted), F.when(F.hour(shifted) < shift_hours, F.lit("day")).otherwise(F.lit("night"))


def shift_kpis(telemetry: DataFrame, day_start_hour: int = 6) -> DataFrame:
    """Per machine and shift: readings, utilization, tonnes, energy and specific energy."""
    shift_date, shift = shift_of("timestamp", day_start_hour)
    t = aggregate_readings(telemetry, shift_date.alias("shift_date"), shift.alias("shift"), "equipment_id")
    return t.select(
        "shift_date", "shift", "equipment_id",
        F.col("rows").alias("readings"),
        _utilization().alias("utilization_pct"),
        _sql_tons().alias("tons"),
        _sql_kwh().alias("kwh"),
        ratio(_sql_kwh(), _sql_tons()).alias("specific_energy_kwhpt"),
    )


def monthly_kpis(telemetry: DataFrame) -> DataFrame:
    """Per machine and calendar month (first day of month) over all readings."""
    t = aggregate_readings(telemetry, F.trunc("day", "month").alias("month"), "equipment_id")
    return t.select(
        "month", "equipment_id",
        _utilization().alias("utilization_pct"),
        _sql_tons().alias("total_tons"),
        _sql_kwh().alias("total_kwh"),
        ratio(_sql_kwh(), _sql_tons()).alias("specific_energy_kwhpt"),
        ratio("tph_sum", "tph_n").alias("avg_tph"),
    )


def area_daily_kpis(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per process area (from the register, trimmed, lower-cased) and day.

    Only readings of registered tags count; the reading's own area is ignored.
    """
    areas = equipment.select("equipment_id", F.lower(strip_ws("area")).alias("area"))
    t = daily_machine_totals(telemetry).join(areas, "equipment_id", "inner")
    g = t.groupBy("day", "area").agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum("rows").alias("rows"),
        F.sum("running_rows").alias("running_rows"),
        F.sum("tph_sum").alias("tph_sum"),
        F.sum("kw_sum").alias("kw_sum"),
    )
    return g.select(
        "day", "area", "machines",
        _utilization().alias("utilization_pct"),
        _sql_tons().alias("total_tons"),
        _sql_kwh().alias("total_kwh"),
        ratio(_sql_kwh(), _sql_tons()).alias("specific_energy_kwhpt"),
    )


def daily_price(power_prices: DataFrame) -> DataFrame:
    """Per date: mean of present prices (identical repeats change nothing)."""
    return power_prices.groupBy(F.col("date").alias("day")).agg(
        F.avg(present("usd_per_mwh")).alias("usd_per_mwh"))


def daily_energy_cost(telemetry: DataFrame, power_prices: DataFrame) -> DataFrame:
    """Per machine-day energy priced at that day's power price."""
    s = daily_summary(telemetry).select("day", "equipment_id", "total_kwh")
    j = s.join(daily_price(power_prices), "day", "left")
    return j.select(
        "day", "equipment_id", "total_kwh", "usd_per_mwh",
        (F.col("total_kwh") / 1000.0 * F.col("usd_per_mwh")).alias("energy_cost_usd"),
    )


def plant_daily_totals(telemetry: DataFrame) -> DataFrame:
    """Per day, plant-wide tonnes and energy over all readings (SQL NULL rules)."""
    t = aggregate_readings(telemetry, "day")
    return t.select(
        "day",
        _sql_tons().alias("total_tons"),
        _sql_kwh().alias("total_kwh"),
        ratio(_sql_kwh(), _sql_tons()).alias("specific_energy_kwhpt"),
    )


def plant_daily_cost(telemetry: DataFrame, power_prices: DataFrame) -> DataFrame:
    """Per day, plant energy, cost and cost per tonne."""
    j = plant_daily_totals(telemetry).join(daily_price(power_prices), "day", "left")
    cost = F.col("total_kwh") / 1000.0 * F.col("usd_per_mwh")
    return j.select(
        "day", "total_tons", "total_kwh", "usd_per_mwh",
        cost.alias("energy_cost_usd"),
        ratio(cost, "total_tons").alias("cost_per_tonne_usd"),
    )


def hardness_vs_energy(telemetry: DataFrame, lab_assays: DataFrame) -> DataFrame:
    """Per day, plant specific energy beside the day's mean assayed hardness and grade."""
    assay = lab_assays.groupBy(F.col("date").alias("day")).agg(
        F.avg(present("bond_work_index_kwhpt")).alias("bond_work_index_kwhpt"),
        F.avg(present("ore_grade_pct")).alias("ore_grade_pct"),
    )
    return plant_daily_totals(telemetry).join(assay, "day", "left")


def downtime_vs_utilization(telemetry: DataFrame, downtime: DataFrame) -> DataFrame:
    """Per machine-day utilization beside stoppage count and minutes (full outer)."""
    util = daily_machine_totals(telemetry).select(
        "day", "equipment_id", _utilization().alias("utilization_pct"))
    stops = (
        downtime.where(F.col("equipment_id").isNotNull())
        .groupBy(day_of("start_ts").alias("day"), "equipment_id")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("duration_min").alias("total_downtime_min"))
    )
    j = util.join(stops, ["day", "equipment_id"], "full")
    return j.select(
        "day", "equipment_id", "utilization_pct",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("total_downtime_min", F.lit(0.0)).alias("total_downtime_min"),
    )


def nameplate_capacity_factor(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per registered machine-day, mean running throughput as a share of rated capacity."""
    running = (
        reading_measures(telemetry)
        .groupBy("day", "equipment_id")
        .agg(F.avg(F.when(F.col("running"), F.col("tph"))).alias("running_avg_tph"))
    )
    rated = equipment.where(F.col("nameplate_tph").isNotNull()).select("equipment_id", "nameplate_tph")
    j = running.join(rated, "equipment_id", "inner")
    return j.select(
        "day", "equipment_id", "nameplate_tph", "running_avg_tph",
        ratio(F.col("running_avg_tph") * 100.0, F.col("nameplate_tph").cast("double")).alias(
            "capacity_factor_pct"),
    )


def target_utilization_gap(telemetry: DataFrame, targets: DataFrame) -> DataFrame:
    """Per machine-day utilization against each distinct target utilization of the machine."""
    util = daily_machine_totals(telemetry).select(
        "day", "equipment_id", _utilization().alias("utilization_pct"))
    tg = (
        targets.select("equipment_id", present("target_utilization_pct").alias("target_utilization_pct"))
        .where(F.col("target_utilization_pct").isNotNull())
        .distinct()
    )
    j = util.join(tg, "equipment_id", "inner")
    return j.select(
        "day", "equipment_id", "target_utilization_pct", "utilization_pct",
        (F.col("utilization_pct") - F.col("target_utilization_pct")).alias("gap_pct"),
        (F.col("utilization_pct") >= F.col("target_utilization_pct")).alias("meets_target"),
    )


def interval_quantities(telemetry: DataFrame) -> DataFrame:
    """Each reading's rates converted into one 5-minute sample's tonnes and kWh."""
    return telemetry.select(
        "timestamp", "equipment_id", "throughput_tph", "power_kw",
        (present("throughput_tph") * H).alias("tons"),
        (present("power_kw") * H).alias("kwh"),
    )


def top_specific_energy_machines(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` machines with the highest specific energy, ranked from 1."""
    from pyspark.sql import Window

    w = Window.partitionBy("day").orderBy(F.col("specific_energy_kwhpt").desc(), F.col("equipment_id").asc())
    ranked = summary.where(F.col("specific_energy_kwhpt").isNotNull()).select(
        "day", "equipment_id", "specific_energy_kwhpt", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "equipment_id", "specific_energy_kwhpt")
