"""Data-quality checks: repeated keys, range rules, audit findings and constraints.

Checks report and never clean: they return the offending keys or rows and
leave the input unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orewatch.functions import day_of, minutes_between, record_key, strip_ws
from orewatch.operators.kpis import one_day
from orewatch.schemas import DEFAULT_RANGE_RULES, FINDING_COLUMNS, TELEMETRY_KEY, TELEMETRY_VALUES

TELEMETRY_TABLE = "fact_telemetry"


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that occurs on more than one row; key columns only.

    NULL key parts compare equal to each other, as in a grouping.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)


def _breaks(df: DataFrame, column: str, lo: float, hi: float) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        # NaN sorts above every number in Spark, so it must be excluded explicitly.
        return (c < lo) | ((c > hi) & ~F.isnan(c))
    return (c < lo) | (c > hi)


def broken_rules(df: DataFrame, rules: Mapping[str, tuple[float, float]] = DEFAULT_RANGE_RULES) -> Column:
    """How many of the range rules a row breaks."""
    return sum((F.coalesce(_breaks(df, c, float(lo), float(hi)).cast("int"), F.lit(0)) for c, (lo, hi) in rules.items()),
               F.lit(0))


def range_violations(df: DataFrame, rules: Mapping[str, tuple[float, float]] = DEFAULT_RANGE_RULES) -> DataFrame:
    """One row per (input row, broken rule): the row plus ``_col``, ``_lo`` and ``_hi``.

    Bounds are inclusive; NULL and NaN break nothing; a rule on a column the
    input lacks is skipped.  All rules are checked in one scan: each row builds
    the array of rules it breaks and ``inline`` expands it.
    """
    active = [(c, float(lo), float(hi)) for c, (lo, hi) in rules.items() if c in df.columns]
    if not active:
        return df.select(
            "*",
            F.lit(None).cast("string").alias("_col"),
            F.lit(None).cast("double").alias("_lo"),
            F.lit(None).cast("double").alias("_hi"),
        ).where(F.lit(False))
    broken = [
        F.when(_breaks(df, c, lo, hi), F.struct(F.lit(c).alias("_col"), F.lit(lo).alias("_lo"), F.lit(hi).alias("_hi")))
        for c, lo, hi in active
    ]
    any_broken = None
    for c, lo, hi in active:
        cond = _breaks(df, c, lo, hi)
        any_broken = cond if any_broken is None else (any_broken | cond)
    rules_broken = F.filter(F.array(*broken), lambda x: x.isNotNull())
    return df.where(any_broken).select("*", F.inline(rules_broken))


def _finding(keys_df: DataFrame, check: str, severity: str, table: str = TELEMETRY_TABLE, by: Sequence[str] = ()) -> DataFrame:
    return keys_df.select(
        *by,
        F.lit(table).alias("table_name"),
        record_key(*TELEMETRY_KEY).alias("record_key"),
        F.lit(check).alias("check_name"),
        F.lit("FAIL").alias("check_result"),
        F.lit(severity).alias("severity"),
    )


def duplicate_findings(telemetry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repeated telemetry keys as findings ``duplicate_key`` / ``HIGH``, looked for within each value of ``by``."""
    return _finding(duplicate_keys(telemetry, [*TELEMETRY_KEY, *by]), "duplicate_key", "HIGH", by=by)


def range_findings(telemetry: DataFrame, rules=DEFAULT_RANGE_RULES, by: Sequence[str] = ()) -> DataFrame:
    """One ``out_of_range`` / ``MEDIUM`` finding per distinct key, and value of ``by``, with a broken rule."""
    checked = [c for c in rules if c in telemetry.columns]
    keys = range_violations(telemetry.select(*TELEMETRY_KEY, *by, *checked), rules)
    return _finding(keys.select(*TELEMETRY_KEY, *by).distinct(), "out_of_range", "MEDIUM", by=by)


def telemetry_findings(telemetry: DataFrame, by: Sequence[str] = ()) -> list[DataFrame]:
    """The telemetry audit findings in logging order: duplicates, then ranges."""
    return [duplicate_findings(telemetry, by), range_findings(telemetry, by=by)]


def number_findings(findings: Sequence[DataFrame], start_after: int = 0, buckets: int = 64) -> DataFrame:
    """Give findings dense ids ``start_after + 1 ..`` with each list entry after the previous.

    A single global ``row_number`` would send every finding to one task.  Instead
    findings are hashed into ``buckets`` groups per list entry, numbered inside
    each group, and shifted by the running count of the groups before it, taken
    from a table of at most ``len(findings) * buckets`` counts.
    """
    parts = [f.select(*FINDING_COLUMNS).withColumn("_part", F.lit(i)) for i, f in enumerate(findings)]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    allf = allf.withColumn("_bucket", F.pmod(F.xxhash64("record_key", "table_name"), F.lit(buckets)))
    within = Window.partitionBy("_part", "_bucket").orderBy(*FINDING_COLUMNS)
    numbered = allf.withColumn("_rn", F.row_number().over(within))
    counts = allf.groupBy("_part", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # offsets holds at most len(findings) * buckets rows, so broadcasting it is bounded.
    out = numbered.join(F.broadcast(offsets), ["_part", "_bucket"])
    return out.select(
        (F.lit(start_after) + F.col("_off") + F.col("_rn")).cast("long").alias("dq_id"),
        *FINDING_COLUMNS,
    )


def audit_rows(findings: Sequence[DataFrame], start_after: int = 0, buckets: int = 64) -> DataFrame:
    """Findings as audit-log rows: dense ids after ``start_after`` and the load time."""
    return number_findings(findings, start_after, buckets).withColumn("created_ts", F.current_timestamp())


def constraint_violations(equipment: DataFrame, telemetry: DataFrame, downtime: DataFrame,
                          lab_assays: DataFrame, power_prices: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows that break the declared keys, NOT NULL columns and equipment foreign keys.

    One row per distinct (table_name, check_name, record_key).
    """
    registered = equipment.select("equipment_id").distinct()

    def finding(df: DataFrame, table: str, keys: Sequence[str], check: str, severity: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            record_key(*keys).alias("record_key"),
            F.lit(check).alias("check_name"),
            F.lit("FAIL").alias("check_result"),
            F.lit(severity).alias("severity"),
        )

    tel_key = ["timestamp", "equipment_id"]
    dt_key = ["equipment_id", "start_ts"]
    parts = [
        finding(duplicate_keys(equipment, ["equipment_id"]), "equipment", ["equipment_id"], "duplicate_key", "HIGH"),
        finding(duplicate_keys(telemetry, tel_key), "telemetry", tel_key, "duplicate_key", "HIGH"),
        finding(duplicate_keys(lab_assays, ["date"]), "lab_assays", ["date"], "duplicate_key", "HIGH"),
        finding(duplicate_keys(power_prices, ["date"]), "power_prices", ["date"], "duplicate_key", "HIGH"),
        finding(duplicate_keys(targets, ["equipment_id"]), "equipment_targets", ["equipment_id"],
                "duplicate_key", "HIGH"),
        finding(equipment.where(F.col("area").isNull()), "equipment", ["equipment_id"], "not_null", "MEDIUM"),
        finding(telemetry.where(F.col("timestamp").isNull() | F.col("equipment_id").isNull() | F.col("area").isNull()),
                "telemetry", tel_key, "not_null", "MEDIUM"),
        finding(downtime.where(F.col("equipment_id").isNull() | F.col("start_ts").isNull() | F.col("end_ts").isNull()),
                "downtime", dt_key, "not_null", "MEDIUM"),
        finding(telemetry.select(*tel_key).where(F.col("equipment_id").isNotNull())
                .join(registered, "equipment_id", "left_anti"), "telemetry", tel_key, "foreign_key", "MEDIUM"),
        finding(downtime.select(*dt_key).where(F.col("equipment_id").isNotNull())
                .join(registered, "equipment_id", "left_anti"), "downtime", dt_key, "foreign_key", "MEDIUM"),
        finding(targets.select("equipment_id").where(F.col("equipment_id").isNotNull())
                .join(registered, "equipment_id", "left_anti"), "equipment_targets", ["equipment_id"],
                "foreign_key", "MEDIUM"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["table_name", "check_name", "record_key"])


def unregistered_equipment_readings(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per telemetry tag absent from the register: readings, first and last reading time."""
    per_tag = telemetry.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_tag.join(equipment.select("equipment_id"), "equipment_id", "left_anti")


def _area_key(c: str) -> Column:
    return F.lower(strip_ws(c))


def area_mismatch_readings(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Registered machines whose readings report an area other than the register's."""
    per_area = (
        telemetry.where(F.col("area").isNotNull())
        .groupBy("equipment_id", F.col("area").alias("reported_area"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    reg = equipment.select("equipment_id", F.col("area").alias("registered_area"))
    j = per_area.join(reg, "equipment_id", "inner")
    return j.where(_area_key("reported_area") != _area_key("registered_area")).select(
        "equipment_id", "reported_area", "registered_area", "readings")


def id_near_misses(telemetry: DataFrame, downtime: DataFrame, equipment: DataFrame) -> DataFrame:
    """Unregistered tags matched to the registered tag they equal after trimming and lower-casing."""
    reg = equipment.select(F.col("equipment_id").alias("registered_id"))
    reg_keyed = reg.select("registered_id", F.lower(strip_ws("registered_id")).alias("_k"))

    def raw(df: DataFrame, source: str) -> DataFrame:
        tags = (
            df.where(F.col("equipment_id").isNotNull())
            .groupBy(F.col("equipment_id").alias("raw_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        tags = tags.join(reg, tags["raw_id"] == reg["registered_id"], "left_anti")
        return tags.select(F.lit(source).alias("source_table"), "raw_id", "rows",
                           F.lower(strip_ws("raw_id")).alias("_k"))

    both = raw(telemetry, "telemetry").unionByName(raw(downtime, "downtime"))
    return both.join(reg_keyed, "_k", "inner").select("source_table", "raw_id", "registered_id", "rows")


def target_conflicts(targets: DataFrame, equipment: DataFrame) -> DataFrame:
    """Machines with repeated target rows: row count, distinct threshold versions, registered flag."""
    thresholds = F.struct("target_utilization_pct", "max_specific_energy_kwhpt", "min_throughput_tph")
    g = targets.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(thresholds).alias("versions"))
    reg = equipment.select("equipment_id", F.lit(True).alias("_reg")).dropDuplicates(["equipment_id"])
    return g.where(F.col("rows") >= 2).join(reg, "equipment_id", "left").select(
        "equipment_id", "rows", "versions", F.coalesce("_reg", F.lit(False)).alias("registered"))


def duplicate_reading_conflicts(telemetry: DataFrame) -> DataFrame:
    """Per repeated telemetry key: copies and distinct value versions (re-send vs correction)."""
    versions = F.struct(*TELEMETRY_VALUES)
    g = telemetry.groupBy(*TELEMETRY_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(versions).alias("versions"))
    return g.where(F.col("copies") > 1)


TELEMETRY_PROFILE_COLUMNS = ["timestamp", "equipment_id", "area", "throughput_tph", "power_kw",
                             "temperature_c", "pressure_kpa", "status", "ingested_at"]


def column_null_profile(telemetry: DataFrame) -> DataFrame:
    """Per day and telemetry column: rows, NULLs and NaNs (NaN is not NULL here).

    One aggregation pass computes all counters; the result is then unpivoted.
    """
    dtypes = dict(telemetry.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, c in enumerate(TELEMETRY_PROFILE_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if dtypes.get(c) in ("double", "float"):
            aggs.append(F.count_if(F.isnan(c)).alias(f"z{i}"))
            nans = F.col(f"z{i}")
        else:
            nans = F.lit(0).cast("long")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("nulls"),
                                nans.alias("nans")))
    per_day = telemetry.groupBy(day_of("timestamp").alias("day")).agg(*aggs)
    return per_day.select("day", F.inline(F.array(*entries)))


def daily_completeness(telemetry: DataFrame) -> DataFrame:
    """Per machine-day: readings, filled 5-minute slots out of 288, and the share filled."""
    slot = F.floor((F.hour("timestamp") * 60 + F.minute("timestamp")) / 5)
    g = telemetry.groupBy(day_of("timestamp").alias("day"), "equipment_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct(slot).alias("filled_slots"))
    return g.withColumn("completeness_pct", F.col("filled_slots") * 100.0 / 288)


def late_arrivals(telemetry: DataFrame, threshold_minutes: float = 60.0) -> DataFrame:
    """Per machine-day, readings stored more than ``threshold_minutes`` after their timestamp."""
    delay = minutes_between("timestamp", "ingested_at")
    late = telemetry.select(day_of("timestamp").alias("day"), "equipment_id", delay.alias("delay")).where(
        F.col("delay") > threshold_minutes)
    return late.groupBy("day", "equipment_id").agg(
        F.count(F.lit(1)).alias("late_readings"), F.max("delay").alias("max_delay_min"))


def available_days(telemetry: DataFrame) -> DataFrame:
    """Days with telemetry, the latest marked as the default reporting day.

    The window runs over the distinct days only, one row per calendar day.
    """
    days = telemetry.select(day_of("timestamp").alias("day")).distinct()
    latest = F.max("day").over(Window.partitionBy())
    return days.select("day", (F.col("day") == latest).alias("is_latest"))


def equipment_list(equipment: DataFrame) -> DataFrame:
    """Registered machines with their area as stored."""
    return equipment.select("equipment_id", "area")


def equipment_timeseries(telemetry: DataFrame, day=None, equipment_id: str | None = None) -> DataFrame:
    """Readings with day, throughput, power and status; optionally one day or machine."""
    out = one_day(telemetry, day).select(day_of("timestamp").alias("day"), "timestamp", "equipment_id", "throughput_tph",
                           "power_kw", "status")
    if equipment_id is not None:
        out = out.where(F.col("equipment_id") == equipment_id)
    return out
