"""Overall equipment effectiveness: availability, performance and quality together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orewatch.functions import day_of, present, ratio
from orewatch.operators.downtime import downtime_interval_union, minutes_per_calendar_day
from orewatch.operators.kpis import nameplate_capacity_factor


def sample_quality(samples: DataFrame) -> DataFrame:
    """Per machine and day, the share of sampled mass on spec; impossible weighings don't count."""
    on_spec, total = present("on_spec_kg"), present("sample_kg")
    return (samples.where((total > 0) & on_spec.between(0, total))
            .groupBy(day_of("sampled_at").alias("day"), "equipment_id")
            .agg(ratio(F.sum("on_spec_kg") * 100.0, F.sum("sample_kg")).alias("quality_pct")))


def oee_daily(telemetry: DataFrame, downtime: DataFrame, equipment: DataFrame, samples: DataFrame) -> DataFrame:
    """Per machine and day, availability x performance x quality, with the three factors.

    A missing factor makes the product NULL; it is never taken as 100. Each input is
    reduced to one row per machine-day before the joins.
    """
    keys = ["day", "equipment_id"]
    performance = nameplate_capacity_factor(telemetry, equipment).select(
        *keys, F.col("capacity_factor_pct").alias("performance_pct"))
    outage = minutes_per_calendar_day(downtime_interval_union(downtime), "period_start", "period_end")
    joined = performance.join(outage, keys, "left").join(sample_quality(samples), keys, "left")
    available = (1440.0 - F.coalesce("minutes", F.lit(0.0))) * 100.0 / 1440.0
    return joined.select(*keys, available.alias("availability_pct"), "performance_pct", "quality_pct",
                         (available * F.col("performance_pct") * F.col("quality_pct") / 10000.0).alias("oee_pct"))
