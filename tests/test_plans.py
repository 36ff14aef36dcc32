"""Physical-plan checks: no Python in the hot path, pruned scans, one scan for all range rules."""

from __future__ import annotations

from orewatch.plans import downtime, kpis, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(kpis.daily_summary(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "temperature_c" not in scan and "ingested_at" not in scan and "throughput_tph" in scan


def test_range_rules_scan_telemetry_once(spark, sf0001):
    plan = _plan(quality.range_violations(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "Generate inline" in plan


def test_kpis_aggregate_before_joining_targets(spark, sf0001):
    plan = _plan(kpis.daily_kpis(spark, sf0001))
    depth = lambda word: next(len(line) - len(line.lstrip(" :+-")) for line in plan.splitlines() if word in line)
    assert depth("Join") < depth("partial_")  # what is deeper in the tree runs first


def test_day_filter_prunes_warehouse_partitions(spark, sf0001):
    from orewatch.operators import kpis as kpi_ops
    from orewatch.operators import quality as quality_ops
    from orewatch.plans import warehouse
    from orewatch.session import scratch_dir
    from orewatch.sources.tables import read_table

    wh = scratch_dir(spark, "test-prune")
    warehouse.overwrite_table(read_table(spark, sf0001, "telemetry").drop("ingested_at"), wh, "fact_telemetry")
    stored = warehouse.read_warehouse_table(spark, wh, "fact_telemetry")
    targets = read_table(spark, sf0001, "equipment_targets")
    for result in (kpi_ops.daily_summary(stored, day="2026-05-02"), quality_ops.equipment_timeseries(stored, day="2026-05-02"),
                   kpi_ops.telemetry_with_targets(stored, targets, day="2026-05-02")):
        scan = [line for line in _plan(result).splitlines() if "FileScan parquet" in line and "PartitionFilters: [isnotnull(day" in line][0]
        assert "2026-05-02" in scan and "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in scan
