"""Batch-wise loading: merged tables, KPIs, stops in between, and unreadable values. All file contents are made up."""

import pytest
from pyspark.sql import Row

from orewatch.operators import kpis
from orewatch.plans import refresh
from orewatch.session import scratch_dir
from orewatch.sources import feeds

HEADER = "timestamp,equipment_id,throughput_tph,power_kw,status"
FILES = {
    "in/1/telemetry.csv": [HEADER, "2026-02-01 08:00:00,M1,100,50,1", "2026-02-01 08:05:00,M1,200,50,1",
                           "2026-02-01 08:05:00,M1,300,50,1", "2026-02-01 08:00:00,M2,90,9000,1", "soon,M1,1,1,1"],
    "in/1/benchmarks.csv": ["equipment_id,min_throughput_tph,max_specific_energy_kwhpt", "M1,150,1", ",1,1"],
    "in/2/telemetry.csv": [HEADER, "2026-02-01 08:00:00,M1,NA,70,0", "2026-02-02 08:00:00,M1,80,40,1"],
    "in/2/benchmarks.csv": ["equipment_id,min_throughput_tph,max_specific_energy_kwhpt", "M2,95,"],
    "in/3/telemetry.csv": [HEADER, "2026-02-02 09:00:00,M2,10,40,1"],
    "in/3/benchmarks.csv": ["equipment_id,min_throughput_tph,max_specific_energy_kwhpt", "M1,400,1"],
}


def landing(spark, files=FILES):
    return spark.createDataFrame([(path, number, line) for path, lines in files.items() for number, line in enumerate(lines, 1)],
                                 "file_path string, line_no int, line string")


def table(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(scope="module")
def warehouse(spark):
    folder = scratch_dir(spark, "refresh-test")
    assert refresh.load_new_batches(spark, landing(spark), folder) == ["in/1", "in/2", "in/3"]
    return folder


def test_later_batches_replace_readings_and_targets(spark, warehouse):
    got = {(str(r.day), r.equipment_id): r for r in refresh.current_kpis(spark, warehouse).collect()}
    assert len(got) == 4
    first = got["2026-02-01", "M1"]
    assert (first.min_throughput_tph, first.utilization_pct, first.avg_throughput_tph) == (400.0, 50.0, 300.0)
    assert first.total_tonnage_t == pytest.approx(25.0) and first.total_energy_kwh == pytest.approx(10.0)
    assert not first.meets_min_throughput and first.meets_max_specific_energy
    other = got["2026-02-01", "M2"]
    assert (other.min_throughput_tph, other.max_specific_energy_kwhpt, other.meets_max_specific_energy) == (95.0, None, False)
    findings = spark.read.parquet(f"{warehouse}/findings")
    assert table(findings.select("check_name", "record_key")) == [
        ("duplicate_key", "2026-02-01 08:05:00|M1"), ("out_of_range", "2026-02-01 08:00:00|M2")]
    assert spark.read.parquet(f"{warehouse}/quarantined_readings").count() == 1
    assert spark.read.parquet(f"{warehouse}/quarantined_targets").count() == 1


@pytest.mark.parametrize("stop_at", ["targets", "loads"])
def test_a_stopped_load_starts_again(spark, warehouse, monkeypatch, stop_at):
    stopped = scratch_dir(spark, "refresh-test")
    locate = refresh.table_location
    calls = []

    def failing(folder, name):
        calls.append(name)
        if name == stop_at and calls.count(name) > 4:
            raise KeyboardInterrupt
        return locate(folder, name)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "table_location", failing)
        with pytest.raises(KeyboardInterrupt):
            refresh.load_new_batches(spark, landing(spark), stopped)
    assert refresh.load_new_batches(spark, landing(spark), stopped)
    assert refresh.load_new_batches(spark, landing(spark), stopped) == []
    for view in (refresh.current_kpis, refresh.current_readings, refresh.current_targets):
        assert table(view(spark, stopped)) == table(view(spark, warehouse))
    for name in ("findings", "quarantined_readings", "quarantined_targets"):
        assert table(spark.read.parquet(f"{stopped}/{name}")) == table(spark.read.parquet(f"{warehouse}/{name}"))


def test_many_waiting_batches_need_few_passes(spark, monkeypatch):
    # Made-up batches that correct one reading and repeat it within themselves.
    folder, load, passes = scratch_dir(spark, "refresh-test"), refresh.load_batches, []
    files = {f"in/{i:02}/telemetry.csv": [HEADER, f"2026-02-01 08:00:00,M1,{i},50,1", f"2026-02-01 08:00:00,M1,{100 + i},50,1"]
             for i in range(20)}

    def counted(*args):
        passes.append(args[3])
        load(*args)

    monkeypatch.setattr(refresh, "load_batches", counted)
    assert len(refresh.load_new_batches(spark, landing(spark, files), folder)) == 20
    assert len(passes) == 5 and sum(passes, []) == [f"in/{i:02}" for i in range(20)]
    assert [r.avg_throughput_tph for r in refresh.current_kpis(spark, folder).collect()] == [119.0]
    assert spark.read.parquet(f"{folder}/findings").groupBy("batch").count().where("count = 1").count() == 20


def test_refreshed_kpis_equal_those_of_the_merged_tables(spark, warehouse):
    complete = refresh.current_kpis(spark, warehouse).where("min_throughput_tph + max_specific_energy_kwhpt IS NOT NULL")
    assert table(complete) == table(kpis.daily_kpis(refresh.current_readings(spark, warehouse),
                                                    refresh.current_targets(spark, warehouse)))


def test_unreadable_values_are_listed(spark):
    lines = landing(spark, {
        "in/1/telemetry.csv": ["status,extra,timestamp,equipment_id,power_kw", '1.5,ERR,2026-02-30 10:00:00,M1,"1,5"',
                               "1.0,,2026-02-03T10:00:00Z,ERR,NaN", "9"],
        "in/1/power_prices.csv": ["date,usd_per_mwh", "2026-2-1,null", "2026-02-01,--"], "in/1/notes.txt": ["date", "ERR"]})
    assert set(feeds.feed_rejects(lines).collect()) == {
        Row("in/1/telemetry.csv", 2, "status", "1.5"), Row("in/1/telemetry.csv", 2, "timestamp", "2026-02-30 10:00:00"),
        Row("in/1/telemetry.csv", 2, "power_kw", "1,5"), Row("in/1/power_prices.csv", 2, "date", "2026-2-1"),
        Row("in/1/power_prices.csv", 3, "usd_per_mwh", "--")}
