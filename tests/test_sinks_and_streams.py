"""Writes are repeatable and streams resume from their checkpoints."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import ad_jobs, pipeline_jobs
from strata.sources import sinks, workspace


def test_partition_overwrite_replaces_only_written_partitions(spark):
    base = tempfile.mkdtemp(prefix="sink-") + "/t"
    schema = "dt string, hour string, v long"
    sinks.overwrite_partitions(spark.createDataFrame([("d1", "00", 1), ("d1", "01", 2)], schema), base, ["dt", "hour"])
    sinks.overwrite_partitions(spark.createDataFrame([("d1", "01", 5)], schema), base, ["dt", "hour"])
    sinks.overwrite_partitions(spark.createDataFrame([("d1", "01", 5)], schema), base, ["dt", "hour"])
    got = sorted(tuple(r) for r in sinks.read_written(spark, base, spark.createDataFrame([], schema).schema)
                 .select("dt", "hour", "v").collect())
    assert got == [("d1", "00", 1), ("d1", "01", 5)]


def test_serving_export_replaces_the_hour_or_leaves_it(spark):
    base, name = tempfile.mkdtemp(prefix="serve-"), workspace.run_table("serving_test")
    schema = "dt string, hour string, k string, n long"
    first = spark.createDataFrame([("d1", "00", "a", 1), ("d1", "01", "b", 2), ("d1", "01", None, 3)], schema)

    def export(rows, hour):
        served = sinks.serving_export(sinks.fill_for_serving(rows), name, base, "d1", hour, ["n"])
        return sorted((r.k, r.n) for r in served.collect())

    assert export(first, "00") == [("a", 1)]
    assert export(first, "01") == export(first, "01") == [("-", 3), ("b", 2)]
    # A wrong count or a counter that does not fit stops the export before the hour changes.
    with pytest.raises(sinks.ExportMismatch):
        sinks.publish_hours(first.where("hour = '00'"), name, base, [("d1", "01")], expected=5)
    with pytest.raises(ValueError):
        export(spark.createDataFrame([("d1", "01", "c", -1)], schema), "01")
    assert spark.table(name).count() == 3
    # An hour without rows becomes empty; the other stays.
    assert export(first.where("hour = '00'"), "01") == []
    assert [r.k for r in spark.table(name).collect()] == ["a"]


def test_hourly_ad_runs_share_their_tables(spark, data_root):
    d, base, name = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="hours-"), workspace.run_table("hours_test")
    for hour in ("00", "04", "04", "16"):
        counts = {r.table_name: r.rows for r in pipeline_jobs.hourly_ad_run(spark, d, "2025-06-02", hour, name, base).collect()}
        assert counts["hourly_ad_funnel"] == counts["funnel_serving_export"] > 0
    assert counts["alert_serving_export"] > 0
    ran = F.col("hour").isin("00", "04", "16") & (F.col("dt") == "2025-06-02")
    for table, job in (("funnel", ad_jobs.hourly_ad_funnel), ("safety_report", ad_jobs.creative_safety_report)):
        want = job(spark, d).where(ran)
        got = spark.table(f"{name}_{table}").select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_daily_run_resumes_and_shards_combine(spark, data_root):
    from strata.plans import pipeline_jobs
    d = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="daily-")
    run = lambda **more: {r.table_name: r.rows for r in pipeline_jobs.daily_telemetry_run(spark, d, **more).collect()}
    files = lambda folder, day: {f"{top}/{f}" for top, _, names in os.walk(f"{folder}/tables") for f in names if f"day={day}" in top}
    whole = run(day="2025-06-03", folder=folder)
    before = files(folder, "2025-06-03")
    assert whole["move_fact"] > 0 and run(day="2025-06-03", folder=folder) == whole
    # Another day, and a restatement of it, leave the first day's files as they are.
    other = run(day="2025-06-04", folder=folder)
    assert other != whole and files(folder, "2025-06-04")
    pipeline_jobs.telemetry_restatement(spark, d, "2025-06-05", lag=1, folder=folder).collect()
    assert files(folder, "2025-06-03") == before
    assert {x.split("day=")[1][:10] for x in files(folder, "")} == {"2025-06-03", "2025-06-04"}
    # A restatement leaves nothing of what the day held before.
    again = lambda place: sorted(map(repr, pipeline_jobs.telemetry_restatement(spark, d, "2025-06-05", lag=1, folder=place).collect()))
    fresh = tempfile.mkdtemp(prefix="restated-")
    assert again(folder) == again(fresh)
    rows = lambda place, name: sorted(map(repr, spark.read.parquet(f"{place}/tables/{name}/day=2025-06-04").collect()))
    assert all(rows(folder, name) == rows(fresh, name) for name in ("move_fact", "round_fact", "game_fact"))
    # Shard runs add up in one folder.
    shared, summed = tempfile.mkdtemp(prefix="shards-"), {}
    for shards in [(1, 4), (5, 7), (8, 10)]:
        for name, rows in run(day="2025-06-03", shard_ranges=[shards], folder=shared).items():
            summed[name] = summed.get(name, 0) + rows
    assert summed == whole
    assert spark.read.parquet(f"{shared}/tables/move_fact").count() == whole["move_fact"]


def test_client_json_hours_are_loaded_and_replaced(spark):
    src, base, name = tempfile.mkdtemp(prefix="json-"), tempfile.mkdtemp(prefix="loaded-"), workspace.run_table("json_test")

    def land(hour, *lines):
        os.makedirs(f"{src}/dt=2025-06-02/hour={hour}", exist_ok=True)
        with open(f"{src}/dt=2025-06-02/hour={hour}/part-0.json", "w") as fh:
            fh.write("\n".join(lines) + "\n")

    def load():
        return sorted((r.hour, r.status, r.uuid, r.city) for r in pipeline_jobs.client_json_load(spark, src, name, base).collect())

    # Made-up client log lines for the test: a good event, one with a far-off client
    # clock, one without a time, a truncated line, a list and a line of blanks.
    good = '{"uuid":"u1","city":"","properties":"{\\"game_id\\":1}","event_timestamp":1748822400000}'
    land("05", good, good, '{"uuid":"u2","city":" Köln ","event_timestamp":1600000000000}', '{"uuid":"u3"}', '{"uuid":"u4", "city":', "[1]", "  ")
    land("06", good)
    want = [("05", "accepted", "u1", "")] * 2 + [("05", "bad_date", "u2", " Köln "), ("05", "bad_date", "u3", None)]
    got = load()
    assert [r for r in got if r[1] != "corrupt"] == want + [("06", "accepted", "u1", "")]
    assert got.count(("05", "corrupt", None, None)) == 3
    assert {r.line for r in spark.table(f"{name}_quarantine").where("status = 'corrupt'").collect()} == {'{"uuid":"u4", "city":', "[1]", "  "}
    # The hour is landed again without faults: its old rows go from both tables.
    land("05", good)
    assert load() == [("05", "accepted", "u1", ""), ("06", "accepted", "u1", "")]
    assert spark.table(f"{name}_quarantine").count() == 0


def test_staged_tables_are_written_small(spark, tmp_path):
    sinks.stage_table(spark.range(3), str(tmp_path / "staged"))
    assert list((tmp_path / "staged").glob("*.zstd.parquet"))
