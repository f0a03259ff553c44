"""Physical plans: pushdown, pruning, no Python or cartesian operators, and the
shuffle count of the move table."""

import re

import pytest

from strata.plans import ad_jobs, board_jobs, pipeline_jobs, report_jobs, telemetry_jobs
from strata.plans.context import Telemetry
from strata.sources.tables import read_table

JOBS = {
    "move_fact": telemetry_jobs.move_fact,
    "round_fact": telemetry_jobs.round_fact,
    "game_fact": telemetry_jobs.game_fact,
    "hourly_ad_funnel": ad_jobs.hourly_ad_funnel,
    "creative_safety_report": ad_jobs.creative_safety_report,
    "round_death_rate": board_jobs.round_death_rate,
    "board_complexity": board_jobs.board_complexity,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, data_root, name):
    plan = plan_of(JOBS[name](spark, f"{data_root}/sf0.001"))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_event_scan_is_pruned(spark, data_root):
    # Copies of a uuid are resolved across all event kinds first, so the kind
    # filter cannot reach the scan; the scan still reads only the needed columns.
    plan = plan_of(telemetry_jobs.move_fact(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "properties" in line]
    assert scans
    for scan in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
        for unused in ("install_datetime", "fps", "ip", "city", "ram", "disk"):
            assert f"{unused}#" not in columns


def test_partition_scan_pushes_its_filters(spark, data_root):
    # A day's scan of one event kind: both filters reach the Parquet reader.
    from strata.sources.tables import partition_scan
    df = partition_scan(spark, f"{data_root}/sf0.001", "game_events", dt="2025-06-03", events=["game_get_block_end"])
    plan = plan_of(df.select("uuid"))
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "IsNotNull(dt)" in pushed and "EqualTo(event_name,game_get_block_" in pushed



def test_move_table_shuffles_the_log_twice(spark, data_root):
    plan = plan_of(telemetry_jobs.move_fact(spark, f"{data_root}/sf0.001"))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    log_shuffles = [k for k in keys if "piece_id" not in k]
    assert len(log_shuffles) == 2
    assert any(k.startswith("uuid") for k in log_shuffles)
    assert any(k.startswith("player_id") for k in log_shuffles)


def test_funnel_filters_reach_the_scan(spark, data_root):
    from pyspark.sql import functions as F
    df = ad_jobs.hourly_ad_funnel(spark, f"{data_root}/sf0.001").where(F.col("dt") == "2025-06-03")
    plan = plan_of(df)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(dt), EqualTo(dt,2025-06-03)" in s for s in scans)


def test_staged_log_is_not_shuffled_again(spark, data_root, tmp_path):
    # Copies are removed once, before the log is written by game.
    from strata.operators import moves, rounds
    from strata.plans.context import Telemetry
    from strata.sources import sinks
    t = Telemetry(spark, f"{data_root}/sf0.001")
    staged = sinks.stage_bucketed(moves.keyed_log(t.raw), f"{tmp_path}/log", moves.GK)
    t = Telemetry(spark, f"{data_root}/sf0.001", raw=staged)
    for df in (moves.move_fact(t.sequence), rounds.round_rollup(t.round_sequence)):
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_of(df))
        assert not [k for k in keys if "piece_id" not in k]


def test_round_table_writes_only_what_it_reads(spark, data_root):
    written = Telemetry(spark, f"{data_root}/sf0.001").written_rollup.columns
    assert {"slot_order", "board_mask"} <= set(written)
    assert not {"board_before", "tray_text", "positions", "rule_score"} & set(written)


def test_game_reports_do_not_read_the_log_again(spark, data_root):
    report = report_jobs.experiment_arm_outcomes(spark, f"{data_root}/sf0.001")
    assert not [f for f in report.inputFiles() if "game_events.parquet" in f]


def test_restatement_works_out_shared_rows_once(spark, data_root, tmp_path, monkeypatch):
    d, day = f"{data_root}/sf0.001", {"run_day": "2025-06-05", "lag": 1}
    want = pipeline_jobs.telemetry_restatement(spark, d, **day).collect()
    assert all(r.rows for r in want)
    # Made up for the test: every event comes twice, and some players log one without a game or payload.
    events = read_table(spark, d, "game_events")
    odd = events.limit(5).selectExpr("* EXCEPT (uuid, event_name, properties, game_id, game_type, round_id)", "concat('odd-', uuid) AS uuid",
                                     "'unknown' AS event_name", *[f"CAST(NULL AS STRING) AS {c}" for c in ("properties", "game_id", "game_type", "round_id")])
    events.union(events).unionByName(odd).write.parquet(f"{tmp_path}/game_events.parquet")
    for name in ("pieces", "player_flags", "player_arms"):
        read_table(spark, d, name).write.parquet(f"{tmp_path}/{name}.parquet")
    inputs, written, write_tables, write_day = [], {}, pipeline_jobs._write_day_tables, pipeline_jobs.sinks.overwrite_day
    monkeypatch.setattr(pipeline_jobs, "_write_day_tables", lambda t, *args: inputs.append(t.raw) or write_tables(t, *args))
    monkeypatch.setattr(pipeline_jobs.sinks, "overwrite_day", lambda df, path, *args: written.update({path.split("/")[-1]: df}) or write_day(df, path, *args))
    assert pipeline_jobs.telemetry_restatement(spark, str(tmp_path), **day).collect() == want
    # The day's games are looked for once, and neither payloads nor boards are read again for these tables.
    assert "Join" not in plan_of(inputs[0])
    for name in ("game_detail", "round_fact", "game_fact"):
        assert "Generate" not in plan_of(written[name])
