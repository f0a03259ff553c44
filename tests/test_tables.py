"""Jobs that write tables: where rows go, what comes back, and what a rerun changes."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import ad_jobs, table_jobs, telemetry_jobs


def _rows(df):
    return sorted(map(repr, df.collect()))


def _folders(path, key):
    return {top.split(f"{key}=")[1].split("/")[0] for top, _, files in os.walk(path) if f"{key}=" in top and files}


@pytest.mark.parametrize("write,job,key", [
    (table_jobs.game_detail_table, telemetry_jobs.game_detail, "day"),
    (table_jobs.deal_table, telemetry_jobs.deal_rounds, "day"),
    (table_jobs.revive_table, telemetry_jobs.revive_rounds, "day"),
    (table_jobs.safety_report_table, ad_jobs.creative_safety_report, "dt"),
], ids=lambda x: getattr(x, "__name__", x))
def test_written_tables_hold_the_results(spark, data_root, tmp_path, write, job, key):
    d = f"{data_root}/sf0.001"
    want = job(spark, d)
    first = write(spark, d, str(tmp_path))
    assert first.columns == want.columns and _rows(first) == _rows(want)
    assert _rows(write(spark, d, str(tmp_path))) == _rows(want)  # a rerun replaces, and adds nothing
    assert len(_folders(tmp_path, key)) > 1


def test_game_details_lie_under_the_day_of_their_end(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    table_jobs.game_detail_table(spark, d, str(tmp_path))
    days = spark.read.parquet(str(tmp_path)).select("day", F.date_format("end_ts", "yyyy-MM-dd").alias("own")).distinct().collect()
    assert days and all(str(r.day) == r.own for r in days)


def test_rejected_rows_are_kept_apart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    found = table_jobs.checked_event_dates(spark, d, str(tmp_path))
    assert _rows(found) == _rows(telemetry_jobs.accept_event_dates(spark, d))
    for name, accepted in (("accepted", True), ("rejected", False)):
        assert {r.accepted for r in spark.read.parquet(f"{tmp_path}/{name}").select("accepted").distinct().collect()} == {accepted}
