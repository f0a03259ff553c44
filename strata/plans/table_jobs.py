"""Jobs that write a table by its days or hours and return what they wrote.

With a ``folder``, repeated runs share one table: each replaces the partitions that
it has rows of and leaves the others, so running one again changes nothing.
Without it, every call writes a new table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.events import utc_date_of_ts
from strata.plans import ad_jobs, telemetry_jobs
from strata.plans.context import Telemetry
from strata.sources import sinks
from strata.sources.workspace import run_folder


def _written(df: DataFrame, job: str, keys: list[str], folder: str | None) -> DataFrame:
    path = folder or run_folder(df.sparkSession, job)
    sinks.overwrite_partitions(df, path, keys)
    return sinks.read_written(df.sparkSession, path, df.schema)


def _by_day(df: DataFrame, time: Column, job: str, folder: str | None) -> DataFrame:
    dated = df.withColumn("day", F.date_format(utc_date_of_ts(time), "yyyy-MM-dd"))
    return _written(dated, job, ["day"], folder).drop("day")


def _apart(df: DataFrame, good: Column, job: str, folder: str | None) -> DataFrame:
    """Write good rows and all others to two tables, ``accepted`` and ``rejected``."""
    path, good = folder or run_folder(df.sparkSession, job), F.coalesce(good, F.lit(False))
    staged = sinks.stage_table(df, run_folder(df.sparkSession, job))
    tables = {"accepted": staged.where(good), "rejected": staged.where(~good)}
    return sinks.stage_table(tables["accepted"], f"{path}/accepted").unionByName(sinks.stage_table(tables["rejected"], f"{path}/rejected"))


def move_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The move table, by the UTC day of each move."""
    return _by_day(telemetry_jobs.move_fact(spark, data_dir), F.col("move_ts"), "move_table", folder)


def round_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The round table, by the UTC day on which each round started."""
    rounds = telemetry_jobs.round_fact_frame(Telemetry(spark, data_dir)).drop(*telemetry_jobs.ROUND_INTERNALS)
    return _written(rounds, "round_table", ["day"], folder).drop("day")


def game_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The game table, by the UTC day on which each game ended."""
    games = telemetry_jobs.game_fact_frame(Telemetry(spark, data_dir))
    return _written(games, "game_table", ["day"], folder).drop("day")


def game_detail_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What each game's end event reports, by the UTC day of the end."""
    return _by_day(telemetry_jobs.game_detail(spark, data_dir), F.col("end_ts"), "game_detail_table", folder)


def revive_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Revive offers, clicks and revives of each round, by the UTC day of the first of them."""
    return _written(Telemetry(spark, data_dir).revives, "revive_table", ["day"], folder).drop("day")


def deal_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The deal of each round, by its UTC day."""
    return _by_day(telemetry_jobs.deal_rounds(spark, data_dir), F.col("deal_ts"), "deal_table", folder)


def safety_report_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The creative-safety report, by arrival hour."""
    report = ad_jobs.creative_safety_report(spark, data_dir)
    return _written(report, "safety_report_table", ["dt", "hour"], folder).select(*report.columns)


def checked_event_dates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Events with how far their client clock is off; those too far off are kept apart."""
    return _apart(telemetry_jobs.accept_event_dates(spark, data_dir), F.col("accepted"), "event_dates", folder)


def checked_rounds(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The data-quality code of every round; rejected rounds are kept apart with theirs."""
    return _apart(telemetry_jobs.round_validity(spark, data_dir), F.col("code") == 1, "checked_rounds", folder)
