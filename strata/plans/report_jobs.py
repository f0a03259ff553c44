"""Reporting jobs built on the game and exchange tables.

Each function takes (spark, data_dir) and returns the DataFrame it defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config
from strata.functions.events import join_on_keys, utc_date_of_ms, utc_date_of_ts
from strata.operators import events as ev_ops
from strata.operators import creatives, games, moves, search
from strata.operators.moves import G, R
from strata.plans.context import Telemetry
from strata.plans.telemetry_jobs import round_fact_frame


def _accepted_events(t: Telemetry) -> DataFrame:
    a = ev_ops.accept_event_dates(t.raw).where("accepted")
    return a.select("uuid", "distinct_id", "os", "country", utc_date_of_ms(F.col("event_timestamp")).alias("day"))


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _accepted_events(Telemetry(spark, data_dir))
    return a.groupBy("day", "os", "country").agg(F.count_distinct("distinct_id").alias("players"),
                                                 F.count_distinct("uuid").alias("events"))


def approx_daily_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate with 1% relative standard deviation (within 5%)."""
    a = _accepted_events(Telemetry(spark, data_dir))
    return a.groupBy("day", "os", "country").agg(
        F.approx_count_distinct("distinct_id", 0.01).cast("double").alias("players_est"))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.player_retention(Telemetry(spark, data_dir).raw)


def player_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.player_visits(Telemetry(spark, data_dir).raw)


def round_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return games.survival_curve(games.game_detail(t.game_events), t.rollup.select(*R, "board_before"))


def creative_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return creatives.creative_incidents(t.table("creative_alerts"), t.table("ad_impressions"), t.table("ad_clicks"))


def think_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    v = moves.valid_moves(Telemetry(spark, data_dir).sequence).where(
        F.col("think_s").isNotNull() & F.col("round_id").isNotNull() & (F.col("round_id") != -1))
    bracket = F.when(F.col("round_id") <= 5, 1).when(F.col("round_id") <= 10, 2).otherwise(3)
    v = v.where(F.col("round_id") >= 1).withColumn("bracket", bracket)
    return v.groupBy("game_mode", "bracket").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("think_s", 0.5, 10000).alias("p50"),
        F.percentile_approx("think_s", 0.9, 10000).alias("p90"),
    ).select("game_mode", F.col("bracket").cast("int"), "n", "p50", "p90")


def game_revenue_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-game ad views and revenue per end day and game mode.  Each ended game's
    detail and its ad totals come from the same per-game aggregate row."""
    ev = Telemetry(spark, data_dir).game_events.where(F.col("_d").isNotNull())
    views = F.col("inter_views") + F.col("rewarded_views") + F.col("banner_views")
    revenue = F.col("inter_revenue") + F.col("rewarded_revenue") + F.col("banner_revenue")
    j = ev.select(utc_date_of_ts(F.col("_d")["end_ts"]).alias("day"), "game_mode", views.alias("views"),
                  revenue.alias("revenue"))
    return j.groupBy("day", "game_mode").agg(
        F.count(F.lit(1)).alias("games"), F.sum("views").cast("bigint").alias("views"),
        F.sum("revenue").alias("revenue")).withColumn("revenue_per_game", F.col("revenue") / F.col("games"))


def player_game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    d = games.game_detail(Telemetry(spark, data_dir).game_events)
    day = utc_date_of_ts(F.col("end_ts"))
    return d.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.coalesce("game_seconds", F.lit(0))).cast("bigint").alias("play_seconds"),
        F.max("score").alias("best_score"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.count_if(F.col("os") == "ios").alias("ios_games"))


def _fact_with_detail(t: Telemetry) -> DataFrame:
    f = games.game_fact(t.written_game_events, round_fact_frame(t), t.snapshot)
    d = games.game_detail(t.written_game_events)
    return f.join(d.select(*G, "end_ts", "score", "revives", "travel_id", "travel_lv"),
                  [f[k].eqNullSafe(d[k]) for k in G], "inner").select(f["*"], "end_ts", "score", "revives",
                                                                     "travel_id", "travel_lv")


def experiment_arm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _fact_with_detail(Telemetry(spark, data_dir))
    return j.groupBy(utc_date_of_ts(F.col("end_ts")).alias("day"), F.col("latest_arm").alias("arm"), "game_mode").agg(
        F.count(F.lit(1)).alias("games"), F.count_distinct("player_id").alias("players"),
        F.avg("score").alias("mean_score"), F.avg("rounds").alias("mean_rounds"),
        F.round(F.avg((F.coalesce(F.col("revives"), F.lit(0)) > 0).cast("double")), 6).alias("revive_share"))


def level_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    j = _fact_with_detail(t).where(F.col("game_mode") == config.MODE_LEVELS)
    offered = t.revives.where(F.col("offers") > 0).select(*G).distinct().withColumn("_offer", F.lit(1))
    j = join_on_keys(j, offered, G)
    return j.groupBy(F.col("travel_id").alias("season"), F.col("travel_lv").alias("level")).agg(
        F.count(F.lit(1)).alias("games"), F.count_distinct("player_id").alias("players"),
        F.avg("rounds").alias("mean_rounds"),
        F.round(F.avg(F.coalesce("_offer", F.lit(0)).cast("double")), 6).alias("offer_share"))


def strategy_death_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.functions.events import dominant
    t = Telemetry(spark, data_dir)
    r = t.openings.select(*R, "actual", "is_final", "validity", "board_mask", F.sort_array("opening_tray").alias("tray_key"))
    dr = search.death_rate(t.states).select(*search.STATE, "rate")
    j = r.join(dr, search.STATE, "left").withColumn("rate", F.when(F.col("validity") == 1, F.coalesce("rate", F.lit(100.0))))
    return j.groupBy("game_mode", dominant(F.col("actual")).alias("strategy")).agg(
        F.count(F.lit(1)).alias("rounds"), F.count_if("is_final").alias("final_rounds"),
        F.avg("rate").alias("mean_death_rate")).select(
        "game_mode", "strategy", "rounds", "final_rounds",
        F.round(F.col("final_rounds") / F.col("rounds"), 6).alias("final_share"), "mean_death_rate")


def board_difficulty_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opening-board difficulty per game mode: rounds with a valid opening
    state, mean and approximate median and 90th-percentile complexity, mean
    death rate, and the share of rounds whose tray cannot be placed in full."""
    from strata.functions import boards
    t = Telemetry(spark, data_dir)
    r = t.openings.where(F.col("validity") == 1).select(
        *R, "board_mask", F.sort_array("opening_tray").alias("tray_key"),
        utc_date_of_ts(F.col("round_start")).alias("day"))
    states = t.states
    # A tray can be placed in full exactly if some path is alive.
    dr = search.death_rate(states).select(*search.STATE, "rate", "alive")
    j = r.join(dr, search.STATE, "left")
    j = boards.with_complexity(j, "board_mask")
    return j.groupBy("day", "game_mode").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.avg("complexity").alias("mean_complexity"),
        F.percentile_approx("complexity", 0.5, 10000).alias("p50_complexity"),
        F.percentile_approx("complexity", 0.9, 10000).alias("p90_complexity"),
        F.avg("rate").alias("mean_death_rate"),
        F.round(F.avg((F.col("alive") == 0).cast("double")), 6).alias("unsolvable_share"),
    )
