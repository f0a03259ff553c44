"""Game-telemetry jobs over a data directory of landed tables.

Each function takes (spark, data_dir) and returns the DataFrame it defines;
the operators it composes live in ``strata.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config
from strata.operators import events as ev_ops
from strata.operators import games, moves, rounds, search
from strata.operators.moves import G, GK, R
from strata.plans.context import Telemetry


def parsed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.parsed_moves(Telemetry(spark, data_dir).raw)


def move_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = Telemetry(spark, data_dir).sequence
    return seq.where(F.col("is_move") & F.col("player_id").isNotNull() & F.col("game_id").isNotNull()
                     & F.col("round_id").isNotNull()).select("uuid", *R, F.col("move_no").cast("int"))


def move_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = Telemetry(spark, data_dir).sequence
    return seq.where("is_move").select("uuid", "gap_s", "action_s", "think_s", F.col("gap_ok").alias("valid"))


def move_combo_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).sequence.where("is_move").select("uuid", "combo_state")


def move_clear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return moves.move_clear_score(t.raw, t.dims)


def piece_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return moves.piece_attributes(t.raw, t.dims)


def dominant_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.dominant_strategy(Telemetry(spark, data_dir).raw)


def game_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    v = moves.valid_moves(Telemetry(spark, data_dir).sequence)
    return v.select("uuid", "game_clears", "game_lines", "game_seconds", "game_score", "run_clears",
                    "run_lines", "run_seconds", "run_score", "score_before")


def move_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.move_fact(Telemetry(spark, data_dir).sequence)


def round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Telemetry(spark, data_dir).rollup
    return r.select(*R, "moves", "clears", "lines", "rule_score", "think_s", "empty_boards", "mean_lines",
                    "round_start", "round_end", "first_move_ts", F.col("max_lines_in_move").cast("int"))


def round_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Telemetry(spark, data_dir).rollup
    return r.select(*R, "board_before", "planned", "actual", "opening_tray")


def round_combo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Telemetry(spark, data_dir).rollup
    return r.select(*R, "combo_moves", "clear_combo_moves", "streaks", "r_clear_combo", "r_density",
                    "r_streak_len", "r_clear", "r_multi", "m5", "m10", "m15")


def round_move_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Telemetry(spark, data_dir).rollup
    return r.select(*R, "colors", "weights", "cells", "move_nos", "positions", "last_weight")


def round_slot_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).rollup.select(*R, "slot_order")


def round_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).rollup.select(*R, F.col("validity").cast("int").alias("code"))


def round_client_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.round_client_measures(Telemetry(spark, data_dir).sequence)


def round_player_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return rounds.round_player_labels(t.rollup, t.snapshot)


def revive_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).revives.drop("day")


def deal_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).deals


def player_day_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).snapshot.select("distinct_id", "dt", "is_sdk_sample", "game_way_type",
                                                      "latest_arm")


# Columns of the round frame that only other jobs read.
ROUND_INTERNALS = ("_g", "_m", "_r", "_actual")


def round_fact_frame(t: Telemetry) -> DataFrame:
    """The round table with its day and internal keys; solvability is searched
    only for endless-mode rounds that are final or revived."""
    solvable = search.solvability(search.search_states(rounds.searched_rounds(t.written_rollup), t.dims))
    return rounds.round_fact(t.written_rollup, t.snapshot, solvable)


def round_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_fact_frame(Telemetry(spark, data_dir)).drop("day", *ROUND_INTERNALS)


def _game_rollup(t: Telemetry) -> DataFrame:
    return games.game_rollup(t.rollup)


def game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _game_rollup(Telemetry(spark, data_dir))
    return g.select(*G, "rounds", "moves", "lines", "clears", "combo_moves", "streaks", "r_clear_combo",
                    "r_density", "r_streak_len", "r_clear", "r_multi")


def game_slot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _game_rollup(Telemetry(spark, data_dir))
    return g.select(*G, *[f"o{o}" for o in ("012", "021", "102", "120", "201", "210")])


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _game_rollup(Telemetry(spark, data_dir)).select(*G, "timeline")


def game_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _game_rollup(Telemetry(spark, data_dir))
    return g.select(*G, "last_round", "final_tray", "final_actual",
                    F.coalesce("hard_rounds", F.array().cast("array<int>")).alias("hard_rounds"))


def game_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.game_ad_revenue(Telemetry(spark, data_dir).game_events)


def game_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.game_lifecycle(Telemetry(spark, data_dir).game_events)


def game_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    d = games.game_detail(Telemetry(spark, data_dir).game_events)
    return d.drop("travel_id", "travel_lv", "_g", "_m")


def game_death_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    d = games.game_detail(t.game_events)
    g = _game_rollup(t).select(*GK, "final_actual")
    j = d.join(g, GK, "left")
    return j.select(*G, games.death_reason(F.col("final_actual"), F.col("is_solvable")).alias("death_reason"))


def game_fact_frame(t: Telemetry, round_table: DataFrame | None = None) -> DataFrame:
    rt = round_table if round_table is not None else round_fact_frame(t)
    return games.game_fact(t.game_events, rt, t.snapshot)


def game_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_fact_frame(Telemetry(spark, data_dir)).drop("day")


def sample_games(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first n ended games by key, for dry runs of the game jobs."""
    d = games.game_detail(Telemetry(spark, data_dir).game_events).select(*G)
    return d.orderBy(*[F.col(k).asc_nulls_first() for k in G]).limit(n)


def dedup_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.dedup_game_events(Telemetry(spark, data_dir).raw)


def unify_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.unify_platforms(Telemetry(spark, data_dir).raw)


def accept_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.accept_event_dates(Telemetry(spark, data_dir).raw).select("uuid", "dt", "hour", "lag_days", "accepted")


def hour_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.hour_band_counts(Telemetry(spark, data_dir).raw)


def player_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.player_shards(Telemetry(spark, data_dir).raw)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_ops.late_arrival_report(Telemetry(spark, data_dir).raw)


def game_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.game_log_audit(Telemetry(spark, data_dir).raw)
