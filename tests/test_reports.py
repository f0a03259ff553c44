"""Reports without an exact SQL statement: bounds, brute force and held-out accuracy."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.functions.events import join_on_keys
from strata.operators import moves
from strata.plans import board_jobs, report_jobs, telemetry_jobs
from strata.plans.context import Telemetry


def test_approx_players_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r.day, r.os, r.country): r.players for r in report_jobs.daily_active_players(spark, d).collect()}
    approx = {(r.day, r.os, r.country): r.players_est for r in report_jobs.approx_daily_players(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_think_time_quantiles_within_one_percent_of_rank(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r.game_mode, r.bracket): r for r in report_jobs.think_time_quantiles(spark, d).collect()}
    v = moves.valid_moves(Telemetry(spark, d).sequence).where(
        F.col("think_s").isNotNull() & (F.col("round_id") >= 1))
    rows = v.select("game_mode", "round_id", "think_s").collect()
    groups = {}
    for r in rows:
        b = 1 if r.round_id <= 5 else 2 if r.round_id <= 10 else 3
        groups.setdefault((r.game_mode, b), []).append(r.think_s)
    assert set(groups) == set(got)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].n == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == getattr(got[k], field)]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_player_shards_are_stable_and_cover_once(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = {r.player_id: r.shard for r in telemetry_jobs.player_shards(spark, d).collect()}
    b = {r.player_id: r.shard for r in telemetry_jobs.player_shards(spark, d).collect()}
    assert a == b and all(1 <= s <= 10 for s in a.values())
    ranges = [(1, 4), (5, 7), (8, 10)]
    assert all(sum(lo <= s <= hi for lo, hi in ranges) == 1 for s in a.values())


def test_sample_games_are_the_smallest_keys(spark, data_root):
    d = f"{data_root}/sf0.01"
    detail = telemetry_jobs.game_detail(spark, d).select("player_id", "game_id", "game_mode").collect()
    want = sorted((r.player_id.encode(), r.game_id, r.game_mode) for r in detail)[:10_000]
    got = [(r.player_id.encode(), r.game_id, r.game_mode) for r in telemetry_jobs.sample_games(spark, d).collect()]
    assert got == want


def test_death_model_beats_chance_on_held_out_rounds(spark, data_root):
    scored = board_jobs.round_death_model(spark, f"{data_root}/sf0.01")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_ends_game", labelCol="label").evaluate(
        scored.withColumn("label", F.col("ends_game").cast("double")))
    assert auc > 0.6


def test_board_difficulty_daily_matches_per_round_jobs(spark, data_root):
    from strata.plans import board_jobs
    d = f"{data_root}/sf0.001"
    key = ["player_id", "game_id", "game_mode", "round_id"]
    valid = {tuple(r[k] for k in key) for r in telemetry_jobs.round_validity(spark, d).where("code = 1").collect()}
    start = {tuple(r[k] for k in key): r.round_start.date() for r in telemetry_jobs.round_totals(spark, d).collect()}
    boards = {tuple(r[k] for k in key): r.board_before for r in telemetry_jobs.round_opening(spark, d).collect()}
    cx = {r.board: r.complexity for r in board_jobs.board_complexity(spark, d).collect()}
    solv = {tuple(r[k] for k in key): r.solvable for r in board_jobs.round_solvability(spark, d).collect()}
    rate = {tuple(r[k] for k in key): r.rate for r in board_jobs.round_death_rate(spark, d).collect()}
    want = {}
    for k in valid:
        g = want.setdefault((start[k], k[2]), [])
        g.append((cx[boards[k]], rate[k], solv[k]))
    got = {(r.day, r.game_mode): r for r in report_jobs.board_difficulty_daily(spark, d).collect()}
    assert set(got) == set(want)
    for k, rows in want.items():
        assert got[k].rounds == len(rows)
        assert abs(got[k].mean_complexity - sum(c for c, _, _ in rows) / len(rows)) < 1e-9
        assert abs(got[k].mean_death_rate - sum(r for _, r, _ in rows) / len(rows)) < 1e-9
        assert got[k].unsolvable_share == round(sum(s == 0 for _, _, s in rows) / len(rows), 6)


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([("a", None, 1), ("a", "g", 2), (None, "g", 3)], "player_id string, game_id string, n int")
    right = spark.createDataFrame([("a", None, 10), (None, "g", 30)], "player_id string, game_id string, offers int")
    found = join_on_keys(left, right, ["player_id", "game_id"])
    assert found.columns == ["player_id", "game_id", "n", "offers"]
    assert {(r.n, r.offers) for r in found.collect()} == {(1, 10), (2, None), (3, 30)}
