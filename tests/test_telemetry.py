"""Hand-worked telemetry cases on small made-up event logs."""

import json

import pytest
from strata import config
from strata.operators import moves, pieces, rounds
from strata.sources.schemas import GAME_EVENTS
from strata.sources.tables import read_table

EMPTY_BOARD = [[-1] * 8 for _ in range(8)]
ONE_CELL = [[3] + [-1] * 7] + [[-1] * 8 for _ in range(7)]


def event(uuid, name, ts, payload, player="p1", dt="2025-06-02", hour="00", promoted=(None, None, None)):
    # Made-up client events for the test, not real telemetry.
    props = payload if isinstance(payload, str) or payload is None else json.dumps(payload, separators=(",", ":"))
    g, m, r = promoted
    return (uuid, player, "dev", "app", name, "android", None, None, None, None, None, None, None, props,
            g, m, r, ts, None, None, None, dt, hour)


def move(uuid, ts, rnd, clean, combo=-1, slot=0, piece=1, tray=None, board=None, click=None, game=1, mode=0):
    return event(uuid, config.MOVE_EVENT, ts, {
        "game_id": game, "game_type": mode, "round_id": rnd, "clean": clean, "combo_cnt": combo,
        "index_id": slot, "block_id": piece, "block_list": tray if tray is not None else [-1, 5, 6],
        "matrix": board if board is not None else ONE_CELL, "last_click_time": click,
        "rec_strategy_fact": ["fit", "fit", "random"]})


def start(uuid, ts, game=1, mode=0):
    return event(uuid, config.START_EVENT, ts, {"gameId": game, "GameType": mode, "matrix": EMPTY_BOARD})


@pytest.fixture(scope="module")
def dims(spark, data_root):
    return pieces.piece_dimension(read_table(spark, f"{data_root}/sf0.001", "pieces")).cache()


def seq_of(spark, rows, dims):
    return moves.move_sequence(spark.createDataFrame(rows, GAME_EVENTS), dims)


def test_combo_state_streak_with_two_misses(spark, dims):
    rows = [start("s", 1000)] + [
        move("a", 2000, 1, ["a"]), move("b", 3000, 1, []), move("c", 4000, 1, []),
        move("d", 5000, 2, ["b"], combo=0)]
    got = {r.uuid: r.combo_state for r in seq_of(spark, rows, dims).where("is_move").collect()}
    assert got == {"a": True, "b": True, "c": True, "d": True}


def test_combo_state_gap_of_three_breaks(spark, dims):
    rows = [start("s", 1000)] + [
        move("a", 2000, 1, ["a"]), move("b", 3000, 1, []), move("c", 4000, 1, []), move("d", 5000, 2, []),
        move("e", 6000, 2, ["c"])]
    got = {r.uuid: r.combo_state for r in seq_of(spark, rows, dims).where("is_move").collect()}
    assert not any(got.values())


def test_rule_score_branches(spark, dims):
    rows = [start("s", 1000), move("a", 2000, 1, [], piece=9), move("b", 3000, 1, ["a", "b"], piece=9),
            move("c", 4000, 1, ["a"], combo=0, piece=9), move("d", 5000, 2, ["a", "b", "1"], combo=1, piece=9)]
    got = {r.uuid: r.rule_score for r in seq_of(spark, rows, dims).where("is_move").collect()}
    assert got == {"a": 4, "b": 24, "c": 24, "d": 184}


def test_timing_validity_and_ties(spark, dims):
    rows = [start("s", 1000), move("a", 3000, 1, [], click=2500), move("b", 3000, 1, []),
            move("c", 4500, 1, [], click=None)]
    got = {r.uuid: r for r in seq_of(spark, rows, dims).where("is_move").collect()}
    assert got["a"].gap_s == 2.0 and got["a"].action_s == 0.5 and got["a"].think_s == 1.5 and got["a"].gap_ok
    assert not got["b"].gap_ok
    assert got["c"].action_s is None and got["c"].gap_ok


def test_first_move_without_start_is_invalid(spark, dims):
    rows = [move("a", 2000, 1, []), move("b", 3000, 1, [])]
    v = moves.valid_moves(seq_of(spark, rows, dims))
    assert [r.uuid for r in v.collect()] == ["b"]


def test_duplicate_copies_count_once(spark, dims):
    rows = [start("s", 1000), move("a", 2000, 1, []), move("a", 2000, 1, [])[:-2] + ("2025-06-03", "05")]
    s = seq_of(spark, rows, dims).where("is_move")
    assert s.count() == 1


def test_opening_tray_and_slot_order(spark, dims):
    rows = [start("s", 1000), move("a", 2000, 7, [], slot=2, piece=9, tray=[5, 13, -1]),
            move("b", 3000, 7, [], slot=0, piece=5, tray=[-1, 13, -1]),
            move("c", 4000, 7, [], slot=1, piece=13, tray=[-1, -1, -1])]
    r = rounds.round_rollup(seq_of(spark, rows, dims)).first()
    assert r.opening_tray == [5, 13, 9]
    assert r.slot_order == "201"
    assert r.validity == 1


def test_revive_round_shift_by_mode(spark):
    def rv(uuid, mode, rnd):
        return event(uuid, config.REVIVE_EVENT, 1000, {"game_id": 1, "game_type": mode, "round_id": rnd})
    rows = [rv("a", 0, 7), rv("b", 2, 7), rv("c", 0, "<null>")]
    got = rounds.revive_rounds(spark.createDataFrame(rows, GAME_EVENTS)).collect()
    assert sorted((r.game_mode, r.round_id) for r in got) == [(0, -1), (0, 6), (2, 7)]


def test_unparsable_payload_keeps_promoted_keys(spark, dims):
    rows = [start("s", 1000), event("x", config.MOVE_EVENT, 2000, '{"game_id":1,', promoted=("1", "0", "1"))]
    s = seq_of(spark, rows, dims).where("is_move").first()
    assert (s.game_id, s.game_mode, s.round_id) == (1, 0, 1)
    assert s.lines == 0


def test_game_keys_both_spellings(spark, dims):
    rows = [start("s", 1000, game=3, mode=2),
            event("m", config.MOVE_EVENT, 2000, {"gameId": 3, "GameType": 2, "roundId": "<null>", "clean": []})]
    s = seq_of(spark, rows, dims).where("is_move").first()
    assert (s.game_id, s.game_mode, s.round_id, s.gap_ok) == (3, 2, -1, True)
