"""The move table: client move events sequenced per game.

Plan shape: moves and game starts are hash-partitioned once on the game key
G = (player, game, mode).  Everything after that -- dropping re-delivered copies
of an event, the neighbour windows (previous time and board, clears five back
and three ahead, combo counters), the move number per round, validity and the
game-level flags and totals -- needs only G or finer keys, so it reuses that one
shuffle.  A player with many games spreads over many partitions; a single game is
bounded by its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import config
from strata.functions import boards
from strata.functions.events import (
    dominant, finite_number, first_copy_order, json_text_list, ms_to_ts, parse_payload, payload_ok, payload_order, with_game_keys,
)

G = ["player_id", "game_id", "game_mode"]
R = G + ["round_id"]
# Internal non-null copies of the keys (NULL becomes a sentinel) used for
# partitioning, grouping and joining: plain-column equality keeps the game-key
# partitioning reusable, where null-safe equality would force a reshuffle.
GK = ["player_id", "_g", "_m"]
RK = GK + ["_r"]
NULL_LONG = -(1 << 63)
NULL_INT = -(1 << 31)

SEQUENCE_EVENTS = (config.MOVE_EVENT, config.START_EVENT)
ROUND_SIDE_EVENTS = (config.DEAL_EVENT, config.REVIVE_OFFER_EVENT, config.REVIVE_CLICK_EVENT, config.REVIVE_EVENT)


def key_columns(df: DataFrame) -> DataFrame:
    """Add the internal non-null key copies _g, _m and _r."""
    return df.withColumns({
        "_g": F.coalesce(F.col("game_id"), F.lit(NULL_LONG)),
        "_m": F.coalesce(F.col("game_mode"), F.lit(NULL_INT)),
        "_r": F.coalesce(F.col("round_id"), F.lit(NULL_INT)),
    })


def decoded_keys() -> list[Column]:
    """The public key columns from the internal ones."""
    return [
        F.col("player_id"),
        F.when(F.col("_g") != NULL_LONG, F.col("_g")).alias("game_id"),
        F.when(F.col("_m") != NULL_INT, F.col("_m")).alias("game_mode"),
    ]


def decoded_round() -> Column:
    return F.when(F.col("_r") != NULL_INT, F.col("_r")).alias("round_id")


def first_copies(raw: DataFrame, events=None) -> DataFrame:
    """One row per uuid: the earliest arrival (dt, hour), ties by client time.

    Rows sharing a uuid are one event even when their contents differ, so this
    runs over every event kind before any kind is selected.  It is a top-1 per
    key (Catalyst adds a partial limit before the shuffle on uuid).  Given the
    kinds a job reads, the payloads of all others stay out of the shuffle."""
    raw = raw.withColumn("_payload", payload_order(F.col("properties")))
    if events is not None:
        raw = raw.withColumn("properties", F.when(F.col("event_name").isin(list(events)), F.col("properties")))
    w = Window.partitionBy("uuid").orderBy(*first_copy_order(F.col("_payload")))
    return raw.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy", "_payload")


def is_keyed(log: DataFrame) -> bool:
    """Whether a log went through ``keyed_log``."""
    return "_g" in log.columns


def keyed_log(raw: DataFrame) -> DataFrame:
    """First copies of all events with their game keys typed.  Jobs that share a
    written copy of it remove copies once, and need no further shuffle of the log
    if it is bucketed on the game key."""
    return parsed_events(raw).drop("p", "parsed", "event_ms")


def parsed_events(raw: DataFrame, events=None) -> DataFrame:
    """Raw game events, one per uuid, with the payload parsed once and the game
    keys typed.  A keyed log holds first copies with their keys already."""
    df = raw if is_keyed(raw) else first_copies(raw, events)
    df = df if events is None else df.where(F.col("event_name").isin(list(events)))
    # A generator keeps filters on the parsed payload from repeating the parse.
    df = df.select("*", F.explode(F.array(parse_payload(F.col("properties")))).alias("p"))
    df = df if is_keyed(raw) else key_columns(with_game_keys(df))
    return df.withColumns({"parsed": payload_ok(F.col("p")), "event_ms": F.col("event_timestamp")})


def distinct_within(df: DataFrame, keys: list[str]) -> DataFrame:
    """Partition first copies of events on ``keys`` (the game key), so later
    windows, aggregates and joins on ``keys`` or finer need no further shuffle."""
    return df.repartition(*keys)


def move_fields(df: DataFrame) -> DataFrame:
    """Typed move fields from the parsed payload."""
    p = F.col("p")
    clean = json_text_list(p["clean"])
    position = json_text_list(p["position"])
    return df.select(
        "uuid", "player_id", "game_id", "game_mode", "round_id", "_g", "_m", "_r", "event_name", "event_ms",
        "dt", "hour", "parsed", "os", "country",
        (F.col("event_name") == config.MOVE_EVENT).alias("is_move"),
        F.col("event_name").isin(list(SEQUENCE_EVENTS)).alias("is_seq"),
        p["matrix"].alias("board"),
        clean.alias("cleared"),
        F.when(clean.isNotNull(), F.size(clean)).otherwise(F.lit(0)).alias("lines"),
        p["block_id"].try_cast("int").alias("piece_id"),
        p["index_id"].try_cast("int").alias("slot"),
        p["combo_cnt"].try_cast("int").alias("combo_cnt"),
        p["last_click_time"].try_cast("bigint").alias("last_click_ms"),
        p["block_list"].alias("tray_text"),
        boards.int_list(p["block_list"]).alias("tray"),
        json_text_list(p["rec_strategy"]).alias("planned"),
        json_text_list(p["rec_strategy_fact"]).alias("actual"),
        p["weight"].try_cast("double").alias("weight"),
        p["block_down_color"].try_cast("int").alias("color"),
        F.array_join(position, ",").alias("position"),
        F.get(position, 0).try_cast("int").alias("pos_row"),
        F.get(position, 1).try_cast("int").alias("pos_col"),
        p["gain_score_per_done"].try_cast("bigint").alias("move_score"),
        p["travel_id"].try_cast("int").alias("travel_id"),
        p["travel_lv"].try_cast("int").alias("travel_lv"),
        p["cost_time"].try_cast("bigint").alias("cost_time"),
        p["gain_score"].try_cast("bigint").alias("client_score"),
        finite_number(p["put_rate"]).alias("put_rate"),
        F.lower(p["is_clean_screen"]).isin("1", "true").alias("client_empty_board"),
        p["session_id"].try_cast("bigint").alias("session_id"),
        "app_version", "network_type",
    )


def move_sequence(raw: DataFrame, dims: DataFrame | None = None, side_events=()) -> DataFrame:
    """Moves and start events of each game in (event time, uuid) order with
    neighbour context, clear flags, rule score, timing, combo state and move number.

    ``side_events`` (such as deals and revives) ride along in the same single
    shuffle on the game key; they sit in window partitions of their own and are
    only read by the round rollup.  ``dims`` is the piece dimension (for piece
    cells); without it piece_cells is NULL.
    """
    ev = parsed_events(raw, list(SEQUENCE_EVENTS) + list(side_events))
    seq = move_fields(ev if is_keyed(raw) else distinct_within(ev, GK))
    w = Window.partitionBy(*GK, "is_seq").orderBy("event_ms", "uuid")
    is_clear = F.col("is_move") & (F.col("lines") > 0)
    combo = F.coalesce(F.col("combo_cnt"), F.lit(-1))
    seq = seq.withColumn("is_clear", is_clear).withColumn("k0", F.when(F.col("is_move"), combo).otherwise(F.lit(-1)))

    def c(i: int) -> Column:
        src = F.lag("is_clear", -i) if i < 0 else F.lead("is_clear", i)
        return F.coalesce(src.over(w), F.lit(False))

    def k(i: int) -> Column:
        return F.coalesce(F.lag("k0", -i).over(w), F.lit(-1))

    cm = {i: c(i) for i in (-5, -4, -3, -2, -1, 1, 2, 3)}
    k1, k2 = k(-1), k(-2)
    c0, k0 = F.col("is_clear"), F.col("k0")
    combo_state = F.when(
        c0, cm[-3] | cm[-2] | cm[-1] | ((k0 == -1) & (cm[1] | cm[2] | cm[3]))
    ).otherwise(
        (cm[-1] & cm[-2])
        | (cm[-1] & (k1 == -1) & (cm[1] | cm[2]))
        | (cm[-1] & (k1 > -1) & (cm[-3] | cm[-4]))
        | (cm[-2] & (k2 == -1) & cm[1])
        | (cm[-2] & (k2 > -1) & (cm[-5] | cm[-4] | cm[-3]))
    )
    seq = seq.select(
        "*",
        F.lag("event_ms").over(w).alias("prev_ms"),
        F.lag("board").over(w).alias("board_before"),
        combo_state.alias("combo_state"),
    )
    wr = Window.partitionBy(*RK, "is_move").orderBy("event_ms", "uuid")
    seq = seq.withColumn("move_no", F.when(F.col("is_move"), F.row_number().over(wr)))
    if dims is not None:
        cells = dims.select(F.col("piece_id"), F.col("cells").alias("piece_cells"))
        seq = seq.join(cells, "piece_id", "left")
    else:
        seq = seq.withColumn("piece_cells", F.lit(None).cast("int"))
    board_empty = boards.board_is_empty(F.col("board"))
    n, kk, s = F.col("lines"), F.coalesce(F.col("combo_cnt"), F.lit(-1)), F.col("piece_cells")
    rule_score = (
        F.when(board_empty, F.lit(300))
        .when(n == 0, s)
        .when((kk != -1) & (n == 1), (kk + 2) * 10 + s)
        .when((kk != -1) & (n > 1), (kk + 2) * 10 * n * (n - 1) + s)
        .otherwise(n * 10 + s)
    )
    gap = (F.col("event_ms") - F.col("prev_ms")) / 1000.0
    action = (F.col("event_ms") - F.col("last_click_ms")) / 1000.0
    return seq.select(
        "*",
        board_empty.alias("board_empty"),
        rule_score.cast("int").alias("rule_score"),
        gap.alias("gap_s"),
        action.alias("action_s"),
        (gap - action).alias("think_s"),
        F.coalesce(F.col("event_ms") > F.col("prev_ms"), F.lit(False)).alias("gap_ok"),
        ms_to_ts(F.col("event_ms")).alias("move_ts"),
        ms_to_ts(F.col("prev_ms")).alias("prev_ts"),
    )


def with_validity(seq: DataFrame) -> DataFrame:
    """Flag valid moves (an earlier row in the game and a strictly later time)
    and add game-level flags and whole-game and running totals computed over
    valid moves only; other rows keep their own window partitions."""
    v = seq.withColumn("valid", F.col("is_move") & F.col("gap_ok"))
    wg = Window.partitionBy(*GK, "valid")
    wr = Window.partitionBy(*RK, "valid")
    run = Window.partitionBy(*GK, "valid").orderBy("event_ms", "uuid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clears = F.col("is_clear").cast("bigint")
    score = F.coalesce(F.col("rule_score"), F.lit(0)).cast("bigint")
    secs = F.coalesce(F.col("gap_s"), F.lit(0.0))
    return v.select(
        "*",
        (F.coalesce(F.col("round_id") == F.max("round_id").over(wg), F.lit(False))).alias("is_final_round"),
        (F.coalesce(F.col("move_no") == F.max("move_no").over(wr), F.lit(False))).alias("is_last_move"),
        F.sum(clears).over(wg).alias("game_clears"),
        F.sum(F.col("lines").cast("bigint")).over(wg).alias("game_lines"),
        F.sum(secs).over(wg).alias("game_seconds"),
        F.sum(score).over(wg).alias("game_score"),
        F.sum(clears).over(run).alias("run_clears"),
        F.sum(F.col("lines").cast("bigint")).over(run).alias("run_lines"),
        F.sum(secs).over(run).alias("run_seconds"),
        F.sum(score).over(run).alias("run_score"),
    ).withColumn("score_before", F.col("run_score") - F.coalesce(F.col("rule_score"), F.lit(0)))


def valid_moves(seq: DataFrame) -> DataFrame:
    """Valid moves with their game-level flags and totals."""
    return with_validity(seq).where("valid")


def move_fact(seq: DataFrame) -> DataFrame:
    """One row per valid move with its clears, score, timing, combo state, piece
    size, board complexity and game-level flags and totals."""
    v = valid_moves(seq).withColumn("_mask", boards.board_mask(F.col("board")))
    v = boards.with_complexity(v, "_mask", "complexity_after")
    return v.select(
        "player_id", "game_id", "game_mode", "round_id",
        F.col("uuid").alias("move_uuid"), "move_ts", "slot", "piece_id", "move_no", "lines",
        "board_empty", "rule_score", "gap_s", "action_s", "think_s", "combo_state",
        "piece_cells",
        "complexity_after",
        "is_final_round", "is_last_move", "game_lines",
    )


def parsed_moves(raw: DataFrame) -> DataFrame:
    """Typed move and game-start records, one per distinct uuid with a parsable payload."""
    ev = parsed_events(raw, [config.MOVE_EVENT, config.START_EVENT]).where(F.col("parsed"))
    f = move_fields(ev)
    mv = F.col("is_move")
    return f.select(
        "uuid", "player_id", "event_name", "game_id", "game_mode", "round_id",
        F.col("event_ms"),
        F.when(mv, F.col("piece_id")).alias("piece_id"),
        F.when(mv, F.col("slot")).alias("slot"),
        F.when(mv, F.col("combo_cnt")).alias("combo_cnt"),
        F.when(mv, F.col("cleared")).alias("cleared"),
        F.when(mv, F.col("tray")).alias("tray"),
        F.col("board"),
        F.when(mv, F.col("last_click_ms")).alias("last_click_ms"),
    )


def distinct_moves(raw: DataFrame, parsed_only: bool = True) -> DataFrame:
    """Move events, one per uuid, with typed fields (no sequencing)."""
    ev = parsed_events(raw, [config.MOVE_EVENT])
    if parsed_only:
        ev = ev.where(F.col("parsed"))
    return move_fields(ev)


def move_clear_score(raw: DataFrame, dims: DataFrame) -> DataFrame:
    mv = distinct_moves(raw)
    cells = dims.select("piece_id", F.col("cells").alias("piece_cells"))
    mv = mv.join(cells, "piece_id", "left")
    board_empty = boards.board_is_empty(F.col("board"))
    n, kk, s = F.col("lines"), F.coalesce(F.col("combo_cnt"), F.lit(-1)), F.col("piece_cells")
    rule_score = (
        F.when(board_empty, F.lit(300))
        .when(n == 0, s)
        .when((kk != -1) & (n == 1), (kk + 2) * 10 + s)
        .when((kk != -1) & (n > 1), (kk + 2) * 10 * n * (n - 1) + s)
        .otherwise(n * 10 + s)
    )
    return mv.select("uuid", F.col("lines").cast("int").alias("lines"), (F.col("lines") > 0).alias("is_clear"),
                     board_empty.alias("board_empty"), rule_score.cast("int").alias("rule_score"))


def piece_attributes(raw: DataFrame, dims: DataFrame) -> DataFrame:
    mv = distinct_moves(raw, parsed_only=False)
    d = dims.select("piece_id", "cells", "perimeter")
    return mv.join(d, "piece_id", "left").select("uuid", "piece_id", "cells", "perimeter")


def dominant_strategy(raw: DataFrame) -> DataFrame:
    mv = distinct_moves(raw, parsed_only=False)
    return mv.select("uuid", dominant(F.col("actual")).alias("dominant_strategy"))
