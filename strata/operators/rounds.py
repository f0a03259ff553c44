"""Round-grain tables: totals, opening state, validity and side tables.

A round R = (player, game, mode, round) exists when it has a valid move.  All
per-round measures come from one ``groupBy(R)`` over the valid moves, which
reuses the move table's partitioning on the game key, so no new shuffle is
needed; queries select the columns they need and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import config
from strata.functions import boards
from strata.functions.events import json_text_list, utc_date_of_ms, utc_date_of_ts
from strata.operators.moves import (
    G, NULL_INT, R, RK, decoded_keys, decoded_round, parsed_events, with_validity,
)
from strata.operators.search import valid_rounds

# Columns of the round rollup from which the round table is made.
TABLE_COLUMNS = (
    *R, "_g", "_m", "_r", "moves", "lines", "round_start", "round_end", "opening_tray", "slot_order", "revives", "revive_offers",
    "deal_cost_time", "validity", "board_mask", "actual", "is_final",
)


def _ratio(num: Column, den: Column) -> Column:
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), 4)


def opening_tray(tray: Column, piece: Column) -> Column:
    """The dealt tray: the logged tray with its first -1 replaced by the played piece."""
    pos = F.array_position(tray, -1)
    return F.when(pos == 0, tray).otherwise(
        F.transform(tray, lambda x, i: F.when(i == pos - 1, piece).otherwise(x))
    )


def opening_tray_text(tray_text: Column, piece: Column) -> Column:
    """The logged tray text with its first -1 element replaced by the played piece."""
    return F.regexp_replace(
        tray_text, r"^(.*?[\[,]\s*)-1(?=\s*[,\]])",
        F.concat(F.lit("$1"), F.coalesce(piece.cast("string"), F.lit("-1"))),
    )


def round_rollup(seq: DataFrame) -> DataFrame:
    """Every per-round measure in one aggregate over the game-keyed frame.

    Move measures count valid moves only; deal and revive events riding in the
    same frame (see ``move_sequence``) give the round's latest deal and its
    revive and offer counts, revives being assigned to the round before in
    endless mode.  Grouping on the internal round key reuses the one shuffle on
    the game key, so the round table needs no join to its side tables.
    """
    v = with_validity(seq)
    name = F.col("event_name")
    is_revive_kind = name.isin(config.REVIVE_OFFER_EVENT, config.REVIVE_CLICK_EVENT, config.REVIVE_EVENT)
    shifted = F.when((F.col("_m") == config.MODE_ENDLESS) & (F.col("_r") != -1) & (F.col("_r") != NULL_INT),
                     F.col("_r") - 1).otherwise(F.col("_r"))
    v = v.withColumn("_r", F.when(is_revive_kind, shifted).otherwise(F.col("_r")))
    ok = F.col("valid")
    first = ok & (F.col("move_no") == 1)

    def at_first(c: Column) -> Column:
        return F.first(F.when(first, c), ignorenulls=True)

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    deal = (name == config.DEAL_EVENT) & F.col("game_id").isNotNull()
    ordered = F.sort_array(F.collect_list(when_ok(F.struct(
        F.col("slot"), F.col("move_no"), F.col("color"), F.col("weight"),
        F.col("piece_cells"), F.col("position")))))
    by_move = F.sort_array(F.collect_list(when_ok(F.struct(F.col("move_no"), F.col("slot")))))
    agg = v.groupBy(*RK).agg(
        F.count_if(ok).alias("moves"),
        F.count_if(ok & F.col("is_clear")).alias("clears"),
        F.sum(when_ok(F.col("lines").cast("bigint"))).alias("lines"),
        F.sum(when_ok(F.col("rule_score").cast("bigint"))).alias("rule_score"),
        F.sum(when_ok(F.col("think_s"))).alias("think_s"),
        F.count_if(ok & F.col("board_empty")).alias("empty_boards"),
        F.avg(when_ok(F.col("lines"))).alias("mean_lines"),
        F.min(when_ok(F.col("prev_ts"))).alias("round_start"),
        F.max(when_ok(F.col("move_ts"))).alias("round_end"),
        F.min(when_ok(F.col("move_ts"))).alias("first_move_ts"),
        F.max(when_ok(F.col("lines"))).alias("max_lines_in_move"),
        F.count_if(ok & F.col("combo_state")).alias("combo_moves"),
        F.count_if(ok & F.col("combo_state") & F.col("is_clear")).alias("clear_combo_moves"),
        F.count_if(ok & F.col("is_clear") & (F.col("combo_cnt") == 1)).alias("streaks"),
        F.count_if(ok & (F.col("lines") > 1)).alias("multi"),
        F.count_if(ok & (F.col("combo_cnt") == 5)).alias("m5"),
        F.count_if(ok & (F.col("combo_cnt") == 10)).alias("m10"),
        F.count_if(ok & (F.col("combo_cnt") == 15)).alias("m15"),
        ordered.alias("_lists"),
        by_move.alias("_order"),
        F.max_by("weight", when_ok(F.col("move_no"))).alias("last_weight"),
        F.max(when_ok(F.col("is_final_round").cast("int"))).alias("_final"),
        at_first(F.col("board_before")).alias("board_before"),
        at_first(F.col("planned")).alias("planned"),
        at_first(F.col("actual")).alias("actual"),
        at_first(opening_tray(F.col("tray"), F.col("piece_id"))).alias("opening_tray"),
        at_first(opening_tray_text(F.col("tray_text"), F.col("piece_id"))).alias("tray_text"),
        F.max(F.when(first, F.lit(1))).alias("_has_first"),
        F.count_if(name == config.REVIVE_EVENT).alias("revives"),
        F.count_if(name == config.REVIVE_OFFER_EVENT).alias("revive_offers"),
        F.max_by(F.col("cost_time"), F.when(deal, F.struct("event_ms", "uuid"))).alias("deal_cost_time"),
    ).where(F.col("moves") > 0)
    agg = agg.withColumn("tray_text", F.when(F.col("_has_first") == 1, F.col("tray_text")))
    return agg.select(
        *decoded_keys(), decoded_round(), *[c for c in agg.columns if c != "player_id"],
        F.transform("_lists", lambda x: x["color"]).alias("colors"),
        F.transform("_lists", lambda x: x["weight"]).alias("weights"),
        F.transform("_lists", lambda x: x["piece_cells"]).alias("cells"),
        F.transform("_lists", lambda x: x["move_no"]).alias("move_nos"),
        F.transform("_lists", lambda x: x["position"]).alias("positions"),
        F.array_join(F.transform("_order", lambda x: x["slot"].cast("string")), "").alias("slot_order"),
        _ratio(F.col("clear_combo_moves"), F.col("combo_moves")).alias("r_clear_combo"),
        _ratio(F.col("combo_moves"), F.col("moves")).alias("r_density"),
        _ratio(F.col("combo_moves"), F.col("streaks")).alias("r_streak_len"),
        _ratio(F.col("clears"), F.col("moves")).alias("r_clear"),
        _ratio(F.col("multi"), F.col("moves")).alias("r_multi"),
        (F.col("_final") == 1).alias("is_final"),
        F.when(F.col("_has_first") == 1, boards.board_code(F.col("board_before"))).otherwise(F.lit(-103)).alias("_board_code"),
    ).withColumn(
        "validity",
        F.when(F.col("_board_code") != 1, F.col("_board_code")).otherwise(boards.tray_code(F.col("tray_text"))),
    ).withColumn("board_mask", F.when(F.col("validity") == 1, boards.board_mask(F.col("board_before"))))


def round_client_measures(seq: DataFrame) -> DataFrame:
    """What the client itself reported in the valid moves of each round.  Missing
    values are skipped; where none is left the measure is NULL."""
    weight = F.when(~F.isnan("weight"), F.col("weight"))
    agg = seq.where(F.col("is_move") & F.col("gap_ok")).groupBy(*RK).agg(
        F.max("client_score").alias("client_score"), F.sum("move_score").alias("client_points"),
        F.avg(weight).alias("mean_weight"), F.avg("put_rate").alias("mean_put_rate"),
        F.sum("action_s").alias("action_s"), F.max("combo_cnt").alias("max_combo"),
        F.count_if("client_empty_board").alias("client_empty_boards"), F.max("session_id").alias("session_id"),
        F.max("app_version").alias("app_version"), F.max("network_type").alias("network_type"))
    return agg.select(*decoded_keys(), decoded_round(), *agg.columns[len(RK):])


def revive_rounds(raw: DataFrame) -> DataFrame:
    """Revive offers, clicks and revives per round, with the colour lists shown.

    In endless mode the death happened in the round before the logged one, so
    events are assigned to round - 1 there (round -1 stays -1)."""
    kinds = [config.REVIVE_OFFER_EVENT, config.REVIVE_CLICK_EVENT, config.REVIVE_EVENT]
    ev = parsed_events(raw, kinds + [config.GAME_END_STATS_EVENT])
    ev = ev.withColumn("colors", json_text_list(F.col("p")["color_list"]))
    ends = ev.where(F.col("event_name") == config.GAME_END_STATS_EVENT)
    end_colors = ends.groupBy(*G).agg(F.max_by("colors", F.struct("event_ms", "uuid")).alias("end_colors"))
    rv = ev.where(F.col("event_name").isin(kinds)).withColumn(
        "round_id",
        F.when((F.col("game_mode") == config.MODE_ENDLESS) & (F.col("round_id") != -1), F.col("round_id") - 1)
        .otherwise(F.col("round_id")),
    )
    is_offer = F.col("event_name") == config.REVIVE_OFFER_EVENT
    counts = rv.groupBy(*R).agg(
        F.count_if(is_offer).alias("offers"),
        F.count_if(F.col("event_name") == config.REVIVE_CLICK_EVENT).alias("clicks"),
        F.count_if(F.col("event_name") == config.REVIVE_EVENT).alias("revives"),
        F.max_by(F.col("colors"), F.when(is_offer, F.struct("event_ms", "uuid"))).alias("offer_colors"),
        F.min("event_ms").alias("_first_ms"),
    )
    joined = counts.join(end_colors, [counts[k].eqNullSafe(end_colors[k]) for k in G], "left")
    return joined.select(*[counts[k] for k in R], "offers", "clicks", "revives", "offer_colors", "end_colors",
                         F.date_format(utc_date_of_ms(F.col("_first_ms")), "yyyy-MM-dd").alias("day"))


def deal_rounds(raw: DataFrame) -> DataFrame:
    """One tray-deal event per round: the latest, ties to the greatest uuid."""
    ev = parsed_events(raw, [config.DEAL_EVENT]).where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
    w = Window.partitionBy(*R).orderBy(F.col("event_ms").desc(), F.col("uuid").desc())
    latest = ev.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select(
        *R,
        F.timestamp_millis("event_ms").alias("deal_ts"),
        F.col("p")["cost_time"].try_cast("bigint").alias("cost_time"),
        F.col("p")["downReason"].try_cast("int").alias("down_reason"),
    )


def player_day_snapshot(flags: DataFrame, arms: DataFrame) -> DataFrame:
    """Each player's end-of-day (hour 23) flags and experiment arms."""
    f = flags.where(F.col("hour") == "23").dropDuplicates(["distinct_id", "dt"]).select(
        "distinct_id", "dt", "is_sdk_sample")
    a = arms.where(F.col("hour") == "23").dropDuplicates(["distinct_id", "dt"]).select(
        "distinct_id", "dt", "game_way_type", F.col("nowwayarr").alias("arms"),
        F.when(F.size("nowwayarr") > 0, F.element_at("nowwayarr", -1)).alias("latest_arm"))
    return f.join(a, ["distinct_id", "dt"], "full")


def round_player_labels(rollup: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Experiment batch, arms, latest arm and sample flag of each round's player
    at hour 23 of the UTC day of the round's first valid move."""
    r = rollup.select(*R, F.date_format(utc_date_of_ts(F.col("first_move_ts")), "yyyy-MM-dd").alias("_day"))
    s = snapshot.select(F.col("distinct_id").alias("_pid"), F.col("dt").alias("_day"),
                        "game_way_type", "arms", "latest_arm", "is_sdk_sample")
    j = r.join(s, (r["player_id"] == s["_pid"]) & (r["_day"] == s["_day"]), "left")
    return j.select(*R, "game_way_type", "arms", "latest_arm", "is_sdk_sample")


def searched_rounds(rollup: DataFrame) -> DataFrame:
    """Valid endless-mode rounds that are final or revived, whose boards are searched."""
    ends = F.col("is_final") | (F.col("revives") > 0)
    return valid_rounds(rollup.where((F.col("game_mode") == config.MODE_ENDLESS) & ends))


def round_fact(rollup: DataFrame, snapshot: DataFrame, solvability: DataFrame) -> DataFrame:
    """The round table: totals, opening tray, slot order, revive and deal details,
    sample flag, validity and (for endless-mode final or revived rounds) solvability.

    ``rollup`` must come from a frame carrying deal and revive events;
    ``solvability`` maps (board_mask, tray key) to a flag (see operators.search).
    """
    j = rollup.select(
        *R, "_g", "_m", "_r", F.col("moves").cast("int").alias("moves"), "lines", "round_start", "round_end",
        "opening_tray", "slot_order", "revives", "revive_offers", "deal_cost_time", "validity", "board_mask",
        F.col("actual").alias("_actual"), "is_final", F.date_format(utc_date_of_ts(F.col("round_start")), "yyyy-MM-dd").alias("_day"),
    )
    flags = snapshot.select(F.col("distinct_id").alias("_pid"), F.col("dt").alias("_sday"), "is_sdk_sample")
    j = j.join(flags, (j["player_id"] == flags["_pid"]) & (j["_day"] == flags["_sday"]), "left")
    # Only endless-mode rounds that are final or revived are searched, so only
    # they take part in the join on the board state; the rest of the round
    # table keeps its partitioning and is unioned back.
    needs = F.coalesce((F.col("game_mode") == config.MODE_ENDLESS) & (F.col("is_final") | (F.col("revives") > 0)),
                       F.lit(False))
    s = solvability.select(F.col("board_mask").alias("_m_"), F.col("tray_key").alias("_t"), F.col("solvable").alias("_s"))
    searched = j.where(needs).withColumn("_tray_key", F.sort_array("opening_tray"))
    searched = searched.join(s, (searched["board_mask"] == s["_m_"]) & (searched["_tray_key"] == s["_t"]), "left").drop(
        "_m_", "_t", "_tray_key")
    others = j.where(~needs).withColumn("_s", F.lit(None).cast("int"))
    j = searched.unionByName(others)
    return j.select(
        *R, "_g", "_m", "_r", "_actual", "moves", "lines", "round_start", "round_end", "opening_tray", "slot_order",
        F.col("revives").cast("bigint").alias("revives"),
        F.col("revive_offers").cast("bigint").alias("revive_offers"),
        "deal_cost_time", "is_sdk_sample", F.col("validity").cast("int").alias("validity"),
        F.when(needs, F.when(F.col("validity") == 1, F.coalesce("_s", F.lit(0))).otherwise(F.lit(-1))).cast("int").alias("solvable"),
        F.col("_day").alias("day"),
    )
