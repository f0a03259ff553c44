"""Game-grain tables: game-end detail, per-game rollups of rounds and events,
and the game table that joins them.

Game events are reduced in one aggregate on the internal game key (latest game
end, in-game ads, lifecycle), in part before they are shuffled, so the events that
one player logged outside any game never meet in one task; round totals come from
the round rollup, which is partitioned on the same key, so joining them is a
co-partitioned join with no further shuffle.  Only the player snapshot join
(player, day) shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import config
from strata.functions import boards
from strata.functions.events import join_on_keys, utc_date_of_ts
from strata.operators.moves import G, GK, NULL_INT, RK, decoded_keys, parsed_events

GAME_EVENTS = (
    config.GAME_END_EVENT, config.GAME_END_STATS_EVENT, config.REVIVE_EVENT, config.REVIVE_CLICK_EVENT,
    config.START_EVENT, *config.MEDIATION_REVENUE_EVENTS, config.BANNER_REVENUE_EVENT, config.AD_SHOW_EVENT,
)
AD_EVENTS = (*config.MEDIATION_REVENUE_EVENTS, config.BANNER_REVENUE_EVENT, config.AD_SHOW_EVENT)
LIFECYCLE_EVENTS = (config.GAME_END_STATS_EVENT, config.REVIVE_EVENT, config.REVIVE_CLICK_EVENT, config.START_EVENT)
HARD_TRAY = [config.HARD_PUZZLE] * 3


def _ratio(num: Column, den: Column) -> Column:
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), 4)


def game_event_rollup(raw: DataFrame) -> DataFrame:
    """Per game (internal key): the latest parsable game end, in-game ad views,
    revenue and requests, and lifecycle fields, in one aggregate."""
    ev = parsed_events(raw, GAME_EVENTS)
    p, name = F.col("p"), F.col("event_name")
    order = F.struct("event_ms", "uuid")
    end = (name == config.GAME_END_EVENT) & F.col("parsed")
    game_time = p["game_time"].try_cast("double")
    detail = F.struct(
        F.timestamp_micros(F.col("event_ms") * 1000 - F.round(game_time * 1_000_000).cast("bigint")).alias("start_ts"),
        F.timestamp_millis("event_ms").alias("end_ts"),
        p["game_time"].try_cast("bigint").alias("game_seconds"),
        F.col("round_id").alias("final_round"),
        p["score"].try_cast("bigint").alias("score"),
        p["max_combo"].try_cast("int").alias("max_combo"),
        p["revice_success_cnt"].try_cast("int").alias("revives"),
        p["is_solvable"].try_cast("int").alias("is_solvable"),
        p["ABStatus"].alias("ab_status"),
        F.col("os"), F.col("country"),
        p["travel_id"].try_cast("int").alias("travel_id"),
        p["travel_lv"].try_cast("int").alias("travel_lv"),
    )
    keyed = F.col("game_id").isNotNull()
    fmt = F.lower(F.trim(p["adFormat"]))
    med = name.isin(list(config.MEDIATION_REVENUE_EVENTS)) & keyed
    banner = (name == config.BANNER_REVENUE_EVENT) & keyed
    show = (name == config.AD_SHOW_EVENT) & keyed
    rev = F.coalesce(p["revenue"].try_cast("double"), F.lit(0.0))
    ad_type = p["adType"].try_cast("int")
    lo, hi = config.INTERSTITIAL_AD_TYPES
    inter, rewarded = med & (fmt == "inter"), med & (fmt == "rewarded")
    stats = name == config.GAME_END_STATS_EVENT
    agg = ev.groupBy(*GK).agg(
        F.max_by(detail, F.when(end, order)).alias("_d"),
        F.count_if(inter).alias("inter_views"),
        F.count_if(rewarded).alias("rewarded_views"),
        F.count_if(banner).alias("banner_views"),
        F.sum(F.when(inter, rev).otherwise(0.0)).alias("inter_revenue"),
        F.sum(F.when(rewarded, rev).otherwise(0.0)).alias("rewarded_revenue"),
        F.sum(F.when(banner, rev).otherwise(0.0)).alias("banner_revenue"),
        F.count_if(show & (ad_type >= lo) & (ad_type < hi)).alias("inter_requests"),
        F.count_if(show & (ad_type >= config.REWARDED_AD_TYPE_MIN)).alias("rewarded_requests"),
        F.max((med | banner | show).cast("int")).alias("_has_ad"),
        F.max_by(p["RealTime"].try_cast("bigint"), F.when(stats, order)).alias("real_time"),
        F.max_by(p["weight"].try_cast("double"), F.when(stats, order)).alias("end_weight"),
        F.sort_array(F.collect_set(F.when(name == config.REVIVE_EVENT, F.col("round_id")))).alias("revive_rounds"),
        F.count_if(name == config.REVIVE_CLICK_EVENT).alias("revive_clicks"),
        F.max_by(p["matrix"], F.when(name == config.START_EVENT, order)).alias("opening_board"),
        F.max(name.isin(list(LIFECYCLE_EVENTS)).cast("int")).alias("_has_life"),
    )
    return agg.select(*decoded_keys(), *[c for c in agg.columns if c != "player_id"])


DETAIL_COLUMNS = ["start_ts", "end_ts", "game_seconds", "final_round", "score", "max_combo", "revives",
                  "is_solvable", "ab_status", "os", "country", "travel_id", "travel_lv"]


def game_detail(events: DataFrame) -> DataFrame:
    """One row per game with a parsable game_end event; the latest wins."""
    d = events.where(F.col("_d").isNotNull())
    return d.select(*G, "_g", "_m", *[F.col("_d")[c].alias(c) for c in DETAIL_COLUMNS])


def game_ad_revenue(events: DataFrame) -> DataFrame:
    return events.where(F.col("_has_ad") == 1).select(
        *G, "inter_views", "rewarded_views", "banner_views", "inter_revenue", "rewarded_revenue",
        "banner_revenue", "inter_requests", "rewarded_requests")


def game_lifecycle(events: DataFrame) -> DataFrame:
    return events.where(F.col("_has_life") == 1).select(
        *G, "real_time", "end_weight", F.coalesce("revive_rounds", F.array().cast("array<int>")).alias("revive_rounds"),
        "revive_clicks", "opening_board")


def game_rollup(rounds: DataFrame) -> DataFrame:
    """Per-game sums over round rollups, slot-order counts, timeline and final state."""
    entry = F.struct(
        F.col("round_start"), F.col("round_id"),
        F.struct(
            F.coalesce("round_id", F.lit(-1)).alias("round_id"),
            F.col("round_start"), F.col("round_end"),
            F.coalesce("moves", F.lit(-1)).cast("bigint").alias("moves"),
            F.coalesce("lines", F.lit(-1)).cast("bigint").alias("lines"),
            F.coalesce("rule_score", F.lit(-1)).cast("bigint").alias("rule_score"),
            F.coalesce("slot_order", F.lit("")).alias("slot_order"),
        ).alias("e"),
    )
    hard = F.array(*[F.lit(x) for x in HARD_TRAY])
    orders = ["012", "021", "102", "120", "201", "210"]
    agg = rounds.groupBy(*GK).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("moves").alias("moves"), F.sum("lines").alias("lines"), F.sum("clears").alias("clears"),
        F.sum("combo_moves").alias("combo_moves"), F.sum("clear_combo_moves").alias("clear_combo_moves"),
        F.sum("streaks").alias("streaks"), F.sum("multi").alias("multi"),
        *[F.count_if(F.col("slot_order") == o).alias(f"o{o}") for o in orders],
        F.sort_array(F.collect_list(entry)).alias("_tl"),
        F.max("round_id").alias("last_round"),
        F.max_by(F.struct("opening_tray", "actual"), "round_id").alias("_final"),
        F.sort_array(F.collect_set(F.when(F.col("actual") == hard, F.col("round_id")))).alias("hard_rounds"),
    )
    return agg.select(
        *decoded_keys(), "_g", "_m", "rounds", "moves", "lines", "clears", "combo_moves", "clear_combo_moves",
        "streaks", "multi", *[f"o{o}" for o in orders],
        F.transform("_tl", lambda x: x["e"]).alias("timeline"),
        "last_round",
        F.col("_final")["opening_tray"].alias("final_tray"),
        F.col("_final")["actual"].alias("final_actual"),
        "hard_rounds",
        _ratio(F.col("clear_combo_moves"), F.col("combo_moves")).alias("r_clear_combo"),
        _ratio(F.col("combo_moves"), F.col("moves")).alias("r_density"),
        _ratio(F.col("combo_moves"), F.col("streaks")).alias("r_streak_len"),
        _ratio(F.col("clears"), F.col("moves")).alias("r_clear"),
        _ratio(F.col("multi"), F.col("moves")).alias("r_multi"),
    )


def death_reason(final_actual: Column, is_solvable: Column) -> Column:
    hard = F.array(*[F.lit(x) for x in HARD_TRAY])
    return (F.when(F.coalesce(final_actual == hard, F.lit(False)), F.lit(1))
            .when(F.coalesce(is_solvable == 1, F.lit(False)), F.lit(2))
            .otherwise(F.lit(-1)))


def game_fact(events: DataFrame, round_table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each ended game with round totals, slot-order count, final tray, ad revenue,
    real play time, the player's latest arm at the end day, and the death reason.

    ``events`` is the game event rollup and ``round_table`` the round fact; both
    are keyed and partitioned on the internal game key."""
    rt = round_table.groupBy(*GK).agg(
        F.count(F.lit(1)).alias("rt_rounds"), F.sum("lines").alias("rt_lines"),
        F.count_if(F.col("slot_order") == "012").alias("rt_012"),
        F.max_by(F.struct("opening_tray", "_actual"), "round_id").alias("_final"))
    d = events.where(F.col("_d").isNotNull()).join(rt, GK, "left").withColumns({
        "end_ts": F.col("_d")["end_ts"], "is_solvable": F.col("_d")["is_solvable"],
        "rt_final_tray": F.col("_final")["opening_tray"], "final_actual": F.col("_final")["_actual"],
    })
    j = d.select(
        *G,
        F.coalesce("rt_rounds", F.lit(0)).cast("bigint").alias("rounds"),
        F.coalesce("rt_lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("rt_012", F.lit(0)).cast("bigint").alias("order_012"),
        F.col("rt_final_tray").alias("final_tray"),
        F.coalesce("inter_views", F.lit(0)).cast("bigint").alias("inter_views"),
        F.coalesce("rewarded_views", F.lit(0)).cast("bigint").alias("rewarded_views"),
        F.coalesce("inter_revenue", F.lit(0.0)).alias("inter_revenue"),
        F.coalesce("rewarded_revenue", F.lit(0.0)).alias("rewarded_revenue"),
        F.coalesce("banner_revenue", F.lit(0.0)).alias("banner_revenue"),
        F.col("real_time"),
        death_reason(F.col("final_actual"), F.col("is_solvable")).alias("death_reason"),
        F.date_format(utc_date_of_ts(F.col("end_ts")), "yyyy-MM-dd").alias("_day"),
    )
    s = snapshot.select(F.col("distinct_id").alias("_pid"), F.col("dt").alias("_sday"), "latest_arm")
    j = j.join(s, (j["player_id"] == s["_pid"]) & (j["_day"] == s["_sday"]), "left")
    return j.select(*G, "rounds", "lines", "order_012", "final_tray", "inter_views", "rewarded_views",
                    "inter_revenue", "rewarded_revenue", "banner_revenue", "real_time", "latest_arm",
                    "death_reason", F.col("_day").alias("day"))


def game_log_audit(raw: DataFrame) -> DataFrame:
    """What each game's latest game-end event reports against the moves and deals
    that reached the log.  Rounds are counted first and then summed per game, so
    both shuffles carry partial results only."""
    kinds = [config.START_EVENT, config.MOVE_EVENT, config.DEAL_EVENT, config.GAME_END_EVENT]
    ev = parsed_events(raw, kinds).where(F.col("parsed") & F.col("game_id").isNotNull())
    p, name = F.col("p"), F.col("event_name")
    move, end = name == config.MOVE_EVENT, name == config.GAME_END_EVENT
    rounds = ev.groupBy(*RK).agg(
        F.count_if(name == config.START_EVENT).alias("starts"), F.count_if(end).alias("ends"),
        F.count_if(move).alias("moves"), F.count_if(name == config.DEAL_EVENT).alias("deals"),
        F.max(F.when(move, p["click_rank_per_round"].try_cast("int"))).alias("clicks"),
        F.max(F.when(move, p["gain_score"].try_cast("bigint"))).alias("score"),
        F.max(F.when(end, F.struct("event_ms", "uuid", "round_id", p["score"].try_cast("bigint").alias("score")))).alias("end"))
    logged = (F.col("moves") + F.col("deals") > 0) & (F.col("_r") != NULL_INT)
    found = rounds.groupBy(*GK).agg(
        (F.sum("starts") > 0).alias("has_start"), (F.sum("ends") > 0).alias("has_end"), F.sum("moves").alias("moves"),
        F.sum(F.greatest(F.coalesce(F.col("clicks") - F.col("moves"), F.lit(0)), F.lit(0))).alias("lost_moves"),
        F.max(F.when(logged, F.col("_r"))).alias("logged_round"), F.count_if(logged & (F.col("_r") >= 1)).alias("_seen"),
        F.max("score").alias("logged_score"), F.max("end").alias("_end"))
    last = F.greatest("logged_round", F.col("_end.round_id"), F.lit(0))
    return found.select(
        *decoded_keys(), "has_start", "has_end", "moves", "lost_moves", "logged_round",
        F.col("_end.round_id").alias("reported_round"), (last - F.col("_seen")).cast("bigint").alias("missing_rounds"),
        "logged_score", F.col("_end.score").alias("reported_score"),
        (F.col("_end.score") - F.col("logged_score")).alias("score_gap"))


def survival_curve(details: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per mode and last round of some game: games that came so far, and the chance to end there.

    details: the games with a logged end (G, final_round); rounds: G, round_id and
    board_before.  A game without a logged end counts up to its last known round."""
    known = details.select(*G, "final_round", F.lit(True).alias("ended"), F.lit(None).cast("int").alias("round_id")).unionByName(
        rounds.select(*G, F.lit(None).cast("int").alias("final_round"), F.lit(False).alias("ended"), "round_id"))
    last = F.coalesce(F.max("final_round"), F.max("round_id"))
    each = known.where("game_id IS NOT NULL").groupBy(*G).agg(last.alias("round_no"), F.max("ended").alias("ended")).where("round_no >= 1")
    ends = each.groupBy("game_mode", "round_no").agg(F.count(F.lit(1)).alias("games"), F.count_if("ended").alias("ended"))
    # From here on there is one row for each mode and last round.
    onward = Window.partitionBy("game_mode").orderBy(F.desc("round_no")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("game_mode").orderBy("round_no").rowsBetween(Window.unboundedPreceding, 0)
    curve = ends.withColumn("reached", F.sum("games").over(onward)).withColumn("hazard", F.col("ended") / F.col("reached"))
    curve = curve.withColumn("survival", F.product(1 - F.col("hazard")).over(so_far))
    masks = rounds.withColumn("_mask", boards.board_mask(F.col("board_before")))
    boards_ = boards.with_complexity(masks, "_mask").groupBy("game_mode", F.col("round_id").alias("round_no")).agg(
        F.avg("complexity").alias("mean_complexity"))
    return join_on_keys(curve, boards_, ["game_mode", "round_no"]).select(
        "game_mode", "round_no", "reached", "ended", "hazard", "survival", "mean_complexity")
