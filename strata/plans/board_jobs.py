"""Board-analytics jobs: per-board features and per-round search results.

Each function takes (spark, data_dir) and returns the DataFrame it defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config
from strata.functions import boards
from strata.functions.events import join_on_keys
from strata.operators import moves, pieces, search
from strata.operators.moves import R
from strata.operators.rounds import searched_rounds
from strata.plans.context import Telemetry
from strata.sources.sinks import stage_table
from strata.sources.workspace import run_folder


def logged_boards(t: Telemetry) -> DataFrame:
    """Each distinct board text of move and start events, with its mask."""
    ev = moves.parsed_events(t.raw, [config.MOVE_EVENT, config.START_EVENT])
    b = ev.select(F.col("p")["matrix"].alias("board")).where(F.col("board").isNotNull()).distinct()
    return b.withColumn("mask", boards.board_mask(F.col("board")))


def board_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    b = logged_boards(Telemetry(spark, data_dir))
    return b.select("board", "mask", boards.empty_cells(F.col("mask")).cast("int").alias("empty_cells"))


def board_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = logged_boards(Telemetry(spark, data_dir))
    return boards.with_complexity(b, "mask").select("board", "complexity")


def board_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = logged_boards(Telemetry(spark, data_dir))
    return boards.with_regions(b, "mask").select("board", "empty_regions", "filled_regions")


def board_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    b = logged_boards(Telemetry(spark, data_dir))
    e = boards.edges(F.col("mask"))
    return b.select("board", *[F.when(F.col("mask").isNotNull(), e[k]).alias(k) for k in ("exposed", "runs", "h_length", "v_length")])


def board_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    b = logged_boards(Telemetry(spark, data_dir))
    c = boards.corners(F.col("mask"))
    return b.select("board", *[F.when(F.col("mask").isNotNull(), c[k]).alias(k)
                               for k in ("convex_1", "convex_2", "convex_3", "convex_4", "concave")])


def move_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact ratios of each valid move's piece on the board before it."""
    t = Telemetry(spark, data_dir)
    v = moves.valid_moves(t.sequence).select("uuid", "piece_id", "pos_row", "pos_col", "board_before")
    pl = pieces.placements(t.dims)
    j = v.join(pl, (v["piece_id"] == pl["piece_id"]) & (v["pos_row"] == pl["row"]) & (v["pos_col"] == pl["col"]), "left")
    j = j.withColumn("_m", boards.board_mask(F.col("board_before")))
    ok = F.col("_m").isNotNull() & F.col("pmask").isNotNull() & (F.col("_m").bitwiseAND(F.col("pmask")) == 0)
    c = boards.contact(F.col("_m"), F.col("pmask"))
    return j.select("uuid", *[F.when(ok, c[k]).alias(k) for k in ("edge", "convex", "concave")])


def tray_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    r = t.rollup.where(F.col("opening_tray").isNotNull()).select(*R, F.posexplode("opening_tray").alias("slot", "piece_id"))
    d = t.dims.select("piece_id", "cells", "height", "width", "piece_class", "difficulty_weight")
    return r.join(d, "piece_id", "left").select(*R, F.col("slot").cast("int"), "piece_id", "cells", "height", "width",
                                               "piece_class", "difficulty_weight")


def legal_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return search.legal_placements(t.valid_rounds, t.dims)


def placement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return search.legal_placements(t.valid_rounds, t.dims, outcomes=True)


def round_solvability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    j = search.per_round(t.openings, search.solvability(t.states))
    return j.select(*R, F.when(F.col("validity") != 1, F.lit(-1)).otherwise(F.coalesce("solvable", F.lit(0))).cast("int").alias("solvable"))


def round_solution_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    j = search.per_round(t.openings, search.solution_count(t.states))
    return j.select(*R, F.when(F.col("validity") == 1, F.coalesce("solutions", F.lit(0))).cast("int").alias("solutions"))


def tray_best_clears(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    vr = search.valid_rounds(t.openings)
    best = search.best_clears(vr, t.dims)
    slots = vr.select(*R, "board_mask", F.posexplode("opening_tray").alias("slot", "piece_id"))
    j = slots.join(best, ["board_mask", "piece_id"], "left")
    return j.select(*R, F.col("slot").cast("int"), F.coalesce("best_lines", F.lit(0)).cast("int").alias("best_lines"))


def round_clear_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    vr = search.valid_rounds(t.openings).select(*R, *search.STATE)
    return vr.join(search.clear_reachable(t.states), search.STATE, "left").select(
        *R, F.coalesce("reachable", F.lit(False)).alias("reachable"))


def round_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Telemetry(spark, data_dir)
    j = search.per_round(t.openings, search.death_rate(t.states))
    ok = F.col("validity") == 1
    return j.select(*R, F.when(ok, F.coalesce("rate", F.lit(100.0))).alias("rate"),
                    F.when(ok, F.coalesce("dead", F.lit(0))).cast("bigint").alias("dead"),
                    F.when(ok, F.coalesce("alive", F.lit(0))).cast("bigint").alias("alive"))


def round_board_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final or revived endless-mode valid rounds with their opening board's
    features, solvability, death rate and best single-piece clear."""
    t = Telemetry(spark, data_dir)
    sel = stage_table(searched_rounds(t.rollup).select(*R, "opening_tray", *search.STATE), run_folder(spark, "round_board_features"))
    states = search.search_states(sel, t.dims)
    # A tray can be placed in full exactly if some path is alive.
    dr = search.death_rate(states).select(*search.STATE, F.col("rate").alias("death_rate"), (F.col("alive") > 0).cast("int").alias("solvable"))
    best = search.best_clears(sel, t.dims).groupBy("board_mask", "piece_id").agg(F.max("best_lines").alias("b"))
    slots = sel.select(*R, "board_mask", F.explode("opening_tray").alias("piece_id")).join(best, ["board_mask", "piece_id"], "left")
    bl = slots.groupBy(*R).agg(F.max(F.coalesce("b", F.lit(0))).alias("best_lines"))
    j = sel.join(dr, search.STATE, "left")
    j = join_on_keys(j, bl, R)
    m = F.col("board_mask")
    j, edg, cor = boards.with_regions(boards.with_complexity(j, "board_mask"), "board_mask"), boards.edges(m), boards.corners(m)
    return j.select(*R, "complexity", "empty_regions",
                    edg["exposed"].alias("exposed"), cor["concave"].alias("concave"), "solvable",
                    "death_rate", F.col("best_lines").cast("int"))


def round_death_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability that each held-out round ends its game."""
    from strata.operators import model
    t = Telemetry(spark, data_dir)
    return model.round_death_model(t.rollup, t.dims)
