"""Board search over rounds' opening boards and dealt trays.

Rounds are reduced to distinct states (occupancy mask, sorted tray) -- equal
boards with equal trays give equal answers -- and these few rows are written, so
that searches read them instead of the log.  The states are then spread over all
tasks before the CPU-heavy expansion.

Most boards have room for their tray.  So each order of the pieces is first played
once, every piece in the first place that fits: a few rows a state instead of
thousands.  Only states that this leaves open are expanded in full.  Placements
expand as rows: the first by exploding the piece's placement masks, the second by
those of the next piece, both in whole-stage codegen with each intermediate mask
materialised once.  Whether the last piece fits anywhere is one closed-form
expression (nine shifted ANDs), so the third level never becomes rows.

A tray of more than three pieces is played down to three, level by level; equal
boards that are reached in several ways are one row with a count.

Lines are cleared after every placement: full rows and columns empty together,
nothing falls.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bits import COL0, MIN64, ROW0, band, bnot, bor, lit64, popcount, shl, shr
from strata.functions.boards import fit_positions
from strata.operators.moves import R
from strata.operators.pieces import piece_struct, placements
from strata.sources.sinks import stage_table
from strata.sources.workspace import run_folder

STATE = ["board_mask", "tray_key"]
# Stands in for a piece where a tray has fewer than three.
NO_PIECE = 0


@dataclass(frozen=True)
class States:
    """Distinct boards with their sorted trays, as a written table, and the pieces."""

    rows: DataFrame
    dims: DataFrame
    longest_tray: int
    # How many more than nine cells the largest piece has.
    beyond: int

    def of_size(self, least: int, most: int) -> DataFrame:
        return self.rows.where(F.size("tray_key").between(least, most))


def _fits(m: Column, q: Column) -> Column:
    return band(m, q) == 0


def with_cleared(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out`` (``src`` with its full rows and columns emptied) and
    ``out``_lines (how many lines were full).  ``src`` must be a column."""
    m = F.col(src)
    r = m
    for k in range(1, 8):
        r = band(r, shr(m, k))
    c = m
    for k in range(1, 8):
        c = band(c, shr(m, 8 * k))
    df = df.withColumns({f"{out}_r": band(r, COL0), f"{out}_c": band(c, ROW0)})
    rr, cc = F.col(f"{out}_r"), F.col(f"{out}_c")
    rows_full = bor(*[shl(rr, k) for k in range(8)])
    cols_full = bor(*[shl(cc, 8 * k) for k in range(8)])
    keep = [x for x in df.columns if x not in (f"{out}_r", f"{out}_c")]
    return df.select(
        *keep,
        band(m, bnot(bor(rows_full, cols_full))).alias(out),
        popcount(rr).cast("int").alias(f"{out}_rows"),
        popcount(cc).cast("int").alias(f"{out}_cols"),
        (popcount(rr) + popcount(cc)).cast("int").alias(f"{out}_lines"),
    )


def dim_select(dims: DataFrame) -> DataFrame:
    return dims.select("piece_id", "cells", "height", "width", "valid", *[f"o{i}" for i in range(1, 10)], "more", "masks")


def valid_rounds(rollup: DataFrame) -> DataFrame:
    """Rounds whose opening board and tray passed validation, with the tray key."""
    return rollup.where(F.col("validity") == 1).select(
        *R, "board_mask", "opening_tray", F.sort_array("opening_tray").alias("tray_key"))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread CPU-heavy rows over ``spark.sql.shuffle.partitions`` tasks.

    Adaptive execution sizes partitions by bytes, and a few bytes of state can
    expand into thousands of rows of work, so the count is set explicitly (an
    explicit count is never coalesced)."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def _staged(df: DataFrame) -> DataFrame:
    return stage_table(df, run_folder(df.sparkSession, "board_search"))


def search_states(rounds: DataFrame, dims: DataFrame) -> States:
    """The distinct (mask, sorted tray) states of rounds.  The pieces are written too,
    as each step of a search joins them several times."""
    rows, dims = _staged(rounds.select(*STATE).distinct()), _staged(dims)
    most = lambda df, column: df.agg(F.max(F.size(column))).first()[0] or 0
    return States(rows, dims, most(rows, "tray_key"), most(dims, "more"))


def with_pieces(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """States of up to three pieces with their three piece structs, spread by hash
    before the expansion.  The slots of a shorter tray hold a piece without cells,
    which always fits.  States with a piece that the catalogue lacks are left out."""
    st = spread(rows.select(*STATE), STATE)
    ps = piece_struct(dim_select(dims))
    none = F.struct(
        F.lit(NO_PIECE).alias("piece_id"), F.lit(0).alias("cells"), F.lit(0).alias("height"), F.lit(0).alias("width"), F.lit(1).alias("valid"),
        *[F.lit(0).alias(f"o{i}") for i in range(1, 10)], F.array().alias("more"), F.array(F.lit(0)).alias("masks"),
    ).cast(ps.schema["piece"].dataType)
    for i in range(3):
        p = ps.select(F.col("piece_id").alias(f"_id{i}"), F.col("piece").alias(f"p{i}"))
        st = st.join(p, F.get("tray_key", i) == F.col(f"_id{i}"), "left")
        st = st.withColumn(f"p{i}", F.when(F.size("tray_key") <= i, none).otherwise(F.col(f"p{i}"))).where(F.col(f"p{i}").isNotNull())
    return st.select(*STATE, F.array("p0", "p1", "p2").alias("pieces"))


def _played(pieces: DataFrame, dims: DataFrame, keys: list[str]) -> DataFrame:
    """Place a piece of the tray (piece_id) wherever it fits: keys, the board after it,
    the rest of the tray, and ways as they were."""
    placed = pieces.join(placements(dims).select("piece_id", "pmask"), "piece_id").where(_fits(F.col("board_mask"), F.col("pmask")))
    placed = with_cleared(placed.withColumn("_raw", bor(F.col("board_mask"), F.col("pmask"))), "_raw", "_next")
    at = F.array_position("tray_key", F.col("piece_id")).cast("int")
    rest = F.concat(F.slice("tray_key", 1, at - 1), F.slice("tray_key", at + 1, F.size("tray_key")))
    return placed.select(*keys, F.col("_next").alias("board_mask"), rest.alias("tray_key"), "ways")


def first_placements(states: DataFrame, distinct_pieces: bool = False) -> DataFrame:
    """Every legal first placement: slot i, its piece, the other two pieces (in
    tray order) and the board m1 after placing and clearing."""
    slots = [F.struct(F.lit(i).alias("i"), *[F.get("pieces", j).alias(c) for j, c in zip(at, ("pc", "a", "b"))])
             for i, at in enumerate([(0, 1, 2), (1, 0, 2), (2, 0, 1)])]
    ex = states.select(*STATE, "pieces", F.explode(F.array(*slots)).alias("s")).where(F.col("s.pc.piece_id") != NO_PIECE)
    if distinct_pieces:
        prev_id = F.when(F.col("s.i") > 0, F.get("pieces", F.col("s.i") - 1)["piece_id"])
        ex = ex.where(prev_id.isNull() | (prev_id != F.col("s.pc.piece_id")))
    ex = ex.select(*STATE, "s.i", F.col("s.pc.piece_id").alias("pid"), "s.a", "s.b", F.explode("s.pc.masks").alias("q"))
    ex = ex.where(_fits(F.col("board_mask"), F.col("q"))).withColumn("m1_raw", bor(F.col("board_mask"), F.col("q")))
    return with_cleared(ex, "m1_raw", "m1")


def second_placements(l1: DataFrame, both_orders: bool, distinct_orders: bool = False) -> DataFrame:
    """Every legal second placement after each first one, for the order (a, b)
    and, when asked, (b, a): ``x`` is placed, ``y`` is the piece left."""
    ab = F.struct(F.col("a").alias("x"), F.col("b").alias("y"))
    orders = F.array(ab)
    if both_orders:
        orders = F.array(ab, F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    if both_orders and distinct_orders:
        orders = F.when(F.col("a")["piece_id"] == F.col("b")["piece_id"], F.array(ab)).otherwise(orders)
    ex = l1.withColumn("_o", F.explode(orders))
    # An empty slot counts as played only after every piece.
    ex = ex.where((F.col("_o")["x"]["piece_id"] != NO_PIECE) | (F.col("_o")["y"]["piece_id"] == NO_PIECE))
    ex = ex.select("*", F.col("_o")["y"].alias("y"), F.explode(F.col("_o")["x"]["masks"]).alias("q2")).drop("_o")
    ex = ex.where(_fits(F.col("m1"), F.col("q2"))).withColumn("m2_raw", bor(F.col("m1"), F.col("q2")))
    return with_cleared(ex, "m2_raw", "m2")


def _lowest_bit(bits: Column) -> Column:
    """Number of the lowest set bit."""
    return F.when(bits == MIN64, 63).otherwise(popcount(band(bnot(bits), bits - 1)))


def _lowest_cell(bits: Column) -> Column:
    """The lowest set bit by itself; 0 for 0."""
    return F.when(bits == MIN64, bits).otherwise(band(bits, bnot(bits - 1)))


def piece_orders(states: DataFrame) -> DataFrame:
    """Each different order of a state's three pieces, as x, y and z."""
    ids = [F.get("pieces", i)["piece_id"] for i in range(3)]

    def order(slots: tuple[int, ...]) -> Column:
        # Equal pieces are neighbours in a sorted tray; they are played in that order only.
        again = [ids[i] == ids[i + 1] for i in (0, 1) if slots.index(i) > slots.index(i + 1)]
        return F.when(~reduce(Column.__or__, again, F.lit(False)), F.array(*map(F.lit, slots)))

    df = states.select(*STATE, "pieces", F.explode(F.array(*map(order, permutations(range(3))))).alias("o")).where("o IS NOT NULL")
    return df.select(*STATE, *[F.get("pieces", F.get("o", i)).alias(c) for i, c in enumerate("xyz")])


def first_fit_completions(states: DataFrame, beyond: int) -> DataFrame:
    """(state, n): complete placements found by playing each different order of the
    pieces with the first two in the first place that fits them."""
    df = piece_orders(states)
    # Without filters between the steps: they would be pushed down, each with a copy of all steps before it.
    for piece_, before, after in (("x", "board_mask", "m1"), ("y", "m1", "m2")):
        fits = f"{piece_}_fits"
        df = df.withColumn(fits, fit_positions(F.col(before), F.col(piece_), beyond))
        placed = shl(F.get(F.col(piece_)["masks"], 0), _lowest_bit(F.col(fits)))
        # A column that is never NULL keeps the generated code short enough to be compiled.
        df = with_cleared(df.withColumn("_raw", F.coalesce(bor(F.col(before), placed), lit64(0))), "_raw", after)
    both = (F.col("x_fits") != 0) & (F.col("y_fits") != 0)
    return df.groupBy(*STATE).agg(F.sum(F.when(both, popcount(fit_positions(F.col("m2"), F.col("z"), beyond))).otherwise(0)).alias("n"))


def completions(states: States, enough: int) -> DataFrame:
    """(state, n): complete placement sequences over distinct piece orders, exact up
    to ``enough``, where counting stops."""
    n = F.least("n", F.lit(enough)).cast("long").alias("n")

    def counted(rows: DataFrame) -> DataFrame:
        found = _staged(first_fit_completions(with_pieces(rows, states.dims), states.beyond))
        settled = F.col("n") >= enough
        l1 = first_placements(with_pieces(found.where(~settled), states.dims), distinct_pieces=True)
        l2 = second_placements(l1, both_orders=True, distinct_orders=True)
        every = l2.groupBy(*STATE).agg(F.sum(popcount(fit_positions(F.col("m2"), F.col("y"), states.beyond))).alias("n"))
        return found.where(settled).select(*STATE, n).unionByName(every.select(*STATE, n))

    out = counted(states.of_size(1, 3))
    if states.longest_tray > 3:
        root = ["root_mask", "root_tray"]
        level = states.of_size(4, states.longest_tray).select(
            F.col("board_mask").alias("root_mask"), F.col("tray_key").alias("root_tray"), *STATE, F.lit(1).cast("long").alias("ways"))
        for size in range(states.longest_tray, 3, -1):
            now = F.size("tray_key") == size
            played = _played(level.where(now).withColumn("piece_id", F.explode(F.array_distinct("tray_key"))), states.dims, root)
            level = _staged(played.unionByName(level.where(~now)).groupBy(*root, *STATE).agg(F.least(F.sum("ways"), F.lit(enough)).alias("ways")))
        ends = level.join(counted(level.select(*STATE).distinct()), STATE)
        out = out.unionByName(ends.groupBy(*root).agg(F.sum(F.col("ways") * F.col("n")).alias("n")).select(
            F.col("root_mask").alias("board_mask"), F.col("root_tray").alias("tray_key"), n))
    return states.rows.join(out, STATE, "left").select(*STATE, F.coalesce("n", F.lit(0)).alias("n"))


def solvability(states: States) -> DataFrame:
    """(state, solvable 0/1): some order and placement of all pieces."""
    return completions(states, 1).select(*STATE, F.col("n").cast("int").alias("solvable"))


def solution_count(states: States, cap: int = 10) -> DataFrame:
    """(state, solutions): complete placement sequences over distinct piece orders, capped."""
    return completions(states, cap).select(*STATE, F.col("n").cast("int").alias("solutions"))


def clear_reachable(states: States) -> DataFrame:
    """(state, reachable): some sequence of one to three pieces clears a line.

    The placements up to the first clearing leave each other as they are, and those
    that bring nothing to the line can be left out.  So each line is looked at by
    itself: a piece has to cover its first empty cell, another one the first that is
    left, and the last piece all others.  No board has to be cleared for this."""
    # Of a longer tray, any three pieces may be played.
    trio = lambda *at: F.array(*[F.get("tray_key", i) for i in at])
    trios = [trio(i, j, k) for i in range(states.longest_tray) for j in range(i + 1, states.longest_tray) for k in range(j + 1, states.longest_tray)]
    trays = F.filter(F.array_distinct(F.array(*trios)), lambda t: F.forall(t, lambda x: x.isNotNull())) if trios else F.array("tray_key")
    own = states.rows.select(
        *STATE, F.explode(F.when(F.size("tray_key") <= 3, F.array("tray_key")).otherwise(trays)).alias("trio"))
    short = own.select("board_mask", F.col("trio").alias("tray_key")).distinct()
    lines = F.array(*[lit64(line) for i in range(8) for line in (ROW0 << 8 * i, COL0 << i)])
    play = piece_orders(with_pieces(short, states.dims)).where(F.col("x")["piece_id"] != NO_PIECE)
    play = play.select("*", F.col("board_mask").alias("taken"), F.explode(lines).alias("line"))
    play = play.withColumn("gap", band(F.col("line"), bnot(F.col("taken")))).where(
        popcount(F.col("gap")) <= F.col("x")["cells"] + F.col("y")["cells"] + F.col("z")["cells"])
    for piece_, later in (("x", "yz"), ("y", "z"), ("z", "")):
        masks = F.col(piece_)["masks"]
        # A covered line needs no further piece.
        masks = masks if piece_ == "x" else F.when(F.col("gap") == 0, F.array(lit64(0))).otherwise(masks)
        play = play.withColumn("cell", _lowest_cell(F.col("gap"))).withColumn("q", F.explode(masks))
        play = play.where(_fits(F.col("taken"), F.col("q")) & (band(F.col("q"), F.col("cell")) == F.col("cell")))
        left = sum((F.col(p)["cells"] for p in later), F.lit(0))
        play = play.select(*STATE, *later, bor(F.col("taken"), F.col("q")).alias("taken"), band(F.col("gap"), bnot(F.col("q"))).alias("gap"))
        play = play.where(popcount(F.col("gap")) <= left)
    hits = play.select("board_mask", F.col("tray_key").alias("trio")).distinct()
    found = own.join(hits, ["board_mask", "trio"]).select(*STATE, F.lit(True).alias("reachable")).distinct()
    return states.rows.join(found, STATE, "left").select(*STATE, F.coalesce("reachable", F.lit(False)).alias("reachable"))


def _second_steps(l1: DataFrame, beyond: int) -> DataFrame:
    """Second placements after each first one, both orders of the pieces a and b:
    how many there are (placed), and those after which the last piece fits nowhere (lost).

    A placed piece can only block so many places of the other.  Where that one has
    more, all second placements leave room and are just counted.  Else those that
    block its first place are tried one by one."""
    x, y, m1, q2 = (F.col(c) for c in ("x", "y", "m1", "q2"))
    order = lambda x, y: F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    df = l1.withColumn("o", F.explode(F.array(order("a", "b"), order("b", "a")))).select(*STATE, "i", "q", "m1", "ways", "o.x", "o.y")
    # An empty slot counts as played only after every piece.
    df = df.where((x["piece_id"] != NO_PIECE) | (y["piece_id"] == NO_PIECE))
    df = df.withColumns({"placed": popcount(fit_positions(m1, x, beyond)), "room": fit_positions(m1, y, beyond)})
    blocked = F.least(x["cells"] * y["cells"], (x["height"] + y["height"] - 1) * (x["width"] + y["width"] - 1))
    df = df.withColumn("place", F.when(F.col("room") == 0, lit64(-1)).otherwise(shl(F.get(y["masks"], 0), _lowest_bit(F.col("room")))))
    # The first row of each, with no cells, carries the count.
    count = F.array(lit64(0))
    tried = F.when((F.col("placed") == 0) | (popcount(F.col("room")) > blocked), count).otherwise(F.concat(count, x["masks"]))
    df = df.withColumn("q2", F.explode(tried)).where((q2 == 0) | (_fits(m1, q2) & (band(q2, F.col("place")) != 0)))
    df = with_cleared(df.withColumn("_raw", bor(m1, q2)), "_raw", "m2")
    lost = (q2 != 0) & (fit_positions(F.col("m2"), y, beyond) == 0)
    return df.select(*STATE, "i", "q", F.when(q2 == 0, F.col("ways") * F.col("placed")).otherwise(0).alias("placed"),
                     F.when(lost, F.col("ways")).otherwise(0).alias("lost"))


def death_rate(states: States) -> DataFrame:
    """(state, rate, dead, alive) over play paths that leave one piece.

    For each slot and legal first placement, all orders of the other slots (equal
    pieces separately): a path that places all but one piece is alive when the last
    then fits anywhere.  A first placement with no alive path counts as exactly one
    dead.  In a tray of fewer than three, the empty slots are played last and fit.
    """
    first = ["i", "q"]
    l1 = first_placements(with_pieces(states.of_size(1, 3), states.dims)).select(*STATE, *first, "m1", "a", "b", F.lit(1).cast("long").alias("ways"))
    more = None
    if states.longest_tray > 3:
        more, ends = _longer_paths(states)
        l1 = l1.unionByName(ends)
    paths = _second_steps(l1, states.beyond)
    if more is not None:
        # First placements after which the tray cannot be played down to two pieces.
        paths = paths.unionByName(more.select("*", *[F.lit(0).cast("long").alias(c) for c in ("placed", "lost")]))
    firsts = paths.groupBy(*STATE, *first).agg((F.sum("placed") - F.sum("lost")).alias("al"), F.sum("lost").alias("de"))
    al, de = F.col("al"), F.col("de")
    per = firsts.select(*STATE, al.alias("alive"), F.when(al == 0, F.lit(1)).otherwise(de).alias("dead"))
    got = per.groupBy(*STATE).agg(F.sum("dead").alias("dead"), F.sum("alive").alias("alive"))
    out = states.rows.join(got, STATE, "left")
    dead, alv = F.coalesce("dead", F.lit(0)), F.coalesce("alive", F.lit(0))
    return out.select(
        *STATE,
        F.when(dead + alv == 0, F.lit(100.0)).otherwise(F.round(dead * 100.0 / (dead + alv), 4)).alias("rate"),
        dead.cast("bigint").alias("dead"), alv.cast("bigint").alias("alive"))


def _longer_paths(states: States) -> tuple[DataFrame, DataFrame]:
    """First placements from trays of more than three pieces, and the boards to which
    they lead when two pieces are left, with the number of ways."""
    root, first = ["root_mask", "root_tray"], ["i", "q"]
    named = lambda df: df.withColumnsRenamed({"root_mask": "board_mask", "root_tray": "tray_key"})
    slots = states.of_size(4, states.longest_tray).select(
        F.col("board_mask").alias("root_mask"), F.col("tray_key").alias("root_tray"), "board_mask", F.posexplode("tray_key").alias("i", "piece_id"))
    placed = slots.join(placements(states.dims).select("piece_id", F.col("pmask").alias("q")), "piece_id").where(_fits(F.col("board_mask"), F.col("q")))
    rest = F.filter("root_tray", lambda x, at: at != F.col("i"))
    level = with_cleared(placed.withColumn("_raw", bor(F.col("board_mask"), F.col("q"))), "_raw", "_next").select(
        *root, *first, F.col("_next").alias("board_mask"), rest.alias("tray_key"), F.lit(1).cast("long").alias("ways"))
    level = _staged(level)
    firsts = named(level.select(*root, *first))
    for size in range(states.longest_tray - 1, 2, -1):
        now = F.size("tray_key") == size
        # Equal pieces are different slots, and each of them makes a way of its own.
        slots = level.where(now).withColumn("piece_id", F.explode("tray_key"))
        placed = _played(slots.groupBy(*root, *first, *STATE, "piece_id").agg(F.sum("ways").alias("ways")), states.dims, [*root, *first])
        level = _staged(placed.unionByName(level.where(~now)).groupBy(*root, *first, *STATE).agg(F.sum("ways").alias("ways")))
    ends = with_pieces(level.select(*STATE).distinct(), states.dims).select(*STATE, F.get("pieces", 0).alias("a"), F.get("pieces", 1).alias("b"))
    return firsts, named(level.join(ends, STATE).select(*root, *first, F.col("board_mask").alias("m1"), "a", "b", "ways"))


def best_clears(rounds: DataFrame, dims: DataFrame) -> DataFrame:
    """(mask, piece_id, best_lines): most lines one placement of the piece clears."""
    pairs = rounds.select("board_mask", F.explode("opening_tray").alias("piece_id")).distinct()
    pl = placements(dims).select("piece_id", "pmask")
    j = pairs.join(pl, "piece_id", "inner").where(_fits(F.col("board_mask"), F.col("pmask")))
    j = with_cleared(j.withColumn("_raw", bor(F.col("board_mask"), F.col("pmask"))), "_raw", "_c")
    got = j.groupBy("board_mask", "piece_id").agg(F.max("_c_lines").alias("best_lines"))
    return pairs.join(got, ["board_mask", "piece_id"], "left").select(
        "board_mask", "piece_id", F.coalesce("best_lines", F.lit(0)).cast("int").alias("best_lines"))


def legal_placements(rounds: DataFrame, dims: DataFrame, outcomes: bool = False) -> DataFrame:
    """Every (round, slot, row, col) where the slot's piece fits on the opening board."""
    slots = rounds.select(*R, "board_mask", F.posexplode("opening_tray").alias("slot", "piece_id"))
    pl = placements(dims)
    j = slots.join(pl, "piece_id", "inner").where(_fits(F.col("board_mask"), F.col("pmask")))
    if not outcomes:
        return j.select(*R, F.col("slot").cast("int"), "piece_id", "row", "col")
    j = with_cleared(j.withColumn("_raw", bor(F.col("board_mask"), F.col("pmask"))), "_raw", "nx")
    return j.select(*R, F.col("slot").cast("int"), "row", "col", F.col("nx").alias("next_mask"),
                    F.col("nx_rows").alias("rows_cleared"), F.col("nx_cols").alias("cols_cleared"))


def per_round(rollup: DataFrame, table: DataFrame) -> DataFrame:
    """Attach state results back to every round (NULL for rounds without a state)."""
    r = rollup.select(*R, "validity", "board_mask", F.sort_array("opening_tray").alias("tray_key"))
    return r.join(table, STATE, "left")
