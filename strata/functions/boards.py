"""Board expressions: validation, occupancy masks and board features.

A logged board is JSON text of 8 lists of 8 integers; a negative cell is empty,
anything else filled.  Every feature is a closed-form expression over the 64-bit
occupancy mask, so it runs inside whole-stage codegen; only counting regions takes
several steps, each a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bits import (
    COL0, COL7, NOT_COL7, NOT_ROW7, ROW0, ROW7,
    above, band, below, bnot, bor, left_of, popcount, right_of, shl, shr,
)

# Highest piece id of the catalogue; tray ids must lie in 1..MAX_PIECE_ID.
MAX_PIECE_ID = 42

_INT = r"\s*-?\d+\s*"
_NUM = r"\s*-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\s*"


def _grid(cell: str) -> str:
    row = r"\s*\[" + cell + r"(?:," + cell + r"){7}\]\s*"
    return r"^\s*\[" + row + r"(?:," + row + r"){7}\]\s*$"


INT_BOARD_PATTERN = _grid(_INT)
NUMERIC_BOARD_PATTERN = _grid(_NUM)
INT_LIST_PATTERN = r"^\s*\[\s*(?:-?\d+\s*(?:,\s*-?\d+\s*)*)?\]\s*$"


def is_int_board(text: Column) -> Column:
    """True when the text is 8 lists of 8 integers."""
    return F.coalesce(text.rlike(INT_BOARD_PATTERN), F.lit(False))


def board_mask(text: Column) -> Column:
    """Occupancy mask of a board text, NULL unless it is 8 lists of 8 integers.

    Cells become 'e'/'f' by regex, and the 64 flags are read as one signed binary
    number; bit 63 is its sign.
    """
    flags = F.regexp_replace(text, r"-\d*[1-9]\d*", "e")
    flags = F.regexp_replace(flags, r"\d+", "f")
    # All that is left of an integer board besides the flags has no counterpart and goes.
    flags = F.translate(flags, "ef[],- \t\n\x0B\f\r", "01")
    return F.when(is_int_board(text), F.conv(F.reverse(flags), 2, -10).cast("bigint"))


def board_is_empty(text: Column) -> Column:
    """8 rows of 8 numbers, none of them >= 0; false when unparsable or NULL."""
    numbers = F.flatten(F.from_json(text, "array<array<double>>"))
    return (
        # Nearly every board shows a cell without a minus, which settles it at a glance.
        F.when(text.rlike(r"[\[,]\s*\d"), F.lit(False))
        .when(is_int_board(text), board_mask(text) == 0)
        .when(F.coalesce(text.rlike(NUMERIC_BOARD_PATTERN), F.lit(False)),
              F.coalesce(F.forall(numbers, lambda x: x < 0), F.lit(False)))
        .otherwise(F.lit(False))
    )


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value; parsing a list alone would
    overlook whatever follows it."""
    value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"]
    return value.isNotNull() & ~F.trim(text).endswith("}")


def board_code(text: Column) -> Column:
    """Board data-quality code: 1 valid; -103 NULL, unparsable or not a list of
    lists; -100 a cell that is not an integer; -101 not 8 rows of 8."""
    rows = F.from_json(text, "array<array<string>>")
    not_int = F.exists(F.flatten(rows), lambda x: ~F.coalesce(x.rlike(r"^-?\d+$"), F.lit(False)))
    bad_shape = (F.size(rows) != 8) | F.exists(rows, lambda r: F.size(r) != 8)
    return (
        F.when(is_int_board(text), F.lit(1))
        .when(text.isNull() | rows.isNull() | ~is_json(text), F.lit(-103))
        .when(text.contains('"') | not_int, F.lit(-100))
        .when(bad_shape, F.lit(-101))
        .otherwise(F.lit(1))
    )


def tray_code(text: Column) -> Column:
    """Tray data-quality code: 1 valid; -200 NULL or empty; -203 unparsable or not
    a list; -202 an element that is not an unquoted non-negative whole number;
    -201 an id of 0 or above the catalogue."""
    items = F.from_json(text, "array<string>")
    not_whole = F.exists(items, lambda x: ~F.coalesce(x.rlike(r"^\s*\d+\s*$"), F.lit(False)))

    def out_of_range(x):
        v = x.try_cast("bigint")
        return v.isNull() | (v == 0) | (v > MAX_PIECE_ID)

    return (
        F.when(text.isNull() | (F.trim(text) == ""), F.lit(-200))
        .when(items.isNull() | ~is_json(text), F.lit(-203))
        .when(F.size(items) == 0, F.lit(-200))
        .when(text.contains('"') | not_whole, F.lit(-202))
        .when(F.exists(items, out_of_range), F.lit(-201))
        .otherwise(F.lit(1))
    )


def int_list(text: Column) -> Column:
    """A JSON list of whole numbers as array<int>; NULL for anything else."""
    return F.when(F.coalesce(text.rlike(INT_LIST_PATTERN), F.lit(False)),
                  F.from_json(text, "array<int>"))


def empty_cells(mask: Column) -> Column:
    return 64 - popcount(mask)


def _line_fill_and_transitions(mask: Column) -> Column:
    """B of the complexity formula: per row and column, filled cells times
    filled/empty transitions between neighbours (walls do not count)."""
    horiz = band(mask.bitwiseXOR(shr(mask, 1)), NOT_COL7)
    vert = band(mask.bitwiseXOR(shr(mask, 8)), NOT_ROW7)
    terms = []
    for r in range(8):
        terms.append(popcount(band(shr(mask, 8 * r), ROW0)) * popcount(band(shr(horiz, 8 * r), ROW0)))
    for c in range(8):
        terms.append(popcount(band(shr(mask, c), COL0)) * popcount(band(shr(vert, c), COL0)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _fit_count(free: Column, offsets, valid: int) -> Column:
    acc = band(free, valid)
    for o in offsets:
        if o:
            acc = band(acc, shr(free, o))
    return popcount(acc)


def _valid_anchors(height: int, width: int) -> int:
    bits = 0
    for r in range(9 - height):
        for c in range(9 - width):
            bits |= 1 << (8 * r + c)
    return bits


def _complexity_parts(mask: Column) -> dict[str, Column]:
    free = bnot(mask)
    return {
        "g": _fit_count(free, [0, 1, 2, 8, 9, 10, 16, 17, 18], _valid_anchors(3, 3)),
        "h": _fit_count(free, [0, 1, 2, 3, 4], _valid_anchors(1, 5)),
        "v": _fit_count(free, [0, 8, 16, 24, 32], _valid_anchors(5, 1)),
        "b": _line_fill_and_transitions(mask).cast("double"),
        "e": empty_cells(mask),
    }


def _complexity_score(g: Column, h: Column, v: Column, b: Column, e: Column) -> Column:
    c = F.when(g >= 3, g + 20.0).otherwise(2.0 * g + h / 3.0 + v / 3.0 + 16.0)
    d = ((e - 32) * (e - 32)).cast("double")
    big_e = F.when(e >= 32, -d / 5.0).when(g > 0, d / 5.0).otherwise(d / 2.0)
    return F.floor((b - c) + big_e + 246.0).cast("int")


def complexity(mask: Column) -> Column:
    """Fragmentation score of a board (NULL for a NULL mask).

    B = sum over rows and columns of filled cells x transitions; g, h, v =
    placements of a 3x3 square, a 1x5 and a 5x1 bar; C = g + 20 if g >= 3 else
    2g + h/3 + v/3 + 16; e empty cells, d = (e-32)^2, E = -d/5 if e >= 32 else
    d/5 if g > 0 else d/2; score = floor((B - C) + E + 246).
    """
    return F.when(mask.isNotNull(), _complexity_score(**_complexity_parts(mask)))


def with_complexity(df: DataFrame, mask: str, name: str = "complexity") -> DataFrame:
    """Add the ``complexity`` of the board in column ``mask``, for many boards.

    The formula reads the mask many times.  It gets a column of its own that is never
    NULL, and its parts are columns too: this keeps the generated code short enough
    for the JVM to compile."""
    df = df.withColumn("_board", F.coalesce(F.col(mask), F.lit(0).cast("bigint")))
    parts = _complexity_parts(F.col("_board"))
    df = df.withColumns({f"_board_{k}": part for k, part in parts.items()})
    score = _complexity_score(**{k: F.col(f"_board_{k}") for k in parts})
    return df.withColumn(name, F.when(F.col(mask).isNotNull(), score)).drop("_board", *[f"_board_{k}" for k in parts])


def edges(mask: Column) -> dict[str, Column]:
    """Exposed filled/empty pairs and straight boundary runs of length >= 2."""
    m = mask
    exposed = popcount(band(m.bitwiseXOR(shr(m, 1)), NOT_COL7)) + popcount(band(m.bitwiseXOR(shr(m, 8)), NOT_ROW7))
    top = band(m, bnot(above(m)))
    bottom = band(m, bnot(below(m)))
    leftside = band(m, bnot(left_of(m)))
    rightside = band(m, bnot(right_of(m)))

    def runs(x, prev, nxt):
        starts = popcount(band(x, bnot(prev(x)), nxt(x)))
        singles = popcount(band(x, bnot(prev(x)), bnot(nxt(x))))
        return starts, popcount(x) - singles

    h1, hl1 = runs(top, left_of, right_of)
    h2, hl2 = runs(bottom, left_of, right_of)
    v1, vl1 = runs(leftside, above, below)
    v2, vl2 = runs(rightside, above, below)
    return {
        "exposed": exposed.cast("int"),
        "runs": (h1 + h2 + v1 + v2).cast("int"),
        "h_length": (hl1 + hl2).cast("int"),
        "v_length": (vl1 + vl2).cast("int"),
    }


def corners(mask: Column) -> dict[str, Column]:
    """Convex corners by orientation and concave corners over the 49 2x2 windows."""
    w = NOT_COL7 & NOT_ROW7
    a, b, c, d = mask, shr(mask, 1), shr(mask, 9), shr(mask, 8)
    na, nb, nc, nd = bnot(a), bnot(b), bnot(c), bnot(d)
    diag1 = popcount(band(a, c, nb, nd, w))
    diag2 = popcount(band(b, d, na, nc, w))
    three = popcount(band(bor(band(a, b, c, nd), band(a, b, nc, d), band(a, nb, c, d), band(na, b, c, d)), w))
    return {
        "convex_1": (popcount(band(a, nb, nc, nd, w)) + diag1).cast("int"),
        "convex_2": (popcount(band(na, b, nc, nd, w)) + diag2).cast("int"),
        "convex_3": (popcount(band(na, nb, c, nd, w)) + diag1).cast("int"),
        "convex_4": (popcount(band(na, nb, nc, d, w)) + diag2).cast("int"),
        "concave": three.cast("int"),
    }


def with_regions(df: DataFrame, mask: str) -> DataFrame:
    """Add empty_regions and filled_regions: the 4-connected groups of cells of each
    kind on the board in column ``mask`` (NULL for a NULL mask).

    All groups shrink towards the top left at once.  A cell goes when the cells to
    its right and below are not set; one comes when these two and the one between
    them are.  This neither parts nor joins groups, and turns each into a single cell
    before it vanishes, which is when it is counted.  After 15 steps none is left.
    Each step is a projection of its own, since it reads the last one many times.
    """
    df = df.withColumns({"_empty": bnot(F.col(mask)), "_filled": F.col(mask), "empty_regions": F.lit(0), "filled_regions": F.lit(0)})
    for _ in range(15):
        step = {}
        for kind in ("empty", "filled"):
            m = F.col(f"_{kind}")
            right, down = right_of(m), below(m)
            step[f"_{kind}"] = bor(band(m, bor(right, down)), band(right, down, below(right)))
            alone = band(m, bnot(bor(right, down, left_of(m), above(m))))
            step[f"{kind}_regions"] = F.col(f"{kind}_regions") + popcount(alone)
        df = df.withColumns(step)
    return df.drop("_empty", "_filled")


def fit_positions(mask: Column, piece: Column, beyond: int | None = None) -> Column:
    """Anchors (bounding-box top-left bits) where a piece fits on a mask.

    ``piece`` is a struct of the piece dimension with ``valid`` (in-bounds
    anchors) and cell offsets ``o1``..``o9`` (padded with repeats), so the test
    is a few shifted ANDs, with no loop over positions.  ``beyond``: how many more
    than nine cells the largest piece has; where it is not given, a loop reads them,
    for which Spark compiles no code.  A piece without cells always fits.
    """
    free = bnot(mask)
    acc = piece["valid"]
    for i in range(1, 10):
        acc = band(acc, shr(free, piece[f"o{i}"]))
    if beyond is None:
        acc = F.aggregate(piece["more"], acc, lambda fits, o: band(fits, shr(free, o)))
    for i in range(beyond or 0):
        acc = band(acc, shr(free, F.coalesce(F.get(piece["more"], i), piece["o1"])))
    return F.when(piece["cells"] == 0, F.lit(1).cast("bigint")).otherwise(acc)


def contact(board: Column, placed: Column) -> dict[str, Column]:
    """How snugly a placed piece mask sits on a board mask.

    edge: outer unit sides touching a wall or filled cell; convex: outer corners
    where either outside side touches; concave: notches (cells shared by two
    diagonal piece cells, outside the piece) that are filled.
    """
    m, p = board, placed
    up_t = bor(above(m), ROW0)
    down_t = bor(below(m), ROW7)
    left_t = bor(left_of(m), COL0)
    right_t = bor(right_of(m), COL7)
    uo = band(p, bnot(above(p)))
    do = band(p, bnot(below(p)))
    lo = band(p, bnot(left_of(p)))
    ro = band(p, bnot(right_of(p)))
    outer = popcount(uo) + popcount(do) + popcount(lo) + popcount(ro)
    touching = popcount(band(uo, up_t)) + popcount(band(do, down_t)) + popcount(band(lo, left_t)) + popcount(band(ro, right_t))
    tl, tr, bl, br = band(uo, lo), band(uo, ro), band(do, lo), band(do, ro)
    n_corners = popcount(tl) + popcount(tr) + popcount(bl) + popcount(br)
    t_corners = (popcount(band(tl, bor(up_t, left_t))) + popcount(band(tr, bor(up_t, right_t)))
                 + popcount(band(bl, bor(down_t, left_t))) + popcount(band(br, bor(down_t, right_t))))
    inner = NOT_COL7 & NOT_ROW7
    xa = band(p, shr(p, 9), inner)
    xb = band(shr(p, 1), shr(p, 8), inner)
    n1, n2 = band(xa, bnot(shr(p, 1))), band(xa, bnot(shr(p, 8)))
    n3, n4 = band(xb, bnot(p)), band(xb, bnot(shr(p, 9)))
    notches = popcount(n1) + popcount(n2) + popcount(n3) + popcount(n4)
    filled = (popcount(band(n1, shr(m, 1))) + popcount(band(n2, shr(m, 8)))
              + popcount(band(n3, m)) + popcount(band(n4, shr(m, 9))))
    return {
        "edge": F.try_divide(touching.cast("double"), outer.cast("double")),
        "convex": F.try_divide(t_corners.cast("double"), n_corners.cast("double")),
        "concave": F.try_divide(filled.cast("double"), notches.cast("double")),
    }
