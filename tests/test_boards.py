import random
import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strata.functions import boards
from strata.operators import pieces, search
from strata.plans import board_jobs
from strata.sources.tables import read_table
from tests import brute

EMPTY = 0
FULL = (1 << 64) - 1
CORNER = sum(1 << (8 * r + c) for r in range(5, 8) for c in range(5, 8))
CHANNEL = sum(1 << (8 * r + c) for r in range(8) for c in range(8) if c not in (3, 4, 5))
CHANNEL_PLUS = CHANNEL | (1 << 3)
CHECKER = sum(1 << (8 * r + c) for r in range(8) for c in range(8) if (r + c) % 2 == 0)

SPIRAL = int("".join(["11111111", "00000001", "11111101", "10000101", "10110101", "10111101", "10000001", "11111111"])[::-1], 2)


@pytest.fixture(scope="module")
def dims(spark, data_root):
    return pieces.piece_dimension(read_table(spark, f"{data_root}/sf0.001", "pieces")).cache()


@pytest.fixture(scope="module")
def shapes(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "pieces").collect()
    return {r.piece_id: r.shape for r in rows}


def features(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "board string").withColumn("mask", boards.board_mask(F.col("board")))
    m = F.col("mask")
    e, c = boards.edges(m), boards.corners(m)
    cols = [boards.complexity(m).alias("complexity"), boards.empty_cells(m).alias("empty")]
    cols += [v.alias(k) for k, v in {**e, **c}.items()]
    return {r.board: r for r in boards.with_regions(df, "mask").select("board", "mask", "empty_regions", "filled_regions", *cols).collect()}


def test_complexity_hand_worked(spark):
    texts = {m: brute.board_text(m) for m in (EMPTY, CORNER, CHANNEL, CHANNEL_PLUS, FULL)}
    got = features(spark, list(texts.values()))
    assert got[texts[EMPTY]].complexity == -15
    assert got[texts[CORNER]].complexity == 111
    assert got[texts[CHANNEL]].complexity == 312
    assert got[texts[CHANNEL_PLUS]].complexity == 320
    assert got[texts[FULL]].complexity == 742
    assert got[texts[FULL]].mask == -1


def test_board_text_is_searched_only_once(spark, capsys):
    row = lambda *cells: "[" + ",".join(cells) + "]"
    empty, spaced = row(*["-1"] * 8), row(*[" -12 "] * 8)
    texts = {
        row(*[empty] * 8): (0, True), row(*[spaced] * 8): (0, True), row(*[empty] * 7, row(*["-1"] * 7, "3")): (-(1 << 63), False),
        row(row("-0", *["-1"] * 7), *[empty] * 7): (1, False), row(row(" 5", *["-1"] * 7), *[empty] * 7): (1, False),
        row(row("-1.5", *["-1"] * 7), *[empty] * 7): (None, True), row(*[empty] * 7): (None, False), "[]": (None, False), None: (None, False),
    }
    df = spark.createDataFrame([(t,) for t in texts], "board string")
    df = df.select("board", boards.board_mask(F.col("board")).alias("mask"), boards.board_is_empty(F.col("board")).alias("is_empty"))
    assert {r.board: (r.mask, r.is_empty) for r in df.collect()} == texts
    capsys.readouterr()
    df.select("mask").explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 2


def test_complexity_of_many_boards_is_compiled(spark, tmp_path):
    spark.range(40).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("mask")).write.parquet(str(tmp_path / "masks"))
    rows = boards.with_complexity(spark.read.parquet(str(tmp_path / "masks")), "mask", "score")
    assert all(r.score == r.plain for r in rows.withColumn("plain", boards.complexity(F.col("mask"))).collect())
    with redirect_stdout(StringIO()) as plan:
        rows.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def test_corner_board_geometry(spark):
    t = brute.board_text(CORNER)
    r = features(spark, [t])[t]
    assert (r.empty_regions, r.filled_regions) == (1, 1)
    assert (r.exposed, r.runs, r.h_length, r.v_length) == (6, 4, 6, 6)
    assert (r.convex_1, r.convex_2, r.convex_3, r.convex_4, r.concave) == (0, 0, 1, 0, 0)


def test_regions_match_flood_fill(spark):
    rng = random.Random(7)
    masks = [rng.getrandbits(64) & rng.getrandbits(64) for _ in range(100)] + [CHECKER, FULL, EMPTY, SPIRAL]
    texts = [brute.board_text(m) for m in masks]
    got = features(spark, texts)

    def count(bits):
        seen, n = set(), 0
        for b in range(64):
            if bits >> b & 1 and b not in seen:
                n += 1
                stack = [b]
                while stack:
                    x = stack.pop()
                    if x in seen:
                        continue
                    seen.add(x)
                    r, c = divmod(x, 8)
                    for rr, cc in ((r - 1, c), (r + 1, c), (r, c - 1), (r, c + 1)):
                        y = 8 * rr + cc
                        if 0 <= rr < 8 and 0 <= cc < 8 and bits >> y & 1 and y not in seen:
                            stack.append(y)
        return n

    for m, t in zip(masks, texts):
        assert got[t].filled_regions == count(m)
        assert got[t].empty_regions == count(~m & FULL)


def test_mask_bit_63_and_invalid_boards(spark):
    top = brute.board_text(1 << 63)
    seven = "[" + ",".join(["[-1,-1,-1,-1,-1,-1,-1,-1]"] * 7) + "]"
    floats = top.replace("3", "3.0")
    got = features(spark, [top, seven, floats])
    assert got[top].mask == -(1 << 63)
    assert got[seven].mask is None and got[floats].mask is None


def test_validity_codes(spark):
    good = brute.board_text(CORNER)
    seven = "[" + ",".join(["[-1,-1,-1,-1,-1,-1,-1,-1]"] * 7) + "]"
    rows = [(None, "[1,2,3]"), (seven, "[1,2,3]"), (good, None), (good, "[1,-1,2]"), (good, "[1,2,43]"),
            (good, "[1,"), (good, "[1,2,3]"), (good.replace("3", "3.0"), "[1,2,3]"), (good, '["1",2,3]'), (good, "[]"),
            (good + " x", "[1,2,3]"), (good + "]", "[1,2,3]"), (good, "[1,2,3] x"), (good, "[1,2,3]}"), (" " + good + " ", " [1, 2,3] ")]
    df = spark.createDataFrame(rows, "board string, tray string")
    code = F.when(boards.board_code(F.col("board")) != 1, boards.board_code(F.col("board"))).otherwise(
        boards.tray_code(F.col("tray")))
    got = [r.code for r in df.select(code.alias("code")).collect()]
    assert got == [-103, -101, -200, -202, -201, -203, 1, -100, -202, -200, -103, -103, -203, -203, 1]


def test_contact_piece_9_corner(spark, dims):
    pl = pieces.placements(dims).where((F.col("piece_id") == 9) & (F.col("row") == 0) & (F.col("col") == 0))
    c = boards.contact(F.lit(0).cast("bigint"), F.col("pmask"))
    r = pl.select(c["edge"].alias("e"), c["convex"].alias("v"), c["concave"].alias("k")).first()
    assert (r.e, r.v, r.k) == (0.5, 0.75, None)


def rounds_frame(spark, cases):
    rows = [("p", i, 0, 1, 1, brute.to_signed(m), tray) for i, (m, tray) in enumerate(cases)]
    df = spark.createDataFrame(rows, "player_id string, game_id long, game_mode int, round_id int, validity int, board_mask long, opening_tray array<int>")
    return df.withColumn("tray_key", F.sort_array("opening_tray"))


def test_search_hand_worked(spark, dims):
    r = rounds_frame(spark, [(EMPTY, [1, 1, 1]), (CHECKER, [9, 9, 9]), (EMPTY, [11, 5, 1])])
    st = search.search_states(r, dims)
    key = lambda df: {tuple(x.tray_key) + (x.board_mask,): x for x in df.collect()}
    solv = key(search.solvability(st))
    cnt = key(search.solution_count(st))
    dr = key(search.death_rate(st))
    reach = key(search.clear_reachable(st))
    e111, c999, e1511 = (1, 1, 1, 0), (9, 9, 9, brute.to_signed(CHECKER)), (1, 5, 11, 0)
    assert solv[e111].solvable == 1 and solv[c999].solvable == 0
    assert cnt[e111].solutions == 10 and cnt[c999].solutions == 0
    assert (dr[e111].rate, dr[e111].dead, dr[e111].alive) == (0.0, 0, 24192)
    assert (dr[c999].rate, dr[c999].dead, dr[c999].alive) == (100.0, 0, 0)
    assert reach[e1511].reachable and not reach[e111].reachable
    best = {(x.board_mask, x.piece_id): x.best_lines for x in search.best_clears(r, dims).collect()}
    assert best[(0, 11)] == 0 and best[(0, 5)] == 0 and best[(0, 1)] == 0


def test_solution_counts_match_brute_force(spark, dims, shapes):
    """Crowded boards and trays with equal pieces, and trays of fewer than three."""
    rng = random.Random(5)
    cases = []
    while len(cases) < 14:
        m = brute.clear(sum(1 << b for b in rng.sample(range(64), rng.randint(40, 54))))[0]
        a, b = rng.randint(1, 12), rng.randint(1, 12)
        cases.append((m, [[a, a, b], [a, b, b], [a, a, a], [a, b], [a]][len(cases) % 5]))
    st = search.search_states(rounds_frame(spark, cases), dims)
    counts = {(x.board_mask, tuple(x.tray_key)): x.solutions for x in search.solution_count(st).collect()}
    reach = {(x.board_mask, tuple(x.tray_key)): x.reachable for x in search.clear_reachable(st).collect()}
    solv = {(x.board_mask, tuple(x.tray_key)): x.solvable for x in search.solvability(st).collect()}
    for m, tray in cases:
        k = (brute.to_signed(m), tuple(sorted(tray)))
        want, clears = brute.play_all(m, tray, {p: brute.piece_placements(shapes[p]) for p in tray})
        assert (counts[k], reach[k], solv[k]) == (min(want, 10), clears, int(want > 0)), (m, tray)


def _tables(spark, dims, cases, **more):
    """Telemetry that holds just these rounds, each the revived final round of a game."""
    rounds = rounds_frame(spark, cases).withColumns({"is_final": F.lit(True), "revives": F.lit(1)} | more)
    return SimpleNamespace(rollup=rounds, openings=rounds, valid_rounds=rounds.where("validity = 1"), dims=dims, states=search.search_states(rounds, dims))


def test_trays_of_four_match_brute_force(spark, dims, shapes, monkeypatch):
    rng = random.Random(13)
    cases = [(CHECKER, [9, 9, 9, 9]), (CHECKER, [1, 1, 9, 9])]
    while len(cases) < 9:  # crowded boards, some of them with a line to complete
        m = brute.clear(sum(1 << b for b in rng.sample(range(64), rng.randint(47, 56))))[0]
        a, b, c = (rng.randint(1, 9) for _ in range(3))
        cases.append((m, [[a, a, b, c], [a, b, c, 1], [a, b, b, b]][len(cases) % 3]))
    cases.append((EMPTY, [9, 1]))
    monkeypatch.setattr(board_jobs, "Telemetry", lambda *_: _tables(spark, dims, cases))
    results = lambda job: [tuple(r)[4:] for r in job(spark, "").orderBy("game_id").collect()]
    want = []
    for m, tray in cases:
        places = {p: brute.piece_placements(shapes[p]) for p in tray}
        total, _ = brute.play_all(m, tray, places)
        clears = any(brute.play_all(m, trio, places)[1] for trio in combinations(tray, min(3, len(tray))))
        want.append((int(total > 0), min(total, 10), clears, *brute.death_rate(m, [places[p] for p in tray])))
    assert [r for (r,) in results(board_jobs.round_solvability)] == [w[0] for w in want]
    assert [r for (r,) in results(board_jobs.round_solution_count)] == [w[1] for w in want]
    assert [r for (r,) in results(board_jobs.round_clear_reachable)] == [w[2] for w in want]
    # The last board and its tray of two are there for the other searches.
    assert results(board_jobs.round_death_rate)[:-1] == [w[3:] for w in want[:-1]]
    found = board_jobs.round_board_features(spark, "").orderBy("game_id").collect()
    assert [(r.solvable, r.death_rate) for r in found][:-1] == [(w[0], w[3]) for w in want[:-1]]
    assert {w[0] for w in want[:9]} == {0, 1} and {w[2] for w in want} == {True, False}


def test_catalogue_beyond_the_usual_pieces(spark):
    bar = "#####/#####"  # ten cells
    rows = [(1, "#", 1, 1.0), (43, "##", 1, 1.0), (44, bar, 1, 1.0)]
    dims = pieces.piece_dimension(spark.createDataFrame(rows, "piece_id int, shape string, piece_class int, difficulty_weight double"))
    assert {r.piece_id: r.cells for r in dims.collect()} == {1: 1, 43: 2, 44: 10}
    # Room for the first nine cells of the ten-cell piece, but not for the last.
    m = ((1 << 64) - 1) & ~(sum(1 << c for c in range(5)) | sum(1 << (8 + c) for c in range(4)))
    fits = dims.select("piece_id", (boards.fit_positions(F.lit(brute.to_signed(m)), F.struct("*")) != 0).alias("fits")).collect()
    assert {r.piece_id: r.fits for r in fits} == {1: True, 43: True, 44: False}


def test_search_matches_brute_force(spark, dims, shapes):
    rng = random.Random(11)
    cases = []
    for _ in range(12):
        m = 0
        for _ in range(rng.randint(20, 44)):
            m |= 1 << rng.randrange(64)
        m, _ = brute.clear(m)
        cases.append((m, [rng.randint(1, 42) for _ in range(3)]))
    r = rounds_frame(spark, cases)
    st = search.search_states(r, dims)
    solv = {(x.board_mask, tuple(x.tray_key)): x.solvable for x in search.solvability(st).collect()}
    dr = {(x.board_mask, tuple(x.tray_key)): (x.rate, x.dead, x.alive) for x in search.death_rate(st).collect()}
    for m, tray in cases:
        k = (brute.to_signed(m), tuple(sorted(tray)))
        pls = [brute.piece_placements(shapes[p]) for p in tray]
        assert solv[k] == int(brute.solvable(m, pls))
        assert dr[k] == brute.death_rate(m, pls)


def test_reachable_clears_need_no_played_boards(spark, dims, monkeypatch):
    monkeypatch.delattr(search, "with_cleared")
    # Row 0 lacks five cells, and the rest is a checker where no piece of two cells fits.
    m = (CHECKER & ~0xFFFF) | 0b11100000
    st = search.search_states(rounds_frame(spark, [(m, [1, 1, 5]), (m, [1, 1, 1]), (FULL, [1, 1, 1])]), dims)
    got = {(r.board_mask, *r.tray_key): r.reachable for r in search.clear_reachable(st).collect()}
    assert got == {(brute.to_signed(m), 1, 1, 5): True, (brute.to_signed(m), 1, 1, 1): False, (-1, 1, 1, 1): False}


def test_second_placements_are_counted_where_room_is_left(spark, dims):
    st = search.search_states(rounds_frame(spark, [(EMPTY, [1, 5, 11])]), dims)
    firsts = search.first_placements(search.with_pieces(st.rows, st.dims)).withColumn("ways", F.lit(1).cast("long"))
    steps = search._second_steps(firsts, st.beyond)
    # One row for each order of the other two pieces, instead of one for each placement.
    assert steps.count() == 2 * firsts.count()
    assert steps.agg(F.sum("placed"), F.sum("lost")).first()[1] == 0
