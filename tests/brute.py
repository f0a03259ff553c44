"""A small pure-Python model of the board rules, used to check the Spark jobs."""

from itertools import permutations


def shape_cells(shape: str) -> list[tuple[int, int]]:
    return [(r, c) for r, line in enumerate(shape.split("/")) for c, ch in enumerate(line) if ch == "#"]


def piece_placements(shape: str) -> list[int]:
    lines = shape.split("/")
    h, w = len(lines), max(len(x) for x in lines)
    cells = shape_cells(shape)
    out = []
    for r in range(9 - h):
        for c in range(9 - w):
            out.append(sum(1 << (8 * (r + dr) + c + dc) for dr, dc in cells))
    return out


def clear(m: int) -> tuple[int, int]:
    full = 0
    n = 0
    for r in range(8):
        row = 0xFF << (8 * r)
        if m & row == row:
            full |= row
            n += 1
    for c in range(8):
        col = 0x0101010101010101 << c
        if m & col == col:
            full |= col
            n += 1
    return m & ~full, n


def fits_any(m: int, pl: list[int]) -> bool:
    return any(m & q == 0 for q in pl)


def solvable(m: int, tray: list[list[int]]) -> bool:
    for order in permutations(range(len(tray))):
        def go(board, k):
            if k == len(order):
                return True
            return any(go(clear(board | q)[0], k + 1) for q in tray[order[k]] if board & q == 0)
        if go(m, 0):
            return True
    return False


def play_all(m: int, tray: list[int], placements: dict[int, list[int]]) -> tuple[int, bool]:
    """Complete placement sequences over distinct piece orders, and whether any
    legal sequence, complete or not, clears a line."""
    total, clears = 0, False

    def go(board: int, order: tuple[int, ...]) -> int:
        nonlocal clears
        if not order:
            return 1
        n = 0
        for q in placements[order[0]]:
            if board & q == 0:
                after, lines = clear(board | q)
                clears = clears or lines > 0
                n += go(after, order[1:])
        return n

    for order in set(permutations(tray)):
        total += go(m, order)
    return total, clears


def death_rate(m: int, tray: list[list[int]]) -> tuple[float, int, int]:
    """Rate, dead and alive paths that leave one piece, for trays of three or more."""
    def paths(board: int, left: list[int]) -> tuple[int, int]:
        if len(left) == 1:
            fits = fits_any(board, tray[left[0]])
            return (1, 0) if fits else (0, 1)
        alive = dead = 0
        for k in left:
            for q in tray[k]:
                if board & q == 0:
                    a, d = paths(clear(board | q)[0], [j for j in left if j != k])
                    alive, dead = alive + a, dead + d
        return alive, dead

    dead = alive = 0
    any_first = False
    for i in range(len(tray)):
        for q in tray[i]:
            if m & q == 0:
                any_first = True
                a, d = paths(clear(m | q)[0], [j for j in range(len(tray)) if j != i])
                alive, dead = alive + a, dead + (d if a else 1)
    if not any_first:
        return 100.0, 0, 0
    return round(100 * dead / (dead + alive), 4), dead, alive


def board_text(mask: int) -> str:
    rows = []
    for r in range(8):
        rows.append("[" + ",".join("3" if mask >> (8 * r + c) & 1 else "-1" for c in range(8)) + "]")
    return "[" + ",".join(rows) + "]"


def to_signed(m: int) -> int:
    return m - (1 << 64) if m >= 1 << 63 else m
