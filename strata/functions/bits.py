"""Bitwise helpers over 64-bit board masks (bit = 8 * row + col).

Bit 63 is the sign bit of a Spark ``bigint``, so right shifts are unsigned and
constants are written as signed two's-complement literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def s64(value: int) -> int:
    """An unsigned 64-bit value as the signed integer Spark stores."""
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >= (1 << 63) else value


def lit64(value: int) -> Column:
    return F.lit(s64(value)).cast("bigint")


COL0 = 0x0101010101010101
ROW0 = 0xFF
COL7 = COL0 << 7
ROW7 = ROW0 << 56
NOT_COL0 = s64(~COL0)
NOT_COL7 = s64(~COL7)
NOT_ROW7 = s64(~ROW7)
MIN64 = -(1 << 63)


def _n(n) -> Column:
    return n if isinstance(n, Column) else F.lit(n)


def shl(c: Column, n) -> Column:
    return F.call_function("shiftleft", c, _n(n))


def shr(c: Column, n) -> Column:
    """Unsigned right shift, so bit 63 moves like any other bit."""
    return F.call_function("shiftrightunsigned", c, _n(n))


def band(*cols) -> Column:
    return reduce(lambda a, b: a.bitwiseAND(b), [c if isinstance(c, Column) else lit64(c) for c in cols])


def bor(*cols) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), [c if isinstance(c, Column) else lit64(c) for c in cols])


def bnot(c: Column) -> Column:
    return F.bitwise_not(c)


def popcount(c: Column) -> Column:
    return F.bit_count(c)


def left_of(x: Column) -> Column:
    """Bit b is set when the cell to the left of b (same row) is set in x."""
    return band(shl(x, 1), NOT_COL0)


def right_of(x: Column) -> Column:
    return band(shr(x, 1), NOT_COL7)


def above(x: Column) -> Column:
    return shl(x, 8)


def below(x: Column) -> Column:
    return shr(x, 8)
