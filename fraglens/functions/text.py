"""Scalar text expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a Unicode-aware strip removes: ASCII tab to carriage return,
# the four separator controls, space, next line, no-break space, ogham space,
# the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# A finite decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, Unicode included (a character-set trim)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def to_number(c) -> Column:
    """Text to DOUBLE; NULL unless it is a finite number (surrounding space allowed)."""
    s = strip(c)
    v = F.when(s.rlike(_NUMBER), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def to_int(c) -> Column:
    """Text to INT; NULL unless it is a whole number (surrounding space allowed)."""
    s = strip(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def to_long(c) -> Column:
    s = strip(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def segment(c, index: int, sep: str = "/") -> Column:
    """Element ``index`` of the text split on ``sep``; negative counts from the end.

    Out-of-range positions give NULL rather than an error.
    """
    parts = F.split(col_of(c), _quote(sep), -1)
    if index >= 0:
        return F.get(parts, index)
    return F.get(parts, F.size(parts) + index)


def drop_suffix(c, n: int) -> Column:
    """Text without its last ``n`` characters ('' when shorter)."""
    s = col_of(c)
    return F.left(s, F.greatest(F.length(s) - n, F.lit(0)))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
