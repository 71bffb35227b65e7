"""Decoding of per-side score lines such as ``won:16;ct:9;t:7``.

A line is ``;``-separated tokens, each ``key:value``. The first token holds
the finish (``won``, ``lost``, ``tie``) and the rounds or maps won; later
tokens carry the first side played (``ct``/``t``) and the rounds per side and
per overtime period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraglens.functions.text import col_of, to_int


def first_key(line) -> Column:
    """Key of the first token: the finish of that side (NULL for an empty line)."""
    c = col_of(line)
    return F.when(c != "", F.regexp_extract(c, r"^([^;:]*)", 1))


def _last_value_after_first(rest: Column, key: str) -> Column:
    """Integer value of the last token with exactly this key among the later tokens.

    ``rest`` is the line after its first token. A token ``key`` without a value,
    or with a value that is not an integer, gives NULL like a missing one.
    """
    pattern = rf"(?:^|;){key}(?::([^;:]*)[^;]*)?(?=;|$)"
    values = F.regexp_extract_all(rest, F.lit(pattern), 1)
    return to_int(F.get(values, F.size(values) - 1))


def decode_line(line) -> Column:
    """struct<result, score, start, ct, t, ot> for one side's line.

    ``start`` is the key of the second token when it is ``ct`` or ``t``, else
    ``?``; ``ct``/``t``/``ot`` take the value of the last later token with
    that key (repeats overwrite, never add). With a single token those four
    are NULL. Written with regular-expression extraction only, so the whole
    decode stays in generated code.
    """
    c = col_of(line)
    has_second = F.instr(c, ";") > 0
    first_has_value = F.regexp_extract(c, r"^([^;]*)", 1).contains(":")
    second_key = F.regexp_extract(c, r"^[^;]*;([^;:]*)", 1)
    rest = F.regexp_extract(c, r"(?s)^[^;]*;(.*)$", 1)
    return F.struct(
        first_key(c).alias("result"),
        to_int(F.when(first_has_value, F.regexp_extract(c, r"^[^;:]*:([^;:]*)", 1))).alias("score"),
        F.when(has_second, F.when(second_key.isin("ct", "t"), second_key).otherwise(F.lit("?")))
        .alias("start"),
        F.when(has_second, _last_value_after_first(rest, "ct")).alias("ct"),
        F.when(has_second, _last_value_after_first(rest, "t")).alias("t"),
        F.when(has_second, _last_value_after_first(rest, "ot")).alias("ot"),
    )


def has_key(line, key: str) -> Column:
    """Whether any token of the line has exactly this key."""
    return col_of(line).rlike(rf"(^|;){key}(:|;|$)")
