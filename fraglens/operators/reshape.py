"""Unnesting and unpivoting stored match rows into analysable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.functions.score import decode_line
from fraglens.functions.text import to_int, to_number
from fraglens.operators.rows import distinct_rows, epoch_ts

def player_lines(matches: DataFrame, *extra: str) -> DataFrame:
    """One row per nested player line (raw text fields) with mid, time, map."""
    return (matches.select("mid", "time", "map", *extra, F.explode("stats").alias("line"))
            .select("mid", "time", "map", *extra, "line.*"))


def type_player_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Typed player lines: name and nick split, kills-deaths split, measures numeric.

    ``players`` holds ``Full Name`` and ``nick`` on separate lines; nick is
    NULL without a line break. ``kd`` is ``K-D``. Measures that are not finite
    numbers (``-``, empty, malformed) become NULL; ``kast`` loses its ``%``.
    """
    who = F.split(F.col("players"), "\n", -1)
    kd = F.split(F.col("kd"), "-", -1)
    return lines.select(
        "sid", "tid", "pid", "mid",
        epoch_ts("time").alias("time"),
        "map",
        F.get(who, 0).alias("name"),
        F.get(who, 1).alias("nick"),
        to_int(F.get(kd, 0)).alias("k"),
        to_int(F.get(kd, 1)).alias("d"),
        to_number("adr").alias("adr"),
        to_number("plus_minus").alias("plus_minus"),
        to_number("rating").alias("rating"),
        to_number(F.regexp_replace("kast", "%", "")).alias("kast"),
        *extra,
    )


def player_stats(matches: DataFrame, distinct: bool = True) -> DataFrame:
    """One typed row per player line of the distinct stored match rows."""
    rows = matches.select("mid", "time", "map", "stats")
    if distinct:
        rows = distinct_rows(matches, ["mid", "time", "map", "stats"])
    return type_player_lines(player_lines(rows))


def decoded_sides(rows: DataFrame) -> DataFrame:
    """Two rows per match row, each side's line decoded (see ``decode_line``)."""
    arr = F.array(
        F.struct(F.lit(1).alias("side"), F.col("id1").alias("id"), decode_line("t1").alias("d")),
        F.struct(F.lit(2).alias("side"), F.col("id2").alias("id"), decode_line("t2").alias("d")))
    return (rows.select("mid", "map", F.inline(arr))
            .select("mid", "side", "id", "map", "d.result", "d.score", "d.start",
                    "d.ct", "d.t", "d.ot"))


def team_map_results(matches: DataFrame) -> DataFrame:
    """Per distinct match row, one decoded row per team (series rows included)."""
    rows = distinct_rows(matches, ["mid", "id1", "id2", "map", "t1", "t2"])
    return decoded_sides(rows)


def veto_steps_of(series: DataFrame) -> DataFrame:
    """Veto lines of series rows as (mid, line_no, pos, team, action, map).

    Lines are split on single spaces and only lines of fewer than five tokens
    are kept, as the historic analysis did: steps by a team whose name holds a
    space, and ``N. Map was left over`` lines, drop out by that rule.
    """
    lines = (series.filter(F.col("veto").isNotNull())
             .select("mid", F.posexplode(F.split(F.col("veto"), "\n", -1)).alias("i", "line")))
    tok = F.split(F.col("line"), " ", -1)
    return (lines.withColumn("tok", tok)
            .filter(F.size("tok") < 5)
            .select("mid", (F.col("i") + 1).cast("int").alias("line_no"),
                    to_number(F.get("tok", 0)).alias("pos"),
                    F.get("tok", 1).alias("team"),
                    F.get("tok", 2).alias("action"),
                    F.get("tok", 3).alias("map")))


def veto_steps(matches: DataFrame) -> DataFrame:
    """Veto steps of the distinct series rows (map ``all``) with a veto text."""
    series = distinct_rows(matches.filter(F.col("map") == "all"), ["mid", "veto"])
    return veto_steps_of(series)


MEASURES = ["adr", "k", "d", "kast", "rating"]


def unpivot_measures(stats: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., measure, value) for the five profiled measures, NULLs kept."""
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in MEASURES])
    return stats.select(*keys, F.inline(arr))


# Reference SQL (DuckDB).
PLAYER_STATS_SQL = "SELECT * FROM " + duck.PLAYER_STATS
TEAM_MAP_RESULTS_SQL = "SELECT * FROM " + duck.TEAM_MAP_RESULTS
VETO_STEPS_SQL = "SELECT * FROM " + duck.VETO_STEPS
