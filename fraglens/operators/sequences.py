"""Ordered analyses: team win and loss streaks, team recent form, player rating form.

Each needs a team's series (or a player's maps) in time order. A ranking window partitioned by
team alone would put a team's whole history in one task, so positions and
running counts are built in two levels instead:

* inside each (team, day) chunk, a window numbers the rows and keeps running
  sums;
* one row per (team, day) carries the chunk totals, and a window over those
  chunk rows (a team's active days, not its rows) gives each chunk its offset.

Adding the two gives every row its 1-based position ``rn`` and inclusive
running sums. Lookups "n series earlier" become equi-joins on (team, rn),
which spread evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.score import first_key
from fraglens.operators.rows import distinct_rows, sides

DAY = 86400


def ordered_prefix(df: DataFrame, key: str, chunk: Column, order: list[str],
                   sums: dict[str, Column], sum_type: str = "bigint") -> DataFrame:
    """Add ``rn`` (position per ``key`` in ``chunk``-then-``order`` order) and inclusive
    running sums named by ``sums`` (as ``sum_type``). ``chunk`` must not decrease along
    ``order``."""
    df = df.withColumn("_chunk", chunk)
    for name, c in sums.items():
        df = df.withColumn("_v_" + name, F.coalesce(c.cast(sum_type), F.lit(0).cast(sum_type)))
    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_lrn", F.row_number().over(local))
    for name in sums:
        rows = rows.withColumn("_l_" + name, F.sum("_v_" + name).over(running))
    chunks = df.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_cn"), *[F.sum("_v_" + n).alias("_cs_" + n) for n in sums])
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        key, "_chunk", F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_cn_before"),
        *[F.coalesce(F.sum("_cs_" + n).over(before), F.lit(0)).alias("_cb_" + n) for n in sums])
    out = rows.join(chunks, [key, "_chunk"])
    out = out.withColumn("rn", (F.col("_cn_before") + F.col("_lrn")).cast("bigint"))
    for name in sums:
        out = out.withColumn(name, F.col("_cb_" + name) + F.col("_l_" + name))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)


def team_series(matches: DataFrame) -> DataFrame:
    """One row per team and distinct series row: id, time, mid, side, outcome."""
    series = distinct_rows(matches.filter(F.col("map") == "all"), ["mid", "time", "id1", "id2", "t1", "t2"])
    return sides(series, "mid", "time").select("id", "time", "mid", "side",
                                               first_key("line").alias("outcome"))


def _ordered(series: DataFrame, sums: dict[str, Column]) -> DataFrame:
    # Outcome is the last tie-break, so two stored versions of one series
    # always number the same way, also when a task is retried.
    chunk = F.floor(F.col("time") / DAY)
    return ordered_prefix(series, "id", chunk, ["time", "mid", "side", "outcome"], sums)


def team_win_streaks(matches: DataFrame) -> DataFrame:
    """Per team: series, longest won and lost runs, and the signed length of its current run.

    Runs are gaps-and-islands: within a run of one outcome, position minus the
    running count of that outcome is constant.
    """
    s = team_series(matches).withColumn(
        "cls", F.when(F.col("outcome") == "won", "won").when(F.col("outcome") == "lost", "lost")
        .otherwise("other"))
    seq = _ordered(s, {"cw": F.col("cls") == "won", "cl": F.col("cls") == "lost",
                       "co": F.col("cls") == "other"})
    own = F.when(F.col("cls") == "won", F.col("cw")).when(F.col("cls") == "lost", F.col("cl")) \
        .otherwise(F.col("co"))
    runs = (seq.withColumn("grp", F.col("rn") - own)
            .groupBy("id", "cls", "grp")
            .agg(F.count(F.lit(1)).alias("n"), F.max("rn").alias("last_rn")))
    totals = seq.groupBy("id").agg(F.count(F.lit(1)).alias("series"))
    signed = F.when(F.col("cls") == "won", F.col("n")).when(F.col("cls") == "lost", -F.col("n")) \
        .otherwise(F.lit(0))
    return (runs.join(totals, "id")
            .groupBy("id", "series")
            .agg(F.coalesce(F.max(F.when(F.col("cls") == "won", F.col("n"))), F.lit(0))
                 .cast("int").alias("longest_win"),
                 F.coalesce(F.max(F.when(F.col("cls") == "lost", F.col("n"))), F.lit(0))
                 .cast("int").alias("longest_loss"),
                 F.max(F.when(F.col("last_rn") == F.col("series"), signed)).cast("int")
                 .alias("current")))


def team_recent_form(matches: DataFrame, window: int = 10) -> DataFrame:
    """For every series and team: wins among the team's previous ``window`` series."""
    s = team_series(matches).withColumn("won", (F.col("outcome") == "won").cast("int"))
    seq = _ordered(s, {"cw": F.col("won")})
    back = seq.select("id", (F.col("rn") + window + 1).alias("rn"), F.col("cw").alias("cw_back"))
    j = seq.join(back, ["id", "rn"], "left")
    prior = F.least(F.col("rn") - 1, F.lit(window)).cast("int")
    wins = (F.col("cw") - F.col("won") - F.coalesce("cw_back", F.lit(0))).cast("int")
    return j.select("mid", "id", "time", prior.alias("prior"), wins.alias("prior_wins"),
                    F.when(prior > 0, wins / prior).alias("prior_win_share"))


def player_recent_rating(stats: DataFrame, window: int = 10) -> DataFrame:
    """Each rated line on an individual map against the player's mean rating over
    their previous ``window`` rated maps (ordered by time, match, map)."""
    lines = (stats.filter((F.col("map") != "all") & F.col("rating").isNotNull() & F.col("pid").isNotNull())
             .select("pid", "mid", "map", F.unix_seconds("time").alias("t"), "rating"))
    before = Window.partitionBy("pid").orderBy("t", "mid", "map", "rating").rowsBetween(-window, -1)
    prior, mean = F.count("rating").over(before).cast("int"), F.avg("rating").over(before)
    return lines.select("pid", "mid", "map", F.col("t").alias("time"), "rating", prior.alias("prior_maps"),
                        mean.alias("prior_mean_rating"), (F.col("rating") - mean).alias("rating_vs_form"))


def player_transfers(stats: DataFrame) -> DataFrame:
    """Each change of a player's team between consecutive individual maps.

    A player's map lines are ordered by time, match, map and team id; a row is
    reported wherever the team differs from that of the previous line, with
    the first match and time played for the new team.
    """
    lines = (stats.filter((F.col("map") != "all") & F.col("pid").isNotNull() & F.col("tid").isNotNull())
             .select("pid", "tid", "mid", "map", F.unix_seconds("time").alias("t")))
    seq = ordered_prefix(lines, "pid", F.floor(F.col("t") / DAY), ["t", "mid", "map", "tid"], {})
    prev = seq.select("pid", (F.col("rn") + 1).alias("rn"), F.col("tid").alias("from_tid"))
    return (seq.join(prev, ["pid", "rn"])
            .filter(F.col("from_tid") != F.col("tid"))
            .select("pid", "from_tid", F.col("tid").alias("to_tid"), "mid", "map",
                    F.col("t").alias("time")))
