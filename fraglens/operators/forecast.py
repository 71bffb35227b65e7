"""Forecasting vetoes: which map a team removes or picks next.

A forecast chooses among the maps still open at a step. It takes the one that
the team named most often for the same action in earlier months, and lets the
habits of all teams decide where a team has none. Maps out of use for three
months are chosen only when no other is open. Everything a forecast rests on
comes from earlier months or earlier lines of the same veto.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.functions.text import strip, to_int
from fraglens.operators.rows import distinct_rows, epoch_ts, midnight_epoch
from fraglens.session import stored

STEP = r"^([0-9]+)\. (.+) (removed|picked) ([^ ]+)$"
LEFT_OVER = r"^[0-9]+\. (.+) was left over$"
#: Months after which a map that no veto named counts as out of use.
IN_USE = 3


def _named(line: Column) -> Column:
    """The map that a veto line names."""
    return F.when(line.rlike(STEP), F.regexp_extract(line, STEP, 4)).otherwise(F.regexp_extract(line, LEFT_OVER, 1))


def veto_lines(matches: DataFrame) -> DataFrame:
    """(mid, time, month, step, team, action, map, gone) per removal and pick of the distinct series
    rows. ``gone`` lists the maps that earlier lines name; months count from year 0."""
    series = distinct_rows(matches.filter("map = 'all' AND veto IS NOT NULL"), ["mid", "time", "veto"])
    lines = series.select("mid", "time", F.transform(F.split("veto", "\n", -1), strip).alias("lines"))
    named = lines.withColumn("named", F.transform("lines", _named))
    played = epoch_ts("time")
    return (named.select("mid", "time", "named", F.posexplode("lines").alias("at", "line")).filter(F.col("line").rlike(STEP))
            .select("mid", "time", (12 * F.year(played) + F.month(played)).alias("month"),
                    to_int(F.regexp_extract("line", STEP, 1)).alias("step"), F.regexp_extract("line", STEP, 2).alias("team"),
                    F.regexp_extract("line", STEP, 3).alias("action"), F.regexp_extract("line", STEP, 4).alias("map"),
                    F.slice("named", F.lit(1), F.col("at")).alias("gone")))


def _until(counts: DataFrame, first: int, last: int) -> DataFrame:
    """Lays each month's counts out for every later month from ``first`` to ``last``."""
    begin = F.greatest(F.col("month") + 1, F.lit(first))
    return (counts.filter(F.col("month") < last)
            .withColumn("seen", F.col("month")).withColumn("month", F.explode(F.sequence(begin, F.lit(last)))))


def veto_forecast(matches: DataFrame, since="2019-01-01") -> DataFrame:
    """(mid, step, team, action, map, predicted) per step of each veto from ``since`` on.

    ``predicted`` is NULL where no earlier month has a veto, or no known map is open.
    """
    lines = stored(veto_lines(matches), "veto-lines")
    later = lines.filter(F.col("time") >= midnight_epoch(since))
    first, last = later.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return later.select("mid", "step", "team", "action", "map", F.lit(None).cast("string").alias("predicted"))

    counts = lines.groupBy("team", "action", "map", "month").agg(F.count(F.lit(1)).alias("n"))
    asked = later.select("team", "action").distinct()
    habits = (_until(counts.join(asked, ["team", "action"], "left_semi"), first, last)
              .groupBy("team", "action", "month", "map").agg(F.sum("n").alias("n"))
              .groupBy("team", "action", "month")
              .agg(F.map_from_entries(F.collect_list(F.struct("map", "n"))).alias("habits")))

    overall = _until(counts.groupBy("action", "map", "month").agg(F.sum("n").alias("n")), first, last)
    maps = (overall.groupBy("month", "action", "map").agg(F.sum("n").alias("n"), F.max("seen").alias("seen"))
            .groupBy("month", "action")
            .agg(F.sum("n").alias("total"), F.max("seen").alias("newest"),
                 F.collect_list(F.struct("map", "n", "seen")).alias("maps")))
    share = F.transform("maps", lambda m: F.struct(
        (m["seen"] > F.col("newest") - IN_USE).alias("in_use"), m["map"].alias("map"), (m["n"] / F.col("total")).alias("share")))
    pools = maps.select("month", "action", share.alias("pool"))

    # One row for each month and action, whatever the number of vetoes.
    known = later.join(F.broadcast(pools), ["month", "action"], "left").join(habits, ["team", "action", "month"], "left")
    still_open = F.filter("pool", lambda m: ~F.array_contains("gone", m["map"]))
    ranked = F.transform(still_open, lambda m: F.struct(
        m["in_use"].alias("in_use"), (F.coalesce(F.try_element_at("habits", m["map"]), F.lit(0)) + m["share"]).alias("score"),
        m["map"].alias("map")))
    return known.select("mid", "step", "team", "action", "map", F.array_max(ranked)["map"].alias("predicted"))
