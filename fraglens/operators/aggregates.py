"""Grouped statistics over match rows, vetoes and player lines.

Every aggregate here is a hash aggregate with partial (map-side) combining,
so a hot key such as a team playing a large share of all matches is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.operators.reshape import unpivot_measures
from fraglens.operators.rows import epoch_ts

def veto_summary(steps: DataFrame) -> DataFrame:
    """Per (team, map, action): steps with a position and their mean position."""
    return (steps.dropna(subset=["team", "map", "action"])
            .groupBy("team", "map", "action")
            .agg(F.count("pos").alias("count"), F.avg("pos").alias("mean_pos")))


def result_counts(team_results: DataFrame) -> DataFrame:
    """Games per (id, map, result) and per (id, map)."""
    return with_games(team_results.dropna(subset=["id", "map", "result"])
                      .groupBy("id", "map", "result").agg(F.count(F.lit(1)).alias("n")))


def with_games(counts: DataFrame) -> DataFrame:
    """Adds a team's games on the map to its games per result."""
    # The window runs over aggregated rows: a handful per (id, map).
    return counts.withColumn("games", F.sum("n").over(Window.partitionBy("id", "map")))


def win_rates(counts: DataFrame) -> DataFrame:
    """Each result's share of a team's games on a map."""
    return counts.select("id", "map", "result", (F.col("n") / F.col("games")).alias("share"))


def describe(values: DataFrame, keys: list[str]) -> DataFrame:
    """count, mean, sample std, min, linear quartiles and max of ``value`` per key.

    NULL values are skipped; a group of only NULLs keeps count 0 and NULL
    statistics. ``percentile`` is exact: it keeps a count per distinct value,
    so its memory follows the number of distinct measure values (ratings and
    rates have few), not the number of lines.
    """
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (values.groupBy(*keys)
            .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                 q.alias("q"), F.max("value").alias("max"))
            .select(*keys, "count", "mean", "std", "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), "max"))


def player_profiles(stats: DataFrame) -> DataFrame:
    """Measure distributions per (tid, map, nick) over lines with all three known."""
    lines = stats.dropna(subset=["tid", "map", "nick"])
    return describe(unpivot_measures(lines, ["tid", "map", "nick"]),
                    ["tid", "map", "nick", "measure"])


def team_dimension(appearances: DataFrame) -> DataFrame:
    """One row per team id: first-listed name, first and last appearance.

    The name is the side-1 appearance with the smallest ``seq`` (storage
    order), else the side-2 one with the smallest ``seq``.
    """
    return (appearances.groupBy("id")
            .agg(F.min_by("name", F.struct("side", "seq")).alias("name"),
                 F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            .select("id", "name", epoch_ts("first").alias("first_seen"),
                    epoch_ts("last").alias("last_seen")))


def find_team(dimension: DataFrame, pattern: str = "vik") -> DataFrame:
    """Teams whose name contains a match of the Java regex, ignoring case (Unicode too)."""
    return dimension.filter(F.col("name").rlike("(?iu)" + pattern))


def team_name_history(appearances: DataFrame) -> DataFrame:
    """Every (id, stripped name) a team was listed under, with counts and dates."""
    from fraglens.functions.text import strip
    return (appearances.withColumn("name", strip("name"))
            .groupBy("id", "name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("f"),
                 F.max("timestamp").alias("l"))
            .select("id", "name", "rows", epoch_ts("f").alias("first_seen"),
                    epoch_ts("l").alias("last_seen")))


# Reference SQL (DuckDB).
VETO_SUMMARY_SQL = f"""
SELECT team, map, action, count(pos) AS count, avg(pos) AS mean_pos
FROM {duck.VETO_STEPS} WHERE team IS NOT NULL AND map IS NOT NULL AND action IS NOT NULL
GROUP BY team, map, action"""

RESULT_COUNTS_SQL = f"""
WITH n AS (SELECT id, map, result, count(*) AS n FROM {duck.TEAM_MAP_RESULTS}
           WHERE id IS NOT NULL AND map IS NOT NULL AND result IS NOT NULL
           GROUP BY id, map, result)
SELECT id, map, result, n, sum(n) OVER (PARTITION BY id, map) AS games FROM n"""

WIN_RATES_SQL = f"SELECT id, map, result, n / games AS share FROM ({RESULT_COUNTS_SQL})"

PLAYER_PROFILES_SQL = f"""
WITH l AS (SELECT * FROM {duck.PLAYER_STATS}
           WHERE tid IS NOT NULL AND map IS NOT NULL AND nick IS NOT NULL),
     u AS (SELECT tid, map, nick, 'adr' AS measure, adr AS value FROM l
           UNION ALL SELECT tid, map, nick, 'k', k FROM l
           UNION ALL SELECT tid, map, nick, 'd', d FROM l
           UNION ALL SELECT tid, map, nick, 'kast', kast FROM l
           UNION ALL SELECT tid, map, nick, 'rating', rating FROM l)
SELECT tid, map, nick, measure, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM u GROUP BY tid, map, nick, measure"""

TEAM_DIMENSION_SQL = "SELECT * FROM " + duck.TEAM_DIMENSION

FIND_TEAM_SQL = f"SELECT * FROM {duck.TEAM_DIMENSION} WHERE regexp_matches(name, 'vik', 'i')"

TEAM_NAME_HISTORY_SQL = f"""
SELECT id, {duck.strip("name")} AS name, count(*) AS rows, to_timestamp(min(timestamp)) AS first_seen,
       to_timestamp(max(timestamp)) AS last_seen
FROM {duck.TEAM_APPEARANCES} GROUP BY 1, 2"""
