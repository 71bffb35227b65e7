"""Player-level analyses over typed player lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.functions.score import first_key
from fraglens.operators.rows import distinct_rows


def player_career_stats(stats: DataFrame) -> DataFrame:
    """Per player over individual maps: maps, teams, kills, deaths, K/D, rating, dates, latest nick."""
    maps = stats.filter(F.col("map") != "all")
    out = (maps.groupBy("pid")
           .agg(F.count(F.lit(1)).alias("maps"), F.countDistinct("tid").alias("teams"),
                F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("kills"),
                F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("deaths"),
                F.avg("rating").alias("mean_rating"),
                F.min("time").alias("first_played"), F.max("time").alias("last_played"),
                F.max_by(F.struct("nick"), F.struct("time", "mid", "map", "nick")).alias("last")))
    return out.select("pid", "maps", "teams", "kills", "deaths",
                      F.when(F.col("deaths") != 0, F.col("kills") / F.col("deaths")).alias("kd_ratio"),
                      "mean_rating", "first_played", "last_played",
                      F.col("last.nick").alias("last_nick"))


def player_nick_history(stats: DataFrame) -> DataFrame:
    """Every (player, nick) used on individual maps with first and last time and map count."""
    return (stats.filter((F.col("map") != "all") & F.col("nick").isNotNull())
            .groupBy("pid", "nick")
            .agg(F.count(F.lit(1)).alias("maps"), F.min("time").alias("first_seen"),
                 F.max("time").alias("last_seen")))


def player_pair_synergy(matches: DataFrame, min_maps: int = 10) -> DataFrame:
    """Pairs of teammates: maps played together for a team and how many they won.

    Lineups are read inside each distinct map row (the distinct players per
    team id in its nested lines), so pairs are formed without a shuffle and
    the work per row is the lineup size squared.
    """
    rows = distinct_rows(matches.filter(F.col("map") != "all"),
                         ["id1", "id2", "t1", "t2", "stats"])
    team_ids = F.filter(F.array_distinct(F.transform("stats", lambda s: s["tid"])),
                        lambda x: x.isNotNull())
    per_team = rows.select("id1", "id2", "t1", "t2", "stats",
                           F.explode(team_ids).alias("tid"))
    lineup = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.filter("stats", lambda s: s["tid"] == F.col("tid")), lambda s: s["pid"]),
        lambda x: x.isNotNull())))
    won = (F.when(F.col("id1") == F.col("tid"), first_key("t1") == "won")
           .when(F.col("id2") == F.col("tid"), first_key("t2") == "won")
           .otherwise(F.lit(False)))
    lineups = per_team.select("tid", lineup.alias("p"), won.alias("won"))
    n = F.size("p")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.get("p", i).alias("pid_a"),
                                                 F.get("p", j).alias("pid_b")))))
    return (lineups.filter(n >= 2)
            .select("tid", "won", F.inline(pairs))
            .groupBy("tid", "pid_a", "pid_b")
            .agg(F.count(F.lit(1)).alias("maps"),
                 F.count(F.when(F.col("won"), F.lit(1))).alias("wins"))
            .filter(F.col("maps") >= min_maps)
            .withColumn("win_share", F.col("wins") / F.col("maps")))


# Reference SQL (DuckDB).
PLAYER_CAREER_STATS_SQL = f"""
SELECT pid, count(*) AS maps, count(DISTINCT tid) AS teams, coalesce(sum(k), 0) AS kills,
       coalesce(sum(d), 0) AS deaths,
       CASE WHEN coalesce(sum(d), 0) <> 0 THEN coalesce(sum(k), 0) / sum(d) END AS kd_ratio,
       avg(rating) AS mean_rating, min(time) AS first_played, max(time) AS last_played,
       arg_max_null(nick, (time, mid, map, coalesce('x' || nick, ''))) AS last_nick
FROM {duck.PLAYER_STATS} WHERE map <> 'all' GROUP BY pid"""

PLAYER_NICK_HISTORY_SQL = f"""
SELECT pid, nick, count(*) AS maps, min(time) AS first_seen, max(time) AS last_seen
FROM {duck.PLAYER_STATS} WHERE map <> 'all' AND nick IS NOT NULL GROUP BY pid, nick"""

PLAYER_PAIR_SYNERGY_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM {duck.DISTINCT_MATCHES} WHERE map <> 'all'),
     l AS (SELECT DISTINCT rid, id1, id2, t1, t2, x.tid, x.pid
           FROM (SELECT rid, id1, id2, t1, t2, unnest(stats) AS x FROM r)
           WHERE x.tid IS NOT NULL AND x.pid IS NOT NULL),
     p AS (SELECT a.rid, a.tid, a.pid AS pid_a, b.pid AS pid_b,
                  CASE WHEN a.id1 = a.tid THEN {duck.first_key("a.t1")} = 'won'
                       WHEN a.id2 = a.tid THEN {duck.first_key("a.t2")} = 'won' ELSE false END AS won
           FROM l a JOIN l b ON a.rid = b.rid AND a.tid = b.tid AND a.pid < b.pid)
SELECT tid, pid_a, pid_b, count(*) AS maps, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS win_share
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 10"""
