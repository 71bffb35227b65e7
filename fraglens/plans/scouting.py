"""Scouting report for chosen teams: offline matches after a date, per map
games, wins, win rate, best-map rank and veto habits, plus the player
profiles on the maps the last-listed team wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.operators.aggregates import describe, team_dimension
from fraglens.operators.reshape import (decoded_sides, player_lines, type_player_lines,
                                        unpivot_measures, veto_steps_of)
from fraglens.operators.rows import (as_id_list, distinct_rows, exclude_online,
                                     matches_after_date, matches_by_teams, team_appearances)


def scouting_rows(matches: DataFrame, tournaments: DataFrame, teams, date) -> DataFrame:
    """Distinct match rows after ``date`` with a chosen team, not at online events.

    The date and team filters are plain column predicates, so they reach the
    Parquet scan before the anti join and the de-duplication.
    """
    rows = matches_by_teams(matches_after_date(matches, date), teams)
    rows = exclude_online(rows, tournaments)
    return distinct_rows(rows)


def _team_names(results: DataFrame, ids: list[str]) -> DataFrame:
    apps = team_appearances(results).filter(F.col("id").isin(ids))
    return team_dimension(apps).select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))


def scouting_report(matches: DataFrame, tournaments: DataFrame, results: DataFrame,
                    teams=("1777",), date="2017-01-01") -> DataFrame:
    """Per chosen team and map: games, wins, win rate, rank among won maps, removals, picks."""
    ids = as_id_list(teams)
    rows = scouting_rows(matches, tournaments, ids, date)
    games = (decoded_sides(rows).filter(F.col("id").isin(ids))
             .groupBy(F.col("id").alias("team_id"), "map")
             .agg(F.count(F.lit(1)).alias("games"),
                  F.count(F.when(F.col("result") == "won", F.lit(1))).alias("wins"))
             .withColumn("win_rate", F.col("wins") / F.col("games")))
    # Ranks run over one team's handful of maps.
    w = Window.partitionBy("team_id").orderBy(F.col("win_rate").desc(), F.col("map").asc())
    ranked_won = (games.filter(F.col("wins") > 0)
                  .select("team_id", "map", F.row_number().over(w).alias("rank")))
    names = _team_names(results, ids)
    steps = veto_steps_of(rows.filter(F.col("map") == "all").select("mid", "veto"))
    vetoes = (steps.filter(F.col("action").isin("removed", "picked"))
              .join(F.broadcast(names), F.col("team") == F.col("team_name"))
              .groupBy("team_id", "map")
              .agg(F.count(F.when(F.col("action") == "removed", F.lit(1))).alias("removed"),
                   F.count(F.when(F.col("action") == "picked", F.lit(1))).alias("picked")))
    return (games.join(ranked_won, ["team_id", "map"], "left")
            .join(names, "team_id", "left")
            .join(vetoes, ["team_id", "map"], "left")
            .select("team_id", "team_name", "map", "games", "wins", "win_rate", "rank",
                    F.coalesce("removed", F.lit(0)).alias("removed"),
                    F.coalesce("picked", F.lit(0)).alias("picked")))


def profiles_on_won_maps(matches: DataFrame, tournaments: DataFrame, results: DataFrame,
                         teams=("20000000", "1777"), date="2017-01-01") -> DataFrame:
    """Both teams' player profiles on the maps the last-listed team has won, with its map rank."""
    ids = as_id_list(teams)
    report = scouting_report(matches, tournaments, results, ids, date)
    won_maps = (report.filter((F.col("team_id") == ids[-1]) & F.col("rank").isNotNull())
                .select("map", F.col("rank").alias("map_rank")))
    rows = scouting_rows(matches, tournaments, ids, date).select("mid", "time", "map", "stats")
    lines = (type_player_lines(player_lines(rows))
             .filter(F.col("tid").isin(ids) & F.col("nick").isNotNull()))
    lines = lines.join(won_maps, "map")
    prof = describe(unpivot_measures(lines, ["tid", "map", "map_rank", "nick"]),
                    ["tid", "map", "map_rank", "nick", "measure"])
    return prof.select("tid", "map", F.col("map_rank").cast("int").alias("map_rank"), "nick",
                       "measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


# Reference SQL (DuckDB).
def scouting_rows_sql(ids: list[str], date: str) -> str:
    id_list = ", ".join(f"'{i}'" for i in ids)
    return f"""(
  SELECT * FROM {duck.DISTINCT_MATCHES} m
  WHERE time > epoch(DATE '{date}') AND (id1 IN ({id_list}) OR id2 IN ({id_list}))
    AND NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.type = 'Online' AND t.id = m.eventid))"""


def scouting_report_sql(ids: list[str], date: str) -> str:
    rows = scouting_rows_sql(ids, date)
    id_list = ", ".join(f"'{i}'" for i in ids)
    return f"""
WITH s AS (SELECT map, id1 AS team_id, {duck.first_key("t1")} AS result FROM {rows}
           UNION ALL SELECT map, id2, {duck.first_key("t2")} FROM {rows}),
     g AS (SELECT team_id, map, count(*) AS games, count(*) FILTER (WHERE result = 'won') AS wins,
                  count(*) FILTER (WHERE result = 'won') / count(*) AS win_rate
           FROM s WHERE team_id IN ({id_list}) GROUP BY 1, 2),
     r AS (SELECT team_id, map, row_number() OVER (PARTITION BY team_id ORDER BY win_rate DESC, map) AS rank
           FROM g WHERE wins > 0),
     n AS (SELECT id AS team_id, name AS team_name FROM {duck.TEAM_DIMENSION} WHERE id IN ({id_list})),
     v AS (SELECT v.mid, v.team, v.action, v.map FROM (
             SELECT mid, unnest(string_split(veto, chr(10))) AS line FROM {rows}
             WHERE map = 'all' AND veto IS NOT NULL) x,
             LATERAL (SELECT x.mid, string_split(x.line, ' ')[2] AS team, string_split(x.line, ' ')[3] AS action,
                             string_split(x.line, ' ')[4] AS map, len(string_split(x.line, ' ')) AS n) v
           WHERE v.n < 5),
     c AS (SELECT n.team_id, v.map, count(*) FILTER (WHERE action = 'removed') AS removed,
                  count(*) FILTER (WHERE action = 'picked') AS picked
           FROM v JOIN n ON v.team = n.team_name GROUP BY 1, 2)
SELECT g.team_id, n.team_name, g.map, g.games, g.wins, g.win_rate, r.rank,
       coalesce(c.removed, 0) AS removed, coalesce(c.picked, 0) AS picked
FROM g LEFT JOIN r USING (team_id, map) LEFT JOIN n USING (team_id) LEFT JOIN c USING (team_id, map)"""


def profiles_on_won_maps_sql(ids: list[str], date: str) -> str:
    id_list = ", ".join(f"'{i}'" for i in ids)
    return f"""
WITH w AS (SELECT map, rank AS map_rank FROM ({scouting_report_sql(ids, date)})
           WHERE team_id = '{ids[-1]}' AND rank IS NOT NULL),
     l AS (SELECT map, x.tid, string_split(x.players, chr(10))[2] AS nick,
                  {duck.to_int("string_split(x.kd, '-')[1]")} AS k, {duck.to_int("string_split(x.kd, '-')[2]")} AS d,
                  {duck.to_number("x.adr")} AS adr, {duck.to_number("replace(x.kast, '%', '')")} AS kast,
                  {duck.to_number("x.rating")} AS rating
           FROM (SELECT map, unnest(stats) AS x FROM {scouting_rows_sql(ids, date)})),
     f AS (SELECT l.*, w.map_rank FROM l JOIN w USING (map) WHERE tid IN ({id_list}) AND nick IS NOT NULL),
     u AS (SELECT tid, map, map_rank, nick, 'adr' AS measure, adr AS value FROM f
           UNION ALL SELECT tid, map, map_rank, nick, 'k', k FROM f
           UNION ALL SELECT tid, map, map_rank, nick, 'd', d FROM f
           UNION ALL SELECT tid, map, map_rank, nick, 'kast', kast FROM f
           UNION ALL SELECT tid, map, map_rank, nick, 'rating', rating FROM f)
SELECT tid, map, CAST(map_rank AS INTEGER) AS map_rank, nick, measure, count(value) AS count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM u GROUP BY tid, map, map_rank, nick, measure"""


SCOUTING_REPORT_SQL = scouting_report_sql(["1777"], "2017-01-01")
PROFILES_ON_WON_MAPS_SQL = profiles_on_won_maps_sql(["20000000", "1777"], "2017-01-01")

TEAM_MAP_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM match_maps WHERE map <> 'all'),
     p AS (SELECT * FROM (
             SELECT * FROM d WHERE id1 = '1777'
             UNION ALL
             SELECT mid, name2, id2, name1, id1, time, eventid, map, t2, t1, demoid, mapinfo, veto, advstats,
                    sid, stats
             FROM d WHERE id2 = '1777')),
     l AS (SELECT map, x.tid,
                  {duck.to_int("string_split(x.kd, '-')[1]")} AS k, {duck.to_int("string_split(x.kd, '-')[2]")} AS d,
                  {duck.to_number("x.adr")} AS adr, {duck.to_number("replace(x.kast, '%', '')")} AS kast,
                  {duck.to_number("x.rating")} AS rating
           FROM (SELECT map, unnest(stats) AS x FROM p) WHERE x.tid = '1777'),
     u AS (SELECT map, 'adr' AS measure, adr AS value FROM l UNION ALL SELECT map, 'k', k FROM l
           UNION ALL SELECT map, 'd', d FROM l UNION ALL SELECT map, 'kast', kast FROM l
           UNION ALL SELECT map, 'rating', rating FROM l)
SELECT map, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM u GROUP BY map, measure"""
