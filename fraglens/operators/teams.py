"""Team-level analyses: head to head, event standings, LAN and online form,
tournament participation and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.functions.score import first_key
from fraglens.functions.text import to_int
from fraglens.operators.rows import distinct_rows, epoch_ts, sides


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Per pair of teams that met: series and maps played and won by each side."""
    rows = distinct_rows(
        matches.filter(F.col("id1").isNotNull() & F.col("id2").isNotNull()
                       & (F.col("id1") != F.col("id2"))),
        ["id1", "id2", "map", "t1", "t2"])
    a_is_1 = F.col("id1") < F.col("id2")
    win1 = first_key("t1") == "won"
    win2 = first_key("t2") == "won"
    a_win = F.when(a_is_1, win1).otherwise(win2)
    b_win = F.when(a_is_1, win2).otherwise(win1)
    series = F.col("map") == "all"
    return (rows.select(F.least("id1", "id2").alias("team_a"),
                        F.greatest("id1", "id2").alias("team_b"),
                        series.alias("series"), a_win.alias("a_win"), b_win.alias("b_win"))
            .groupBy("team_a", "team_b")
            .agg(_count_if(F.col("series")).alias("series"),
                 _count_if(F.col("series") & F.col("a_win")).alias("a_series_wins"),
                 _count_if(F.col("series") & F.col("b_win")).alias("b_series_wins"),
                 _count_if(~F.col("series")).alias("maps"),
                 _count_if(~F.col("series") & F.col("a_win")).alias("a_map_wins"),
                 _count_if(~F.col("series") & F.col("b_win")).alias("b_map_wins")))


def event_team_standings(matches: DataFrame) -> DataFrame:
    """Per (tournament, team): series played and won, maps won and lost, round difference."""
    rows = distinct_rows(matches.filter(F.col("eventid").isNotNull()),
                         ["eventid", "map", "id1", "id2", "t1", "t2"])
    s = sides(rows, "eventid", "map")
    own = first_key("line")
    own_score = to_int(F.get(F.split(F.get(F.split("line", ";", -1), 0), ":", -1), 1))
    opp_score = to_int(F.get(F.split(F.get(F.split("opp_line", ";", -1), 0), ":", -1), 1))
    series = F.col("map") == "all"
    return (s.select("eventid", "id", series.alias("series"), own.alias("result"),
                     (own_score.cast("bigint") - opp_score).alias("diff"))
            .groupBy("eventid", "id")
            .agg(_count_if(F.col("series")).alias("series"),
                 _count_if(F.col("series") & (F.col("result") == "won")).alias("series_wins"),
                 _count_if(~F.col("series") & (F.col("result") == "won")).alias("maps_won"),
                 _count_if(~F.col("series") & (F.col("result") == "lost")).alias("maps_lost"),
                 F.coalesce(F.sum(F.when(~F.col("series"), F.col("diff"))), F.lit(0))
                 .cast("bigint").alias("round_diff")))


def lan_online_split(matches: DataFrame, latest_tournaments: DataFrame) -> DataFrame:
    """Per team and setting (lan, online, unknown): series, wins and win share."""
    rows = distinct_rows(matches.filter(F.col("map") == "all"),
                         ["eventid", "id1", "id2", "t1", "t2"])
    types = latest_tournaments.select(F.col("id").alias("eventid"), "type")
    setting = (F.when(F.col("type").isNull(), "unknown")
               .when(F.col("type") == "Online", "online").otherwise("lan"))
    return (sides(rows.join(types, "eventid", "left"), "type")
            .select("id", setting.alias("setting"), (first_key("line") == "won").alias("won"))
            .groupBy("id", "setting")
            .agg(F.count(F.lit(1)).alias("series"), _count_if(F.col("won")).alias("wins"))
            .withColumn("win_share", F.col("wins") / F.col("series")))


def tournament_participation(matches: DataFrame, latest_tournaments: DataFrame) -> DataFrame:
    """Per stored tournament with series rows: series, distinct teams, first and last match."""
    rows = distinct_rows(matches.filter((F.col("map") == "all") & F.col("eventid").isNotNull()),
                         ["eventid", "id1", "id2", "time"])
    per = (rows.select("eventid", "time", F.array("id1", "id2").alias("ids"))
           .groupBy("eventid")
           .agg(F.count(F.lit(1)).alias("series"),
                F.min("time").alias("f"), F.max("time").alias("l")))
    teams = (rows.select("eventid", F.explode(F.array("id1", "id2")).alias("team"))
             .groupBy("eventid").agg(F.countDistinct("team").alias("teams_seen")))
    t = latest_tournaments.select("id", "name", "teams")
    return (t.join(per, t["id"] == per["eventid"])
            .join(teams, "eventid")
            .select("id", "name", "teams", "series", "teams_seen",
                    epoch_ts("f").alias("first_match"), epoch_ts("l").alias("last_match")))


def tournament_prize_summary(latest_tournaments: DataFrame) -> DataFrame:
    """Tournaments per (year, type) with known-prize count, total and maximum."""
    known = F.col("prize") >= 0
    return (latest_tournaments
            .select(F.year(epoch_ts("timestamp")).alias("year"), "type", "prize")
            .groupBy("year", "type")
            .agg(F.count(F.lit(1)).alias("events"), _count_if(known).alias("known_prize"),
                 F.coalesce(F.sum(F.when(known, F.col("prize"))), F.lit(0))
                 .cast("bigint").alias("total_prize"),
                 F.max(F.when(known, F.col("prize"))).alias("max_prize")))


def team_roster_by_month(stats: DataFrame) -> DataFrame:
    """Per team and month: sorted distinct players, maps, and whether the set changed."""
    per = (stats.filter(F.col("map") != "all")
           .select("tid", F.trunc(F.col("time"), "month").alias("month"), "pid", "mid", "map")
           .groupBy("tid", "month")
           .agg(F.array_sort(F.collect_set("pid")).alias("players"),
                F.countDistinct("mid", "map").alias("maps")))
    # One row per active month of a team: the window holds months, not lines.
    prev = F.lag("players").over(Window.partitionBy("tid").orderBy("month"))
    return per.select("tid", "month", "players", "maps",
                      F.when(prev.isNotNull(), prev != F.col("players")).alias("changed"))


# Reference SQL (DuckDB).
HEAD_TO_HEAD_SQL = f"""
WITH r AS (SELECT * FROM {duck.DISTINCT_MATCHES}
           WHERE id1 IS NOT NULL AND id2 IS NOT NULL AND id1 <> id2),
     s AS (SELECT least(id1, id2) AS team_a, greatest(id1, id2) AS team_b, map = 'all' AS series,
                  CASE WHEN id1 < id2 THEN {duck.first_key("t1")} ELSE {duck.first_key("t2")} END = 'won' AS a_win,
                  CASE WHEN id1 < id2 THEN {duck.first_key("t2")} ELSE {duck.first_key("t1")} END = 'won' AS b_win
           FROM r)
SELECT team_a, team_b, count(*) FILTER (WHERE series) AS series,
       count(*) FILTER (WHERE series AND a_win) AS a_series_wins,
       count(*) FILTER (WHERE series AND b_win) AS b_series_wins,
       count(*) FILTER (WHERE NOT series) AS maps,
       count(*) FILTER (WHERE NOT series AND a_win) AS a_map_wins,
       count(*) FILTER (WHERE NOT series AND b_win) AS b_map_wins
FROM s GROUP BY team_a, team_b"""

TOURNAMENT_PRIZE_SUMMARY_SQL = f"""
SELECT CAST(year(to_timestamp(timestamp)) AS INTEGER) AS year, type, count(*) AS events,
       count(*) FILTER (WHERE prize >= 0) AS known_prize,
       coalesce(sum(prize) FILTER (WHERE prize >= 0), 0) AS total_prize,
       max(prize) FILTER (WHERE prize >= 0) AS max_prize
FROM {duck.LATEST_TOURNAMENTS} GROUP BY 1, 2"""

LAN_ONLINE_SPLIT_SQL = f"""
WITH r AS (SELECT * FROM {duck.DISTINCT_MATCHES} WHERE map = 'all'),
     s AS (SELECT eventid, id1 AS id, t1 AS line FROM r UNION ALL SELECT eventid, id2, t2 FROM r),
     j AS (SELECT s.id, CASE WHEN t.type IS NULL THEN 'unknown' WHEN t.type = 'Online' THEN 'online'
                             ELSE 'lan' END AS setting,
                  {duck.first_key("s.line")} = 'won' AS won
           FROM s LEFT JOIN {duck.LATEST_TOURNAMENTS} t ON t.id = s.eventid)
SELECT id, setting, count(*) AS series, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS win_share
FROM j GROUP BY id, setting"""

EVENT_TEAM_STANDINGS_SQL = f"""
WITH r AS (SELECT * FROM {duck.DISTINCT_MATCHES} WHERE eventid IS NOT NULL),
     s AS (SELECT eventid, map, id1 AS id, t1 AS line, t2 AS opp FROM r
           UNION ALL SELECT eventid, map, id2, t2, t1 FROM r),
     d AS (SELECT eventid, id, map = 'all' AS series, {duck.first_key("line")} AS result,
                  {duck.to_int("string_split(string_split(line, ';')[1], ':')[2]")}
                  - {duck.to_int("string_split(string_split(opp, ';')[1], ':')[2]")} AS diff
           FROM s)
SELECT eventid, id, count(*) FILTER (WHERE series) AS series,
       count(*) FILTER (WHERE series AND result = 'won') AS series_wins,
       count(*) FILTER (WHERE NOT series AND result = 'won') AS maps_won,
       count(*) FILTER (WHERE NOT series AND result = 'lost') AS maps_lost,
       coalesce(sum(diff) FILTER (WHERE NOT series), 0) AS round_diff
FROM d GROUP BY eventid, id"""

TOURNAMENT_PARTICIPATION_SQL = f"""
WITH r AS (SELECT * FROM {duck.DISTINCT_MATCHES} WHERE map = 'all' AND eventid IS NOT NULL),
     p AS (SELECT eventid, count(*) AS series, to_timestamp(min(time)) AS first_match,
                  to_timestamp(max(time)) AS last_match FROM r GROUP BY eventid),
     t AS (SELECT eventid, count(DISTINCT team) AS teams_seen
           FROM (SELECT eventid, id1 AS team FROM r UNION ALL SELECT eventid, id2 FROM r) GROUP BY eventid)
SELECT l.id, l.name, l.teams, p.series, t.teams_seen, p.first_match, p.last_match
FROM {duck.LATEST_TOURNAMENTS} l JOIN p ON p.eventid = l.id JOIN t ON t.eventid = l.id"""

TEAM_ROSTER_BY_MONTH_SQL = f"""
WITH m AS (SELECT tid, CAST(date_trunc('month', time) AS DATE) AS month,
                  list_sort(list_distinct(list(pid))) AS players, count(DISTINCT (mid, map)) AS maps
           FROM {duck.PLAYER_STATS} WHERE map <> 'all' GROUP BY 1, 2)
SELECT tid, month, players, maps,
       players <> lag(players) OVER (PARTITION BY tid ORDER BY month) AS changed
FROM m"""
