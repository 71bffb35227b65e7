"""Scouts every team of every tournament as of the tournament's start.

Past matches are counted per team, map and time first. A tournament then meets
only the two periods of ``days`` length that its look-back can touch, so a
team's whole history is never paired with all of its tournaments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.functions.score import decode_line
from fraglens.functions.text import WHITESPACE, strip
from fraglens.operators.rows import distinct_rows, exclude_online
from fraglens.plans.maintenance import latest_tournaments

DAY = 86400
#: A veto step: its number, the team's name as on the match row, what it did, and the map.
VETO_STEP = r"(?s)^[0-9]+\. (.*) (removed|picked) ([^\s]+)$"
COUNTS = ["games", "wins", "removed", "picked"]


def team_history(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """(id, map, time, games, wins, removed, picked) of each team's distinct offline match rows.

    Rows that name the same team on both sides are left out.
    """
    rows = distinct_rows(exclude_online(matches, tournaments),
                         ["id1", "id2", "name1", "name2", "time", "map", "t1", "t2", "veto"])
    side = F.inline(F.array(*[F.struct(F.col(f"id{i}").alias("id"), F.col(f"name{i}").alias("name"),
                                       F.coalesce(decode_line(f"t{i}")["result"] == "won", F.lit(False)).alias("won"))
                              for i in (1, 2)]))
    own = (rows.filter("NOT id1 <=> id2").select("time", "map", "veto", side)
           .filter("id IS NOT NULL AND time IS NOT NULL"))
    games = own.select("id", "map", "time", F.lit(1).alias("games"), F.col("won").cast("int").alias("wins"),
                       F.lit(0).alias("removed"), F.lit(0).alias("picked"))
    line = own.filter("map = 'all'").select("id", "name", "time", F.explode(F.split("veto", "\n")).alias("line"))
    line = line.withColumn("line", strip("line"))
    step = [F.regexp_extract("line", VETO_STEP, i) for i in (1, 2, 3)]
    vetoes = (line.filter(F.col("line").rlike(VETO_STEP) & (step[0] == F.col("name")))
              .select("id", step[2].alias("map"), "time", F.lit(0).alias("games"), F.lit(0).alias("wins"),
                      (step[1] == "removed").cast("int").alias("removed"), (step[1] == "picked").cast("int").alias("picked")))
    return (games.unionByName(vetoes).filter("map IS NOT NULL").groupBy("id", "map", "time")
            .agg(*[F.sum(c).alias(c) for c in COUNTS]))


def tournament_previews(matches: DataFrame, tournaments: DataFrame, days: int = 365) -> DataFrame:
    """Per tournament, team and map: games, wins and vetoes in the ``days`` before the tournament's start.

    Matches from the start on decide only which teams appear.
    """
    length = days * DAY
    period = F.floor(F.col("start") / length)
    starts = latest_tournaments(tournaments).select(F.col("id").alias("eventid"), F.col("timestamp").alias("start"))
    teams = (matches.select("eventid", F.explode(F.array("id1", "id2")).alias("id")).filter("id IS NOT NULL").distinct()
             .join(starts, "eventid")
             .select("eventid", "id", "start", F.explode(F.array(period - 1, period)).alias("period")))
    past = team_history(matches, tournaments).withColumn("period", F.floor(F.col("time") / length))
    return (teams.join(past, ["id", "period"])
            .filter((F.col("time") < F.col("start")) & (F.col("time") >= F.col("start") - length))
            .groupBy("eventid", "id", "map").agg(*[F.sum(c).alias(c) for c in COUNTS])
            .select("eventid", "id", "map", "games", "wins",
                    F.when(F.col("games") > 0, F.col("wins") / F.col("games")).alias("win_rate"), "removed", "picked"))


# Reference SQL (DuckDB).
_SPACE = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)
_STEP = VETO_STEP.replace(r"[^\s]", r"[^\t\n\x0b\f\r ]")
TOURNAMENT_PREVIEWS_SQL = f"""
WITH m AS (SELECT * FROM {duck.DISTINCT_MATCHES} x WHERE id1 IS DISTINCT FROM id2
           AND NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.type = 'Online' AND t.id = x.eventid)),
     o AS (SELECT id1 AS id, name1 AS name, time, map, veto, {duck.first_key("t1")} AS result FROM m
           UNION ALL SELECT id2, name2, time, map, veto, {duck.first_key("t2")} FROM m),
     v AS (SELECT id, name, time, regexp_replace(unnest(string_split(veto, chr(10))), '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS line
           FROM o WHERE map = 'all'),
     h AS (SELECT id, map, time, 1 AS games, CASE WHEN result = 'won' THEN 1 ELSE 0 END AS wins, 0 AS removed, 0 AS picked FROM o
           UNION ALL
           SELECT id, regexp_extract(line, '{_STEP}', 3), time, 0, 0,
                  CAST(regexp_extract(line, '{_STEP}', 2) = 'removed' AS INTEGER),
                  CAST(regexp_extract(line, '{_STEP}', 2) = 'picked' AS INTEGER)
           FROM v WHERE regexp_matches(line, '{_STEP}') AND regexp_extract(line, '{_STEP}', 1) = name),
     e AS (SELECT DISTINCT x.eventid, x.id, t.timestamp AS start
           FROM (SELECT eventid, id1 AS id FROM match_maps UNION SELECT eventid, id2 FROM match_maps) x
           JOIN {duck.LATEST_TOURNAMENTS} t ON t.id = x.eventid)
SELECT e.eventid, e.id, h.map, sum(games) AS games, sum(wins) AS wins, sum(wins) / nullif(sum(games), 0) AS win_rate,
       sum(removed) AS removed, sum(picked) AS picked
FROM e JOIN h ON h.id = e.id AND h.time < e.start AND h.time >= e.start - 365 * 86400
WHERE h.map IS NOT NULL GROUP BY ALL"""
