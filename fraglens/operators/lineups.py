"""How each line-up that a team fielded did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.score import first_key
from fraglens.operators.impact import side_players
from fraglens.operators.rows import distinct_rows, epoch_ts
from fraglens.operators.sequences import DAY, ordered_prefix
from fraglens.session import stored


def team_matches(matches: DataFrame) -> DataFrame:
    """(id, mid, players, time, won) per team and match with player lines of that team.

    Stored versions of one match count together: all their players, the
    earliest time, and won if any of them says so.
    """
    rows = distinct_rows(matches.filter("map = 'all'"), ["mid", "time", "id1", "id2", "t1", "t2", "stats"])
    sides = [F.struct(F.col(f"id{i}").alias("id"), side_players(f"id{i}").alias("own"),
                      F.coalesce(first_key(f"t{i}") == "won", F.lit(False)).alias("won")) for i in (1, 2)]
    return (rows.select("mid", "time", F.inline(F.array(*sides))).filter("size(own) > 0")
            .groupBy("id", "mid")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("own")))).alias("players"),
                 F.min("time").alias("time"), F.max("won").alias("won")))


def lineup_records(matches: DataFrame) -> DataFrame:
    """(id, spell, players, first_played, last_played, matches, wins) per unbroken run of one line-up.

    A match starts a spell when the team's match before it had other players;
    a spell's number is the count of starts up to it. Both come from positions
    numbered day by day, so no team's history has to fit one task.
    """
    order = ["time", "mid"]
    day = F.floor(F.col("time") / DAY)
    placed = stored(ordered_prefix(team_matches(matches), "id", day, order, {}), "team-matches")
    before = placed.select("id", (F.col("rn") + 1).alias("rn"), F.col("players").alias("before"))
    starts = (placed.join(before, ["id", "rn"], "left")
              .withColumn("start", ~F.col("players").eqNullSafe(F.col("before"))).drop("rn", "before"))
    spells = ordered_prefix(starts, "id", day, order, {"spell": F.col("start")})
    return (spells.groupBy("id", "spell")
            .agg(F.first("players").alias("players"), epoch_ts(F.min("time")).alias("first_played"),
                 epoch_ts(F.max("time")).alias("last_played"), F.count(F.lit(1)).alias("matches"),
                 F.count_if("won").alias("wins"))
            .withColumn("spell", F.col("spell").cast("int")))
