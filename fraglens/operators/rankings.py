"""Rankings over already aggregated rows.

Each ranking window partitions aggregated rows (a few per team or map), never
raw lines, so no window partition grows with the number of matches played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import duck


def veto_ranking(summary: DataFrame) -> DataFrame:
    """Per (team, action) of removals and picks: maps ranked by count, then map."""
    w = Window.partitionBy("team", "action").orderBy(F.col("count").desc(), F.col("map").asc())
    return (summary.filter(F.col("action").isin("removed", "picked"))
            .select("team", "action", "map", "count", "mean_pos",
                    F.row_number().over(w).alias("rank")))


def best_maps(rates: DataFrame) -> DataFrame:
    """Per team, maps it has won on ranked by win rate, ties by map."""
    w = Window.partitionBy("id").orderBy(F.col("share").desc(), F.col("map").asc())
    return (rates.filter(F.col("result") == "won")
            .select("id", "map", "share", F.row_number().over(w).alias("rank")))


def top_players_by_map(stats: DataFrame, k: int = 10, min_maps: int = 5) -> DataFrame:
    """Per map, the ``k`` players with the highest mean rating over ``min_maps`` maps or more.

    Means are compared to nine decimals, so that equal ones tie whatever the
    order of summation, and the player id decides.
    """
    per = (stats.filter((F.col("map") != "all") & F.col("rating").isNotNull())
           .groupBy("map", "pid")
           .agg(F.count(F.lit(1)).alias("maps"),
                F.avg("rating").alias("mean_rating"))
           .filter(F.col("maps") >= min_maps))
    w = Window.partitionBy("map").orderBy(F.round("mean_rating", 9).desc(), F.col("pid").asc())
    return (per.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("map", "rank", "pid", "maps", "mean_rating"))


# Reference SQL (DuckDB).
def _win_rates_sql() -> str:
    from fraglens.operators.aggregates import WIN_RATES_SQL
    return WIN_RATES_SQL


BEST_MAPS_SQL = f"""
SELECT id, map, share, row_number() OVER (PARTITION BY id ORDER BY share DESC, map) AS rank
FROM ({_win_rates_sql()}) WHERE result = 'won'"""

VETO_RANKING_SQL = f"""
SELECT team, action, map, count(pos) AS count, avg(pos) AS mean_pos,
       row_number() OVER (PARTITION BY team, action ORDER BY count(pos) DESC, map) AS rank
FROM {duck.VETO_STEPS}
WHERE team IS NOT NULL AND map IS NOT NULL AND action IN ('removed', 'picked')
GROUP BY team, map, action"""

TOP_PLAYERS_BY_MAP_SQL = f"""
SELECT * FROM (
  SELECT map, row_number() OVER (PARTITION BY map ORDER BY avg(CAST(rating AS DECIMAL(20, 6))) DESC, pid)
           AS rank, pid, count(*) AS maps, avg(rating) AS mean_rating
  FROM {duck.PLAYER_STATS} WHERE map <> 'all' AND rating IS NOT NULL
  GROUP BY map, pid HAVING count(*) >= 5)
WHERE rank <= 10"""
