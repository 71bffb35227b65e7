"""Graph analyses over teams and players, as iterative DataFrame jobs.

Each iteration is a join of the edge list with the current labels or ranks
and a grouped aggregate. Iterations cut lineage with ``checkpoint()`` into
the session's shared checkpoint folder, so a lost executor recomputes one
iteration, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.score import first_key
from fraglens.operators.components import components
from fraglens.operators.rows import distinct_rows
from fraglens.session import stored

def team_player_edges(matches: DataFrame) -> DataFrame:
    """Distinct (team, player) pairs of every player line with both ends known."""
    lines = matches.select(F.explode("stats").alias("l")).select("l.tid", "l.pid")
    return lines.filter(F.col("tid").isNotNull() & F.col("pid").isNotNull()).distinct()


def player_team_components(matches: DataFrame) -> DataFrame:
    """Connected components of the team-player graph, each named by its smallest team id."""
    team, player = F.concat(F.lit("0"), "tid"), F.concat(F.lit("1"), "pid")
    found = components(team_player_edges(matches).select(team.alias("a"), player.alias("b")))
    return found.select(F.when(F.left("node", F.lit(1)) == "0", "team").otherwise("player").alias("kind"),
                        F.expr("substr(node, 2)").alias("node"), F.expr("substr(component, 2)").alias("component"))


DAMPING = 0.85


def map_result_edges(matches: DataFrame) -> DataFrame:
    """Loser-to-winner edges of decided maps, parallel edges summed into a weight."""
    rows = distinct_rows(matches.filter((F.col("map") != "all") & (F.col("id1") != F.col("id2"))),
                         ["id1", "id2", "t1", "t2"])
    k1, k2 = first_key("t1"), first_key("t2")
    decided = rows.filter(((k1 == "won") & (k2 == "lost")) | ((k1 == "lost") & (k2 == "won")))
    e = decided.select(F.when(k1 == "lost", F.col("id1")).otherwise(F.col("id2")).alias("src"),
                       F.when(k1 == "won", F.col("id1")).otherwise(F.col("id2")).alias("dst"))
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def team_pagerank(matches: DataFrame, tol: float = 1e-7) -> DataFrame:
    """PageRank of teams over map results (credit flows from loser to winner).

    Nodes without out-edges spread their rank evenly over all nodes; ranks
    sum to 1. Each iteration is one stored job for the new ranks and
    one small aggregate that yields both the largest relative change and the
    rank mass of nodes without out-edges for the next step; iteration stops
    once that change is below ``tol``.
    """
    spark: SparkSession = matches.sparkSession
    edges = map_result_edges(matches)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("wout"))
    edges = stored(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("wout")).alias("p")))
    sources = edges.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    nodes = stored(edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
                 .distinct().join(sources, "id", "left")
                 .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    ranks = stored(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = nodes.filter(~F.col("has_out")).count() / n
    while True:
        contrib = (edges.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = stored(nodes.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
                   .select("id", "has_out",
                           (F.lit((1 - DAMPING) / n)
                            + DAMPING * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank")))
        stats = (new.join(ranks.select("id", F.col("rank").alias("old")), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                      F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"))
                 .first())
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    return ranks.select("id", "rank")
