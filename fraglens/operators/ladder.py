"""Team strength per season, fitted to all of a season's series at once.

The fit is a Bradley-Terry model with a normal prior on each strength, which is
the same as a ridge logistic regression without intercept: one coefficient per
season and team, +1 for one side of a series and -1 for the other. Series of
the same two teams are counted together first, so the fit reads one row per
season and pair of teams. The coefficients are the only thing that the driver
holds; they grow with the number of teams and seasons, not with the series.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.models import without_summary
from fraglens.operators.rows import distinct_rows
from fraglens.session import stored

#: Rating of an average team, and rating points per unit of log-odds.
MEAN = 1500.0
POINTS = 400 / math.log(10)


def decided_series(matches: DataFrame) -> DataFrame:
    """(season, winner, loser) per distinct series row with one winning and one losing side."""
    series = distinct_rows(matches.filter("map = 'all' AND id1 <> id2"), ["id1", "id2", "time", "t1", "t2"])
    first, second = F.split("t1", ":")[0], F.split("t2", ":")[0]
    won = (first == "won") & (second == "lost")
    lost = (first == "lost") & (second == "won")
    return series.filter(won | lost).select(
        F.year(F.timestamp_seconds("time")).alias("season"),
        F.when(won, F.col("id1")).otherwise(F.col("id2")).alias("winner"),
        F.when(won, F.col("id2")).otherwise(F.col("id1")).alias("loser"))


def team_rating_ladder(matches: DataFrame) -> DataFrame:
    """(season, id, series, wins, rating) per season and team with a decided series.

    A difference of 400 points means odds of ten to one; each season's ratings average 1500.
    """
    pairs = stored(decided_series(matches).groupBy("season", "winner", "loser")
                   .agg(F.count("*").alias("n")))
    side = F.inline(F.array(F.struct(F.col("winner").alias("id"), F.col("n").alias("won")),
                            F.struct(F.col("loser").alias("id"), F.lit(0).cast("bigint").alias("won"))))
    teams = (pairs.select("season", "n", side).groupBy("season", "id")
             .agg(F.sum("n").alias("series"), F.sum("won").alias("wins"))
             .withColumn("team", F.concat_ws(":", "season", "id")))
    if pairs.isEmpty():
        return teams.select("season", "id", "series", "wins", F.lit(MEAN).alias("rating"))
    index = StringIndexer(inputCol="team", outputCol="number", stringOrderType="alphabetAsc").fit(teams)
    size = len(index.labels)
    teams = stored(index.transform(teams).select("season", "id", "series", "wins", F.col("number").cast("int")))

    versus = F.udf(lambda a, b: Vectors.sparse(size, {a: 1.0, b: -1.0}), VectorUDT())
    a = teams.select("season", F.col("id").alias("winner"), F.col("number").alias("a"))
    b = teams.select("season", F.col("id").alias("loser"), F.col("number").alias("b"))
    # The side with the smaller number comes first, so that both outcomes occur as labels.
    rows = stored(pairs.join(a, ["season", "winner"]).join(b, ["season", "loser"]).select(
        versus(F.least("a", "b"), F.greatest("a", "b")).alias("features"),
        (F.col("a") < F.col("b")).cast("double").alias("label"), F.col("n").cast("double").alias("weight")))
    total = rows.agg(F.sum("weight")).first()[0]
    fit = LogisticRegression(weightCol="weight", regParam=1 / total, fitIntercept=False, standardization=False,
                             family="binomial", tol=1e-15, maxIter=10_000)
    model = without_summary(fit.fit(rows), rows.sparkSession)
    strength = vector_to_array("rawPrediction")[1]
    alone = OneHotEncoder(inputCol="number", outputCol="features", dropLast=False).fit(teams)
    return (model.transform(alone.transform(teams))
            .select("season", "id", "series", "wins", (MEAN + POINTS * strength).alias("rating")))
