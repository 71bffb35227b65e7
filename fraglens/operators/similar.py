"""Players with the most similar statistics, found without comparing every player with every other.

Players are points in five measures. The space is cut into boxes of about equal
numbers of players. A player's nearest neighbours within the own box bound the
distance at which closer ones can lie, so only boxes within that distance are
searched as well. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.operators.reshape import MEASURES, player_stats
from fraglens.session import stored

#: Players in one box, about; and players looked at to place the cuts, which changes speed only.
BOX_PLAYERS = 2000
LAYOUT_PLAYERS = 100_000
#: Players whose distances to a box's members are held in memory together.
ROWS = 256


def player_points(matches: DataFrame, min_maps: int) -> DataFrame:
    """(pid, point): each player's mean measures, scaled by their mean and deviation over all players."""
    lines = player_stats(matches.filter(F.col("map") != "all")).filter("pid IS NOT NULL")
    figures = stored(lines.groupBy("pid").agg(F.count("*").alias("maps"), *[F.avg(m).alias(m) for m in MEASURES])
                     .filter(F.col("maps") >= min_maps).dropna(subset=MEASURES))
    scale = figures.agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES
                          for name, f in (("mean", F.mean), ("deviation", F.stddev_pop))]).first()
    return figures.select("pid", F.array(*[
        (F.col(m) - scale[f"mean_{m}"]) / scale[f"deviation_{m}"] if scale[f"deviation_{m}"] else F.lit(0.0)
        for m in MEASURES]).alias("point"))


def cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halves the points ``depth`` times at the median of their widest measure: measure and value of each cut."""
    measure, value, groups = [], [], [points]
    for _ in range(depth):
        halves = []
        for group in groups:
            wide = int(np.argmax(np.ptp(group, axis=0))) if len(group) else 0
            middle = float(np.median(group[:, wide])) if len(group) else 0.0
            measure.append(wide)
            value.append(middle)
            above = group[:, wide] > middle
            halves += [group[~above], group[above]]
        groups = halves
    return np.array(measure, np.int64), np.array(value)


def box_of(points: np.ndarray, measure: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The number of the box that each point lies in."""
    at = np.zeros(len(points), np.int64)
    for _ in range((len(measure) + 1).bit_length() - 1):
        at = 2 * at + 1 + (points[np.arange(len(points)), measure[at]] > value[at])
    return at


def _points(table: pa.Table) -> np.ndarray:
    return np.array(table["point"].to_pylist(), float).reshape(table.num_rows, len(MEASURES))


def _distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each point from each box; a box without extent is a point."""
    total = np.zeros((len(points), len(low)))
    for m in range(points.shape[1]):
        x = points[:, m, None]
        total += np.maximum(np.maximum(low[:, m] - x, x - high[:, m]), 0) ** 2
    return np.sqrt(total)


def nearest(points: DataFrame, k: int) -> DataFrame:
    """(pid, rank, other, distance): the ``k`` nearest other points of each, equal distances by ``other``."""
    depth = max(0, (points.count() // BOX_PLAYERS).bit_length())
    layout = cuts(_points(points.orderBy(F.xxhash64("pid")).limit(LAYOUT_PLAYERS).toArrow()), depth)

    def place(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.append_column("box", pa.array(box_of(_points(table), *layout))).to_batches()
    placed = stored(points.mapInArrow(place, "pid string, point array<double>, box long"))
    at = [F.col("point")[m] for m in range(len(MEASURES))]
    # One row for about BOX_PLAYERS players.
    boxes = placed.groupBy("box").agg(F.array(*map(F.min, at)).alias("low"), F.array(*map(F.max, at)).alias("high")).toArrow()
    number = np.array(boxes["box"].to_pylist(), np.int64)
    low, high = (np.array(boxes[c].to_pylist(), float).reshape(-1, len(MEASURES)) for c in ("low", "high"))

    def reach(table):
        own, found = _points(table), []
        for start in range(0, len(own), ROWS):
            some = own[start:start + ROWS]
            within = np.full(len(some), np.inf)
            if len(own) > k:
                within = np.partition(_distances(some, own, own), k, axis=1)[:, k]
            found += [number[near].tolist() for near in _distances(some, low, high) <= within[:, None]]
        return pa.table({"pid": table["pid"], "point": table["point"], "boxes": pa.array(found, pa.list_(pa.int64()))})
    asked = (placed.groupBy("box").applyInArrow(reach, "pid string, point array<double>, boxes array<long>")
             .select("pid", "point", F.explode("boxes").alias("box")))

    def search(asking, members):
        members = members.sort_by("pid")
        names, places, rows = np.array(members["pid"].to_pylist(), object), _points(members), []
        who, own = asking["pid"].to_pylist(), _points(asking)
        for start in range(0, len(own), ROWS):
            far = _distances(own[start:start + ROWS], places, places)
            for pid, line, order in zip(who[start:], far, np.argsort(far, axis=1, kind="stable")):
                others = [i for i in order[:k + 1].tolist() if names[i] != pid]
                rows += [(pid, names[i], float(line[i])) for i in others[:k]]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"pid": pa.array(columns[0], pa.string()), "other": pa.array(columns[1], pa.string()),
                         "distance": pa.array(columns[2], pa.float64())})
    found = (asked.groupBy("box").cogroup(placed.groupBy("box"))
             .applyInArrow(search, "pid string, other string, distance double"))
    best = found.groupBy("pid").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "other"))), 1, k).alias("best"))
    return (best.select("pid", F.posexplode("best").alias("at", "b"))
            .select("pid", (F.col("at") + 1).cast("int").alias("rank"), "b.other", "b.distance"))


def similar_players(matches: DataFrame, k: int = 5, min_maps: int = 10) -> DataFrame:
    """For each player with enough maps, the ``k`` players whose mean measures are most alike."""
    return nearest(player_points(matches, min_maps), k)


# Reference SQL (DuckDB).
SIMILAR_PLAYERS_SQL = f"""
WITH f AS (SELECT pid, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
           FROM {duck.PLAYER_STATS} WHERE map <> 'all' AND pid IS NOT NULL GROUP BY pid
           HAVING count(*) >= 10 AND {" AND ".join(f"count({m}) > 0" for m in MEASURES)}),
     s AS (SELECT pid, {", ".join(f"coalesce(({m} - avg({m}) OVER ()) / nullif(stddev_pop({m}) OVER (), 0), 0) AS {m}"
                                  for m in MEASURES)} FROM f),
     d AS (SELECT a.pid, b.pid AS other, sqrt({" + ".join(f"(a.{m} - b.{m}) ** 2" for m in MEASURES)}) AS distance
           FROM s a JOIN s b ON a.pid <> b.pid)
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY distance, other) AS INTEGER) AS rank, other, distance
FROM d QUALIFY rank <= 5"""
