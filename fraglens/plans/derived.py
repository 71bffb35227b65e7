"""Tables derived from stored matches, brought up to date from appended matches alone.

Each is kept in parts that add up: appending matches writes one more part made
from the new rows only, and the older parts stay as they are. Backfills append
matches that were not stored before, so rows of different parts never repeat
each other, and counts of parts are simply summed when read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators import flat
from fraglens.operators.aggregates import with_games
from fraglens.operators.reshape import player_stats, team_map_results, unpivot_measures, veto_steps
from fraglens.sources import versions
from fraglens.sources.tables import Tables

PROFILE_KEYS = ["tid", "map", "nick"]


def match_index(matches: DataFrame) -> DataFrame:
    """(kind, key, mid, eventid): the matches of each team, player, map and demo, sorted for look-ups."""
    one = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key"))
           for kind, c in (("team", "id1"), ("team", "id2"), ("map", "map"), ("demo", "demoid"))]
    players = F.transform("stats.pid", lambda pid: F.struct(F.lit("player").alias("kind"), pid.alias("key")))
    entries = F.concat(F.array(*one), F.coalesce(players, F.array().cast("array<struct<kind: string, key: string>>")))
    return (matches.select("mid", "eventid", F.inline(F.array_distinct(entries))).filter("key IS NOT NULL")
            .select("kind", "key", "mid", "eventid").distinct()
            .repartitionByRange("kind", "key").sortWithinPartitions("kind", "key"))


def player_value_counts(matches: DataFrame) -> DataFrame:
    """How often each value of each measure occurs in a player's lines for a team on a map."""
    lines = player_stats(matches).dropna(subset=PROFILE_KEYS)
    return unpivot_measures(lines, PROFILE_KEYS).groupBy(*PROFILE_KEYS, "measure", "value").agg(F.count(F.lit(1)).alias("n"))


def map_result_counts(matches: DataFrame) -> DataFrame:
    """Games per team, map and result."""
    rows = team_map_results(matches).dropna(subset=["id", "map", "result"])
    return rows.groupBy("id", "map", "result").agg(F.count(F.lit(1)).alias("n"))


def veto_position_sums(matches: DataFrame) -> DataFrame:
    """Per team, map and action: veto steps with a position, and the sum of the positions."""
    steps = veto_steps(matches).dropna(subset=["team", "map", "action"])
    return steps.groupBy("team", "map", "action").agg(F.count("pos").alias("n"), F.sum("pos").alias("total"))


BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "match_rows": flat.match_rows,
    "match_player_lines": flat.match_player_lines,
    "match_index": match_index,
    "player_value_counts": player_value_counts,
    "map_result_counts": map_result_counts,
    "veto_position_sums": veto_position_sums,
}
STATISTICS = ["player_value_counts", "map_result_counts", "veto_position_sums"]


def build(tables: Tables, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Publish derived tables made anew from all stored matches."""
    made = {name: {"0": versions.write(BUILDERS[name](tables.match_maps), root, name)} for name in names}
    return tables.publish(root, ["match_maps"], **made)


def extend(tables: Tables, root: str, added: DataFrame) -> dict[str, versions.Version]:
    """Versions of the up-to-date derived tables with one more part, made from the ``added`` matches.

    Call it once the new version of the matches is written: derived tables
    count as up to date when their newest part is younger.
    """
    out = {}
    for name, builder in BUILDERS.items():
        if tables.is_newer(name, "match_maps"):
            parts = tables.version(name)
            out[name] = parts | {str(len(parts)): versions.write(builder(added), root, name)}
    return out


def last_part(tables: Tables, name: str) -> DataFrame:
    """The rows that the latest backfill added to a derived table."""
    parts = tables.version(name)
    return versions.read(tables.spark, parts[str(len(parts) - 1)])


def profiles(counts: DataFrame) -> DataFrame:
    """The measure distributions of ``player_profiles``, from counts of values."""
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    known = F.col("value").isNotNull()
    spread = F.aggregate("values", F.lit(0.0), lambda s, v: s + v["n"] * (v["value"] - F.col("mean")) ** 2)
    return (counts.groupBy(*PROFILE_KEYS, "measure")
            .agg(F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("count"),
                 (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(known, F.col("n")))).alias("mean"),
                 F.min("value").alias("min"), F.max("value").alias("max"), q.alias("q"),
                 F.collect_list(F.when(known, F.struct("value", "n"))).alias("values"))
            .select(*PROFILE_KEYS, "measure", "count", "mean",
                    F.when(F.col("count") > 1, F.sqrt(spread / (F.col("count") - 1))).alias("std"), "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max"))


def result_counts(counts: DataFrame) -> DataFrame:
    """Games per (id, map, result) and per (id, map), from the counts of all parts."""
    return with_games(counts.groupBy("id", "map", "result").agg(F.sum("n").alias("n")))


def veto_summary(sums: DataFrame) -> DataFrame:
    """Per (team, map, action): steps with a position and their mean position, from the sums of all parts."""
    totals = sums.groupBy("team", "map", "action").agg(F.sum("n").alias("count"), F.sum("total").alias("total"))
    return totals.select("team", "map", "action", "count", F.try_divide("total", "count").alias("mean_pos"))


def refreshed_profiles(tables: Tables) -> DataFrame:
    """The profiles that the latest backfill touched, with the number of values it ``added``."""
    new = last_part(tables, "player_value_counts")
    added = new.groupBy(*PROFILE_KEYS, "measure").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("added"))
    touched = tables.player_value_counts.join(added.select(*PROFILE_KEYS, "measure"), [*PROFILE_KEYS, "measure"], "left_semi")
    return (profiles(touched).join(added, [*PROFILE_KEYS, "measure"])
            .select(*PROFILE_KEYS, "measure", "added", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))
