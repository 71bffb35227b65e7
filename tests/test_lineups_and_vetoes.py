"""Line-up spells against a plain walk through each team's matches; veto forecasts against their rules."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraglens import runs
from fraglens.operators.forecast import veto_forecast, veto_lines
from fraglens.operators.lineups import lineup_records
from fraglens.operators.rows import distinct_rows
from fraglens.sources.tables import MATCH_SCHEMA, Tables
from tests.conftest import data_dir


def walk(rows):
    played = defaultdict(list)
    for r in rows:
        if r.map == "all":
            for team, line in {(r.id1, r.t1), (r.id2, r.t2)}:
                own = {x.pid for x in r.stats if x.tid == team and x.pid is not None}
                if own:
                    played[team, r.mid].append((own, r.time, line.split(";")[0].split(":")[0] == "won"))
    teams = defaultdict(list)
    for (team, mid), found in played.items():
        teams[team].append((min(t for _, t, _ in found), mid, sorted(set().union(*(p for p, _, _ in found))),
                            any(w for _, _, w in found)))
    out = {}
    for team, games in teams.items():
        spell, before = 0, None
        for time, _, players, won in sorted(games):
            if players != before:
                spell, before = spell + 1, players
                out[team, spell] = [players, time, time, 0, 0]
            out[team, spell][2:] = [time, out[team, spell][3] + 1, out[team, spell][4] + won]
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_spells_equal_a_plain_walk(spark, data):
    rows = distinct_rows(Tables(spark, data_dir(data)).match_maps).collect()
    got = runs.lineup_records(spark, data_dir(data)).withColumns(
        {c: F.unix_seconds(c) for c in ("first_played", "last_played")}).collect()
    assert {(r.id, r.spell): [r.players, r.first_played, r.last_played, r.matches, r.wins] for r in got} == walk(rows)


def test_a_lineup_that_returns_starts_a_new_spell(spark):
    def series(mid, day, players):
        lines = [(None, "a", p, None, None, None, None, None, None, {}) for p in players]
        return (mid, "A", "a", "B", "b", day * 86400, None, "all", "won:1", "lost:0", None, None, None, None, None, lines)
    rows = [series("1", 1, "xy"), series("2", 1, "yx"), series("3", 2, "xz"), series("4", 2, ""), series("5", 9, "xy")]
    got = lineup_records(spark.createDataFrame(rows, MATCH_SCHEMA)).orderBy("spell").collect()
    assert [(r.players, r.matches, r.wins) for r in got] == [(["x", "y"], 2, 2), (["x", "z"], 1, 1), (["x", "y"], 1, 1)]


def test_forecasts_hit_often_and_name_open_maps_only(spark):
    matches = Tables(spark, data_dir("sf0.1")).match_maps
    steps = veto_forecast(matches)
    assert steps.agg(F.avg(F.coalesce(F.col("map") == F.col("predicted"), F.lit(False)).cast("int"))).first()[0] >= 0.45
    gone = veto_lines(matches).select("mid", "step", "team", "action", "map", "gone").distinct()
    named = steps.join(gone, ["mid", "step", "team", "action", "map"]).filter(F.array_contains("gone", F.col("predicted")))
    assert named.isEmpty()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_forecasts_know_nothing_of_their_own_month_or_later(spark, data):
    matches = Tables(spark, data_dir(data)).match_maps
    cut = "2019-04-01"
    key = ["mid", "step", "team", "action"]
    whole = veto_forecast(matches).groupBy(*key).agg(F.collect_set("predicted").alias("p"))
    scrambled = matches.withColumn("veto", F.when(F.col("time") < F.unix_timestamp(F.lit(cut), "yyyy-MM-dd"), F.col("veto"))
                                   .otherwise(F.regexp_replace("veto", r"\b\w+$", "Elsewhere")))
    part = veto_forecast(scrambled).groupBy(*key).agg(F.collect_set("predicted").alias("q"))
    early = matches.filter(F.col("time") < F.unix_timestamp(F.lit(cut), "yyyy-MM-dd")).select("mid").distinct()
    late = matches.filter(F.col("time") >= F.unix_timestamp(F.lit(cut), "yyyy-MM-dd")).select("mid").distinct()
    both = whole.join(part, key).join(early, "mid", "left_semi").join(late, "mid", "left_anti")
    assert both.filter(~F.col("p").eqNullSafe(F.col("q"))).isEmpty()
    assert veto_forecast(matches, since="2100-01-01").count() == 0
