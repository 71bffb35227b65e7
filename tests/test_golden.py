"""Worked examples of the decoding and reduction rules, on rows built here."""

import pytest
from pyspark.sql import functions as F

from fraglens.functions.score import decode_line
from fraglens.operators import aggregates, reshape, rows
from fraglens.sources.tables import MATCH_SCHEMA, RESULT_SCHEMA, TOURNAMENT_SCHEMA


@pytest.mark.parametrize("line,want", [
    ("won:2", ("won", 2, None, None, None, None)),
    ("won:16;ct:9;t:7", ("won", 16, "ct", 9, 7, None)),
    ("won:22;t:6;ct:9;ot:3;ot:4", ("won", 22, "t", 9, 6, 4)),
    ("lost:5;ot:2;ot:3", ("lost", 5, "?", None, None, 3)),
    ("", (None, None, None, None, None, None)),
    ("won", ("won", None, None, None, None, None)),
    ("tie:x;ct:1;ct", ("tie", None, "ct", None, None, None)),
])
def test_score_line_decoding(spark, line, want):
    got = spark.createDataFrame([(line,)], "l string").select(decode_line("l").alias("d")).first().d
    assert tuple(got) == want


def _match(mid, map_, t1="won:1", t2="lost:0", stats=None, veto=None, time=1500000000,
           id1="1", id2="2", eventid="9"):
    return (mid, "A", id1, "B", id2, time, eventid, map_, t1, t2, None, None, veto, True, None,
            stats or [])


def _line(players, kd, adr="80.0", kast="75.0%", rating="1.00", pid="p1", tid="1", pm="+1"):
    return ("all", tid, pid, players, kd, pm, adr, kast, rating, {})


def test_player_line_typing(spark):
    lines = [_line("A B\nab", "21-14", adr="-", kast="75.0%"),
             _line("No Break", "7- 3", adr="", rating="NaN", pm="+4"),
             _line("X\ny\nz", "bad", adr="1e2", kast="%", rating="1.", pm="abc")]
    df = spark.createDataFrame([_match("m1", "all", stats=lines)], MATCH_SCHEMA)
    got = {r.name: r for r in reshape.player_stats(df).collect()}
    a = got["A B"]
    assert (a.nick, a.k, a.d, a.kast, a.adr, a.plus_minus) == ("ab", 21, 14, 75.0, None, 1.0)
    b = got["No Break"]
    assert (b.nick, b.k, b.d, b.adr, b.rating, b.plus_minus) == (None, 7, 3, None, None, 4.0)
    c = got["X"]
    assert (c.nick, c.k, c.d, c.adr, c.kast, c.rating, c.plus_minus) == ("y", None, None, 100.0,
                                                                          None, 1.0, None)


def test_exact_repeats_count_once(spark):
    line = _line("A B\nab", "1-1")
    df = spark.createDataFrame([_match("m1", "all", stats=[line])] * 3
                               + [_match("m1", "all", stats=[line], veto="x")], MATCH_SCHEMA)
    assert reshape.player_stats(df).count() == 2
    assert reshape.team_map_results(df).count() == 4


def test_veto_steps_short_line_rule(spark):
    veto = "1. Alpha removed Nuke\n2. Big Team picked Train\n3. Alpha removed Nuke\n7. Cache was left over"
    df = spark.createDataFrame([_match("m1", "all", veto=veto), _match("m2", "all", veto=veto)],
                               MATCH_SCHEMA)
    steps = reshape.veto_steps(df)
    assert sorted((r.line_no, r.pos, r.team, r.action, r.map) for r in steps.filter("mid = 'm1'").collect()) \
        == [(1, 1.0, "Alpha", "removed", "Nuke"), (3, 3.0, "Alpha", "removed", "Nuke")]
    summary = aggregates.veto_summary(steps).collect()
    assert [(r.team, r.map, r.action, r["count"], r.mean_pos) for r in summary] == \
        [("Alpha", "Nuke", "removed", 4, 2.0)]


def test_describe_matches_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "value double")
    r = aggregates.describe(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert (r["count"], r.mean, r.min, r.p25, r.p50, r.p75, r.max) == (4, 4.25, 1.0, 1.75, 3.0, 5.5, 10.0)
    assert abs(r.std - 4.0311) < 1e-4


def test_team_dimension_prefers_side_one_in_storage_order(spark):
    res = spark.createDataFrame([
        ("m1", 200, "X", "9", "Old", "7", "1 - 0", "e", None, "bo1", 1),
        ("m2", 100, "New", "7", "Y", "8", "1 - 0", "e", None, "bo1", 2),
    ], RESULT_SCHEMA)
    dim = {r.id: r for r in aggregates.team_dimension(rows.team_appearances(res)).collect()}
    assert dim["7"].name == "New"
    assert (dim["7"].first_seen.timestamp(), dim["7"].last_seen.timestamp()) == (100, 200)


def test_find_team_ignores_case_beyond_ascii(spark):
    dim = spark.createDataFrame([("1", "ÉCLAIR"), ("2", "other")], "id string, name string")
    assert [r.id for r in aggregates.find_team(dim, "éclair").collect()] == ["1"]
    assert [r.id for r in aggregates.find_team(dim, "ÉCL").collect()] == ["1"]


def test_filters_edge_rows(spark):
    midnight = 1483228800  # 2017-01-01 00:00:00 UTC
    df = spark.createDataFrame([_match("a", "all", time=midnight), _match("b", "all", time=midnight + 1),
                                _match("c", "all", eventid=None, time=midnight), _match("d", "all", eventid="404", time=midnight),
                                _match("e", "all", eventid="5", time=midnight)], MATCH_SCHEMA)
    assert {r.mid for r in rows.matches_after_date(df, "2017-01-01").collect()} == {"b"}
    tours = spark.createDataFrame([("5", "n", "8", 1, "Online", "f", "l", 1, 1),
                                   ("404", "n", "8", 1, "online", "f", "l", 1, 1)], TOURNAMENT_SCHEMA)
    assert {r.mid for r in rows.exclude_online(df, tours).collect()} == {"a", "b", "c", "d"}
    assert rows.matches_by_teams(df, "1").count() == 5
    assert rows.matches_by_teams(df, 12).count() == 0


def test_win_rates_example(spark):
    tmr = spark.createDataFrame([("m1", 1, "7", "Nuke", "won"), ("m2", 1, "7", "Nuke", "won"),
                                 ("m3", 2, "7", "Nuke", "lost")],
                                "mid string, side int, id string, map string, result string")
    got = {r.result: r.share for r in aggregates.win_rates(aggregates.result_counts(tmr)).collect()}
    assert got == pytest.approx({"won": 2 / 3, "lost": 1 / 3})


def test_player_transfers_on_built_rows(spark):
    from fraglens.operators.sequences import player_transfers

    def line(pid, tid):
        return ("s", tid, pid, "Name\nnick", "1-1", "0", "80", "70%", "1.0", {})

    rows = [_match("m1", "Nuke", time=100, stats=[line("p1", "A"), line("p2", "A")]),
            _match("m2", "Nuke", time=200, stats=[line("p1", "B"), line("p2", "A")]),
            _match("m2", "all", time=200, stats=[line("p1", "C")]),
            _match("m3", "Inferno", time=300, stats=[line("p1", "B"), line("p2", None)]),
            _match("m4", "Train", time=400, stats=[line("p1", "A"), line("p2", "B")])]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = sorted(tuple(r) for r in player_transfers(reshape.player_stats(df)).collect())
    assert got == [("p1", "A", "B", "m2", "Nuke", 200), ("p1", "B", "A", "m4", "Train", 400),
                   ("p2", "A", "B", "m4", "Train", 400)]
