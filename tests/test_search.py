"""Search filters beyond the usual ones, against DuckDB over the same tables."""

import pytest

from fraglens.functions import duck
from fraglens.operators import rows
from fraglens.plans import search
from fraglens.plans.maintenance import latest_tournaments
from fraglens.sources.tables import Tables

from .conftest import assert_same, data_dir, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (dict(match_type="Online", map="Citadel"),
     f"""SELECT * FROM match_results r WHERE EXISTS (SELECT 1 FROM {duck.LATEST_TOURNAMENTS} t
         WHERE t.id = r.eventid AND t.type = 'Online')
         AND EXISTS (SELECT 1 FROM match_maps m WHERE m.mid = r.matchid AND m.map = 'Citadel')"""),
    (dict(demo=False, stats=True, event="50000002"),
     """SELECT * FROM match_results r WHERE eventid = '50000002'
        AND NOT EXISTS (SELECT 1 FROM match_maps m WHERE m.mid = r.matchid AND m.demoid IS NOT NULL)
        AND EXISTS (SELECT 1 FROM match_maps m WHERE m.mid = r.matchid AND len(m.stats) > 0)"""),
    (dict(player="1801", end_date="2019-06-30"),
     """SELECT * FROM match_results r WHERE timestamp < epoch(DATE '2019-07-01')
        AND EXISTS (SELECT 1 FROM match_maps m WHERE m.mid = r.matchid
                    AND len(list_filter(m.stats, lambda s: s.pid = '1801')) > 0)"""),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_result_search_filters(spark, folder, case):
    base = data_dir(folder)
    t = Tables(spark, base)
    params, sql = CASES[case]
    df = search.search_results(t.match_results, t.match_maps, latest_tournaments(t.tournaments), **params)
    cols, got = rows_of_spark(df)
    assert_same(got, rows_of_duck(duck_for(base), sql, cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tournament_search_filters(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    df = search.search_tournaments(latest_tournaments(t.tournaments), t.match_maps, type="Online",
                                   prize_max=20000, team="1777")
    sql = f"""SELECT * FROM {duck.LATEST_TOURNAMENTS} l WHERE type = 'Online' AND prize >= 0
              AND prize <= 20000 AND EXISTS (SELECT 1 FROM match_maps m WHERE m.eventid = l.id
              AND (m.id1 = '1777' OR m.id2 = '1777'))"""
    cols, got = rows_of_spark(df)
    assert_same(got, rows_of_duck(duck_for(base), sql, cols))


def test_small_row_operators(spark):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    series, maps_ = rows.split_by_grain(t.match_maps)
    assert series.count() + maps_.count() == t.match_maps.count()
    both = rows.append_batch(t.match_results.drop("extra"), t.match_results)
    assert both.filter("extra IS NULL").count() >= t.match_results.count()
    apps = rows.team_appearances(t.match_results)
    assert rows.own_team_rows(apps, 1777).count() == apps.filter("id = '1777'").count()
