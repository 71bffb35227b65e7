"""Derived tables extended from appended matches equal those made anew; results merged by month."""

import datetime as dt
from collections import Counter

import pytest

from fraglens import runs
from fraglens.plans import derived, months
from fraglens.session import work_dir
from fraglens.sources.tables import RESULT_COLUMNS, Tables
from tests.conftest import assert_same, data_dir, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def updated(spark, request):
    base, store = data_dir(request.param), work_dir(spark, "store")
    runs.flat_match_tables(spark, base, store=store)
    runs._derived(spark, base, store, ["match_index"])
    before = rows_of_spark(derived.profiles(build_statistics(spark, base, store).player_value_counts).select(
        "tid", "map", "nick", "measure", "count"))[1]
    report = runs.refresh_statistics(spark, base, store=store)
    return base, store, before, report


def build_statistics(spark, base, store):
    runs._derived(spark, base, store, derived.STATISTICS)
    return Tables(spark, base, store)


def test_statistics_equal_those_made_anew(spark, updated):
    base, store, before, report = updated
    t = Tables(spark, base, store)
    fresh = work_dir(spark, "fresh")
    t.match_maps.write.parquet(f"{fresh}/match_maps.parquet")
    profiles = runs.player_profiles(spark, fresh)
    assert_same(rows_of_spark(derived.profiles(t.player_value_counts).select(*profiles.columns))[1], rows_of_spark(profiles)[1])
    assert_same(rows_of_spark(derived.result_counts(t.map_result_counts))[1], rows_of_spark(runs.result_counts(spark, fresh))[1])
    assert_same(rows_of_spark(derived.veto_summary(t.veto_position_sums))[1], rows_of_spark(runs.veto_summary(spark, fresh))[1])
    known = {row[:4]: row[4] for row in before}
    rows = report.collect()
    assert rows and all(r["count"] - r.added == known.get((r.tid, r.map, r.nick, r.measure), 0) for r in rows)
    for name in ("match_rows", "match_player_lines", "match_index"):
        assert t.is_newer(name, "match_maps") and len(t.version(name)) == 2
        made = derived.BUILDERS[name](t.match_maps)
        assert_same(rows_of_spark(getattr(t, name))[1], rows_of_spark(made)[1])
    assert runs.refresh_statistics(spark, base, store=store).isEmpty()


def test_searches_read_the_index(spark, updated):
    base, store, _, _ = updated
    matches = Tables(spark, base, store).match_maps
    fresh = work_dir(spark, "fresh")
    player = matches.selectExpr("explode(stats.pid) AS pid").filter("pid IS NOT NULL").groupBy("pid").count() \
        .orderBy("count", "pid", ascending=False).first().pid
    wide = dict(start_date=None, end_date=None)
    matches.write.parquet(f"{fresh}/match_maps.parquet")
    t = Tables(spark, fresh)
    from fraglens.plans import search
    from fraglens.plans.maintenance import latest_tournaments
    stored = Tables(spark, base, store)
    for filters in (dict(player=player), dict(map="Citadel"), dict(demo=True), dict(demo=False, team=None)):
        got = runs.search_results(spark, base, store=store, match_type=None, **wide, **({"team": None} | filters))
        want = search.search_results(stored.match_results, t.match_maps, None, **filters)
        assert not [f for f in got.inputFiles() if "match_maps" in f]
        assert_same(rows_of_spark(got)[1], rows_of_spark(want.select(*RESULT_COLUMNS))[1])
    for filters in (dict(player=player), dict(team="1777")):
        got = runs.search_tournaments(spark, base, store=store, prize_min=None, **wide, **filters)
        want = search.search_tournaments(latest_tournaments(stored.tournaments), t.match_maps, **filters)
        assert_same(rows_of_spark(got)[1], rows_of_spark(want)[1])


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_months_merge_like_a_plain_walk(spark, data):
    base, store = data_dir(data), work_dir(spark, "months")
    t = Tables(spark, base)
    blocked = {r.key for r in t.blocklist.filter("kind = 'result'").collect()}
    latest = {}
    for r in sorted(t.match_results.select(*RESULT_COLUMNS).collect(), key=lambda r: r.seq):
        latest[r.matchid] = r
    before = {m: r for m, r in latest.items() if m not in blocked}
    after = dict(before)
    for r in sorted(t.result_feed.select(*RESULT_COLUMNS).collect(), key=lambda r: r.seq):
        if r.matchid not in blocked and (r.matchid not in latest or r.seq > latest[r.matchid].seq):
            latest[r.matchid] = r
    for m, r in latest.items():
        if m not in blocked and (m not in before or r[:-1] != before[m][:-1]):
            after[m] = r
    month = lambda r: dt.datetime.fromtimestamp(r.timestamp, dt.timezone.utc).date().replace(day=1)
    sizes, new_sizes = (Counter(map(month, side.values())) for side in (before, after))
    added, revised, removed = Counter(), Counter(), Counter()
    for m, r in after.items():
        if before.get(m) != r:
            if m in before and month(before[m]) == month(r):
                revised[month(r)] += 1
            else:
                added[month(r)] += 1
                if m in before:
                    removed[month(before[m])] += 1
    want = {k: (sizes[k], new_sizes[k], added[k], revised[k], removed[k]) for k in added | revised | removed}
    got = runs.monthly_results_merge(spark, base, store=store)
    assert {r.month: tuple(r)[1:] for r in got.collect()} == want
    kept = Tables(spark, base, store)
    assert {tuple(r) for r in kept.results_by_month.select(*RESULT_COLUMNS).collect()} == {tuple(r) for r in after.values()}
    folders = kept.version(months.NAME)
    untouched = {p.rsplit("/", 1)[0] for m, p in folders.items() if dt.date.fromisoformat(m) not in want}
    assert len(untouched) <= 1 and untouched.isdisjoint(p.rsplit("/", 1)[0] for m, p in folders.items() if dt.date.fromisoformat(m) in want)
    assert runs.monthly_results_merge(spark, base, store=store).count() == 0
    assert Tables(spark, base, store).version(months.NAME) == folders
