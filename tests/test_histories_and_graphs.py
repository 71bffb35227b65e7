"""Ordered histories, graph jobs and sketches against brute-force Python versions."""

from collections import defaultdict

import numpy as np
import pytest

from fraglens import runs

from .conftest import data_dir, duck_for

BASES = ["sf0.01", "odd"]


def _series(con):
    return con.execute("""
        SELECT mid, time, id1, id2, t1, t2 FROM (SELECT DISTINCT * FROM match_maps) WHERE map = 'all'
    """).fetchall()


def _key(line):
    return line.split(";")[0].split(":")[0] if line else None


def _team_rows(con):
    per = defaultdict(list)
    for mid, time, id1, id2, t1, t2 in _series(con):
        per[id1].append((time, mid, 1, _key(t1)))
        per[id2].append((time, mid, 2, _key(t2)))
    return {k: sorted(v) for k, v in per.items()}


@pytest.mark.parametrize("folder", BASES)
def test_win_streaks(spark, folder):
    base = data_dir(folder)
    want = {}
    for team, rows in _team_rows(duck_for(base)).items():
        best = {"won": 0, "lost": 0}
        run_kind, run_len = None, 0
        for *_, out in rows:
            kind = out if out in ("won", "lost") else None
            run_len = run_len + 1 if kind is not None and kind == run_kind else (1 if kind else 0)
            run_kind = kind
            if kind:
                best[kind] = max(best[kind], run_len)
        current = run_len if run_kind == "won" else -run_len if run_kind == "lost" else 0
        want[team] = (len(rows), best["won"], best["lost"], current)
    got = {r.id: (r.series, r.longest_win, r.longest_loss, r.current)
           for r in runs.team_win_streaks(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", BASES)
def test_recent_form(spark, folder):
    base = data_dir(folder)
    want = []
    for team, rows in _team_rows(duck_for(base)).items():
        for i, (time, mid, _side, _out) in enumerate(rows):
            prior = rows[max(0, i - 10):i]
            wins = sum(1 for r in prior if r[3] == "won")
            want.append((mid, team, time, len(prior), wins))
    got = [(r.mid, r.id, r.time, r.prior, r.prior_wins)
           for r in runs.team_recent_form(spark, base).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", BASES)
def test_components(spark, folder):
    base = data_dir(folder)
    edges = duck_for(base).execute("""
        SELECT DISTINCT l.tid, l.pid FROM (SELECT unnest(stats) AS l FROM match_maps)
        WHERE l.tid IS NOT NULL AND l.pid IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, p in edges:
        parent[find(("team", t))] = find(("player", p))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "team")
        for kind, node in members:
            want[(kind, node)] = label
    got = {(r.kind, r.node): r.component for r in runs.player_team_components(spark, base).collect()}
    assert got == want


def test_pagerank(spark):
    base = data_dir("sf0.01")
    rows = duck_for(base).execute("""
        SELECT id1, id2, t1, t2 FROM (SELECT DISTINCT * FROM match_maps)
        WHERE map <> 'all' AND id1 <> id2""").fetchall()
    edges = defaultdict(float)
    for id1, id2, t1, t2 in rows:
        k1, k2 = _key(t1), _key(t2)
        if {k1, k2} == {"won", "lost"}:
            edges[(id1, id2) if k1 == "lost" else (id2, id1)] += 1
    nodes = sorted({x for e in edges for x in e})
    n, ix = len(nodes), {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[ix[v], ix[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
                                 + r[out == 0].sum() / n)
        r = nxt
    got = {row.id: row.rank for row in runs.team_pagerank(spark, base).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v] == pytest.approx(r[ix[v]], rel=1e-6)


def test_sketches_within_bounds(spark):
    base = data_dir("sf0.01")
    con = duck_for(base)
    exact = dict(con.execute("""
        SELECT eventid, count(DISTINCT l.pid) FROM (SELECT eventid, unnest(stats) AS l FROM match_maps
        WHERE eventid IS NOT NULL) GROUP BY 1""").fetchall())
    for r in runs.approx_distinct_players_per_event(spark, base).collect():
        assert abs(r.players - exact.get(r.eventid, 0)) <= 0.05 * exact.get(r.eventid, 0)
    for r in runs.approx_rating_quantiles_by_map(spark, base).collect():
        assert r.p10 <= r.p50 <= r.p90


def test_models_meet_quality_bars(spark):
    base = data_dir("sf0.1")
    con = duck_for(base)
    labels = dict(((mid, mp), y) for mid, mp, y in con.execute("""
        SELECT mid, map, max(CASE WHEN split_part(split_part(t1, ';', 1), ':', 1) = 'won' THEN 1 ELSE 0 END)
        FROM match_maps WHERE map <> 'all' AND time >= epoch(DATE '2019-01-01')
          AND split_part(split_part(t1, ';', 1), ':', 1) IN ('won', 'lost') GROUP BY 1, 2""").fetchall())
    train_share = con.execute("""
        SELECT avg(CASE WHEN split_part(split_part(t1, ';', 1), ':', 1) = 'won' THEN 1.0 ELSE 0.0 END)
        FROM (SELECT DISTINCT * FROM match_maps) WHERE map <> 'all' AND time < epoch(DATE '2019-01-01')
          AND split_part(split_part(t1, ';', 1), ':', 1) IN ('won', 'lost')""").fetchone()[0]
    scored = [(labels[(r.mid, r.map)], r.p_win1) for r in runs.map_winner_model(spark, base).collect()]
    y = np.array([s[0] for s in scored])
    p = np.clip(np.array([s[1] for s in scored]), 1e-12, 1 - 1e-12)
    ranks = np.empty(len(p))
    ranks[np.argsort(p)] = np.arange(1, len(p) + 1)
    pos = y == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * np.log(train_share) + (1 - y) * np.log(1 - train_share))
    assert auc >= 0.60 and loss < base_loss


@pytest.mark.parametrize("folder", BASES)
def test_player_recent_rating(spark, folder):
    base = data_dir(folder)
    from fraglens.functions import duck
    rows = duck_for(base).execute(f"""
        SELECT pid, mid, map, epoch(time)::BIGINT, rating FROM {duck.PLAYER_STATS}
        WHERE map <> 'all' AND rating IS NOT NULL AND pid IS NOT NULL""").fetchall()
    per = defaultdict(list)
    for pid, mid, mp, t, rating in rows:
        per[pid].append((t, mid, mp, rating))
    want = {}
    for pid, lines in per.items():
        lines.sort()
        for i, (t, mid, mp, rating) in enumerate(lines):
            prior = [x[3] for x in lines[max(0, i - 10):i]]
            key = (pid, mid, mp, t, rating)
            want.setdefault(key, []).append((len(prior), sum(prior) / len(prior) if prior else None))
    got = {}
    for r in runs.player_recent_rating(spark, base).collect():
        got.setdefault((r.pid, r.mid, r.map, r.time, r.rating), []).append((r.prior_maps, r.prior_mean_rating))
    assert set(got) == set(want)
    for k in want:
        for (n1, m1), (n2, m2) in zip(sorted(got[k], key=repr), sorted(want[k], key=repr)):
            assert n1 == n2 and (m1 == m2 or abs(m1 - m2) < 1e-9)


@pytest.mark.parametrize("folder", BASES)
def test_player_transfers(spark, folder):
    base = data_dir(folder)
    from fraglens.functions import duck
    rows = duck_for(base).execute(f"""
        SELECT pid, tid, mid, map, epoch(time)::BIGINT FROM {duck.PLAYER_STATS}
        WHERE map <> 'all' AND pid IS NOT NULL AND tid IS NOT NULL""").fetchall()
    per = defaultdict(list)
    for pid, tid, mid, mp, t in rows:
        per[pid].append((t, mid, mp, tid))
    want = []
    for pid, lines in per.items():
        lines.sort()
        for before, after in zip(lines, lines[1:]):
            if before[3] != after[3]:
                want.append((pid, before[3], after[3], after[1], after[2], after[0]))
    got = [tuple(r) for r in runs.player_transfers(spark, base).collect()]
    assert sorted(got) == sorted(want)
