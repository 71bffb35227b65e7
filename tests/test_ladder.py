"""Team ratings per season against a direct fit with Newton's method."""

from collections import defaultdict

import numpy as np
import pytest

from fraglens.operators.ladder import POINTS, decided_series, team_rating_ladder
from fraglens.sources.tables import Tables
from tests.conftest import data_dir

SCHEMA = "mid string, map string, id1 string, id2 string, time long, t1 string, t2 string"


def direct_fit(series):
    ids = sorted({team for pair in series for team in pair})
    at = {team: i for i, team in enumerate(ids)}
    x = np.zeros((len(series), len(ids)))
    for row, (winner, loser) in enumerate(series):
        x[row, at[winner]], x[row, at[loser]] = 1, -1
    s = np.zeros(len(ids))
    for _ in range(50):
        p = 1 / (1 + np.exp(x @ s))
        s += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(ids)), x.T @ p - s)
    return {team: 1500 + POINTS * s[i] for team, i in at.items()}


def test_one_series_and_odd_rows(spark):
    rows = [("1", "all", "a", "b", 0, "won:2", "lost:1"), ("1", "all", "a", "b", 0, "won:2", "lost:1"),
            ("2", "all", "a", "a", 0, "won:2", "lost:1"), ("3", "all", "a", "b", 0, "draw:1", "draw:1"),
            ("4", "dust", "b", "a", 0, "won:16", "lost:1"), ("5", "all", "b", "a", 40_000_000, "lost:0", "won:2")]
    got = {(r.season, r.id): r for r in team_rating_ladder(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1970, "a"), (1970, "b"), (1971, "a"), (1971, "b")}
    for season in (1970, 1971):
        assert (got[season, "a"].series, got[season, "a"].wins, got[season, "b"].wins) == (1, 1, 0)
        assert got[season, "a"].rating == pytest.approx(1558.615, abs=0.001)
        assert got[season, "b"].rating == pytest.approx(1441.385, abs=0.001)


def test_no_series(spark):
    assert team_rating_ladder(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stored_matches(spark):
    matches = Tables(spark, data_dir("sf0.01")).match_maps
    seasons = defaultdict(list)
    for r in decided_series(matches).collect():
        seasons[r.season].append((r.winner, r.loser))
    want = {(season, team): rating for season, series in seasons.items()
            for team, rating in direct_fit(series).items()}
    got = {(r.season, r.id): r.rating for r in team_rating_ladder(matches).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 0.01
