"""Nearest players against all distances, with players spread over many boxes."""

import numpy as np
import pytest

from fraglens import runs
from fraglens.operators import similar
from tests.conftest import data_dir


@pytest.mark.parametrize("players, k", [(700, 5), (4, 5), (1, 2), (0, 2)])
def test_nearest_equal_brute_force_over_many_boxes(spark, monkeypatch, players, k):
    monkeypatch.setattr(similar, "BOX_PLAYERS", 20)
    rng = np.random.default_rng(players)
    points = rng.normal(size=(players, 5)).round(1)
    points[players // 2:players // 2 + 60] = points[:60][:len(points[players // 2:players // 2 + 60])]
    names = [f"p{i:04}" for i in rng.permutation(players)]
    frame = spark.createDataFrame([(n, p.tolist()) for n, p in zip(names, points)], "pid string, point array<double>")
    want = set()
    for name, point in zip(names, points):
        total = np.zeros(players)
        for m in range(5):
            total += (points[:, m] - point[m]) ** 2
        others = sorted((d, other) for d, other in zip(np.sqrt(total).tolist(), names) if other != name)
        want |= {(name, rank, other, d) for rank, (d, other) in enumerate(others[:k], 1)}
    assert {tuple(r) for r in similar.nearest(frame, k).collect()} == want


def test_previews_count_only_matches_before_the_start(spark):
    base = data_dir("sf0.001")
    year, ever = (runs.tournament_previews(spark, base, days).groupBy().sum("games", "removed", "picked").first()
                  for days in (365, 20000))
    assert all(0 < a < b for a, b in zip(year, ever))


def test_recrawl_windows_are_apart(spark):
    found = runs.recrawl_windows(spark, data_dir("sf0.01")).orderBy("start_date").collect()
    assert found and all(a.end_date < b.start_date for a, b in zip(found, found[1:]))
