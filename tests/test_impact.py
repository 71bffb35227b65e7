"""Player impact against an exact solution of the same equations."""

import re

import numpy as np
import pytest

from fraglens import runs
from fraglens.operators.rows import distinct_rows
from fraglens.sources.tables import Tables
from tests.conftest import data_dir


def exact(rows, penalty=10):
    maps, equations, margins = {}, [], []
    for r in rows:
        scores = [re.fullmatch(r"[^;:]*:\s*([+-]?\d+)\s*(:.*)?", t.split(";")[0], re.S) for t in (r.t1, r.t2)]
        sides = [{x.pid for x in r.stats if x.tid == side and x.pid is not None} for side in (r.id1, r.id2)]
        if r.map != "all" and r.id1 != r.id2 and all(scores):
            for pid in sides[0] | sides[1]:
                maps[pid] = maps.get(pid, 0) + 1
            equations.append(sides)
            margins.append(int(scores[0][1]) - int(scores[1][1]))
    at = {pid: i for i, pid in enumerate(maps)}
    x = np.zeros((len(equations), len(at)))
    for i, (one, two) in enumerate(equations):
        for pid in one:
            x[i, at[pid]] += 1
        for pid in two:
            x[i, at[pid]] -= 1
    values = np.linalg.solve(x.T @ x + penalty * np.eye(len(at)), x.T @ np.array(margins, float))
    return {pid: (maps[pid], 100 + values[i]) for pid, i in at.items()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_equals_the_exact_solution(spark, data):
    matches = Tables(spark, data_dir(data)).match_maps
    want = exact(distinct_rows(matches).collect())
    got = {r.pid: r for r in runs.player_impact(spark, data_dir(data)).collect()}
    assert set(got) == set(want)
    assert all(got[p].maps == maps and abs(got[p].impact_index - index) < 1e-4 for p, (maps, index) in want.items())
