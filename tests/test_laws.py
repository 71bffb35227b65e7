"""Properties the queries promise, checked on the stored tables and on swapped rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraglens import runs
from fraglens.operators import teams
from fraglens.plans import maintenance
from fraglens.sources.tables import Tables

from .conftest import data_dir, norm

BASES = ["sf0.01", "odd"]


def bag(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", BASES)
def test_as_of_before_any_arrival_is_latest(spark, folder):
    t = Tables(spark, data_dir(folder))
    early = maintenance.results_as_of(t.match_results, t.result_feed, "2000-01-01 00:00:00")
    assert bag(early) == bag(maintenance.latest_results(t.match_results))


@pytest.mark.parametrize("folder", BASES)
def test_head_to_head_ignores_side_order(spark, folder):
    m = Tables(spark, data_dir(folder)).match_maps
    swapped = m.select(*[F.col({"id1": "id2", "id2": "id1", "t1": "t2", "t2": "t1",
                                "name1": "name2", "name2": "name1"}.get(c, c)).alias(c) for c in m.columns])
    assert bag(teams.head_to_head(m)) == bag(teams.head_to_head(swapped))


@pytest.mark.parametrize("folder", BASES)
def test_shares_sum_to_one(spark, folder):
    base = data_dir(folder)
    per = defaultdict(float)
    for r in runs.win_rates(spark, base).collect():
        per[(r.id, r.map)] += r.share
    assert per and all(abs(v - 1) < 1e-9 for v in per.values())
    per = defaultdict(float)
    for r in runs.map_pool_by_quarter(spark, base).collect():
        per[r.quarter] += r.share
    assert per and all(abs(v - 1) < 1e-9 for v in per.values())


@pytest.mark.parametrize("folder", BASES)
def test_find_team_ignores_pattern_case(spark, folder):
    base = data_dir(folder)
    assert bag(runs.find_team(spark, base, "VIK")) == bag(runs.find_team(spark, base, "vik"))


def test_quarantine_and_assembly_partition_fetches(spark):
    base = data_dir("sf0.01")
    rejected = {r.fetch_id for r in runs.quarantine_match_pages(spark, base).collect()}
    assembled = {r.fetch_id for r in runs.assemble_matches(spark, base).collect()}
    every = {r.fetch_id for r in Tables(spark, base).match_pages.select("fetch_id").collect()}
    assert rejected.isdisjoint(assembled) and rejected | assembled == every
