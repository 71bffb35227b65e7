"""Physical plans: no pair-producing joins, Python only where pages are parsed,
and filters pushed into the Parquet scan."""

import pytest

from fraglens import runs

from .conftest import data_dir

EAGER = {"refresh_results", "refresh_tournaments", "backfill_matches", "team_pagerank",
         "player_team_components", "map_winner_model", "rating_model", "player_role_clusters",
         "stream_results_upsert", "stream_missing_matches", "stream_late_results",
         "stream_team_daily_results", "stream_backfill_matches", "collect_listing", "crawl_diff",
         "listing_consistency", "listing_worklist"}
PARSING = {"extract_pagination", "extract_results", "extract_tournaments", "quarantine_match_pages", "extract_series", "extract_map_scores",
           "extract_player_lines", "assemble_matches", "match_fetch_worklist"}
JOBS = sorted(n for n in dir(runs) if not n.startswith("_") and callable(getattr(runs, n))
              and getattr(getattr(runs, n), "__module__", "") == "fraglens.runs" and n not in EAGER)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(runs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("MapInArrow") == (1 if name in PARSING else 0)


def test_filters_reach_the_scan(spark):
    plan = plan_of(runs.scouting_report(spark, data_dir("sf0.01")))
    assert "GreaterThan(time,1483228800)" in plan
    assert "EqualTo(id1,1777)" in plan
