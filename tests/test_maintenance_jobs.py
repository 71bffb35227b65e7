"""Refresh, backfill and streaming jobs: re-runs and restarts change nothing."""

from collections import Counter

import pytest

from fraglens import runs
from fraglens.session import work_dir
from fraglens.sources.tables import Tables, table_path
from fraglens.streaming import feed

from .conftest import data_dir, norm

BASES = ["sf0.01", "odd"]


def bag(df):
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("folder", BASES)
def test_refresh_results_is_repeatable_and_merged(spark, folder):
    base = data_dir(folder)
    first, second = runs.refresh_results(spark, base), runs.refresh_results(spark, base)
    assert bag(first) == bag(second)
    t = Tables(spark, base)
    blocked = {r.key for r in t.blocklist.filter("kind = 'result'").collect()}
    ids = [r.matchid for r in first.select("matchid").collect()]
    stored_ids = {r.matchid for r in t.match_results.select("matchid").collect()}
    if len(ids) != t.match_results.count() or set(ids) != stored_ids:
        assert len(ids) == len(set(ids)) and not blocked & set(ids)
        assert stored_ids - blocked <= set(ids)


@pytest.mark.parametrize("folder", BASES)
def test_stream_restart_neither_loses_nor_repeats(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    root = work_dir(spark, "restart")
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    path = table_path(base, "result_feed")
    first = bag(feed.upsert_results(spark, path, t.match_results, t.blocklist, sink, ckpt))
    second = bag(feed.upsert_results(spark, path, t.match_results, t.blocklist, sink, ckpt))
    assert first == second
    assert first == bag(runs.stream_results_upsert(spark, base))


def test_stream_backfill_restart(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    root = work_dir(spark, "backfill-restart")
    args = (spark, table_path(base, "match_pages"), t.match_results, t.match_maps,
            f"{root}/sink", f"{root}/ckpt")
    first = bag(feed.backfill_from_fetches(*args))
    second = bag(feed.backfill_from_fetches(*args))
    assert first == second
    assert sum(first.values()) > t.match_maps.count()


def test_stream_resumes_when_more_deliveries_land(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    root = work_dir(spark, "resume")
    feed_dir = f"{root}/feed"
    full = t.result_feed.orderBy("seq")
    # The feed arrives as two deliveries of files: first the early batches, then the rest.
    cut = full.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)").first()[0]
    full.filter(f"batch_id <= {cut}").repartition(3).write.parquet(f"{feed_dir}/part=1")
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    first = bag(feed.upsert_results(spark, feed_dir, t.match_results, t.blocklist, sink, ckpt))
    full.filter(f"batch_id > {cut}").repartition(3).write.parquet(f"{feed_dir}/part=2")
    resumed = bag(feed.upsert_results(spark, feed_dir, t.match_results, t.blocklist, sink, ckpt))
    assert first != resumed
    assert resumed == bag(runs.stream_results_upsert(spark, base))
    daily_root = work_dir(spark, "resume-daily")
    daily = bag(feed.team_daily_results(spark, feed_dir, f"{daily_root}/sink", f"{daily_root}/ckpt"))
    assert daily == bag(runs.stream_team_daily_results(spark, base))
