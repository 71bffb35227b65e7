"""One update run as a whole, and table versions that come into force together."""

import pytest

from fraglens import runs
from fraglens.operators.rows import latest_by_key
from fraglens.session import work_dir
from fraglens.sources import versions
from fraglens.sources.tables import Tables, save_version
from tests.conftest import data_dir


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_missing_match_is_accounted_for(spark, data):
    base, store = data_dir(data), work_dir(spark, "store")
    before = {r.mid for r in Tables(spark, base).match_maps.select("mid").distinct().collect()}
    first = {r.matchid: r for r in runs.daily_update(spark, base, store=store).collect()}
    t = Tables(spark, base, store)
    listed = {r.matchid for r in t.match_results.select("matchid").distinct().collect()}
    assert set(first) == listed - before
    added = {r.mid: r["count"] for r in t.match_maps.groupBy("mid").count().collect() if r.mid not in before}
    reasons = {r.fetch_id: r.reason for r in t.rejected_match_pages.collect()}
    fetches = {r.mid: r.fetch_id for r in latest_by_key(t.match_pages.select("mid", "fetch_id", "fetched_at"), "mid",
                                                         "fetched_at").collect()}
    for mid, r in first.items():
        assert (r.fetch_id is None) == (mid not in fetches)
        assert r.outcome == ("not_fetched" if r.fetch_id is None else "rejected" if r.fetch_id in reasons else "appended")
        assert r.reason == reasons.get(r.fetch_id) and r.added_rows == added.get(mid, 0)
    second = runs.daily_update(spark, base, store=store).collect()
    assert {r.matchid: r for r in second} == {m: r for m, r in first.items() if r.outcome != "appended"}


def test_a_run_that_dies_changes_nothing(spark, monkeypatch):
    base, store = data_dir("sf0.001"), work_dir(spark, "store")
    runs.refresh_results(spark, base, store=store)
    old = versions.in_force(spark, store)
    write, done = versions.write, []

    def dying(df, root, name):
        if len(done) == 2:
            raise OSError("made-up failure")
        done.append(name)
        return write(df, root, name)
    monkeypatch.setattr(versions, "write", dying)
    with pytest.raises(OSError):
        runs.daily_update(spark, base, store=store)
    assert len(done) == 2 and versions.in_force(spark, store) == old


def test_two_jobs_at_once(spark):
    base, store = data_dir("sf0.001"), work_dir(spark, "store")
    one, other = Tables(spark, base, store), Tables(spark, base, store)
    one.publish(store, a=spark.range(1))
    other.publish(store, b=spark.range(2))
    with pytest.raises(versions.ChangedMeanwhile):
        other.publish(store, a=spark.range(3))
    with pytest.raises(versions.ChangedMeanwhile):
        other.publish(store, ["a"], c=spark.range(3))
    now = Tables(spark, base, store)
    assert (now.a.count(), now.b.count()) == (1, 2)
    save_version(spark.range(5), store, "a")
    assert now.a.count() == 1 and Tables(spark, base, store).a.count() == 5
