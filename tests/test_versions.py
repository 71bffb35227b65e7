"""Maintenance jobs that build on each other's table versions, and streams that resume."""

from pyspark.sql import functions as F

from fraglens import runs
from fraglens.session import work_dir
from fraglens.sources.tables import Tables, latest_version
from tests.conftest import data_dir


def test_backfill_follows_refresh_and_accounts_for_every_page(spark):
    base, store = data_dir("sf0.001"), work_dir(spark, "store")
    assert latest_version(spark, store, "match_results") is None
    refreshed = runs.refresh_results(spark, base, store=store)
    tables = Tables(spark, base, store)
    assert tables.match_results.inputFiles() == refreshed.inputFiles()
    before = {r.mid for r in tables.match_maps.select("mid").distinct().collect()}
    listed = {r.matchid for r in refreshed.select("matchid").collect()}
    fetched = {r.mid for r in tables.match_pages.select("mid").collect()}
    after = {r.mid for r in runs.backfill_matches(spark, base, store=store).select("mid").collect()}
    rejected = tables.rejected_match_pages
    assert rejected.filter("reason IS NULL").isEmpty()
    turned_away = {r.mid for r in rejected.collect()}
    assert not turned_away & after
    assert (after - before) | turned_away == (listed - before) & fetched


def test_streams_resume_from_their_state(spark):
    base, store, state = data_dir("sf0.001"), work_dir(spark, "store"), work_dir(spark, "state")
    for job, name in ((runs.stream_results_upsert, "results-upsert"), (runs.stream_backfill_matches, "backfill")):
        first = job(spark, base, store=store, state=state)
        landed = spark.read.parquet(f"{state}/{name}/sink").select(F.input_file_name()).distinct().count()
        again = job(spark, base, store=store, state=state)
        assert first.inputFiles() != again.inputFiles() and first.count() == again.count()
        assert spark.read.parquet(f"{state}/{name}/sink").select(F.input_file_name()).distinct().count() == landed


def test_streamed_backfill_keeps_rejected_fetches(spark):
    base, store = data_dir("sf0.001"), work_dir(spark, "store")
    before = {r.mid for r in Tables(spark, base).match_maps.select("mid").distinct().collect()}
    after = {r.mid for r in runs.stream_backfill_matches(spark, base, store=store).select("mid").distinct().collect()}
    t = Tables(spark, base, store)
    listed, fetched = ({r[0] for r in df.distinct().collect()} for df in (t.match_results.select("matchid"), t.match_pages.select("mid")))
    rejected = t.rejected_match_pages
    assert rejected.filter("reason IS NULL").isEmpty()
    assert (after - before) | {r.mid for r in rejected.collect()} == (listed - before) & fetched


def test_new_crawl_addresses(spark):
    got = {r.kind: r.url for r in runs.new_crawl_addresses(spark, data_dir("sf0.001"), url_base="https://x").collect()}
    assert got["results"] == "https://x/results?&startDate=2019-06-30&endDate=2019-07-13"
    assert got["events"].startswith("https://x/events/archive?&startDate=")
