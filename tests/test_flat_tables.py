"""Flat match tables: nothing lost, permanent ids, and the same answers from them."""

import pytest
from pyspark.sql import functions as F

from fraglens import runs
from fraglens.operators import flat
from fraglens.operators.rows import distinct_rows
from fraglens.session import work_dir
from fraglens.sources.tables import MATCH_COLUMNS, Tables
from tests.conftest import assert_same, data_dir, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(spark, request):
    base, store = data_dir(request.param), work_dir(spark, "flat")
    runs.flat_match_tables(spark, base, store=store)
    return base, store


def test_both_tables_give_back_every_distinct_row(spark, published):
    base, store = published
    t = Tables(spark, base, store)
    whole = flat.whole_rows(t.match_rows, t.match_player_lines).select(*MATCH_COLUMNS)
    assert_same(rows_of_spark(whole)[1], rows_of_spark(distinct_rows(t.match_maps.select(*MATCH_COLUMNS)))[1])
    assert t.match_rows.select("row_id").distinct().count() == t.match_rows.count()


def test_a_row_keeps_its_id(spark, published):
    matches = Tables(spark, published[0]).match_maps
    some = matches.filter("pmod(hash(mid), 3) = 0")
    reordered = some.withColumn("stats", F.transform("stats", lambda line: line.withField(
        "other", F.map_from_entries(F.reverse(F.map_entries(line["other"]))))))
    ids = lambda df: {r.row_id for r in flat.match_rows(df).select("row_id").collect()}
    assert ids(some) == ids(reordered.repartition(7)) and ids(some) < ids(matches)


JOBS = ["win_rates", "veto_summary", "head_to_head", "event_team_standings", "player_career_stats", "lan_online_split"]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_answer_the_same_from_flat_tables(spark, published, job):
    base, store = published
    got = getattr(runs, job)(spark, base, store=store)
    assert not [f for f in got.inputFiles() if "match_maps" in f]
    assert_same(rows_of_spark(got)[1], rows_of_spark(getattr(runs, job)(spark, base))[1])
