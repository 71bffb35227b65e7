"""Changes that feed deliveries bring, against a plain walk through each match's versions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraglens import runs
from fraglens.session import ship_package, work_dir
from fraglens.sources.tables import RESULT_COLUMNS, Tables
from fraglens.streaming.changes import VALUES, result_changes
from tests.conftest import data_dir


def walk(results, feed):
    versions, fed = defaultdict(dict), {r.seq: r.arrived_at for r in feed}
    for r in [*results, *feed]:
        versions[r.matchid][r.seq] = r
    out = {}
    for matchid, found in versions.items():
        before = None
        for seq, r in sorted(found.items()):
            changed = [c for c in VALUES if before is not None and before[c] != r[c]]
            if seq in fed and (before is None or changed):
                out[seq] = (matchid, fed[seq], "changed" if before else "new", changed, before and before.score, r.score)
            before = r
    return out


def found(df):
    rows = df.collect()
    assert len(rows) == len({r.seq for r in rows})
    return {r.seq: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_equals_a_plain_walk(spark, data):
    t = Tables(spark, data_dir(data))
    want = walk(t.match_results.collect(), t.result_feed.collect())
    assert want and found(runs.stream_result_changes(spark, data_dir(data))) == want


def test_deliveries_in_any_order_and_restarts(spark):
    """Deliveries land file by file, latest first; the stream stops and goes on after each."""
    ship_package(spark)
    t, root = Tables(spark, data_dir("odd")), work_dir(spark, "changes")
    t.match_results.filter("seq % 2 = 0").write.parquet(f"{root}/results")
    for part in (2, 0, 1):
        t.result_feed.filter(F.pmod("seq", F.lit(3)) == part).orderBy(F.desc("seq")).write.mode("append").parquet(f"{root}/feed")
        got = result_changes(spark, f"{root}/feed", f"{root}/results", f"{root}/sink", f"{root}/checkpoint")
        want = walk(spark.read.parquet(f"{root}/results").select(*RESULT_COLUMNS).collect(),
                    spark.read.parquet(f"{root}/feed").collect())
        assert found(got) == want
