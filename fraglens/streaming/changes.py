"""What each delivery of the result feed changes in what was known of its match.

Spark's state store keeps one entry per match: all versions of it seen so far.
A micro-batch touches only the entries of its own matches. Stored results enter
through the same stream, so nothing is joined or scanned again for a batch.
Versions count in order of ``seq``, however they arrive: when one arrives that
belongs before a version already judged, that one is judged anew, and the
latest judgement counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fraglens.operators.rows import latest_by_key
from fraglens.sources.tables import RESULT_COLUMNS
from fraglens.streaming.feed import EPOCH, land, landed, stream_table

VALUES = [c for c in RESULT_COLUMNS if c != "seq"]
#: Time of arrival of versions that only the stored results hold.
STORED = -1

JUDGED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("matchid", T.StringType()), T.StructField("arrived", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("changed_columns", T.ArrayType(T.StringType())),
    T.StructField("old_score", T.StringType()), T.StructField("new_score", T.StringType())])


def judge(matchid: str, known: dict[int, tuple[int, str]], fresh: set[int]) -> Iterator[tuple]:
    """Judges the delivered versions that are fresh themselves or follow a fresh one.

    ``known`` maps each version's ``seq`` to its arrival and its values as JSON,
    where a NULL value has no entry.
    """
    order = sorted(known)
    for before, seq in zip([None, *order], order):
        arrived, text = known[seq]
        if arrived == STORED or not {before, seq} & fresh:
            continue
        new = json.loads(text)
        if before is None:
            yield seq, matchid, arrived, "new", [], None, new.get("score")
        else:
            old = json.loads(known[before][1])
            changed = [c for c in VALUES if old.get(c) != new.get(c)]
            yield seq, matchid, arrived, "changed" if changed else "same", changed, old.get("score"), new.get("score")


def _follow(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a match's arrivals to its entry in the state and judges what they touch."""
    known = {seq: (arrived, text) for seq, arrived, text in json.loads(state.get[0])} if state.exists else {}
    fresh = set()
    for batch in batches:
        for seq, arrived, text in zip(batch["seq"].tolist(), batch["arrived"].tolist(), batch["values"].tolist()):
            if known.get(seq, (STORED - 1,))[0] < arrived:
                if seq not in known or known[seq][0] == STORED:
                    fresh.add(seq)
                known[seq] = (arrived, text)
    state.update((json.dumps([[seq, *version] for seq, version in known.items()]),))
    rows = list(judge(key[0], known, fresh))
    if rows:
        yield pd.DataFrame(rows, columns=JUDGED.fieldNames())


def result_changes(spark: SparkSession, feed_path: str, results_path: str, sink: str, checkpoint: str) -> DataFrame:
    """(seq, matchid, arrived_at, kind, changed_columns, old_score, new_score) per delivery that
    brings a match nobody knew (``new``) or differs from the version before it (``changed``)."""
    def versions(path: str, arrived: str) -> DataFrame:
        rows = stream_table(spark, path, spark.read.parquet(path))
        return rows.select("matchid", "seq", F.expr(arrived).alias("arrived"), F.to_json(F.struct(*VALUES)).alias("values"))

    arrivals = versions(results_path, f"{STORED}L").unionByName(versions(feed_path, "unix_micros(arrived_at)"))
    judged = arrivals.groupBy("matchid").applyInPandasWithState(
        _follow, JUDGED, "versions string", "append", GroupStateTimeout.NoTimeout)
    land(judged, sink, checkpoint, JUDGED)
    latest = latest_by_key(landed(spark, sink), "seq", EPOCH).filter("kind <> 'same'")
    return latest.select("seq", "matchid", F.timestamp_micros("arrived").alias("arrived_at"), "kind", "changed_columns",
                         "old_score", "new_score")
