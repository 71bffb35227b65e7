"""Row-level operators: exact de-duplication, last-arrival merges, filters.

Stored match rows can be appended twice, so most analyses run over distinct
rows. Rows hold nested player lines with a map column, which Spark cannot
compare directly, so a row is identified by a 128-bit fingerprint of all its
values. De-duplicating on the fingerprint is a hash aggregate with map-side
combining: copies of one row collapse inside each task before the shuffle,
however many copies there are.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions import duck

FP1, FP2 = "_fp1", "_fp2"
#: Column of the flat match tables that identifies a row; they hold each distinct row once.
ROW_ID = "row_id"


def _hashable(c: Column, dtype: T.DataType) -> Column:
    """A form of ``c`` that Spark can hash, with explicit NULL markers.

    Hash functions skip NULLs and cannot take maps, so every value is paired
    with its NULL flag and maps become their entries in key order. Arrays carry
    their size, so that no value can pass for one of the next element.
    """
    if isinstance(dtype, T.MapType):
        kv = F.array_sort(F.map_entries(c))
        inner = F.transform(kv, lambda e: F.struct(
            _hashable(e["key"], dtype.keyType), _hashable(e["value"], dtype.valueType)))
        return F.struct(inner.alias("v"), F.size(c).alias("s"), c.isNull().alias("n"))
    if isinstance(dtype, T.ArrayType):
        inner = F.transform(c, lambda e: _hashable(e, dtype.elementType))
        return F.struct(inner.alias("v"), F.size(c).alias("s"), c.isNull().alias("n"))
    if isinstance(dtype, T.StructType):
        fields = [_hashable(c.getField(f.name), f.dataType).alias(f"f{i}")
                  for i, f in enumerate(dtype.fields)]
        return F.struct(F.struct(*fields).alias("v"), c.isNull().alias("n"))
    return F.struct(c.alias("v"), c.isNull().alias("n"))


def fingerprint(df: DataFrame) -> DataFrame:
    """Add two 64-bit hashes of the whole row (every value with its NULL flag).

    The two hashes read the columns in opposite orders, giving a 128-bit row
    identity computed in one pass without serialising the row.
    """
    parts = [_hashable(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return (df.withColumn(FP1, F.xxhash64(*parts))
            .withColumn(FP2, F.xxhash64(*reversed(parts))))


def distinct_rows(df: DataFrame, keep: Iterable[str] | None = None,
                  with_fingerprint: bool = False) -> DataFrame:
    """Exact distinct rows of ``df``, projected to ``keep`` afterwards.

    Only the kept columns and the fingerprint are shuffled, never the rest
    of the row. ``with_fingerprint`` keeps the two hash columns as a stable
    row identity for later grouping. Rows of a flat match table are distinct
    already, so there only the kept columns are read.
    """
    cols = list(keep) if keep is not None else df.columns
    if ROW_ID in df.columns and not with_fingerprint:
        return df.select(*cols)
    out = fingerprint(df).select(*cols, FP1, FP2)
    flat = not any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in out.schema)
    # Equal fingerprints mean equal rows; grouping by all columns, where Spark can, avoids sorting.
    out = out.distinct() if flat else out.dropDuplicates([FP1, FP2])
    return out if with_fingerprint else out.drop(FP1, FP2)


def latest_by_key(df: DataFrame, key: str, order="seq") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value.

    Written as ``max_by`` in a grouped aggregate rather than a ranking window,
    so a key holding a large share of the rows is reduced map-side instead of
    landing whole in one task.
    """
    cols = df.columns
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (df.groupBy(key)
            .agg(F.max_by(packed, F.col(order) if isinstance(order, str) else order).alias("_row"))
            .select(*[F.col("_row").getField(c).alias(c) for c in cols]))


def midnight_epoch(date) -> int:
    """Epoch second of midnight UTC of a date given as text or ``date``."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return calendar.timegm(date.timetuple())


def as_id_list(ids) -> list[str]:
    """Team ids as text; a single id (text or number) is one id, never split."""
    if isinstance(ids, (str, int)):
        ids = [ids]
    return [str(x) for x in ids]


def matches_after_date(matches: DataFrame, date="2017-01-01") -> DataFrame:
    """Rows played strictly after midnight UTC of ``date``."""
    return matches.filter(F.col("time") > F.lit(midnight_epoch(date)))


def matches_by_teams(matches: DataFrame, ids=("1777",)) -> DataFrame:
    """Rows where either side is one of ``ids``; a row matches at most once."""
    ids = as_id_list(ids)
    return matches.filter(F.col("id1").isin(ids) | F.col("id2").isin(ids))


def online_event_ids(tournaments: DataFrame) -> DataFrame:
    """Distinct ids of tournaments whose type is exactly ``Online``."""
    return tournaments.filter(F.col("type") == "Online").select("id").distinct()


def exclude_online(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Rows not played at an online tournament; NULL or unknown events stay.

    An anti join against the distinct online ids: the right side is small
    after the filter and adaptive execution broadcasts it once its runtime
    size is known, falling back to a sort-merge join when it is not small.
    """
    online = online_event_ids(tournaments)
    return matches.join(online, matches["eventid"] == online["id"], "left_anti")


def blocked_keys(blocklist: DataFrame, kind: str) -> DataFrame:
    """Distinct blocklist keys of one kind (``result`` or ``event``)."""
    return blocklist.filter(F.col("kind") == kind).select(F.col("key")).distinct()


def apply_blocklist(df: DataFrame, blocklist: DataFrame, key: str = "matchid",
                    kind: str = "result") -> DataFrame:
    """Rows whose ``key`` is not a blocklisted key of ``kind``."""
    keys = blocked_keys(blocklist, kind)
    return df.join(keys, df[key] == keys["key"], "left_anti")


def append_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows followed by a batch, matched by column name; absent columns are NULL."""
    return stored.unionByName(batch, allowMissingColumns=True)


def split_by_grain(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Series rows (map ``all``) and per-map rows of the stored match table."""
    return matches.filter(F.col("map") == "all"), matches.filter(F.col("map") != "all")


def own_team_rows(df: DataFrame, ids, column: str = "id") -> DataFrame:
    """Rows of ``df`` whose team column is one of ``ids`` (drops opponents' rows)."""
    return df.filter(F.col(column).isin(as_id_list(ids)))


def team_perspective(matches: DataFrame, team="1777") -> DataFrame:
    """The team's rows with that team always as side 1.

    Rows where it is side 2 have ids, names and score lines swapped; a row
    with the team on both sides yields two rows.
    """
    team = str(team)
    swap = {"id1": "id2", "id2": "id1", "name1": "name2", "name2": "name1",
            "t1": "t2", "t2": "t1"}
    as_side1 = matches.filter(F.col("id1") == team)
    as_side2 = matches.filter(F.col("id2") == team).select(
        *[F.col(swap.get(c, c)).alias(c) for c in matches.columns])
    return as_side1.unionByName(as_side2)


def team_appearances(results: DataFrame) -> DataFrame:
    """Two rows per listed result, one per side: id, name, timestamp, side, seq."""
    sides = F.array(
        F.struct(F.col("id1").alias("id"), F.col("name1").alias("name"),
                 F.col("timestamp"), F.lit(1).alias("side"), F.col("seq")),
        F.struct(F.col("id2").alias("id"), F.col("name2").alias("name"),
                 F.col("timestamp"), F.lit(2).alias("side"), F.col("seq")))
    return results.select(F.inline(sides))


def sides(matches: DataFrame, *extra: str) -> DataFrame:
    """Two rows per match row: side, id, own line, opponent's line, plus ``extra``."""
    keep = [F.col(c) for c in extra]
    arr = F.array(
        F.struct(F.lit(1).alias("side"), F.col("id1").alias("id"), F.col("t1").alias("line"),
                 F.col("t2").alias("opp_line"), F.col("id2").alias("opp")),
        F.struct(F.lit(2).alias("side"), F.col("id2").alias("id"), F.col("t2").alias("line"),
                 F.col("t1").alias("opp_line"), F.col("id1").alias("opp")))
    return matches.select(*keep, F.inline(arr))


def epoch_ts(c) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


# Reference SQL (DuckDB) for the row-level queries.
APPLY_BLOCKLIST_SQL = """
SELECT * FROM match_results r
WHERE NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.kind = 'result' AND b.key = r.matchid)"""

MATCHES_AFTER_DATE_SQL = "SELECT * FROM match_maps WHERE time > epoch(DATE '2017-01-01')"

MATCHES_BY_TEAMS_SQL = "SELECT * FROM match_maps WHERE id1 = '1777' OR id2 = '1777'"

EXCLUDE_ONLINE_SQL = """
SELECT * FROM match_maps m
WHERE NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.type = 'Online' AND t.id = m.eventid)"""

TEAM_PERSPECTIVE_SQL = """
SELECT * FROM match_maps WHERE id1 = '1777'
UNION ALL
SELECT mid, name2, id2, name1, id1, time, eventid, map, t2, t1, demoid, mapinfo, veto, advstats,
       sid, stats
FROM match_maps WHERE id2 = '1777'"""

TEAM_APPEARANCES_SQL = "SELECT * FROM " + duck.TEAM_APPEARANCES
