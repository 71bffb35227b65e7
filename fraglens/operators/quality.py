"""Data-quality reports: duplicates, malformed score lines and player fields,
orphan event ids, listing versus stored-match reconciliation, stats coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.functions.text import strip, to_int
from fraglens.operators.reshape import player_lines, type_player_lines
from fraglens.operators.rows import distinct_rows, epoch_ts
from fraglens.sources.tables import RESULT_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def duplicate_results_report(results: DataFrame) -> DataFrame:
    """Match ids listed more than once: row count, distinct versions and scores, seq range."""
    version = F.struct(*[F.col(c) for c in RESULT_COLUMNS if c != "seq"])
    return (results.groupBy("matchid")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(version).alias("versions"),
                 F.countDistinct(strip("score")).alias("scores"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .filter(F.col("rows") > 1))


_INT = r"^[+-]?[0-9]+$"


def score_line_anomalies(matches: DataFrame) -> DataFrame:
    """Per played map and side: lines that are malformed, have a bad finish or do not add up.

    Tokens split at their first ':'; every later ct, t and ot value is summed
    and compared with the first value.
    """
    rows = distinct_rows(matches.filter(F.col("map") != "all"), ["mid", "map", "t1", "t2"])
    arr = F.array(F.struct(F.lit(1).alias("side"), F.col("t1").alias("line")),
                  F.struct(F.lit(2).alias("side"), F.col("t2").alias("line")))
    s = rows.select("mid", "map", F.inline(arr))
    toks = F.transform(F.split("line", ";", -1), lambda t: F.struct(
        F.when(F.instr(t, ":") > 0, F.substring_index(t, ":", 1)).alias("k"),
        F.when(F.instr(t, ":") > 0, F.regexp_extract(t, r"(?s)^[^:]*:(.*)$", 1)).alias("v"),
        (F.instr(t, ":") > 0).alias("has")))
    s = s.withColumn("tok", toks)
    malformed = F.exists("tok", lambda x: ~x["has"] | ~x["v"].rlike(_INT))
    bad_finish = ~F.coalesce(F.get("tok", 0)["k"].isin("won", "lost", "tie"), F.lit(False))
    whole = "decimal(38,0)"
    later = F.aggregate(F.slice("tok", F.lit(2), F.greatest(F.size("tok") - 1, F.lit(0))), F.lit(0).cast(whole),
                        lambda acc, x: F.try_add(acc, x["v"].try_cast(whole)).cast(whole))
    # Numbers too large to compare do not count as equal.
    mismatch = ~F.coalesce(F.get("tok", 0)["v"].try_cast(whole) == later, F.lit(False))
    reason = (F.when(malformed, "malformed").when(bad_finish, "bad_finish")
              .when(mismatch, "sum_mismatch"))
    return (s.select("mid", "map", "side", "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def player_line_quarantine(matches: DataFrame) -> DataFrame:
    """Player-line fields that do not parse, one row per field with its raw text."""
    rows = distinct_rows(matches, ["mid", "time", "map", "stats"])
    raw = player_lines(rows)
    typed = type_player_lines(
        raw, *[F.col(c).alias("raw_" + c) for c in ("players", "kd", "adr", "kast", "rating",
                                                  "plus_minus")])
    checks = F.array(
        F.struct(F.lit("players").alias("field"), F.col("nick").isNull().alias("bad"),
                 F.col("raw_players").alias("value")),
        F.struct(F.lit("kd").alias("field"), (F.col("k").isNull() | F.col("d").isNull()).alias("bad"),
                 F.col("raw_kd").alias("value")),
        *[F.struct(F.lit(m).alias("field"), F.col(m).isNull().alias("bad"),
                   F.col("raw_" + m).alias("value"))
          for m in ("adr", "kast", "rating", "plus_minus")])
    return (typed.select("mid", "map", "sid", "pid", F.inline(F.filter(checks, lambda x: x["bad"])))
            .select("mid", "map", "sid", "pid", "field", "value"))


def orphan_event_ids(results: DataFrame, matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Event ids used by results or matches that no stored tournament carries."""
    r = (results.filter(F.col("eventid").isNotNull()).groupBy("eventid")
         .agg(F.count(F.lit(1)).alias("result_rows")))
    m = (matches.filter(F.col("eventid").isNotNull()).groupBy("eventid")
         .agg(F.count(F.lit(1)).alias("match_rows")))
    known = tournaments.select(F.col("id").alias("eventid")).distinct()
    return (r.join(m, "eventid", "full")
            .join(known, "eventid", "left_anti")
            .select("eventid", F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
                    F.coalesce("match_rows", F.lit(0)).alias("match_rows")))


_SCORE = r"^([+-]?[0-9]+) - ([+-]?[0-9]+)$"
_MAPS_WON = r":([+-]?[0-9]+)$"


def results_matches_reconciliation(latest: DataFrame, matches: DataFrame) -> DataFrame:
    """Listed result versus stored series row of the same match: teams, order, time, event, score."""
    series = distinct_rows(matches.filter(F.col("map") == "all"),
                           ["mid", "id1", "id2", "time", "eventid", "t1", "t2"])
    r = latest.select("matchid", F.col("id1").alias("r1"), F.col("id2").alias("r2"),
                      "timestamp", F.col("eventid").alias("r_event"), "score", "extra")
    j = r.join(series, r["matchid"] == series["mid"])
    same_teams = (F.array_sort(F.array_distinct(F.array("r1", "r2")))
                  == F.array_sort(F.array_distinct(F.array("id1", "id2"))))
    same_order = (F.col("r1") == F.col("id1")) & (F.col("r2") == F.col("id2"))
    score = strip("score")
    a = to_int(F.regexp_extract(score, _SCORE, 1))
    b = to_int(F.regexp_extract(score, _SCORE, 2))
    w1 = to_int(F.regexp_extract("t1", _MAPS_WON, 1))
    w2 = to_int(F.regexp_extract("t2", _MAPS_WON, 1))
    applies = (strip("extra").isin("bo3", "bo5") & score.rlike(_SCORE)
               & F.col("t1").rlike(_MAPS_WON) & F.col("t2").rlike(_MAPS_WON))
    swapped = ~F.col("same_order") & F.col("same_teams")
    match = F.when(swapped, (a == w2) & (b == w1)).otherwise((a == w1) & (b == w2))
    return (j.select("matchid", "r_event", "eventid", "timestamp", "time", "t1", "t2",
                     "score", "extra", same_teams.alias("same_teams"),
                     same_order.alias("same_order"))
            .select("matchid", "same_teams", "same_order",
                    (F.col("timestamp") - F.col("time")).alias("time_diff"),
                    F.coalesce(F.col("r_event") == F.col("eventid"), F.lit(False)).alias("same_event"),
                    F.when(applies, match).alias("score_match")))


def stats_coverage_by_month(latest: DataFrame, matches: DataFrame) -> DataFrame:
    """Per listing month: matches listed, stored, with stats, detailed stats and a demo."""
    has_stats = (F.col("map") == "all") & (F.size("stats") > 0)
    per_mid = (matches.groupBy("mid")
               .agg(F.max(F.coalesce(has_stats, F.lit(False))).alias("with_stats"),
                    F.max(F.coalesce(has_stats & F.col("advstats"), F.lit(False))).alias("detailed"),
                    F.max(F.col("demoid").isNotNull()).alias("with_demo")))
    j = latest.select("matchid", "timestamp").join(
        per_mid, latest["matchid"] == per_mid["mid"], "left")
    return (j.select(F.trunc(epoch_ts("timestamp"), "month").alias("month"), "matchid",
                     F.col("mid").isNotNull().alias("stored"), "with_stats", "detailed", "with_demo")
            .groupBy("month")
            .agg(F.countDistinct("matchid").alias("listed"), _count_if(F.col("stored")).alias("stored"),
                 _count_if(F.col("with_stats")).alias("with_stats"),
                 _count_if(F.col("detailed")).alias("detailed"),
                 _count_if(F.col("with_demo")).alias("with_demo")))


# Reference SQL (DuckDB).
DUPLICATE_RESULTS_REPORT_SQL = f"""
SELECT matchid, count(*) AS rows,
       count(DISTINCT (timestamp, name1, id1, name2, id2, score, eventname, eventid, extra)) AS versions,
       count(DISTINCT {duck.strip("score")}) AS scores, min(seq) AS first_seq, max(seq) AS last_seq
FROM match_results GROUP BY matchid HAVING count(*) > 1"""

ORPHAN_EVENT_IDS_SQL = """
WITH r AS (SELECT eventid, count(*) AS n FROM match_results WHERE eventid IS NOT NULL GROUP BY 1),
     m AS (SELECT eventid, count(*) AS n FROM match_maps WHERE eventid IS NOT NULL GROUP BY 1),
     ids AS (SELECT eventid FROM r UNION SELECT eventid FROM m)
SELECT ids.eventid, coalesce(r.n, 0) AS result_rows, coalesce(m.n, 0) AS match_rows
FROM ids LEFT JOIN r USING (eventid) LEFT JOIN m USING (eventid)
WHERE NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.id = ids.eventid)"""

STATS_COVERAGE_BY_MONTH_SQL = f"""
WITH m AS (SELECT mid,
                  bool_or(map = 'all' AND len(stats) > 0) AS with_stats,
                  bool_or(map = 'all' AND len(stats) > 0 AND coalesce(advstats, false)) AS detailed,
                  bool_or(demoid IS NOT NULL) AS with_demo
           FROM match_maps GROUP BY mid)
SELECT CAST(date_trunc('month', to_timestamp(r.timestamp)) AS DATE) AS month,
       count(DISTINCT r.matchid) AS listed, count(m.mid) AS stored,
       count(*) FILTER (WHERE m.with_stats) AS with_stats,
       count(*) FILTER (WHERE m.detailed) AS detailed,
       count(*) FILTER (WHERE m.with_demo) AS with_demo
FROM {duck.LATEST_RESULTS} r LEFT JOIN m ON m.mid = r.matchid GROUP BY 1"""

SCORE_LINE_ANOMALIES_SQL = f"""
WITH r AS (SELECT mid, map, t1, t2 FROM {duck.DISTINCT_MATCHES} WHERE map <> 'all'),
     s AS (SELECT mid, map, 1 AS side, t1 AS line FROM r UNION ALL SELECT mid, map, 2, t2 FROM r),
     k AS (SELECT *, list_transform(string_split(line, ';'), lambda x: {{
                  'has': strpos(x, ':') > 0,
                  'k': split_part(x, ':', 1),
                  'v': CASE WHEN strpos(x, ':') > 0 THEN x[strpos(x, ':') + 1:] END}}) AS tok FROM s)
SELECT mid, map, side, line,
       CASE WHEN len(list_filter(tok, lambda x: NOT x.has OR NOT regexp_full_match(x.v, '[+-]?[0-9]+'))) > 0
            THEN 'malformed'
            WHEN tok[1].k NOT IN ('won', 'lost', 'tie') THEN 'bad_finish'
            WHEN CAST(tok[1].v AS BIGINT) <> coalesce(list_sum(list_transform(tok[2:], lambda x: CAST(x.v AS BIGINT))), 0)
            THEN 'sum_mismatch' END AS reason
FROM k WHERE reason IS NOT NULL"""

PLAYER_LINE_QUARANTINE_SQL = f"""
WITH l AS (SELECT mid, map, x.sid, x.pid, x.players, x.kd, x.adr, x.kast, x.rating, x.plus_minus,
                  string_split(x.players, chr(10))[2] AS nick,
                  {duck.to_int("string_split(x.kd, '-')[1]")} AS k,
                  {duck.to_int("string_split(x.kd, '-')[2]")} AS d,
                  {duck.to_number("x.adr")} AS n_adr, {duck.to_number("replace(x.kast, '%', '')")} AS n_kast,
                  {duck.to_number("x.rating")} AS n_rating, {duck.to_number("x.plus_minus")} AS n_pm
           FROM (SELECT mid, map, unnest(stats) AS x FROM {duck.DISTINCT_MATCHES}))
SELECT mid, map, sid, pid, 'players' AS field, players AS value FROM l WHERE nick IS NULL
UNION ALL SELECT mid, map, sid, pid, 'kd', kd FROM l WHERE k IS NULL OR d IS NULL
UNION ALL SELECT mid, map, sid, pid, 'adr', adr FROM l WHERE n_adr IS NULL
UNION ALL SELECT mid, map, sid, pid, 'kast', kast FROM l WHERE n_kast IS NULL
UNION ALL SELECT mid, map, sid, pid, 'rating', rating FROM l WHERE n_rating IS NULL
UNION ALL SELECT mid, map, sid, pid, 'plus_minus', plus_minus FROM l WHERE n_pm IS NULL"""

RESULTS_MATCHES_RECONCILIATION_SQL = f"""
WITH j AS (SELECT r.matchid, r.id1 AS r1, r.id2 AS r2, r.timestamp, r.eventid AS re, r.score, r.extra,
                  m.id1, m.id2, m.time, m.eventid, m.t1, m.t2
           FROM {duck.LATEST_RESULTS} r JOIN {duck.DISTINCT_MATCHES} m ON m.mid = r.matchid AND m.map = 'all'),
     f AS (SELECT *, list_sort(list_distinct([r1, r2])) = list_sort(list_distinct([id1, id2])) AS same_teams,
                  r1 = id1 AND r2 = id2 AS same_order, {duck.strip("score")} AS s FROM j)
SELECT matchid, same_teams, same_order, timestamp - time AS time_diff,
       coalesce(re = eventid, false) AS same_event,
       CASE WHEN {duck.strip("extra")} IN ('bo3', 'bo5')
                 AND regexp_full_match(s, '[+-]?[0-9]+ - [+-]?[0-9]+')
                 AND regexp_matches(t1, ':[+-]?[0-9]+$') AND regexp_matches(t2, ':[+-]?[0-9]+$')
            THEN CASE WHEN NOT same_order AND same_teams
                      THEN CAST(split_part(s, ' - ', 1) AS INT) = CAST(regexp_extract(t2, ':([+-]?[0-9]+)$', 1) AS INT)
                       AND CAST(split_part(s, ' - ', 2) AS INT) = CAST(regexp_extract(t1, ':([+-]?[0-9]+)$', 1) AS INT)
                      ELSE CAST(split_part(s, ' - ', 1) AS INT) = CAST(regexp_extract(t1, ':([+-]?[0-9]+)$', 1) AS INT)
                       AND CAST(split_part(s, ' - ', 2) AS INT) = CAST(regexp_extract(t2, ':([+-]?[0-9]+)$', 1) AS INT)
                 END END AS score_match
FROM f"""
