"""DuckDB expression fragments used to write the reference SQL of the jobs.

They mirror the Spark expressions in this package (white-space strip, strict
integer and finite-number parsing, score-line tokens) so that reference
queries state the same rules in plain SQL.
"""

from __future__ import annotations


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def to_int(e: str) -> str:
    s = strip(e)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def to_long(e: str) -> str:
    s = strip(e)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def to_number(e: str) -> str:
    s = strip(e)
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    v = f"TRY_CAST({s} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') AND isfinite({v}) "
            f"THEN {v} END)")


def first_key(line: str) -> str:
    return f"(CASE WHEN {line} <> '' THEN string_split(string_split({line}, ';')[1], ':')[1] END)"


def line_tokens(line: str) -> str:
    return (f"list_transform(string_split({line}, ';'), "
            f"lambda x: {{'k': string_split(x, ':')[1], 'v': string_split(x, ':')[2]}})")


def ts(e: str) -> str:
    return f"to_timestamp({e})"


DISTINCT_MATCHES = "(SELECT DISTINCT * FROM match_maps)"

LATEST_RESULTS = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
                  "(PARTITION BY matchid ORDER BY seq DESC) AS rn FROM match_results) WHERE rn = 1)")
LATEST_TOURNAMENTS = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
                      "(PARTITION BY id ORDER BY seq DESC) AS rn FROM tournaments) WHERE rn = 1)")

PLAYER_STATS = f"""(
  SELECT l.sid, l.tid, l.pid, mid, to_timestamp(time) AS time, map,
         string_split(l.players, chr(10))[1] AS name,
         string_split(l.players, chr(10))[2] AS nick,
         {to_int("string_split(l.kd, '-')[1]")} AS k,
         {to_int("string_split(l.kd, '-')[2]")} AS d,
         {to_number("l.adr")} AS adr,
         {to_number("l.plus_minus")} AS plus_minus,
         {to_number("l.rating")} AS rating,
         {to_number("replace(l.kast, '%', '')")} AS kast
  FROM (SELECT mid, time, map, unnest(stats) AS l FROM {DISTINCT_MATCHES}))"""

TEAM_MAP_RESULTS = f"""(
  WITH s AS (SELECT mid, 1 AS side, id1 AS id, map, t1 AS line FROM {DISTINCT_MATCHES}
             UNION ALL SELECT mid, 2, id2, map, t2 FROM {DISTINCT_MATCHES}),
       t AS (SELECT *, {line_tokens("line")} AS kv FROM s)
  SELECT mid, side, id, map,
         CASE WHEN line <> '' THEN kv[1].k END AS result,
         {to_int("kv[1].v")} AS score,
         CASE WHEN len(kv) > 1 THEN CASE WHEN kv[2].k IN ('ct', 't') THEN kv[2].k ELSE '?' END END AS start,
         CASE WHEN len(kv) > 1 THEN {to_int("list_filter(kv[2:], lambda x: x.k = 'ct')[-1].v")} END AS ct,
         CASE WHEN len(kv) > 1 THEN {to_int("list_filter(kv[2:], lambda x: x.k = 't')[-1].v")} END AS t,
         CASE WHEN len(kv) > 1 THEN {to_int("list_filter(kv[2:], lambda x: x.k = 'ot')[-1].v")} END AS ot
  FROM t)"""

VETO_STEPS = f"""(
  WITH l AS (SELECT mid, unnest(string_split(veto, chr(10))) AS line,
                    generate_subscripts(string_split(veto, chr(10)), 1) AS line_no
             FROM (SELECT mid, veto FROM {DISTINCT_MATCHES}
                   WHERE map = 'all' AND veto IS NOT NULL)),
       t AS (SELECT mid, line_no, string_split(line, ' ') AS tok FROM l)
  SELECT mid, line_no, {to_number("tok[1]")} AS pos, tok[2] AS team, tok[3] AS action, tok[4] AS map
  FROM t WHERE len(tok) < 5)"""

TEAM_APPEARANCES = """(
  SELECT id1 AS id, name1 AS name, timestamp, 1 AS side, seq FROM match_results
  UNION ALL SELECT id2, name2, timestamp, 2, seq FROM match_results)"""

TEAM_DIMENSION = f"""(
  SELECT id, arg_min(name, side * 1e15 + seq) AS name, to_timestamp(min(timestamp)) AS first_seen,
         to_timestamp(max(timestamp)) AS last_seen
  FROM {TEAM_APPEARANCES} GROUP BY id)"""
