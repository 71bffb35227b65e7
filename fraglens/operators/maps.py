"""Map-level analyses: side balance, overtime, vetoes and the map pool over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.functions.score import decode_line, first_key, has_key
from fraglens.functions.text import strip
from fraglens.operators.rows import distinct_rows, epoch_ts


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def map_side_balance(matches: DataFrame) -> DataFrame:
    """Per map: rounds won on CT versus T over both sides of every played map."""
    rows = distinct_rows(matches.filter(F.col("map") != "all"), ["mid", "map", "t1", "t2"])
    per_row = rows.select("mid", "map", "t1", "t2",
                          decode_line("t1").alias("a"), decode_line("t2").alias("b"))
    ct = F.coalesce(F.col("a.ct"), F.lit(0)) + F.coalesce(F.col("b.ct"), F.lit(0))
    t = F.coalesce(F.col("a.t"), F.lit(0)) + F.coalesce(F.col("b.t"), F.lit(0))
    out = (per_row.groupBy("map")
           .agg(F.countDistinct("mid", "map", "t1", "t2").alias("maps"),
                F.sum(ct.cast("bigint")).alias("ct_rounds"),
                F.sum(t.cast("bigint")).alias("t_rounds")))
    total = F.col("ct_rounds") + F.col("t_rounds")
    return out.withColumn("ct_share", F.when(total != 0, F.col("ct_rounds") / total))


def overtime_rate_by_map(matches: DataFrame) -> DataFrame:
    """Per map: share of distinct played maps whose side-1 line has an ``ot`` token."""
    rows = distinct_rows(matches.filter(F.col("map") != "all"), ["map", "t1"])
    ot = has_key("t1", "ot")
    return (rows.groupBy("map")
            .agg(F.count(F.lit(1)).alias("maps"), _count_if(ot).alias("overtime"))
            .withColumn("share", F.col("overtime") / F.col("maps")))


# '<n>. <team> removed|picked <map>' and '<n>. <map> was left over'.
_PICK_BAN = r"^[0-9]+\. (.+) (removed|picked) ([^ ]+)$"
_LEFT_OVER = r"^[0-9]+\. (.+) was left over$"


def map_pick_ban_rates(matches: DataFrame) -> DataFrame:
    """Per map: removals, picks and leftovers over all vetoes, team names with spaces read whole."""
    series = distinct_rows(matches.filter((F.col("map") == "all") & F.col("veto").isNotNull()),
                           ["veto"])
    vetoes = series.agg(F.count(F.lit(1))).scalar()
    lines = (series.select(F.explode(F.split(F.col("veto"), "\n", -1)).alias("raw"))
             .select(strip("raw").alias("line")))
    pb = F.regexp_extract("line", _PICK_BAN, 2)
    step = lines.select(
        F.when(F.col("line").rlike(_PICK_BAN), F.regexp_extract("line", _PICK_BAN, 3))
        .when(F.col("line").rlike(_LEFT_OVER), F.regexp_extract("line", _LEFT_OVER, 1))
        .alias("map"),
        F.when(F.col("line").rlike(_PICK_BAN), pb)
        .when(F.col("line").rlike(_LEFT_OVER), F.lit("left")).alias("action"))
    counts = (step.filter(F.col("map").isNotNull())
              .groupBy("map")
              .agg(_count_if(F.col("action") == "removed").alias("removed"),
                   _count_if(F.col("action") == "picked").alias("picked"),
                   _count_if(F.col("action") == "left").alias("left")))
    return counts.select(
        "map", vetoes.alias("vetoes"), "removed", "picked", "left",
        (F.col("removed") / vetoes).alias("removed_share"),
        (F.col("picked") / vetoes).alias("picked_share"),
        (F.col("left") / vetoes).alias("left_share"))


def map_pool_by_quarter(matches: DataFrame) -> DataFrame:
    """Maps played per calendar quarter and their share of that quarter."""
    rows = distinct_rows(matches.filter(F.col("map") != "all"), ["map", "time"])
    per = (rows.select(F.to_date(F.date_trunc("quarter", epoch_ts("time"))).alias("quarter"), "map")
           .groupBy("quarter", "map").agg(F.count(F.lit(1)).alias("maps")))
    # The window spans the few map rows of one quarter after aggregation.
    return per.withColumn("share", F.col("maps") / F.sum("maps").over(Window.partitionBy("quarter")))


def map_pick_conversion(matches: DataFrame) -> DataFrame:
    """Per team and map: maps it picked in the veto and how many it won, against maps
    its opponent picked and how many it won there.

    The picker of a played map is read from the series' veto text: the line
    ``<n>. <team> picked <map>`` for that map, whose team name is matched
    exactly against the two sides' names (names with spaces included).
    """
    rows = distinct_rows(matches.filter((F.col("map") != "all") & F.col("veto").isNotNull()),
                         ["map", "veto", "name1", "name2", "id1", "id2", "t1", "t2"])
    suffix = F.concat(F.lit(" picked "), F.col("map"))
    picks = F.filter(F.transform(F.split("veto", "\n", -1), lambda x: strip(x)),
                     lambda x: x.rlike(r"^[0-9]+\. ") & x.endswith(suffix))
    line = F.get(picks, F.size(picks) - 1)
    body = F.regexp_replace(line, r"^[0-9]+\. ", "")
    picker = F.left(body, F.length(body) - F.length(suffix))
    sides_ = F.array(
        F.struct(F.col("id1").alias("id"), (first_key("t1") == "won").alias("won"),
                 (F.col("picker") == F.col("name1")).alias("own"),
                 (F.col("picker") == F.col("name2")).alias("opp")),
        F.struct(F.col("id2").alias("id"), (first_key("t2") == "won").alias("won"),
                 (F.col("picker") == F.col("name2")).alias("own"),
                 (F.col("picker") == F.col("name1")).alias("opp")))
    per = (rows.withColumn("picker", picker).filter(F.col("picker").isNotNull())
           .select("map", F.inline(sides_))
           .groupBy("id", "map")
           .agg(_count_if(F.col("own")).alias("own_picks"),
                _count_if(F.col("own") & F.col("won")).alias("own_pick_wins"),
                _count_if(F.col("opp")).alias("opp_picks"),
                _count_if(F.col("opp") & F.col("won")).alias("opp_pick_wins"))
           .filter((F.col("own_picks") + F.col("opp_picks")) > 0))
    return per.select("id", "map", "own_picks", "own_pick_wins",
                      F.when(F.col("own_picks") > 0, F.col("own_pick_wins") / F.col("own_picks"))
                      .alias("own_pick_win_rate"),
                      "opp_picks", "opp_pick_wins",
                      F.when(F.col("opp_picks") > 0, F.col("opp_pick_wins") / F.col("opp_picks"))
                      .alias("opp_pick_win_rate"))


# Reference SQL (DuckDB).
OVERTIME_RATE_BY_MAP_SQL = f"""
SELECT map, count(*) AS maps,
       count(*) FILTER (WHERE len(list_filter({duck.line_tokens("t1")}, lambda x: x.k = 'ot')) > 0) AS overtime,
       count(*) FILTER (WHERE len(list_filter({duck.line_tokens("t1")}, lambda x: x.k = 'ot')) > 0) / count(*)
         AS share
FROM {duck.DISTINCT_MATCHES} WHERE map <> 'all' GROUP BY map"""

MAP_POOL_BY_QUARTER_SQL = f"""
WITH q AS (SELECT CAST(date_trunc('quarter', to_timestamp(time)) AS DATE) AS quarter, map,
                  count(*) AS maps
           FROM {duck.DISTINCT_MATCHES} WHERE map <> 'all' GROUP BY 1, 2)
SELECT quarter, map, maps, maps / sum(maps) OVER (PARTITION BY quarter) AS share FROM q"""

MAP_SIDE_BALANCE_SQL = f"""
WITH t AS (SELECT * FROM {duck.TEAM_MAP_RESULTS} WHERE map <> 'all'),
     r AS (SELECT DISTINCT mid, map, t1, t2 FROM {duck.DISTINCT_MATCHES} WHERE map <> 'all'),
     s AS (SELECT map, coalesce(sum(ct), 0) AS ct_rounds, coalesce(sum(t), 0) AS t_rounds
           FROM t GROUP BY map)
SELECT s.map, (SELECT count(*) FROM r WHERE r.map = s.map) AS maps, ct_rounds, t_rounds,
       CASE WHEN ct_rounds + t_rounds <> 0 THEN ct_rounds / (ct_rounds + t_rounds) END AS ct_share
FROM s"""

MAP_PICK_BAN_RATES_SQL = f"""
WITH v AS (SELECT veto FROM {duck.DISTINCT_MATCHES} WHERE map = 'all' AND veto IS NOT NULL),
     l AS (SELECT {duck.strip("unnest(string_split(veto, chr(10)))")} AS line FROM v),
     s AS (SELECT CASE WHEN regexp_full_match(line, '[0-9]+\\. (.+) (removed|picked) ([^ ]+)')
                       THEN regexp_extract(line, '^[0-9]+\\. (.+) (removed|picked) ([^ ]+)$', 3)
                       WHEN regexp_full_match(line, '[0-9]+\\. (.+) was left over')
                       THEN regexp_extract(line, '^[0-9]+\\. (.+) was left over$', 1) END AS map,
                  CASE WHEN regexp_full_match(line, '[0-9]+\\. (.+) (removed|picked) ([^ ]+)')
                       THEN regexp_extract(line, '^[0-9]+\\. (.+) (removed|picked) ([^ ]+)$', 2)
                       WHEN regexp_full_match(line, '[0-9]+\\. (.+) was left over') THEN 'left' END
                    AS action
           FROM l)
SELECT map, (SELECT count(*) FROM v) AS vetoes,
       count(*) FILTER (WHERE action = 'removed') AS removed,
       count(*) FILTER (WHERE action = 'picked') AS picked,
       count(*) FILTER (WHERE action = 'left') AS left,
       count(*) FILTER (WHERE action = 'removed') / (SELECT count(*) FROM v) AS removed_share,
       count(*) FILTER (WHERE action = 'picked') / (SELECT count(*) FROM v) AS picked_share,
       count(*) FILTER (WHERE action = 'left') / (SELECT count(*) FROM v) AS left_share
FROM s WHERE map IS NOT NULL GROUP BY map"""

MAP_PICK_CONVERSION_SQL = f"""
WITH r AS (SELECT * FROM {duck.DISTINCT_MATCHES} WHERE map <> 'all' AND veto IS NOT NULL),
     p AS (SELECT *, list_filter(list_transform(string_split(veto, chr(10)), lambda x: {duck.strip("x")}),
                                 lambda x: regexp_matches(x, '^[0-9]+\\. ') AND suffix(x, ' picked ' || map))[-1]
                       AS line FROM r),
     q AS (SELECT *, regexp_replace(line, '^[0-9]+\\. ', '') AS body FROM p WHERE line IS NOT NULL),
     k AS (SELECT *, left(body, length(body) - length(' picked ' || map)) AS picker FROM q),
     s AS (SELECT id1 AS id, map, {duck.first_key("t1")} = 'won' AS won, picker = name1 AS own,
                  picker = name2 AS opp FROM k
           UNION ALL SELECT id2, map, {duck.first_key("t2")} = 'won', picker = name2, picker = name1 FROM k),
     g AS (SELECT id, map, count(*) FILTER (WHERE own) AS own_picks,
                  count(*) FILTER (WHERE own AND won) AS own_pick_wins,
                  count(*) FILTER (WHERE opp) AS opp_picks, count(*) FILTER (WHERE opp AND won) AS opp_pick_wins
           FROM s GROUP BY id, map)
SELECT id, map, own_picks, own_pick_wins,
       CASE WHEN own_picks > 0 THEN own_pick_wins / own_picks END AS own_pick_win_rate,
       opp_picks, opp_pick_wins, CASE WHEN opp_picks > 0 THEN opp_pick_wins / opp_picks END AS opp_pick_win_rate
FROM g WHERE own_picks + opp_picks > 0"""
