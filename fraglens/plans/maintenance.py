"""Keeping stored tables current: last-arrival views, gaps to fetch, merge checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.operators.rows import blocked_keys, latest_by_key
from fraglens.sources.tables import RESULT_COLUMNS

DEFAULT_BASE_URL = "https://www.esports-archive.invalid"


def latest_results(results: DataFrame) -> DataFrame:
    """Stored results reduced to the last-arriving row (largest seq) per match id."""
    return latest_by_key(results.select(*RESULT_COLUMNS), "matchid")


def latest_tournaments(tournaments: DataFrame) -> DataFrame:
    """Stored tournaments reduced to the last-arriving row per id."""
    return latest_by_key(tournaments, "id")


def missing_matches(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Listed match ids with no stored match rows, with how often each is listed."""
    stored = matches.select(F.col("mid")).distinct()
    listed = results.groupBy("matchid").agg(F.count(F.lit(1)).alias("listed"))
    return listed.join(stored, listed["matchid"] == stored["mid"], "left_anti")


def count_new_rows(feed: DataFrame, results: DataFrame) -> DataFrame:
    """Per feed batch: rows, rows whose match id is not stored, and their distinct ids."""
    stored = results.select(F.col("matchid").alias("_stored")).distinct()
    marked = feed.join(stored, feed["matchid"] == stored["_stored"], "left")
    is_new = F.col("_stored").isNull()
    return (marked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(is_new, F.lit(1))).alias("new_rows"),
                 F.countDistinct(F.when(is_new, F.col("matchid"))).alias("new_keys")))


def refresh_window(results: DataFrame, tournaments: DataFrame,
                   run_date="2019-07-12") -> DataFrame:
    """Window the next crawls must cover: newest stored day through the day after ``run_date``."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    end = F.lit(run_date + dt.timedelta(days=1))

    def one(df: DataFrame, kind: str) -> DataFrame:
        return (df.agg(F.max("timestamp").alias("newest"))
                .select(F.lit(kind).alias("kind"), "newest",
                        F.to_date(F.timestamp_seconds("newest")).alias("start_date"),
                        end.alias("end_date")))

    return one(results, "results").unionByName(one(tournaments, "events"))


def new_crawl_addresses(results: DataFrame, tournaments: DataFrame, run_date="2019-07-12",
                        base: str = DEFAULT_BASE_URL) -> DataFrame:
    """First page address of the next results and event crawls, over their refresh windows."""
    path = F.when(F.col("kind") == "results", "/results").otherwise("/events/archive")
    return refresh_window(results, tournaments, run_date).select(
        "kind", "start_date", "end_date",
        F.concat(F.lit(base), path, F.lit("?&startDate="), F.date_format("start_date", "yyyy-MM-dd"),
                 F.lit("&endDate="), F.date_format("end_date", "yyyy-MM-dd")).alias("url"))


def recrawl_windows(results: DataFrame, matches: DataFrame, feed: DataFrame, blocklist: DataFrame,
                    base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Date windows to crawl again, because matches known from match pages or the feed were never listed.

    Only days before the newest listed result count; the ordinary refresh
    covers later ones. Blocked matches are no gaps.
    """
    day = F.to_date(F.timestamp_seconds("time"))
    seen = matches.select("mid", "time").unionByName(feed.select(F.col("matchid").alias("mid"), F.col("timestamp").alias("time")))
    gaps = (seen.filter("mid IS NOT NULL").groupBy("mid").agg(F.min("time").alias("time"))
            .join(results.select(F.col("matchid").alias("mid")), "mid", "left_anti")
            .join(blocked_keys(blocklist, "result").toDF("mid"), "mid", "left_anti"))
    newest = results.agg(F.to_date(F.timestamp_seconds(F.max("timestamp")))).scalar()
    days = gaps.select(day.alias("day")).filter(F.col("day") < newest).groupBy("day").agg(F.count("*").alias("matches"))
    # One row per calendar day, however many matches there are, so a single ordered pass is small.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return (days.withColumn("run", run).groupBy("run")
            .agg(F.min("day").alias("start_date"), F.date_add(F.max("day"), 1).alias("end_date"),
                 F.sum("matches").alias("matches"))
            .select("start_date", "end_date", "matches",
                    F.concat(F.lit(f"{base}/results?&startDate="), F.date_format("start_date", "yyyy-MM-dd"),
                             F.lit("&endDate="), F.date_format("end_date", "yyyy-MM-dd")).alias("url")))


def demo_worklist(matches: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Replay download address for every distinct (demo, match) of stored series rows."""
    return (matches.filter((F.col("map") == "all") & F.col("demoid").isNotNull())
            .select("demoid", "mid").distinct()
            .withColumn("url", F.concat(F.lit(base + "/download/demo/"), F.col("demoid"))))


def results_as_of(results: DataFrame, feed: DataFrame, as_of="2019-07-05 00:00:00") -> DataFrame:
    """Merged results as they stood at ``as_of``: stored rows plus feed rows arrived by then."""
    arrived = feed.filter(F.col("arrived_at") <= F.to_timestamp(F.lit(as_of)))
    candidates = results.select(*RESULT_COLUMNS).unionByName(arrived.select(*RESULT_COLUMNS))
    return latest_by_key(candidates, "matchid")


# Reference SQL (DuckDB).
LATEST_RESULTS_SQL = "SELECT * FROM " + duck.LATEST_RESULTS
LATEST_TOURNAMENTS_SQL = "SELECT * FROM " + duck.LATEST_TOURNAMENTS

MISSING_MATCHES_SQL = """
SELECT matchid, count(*) AS listed FROM match_results r
WHERE NOT EXISTS (SELECT 1 FROM match_maps m WHERE m.mid = r.matchid)
GROUP BY matchid"""

COUNT_NEW_ROWS_SQL = """
WITH f AS (SELECT batch_id, matchid,
                  NOT EXISTS (SELECT 1 FROM match_results r WHERE r.matchid = f.matchid) AS is_new
           FROM result_feed f)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE is_new) AS new_rows,
       count(DISTINCT matchid) FILTER (WHERE is_new) AS new_keys
FROM f GROUP BY batch_id"""

REFRESH_WINDOW_SQL = """
SELECT 'results' AS kind, max(timestamp) AS newest, CAST(to_timestamp(max(timestamp)) AS DATE) AS start_date,
       DATE '2019-07-13' AS end_date FROM match_results
UNION ALL
SELECT 'events', max(timestamp), CAST(to_timestamp(max(timestamp)) AS DATE), DATE '2019-07-13'
FROM tournaments"""

RECRAWL_WINDOWS_SQL = """
WITH g AS (SELECT mid, min(time) AS time FROM (SELECT mid, time FROM match_maps
                                               UNION ALL SELECT matchid, timestamp FROM result_feed) s
           WHERE mid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM match_results r WHERE r.matchid = s.mid)
             AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.kind = 'result' AND b.key = s.mid)
           GROUP BY mid),
     d AS (SELECT CAST(to_timestamp(time) AS DATE) AS day, count(*) AS n FROM g GROUP BY 1),
     w AS (SELECT day, n, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run FROM d
           WHERE day < (SELECT CAST(to_timestamp(max(timestamp)) AS DATE) FROM match_results))
SELECT min(day) AS start_date, max(day) + 1 AS end_date, sum(n) AS matches,
       'https://www.esports-archive.invalid/results?&startDate=' || strftime(min(day), '%Y-%m-%d')
       || '&endDate=' || strftime(max(day) + 1, '%Y-%m-%d') AS url
FROM w GROUP BY run"""

DEMO_WORKLIST_SQL = """
SELECT DISTINCT demoid, mid, 'https://www.esports-archive.invalid/download/demo/' || demoid AS url
FROM match_maps WHERE map = 'all' AND demoid IS NOT NULL"""

RESULTS_AS_OF_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY matchid ORDER BY seq DESC) AS rn FROM (
    SELECT matchid, timestamp, name1, id1, name2, id2, score, eventname, eventid, extra, seq
    FROM match_results
    UNION ALL
    SELECT matchid, timestamp, name1, id1, name2, id2, score, eventname, eventid, extra, seq
    FROM result_feed WHERE arrived_at <= TIMESTAMPTZ '2019-07-05 00:00:00+00'))
WHERE rn = 1"""

ATTACH_TEAM_NAMES_SQL = f"""
SELECT r.matchid, r.id1, d1.name AS team1, r.id2, d2.name AS team2
FROM {duck.LATEST_RESULTS} r
LEFT JOIN {duck.TEAM_DIMENSION} d1 ON d1.id = r.id1
LEFT JOIN {duck.TEAM_DIMENSION} d2 ON d2.id = r.id2"""
