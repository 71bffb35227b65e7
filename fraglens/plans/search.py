"""Searching stored results and tournaments by the filters a results site offers.

Date, team and event filters are column predicates on the searched table and
reach the Parquet scan. Filters that look at match rows (map, player, demo,
stats) or at tournaments (LAN or online) are semi or anti joins against a
distinct key list, never a join that could multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import duck
from fraglens.operators.rows import midnight_epoch


def _date_bounds(col: str, start_date, end_date):
    """Inclusive UTC calendar-date bounds as epoch-second predicates."""
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col(col) >= F.lit(midnight_epoch(start_date)))
    if end_date is not None:
        end = dt.date.fromisoformat(end_date) if isinstance(end_date, str) else end_date
        cond = cond & (F.col(col) < F.lit(midnight_epoch(end + dt.timedelta(days=1))))
    return cond


def _semi(df: DataFrame, key: str, ids: DataFrame, keep: bool = True) -> DataFrame:
    ids = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
    return df.join(ids, df[key] == ids["_id"], "left_semi" if keep else "left_anti")


def _played(matches: DataFrame, index: DataFrame | None, kind: str, key: str | None = None) -> DataFrame:
    """(mid, eventid) of the matches of a team, player, map or demo (any demo without a ``key``).

    With an index only its entries are read; without it, the match rows.
    """
    if index is not None:
        found = index.filter(F.col("kind") == kind)
        return (found if key is None else found.filter(F.col("key") == key)).select("mid", "eventid")
    wanted = {"team": (F.col("id1") == key) | (F.col("id2") == key), "map": F.col("map") == key,
              "player": F.exists("stats", lambda s: s["pid"] == key), "demo": F.col("demoid").isNotNull()}
    return matches.filter(wanted[kind]).select("mid", "eventid")


def search_results(results: DataFrame, matches: DataFrame, latest_tournaments: DataFrame,
                   start_date=None, end_date=None, match_type=None, map=None, event=None,
                   team=None, player=None, demo=None, stats=None, index: DataFrame | None = None) -> DataFrame:
    """Stored result rows meeting every filter that is set, looked up in ``index`` where it helps."""
    out = results.filter(_date_bounds("timestamp", start_date, end_date))
    if team is not None:
        out = out.filter((F.col("id1") == str(team)) | (F.col("id2") == str(team)))
    if event is not None:
        out = out.filter(F.col("eventid") == str(event))
    if match_type is not None:
        wanted = (F.col("type") == "Online") if match_type == "Online" else (F.col("type") != "Online")
        out = _semi(out, "eventid", latest_tournaments.filter(wanted).select("id"))
    if map is not None:
        out = _semi(out, "matchid", _played(matches, index, "map", map).select("mid"))
    if player is not None:
        out = _semi(out, "matchid", _played(matches, index, "player", str(player)).select("mid"))
    if demo is not None:
        out = _semi(out, "matchid", _played(matches, index, "demo").select("mid"), demo)
    if stats is not None:
        out = _semi(out, "matchid", matches.filter(F.size("stats") > 0).select("mid"), stats)
    return out


def search_tournaments(latest_tournaments: DataFrame, matches: DataFrame, start_date=None,
                       end_date=None, type=None, prize_min=None, prize_max=None, team=None,
                       player=None, index: DataFrame | None = None) -> DataFrame:
    """Latest tournament rows meeting every filter that is set; an unknown prize (-1)
    fails any prize bound."""
    out = latest_tournaments.filter(_date_bounds("timestamp", start_date, end_date))
    if type is not None:
        out = out.filter(F.col("type") == type)
    if prize_min is not None or prize_max is not None:
        out = out.filter(F.col("prize") >= 0)
    if prize_min is not None:
        out = out.filter(F.col("prize") >= prize_min)
    if prize_max is not None:
        out = out.filter(F.col("prize") <= prize_max)
    if team is not None:
        out = _semi(out, "id", _played(matches, index, "team", str(team)).select("eventid"))
    if player is not None:
        out = _semi(out, "id", _played(matches, index, "player", str(player)).select("eventid"))
    return out


# Reference SQL (DuckDB) for the usual test filters.
SEARCH_RESULTS_SQL = f"""
SELECT * FROM match_results r
WHERE timestamp >= epoch(DATE '2018-01-01') AND timestamp < epoch(DATE '2019-01-01')
  AND (id1 = '1777' OR id2 = '1777')
  AND EXISTS (SELECT 1 FROM {duck.LATEST_TOURNAMENTS} t WHERE t.id = r.eventid AND t.type <> 'Online')"""

SEARCH_TOURNAMENTS_SQL = f"""
SELECT * FROM {duck.LATEST_TOURNAMENTS}
WHERE timestamp >= epoch(DATE '2017-01-01') AND timestamp < epoch(DATE '2019-01-01')
  AND prize >= 0 AND prize >= 10000"""
