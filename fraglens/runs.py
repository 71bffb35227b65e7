"""Named jobs over the stored tables under one base path.

Every function here takes ``(spark, base)`` — a session and the folder
holding the tables — loads what it needs lazily and returns the job's result
as a DataFrame. Parameters default to the values the reports are usually run
with and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators import aggregates, maps, players, quality, rankings, reshape, rows, teams
from fraglens.plans import maintenance, scouting
from fraglens.session import prepare
from fraglens.sources.tables import MATCH_COLUMNS, RESULT_COLUMNS, Tables


def _t(spark: SparkSession, base: str, store: str | None = None) -> Tables:
    # Day, month and quarter boundaries are UTC whatever session is passed in.
    prepare(spark)
    return Tables(spark, base, store)


# --- flat match tables ---------------------------------------------------------
#
# Jobs that take ``store`` read matches from the flat tables there, once they are published, as
# long as no newer matches are stored.

def flat_match_tables(spark, base, store=None) -> DataFrame:
    """Publish the distinct match rows and their player lines as two flat tables; returns the first."""
    from fraglens.plans import derived
    from fraglens.session import work_dir
    tables = derived.build(_t(spark, base, store), store or work_dir(spark, "flat"), ["match_rows", "match_player_lines"])
    return tables["match_rows"]


def _has_flat(t: Tables) -> bool:
    return t.is_newer("match_rows", "match_maps")


def _match_rows(spark, base, store=None) -> DataFrame:
    """Matches for jobs that need no player lines."""
    t = _t(spark, base, store)
    return t.match_rows if _has_flat(t) else t.match_maps


# --- reshaping -------------------------------------------------------------

def player_stats(spark, base, store=None) -> DataFrame:
    from fraglens.operators.flat import PLAYER_COLUMNS
    t = _t(spark, base, store)
    return t.match_player_lines.select(*PLAYER_COLUMNS) if _has_flat(t) else reshape.player_stats(t.match_maps)


def team_map_results(spark, base, store=None) -> DataFrame:
    return reshape.team_map_results(_match_rows(spark, base, store))


def veto_steps(spark, base, store=None) -> DataFrame:
    return reshape.veto_steps(_match_rows(spark, base, store))


def team_appearances(spark, base) -> DataFrame:
    return rows.team_appearances(_t(spark, base).match_results)


def team_perspective(spark, base, team="1777") -> DataFrame:
    """One team's match rows with that team always as side 1."""
    return rows.team_perspective(_t(spark, base).match_maps, team).select(*MATCH_COLUMNS)


# --- aggregates and rankings -------------------------------------------------

def veto_summary(spark, base, store=None) -> DataFrame:
    return aggregates.veto_summary(veto_steps(spark, base, store))


def result_counts(spark, base, store=None) -> DataFrame:
    return aggregates.result_counts(team_map_results(spark, base, store))


def win_rates(spark, base, store=None) -> DataFrame:
    return aggregates.win_rates(result_counts(spark, base, store))


def player_profiles(spark, base, store=None) -> DataFrame:
    return aggregates.player_profiles(player_stats(spark, base, store))


def team_map_profile(spark, base, team="1777") -> DataFrame:
    """Measure distributions of one team's players on each individual map."""
    m = rows.distinct_rows(_t(spark, base).match_maps.filter(F.col("map") != "all"))
    persp = rows.team_perspective(m, team)
    stats = reshape.player_stats(persp, distinct=False).filter(F.col("tid") == str(team))
    return aggregates.describe(reshape.unpivot_measures(stats, ["map"]), ["map", "measure"])


def veto_ranking(spark, base, store=None) -> DataFrame:
    return rankings.veto_ranking(veto_summary(spark, base, store))


def best_maps(spark, base, store=None) -> DataFrame:
    return rankings.best_maps(win_rates(spark, base, store))


def team_dimension(spark, base) -> DataFrame:
    return aggregates.team_dimension(team_appearances(spark, base))


def find_team(spark, base, pattern="vik") -> DataFrame:
    """Teams whose first-listed name matches a Java regex anywhere, ignoring case."""
    return aggregates.find_team(team_dimension(spark, base), pattern)


def team_name_history(spark, base) -> DataFrame:
    return aggregates.team_name_history(team_appearances(spark, base))


def top_players_by_map(spark, base, k=10, min_maps=5, store=None) -> DataFrame:
    """Per map, the k best mean ratings among players with at least min_maps maps."""
    return rankings.top_players_by_map(player_stats(spark, base, store), k, min_maps)


# --- filters -------------------------------------------------------------------

def matches_after_date(spark, base, date="2017-01-01") -> DataFrame:
    """Match rows played strictly after midnight UTC of date (YYYY-MM-DD)."""
    return rows.matches_after_date(_t(spark, base).match_maps, date)


def matches_by_teams(spark, base, ids=("1777",)) -> DataFrame:
    """Match rows in which any of the given team ids played."""
    return rows.matches_by_teams(_t(spark, base).match_maps, ids)


def exclude_online(spark, base) -> DataFrame:
    t = _t(spark, base)
    return rows.exclude_online(t.match_maps, t.tournaments)


def apply_blocklist(spark, base) -> DataFrame:
    t = _t(spark, base)
    return rows.apply_blocklist(t.match_results, t.blocklist).select(*RESULT_COLUMNS)


# --- maintenance -----------------------------------------------------------------

def latest_results(spark, base) -> DataFrame:
    return maintenance.latest_results(_t(spark, base).match_results)


def latest_tournaments(spark, base) -> DataFrame:
    return maintenance.latest_tournaments(_t(spark, base).tournaments)


def missing_matches(spark, base) -> DataFrame:
    t = _t(spark, base)
    return maintenance.missing_matches(t.match_results, t.match_maps)


def count_new_rows(spark, base) -> DataFrame:
    t = _t(spark, base)
    return maintenance.count_new_rows(t.result_feed, t.match_results)


def refresh_window(spark, base, run_date="2019-07-12") -> DataFrame:
    """Date window the next listing crawls must cover, for a run on run_date."""
    t = _t(spark, base)
    return maintenance.refresh_window(t.match_results, t.tournaments, run_date)


def new_crawl_addresses(spark, base, run_date="2019-07-12", url_base=maintenance.DEFAULT_BASE_URL,
                        store=None) -> DataFrame:
    """First page address (under url_base) of the next results and event crawls."""
    t = _t(spark, base, store)
    return maintenance.new_crawl_addresses(t.match_results, t.tournaments, run_date, url_base)


def recrawl_windows(spark, base, url_base=maintenance.DEFAULT_BASE_URL, store=None) -> DataFrame:
    """Date windows to crawl again (under url_base) for matches that are known but were never listed."""
    t = _t(spark, base, store)
    return maintenance.recrawl_windows(t.match_results, t.match_maps, t.result_feed, t.blocklist, url_base)


def demo_worklist(spark, base, url_base=maintenance.DEFAULT_BASE_URL) -> DataFrame:
    """Replay download addresses (under url_base) for stored matches with a demo."""
    return maintenance.demo_worklist(_t(spark, base).match_maps, url_base)


def results_as_of(spark, base, as_of="2019-07-05 00:00:00") -> DataFrame:
    """Merged results as they stood at the UTC time as_of."""
    t = _t(spark, base)
    return maintenance.results_as_of(t.match_results, t.result_feed, as_of)


def attach_team_names(spark, base) -> DataFrame:
    latest = latest_results(spark, base)
    dim = team_dimension(spark, base).select("id", "name")
    d1 = dim.select(F.col("id").alias("id1"), F.col("name").alias("team1"))
    d2 = dim.select(F.col("id").alias("id2"), F.col("name").alias("team2"))
    return (latest.select("matchid", "id1", "id2")
            .join(d1, "id1", "left").join(d2, "id2", "left")
            .select("matchid", "id1", "team1", "id2", "team2"))


# --- quality -----------------------------------------------------------------------

def duplicate_results_report(spark, base) -> DataFrame:
    return quality.duplicate_results_report(_t(spark, base).match_results)


def score_line_anomalies(spark, base, store=None) -> DataFrame:
    return quality.score_line_anomalies(_match_rows(spark, base, store))


def player_line_quarantine(spark, base) -> DataFrame:
    return quality.player_line_quarantine(_t(spark, base).match_maps)


def orphan_event_ids(spark, base) -> DataFrame:
    t = _t(spark, base)
    return quality.orphan_event_ids(t.match_results, t.match_maps, t.tournaments)


def results_matches_reconciliation(spark, base) -> DataFrame:
    return quality.results_matches_reconciliation(latest_results(spark, base),
                                                  _t(spark, base).match_maps)


def stats_coverage_by_month(spark, base) -> DataFrame:
    return quality.stats_coverage_by_month(latest_results(spark, base), _t(spark, base).match_maps)


# --- teams, maps, players ----------------------------------------------------------------

def head_to_head(spark, base, store=None) -> DataFrame:
    return teams.head_to_head(_match_rows(spark, base, store))


def event_team_standings(spark, base, store=None) -> DataFrame:
    return teams.event_team_standings(_match_rows(spark, base, store))


def lan_online_split(spark, base, store=None) -> DataFrame:
    return teams.lan_online_split(_match_rows(spark, base, store), latest_tournaments(spark, base))


def tournament_participation(spark, base, store=None) -> DataFrame:
    return teams.tournament_participation(_match_rows(spark, base, store),
                                          latest_tournaments(spark, base))


def tournament_prize_summary(spark, base) -> DataFrame:
    return teams.tournament_prize_summary(latest_tournaments(spark, base))


def team_roster_by_month(spark, base, store=None) -> DataFrame:
    return teams.team_roster_by_month(player_stats(spark, base, store))


def map_side_balance(spark, base, store=None) -> DataFrame:
    return maps.map_side_balance(_match_rows(spark, base, store))


def overtime_rate_by_map(spark, base, store=None) -> DataFrame:
    return maps.overtime_rate_by_map(_match_rows(spark, base, store))


def map_pick_ban_rates(spark, base, store=None) -> DataFrame:
    return maps.map_pick_ban_rates(_match_rows(spark, base, store))


def map_pick_conversion(spark, base, store=None) -> DataFrame:
    return maps.map_pick_conversion(_match_rows(spark, base, store))


def map_pool_by_quarter(spark, base, store=None) -> DataFrame:
    return maps.map_pool_by_quarter(_match_rows(spark, base, store))


def player_career_stats(spark, base, store=None) -> DataFrame:
    return players.player_career_stats(player_stats(spark, base, store))


def player_nick_history(spark, base, store=None) -> DataFrame:
    return players.player_nick_history(player_stats(spark, base, store))


def player_pair_synergy(spark, base, min_maps=10) -> DataFrame:
    """Teammate pairs with at least min_maps maps together, and their win share."""
    return players.player_pair_synergy(_t(spark, base).match_maps, min_maps)


# --- scouting ------------------------------------------------------------------------------

def scouting_report(spark, base, teams_=("1777",), date="2017-01-01") -> DataFrame:
    """Per chosen team and map, offline matches after date: games, wins, rank, vetoes."""
    t = _t(spark, base)
    return scouting.scouting_report(t.match_maps, t.tournaments, t.match_results, teams_, date)


def profiles_on_won_maps(spark, base, teams_=("20000000", "1777"), date="2017-01-01") -> DataFrame:
    """Chosen teams' player profiles on the maps the last team has won."""
    t = _t(spark, base)
    return scouting.profiles_on_won_maps(t.match_maps, t.tournaments, t.match_results, teams_, date)


# --- extraction from crawled pages ---------------------------------------------------------------

def _listing(spark, base, kind=None):
    from fraglens.sources import extract as X
    pages = _t(spark, base).listing_pages
    if kind is not None:
        pages = pages.filter(F.col("kind") == kind)
    return X.listing_raw(pages)


def _matches_parsed(spark, base):
    from fraglens.sources import extract as X
    return X.match_pages_parsed(_t(spark, base).match_pages)


def extract_pagination(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.pagination(_listing(spark, base))


def extract_results(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.extract_results(_listing(spark, base, "results"))


def extract_tournaments(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.extract_tournaments(_listing(spark, base, "events"))


def listing_consistency(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.listing_consistency(_listing(spark, base))


def listing_worklist(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.listing_worklist(_listing(spark, base))


def collect_listing(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.collect_listing(_listing(spark, base, "results"))


def quarantine_match_pages(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.quarantine_match_pages(_matches_parsed(spark, base))


def extract_series(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.extract_series(_matches_parsed(spark, base))


def extract_map_scores(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.extract_map_scores(_matches_parsed(spark, base))


def extract_player_lines(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.extract_player_lines(_matches_parsed(spark, base))


def assemble_matches(spark, base) -> DataFrame:
    from fraglens.sources import extract as X
    return X.assemble_matches(_matches_parsed(spark, base))


# --- refresh and backfill (write a new table version) -------------------------------------------
#
# ``store`` names the folder of table versions: a job reads the version of each table in force
# there and adds its own. Without it, a job reads the base tables and writes to a new folder.

def _publish(t: Tables, name, **tables) -> dict[str, DataFrame]:
    from fraglens.session import work_dir
    return t.publish(t.store or work_dir(t.spark, name), [], **tables)


def refresh_results(spark, base, store=None) -> DataFrame:
    from fraglens.plans import refresh
    t = _t(spark, base, store)
    plan = refresh.refresh_results_plan(t.match_results, t.listing_pages, t.blocklist)
    return _publish(t, "results", match_results=plan)["match_results"]


def refresh_tournaments(spark, base, store=None) -> DataFrame:
    from fraglens.plans import refresh
    t = _t(spark, base, store)
    plan = refresh.refresh_tournaments_plan(t.tournaments, t.listing_pages, t.blocklist)
    return _publish(t, "tournaments", tournaments=plan)["tournaments"]


def backfill_matches(spark, base, store=None) -> DataFrame:
    """Stored matches with the missing ones that have a usable page.

    Pages that yield no rows are kept beside the new version, as the table
    ``rejected_match_pages`` with the reason for each. Tables derived from the
    matches in ``store`` are brought up to date from the new rows.
    """
    from fraglens.plans import refresh
    from fraglens.session import stored, work_dir
    from fraglens.sources import extract as X
    t = _t(spark, base, store)
    root = store or work_dir(spark, "matches")
    parsed = stored(refresh.backfill_pages(t.match_results, t.match_maps, t.match_pages))
    added = stored(X.assemble_matches(parsed).select(*MATCH_COLUMNS))
    return t.publish(root, [], **refresh.append_matches(t, root, parsed, added))["match_maps"]


def refresh_statistics(spark, base, store=None) -> DataFrame:
    """Backfill matches and bring stored player, result and veto statistics up to date from them.

    Statistics not yet in ``store`` are first made from the matches as they
    stand. Returns the player profiles that the new matches touch; all three
    statistics are read with ``fraglens.plans.derived``.
    """
    from fraglens.plans import derived
    from fraglens.session import work_dir
    store = store or work_dir(spark, "statistics")
    _derived(spark, base, store, derived.STATISTICS)
    backfill_matches(spark, base, store)
    return derived.refreshed_profiles(_t(spark, base, store))


def search_index(spark, base, store=None) -> DataFrame:
    """Backfill matches and extend the index from teams, players, maps and demos to their matches.

    An index not yet in ``store`` is first made from the matches as they stand.
    """
    from fraglens.session import work_dir
    store = store or work_dir(spark, "index")
    _derived(spark, base, store, ["match_index"])
    backfill_matches(spark, base, store)
    return _t(spark, base, store).match_index


def _derived(spark, base, store, names) -> None:
    """Make those derived tables anew that are missing or older than the matches."""
    from fraglens.plans import derived
    t = _t(spark, base, store)
    derived.build(t, store, [name for name in names if not t.is_newer(name, "match_maps")])


def monthly_results_merge(spark, base, store=None) -> DataFrame:
    """Merge the result feed into results kept by month; returns what changed in each month.

    Results not yet kept by month in ``store`` are first taken from the stored ones.
    """
    from fraglens.plans import months
    from fraglens.session import work_dir
    store = store or work_dir(spark, "months")
    t = _t(spark, base, store)
    if t.version(months.NAME) is None:
        t.publish(store, [], **{months.NAME: months.first_version(t.match_results, t.blocklist, store)})
        t = _t(spark, base, store)
    report, folders = months.merge(t, t.result_feed, store)
    if folders != t.version(months.NAME):
        t.publish(store, [], **{months.NAME: folders})
    return report


def daily_update(spark, base, store=None) -> DataFrame:
    """Refresh results and tournaments, backfill matches, and say what became of every missing match.

    All new versions come into force together, with the account itself as the
    table ``match_updates``; a run that dies leaves the old ones in force.
    """
    from fraglens.plans import refresh
    from fraglens.session import work_dir
    t = _t(spark, base, store)
    root = store or work_dir(spark, "update")
    return t.publish(root, [], **refresh.update_all(t, root))["match_updates"]


def crawl_diff(spark, base) -> DataFrame:
    from fraglens.plans import refresh
    t = _t(spark, base)
    return refresh.crawl_diff(t.match_results, t.listing_pages)


def match_fetch_worklist(spark, base, url_base=maintenance.DEFAULT_BASE_URL) -> DataFrame:
    """Page addresses (under url_base) and fetch state for every missing match."""
    from fraglens.plans import refresh
    t = _t(spark, base)
    return refresh.match_fetch_worklist(t.match_results, t.match_maps, t.match_pages, url_base)


# --- streaming ------------------------------------------------------------------------------------

#
# ``state`` names the folder that keeps a stream's deliveries and progress: a later call with the
# same folder goes on where the last one stopped. Without it, a call reads its source from the start.

def _stream_dirs(spark, name, state=None):
    from fraglens.session import work_dir
    prepare(spark)
    root = f"{state.rstrip('/')}/{name}" if state else work_dir(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_results_upsert(spark, base, store=None, state=None) -> DataFrame:
    from fraglens.sources.tables import table_path
    from fraglens.streaming import feed
    t = _t(spark, base, store)
    sink, ckpt = _stream_dirs(spark, "results-upsert", state)
    merged = feed.upsert_results(spark, table_path(base, "result_feed"), t.match_results,
                                 t.blocklist, sink, ckpt)
    return _publish(t, "results", match_results=merged)["match_results"]


def stream_missing_matches(spark, base, state=None) -> DataFrame:
    from fraglens.sources.tables import table_path
    from fraglens.streaming import feed
    t = _t(spark, base)
    sink, ckpt = _stream_dirs(spark, "missing-matches", state)
    return feed.missing_from_feed(spark, table_path(base, "result_feed"), t.match_maps,
                                  t.blocklist, sink, ckpt)


def stream_late_results(spark, base, days=7, state=None) -> DataFrame:
    """Feed deliveries arriving more than days after the match they report."""
    from fraglens.sources.tables import table_path
    from fraglens.streaming import feed
    sink, ckpt = _stream_dirs(spark, "late-results", state)
    return feed.late_deliveries(spark, table_path(base, "result_feed"), days, sink, ckpt)


def stream_result_changes(spark, base, state=None) -> DataFrame:
    """Each feed delivery that brings a new match or changes what was known of one."""
    from fraglens.session import ship_package
    from fraglens.sources.tables import table_path
    from fraglens.streaming import changes
    sink, ckpt = _stream_dirs(spark, "result-changes", state)
    ship_package(spark)
    return changes.result_changes(spark, table_path(base, "result_feed"), table_path(base, "match_results"), sink, ckpt)


def stream_team_daily_results(spark, base, state=None) -> DataFrame:
    from fraglens.sources.tables import table_path
    from fraglens.streaming import feed
    sink, ckpt = _stream_dirs(spark, "team-daily", state)
    return feed.team_daily_results(spark, table_path(base, "result_feed"), sink, ckpt)


def stream_backfill_matches(spark, base, store=None, state=None) -> DataFrame:
    """Stored matches with the missing ones appended as their pages arrive.

    Fetches that yield no rows are kept with their reason, as ``rejected_match_pages``.
    """
    from fraglens.sources.tables import table_path
    from fraglens.streaming import feed
    t = _t(spark, base, store)
    sink, ckpt = _stream_dirs(spark, "backfill", state)
    matches = feed.backfill_from_fetches(spark, table_path(base, "match_pages"), t.match_results,
                                         t.match_maps, sink, ckpt)
    return _publish(t, "matches", rejected_match_pages=feed.rejected_fetches(spark, sink),
                    match_maps=matches)["match_maps"]


# --- search ----------------------------------------------------------------------------------------

def _index(t: Tables) -> DataFrame | None:
    return t.match_index if t.is_newer("match_index", "match_maps") else None


def search_results(spark, base, start_date="2018-01-01", end_date="2018-12-31", match_type="Lan",
                   team="1777", store=None, **filters) -> DataFrame:
    """Stored results meeting every given filter (dates inclusive, UTC)."""
    from fraglens.plans import search
    t = _t(spark, base, store)
    return search.search_results(t.match_results, t.match_maps, maintenance.latest_tournaments(t.tournaments),
                                 start_date=start_date, end_date=end_date, match_type=match_type,
                                 team=team, index=_index(t), **filters).select(*RESULT_COLUMNS)


def search_tournaments(spark, base, start_date="2017-01-01", end_date="2018-12-31",
                       prize_min=10000, store=None, **filters) -> DataFrame:
    """Latest tournaments meeting every given filter (unknown prizes fail prize bounds)."""
    from fraglens.plans import search
    t = _t(spark, base, store)
    return search.search_tournaments(maintenance.latest_tournaments(t.tournaments), t.match_maps,
                                     start_date=start_date, end_date=end_date,
                                     prize_min=prize_min, index=_index(t), **filters)


# --- sketches --------------------------------------------------------------------------------------

def approx_distinct_players_per_event(spark, base) -> DataFrame:
    from fraglens.operators import approx
    return approx.approx_distinct_players_per_event(_t(spark, base).match_maps)


def approx_rating_quantiles_by_map(spark, base, store=None) -> DataFrame:
    from fraglens.operators import approx
    return approx.approx_rating_quantiles_by_map(player_stats(spark, base, store))


def approx_top_teams(spark, base) -> DataFrame:
    from fraglens.operators import approx
    return approx.approx_top_teams(_t(spark, base).match_results)


# --- ordered histories ---------------------------------------------------------------------------------

def team_win_streaks(spark, base, store=None) -> DataFrame:
    from fraglens.operators import sequences
    return sequences.team_win_streaks(_match_rows(spark, base, store))


def player_recent_rating(spark, base, store=None) -> DataFrame:
    from fraglens.operators import sequences
    return sequences.player_recent_rating(player_stats(spark, base, store))


def player_transfers(spark, base, store=None) -> DataFrame:
    from fraglens.operators import sequences
    return sequences.player_transfers(player_stats(spark, base, store))


def team_recent_form(spark, base, store=None) -> DataFrame:
    from fraglens.operators import sequences
    return sequences.team_recent_form(_match_rows(spark, base, store))


def lineup_records(spark, base) -> DataFrame:
    """Every unbroken run of matches that a team played with the same players, and its wins."""
    from fraglens.operators import lineups
    return lineups.lineup_records(_t(spark, base).match_maps)


def similar_players(spark, base, k=5, min_maps=10) -> DataFrame:
    """For each player with at least min_maps maps, the k players with the most similar statistics."""
    from fraglens.operators import similar
    return similar.similar_players(_t(spark, base).match_maps, k, min_maps)


def tournament_previews(spark, base, days=365) -> DataFrame:
    """Every tournament's teams as of its start: offline games, wins and vetoes per map in the days before."""
    from fraglens.plans import previews
    t = _t(spark, base)
    return previews.tournament_previews(t.match_maps, t.tournaments, days)


# --- graphs -------------------------------------------------------------------------------------------

def player_team_components(spark, base) -> DataFrame:
    from fraglens.operators import graph
    return graph.player_team_components(_t(spark, base).match_maps)


def team_pagerank(spark, base, store=None) -> DataFrame:
    from fraglens.operators import graph
    return graph.team_pagerank(_match_rows(spark, base, store))


# --- models -------------------------------------------------------------------------------------------

def map_winner_model(spark, base) -> DataFrame:
    from fraglens.operators import models
    return models.map_winner_model(_t(spark, base).match_maps)


def team_rating_ladder(spark, base, store=None) -> DataFrame:
    """Each team's strength per season, fitted to all of the season's decided series at once."""
    from fraglens.operators import ladder
    return ladder.team_rating_ladder(_match_rows(spark, base, store))


def veto_forecast(spark, base, since="2019-01-01", store=None) -> DataFrame:
    """For each step of vetoes from a date on, the map the team was expected to remove or pick."""
    from fraglens.operators import forecast
    return forecast.veto_forecast(_match_rows(spark, base, store), since)


def player_impact(spark, base, penalty=10) -> DataFrame:
    """Rounds that each player adds to the team's margin on a map, given teammates and opponents."""
    from fraglens.operators import impact
    return impact.player_impact(_t(spark, base).match_maps, penalty)


def rating_model(spark, base) -> DataFrame:
    from fraglens.operators import models
    return models.rating_model(_t(spark, base).match_maps)


def player_role_clusters(spark, base) -> DataFrame:
    from fraglens.operators import models
    return models.player_role_clusters(_t(spark, base).match_maps)
