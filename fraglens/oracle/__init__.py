"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the stored tables as views named after them. The
statements live beside the code of their queries; this module only gathers
them by query name for the tests.
"""

from __future__ import annotations

from fraglens.operators import aggregates, maps, players, quality, rankings, reshape, rows, similar, teams
from fraglens.plans import maintenance, previews, scouting, search
from fraglens.streaming import feed

ORACLE_SQL: dict[str, str] = {
    "apply_blocklist": rows.APPLY_BLOCKLIST_SQL,
    "matches_after_date": rows.MATCHES_AFTER_DATE_SQL,
    "matches_by_teams": rows.MATCHES_BY_TEAMS_SQL,
    "exclude_online": rows.EXCLUDE_ONLINE_SQL,
    "team_perspective": rows.TEAM_PERSPECTIVE_SQL,
    "team_appearances": rows.TEAM_APPEARANCES_SQL,
    "player_stats": reshape.PLAYER_STATS_SQL,
    "team_map_results": reshape.TEAM_MAP_RESULTS_SQL,
    "veto_steps": reshape.VETO_STEPS_SQL,
    "veto_summary": aggregates.VETO_SUMMARY_SQL,
    "result_counts": aggregates.RESULT_COUNTS_SQL,
    "win_rates": aggregates.WIN_RATES_SQL,
    "player_profiles": aggregates.PLAYER_PROFILES_SQL,
    "team_dimension": aggregates.TEAM_DIMENSION_SQL,
    "find_team": aggregates.FIND_TEAM_SQL,
    "team_name_history": aggregates.TEAM_NAME_HISTORY_SQL,
    "best_maps": rankings.BEST_MAPS_SQL,
    "veto_ranking": rankings.VETO_RANKING_SQL,
    "top_players_by_map": rankings.TOP_PLAYERS_BY_MAP_SQL,
    "latest_results": maintenance.LATEST_RESULTS_SQL,
    "latest_tournaments": maintenance.LATEST_TOURNAMENTS_SQL,
    "missing_matches": maintenance.MISSING_MATCHES_SQL,
    "count_new_rows": maintenance.COUNT_NEW_ROWS_SQL,
    "refresh_window": maintenance.REFRESH_WINDOW_SQL,
    "recrawl_windows": maintenance.RECRAWL_WINDOWS_SQL,
    "demo_worklist": maintenance.DEMO_WORKLIST_SQL,
    "results_as_of": maintenance.RESULTS_AS_OF_SQL,
    "attach_team_names": maintenance.ATTACH_TEAM_NAMES_SQL,
    "duplicate_results_report": quality.DUPLICATE_RESULTS_REPORT_SQL,
    "orphan_event_ids": quality.ORPHAN_EVENT_IDS_SQL,
    "stats_coverage_by_month": quality.STATS_COVERAGE_BY_MONTH_SQL,
    "head_to_head": teams.HEAD_TO_HEAD_SQL,
    "tournament_prize_summary": teams.TOURNAMENT_PRIZE_SUMMARY_SQL,
    "lan_online_split": teams.LAN_ONLINE_SPLIT_SQL,
    "overtime_rate_by_map": maps.OVERTIME_RATE_BY_MAP_SQL,
    "map_pool_by_quarter": maps.MAP_POOL_BY_QUARTER_SQL,
    "player_career_stats": players.PLAYER_CAREER_STATS_SQL,
    "player_nick_history": players.PLAYER_NICK_HISTORY_SQL,
    "search_results": search.SEARCH_RESULTS_SQL,
    "search_tournaments": search.SEARCH_TOURNAMENTS_SQL,
    "stream_results_upsert": feed.STREAM_RESULTS_UPSERT_SQL,
    "stream_missing_matches": feed.STREAM_MISSING_MATCHES_SQL,
    "stream_late_results": feed.STREAM_LATE_RESULTS_SQL,
    "stream_team_daily_results": feed.STREAM_TEAM_DAILY_RESULTS_SQL,
    "event_team_standings": teams.EVENT_TEAM_STANDINGS_SQL,
    "tournament_participation": teams.TOURNAMENT_PARTICIPATION_SQL,
    "team_roster_by_month": teams.TEAM_ROSTER_BY_MONTH_SQL,
    "map_side_balance": maps.MAP_SIDE_BALANCE_SQL,
    "map_pick_ban_rates": maps.MAP_PICK_BAN_RATES_SQL,
    "score_line_anomalies": quality.SCORE_LINE_ANOMALIES_SQL,
    "player_line_quarantine": quality.PLAYER_LINE_QUARANTINE_SQL,
    "results_matches_reconciliation": quality.RESULTS_MATCHES_RECONCILIATION_SQL,
    "player_pair_synergy": players.PLAYER_PAIR_SYNERGY_SQL,
    "scouting_report": scouting.SCOUTING_REPORT_SQL,
    "map_pick_conversion": maps.MAP_PICK_CONVERSION_SQL,
    "team_map_profile": scouting.TEAM_MAP_PROFILE_SQL,
    "tournament_previews": previews.TOURNAMENT_PREVIEWS_SQL,
    "similar_players": similar.SIMILAR_PLAYERS_SQL,
    "profiles_on_won_maps": scouting.PROFILES_ON_WON_MAPS_SQL,
}
