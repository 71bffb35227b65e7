"""fraglens: esports match analytics on Spark.

Stored tables (results listings, tournaments, per-map match rows with nested
player lines), raw crawled pages and an incoming result feed are turned into
typed tables, kept current by merges and backfills, and analysed with
DataFrame jobs: team histories, win rates per map, veto tendencies, player
profiles and scouting reports.
"""

__all__ = ["session"]
