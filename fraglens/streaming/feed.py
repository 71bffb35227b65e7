"""Streaming jobs over the incoming result feed and the match-page fetch log.

Every job reads its source with ``readStream`` and processes micro-batches in
``foreachBatch``. Each micro-batch writes its output to its own
``epoch=<batch id>`` folder with overwrite, and progress is kept in a
checkpoint folder: a restart replays at most the unfinished batch and
rewrites the same folder, so no delivery is lost or applied twice.

Merged views (last arrival per match, per-day tallies) are computed from the
landed deliveries when read ("merge on read"); late deliveries are therefore
never dropped, and a later delivery of a match replaces an earlier one
wherever it lands. The merged results and backfilled matches are then written
as new table versions by their jobs (``fraglens.runs``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions import duck
from fraglens.functions.text import strip, to_int
from fraglens.operators.rows import apply_blocklist, blocked_keys, latest_by_key
from fraglens.session import checkpoint_dir
from fraglens.sources.tables import MATCH_COLUMNS, RESULT_COLUMNS

EPOCH = "epoch"
REJECTED = "fetch_id long, mid string, status int, reason string"


def stream_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A streaming read of the Parquet table at ``path`` with the schema of ``like``.

    A table folder is watched as it is; a table stored as one file is named by
    a glob that matches exactly that file, since file streams watch folders.
    """
    return spark.readStream.schema(like.schema).parquet(_watch_path(path))


def _watch_path(path: str) -> str:
    import os
    if not os.path.isfile(path):
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def land(stream: DataFrame, sink: str, checkpoint: str, schema: T.StructType,
         per_batch: Callable[[DataFrame, int], DataFrame] | None = None,
         available_now: bool = True) -> None:
    """Run ``stream`` through ``per_batch`` into ``sink/epoch=<batch id>`` until caught up."""
    spark = stream.sparkSession
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sink}/{EPOCH}=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = per_batch(batch, batch_id) if per_batch is not None else batch
        out.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{sink}/{EPOCH}={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def landed(spark: SparkSession, sink: str) -> DataFrame:
    """Everything landed so far, with the epoch column."""
    return spark.read.parquet(sink)


# --- result feed ------------------------------------------------------------------------------

def _schema_of(df: DataFrame, cols: list[str]) -> T.StructType:
    return T.StructType([df.schema[c] for c in cols])


def upsert_results(spark: SparkSession, feed_path: str, results: DataFrame, blocklist: DataFrame,
                   sink: str, checkpoint: str) -> DataFrame:
    """Merged results after every delivery: last arrival per match id, blocklist removed."""
    feed = stream_table(spark, feed_path, spark.read.parquet(feed_path))
    land(feed.select(*RESULT_COLUMNS), sink, checkpoint, _schema_of(results, RESULT_COLUMNS))
    deliveries = landed(spark, sink).select(*RESULT_COLUMNS)
    merged = latest_by_key(results.select(*RESULT_COLUMNS).unionByName(deliveries), "matchid")
    return apply_blocklist(merged, blocklist).select(*RESULT_COLUMNS)


def missing_from_feed(spark: SparkSession, feed_path: str, matches: DataFrame,
                      blocklist: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Reported matches still lacking stored match rows, with first arrival and deliveries.

    Each micro-batch is reduced to distinct (match id, seq) with its earliest
    arrival before landing; the final view counts distinct deliveries.
    """
    feed = stream_table(spark, feed_path, spark.read.parquet(feed_path))
    schema = T.StructType([T.StructField("matchid", T.StringType()),
                           T.StructField("seq", T.LongType()),
                           T.StructField("arrived_at", T.TimestampType())])

    def reduce(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.groupBy("matchid", "seq").agg(F.min("arrived_at").alias("arrived_at"))

    land(feed.select("matchid", "seq", "arrived_at"), sink, checkpoint, schema, reduce)
    d = landed(spark, sink)
    stored = matches.select(F.col("mid")).distinct()
    keys = blocked_keys(blocklist, "result")
    return (d.join(stored, d["matchid"] == stored["mid"], "left_anti")
            .join(keys, d["matchid"] == keys["key"], "left_anti")
            .groupBy("matchid")
            .agg(F.min("arrived_at").alias("first_arrived"),
                 F.countDistinct("seq").alias("deliveries")))


def late_deliveries(spark: SparkSession, feed_path: str, days: int, sink: str,
                    checkpoint: str) -> DataFrame:
    """Deliveries arriving more than ``days`` after the match they report (one per seq)."""
    feed = stream_table(spark, feed_path, spark.read.parquet(feed_path))
    lag = F.unix_timestamp("arrived_at") - F.col("timestamp")
    flagged = (feed.filter(lag > days * 86400)
               .select("seq", "matchid", "timestamp", "arrived_at",
                       F.floor(lag / 86400).cast("bigint").alias("late_days")))
    land(flagged, sink, checkpoint, flagged.schema)
    return landed(spark, sink).drop(EPOCH).dropDuplicates(["seq"])


_SCORE = r"^([+-]?[0-9]+) - ([+-]?[0-9]+)$"


def team_daily_results(spark: SparkSession, feed_path: str, sink: str,
                       checkpoint: str) -> DataFrame:
    """Wins, losses and draws per team and day of play, each match counted once at its
    latest delivery."""
    feed = stream_table(spark, feed_path, spark.read.parquet(feed_path))
    cols = ["matchid", "seq", "timestamp", "id1", "id2", "score"]
    land(feed.select(*cols), sink, checkpoint, feed.select(*cols).schema)
    latest = latest_by_key(landed(spark, sink).select(*cols), "matchid")
    score = strip("score")
    a = to_int(F.regexp_extract(score, _SCORE, 1))
    b = to_int(F.regexp_extract(score, _SCORE, 2))
    day = F.to_date(F.timestamp_seconds("timestamp"))
    sides = F.array(F.struct(F.col("id1").alias("team_id"), F.signum(a - b).alias("o")),
                    F.struct(F.col("id2").alias("team_id"), F.signum(b - a).alias("o")))
    return (latest.filter(score.rlike(_SCORE) & a.isNotNull() & b.isNotNull())
            .select(day.alias("day"), F.inline(sides))
            .groupBy("day", "team_id")
            .agg(F.count(F.when(F.col("o") > 0, F.lit(1))).alias("wins"),
                 F.count(F.when(F.col("o") < 0, F.lit(1))).alias("losses"),
                 F.count(F.when(F.col("o") == 0, F.lit(1))).alias("draws")))


# --- match page fetches -------------------------------------------------------------------------

def backfill_from_fetches(spark: SparkSession, pages_path: str, results: DataFrame,
                          matches: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Stored matches plus, for each missing match, the rows of its first usable fetch.

    Fetches of missing matches that yield no rows land beside them; see ``rejected_fetches``.

    Each micro-batch parses only fetches of still-missing ids, keeps per id the
    earliest usable fetch in (fetched_at, fetch_id) order, skips ids appended
    by earlier batches, and lands all rows of each match in one write.
    """
    from fraglens.plans.maintenance import missing_matches
    from fraglens.sources import extract as X

    pages = stream_table(spark, pages_path, spark.read.parquet(pages_path))
    missing = missing_matches(results, matches).select("matchid")
    row_schema = T.StructType([T.StructField("fetched_at", T.TimestampType()),
                               T.StructField("fetch_id", T.LongType())]
                              + [matches.schema[c] for c in MATCH_COLUMNS])

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        wanted = batch.join(missing, batch["mid"] == missing["matchid"], "left_semi")
        # Parsed once per micro-batch; the rows and the validity check both read it.
        parsed = X.match_pages_parsed(wanted.select("fetch_id", "mid", "status", "html"))
        checkpoint_dir(spark)
        parsed = parsed.checkpoint(eager=True)
        X.quarantine_match_pages(parsed).write.mode("overwrite").parquet(f"{rejects}/{EPOCH}={batch_id}")
        rows = X.assemble_matches(parsed)
        valid = (parsed.filter(F.col("reason").isNull()).select("fetch_id")
                 .join(wanted.select("fetch_id", "mid", "fetched_at"), "fetch_id"))
        first = (valid.groupBy("mid")
                 .agg(F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")))
        done = (landed(spark, sink).filter(F.col(EPOCH) < batch_id)
                .select(F.col("mid").alias("_done")).distinct())
        first = first.join(done, first["mid"] == done["_done"], "left_anti").select("fetch_id")
        return (rows.join(first, "fetch_id")
                .join(wanted.select("fetch_id", "fetched_at"), "fetch_id")
                .select("fetched_at", "fetch_id", *MATCH_COLUMNS))

    rejects = f"{sink}-rejected"
    spark.createDataFrame([], REJECTED).write.mode("overwrite").parquet(f"{rejects}/{EPOCH}=-1")
    land(pages, sink, checkpoint, row_schema, per_batch)
    # A resumed stream may meet a stored version that holds earlier appended matches already.
    known = matches.select(F.col("mid").alias("_known")).distinct()
    appended = (landed(spark, sink).select(*MATCH_COLUMNS)
                .join(known, F.col("mid") == F.col("_known"), "left_anti"))
    return matches.select(*MATCH_COLUMNS).unionByName(appended)


def rejected_fetches(spark: SparkSession, sink: str) -> DataFrame:
    """The fetches that a backfill into ``sink`` turned away, with the reason for each."""
    return spark.read.schema(REJECTED).parquet(f"{sink}-rejected").drop(EPOCH)


# Reference SQL (DuckDB) for the final state of each stream.
STREAM_RESULTS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY matchid ORDER BY seq DESC) AS rn FROM (
    SELECT matchid, timestamp, name1, id1, name2, id2, score, eventname, eventid, extra, seq
    FROM match_results
    UNION ALL
    SELECT matchid, timestamp, name1, id1, name2, id2, score, eventname, eventid, extra, seq
    FROM result_feed)) x
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.kind = 'result' AND b.key = x.matchid)"""

STREAM_MISSING_MATCHES_SQL = """
SELECT matchid, min(arrived_at) AS first_arrived, count(DISTINCT seq) AS deliveries
FROM result_feed f
WHERE NOT EXISTS (SELECT 1 FROM match_maps m WHERE m.mid = f.matchid)
  AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.kind = 'result' AND b.key = f.matchid)
GROUP BY matchid"""

STREAM_LATE_RESULTS_SQL = """
SELECT DISTINCT ON (seq) seq, matchid, timestamp, arrived_at,
       CAST(floor((epoch(arrived_at) - timestamp) / 86400) AS BIGINT) AS late_days
FROM result_feed WHERE epoch(arrived_at) - timestamp > 7 * 86400"""

STREAM_TEAM_DAILY_RESULTS_SQL = f"""
WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY matchid ORDER BY seq DESC) AS rn
                                       FROM result_feed) WHERE rn = 1),
     p AS (SELECT CAST(to_timestamp(timestamp) AS DATE) AS day, id1, id2,
                  {duck.to_int("regexp_extract(" + duck.strip("score") + ", '^([+-]?[0-9]+) - ([+-]?[0-9]+)$', 1)")} AS a,
                  {duck.to_int("regexp_extract(" + duck.strip("score") + ", '^([+-]?[0-9]+) - ([+-]?[0-9]+)$', 2)")} AS b
           FROM l WHERE regexp_full_match({duck.strip("score")}, '[+-]?[0-9]+ - [+-]?[0-9]+')),
     s AS (SELECT day, id1 AS team_id, sign(a - b) AS o FROM p UNION ALL SELECT day, id2, sign(b - a) FROM p)
SELECT day, team_id, count(*) FILTER (WHERE o > 0) AS wins, count(*) FILTER (WHERE o < 0) AS losses,
       count(*) FILTER (WHERE o = 0) AS draws
FROM s GROUP BY day, team_id"""
