"""Results kept by month of play, merged month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.rows import apply_blocklist, epoch_ts, latest_by_key
from fraglens.session import stored
from fraglens.sources import versions
from fraglens.sources.tables import RESULT_COLUMNS, Tables

NAME = "results_by_month"
VALUES = [c for c in RESULT_COLUMNS if c != "seq"]


def with_month(results: DataFrame) -> DataFrame:
    """Adds the first day of the month of play (UTC)."""
    return results.withColumn("month", F.to_date(F.date_trunc("month", epoch_ts("timestamp"))))


def write_months(results: DataFrame, root: str) -> dict[str, str]:
    """Write results with one folder for each month; returns the folders by month."""
    months = [str(r.month) for r in results.select("month").distinct().collect()]
    folder = versions.new_folder(root, NAME)
    results.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    return {month: f"{folder}/month={month}" for month in months}


def first_version(results: DataFrame, blocklist: DataFrame, root: str) -> dict[str, str]:
    """The last-arriving row of each match that isn't blocklisted, by month."""
    latest = apply_blocklist(latest_by_key(results.select(*RESULT_COLUMNS), "matchid"), blocklist)
    return write_months(stored(with_month(latest), "latest-results"), root)


def merge(tables: Tables, feed: DataFrame, root: str) -> tuple[DataFrame, dict[str, str]]:
    """What the feed changes per month, and the folders of all months after it.

    A delivery counts when it arrived after the stored row of its match and says
    something else. Only months that gain, lose or change a match are read in
    full and written again; the others keep their folders.
    """
    spark, old = tables.spark, tables.version(NAME)
    held = with_month(versions.read(spark, old))
    arrived = apply_blocklist(latest_by_key(feed.select(*RESULT_COLUMNS), "matchid"), tables.blocklist)
    before = held.select(F.col("matchid").alias("known"), F.col("month").alias("old_month"),
                         F.struct(*VALUES).alias("old"), F.col("seq").alias("old_seq"))
    says_else = ~F.struct(*VALUES).eqNullSafe(F.col("old"))
    changes = stored(with_month(arrived).join(before, F.col("matchid") == F.col("known"), "left")
                     .filter(F.col("known").isNull() | ((F.col("seq") > F.col("old_seq")) & says_else))
                     .select(*RESULT_COLUMNS, "month", "old_month"), "changes")

    moved = ~F.col("month").eqNullSafe(F.col("old_month"))
    effects = F.array(
        F.struct(F.col("month").alias("at"), F.when(moved, "added").otherwise("revised").alias("what")),
        F.struct(F.when(moved, F.col("old_month")).alias("at"), F.lit("removed").alias("what")))
    counts = (changes.select(F.inline(effects)).filter("at IS NOT NULL").groupBy(F.col("at").alias("month"))
              .agg(*[F.count_if(F.col("what") == c).alias(c) for c in ("added", "revised", "removed")]))
    counts = stored(counts, "month-changes")
    touched = [str(r.month) for r in counts.select("month").collect()]
    rewritten = {m: p for m, p in old.items() if m in touched}
    if not touched:
        return counts.select("month", F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("after"),
                             "added", "revised", "removed"), old

    now = changes.select(*RESULT_COLUMNS, "month")
    sizes = None
    if rewritten:
        months = with_month(versions.read(spark, rewritten))
        sizes = months.groupBy("month").agg(F.count(F.lit(1)).alias("before"))
        now = months.join(changes.select("matchid"), "matchid", "left_anti").select(*now.columns).unionByName(now)
    new = write_months(stored(now, "changed-months"), root)
    report = counts.join(sizes, "month", "left") if sizes is not None else counts.withColumn("before", F.lit(None).cast("long"))
    size = F.coalesce("before", F.lit(0))
    return (report.select("month", size.alias("before"), (size + F.col("added") - F.col("removed")).alias("after"),
                          "added", "revised", "removed"),
            {m: p for m, p in old.items() if m not in touched} | new)
