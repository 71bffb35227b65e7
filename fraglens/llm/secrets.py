r"""Finds credentials in all versions of all files, scanning each distinct content once.

Every version is addressed by the SHA-256 of its text (its blob). A ledger
holds one row per blob and rule version that was ever scanned, with the spans
found, also when there were none. A run scans only pairs that the ledger lacks
and joins the findings back to every path that holds the blob. Changing any
rule changes the rule version, so old content is scanned again.

All work is done by Spark's own functions. Spark has no function for the
positions of all matches, so they are summed up from the lengths of the
matches and of the pieces of text between them.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.llm.rows import start
from fraglens.session import stored
from fraglens.sources.tables import Tables


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long the given group must be at least."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Rules whose spans every report counts one by one.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further well-known credential formats.
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"


def rule_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Changes whenever any rule does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def address(docs: DataFrame, path: str = "doc_id") -> DataFrame:
    """(path, blob) of every row; a null text counts as empty."""
    return docs.select(F.col(path).alias("path"), F.sha2(_text(), 256).alias("blob"))


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _matches(rank: int, rule: Rule) -> Column:
    """One entry per match: the length of the text before it, its own, and that of the checked group."""
    pattern = F.lit(rule.pattern)
    lengths = [F.transform(part, F.length) for part in (
        F.split(F.col("text"), rule.pattern, -1),
        F.regexp_extract_all(F.col("text"), pattern, F.lit(0)),
        F.regexp_extract_all(F.col("text"), pattern, F.lit(rule.group)))]
    return F.when(F.col("text").rlike(rule.pattern), F.struct(
        F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(rule.min_length).alias("least"),
        F.arrays_zip(*[x.alias(name) for x, name in zip(lengths, ("gap", "size", "checked"))]).alias("found")))


def scan(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans) for the rows (blob, text) that hold a secret; spans are in order of start, then rule.

    Matches of one rule do not overlap; those that are too short are dropped
    after matching. Positions count characters, ends are exclusive.
    """
    each = F.explode(F.array_compact(F.array(*[_matches(i, r) for i, r in enumerate(rules)])))
    rows = (texts.select("blob", each.alias("m"))
            .select("blob", "m.rank", "m.kind", "m.least", F.posexplode("m.found").alias("at", "f")))
    so_far = Window.partitionBy("blob", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = (rows.withColumn("end", F.sum(F.col("f.gap") + F.coalesce("f.size", F.lit(0))).over(so_far))
             .filter(F.col("f.checked") >= F.col("least"))
             .select("blob", F.struct((F.col("end") - F.col("f.size")).cast("bigint").alias("start"), "rank",
                                      "kind", F.col("end").cast("bigint").alias("end")).alias("span")))
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def new_entries(docs: DataFrame, addressed: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES, path: str = "doc_id") -> DataFrame:
    """Ledger rows (blob, rule_version, spans) for contents not yet scanned under these rules.

    ``addressed`` is ``address(docs)``. One path per unseen blob supplies its text.
    """
    version = rule_version(rules)
    unseen = addressed.groupBy("blob").agg(F.min("path").alias("at"))
    if ledger is not None:
        unseen = unseen.join(ledger.filter(F.col("rule_version") == version), "blob", "left_anti")
    held = docs.select(F.col(path).alias("path"), _text().alias("text")).withColumn("held", F.sha2("text", 256))
    texts = (unseen.join(held, F.col("path").eqNullSafe(F.col("at")) & (F.col("held") == F.col("blob")))
             .select("blob", "text"))
    found = scan(texts, rules).withColumnRenamed("blob", "of").dropDuplicates(["of"])
    return (unseen.join(found, F.col("of") == F.col("blob"), "left")
            .select("blob", F.lit(version).alias("rule_version"),
                    F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans")))


def findings(addressed: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) for every path, from a ledger that covers all its blobs."""
    current = ledger.filter(F.col("rule_version") == rule_version(rules)).select("blob", "spans")
    return addressed.join(current, "blob", "left")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, and where all of them stand."""
    start(spark)
    docs = Tables(spark, base).documents
    addressed = stored(address(docs))
    found = findings(addressed, new_entries(docs, addressed))
    base_spans = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        F.col("path").alias("doc_id"),
        *[_count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base_spans), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
