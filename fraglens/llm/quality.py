"""Quality rules whose cutoffs are chosen with a guaranteed limit on false rejections.

Every rule turns a document into a share between 0 and 1 that is high for
poor text, and rejects above a cutoff. The cutoffs come from labelled
documents: within each stratum (by default the language) a rule's cutoff is
tightened step by step for as long as an exact binomial test shows that it
wrongly rejects at most its part of the allowed share of good documents. The
tests of one rule form a fixed sequence, which needs no correction; across
rules and strata the error level is divided (Bonferroni). A stratum with too
few labels to prove anything gets no cutoff, so only the base rules act there.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.rows import SPACE, map_rows, start, text_bytes, whole
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: Characters that mark leftover markup and separators.
SYMBOLS = b"#*$%&|<>"
#: Deleting these bytes leaves one byte for each character that is part of a word.
NOT_COUNTED = SPACE + bytes(range(0x80, 0xC0))
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 8

#: Good documents that all rules together may reject, as a share of a stratum.
MAX_FALSE_REJECTION = 0.05
#: Probability that the limit is broken anywhere.
ERROR_LEVEL = 0.05
#: Cutoffs are multiples of one over this number.
STEPS = 100
#: Cutoff tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_lines long, n_caps long")

#: Rule names and the share, as SQL, that each looks at.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_caps, word_chars)",
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of eight words that the text holds at least twice.

    Windows are numbered exactly, by pairing the numbers of their halves.
    """
    n = len(words)
    if n <= WINDOW:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    if len(known) == n:
        return 0
    width = 1
    while width < WINDOW:
        pairs = ids[:-width] * n + ids[width:]
        ids = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    if not len(starts):
        return 0
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def measure(text: bytes) -> tuple[int, int, int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), len(text.translate(None, NOT_COUNTED)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), upper)


def measures(docs: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` and the counts the rules need, for every whole text.

    An empty or null text counts nothing: all its measures are 0.
    """
    kept = docs.select(F.struct(*keep).alias("kept"), text_bytes().alias("text"))
    schema = T.StructType([kept.schema["kept"], *T.StructType.fromDDL(MEASURES)])
    return map_rows(kept, schema, lambda: lambda row, text: [(row, *measure(text))])


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial(n, p), by summing outwards from the largest term."""
    if k >= n:
        return 1.0
    at = min(k, int(n * p))
    top = (math.lgamma(n + 1) - math.lgamma(at + 1) - math.lgamma(n - at + 1)
           + at * math.log(p) + (n - at) * math.log1p(-p))
    total = term = 1.0
    for i in range(at, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < total * 1e-17:
            break
    term = 1.0
    for i in range(at, k):
        term *= (n - i) * p / ((i + 1) * (1 - p))
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, math.exp(top + math.log(total)))


def choose_step(bins: dict[int, tuple[int, int]], good: int, limit: float, level: float) -> int | None:
    """The most useful cutoff step among those proven to reject few good documents.

    ``bins`` has, per step, how many good and bad documents lie in the bin
    just above it; ``good`` counts all good ones. Steps are tested from the
    laxest on until one fails: it passes if seeing so few rejections would be
    unlikely (``level``) with a true false-rejection rate above ``limit``. Of
    the steps that pass, the one wins that rejects the most bad documents,
    where a good document rejected weighs as much as ten bad ones.
    """
    found, best, lost, caught = None, 0, 0, 0
    for step in range(STEPS - 1, -1, -1):
        more_lost, more_caught = bins.get(step, (0, 0))
        lost, caught = lost + more_lost, caught + more_caught
        if binomial_tail(lost, good, limit) > level:
            break
        if caught - 10 * lost > best:
            found, best = step, caught - 10 * lost
    return found


def fit_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                error_level: float = ERROR_LEVEL) -> DataFrame:
    """A cutoff per stratum and rule, from measured rows with columns ``stratum`` and ``quality``.

    Returns (stratum, cutoffs), a map from rule to cutoff; rules without proof
    are absent. Only rows that pass the base rules count: the guarantee is
    about good documents which the cutoffs alone turn away.
    """
    usable = labelled.filter(F.col("quality").isin(0, 1) & ~base_failed())
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(share), F.lit(0.0)).alias("share"))
                       for name, share in RULES.items()])
    bins = (usable.select("stratum", "quality", F.explode(shares).alias("r"))
            .groupBy("stratum", "r.rule",
                     F.least(F.lit(STEPS - 1), F.ceil(F.col("r.share") * STEPS).cast("int") - 1).alias("step"))
            .agg(F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")))
    strata = bins.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("step", "good", "bad")).alias("bins"))
    tests = strata.select("stratum").distinct().count() * len(RULES)
    limit, level = max_false_rejection / len(RULES), error_level / max(tests, 1)

    def choose(stratum, rule, n, bins):
        step = choose_step({b["step"]: (b["good"], b["bad"]) for b in bins}, n, limit, level)
        if step is not None:
            yield stratum, rule, step / STEPS

    schema = T.StructType([strata.schema["stratum"], *T.StructType.fromDDL("rule string, cutoff double")])
    return (map_rows(strata, schema, lambda: choose)
            .groupBy("stratum")
            .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules``, the rules whose cutoff a row exceeds, to measured rows with a ``stratum``."""
    cutoffs = stored(cutoffs.withColumnRenamed("stratum", "of"))
    if cutoffs.count() <= BROADCAST_ROWS:
        cutoffs = F.broadcast(cutoffs)
    joined = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    failed = F.array_compact(F.array(*[
        F.when(F.expr(share) > F.col("cutoffs")[name], F.lit(name)) for name, share in RULES.items()]))
    return joined.withColumn("failed_rules", failed).drop("of", "cutoffs")


def _cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    marks = labels.select(F.col("doc_id").alias("marked"), "quality").dropDuplicates(["marked"])
    return fit_cutoffs(measured.join(marks, F.col("doc_id") == F.col("marked")))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document's counts, whether the base rules reject it, and whether it is kept."""
    start(spark)
    tables = Tables(spark, base)
    measured = stored(measures(tables.documents, F.col("doc_id"), F.col("lang")).select(
        "kept.doc_id", F.col("kept.lang").alias("stratum"), "*").drop("kept"))
    judged = judge(measured, _cutoffs(measured, tables.labels))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the fitted cutoffs, unchanged."""
    narrow = measures(docs, F.col("doc_id"), F.col("lang")).select(
        "kept.doc_id", F.col("kept.lang").alias("stratum"), "*").drop("kept")
    rows = measures(docs, whole(docs).alias("row")).select(
        F.col("kept.row").alias("row"), F.col("kept.row.lang").alias("stratum"), "*").drop("kept")
    judged = judge(rows, _cutoffs(narrow, labels))
    return judged.filter(~base_failed() & (F.size("failed_rules") == 0)).select("row.*")
