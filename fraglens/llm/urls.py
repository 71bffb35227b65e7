"""Filters pages by their URL: listed rules first, a character language model for the rest.

Two variable-order Markov models are fitted, one on accepted and one on
rejected URLs. A model predicts each character from up to five before it,
blending shorter and longer contexts by how often and how variedly the context
was followed (Witten-Bell smoothing); contexts seen only once are not kept. A
URL's score is the difference of its log-likelihoods under the two models,
divided by its length. The cutoff is calibrated to lose hardly any of the
accepted URLs that were held out from fitting. The models are tables: all URLs
with a rule are counted, and each URL's characters are looked up by joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.llm.rows import start
from fraglens.session import stored
from fraglens.sources.tables import Tables


class Rule(NamedTuple):
    """Allows or blocks a host with all its subdomains, for paths that start as the rule's does."""

    site: str
    verdict: str


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)

VERDICTS = ("allow", "block")

#: Characters of context.
ORDER = 5
#: One labelled URL in so many is held out to calibrate the cutoff.
FOLDS = 5
#: Share of held-out accepted URLs that may fall below the cutoff.
MAX_LOST = 0.01

UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, SMALL),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def match_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as (site, verdict), or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.site)):
        name, _, rest = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """A row for each byte of every URL, with the ORDER bytes before it; zeros stand before the first."""
    padded = F.concat(F.lit(bytes(ORDER)), F.translate("url", UPPER, SMALL).cast("binary"))
    return (urls.withColumn("padded", padded)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.octet_length("padded") - ORDER)))
            .withColumn("gram", F.substring("padded", F.col("at"), F.lit(ORDER + 1))).drop("url", "padded", "at"))


def count_grams(urls: DataFrame) -> DataFrame:
    """(gram, allow, block): how often each gram occurs in the URLs of each verdict that are not held out.

    ``urls`` holds (url, verdict, held_out). Grams of URLs without a verdict are listed too.
    """
    return _grams(urls).groupBy("gram").agg(
        *[F.count_if((F.col("verdict") == name) & ~F.col("held_out")).alias(name) for name in VERDICTS])


def gram_gains(counts: DataFrame) -> DataFrame:
    """(gram, gain): the difference of a gram's log-likelihoods under the two models, in millionths.

    Whole numbers, so that sums do not depend on the order of rows. Each pass
    lengthens the context by a byte and blends in what the shorter one predicts.
    """
    known = None
    for order in range(ORDER + 1):
        level = (counts.groupBy(F.substring("gram", -order - 1, order + 1).alias("gram"))
                 .agg(*[F.sum(name).alias(name) for name in VERDICTS]))
        # At most 256 grams share a context.
        context = Window.partitionBy(F.substring("gram", 1, order))
        level = level.select("gram", *VERDICTS, *[column for name in VERDICTS for column in (
            F.sum(name).over(context).alias(f"{name}_total"),
            F.count_if(F.col(name) > 0).over(context).alias(f"{name}_kinds"))])
        if known is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"{name}_p") for name in VERDICTS])
        else:
            level = (level.withColumn("shorter", F.substring("gram", 2, order))
                     .join(known.withColumnRenamed("gram", "shorter"), "shorter"))
        known = level.select("gram", *[
            F.when(F.col(f"{name}_total") > min(order, 1),
                   (F.col(name) + F.col(f"{name}_kinds") * F.col(f"{name}_p"))
                   / (F.col(f"{name}_total") + F.col(f"{name}_kinds"))).otherwise(F.col(f"{name}_p")).alias(f"{name}_p")
            for name in VERDICTS])
    gain = F.log("allow_p") - F.log("block_p")
    return known.select("gram", F.round(gain * 1_000_000).cast("bigint").alias("gain"))


def score_urls(urls: DataFrame) -> DataFrame:
    """(url, verdict, held_out, score) from distinct, non-empty URLs, by the models that their verdicts teach.

    The score is the mean gain of a URL's bytes, to four decimals.
    """
    numbered = stored(urls.withColumn("number", F.monotonically_increasing_id()), "urls")
    gains = gram_gains(stored(count_grams(numbered), "url-grams"))
    scores = (_grams(numbered.select("number", "url")).join(gains, "gram")
              .groupBy("number").agg(F.round(F.avg("gain") / 1_000_000, 4).alias("score")))
    return stored(numbered.join(scores, "number").drop("number"), "url-scores")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(row, host, path, rule, verdict, score) for every row of ``pages``, by its ``url``.

    Pages that a rule fits take its verdict and teach the models; the models
    judge the others. Null and empty URLs score 0 and are allowed, as is every
    page without a rule when either verdict has no more than FOLDS URLs to learn from.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.struct("*").alias("row"), F.coalesce("url", F.lit("")).alias("url"),
                          F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ruled = parsed.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
    urls = (ruled.filter("url <> ''").select("url", F.col("rule.verdict").alias("verdict")).distinct()
            .withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0))
    labelled = urls.agg(*[F.count_if(F.col("verdict") == name) for name in VERDICTS]).first()
    if min(labelled) > FOLDS:
        scores = score_urls(urls)
        cutoff = (scores.filter("held_out AND verdict = 'allow'")
                  .agg(F.expr(f"percentile_disc({MAX_LOST}) WITHIN GROUP (ORDER BY score)")).first()[0])
        scored = (ruled.join(scores.select("url", "score"), "url", "left")
                  .withColumn("score", F.coalesce("score", F.lit(0.0))))
        allowed = F.coalesce(F.col("score") >= F.lit(cutoff), F.lit(True)) | (F.col("url") == "")
    else:
        scored = ruled.withColumn("score", F.lit(0.0))
        allowed = F.lit(True)
    by_model = F.when(allowed, "allow").otherwise("block")
    return scored.select("row", "host", "path", F.col("rule.site").alias("rule"),
                         F.coalesce("rule.verdict", by_model).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule, verdict and model score of every page."""
    start(spark)
    judged = judge_urls(Tables(spark, base).pages.select("page_id", "url"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")
