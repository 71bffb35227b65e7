"""Removes lines that repeat an earlier line, exactly or with one word changed.

A line with one word left out is a variant of it. Two lines are one edit apart
if a variant of one equals the other (a word was added or removed) or if both
have an equal variant that leaves out the same position (a word was
replaced). So every line puts out its variants as hashed keys, and lines that
meet in a key are candidates, whose edit distance is then checked on their
words. Each line is compared with the earliest one in its key only, never with
all others there. A line goes only if it is near one that stays, so a chain of
small changes does not take lines along that resemble nothing kept.

Variants are many, so only lines that can have a partner put them out: one
edit leaves the first or the last half of a line as it was.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.rows import map_rows, start, text_bytes, whole
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: Shorter lines go only as exact repeats: with one word changed, they need not be copies.
MIN_WORDS = 5
#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def _digest_lines(doc_id: int, text: bytes):
    """Per line with a word: its number, a hash of its words, and hashes of its halves if it is long enough."""
    for number, line in enumerate(text.split(b"\n")):
        words = line.split()
        n = len(words)
        halves = set()
        if n >= MIN_WORDS:
            halves = {_hash([b"<", *words[:q]]) for q in {n // 2, (n - 1) // 2}}
            halves |= {_hash([b">", *words[n - q:]]) for q in {n // 2, (n - 1) // 2}}
        if words:
            yield doc_id, number, _hash(words), sorted(halves)


def variants(words: list[bytes]) -> np.ndarray:
    """Hashes of the whole line and then of the line without each of its words in turn."""
    n = len(words)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE, np.uint64)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:n], dtype=np.uint64)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE)
    return np.concatenate([sums[-1:], without]).view(np.int64)


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word was added, removed or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def _candidates(lines: DataFrame) -> DataFrame:
    """The first places of distinct lines that share a half with a different line."""
    distinct = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("place"), F.first("halves").alias("halves"))
    halves = distinct.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("half")
    paired = halves.join(shared, "half").select("line").distinct()
    return distinct.join(paired, "line").select("place.doc_id", "place.number", "line")


def _settle(near: DataFrame) -> DataFrame:
    """Of the pairs (line, earlier), the lines that go, as an earlier line near them stays.

    Each step decides at least the earliest open line, and mostly nearly all:
    the steps are about half as many as the longest chain of near lines has links.
    """
    near = stored(near)
    gone = near.select("line").limit(0)
    while not near.isEmpty():
        undecided = near.select(F.col("line").alias("of"))
        found = stored(near.join(undecided, F.col("earlier") == F.col("of"), "left_anti").select("line").distinct())
        decided = found.select(F.col("line").alias("of"))
        near = stored(near.join(decided, F.col("line") == F.col("of"), "left_anti")
                      .join(decided, F.col("earlier") == F.col("of"), "left_anti"))
        gone = gone.unionByName(found)
    return gone


def _near(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, earlier): hashes of lines that are one edit away from an earlier, different line."""
    wanted = _candidates(lines).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("number", "line")).alias("wanted"))

    def pick(doc_id, text, wanted):
        lines = text.split(b"\n")
        return ((doc_id, w["number"], w["line"], b" ".join(lines[w["number"]].split())) for w in wanted
                if w["number"] < len(lines))
    texts = stored(map_rows(
        docs.select("doc_id", text_bytes().alias("text")).join(wanted, F.col("doc_id") == F.col("id"))
        .select("doc_id", "text", "wanted"),
        "doc_id long, number int, line long, words binary", lambda: pick))
    keys = map_rows(texts, "doc_id long, number int, line long, keys array<long>",
                    lambda: lambda *row: [(*row[:3], variants(row[3].split()))])
    place = F.struct("doc_id", "number", "line").alias("place")
    met = keys.select(place, F.posexplode("keys").alias("at", "key"))
    firsts = F.expr("min(if(at = 0, place, null)) OVER (PARTITION BY key)").alias("full")
    shorter = F.expr("min(if(at > 0, place, null)) OVER (PARTITION BY key)").alias("shorter")
    same = F.expr("min(place) OVER (PARTITION BY key, at)").alias("same")
    rivals = met.select("place", "at", firsts, shorter, same).select(
        "place", F.explode(F.array(F.when(F.col("at") > 0, F.col("full")).otherwise(F.col("shorter")),
                                   F.when(F.col("at") > 0, F.col("same")))).alias("rival"))
    pairs = rivals.filter("rival < place AND rival.line <> place.line").select(
        F.col("place.line").alias("line"), F.col("rival.line").alias("earlier")).distinct()
    words = texts.select(F.col("line").alias("of"), "words")
    checked = (pairs.join(words, F.col("line") == F.col("of")).select("line", "earlier", F.col("words").alias("a"))
               .join(words, F.col("earlier") == F.col("of")).select("line", "earlier", "a", F.col("words").alias("b")))
    return map_rows(checked, "line long, earlier long", lambda: lambda line, earlier, a, b: (
        [(line, earlier)] if within_one_edit(a.split(), b.split()) else []))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, number) of every line that repeats an earlier one; lines count from 0.

    Earlier means a smaller doc_id, or the same document and a smaller number.
    Words are compared as they are, white space between them is ignored. Lines
    without a word, and null and empty texts, repeat nothing. Rows with the same
    doc_id and text count once; documents without an id neither lose lines nor
    take others'.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    lines = stored(map_rows(docs.select("doc_id", text_bytes().alias("text")),
                            "doc_id long, number int, line long, halves array<long>", lambda: _digest_lines))
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"))
    near = _settle(_near(docs, lines)).withColumnRenamed("line", "near")
    keep = (first.join(near, F.col("line") == F.col("near"), "left")
            .select(F.col("line").alias("of"), F.when(F.col("near").isNull(), F.col("first")).alias("first")))
    return (lines.join(keep, F.col("line") == F.col("of"))
            .filter(~F.struct("doc_id", "number").eqNullSafe(F.col("first")))
            .select("doc_id", "number").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns and all rows stay."""
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("number").alias("gone"))
    row = whole(docs).alias("row")
    joined = docs.select(row).join(gone, F.col("row.doc_id") == F.col("id"), "left")
    left = F.filter(F.split("row.text", "\n", -1), lambda _line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many lines repeat earlier ones, and which."""
    start(spark)
    docs = Tables(spark, base).documents
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("id")).agg(F.sort_array(F.collect_set("number")).alias("gone"))
    return docs.select("doc_id").join(gone, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("gone", F.expr("cast(array() as array<int>)")).alias("removed_lines"))
