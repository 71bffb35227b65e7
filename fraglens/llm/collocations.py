"""Phrases whose words stand together more often than chance would have it, per language.

Every word opens a window: itself and up to four following words of the same
piece of text. Each task keeps the windows of its texts as a stream of counts
in prefix order, so that all windows with the same first words lie side by
side, and cuts the stream at boundaries that all tasks share. The streams of
one part are put together in the same order, where the occurrences of a phrase
are those of the windows that begin with it. A phrase that a boundary cuts
through is counted on both sides and added up afterwards.

Counts of first parts and of remaining parts then come from two joins of sorted
tables that move in step, one in prefix and one in suffix order; no table of
counts has to fit memory. A phrase can only be frequent if its parts are, so
rare ones leave early without changing any count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraglens.llm.rows import map_rows, start, text_bytes
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: Words in the longest phrase.
LONGEST = 5
#: Occurrences that a phrase needs.
LEAST = 100
#: Phrases returned for each language.
BEST = 2000
#: Bytes of text whose windows a task sorts at a time.
BLOCK_BYTES = 8_000_000
#: Bytes of text whose windows make up a part of a stream; a part has to fit a worker's memory.
PART_BYTES = 16_000_000
#: Sampled windows for each part, which place the boundaries. They decide sizes, never counts.
SAMPLES = 50

BREAK = b"."
#: A-Z to a-z, every character that ends a piece to BREAK, and tabs to spaces.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b
               for b in range(256))

Cuts = dict[str, list[tuple[bytes, ...]]]


def _sample(part_bytes: int) -> Callable:
    """Takes windows at even distances, as many as the text's length calls for."""
    def one(lang: str, text: bytes) -> Iterator[tuple]:
        shift = crc32(text) / 2**32
        for i in range(int(len(text) * SAMPLES / part_bytes + shift)):
            at = int((i + shift) * part_bytes / SAMPLES) % len(text)
            piece = text[at:at + 400].translate(PIECES).split(BREAK)[0]
            words = piece.split()[1:-1][:LONGEST]
            if words:
                yield lang, b" ".join(words)
    return one


def boundaries(texts: DataFrame, part_bytes: int = PART_BYTES) -> Cuts:
    """Where to cut each language's stream so that its parts are of about equal size."""
    found = defaultdict(list)
    for lang, window in map_rows(texts, "lang string, window binary", lambda: _sample(part_bytes)).collect():
        found[lang].append(tuple(bytes(window).split(b" ")))
    return {lang: sorted(set(sorted(windows)[SAMPLES::SAMPLES])) for lang, windows in found.items()}


def _packed(columns: list[np.ndarray]) -> bytes:
    """Integer columns, compressed with bytes of equal weight side by side."""
    values = np.concatenate(columns).astype(np.int32)
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    values = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T
    return np.ascontiguousarray(values).view(np.int32).reshape(LONGEST + 1, -1)


def _place(keys: list[np.ndarray], wanted: list[int]) -> int:
    """Position of the first window that isn't before the wanted one."""
    low, high = 0, len(keys[0])
    for key, value in zip(keys, wanted):
        part = key[low:high]
        low, high = low + np.searchsorted(part, value), low + np.searchsorted(part, value, "right")
    return int(low)


def _stream(lang: str, texts: list[bytes], cuts: list[tuple[bytes, ...]]) -> Iterator[tuple]:
    """The windows of some texts in prefix order with their counts, cut into parts."""
    tokens = BREAK.join(texts).replace(BREAK, b" . ").split()
    words = sorted(set(tokens) - {BREAK})
    ranks = dict(zip(words, range(1, len(words) + 1))) | {BREAK: 0}
    codes = np.fromiter(map(ranks.__getitem__, tokens), np.int32, len(tokens))
    del tokens
    columns = [codes]
    for step in range(1, LONGEST):
        after = np.concatenate([codes[step:], np.zeros(min(step, len(codes)), np.int32)])
        columns.append(np.where(columns[-1] > 0, after, 0))
    columns = [c[codes > 0] for c in columns]
    if not len(columns[0]):
        return
    bits = (len(words) + 1).bit_length()
    together = 63 // bits

    def joined(values: list) -> list:
        keys = []
        for at in range(0, LONGEST, together):
            key = values[at] * 1
            for value in values[at + 1:at + together]:
                key = (key << bits) | value
            keys.append(key)
        return keys

    keys = joined([c.astype(np.int64) for c in columns])
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    first = np.flatnonzero(fresh)
    counts = np.diff(np.append(first, len(order)))
    keys, columns = [key[first] for key in keys], [c[order[first]] for c in columns]

    edges = [0]
    for cut in cuts:
        wanted = [0] * LONGEST
        for i, word in enumerate(cut):
            wanted[i] = bisect_left(words, word) + 1
            if word not in ranks:
                break
        edges.append(_place(keys, joined(wanted)))
    for part, (low, high) in enumerate(zip(edges, edges[1:] + [len(first)])):
        if low < high:
            used = np.zeros(len(words) + 1, bool)
            for c in columns:
                used[c[low:high]] = True
            used[0] = False
            new = np.cumsum(used)
            new[0] = 0
            yield (lang, part,
                   zstandard.compress(b" ".join([words[i - 1] for i in np.flatnonzero(used)]), 1),
                   _packed([new[c[low:high]] for c in columns] + [counts[low:high]]))


def _streams(cuts: Cuts) -> Callable:
    """Collects a task's texts by language, and gives out their windows block by block."""
    def begin():
        texts: dict[str, list[bytes]] = defaultdict(list)
        held = 0

        def flush() -> Iterator[tuple]:
            while texts:
                lang, found = texts.popitem()
                yield from _stream(lang, found, cuts.get(lang, []))

        def one(lang: str, text: bytes):
            nonlocal held
            texts[lang].append(text.translate(PIECES))
            held += len(text)
            if held < BLOCK_BYTES:
                return ()
            held = 0
            return flush()
        one.rest = flush
        return one
    return begin


def _merge(part: pa.Table, edges: set[bytes], least: int) -> list[tuple[bytes, int, int]]:
    """(phrase, words, occurrences) of the frequent phrases of one part of a stream.

    ``edges`` are the phrases that the part's boundaries cut through: their
    counts here may be incomplete and are given out whatever they are. The
    empty phrase stands for all words.
    """
    lists = [zstandard.decompress(w).split(b" ") for w in part["words"].to_pylist()]
    words = sorted(set().union(*lists))
    ranks = dict(zip(words, range(1, len(words) + 1)))
    blocks = []
    for found, packed in zip(lists, part["windows"].to_pylist()):
        block = _unpacked(packed)
        new = np.fromiter(map(ranks.__getitem__, found), np.int32, len(found))
        blocks.append(np.vstack([np.append(np.int32(0), new)[block[:LONGEST]], block[LONGEST:]]))
    windows = np.hstack(blocks)
    del blocks, lists

    width = len(words) + 1
    out = [(b"", 0, int(windows[LONGEST].sum(dtype=np.int64)))]
    phrases, begun = [b""], np.zeros(windows.shape[1], np.int64)
    for n in range(1, LONGEST + 1):
        going = windows[n - 1] > 0
        windows, begun = windows[:, going], begun[going]
        keys, inverse = np.unique(begun * width + windows[n - 1], return_inverse=True)
        counts = np.bincount(inverse, weights=windows[LONGEST], minlength=len(keys)).astype(np.int64)
        keep = counts >= least
        for edge in edges:
            parts = edge.split(b" ")
            before = b" ".join(parts[:-1])
            if len(parts) == n and before in phrases and parts[-1] in ranks:
                key = phrases.index(before) * width + ranks[parts[-1]]
                at = np.searchsorted(keys, key)
                if at < len(keys) and keys[at] == key:
                    keep[at] = True
        phrases = [(phrases[key // width] + b" " + words[key % width - 1]).lstrip(b" ") for key in keys[keep].tolist()]
        out += zip(phrases, [n] * len(phrases), counts[keep].tolist())
        staying = keep[inverse]
        begun = (np.cumsum(keep) - 1)[inverse[staying]]
        windows = windows[:, staying]
        if not len(phrases):
            break
    return out


def phrase_counts(docs: DataFrame, least: int = LEAST, part_bytes: int = PART_BYTES) -> DataFrame:
    """(lang, phrase, words, f) for every phrase of up to five words with at least ``least`` occurrences.

    The row with ``words`` 0 and an empty phrase holds the number of all words
    of its language. A null language counts as ``und``, a null text as empty.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), text_bytes().alias("text"))
    cuts = boundaries(texts, part_bytes)
    streams = map_rows(texts, "lang string, part int, words binary, windows binary", _streams(cuts))

    def merged(key: tuple, part: pa.Table) -> pa.Table:
        lang, number = key[0].as_py(), key[1].as_py()
        near = [cut for cut in cuts.get(lang, [])[max(number - 1, 0):number + 1]]
        edges = {b" ".join(cut[:n]) for cut in near for n in range(1, len(cut) + 1)}
        phrases, words, found = zip(*_merge(part, edges, least))
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                         "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "words": pa.array(words, pa.int32()), "f": pa.array(found, pa.int64())})

    parts = streams.groupBy("lang", "part").applyInArrow(merged, "lang string, phrase string, words int, f long")
    return (parts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
            .filter((F.col("words") == 0) | (F.col("f") >= least)))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, part_bytes: int = PART_BYTES) -> DataFrame:
    """Each language's best phrases of two to five words, by how far they exceed chance.

    A phrase with ``a`` occurrences is cut after its first words. With ``l``
    occurrences of the first part, ``r`` of the rest and ``n`` words in all, the
    cut scores floor(1000 * a * n / (l * r)), and the lowest-scoring cut counts
    (of equal ones that with the shortest first part). Phrases that never occur
    outside one longer phrase are left out. Without documents or frequent
    phrases the result is empty; repeated rows count each time.
    """
    counts = stored(phrase_counts(docs, least, part_bytes), "phrase-counts")
    parts = counts.filter("words > 0").select("lang", "phrase", "f")
    phrases = counts.filter("words > 1")
    cut = phrases.select("lang", "phrase", F.col("f").alias("a"), "words",
                         F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    first = F.expr("substring_index(phrase, ' ', k)")
    rest = F.expr("substring_index(phrase, ' ', k - words)")
    in_prefix_order = parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    in_suffix_order = parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    split = (cut.withColumns({"first": first, "rest": rest})
             .join(in_prefix_order.hint("merge"), ["lang", "first"])
             .join(in_suffix_order.hint("merge"), ["lang", "rest"]))

    # One language may hold most phrases, so its total is laid out once for each of 64 shares.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    totals = counts.filter("words = 0").select("lang", F.col("f").alias("n"),
                                               F.explode(F.expr("sequence(0L, 63L)")).alias("share"))
    a, n, l, r = (f"cast({c} as decimal(38,0))" for c in "anlr")
    score = F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")
    scored = (split.withColumn("share", share).join(totals, ["lang", "share"])
              .withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    longer = (phrases.filter("words > 2")
              .select("lang", "f", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                                                     F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    alone = (scored.join(longer, ["lang", "phrase"], "left")
             .filter(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    by_score = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("lang", share).orderBy(*by_score)
    ahead = alone.withColumn("rank", F.row_number().over(shares)).filter(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by_score)).cast("long"))
    return ranked.filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the stored documents."""
    start(spark)
    return collocations(Tables(spark, base).documents)
