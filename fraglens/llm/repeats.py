"""Removes long passages that occur more than once, byte by byte, within and across documents.

A byte goes if any string of 200 bytes that covers it also starts at another
place. To find such strings without sorting all suffixes, every window of 200
bytes picks an anchor from its own content: the 16-byte piece in it with the
smallest hash. Equal windows pick equal anchors, and neighbouring windows
mostly share one, so there is about one anchor per hundred bytes.

Only windows whose anchor occurs elsewhere can be repeated. Where the whole
stretch of windows around an anchor is repeated, its hash tells. The other
stretches are brought together by anchor, one of each content, and their
windows are compared one by one. An anchor with too many bytes for one task has
the hashes of its windows counted instead, which spreads them over all tasks.
A stretch that one document repeats, as periodic text does, travels once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.rows import map_rows, start, text_bytes
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: Bytes in a repeated string, and in the piece that serves as its anchor.
LENGTH = 200
PIECE = 16
#: Bytes of text compared in one task.
CELL_BYTES = 8_000_000
#: Anchors whose stretches have more bytes than this are not compared in one task.
CROWD_BYTES = 1_000_000
#: Anchors with about this many stretches or more are not even gathered in one task to see how they differ.
HOT_STRETCHES = 10_000

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
#: A random-looking number for each byte value.
VALUES = (np.arange(1, 257, dtype=np.uint64) * MIX) ^ ((np.arange(1, 257, dtype=np.uint64) * MIX) >> np.uint64(29))


def _pieces(text: bytes) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    n = len(text) - PIECE + 1
    words = np.empty(n + 8, np.uint64)
    for k in range(8):
        part = np.frombuffer(text, "<u8", (len(text) - k) // 8, k)
        words[k::8] = part[:len(words[k::8])]
    found = (words[:n] * MIX) ^ (words[8:8 + n] >> np.uint64(7))
    found = (found ^ (found >> np.uint64(32))) * MIX
    return found ^ (found >> np.uint64(29))


def stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in order, with the first and last start of the windows that pick each."""
    windows = len(text) - length + 1
    if windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashed = _pieces(text)
    n, width = len(hashed), length - PIECE + 1
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    keys[:n] = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    picked = np.minimum(after[:windows], before[width - 1:width - 1 + windows]) & np.uint64(0xFFFFFFFF)
    first = np.concatenate([[0], np.flatnonzero(np.diff(picked)) + 1])
    last = np.concatenate([first[1:] - 1, [windows - 1]])
    return hashed[picked[first].astype(np.int64)].view(np.int64), first, last


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A hash of the ``length`` bytes from each start on, the same wherever they stand."""
    n = len(data)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE, np.uint64)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, INVERSE, np.uint64)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * powers[:n], dtype=np.uint64)])
    return (sums[starts + length] - sums[starts]) * back[starts]


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """Per text, the runs (first start, last start) of windows that occur more than once in all texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([np.arange(e - len(t), e - length + 1) for t, e in zip(texts, ends.tolist())])
    _, number, times = np.unique(window_hashes(data, starts, length), return_inverse=True, return_counts=True)
    twice = np.zeros(len(data) + 1, bool)
    twice[starts[times[number] > 1]] = True
    found = []
    for text, end in zip(texts, ends.tolist()):
        marks = np.concatenate([[False], twice[end - len(text):end], [False]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(marks)).reshape(-1, 2)
        found.append([(a, b - 1) for a, b in edges.tolist()])
    return found


def _compare(table: pa.Table, length: int) -> pa.Table:
    rows = [(doc_id, at + a, at + b + length) for doc_id, at, runs in zip(
        table["doc_id"].to_pylist(), table["first"].to_pylist(),
        repeated_windows(table["stretch"].to_pylist(), length)) for a, b in runs]
    return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(("doc_id", "begin", "end"))})


def _blocks(hashes: np.ndarray) -> list[np.ndarray]:
    """The hashes of a stretch's windows, cut where the windows' own content says so, about every 16."""
    return np.split(hashes, np.flatnonzero(hashes[1:] % np.uint64(16) == 0) + 1)


def _crowded_spans(texts: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """(doc_id, begin, end): bytes of repeated windows among the stretches (doc_id, first, last).

    Equal runs of windows are cut into equal blocks. A block that occurs twice
    is repeated as a whole; of each different block, the windows are counted
    once. A window that always stands between the same two neighbours is left
    out: these are repeated if it is, and so on to the ends of the run. The
    windows of a stretch start less than ``length`` bytes apart, so the two at
    the ends of a run cover all bytes between them.
    """
    wanted = crowded.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("first", "last")).alias("wanted"))

    def blocks(doc_id, text, wanted):
        for w in wanted:
            data, at = np.frombuffer(text[w["first"]:w["last"] + length], np.uint8), w["first"]
            for part in _blocks(window_hashes(data, np.arange(len(data) - length + 1), length)):
                yield doc_id, at, xxhash.xxh3_64_intdigest(part.tobytes()) - (1 << 63), part.view(np.int64)
                at += len(part)
    found = stored(map_rows(
        texts.join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted"),
        "doc_id long, begin long, block long, hashes array<long>", lambda: blocks))
    # Stored, so that the joins can split what very many documents share.
    distinct = stored(found.groupBy("block").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "begin")).alias("place"), F.first("hashes").alias("hashes")))
    windows = distinct.select("copies", "place", "hashes", F.posexplode("hashes").alias("at", "hash"))
    beside = windows.select("copies", "hash", F.get("hashes", F.col("at") - 1).alias("before"),
                            F.get("hashes", F.col("at") + 1).alias("after"))
    inside = " AND ".join(f"count({side}) = count(*) AND min({side}) = max({side})" for side in ("before", "after"))
    twice = stored(beside.groupBy("hash").agg(F.expr(f"sum(copies) > 1 AND NOT coalesce({inside}, false)").alias("ends"))
                   .filter("ends").select("hash"))
    begin = F.col("place.begin") + F.col("at")
    single = windows.filter("copies = 1").select("place", "at", "hash").join(twice, "hash").select(
        "place.doc_id", begin.alias("begin"), (begin + length).alias("end"))
    several = found.join(distinct.filter("copies > 1").select("block"), "block").select(
        "doc_id", "begin", (F.col("begin") + F.size("hashes") - 1 + length).alias("end"))
    return single.unionByName(several)


def _texts(docs: DataFrame) -> DataFrame:
    """The texts of documents with an id. Joins that read them this one way share one shuffle of all texts."""
    return docs.filter("doc_id IS NOT NULL").select("doc_id", text_bytes().alias("text"))


def _hot_anchors(found: DataFrame, hot_stretches: int) -> list[int]:
    """At most 1,000 of the most frequent anchors. They only decide which way a stretch is compared."""
    top = found.agg(F.expr("approx_top_k(anchor, 1000, 10000)").alias("top")).first().top or []
    return [t["item"] for t in top if t["count"] >= hot_stretches]


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd_bytes: int = CROWD_BYTES,
                   hot_stretches: int = HOT_STRETCHES) -> DataFrame:
    """(doc_id, begin, end): stretches of bytes covered by repeated strings; they may overlap."""
    texts = _texts(docs)

    def digest(doc_id, text):
        own = {}
        for anchor, first, last in zip(*(x.tolist() for x in stretches(text, length))):
            mark = xxhash.xxh3_64_intdigest(text[first:last + length]) - (1 << 63)
            own.setdefault((anchor, mark, last - first), []).append(first)
        for (anchor, mark, more), firsts in own.items():
            yield doc_id, anchor, mark, firsts[0], firsts[0] + more, firsts[1:] or None
    found = map_rows(texts, "doc_id long, anchor long, mark long, first long, last long, again array<long>", lambda: digest)
    hot = F.col("anchor").isin(_hot_anchors(found, hot_stretches))
    # Stretches around a hot anchor meet only their own copies here; all of them count as differing and crowded.
    meet = F.when(hot, F.xxhash64("anchor", "mark")).otherwise(F.col("anchor"))
    size = f"sum(last - first + {length}) OVER (PARTITION BY meet)"
    shared = stored(
        found.select("*", hot.alias("hot"), meet.alias("meet"))
        .select("doc_id", "anchor", "first", "last", "again",
                F.expr("count(*) OVER (PARTITION BY meet, anchor, mark)").alias("copies"),
                F.expr("hot OR min(mark) OVER (PARTITION BY meet) <> max(mark) OVER (PARTITION BY meet)").alias("differ"),
                F.expr(f"hot OR {size} > {crowd_bytes}").alias("crowded"),
                F.expr("row_number() OVER (PARTITION BY meet, anchor, mark ORDER BY doc_id, first)").alias("copy"))
        .filter("copies > 1 OR again IS NOT NULL OR differ"))
    firsts = F.explode(F.concat(F.array("first"), F.coalesce("again", F.expr("cast(array() as array<bigint>)"))))
    whole = (shared.filter("copies > 1 OR again IS NOT NULL")
             .select("doc_id", firsts.alias("begin"), (F.col("last") - F.col("first") + length).alias("size"))
             .select("doc_id", "begin", (F.col("begin") + F.col("size")).alias("end")))

    differing = shared.filter("differ AND copy = 1")
    crowded, open_ = differing.filter("crowded"), differing.filter("NOT crowded")
    if not crowded.isEmpty():
        whole = whole.unionByName(_crowded_spans(texts, crowded, length))
    cells = 1 + (open_.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0) // CELL_BYTES
    wanted = open_.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct(
        F.pmod("anchor", F.lit(cells)).alias("cell"), "first", "last")).alias("wanted"))

    def cut(doc_id, text, wanted):
        return ((w["cell"], doc_id, w["first"], text[w["first"]:w["last"] + length]) for w in wanted)
    parts = (texts.join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted"))
    compared = (map_rows(parts, "cell long, doc_id long, first long, stretch binary", lambda: cut)
                .groupBy("cell").applyInArrow(lambda table: _compare(table, length), "doc_id long, begin long, end long"))
    return whole.unionByName(compared)


def remove_spans(text: bytes, spans: list) -> tuple[bytes, int]:
    """The text without the spans, and how many runs of bytes were taken out."""
    if not spans:
        return text, 0
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, [s["begin"] for s in spans], 1)
    np.add.at(edges, [s["end"] for s in spans], -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs


def drop_repeats(docs: DataFrame, length: int = LENGTH, crowd_bytes: int = CROWD_BYTES,
                 hot_stretches: int = HOT_STRETCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document; ``kept`` are its remaining UTF-8 bytes.

    Every repeated string goes, the first occurrence too. Null and empty texts
    and texts shorter than ``length`` bytes lose nothing. Documents without an
    id are neither compared nor changed.
    """
    spans = repeated_spans(docs, length, crowd_bytes, hot_stretches).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))

    def remove(doc_id, text, spans):
        kept, runs = remove_spans(text, spans)
        yield doc_id, len(text), len(text) - len(kept), runs, kept
    rows = _texts(docs).join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    others = docs.filter("doc_id IS NULL").select("doc_id", text_bytes().alias("text"))
    return map_rows(rows.unionByName(others, allowMissingColumns=True),
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", lambda: remove)


def repeat_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many bytes and runs are repeated text, and a digest of what remains."""
    start(spark)
    return drop_repeats(Tables(spark, base).documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
