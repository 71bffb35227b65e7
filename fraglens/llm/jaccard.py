"""Joins documents whose sets of word shingles have a Jaccard similarity above a threshold.

Equal sets are joined first, so only one document per distinct set goes on.
Each other set is dealt by hash into parts, more of them than shingles by which
two similar sets can differ. Every shingle that only one set has spoils one part,
so similar sets must have several parts in common, while documents that merely
quote the same passage hardly ever share a whole part. Only documents with
enough equal parts are gathered into families, and only members of a family are
compared.

Within a family all shingles get one order, rare before common. Two similar sets
must share shingles near their beginnings, and the longer the prefixes looked at,
the more of them: prefixes longer by l - 1 shingles must share at least l. Each
document takes the prefix length for which looking up its shingles and verifying
the documents expected to pass costs least. A pair is verified exactly once its
prefixes share enough.

A family of any size is cut into blocks of bounded size and each pair of
blocks is compared by a task of its own. Documents already linked through
others are not verified again, so a task returns at most one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.rows import LOWER, map_rows, start, text_bytes
from fraglens.operators.components import components
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: Words in a shingle, and the similarity, in percent, from which documents are linked.
SHINGLE = 4
SIMILARITY = 85
#: Shingles and documents in one block of a family.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000
#: Similar sets share one part more for so many shingles.
SPARE_SHARE = 32
#: Documents that may hold a part for it to be counted pair by pair.
FEW_HOLDERS = 32
#: Longest extension of a prefix within a family, and the cost of verifying a pair in looked-up postings.
MAX_EXTRA = 8
VERIFY_COST = 50

MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; shorter texts are one shingle."""
    words = text.translate(LOWER).split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    size = min(width, n)
    found = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        found = (found ^ hashed[k:k + len(found)]) * MIX
        found ^= found >> np.uint64(29)
    return np.unique(found)


def required(sizes: np.ndarray, similarity: int) -> np.ndarray:
    """Shingles that a set of each size must share with any set similar to it."""
    return -(-similarity * sizes // 100)


def unshared(size: int, similarity: int) -> int:
    """Most shingles that only one of two similar sets has, if the smaller set has ``size``."""
    return (100 - similarity) * size // similarity


@lru_cache(maxsize=None)
def parts(top: int, similarity: int) -> int:
    """Number of parts for sets of up to ``top`` shingles: enough parts will hold a shingle."""
    filled = unshared(top, similarity) + 1 + top // SPARE_SHARE
    n = filled
    while n * (1 - (1 - 1 / n) ** top) < filled - 0.5:
        n += 1 + n // 16
    return n


def size_classes(size: int, similarity: int) -> Iterator[int]:
    """Largest sizes of the classes in which a set meets similar sets: its own and those of smaller partners.

    Two sets meet in the class of the smaller one.
    """
    least, top = -(-similarity * size // 100), 1
    while True:
        if top >= least:
            yield top
        if top >= size:
            return
        top = max(top + 1, top * 3 // 2)


def part_hashes(found: np.ndarray, similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """For sorted distinct shingles, hashes of the parts they are dealt into, and how many a similar set has too.

    Parts without a shingle tell nothing. If so many are empty that a similar
    set need not share another, the shingles are dealt once more in another
    way; as such a partner has the same empty parts, it does so too.
    """
    for top in size_classes(len(found), similarity):
        n = parts(top, similarity)
        bounds = np.arange(1, n, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // n)
        for deal in count():
            dealt = np.sort(_mixed(found ^ np.uint64(deal))) if deal else found
            edges = np.concatenate([[0], np.searchsorted(dealt, bounds), [len(dealt)]])
            full = np.flatnonzero(np.diff(edges))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(dealt, dtype=np.uint64)])
            place = _mixed(full.astype(np.uint64) + np.uint64((top << 20) + (deal << 52)))
            shared = len(full) - unshared(min(len(found), top), similarity)
            yield max(shared, 1), _mixed((sums[edges[full + 1]] - sums[edges[full]]) ^ place)
            if shared > 0:
                break


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def _survey(width: int):
    """Per document its set's size and fingerprint."""
    def one(doc_id: int, text: bytes):
        found = shingles(text, width)
        return [(doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()))]
    return lambda: one


def _parts(width: int, similarity: int):
    """Per distinct set of a task, the hashes of its parts and how many of them any similar set has too."""
    def begin():
        seen: set[bytes] = set()

        def one(doc_id: int, text: bytes):
            found = shingles(text, width)
            mark = xxhash.xxh3_128_digest(found.tobytes())
            if mark in seen or not len(found):
                return
            seen.add(mark)
            for need, hashes in part_hashes(found, similarity):
                yield doc_id, need, hashes.view(np.int64)
        return one
    return begin


def link_sets(ids: list[int], sets: list[np.ndarray], similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected; ids name the sets."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    often = np.bincount(token)
    place = np.empty(len(often), np.int64)
    place[np.argsort(often, kind="stable")] = np.arange(len(often))
    need = required(sizes, similarity)
    prefixes, extra = [], np.ones(m, np.int64)
    for x in range(m):
        own = token[starts[x]:starts[x + 1]]
        own = own[np.argsort(place[own])]
        base = sizes[x] - need[x]
        lookups = np.cumsum(often[own])
        options = np.arange(1, min(MAX_EXTRA, need[x]) + 1)
        cost = lookups[base + options - 1] * (1 + VERIFY_COST / options)
        extra[x] = options[np.argmin(cost)]
        prefixes.append(own[:base + extra[x]])
    lengths = np.array([len(p) for p in prefixes])
    flat = np.concatenate(prefixes)
    order = np.argsort(flat, kind="stable")
    holder = np.repeat(np.arange(m), lengths)[order]
    edges = np.searchsorted(flat[order], np.arange(len(often) + 1))
    group = np.arange(m)
    mine = np.zeros(len(often), bool)
    links = []
    for x in range(1, m):
        found = [holder[edges[t]:edges[t + 1]] for t in prefixes[x].tolist() if edges[t + 1] - edges[t] > 1]
        if not found:
            continue
        shared = np.bincount(np.concatenate(found), minlength=m)[:x]
        other = np.flatnonzero((shared >= np.minimum(extra[:x], extra[x])) & (group[:x] != group[x])
                               & (sizes[:x] >= need[x]) & (need[:x] <= sizes[x]))
        if not len(other):
            continue
        own = token[starts[x]:starts[x + 1]]
        mine[own] = True
        both = np.array([np.count_nonzero(mine[token[starts[y]:starts[y + 1]]]) for y in other.tolist()])
        mine[own] = False
        for y in other[100 * both >= similarity * (sizes[other] + sizes[x] - both)].tolist():
            if group[y] != group[x]:
                links.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    return links


def _compare(table: pa.Table, similarity: int) -> pa.Table:
    """The links found in one cell, family by family."""
    order = np.argsort(table["family"].to_numpy(), kind="stable")
    family, ids = table["family"].to_numpy()[order], table["doc_id"].to_numpy()[order]
    packed = table["tokens"].to_pylist()
    sets = [np.frombuffer(packed[i], np.uint64) for i in order.tolist()]
    cuts = [0, *(np.flatnonzero(np.diff(family)) + 1).tolist(), len(family)]
    links = [link for a, b in zip(cuts, cuts[1:]) for link in link_sets(ids[a:b].tolist(), sets[a:b], similarity)]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def group_documents(docs: DataFrame, width: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id): the groups that documents form by links of similarity.

    A group is named by its smallest doc_id. Null texts and texts without
    words have no shingles and stay alone. Rows that repeat a doc_id count as
    one document, with the smaller set if their texts differ; documents
    without an id have no group. ``similarity``, in percent, must be above 50.
    """
    if not 50 < similarity <= 100:
        raise ValueError(f"similarity must be above 50 and at most 100, not {similarity}")
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", text_bytes().alias("text"))
    sets = stored(map_rows(texts, "doc_id long, size long, mark binary", _survey(width)).groupBy("doc_id")
                  .agg(F.min(F.struct("size", "mark")).alias("least")).select("doc_id", "least.*"))
    first = sets.filter("size > 0").groupBy("mark").agg(F.min("doc_id").alias("first"))
    named = stored(sets.join(first, "mark", "left").select(
        "doc_id", "size", F.coalesce(F.when(F.col("size") > 0, F.col("first")), "doc_id").alias("first")))

    dealt = map_rows(texts, "doc_id long, need int, parts array<long>", _parts(width, similarity))
    met = candidates(dealt.select("doc_id", "need", F.explode("parts").alias("part")))
    to_first = named.select(F.col("doc_id").alias("id"), "first")
    met = (met.join(to_first, F.col("a") == F.col("id")).select("first", "b").withColumnRenamed("first", "a")
           .join(to_first, F.col("b") == F.col("id")).select("a", F.col("first").alias("b")).filter("a <> b"))
    links = _links(texts, named, components(met), similarity, width)
    groups = components(links)
    return (named.join(groups, F.col("first") == F.col("node"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")))


def candidates(held: DataFrame) -> DataFrame:
    """(a, b) edges that connect all documents which may be similar, from the parts of their sets.

    ``held`` has a row for each document and part, with the number ``need`` of
    parts that any similar document must share. Parts with few holders are
    counted for each pair of them, so documents that merely share one or two by
    chance stay apart. A part with many holders connects them all, but only
    those whose parts could make up the number needed.
    """
    shared = stored(_held_by_several(held), "shared-parts")
    enough = (shared.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n"), F.min("need").alias("least"))
              .filter("n >= least").select("id"))
    shared = stored(_held_by_several(shared.join(enough, F.col("doc_id") == F.col("id"))), "shared-parts")
    few = (shared.filter(F.col("holders") <= FEW_HOLDERS).groupBy("part")
           .agg(F.array_sort(F.collect_list(F.struct("doc_id", "need"))).alias("all")))
    pair = F.struct(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"),
                    F.least("one.need", "other.need").alias("need"))
    pairs = (few.select("all", F.posexplode("all").alias("at", "one"))
             .select("one", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("other")).select(pair.alias("p"))
             .select("p.*").groupBy("a", "b").agg(F.count("*").alias("n"), F.min("need").alias("need")))
    pairs = stored(pairs, "pairs")

    best = (pairs.select("n", F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.max("n").alias("best")))
    many = shared.filter(F.col("holders") > FEW_HOLDERS)
    able = (many.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n"), F.min("need").alias("least"))
            .join(best, "id", "left").filter("n + coalesce(best, 0) >= least").select("id"))
    centres = (many.join(able, F.col("doc_id") == F.col("id")).groupBy("part")
               .agg(F.min("doc_id").alias("b")))
    crowds = many.join(able, F.col("doc_id") == F.col("id")).join(centres, "part").select(F.col("doc_id").alias("a"), "b")
    return pairs.filter("n >= need").select("a", "b").unionByName(crowds.filter("a <> b").distinct())


def _held_by_several(held: DataFrame) -> DataFrame:
    """The rows whose part has several holders, with their number."""
    return (held.select("doc_id", "need", "part").withColumn("holders", F.expr("count(*) OVER (PARTITION BY part)"))
            .filter("holders > 1"))


def _links(texts: DataFrame, named: DataFrame, families: DataFrame, similarity: int, width: int) -> DataFrame:
    """Compares the members of each family, block against block."""
    members = stored(families.join(named.select("doc_id", "size"), F.col("node") == F.col("doc_id")).select(
        F.col("component").alias("family"), "doc_id", "size"))
    blocks = F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS))
    shape = members.groupBy("family").agg(blocks.cast("int").alias("blocks"))
    packs = 1 + (members.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES
    # Stored, so that its size is known before the texts are joined: few members need no shuffle of all texts.
    member = stored(members.join(shape, "family").select(
        F.col("doc_id").alias("id"), "family", "blocks",
        F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"),
        F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("family"), F.lit(packs)))
        .otherwise(F.col("family")).alias("pack")))
    sets = map_rows(
        texts.join(member, F.col("doc_id") == F.col("id")).select("doc_id", "family", "pack", "block", "blocks", "text"),
        "doc_id long, family long, pack long, block int, blocks int, tokens binary",
        lambda: lambda *row: [(*row[:-1], shingles(row[-1], width).tobytes())])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = sets.select("*", other).select(
        "doc_id", "family", "tokens", "pack", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return cells.groupBy("pack", "i", "j").applyInArrow(lambda table: _compare(table, similarity), "a long, b long")


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shingle count and the group of near copies it belongs to."""
    start(spark)
    return group_documents(Tables(spark, base).documents)


def keep_first(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; columns unchanged."""
    later = group_documents(docs, width, similarity).filter("component_id <> doc_id").select("doc_id")
    return docs.join(later, docs["doc_id"] == later["doc_id"], "left_anti")
