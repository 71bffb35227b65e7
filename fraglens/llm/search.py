"""Ranked word search: the documents that fit each query text best.

Documents are indexed once, in blocks of bounded size: for every term of a
block the documents that hold it and how often. Query items meet every block
and are answered term by term, rarest first. A document gets a partial score
when a term first brings it up. Once the terms still to come could not lift a
new document to the block's k-th best partial score, no new ones are taken up;
those already there are carried on exactly. The best documents of all blocks are
then ranked together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraglens.llm.rows import WORDS, map_rows, start, text_bytes
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: Documents returned for each item.
BEST = 10
#: Bytes of text in an index block.
BLOCK_BYTES = 8_000_000
#: Bytes of query text that meet a block at a time.
QUERY_BYTES = 1_000_000
#: Share of a document's length in its score, in hundredths.
LENGTH_SHARE = 90

BLOCK = "docs array<long>, words binary, terms binary, postings binary"


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(np.int32).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int32).astype(np.int64)


def _index() -> Callable:
    """Collects documents and gives out an index block for every BLOCK_BYTES of text."""
    docs: list[int | None] = []
    lengths: list[int] = []
    found: defaultdict[bytes, list[int]] = defaultdict(list)
    held = 0

    def flush() -> Iterator[tuple]:
        nonlocal held
        if docs:
            terms = sorted(found)
            starts = np.cumsum([0] + [len(found[t]) // 2 for t in terms])
            pairs = np.fromiter((v for t in terms for v in found[t]), np.int64, 2 * starts[-1]).reshape(-1, 2)
            yield (docs[:], _packed(np.array(lengths)), zstandard.compress(b" ".join(terms), 1),
                   _packed(np.concatenate([starts, pairs[:, 0], pairs[:, 1]])))
        docs.clear(), lengths.clear(), found.clear()
        held = 0

    def one(doc_id: int | None, text: bytes):
        nonlocal held
        words = text.translate(WORDS).split()
        if not words:
            return ()
        at = len(docs)
        for term, times in Counter(words).items():
            found[term] += (at, times)
        docs.append(doc_id)
        lengths.append(len(words))
        held += len(text)
        return flush() if held >= BLOCK_BYTES else ()
    one.rest = flush
    return one


def index(docs: DataFrame) -> DataFrame:
    """The documents with at least one term as index blocks, written once."""
    blocks = map_rows(docs.select("doc_id", text_bytes().alias("text")), BLOCK, _index)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "search-index")


def _terms_held(terms: bytes, postings: bytes) -> Iterator[tuple]:
    """Each term of a block with the number of its documents."""
    found = zstandard.decompress(terms).split(b" ")
    return zip(found, np.diff(_unpacked(postings)[:len(found) + 1]).tolist())


def _answer(documents: int, words: int, best: int) -> Callable:
    """Scores a block's documents for some items, keeping the best of each."""
    def one(docs: list, lengths: bytes, terms: bytes, postings: bytes, items: list[dict]) -> Iterator[tuple]:
        places = {t: i for i, t in enumerate(zstandard.decompress(terms).split(b" "))}
        numbers = _unpacked(postings)
        starts, pairs = numbers[:len(places) + 1], numbers[len(places) + 1:].reshape(2, -1)
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * _unpacked(lengths) * documents // words
        least_norm = int(norm.min())
        scored: dict[bytes, tuple[np.ndarray, np.ndarray, int]] = {}

        def score(term: bytes, weight: int) -> tuple[np.ndarray, np.ndarray, int]:
            """A term's documents, what it adds to each, and a bound that none exceeds."""
            if term not in scored:
                held, times = pairs[:, starts[places[term]]:starts[places[term] + 1]]
                most = int(times.max())
                scored[term] = (held, weight * (1_000_000_000 * times // (1000 * times + 8 * norm[held])),
                                weight * (1_000_000_000 * most // (1000 * most + 8 * least_norm)))
            return scored[term]

        total = np.zeros(len(docs), np.int64)
        for item in items:
            wanted = sorted((t["df"], bytes(t["term"]), t["weight"]) for t in item["terms"] if bytes(t["term"]) in places)
            found = [score(term, weight) for _, term, weight in wanted]
            ahead = sum(bound for _, _, bound in found)
            total[:] = 0
            taken, closed = np.empty(0, np.int64), False
            for held, adds, bound in found:
                if not closed and len(taken) >= best:
                    closed = ahead < np.partition(total[taken], -best)[-best]
                if closed:
                    known = total[held] > 0
                    held, adds = held[known], adds[known]
                else:
                    taken = np.concatenate([taken, held[(total[held] == 0) & (adds > 0)]])
                total[held] += adds
                ahead -= bound
            if len(taken) > best:
                taken = taken[total[taken] >= np.partition(total[taken], -best)[-best]]
            ranked = sorted((-int(total[i]), docs[i] is None, docs[i]) for i in taken.tolist())
            for points, _, doc_id in ranked[:best]:
                yield item["item"], doc_id, -points
    return one


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for the terms of each item's text.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. Rare terms weigh more, and repeated ones count less each time
    and less in long documents. Documents of equal score rank by ``doc_id``.
    Rows that share an ``item_id`` form one item with all their terms. Items
    without a term that any document holds get no rows; null texts hold none.
    """
    blocks = index(docs)
    sizes = blocks.select(F.size("docs").alias("docs"), "words")
    sizes = map_rows(sizes, "docs long, words long", lambda: lambda docs, words: [(docs, int(_unpacked(words).sum()))])
    documents, words, count = sizes.agg(F.sum("docs"), F.sum("words"), F.count(F.lit(1))).first()

    held = map_rows(blocks.select("terms", "postings"), "term binary, df long", lambda: _terms_held)
    asked = map_rows(items.select("item_id", text_bytes().alias("text")), "item long, term binary",
                     lambda: lambda item, text: [(item, t) for t in set(text.translate(WORDS).split())]).distinct()
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    terms = (held.groupBy("term").agg(F.sum("df").alias("df")).join(asked, "term")
             .select("item", F.struct("term", "df", weight.alias("weight")).alias("term")))

    # Items meet blocks in equal joins: each part of the items is laid out once for every slot of blocks.
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, slots = 1 + size // QUERY_BYTES, max(count, 1)
    item_part, block_slot = F.pmod(F.xxhash64("item"), F.lit(parts)), F.pmod(F.xxhash64("block"), F.lit(slots))
    grouped = (terms.groupBy("item").agg(F.collect_list("term").alias("terms"))
               .groupBy(item_part.alias("part")).agg(F.collect_list(F.struct("item", "terms")).alias("items"))
               .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))))
    laid_out = (blocks.withColumn("slot", block_slot)
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    met = laid_out.join(grouped, ["slot", "part"]).select("docs", "words", "terms", "postings", "items")
    found = map_rows(met, "item_id long, doc_id long, score long", lambda: _answer(documents, words, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """For every benchmark item the ten stored documents that fit it best."""
    start(spark)
    tables = Tables(spark, base)
    return search(tables.documents, tables.benchmark)
