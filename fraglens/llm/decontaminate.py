"""Finds benchmark passages in training documents, also where words were changed.

A seed is a short stretch of words of which a fixed mask looks at some
positions and ignores the rest, so a changed word at an ignored position does
not hide the match. Seeds of the documents meet equal seeds of the benchmark;
where they do, the two texts are compared word by word, and the longest
stretch in which enough words agree counts as an overlap if it is long enough.

The masks together have a seed in every stretch of 13 or more words of which at
most a fifth were changed. Benchmark texts of five to seven words are too short
for changes: they must be found whole. Words are compared in lower case without
punctuation; in scripts written without spaces, each character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.rows import WORDS, map_rows, start, text_bytes
from fraglens.sources.tables import Tables

#: Positions that each mask looks at, from 0.
MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7), (1, 3, 4, 5))
SPAN = 8
#: Texts with fewer words than SPAN are found by all of their first words; shorter ones are not looked for.
SHORT = (0, 1, 2, 3, 4)
#: Words an overlap needs; a benchmark text with fewer must be found whole.
MIN_WORDS = 13
#: Share of an overlap's words that must agree.
MIN_AGREE = 0.8
#: Benchmark words searched for in one pass over the documents; larger benchmarks take more passes.
PASS_WORDS = 2_000_000


#: Thai to Myanmar, Khmer, and Chinese and Japanese characters and punctuation: no spaces between words.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])")
WIDE_MARKS = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case, without ASCII and full-width punctuation."""
    if not text.isascii():
        lower = WIDE_MARKS.sub(" ", text.decode("utf-8", "surrogateescape").lower())
        text = UNSPACED.sub(r" \1 ", lower).encode("utf-8", "surrogateescape")
    return text.translate(WORDS).split()


class SeedIndex:
    """The seeds of a bounded set of benchmark texts, sorted for lookup."""

    def __init__(self, items: list[tuple[int, bytes]]):
        texts = [(item, split_words(text)) for item, text in items]
        texts = [(item, words) for item, words in texts if len(words) >= len(SHORT)]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, t in texts for w in t}), 1)}
        self.items = [item for item, _ in texts]
        self.texts = [np.array([self.vocabulary[w] for w in t], np.int64) for _, t in texts]
        seeds, places = [], []
        self.masks = MASKS + (SHORT,) if any(len(ids) < SPAN for ids in self.texts) else MASKS
        for number, ids in enumerate(self.texts):
            for mask in range(len(MASKS)) if len(ids) >= SPAN else [len(MASKS)]:
                seeds.append(self._seeds(ids, mask)[1][:None if len(ids) >= SPAN else 1])
                places.append(np.stack([np.full(len(seeds[-1]), number), np.arange(len(seeds[-1]))], 1))
        self.seeds = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(self.seeds, kind="stable")
        self.seeds = self.seeds[order]
        self.places = np.concatenate([np.empty((0, 2), np.int64), *places])[order]

    @staticmethod
    def _seeds(ids: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows whose masked words are all in the vocabulary, and their hashes."""
        looked = (*MASKS, SHORT)[mask]
        size = len(ids) - (SPAN if mask < len(MASKS) else len(SHORT)) + 1
        if size <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        known = np.ones(size, bool)
        for k in looked:
            known &= ids[k:k + size] > 0
        at = np.flatnonzero(known)
        hashed = np.full(len(at), mask + 1, np.uint64)
        for k in looked:
            hashed = (hashed ^ ids[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(32)
        return at, hashed

    def overlaps(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(item, first word, word after the last, agreeing words) of every overlap with the text."""
        if not len(self.seeds):
            return
        words = split_words(text)
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        lines = set()
        for mask in range(len(self.masks)):
            at, hashed = self._seeds(ids, mask)
            low = np.searchsorted(self.seeds, hashed)
            hit = self.seeds[np.minimum(low, len(self.seeds) - 1)] == hashed
            low, hashed, at = low[hit], hashed[hit], at[hit]
            high = np.searchsorted(self.seeds, hashed, "right")
            for start, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
                lines.update((number, start - place) for number, place in self.places[a:b].tolist())
        for number, shift in sorted(lines):
            found = self._compare(ids, self.texts[number], shift)
            if found:
                yield self.items[number], *found

    @staticmethod
    def _compare(ids: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """The longest stretch with MIN_AGREE of its words equal, the item's first word lying at word ``shift``."""
        begin, end = max(0, shift), min(len(ids), shift + len(item))
        same = ids[begin:end] == item[begin - shift:end - shift]
        gain = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - MIN_AGREE, -MIN_AGREE))])
        # From each word on, the last place where the gain is not below the one at that word.
        later = np.maximum.accumulate(gain[::-1])[::-1]
        last = np.searchsorted(-later, 1e-9 - gain, "right") - 1
        first = int(np.argmax(last - np.arange(len(last))))
        stop = int(last[first])
        agree = int(same[first:stop].sum())
        if stop - first < min(MIN_WORDS, len(item)) or len(item) < SPAN and agree < len(item):
            return None
        return begin + first, begin + stop, agree


def _passes(benchmark: DataFrame, pass_words: int) -> Iterator[SeedIndex]:
    """Indexes over disjoint parts of the benchmark, each of about ``pass_words`` words at most."""
    texts = (benchmark.filter("text IS NOT NULL").select("item_id", text_bytes().alias("text"))
             .groupBy("text").agg(F.min("item_id").alias("item_id")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (4 * pass_words)
    for part in range(parts):
        rows = texts.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield SeedIndex([(r.item_id, bytes(r.text)) for r in rows])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """One row per document and overlapping benchmark passage; clean documents have none.

    Null and empty texts overlap with nothing, and neither do benchmark texts
    of fewer than five words, which chance could produce. Repeated documents are
    reported each, equal benchmark texts once, under their smallest id.
    """
    found = None
    for index in _passes(benchmark, pass_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def begin(shared=shared):
            return lambda doc_id, text: [(doc_id, *o) for o in shared.value.overlaps(text)]
        part = map_rows(docs.select("doc_id", text_bytes().alias("text")),
                        "doc_id long, item_id long, start_word long, end_word long, n_agree long", begin)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    for index in _passes(benchmark, pass_words):
        docs = docs.filter(_clean(docs.sparkSession.sparkContext.broadcast(index))(text_bytes()))
    return docs


def _clean(shared: Broadcast):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([next(shared.value.overlaps(t), None) is None for t in texts], dtype=bool)
    return clean


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and agreement."""
    start(spark)
    tables = Tables(spark, base)
    return find_overlaps(tables.documents, tables.benchmark)
