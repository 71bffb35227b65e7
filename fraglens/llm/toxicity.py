"""Scores texts for toxicity by their most similar labelled examples.

Texts are compared by the cosine of their TF-IDF vectors. Terms are words and
word beginnings, so that inflected forms count as related. Only terms that are
clearly more common in one of the two classes take part; a text without any of
them gives no evidence and scores the rate of toxic examples among its like.

The examples lie in an inverted index cut into blocks. The largest weight of a
term in a block bounds what any example there can reach, so blocks are visited
in order of their bound and the search stops, with the exact nearest examples,
as soon as no block left can beat the ones found. Their votes, weighted by
similarity, are turned into a probability by a logistic curve fitted on the
examples themselves, each judged by the others.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.rows import WORDS, map_rows, start, text_bytes
from fraglens.session import stored
from fraglens.sources.tables import Tables

#: The index holds at most this many examples of each class, chosen by the hash of their id.
MAX_EXAMPLES = 4_000
#: Terms kept at most, those that tell the classes apart best first.
MAX_TERMS = 1_000
#: Least chi-squared value of a kept term (one in a million by chance).
MIN_CHI2 = 24.0
#: Bytes of a word that count as its beginning.
BEGINNING = 5
BLOCK = 64
NEIGHBOURS = 15


def terms(text: bytes) -> Counter:
    """How often each word and each word beginning occurs."""
    words = text.translate(WORDS).split()
    found = Counter(words)
    found.update(b"^" + w[:BEGINNING] for w in words if len(w) > BEGINNING)
    return found


class Neighbours:
    """Exact nearest examples by cosine, from a block-max inverted index."""

    def __init__(self, vectors: list[dict[int, float]], labels: list[int], n_terms: int):
        self.labels = np.array(labels, np.int64)
        #: For each term, its weight in every example, block by block.
        self.weight = np.zeros((n_terms, -(-len(vectors) // BLOCK), BLOCK))
        for number, vector in enumerate(vectors):
            for term, weight in vector.items():
                self.weight[term, number // BLOCK, number % BLOCK] = weight
        self.highest = self.weight.max(axis=2)

    def nearest(self, vector: dict[int, float], without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines, best first, ties by position in the index."""
        terms, weights = np.array(list(vector), np.int64), np.array(list(vector.values()))
        bounds = weights @ self.highest[terms]
        waiting = np.argsort(-bounds, kind="stable")
        waiting = waiting[bounds[waiting] > 0]
        best, cosines, step = np.empty(0, np.int64), np.empty(0), 1
        while len(waiting):
            blocks, waiting, step = waiting[:step], waiting[step:], 2 * step
            reached = np.tensordot(weights, self.weight[np.ix_(terms, blocks)], 1).ravel()
            numbers = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            fits = (reached > 0) & (numbers != without)
            best, cosines = np.concatenate([best, numbers[fits]]), np.concatenate([cosines, reached[fits]])
            order = np.lexsort((best, -np.round(cosines, 12)))[:NEIGHBOURS]
            best, cosines = best[order], cosines[order]
            if len(best) == NEIGHBOURS:
                waiting = waiting[bounds[waiting] >= cosines[-1] - 1e-12]
        return best, cosines


class ToxicityModel:
    """Vocabulary, index and calibration."""

    def __init__(self, examples: list[tuple[int, int, dict[bytes, int]]], idf: dict[bytes, float],
                 totals: tuple[int, int]):
        self.terms = {term: i for i, term in enumerate(idf)}
        self.idf = list(idf.values())
        self.ids = [doc_id for doc_id, _, _ in examples]
        labels = [label for _, label, _ in examples]
        vectors = [self.vector(found) for _, _, found in examples]
        self.index = Neighbours(vectors, labels, len(idf))
        counts = np.bincount(labels, minlength=2)
        #: Examples stand for all labelled rows of their class, of which there may be more.
        weights = np.array([totals[label] / counts[label] for label in labels])
        self.balance = [totals[0] / max(counts[0], 1), totals[1] / max(counts[1], 1)]
        votes = np.array([self.vote(v, i)[0] if v else -1.0 for i, v in enumerate(vectors)])
        y, blank = np.array(labels, float), votes < 0
        self.blank = float((weights[blank] @ y[blank] + 0.5) / (weights[blank].sum() + 1)) if blank.any() else \
            totals[1] / sum(totals)
        self.curve = _logistic(votes[~blank], y[~blank], weights[~blank])
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def vector(self, found: dict[bytes, int]) -> dict[int, float]:
        """The unit TF-IDF vector over the kept terms; empty if the text has none of them."""
        raw = {self.terms[t]: (1 + np.log(n)) * self.idf[self.terms[t]]
               for t, n in found.items() if t in self.terms}
        norm = sum(w * w for w in raw.values()) ** 0.5
        return {t: float(w / norm) for t, w in sorted(raw.items())}

    def vote(self, vector: dict[int, float], without: int = -1) -> tuple[float, list[int]]:
        """The toxic share of the neighbours' votes, and the neighbours; 1 - cosine is the distance."""
        best, cosines = self.index.nearest(vector, without)
        if not len(best):
            return 0.5, []
        labels = self.index.labels[best]
        votes = np.take(self.balance, labels) / (1.05 - cosines)
        return float(votes @ labels / votes.sum()), best.tolist()

    def score(self, text: bytes) -> tuple[float, list[int]]:
        """Probability that the text is labelled toxic, and the ids of the examples it rests on."""
        words = text.translate(WORDS).split()
        found = Counter(filter(self.terms.__contains__, words))
        found.update(filter(self.terms.__contains__,
                            [b"^" + w[:BEGINNING] for w in words if len(w) > BEGINNING]))
        if not found:
            return self.blank, []
        key = tuple(sorted(found.items()))
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            share, best = self.vote(self.vector(found))
            a, b = self.curve
            self.known[key] = float(1 / (1 + np.exp(-(a + b * share)))), [self.ids[i] for i in best]
        return self.known[key]


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic fit, by Newton's method."""
    design = np.stack([np.ones(len(x)), x], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weights * (y - p)) - 1e-2 * beta
        curve = (design * (weights * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def fit_model(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel | None:
    """A model from the labels (doc_id, toxic) given; None without examples of both classes.

    At most ``max_examples`` documents of each class are read, so what reaches
    the driver is bounded: term counts of those documents over the kept terms.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    totals = dict(usable.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return None
    chosen = [r for toxic in (0, 1) for r in usable.filter(F.col("toxic") == toxic)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).collect()]
    picked = docs.sparkSession.createDataFrame([(r.doc_id, r.toxic) for r in chosen], "picked long, toxic int")
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(picked), F.col("doc_id") == F.col("picked"))
    counted = stored(map_rows(
        texts.select("doc_id", "toxic", "text"), "doc_id long, toxic int, term binary, n int",
        lambda: lambda doc_id, toxic, text: [(doc_id, toxic, *t) for t in terms(text).items()]))
    sizes = [sum(r.toxic == toxic for r in chosen) for toxic in (0, 1)]
    a, b = F.col("in_toxic"), F.col("in_clean")
    all_, rest_a, rest_b = float(sum(sizes)), sizes[1] - a, sizes[0] - b
    chi2 = all_ * F.pow(a * rest_b - b * rest_a, F.lit(2)) / (
        (a + b) * F.greatest(rest_a + rest_b, F.lit(1)) * float(sizes[0]) * float(sizes[1]))
    kept = (counted.groupBy("term")
            .agg(F.sum("toxic").cast("double").alias("in_toxic"),
                 F.sum(1 - F.col("toxic")).cast("double").alias("in_clean"))
            .withColumn("chi2", chi2).filter(F.col("chi2") >= MIN_CHI2)
            .orderBy(F.desc("chi2"), "term").limit(MAX_TERMS).collect())
    idf = {bytes(r.term): float(np.log((1 + all_) / (r.in_toxic + r.in_clean))) for r in kept}
    vocabulary = docs.sparkSession.createDataFrame([(t,) for t in idf], "term binary")
    found: dict[int, dict[bytes, int]] = {r.doc_id: {} for r in chosen}
    for r in counted.join(F.broadcast(vocabulary), "term").select("doc_id", "term", "n").collect():
        found[r.doc_id][bytes(r.term)] = r.n
    return ToxicityModel([(r.doc_id, r.toxic, found[r.doc_id]) for r in chosen], idf, (totals[0], totals[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, evidence) per row; evidence lists the nearest examples' ids, best first.

    Null and empty texts, and all texts if there is no model, rest on no
    examples: they score the rate of toxic rows among such texts, or 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def begin():
        model = shared.value
        return lambda doc_id, text: [(doc_id, *(model.score(text) if model else (0.0, [])))]
    return map_rows(docs.select("doc_id", text_bytes().alias("text")),
                    "doc_id long, score double, evidence array<long>", begin)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are left for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of documents that are not held out."""
    start(spark)
    tables = Tables(spark, base)
    scored = score_toxicity(tables.documents, fit_model(tables.documents, tables.labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
