"""Groups of near copies among documents that share passages by chance. All texts are made up for these tests."""

import random

import numpy as np
import pytest

from fraglens.llm import jaccard


def brute(texts, width, similarity):
    sets = {}
    for i, text in texts:
        words = text.lower().split()
        size = min(width, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    links = 0
    for i, one in sets.items():
        for j, other in sets.items():
            if j < i and 100 * len(one & other) >= similarity * len(one | other) > 0:
                links += 1
                old, new = sorted((group[i], group[j]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}, links


@pytest.mark.parametrize("few", [1, 4, 32])
def test_chance_passages_connect_nothing(docs, monkeypatch, few):
    monkeypatch.setattr(jaccard, "FEW_HOLDERS", few)
    rng = random.Random(few)
    phrases = [" ".join(f"w{rng.randrange(5000)}" for _ in range(9)) for _ in range(160)]
    texts = [(i, " ".join(rng.sample(phrases, 12))) for i in range(260)]
    for i in range(60):
        words = rng.choice(texts[:40])[1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append((300 + i, " ".join(words)))
    want, links = brute(texts, 4, 85)
    assert links > 20
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.group_documents(docs(texts)).collect()}
    assert found == want


def test_columns_of_any_name_survive(docs, spark):
    frame = docs([(1, "one two three four five six"), (2, "one two three four five six"), (3, "other")])
    frame = frame.selectExpr("*", "1 AS later", "2 AS id", "3 AS first", "4 AS component_id")
    kept = jaccard.keep_first(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {1, 3}


@pytest.mark.parametrize("similarity", [60, 80, 85, 100])
def test_similar_sets_share_as_many_parts_as_promised(similarity):
    rng = np.random.default_rng(similarity)
    for _ in range(1500):
        size = int(rng.integers(1, 250))
        pool = np.unique(rng.integers(0, 2**64, 2 * size + 2, dtype=np.uint64))
        dropped = int(rng.integers(0, jaccard.unshared(size, similarity) + 1))
        added = int(rng.integers(0, jaccard.unshared(size, similarity) + 1))
        one, other = pool[:size], pool[dropped:size + added]
        both = size - dropped
        if not both or 100 * both < similarity * (size + added):
            continue
        one, other = list(jaccard.part_hashes(one, similarity)), list(jaccard.part_hashes(other, similarity))
        shared = np.intersect1d(np.concatenate([h for _, h in one]), np.concatenate([h for _, h in other]))
        rows = [need for need, hashes in one + other if np.isin(hashes, shared).any()]
        assert rows and len(shared) >= min(rows)
