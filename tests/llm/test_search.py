"""Ranked search against scoring every document. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

from fraglens.llm import search as module
from fraglens.llm.search import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ODD = [(900, None), (901, ""), (902, "?! -"), (903, "É é"), (904, "one " * 3000)]


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(rows, items, best=10):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in rows if terms(t)]
    count, words = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc, tf, n in held:
            m = 100 - 90 + (90 * n * count) // words
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (1000000000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in set(terms(text)) if tf[t])
            if score > 0:
                ranked.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark, docs, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{int(300 * rng.random() ** 3)}" for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = ODD + [(i, text(rng.choice([3, 20, 150]))) for i in range(600)] + [(700 + i, "same words w1") for i in range(30)]
    items = [(i, text(rng.randint(1, 30))) for i in range(40)] + [(90, None), (91, "unseen"), (92, "same"), (93, "É one")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = search(docs(rows).repartition(3), frame)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, items)


def test_items_in_parts_and_small_blocks(spark, docs):
    """One part for every few items, answered block by block by the function the tasks run."""
    rows = [(i, f"a{i % 5} b{i % 3} c common") for i in range(200)]
    build = module._index()
    blocks = []
    for at, (i, text) in enumerate(rows):
        blocks += build(i, text.encode())
        if at % 40 == 39:
            blocks += build.rest()
    assert len(blocks) == 5
    df = Counter(t for _, text in rows for t in text.split())
    wanted = [{"term": t.encode(), "df": df[t], "weight": math.floor(1000 * math.log(402 / (2 * df[t] + 1)))}
              for t in ("a1", "b2", "common")]
    answer = module._answer(200, 800, 10)
    found = [r for b in blocks for r in answer(*b, [{"item": 7, "terms": wanted}])]
    best = sorted((-s, d) for _, d, s in found)[:10]
    assert [(7, r, d, -s) for r, (s, d) in enumerate(best, 1)] == brute(rows, [(7, "a1 b2 common")])


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs([]), items).count() == 0
    assert search(docs(ODD), items.limit(0)).count() == 0
