"""Phrases against a plain-Python count. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

from fraglens.llm.collocations import collocations

CASES = [(None, "en"), ("", "en"), (" \t\n.,", "en"), ("One", None), ("É é é x", "xx"), ("a  b\ta b;A B", "xx")]


def brute(rows, least, best):
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 6):
                for i in range(len(found) - n + 1):
                    counts[lang][tuple(found[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in frequent.items())
            if not inside:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up(seed, texts):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "a", "é", "z"] * 6 + ["".join(rng.choices("abcdé", k=3)) for _ in range(40)]
    rows = list(CASES)
    for _ in range(texts):
        found = rng.choices(vocabulary, k=rng.randint(1, 120))
        for i in range(0, len(found), 9):
            found[i] += rng.choice(["", ".", ",", "\n", " "])
        rows.append((" ".join(found) + rng.choice(["", " New York city hall", " of the of the of"]), rng.choice(["en", "de", None])))
    return rows


def test_equals_a_plain_count(spark, docs):
    rows = made_up(1, 400)
    frame = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, words int").repartition(5)
    for part_bytes in (500, 20_000, 10**9):
        found = collocations(frame, least=6, best=40, part_bytes=part_bytes)
        assert sorted(tuple(r) for r in found.collect()) == brute(rows, 6, 40)


def test_one_word_pair_in_most_texts(spark, docs):
    rows = [(f"hot pair {i % 7} {i}", "en") for i in range(300)] + [("hot pair", "en")] * 200
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = collocations(frame, least=10, best=5, part_bytes=600)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, 10, 5)


def test_no_documents(spark, docs):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
