"""Each text operator against a plain-Python version on small rows, odd ones included.

All texts, URLs, credentials and labels are made up for these tests.
"""

import math
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraglens.llm import (bpe, decontaminate, jaccard, licences, lines, quality, repeats, secrets, toxicity, urls)

ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "é ü\u00a0ß\n\n"), (6, "one"), (7, "x" * 5000)]
rng = random.Random(7)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text, at, word="zzz"):
    words = text.split(" ")
    words[at] = word
    return " ".join(words)


def test_tokens_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + [(10, "It's <|endoftext|> ONE\u2003two 123 a\u0301!?"), (11, prose(200, 1))]
    encoded = bpe.encode(docs(texts), bpe.read_vocabulary(), group_bytes=500)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    rows = encoded.collect()
    assert {r.row.doc_id: r.ids for r in rows} == want
    assert {r.row.doc_id: r.row.text for r in rows} == dict(texts)
    decoded = {r.row.doc_id: r.decoded for r in bpe.decode(encoded, bpe.read_vocabulary()).collect()}
    assert decoded == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_decoding_starts_no_python_worker(spark):
    encoded = spark.createDataFrame([((1,), [0, 1])], "row struct<doc_id: long>, ids array<int>").filter("row IS NOT NULL")
    plan = bpe.decode(encoded, bpe.read_vocabulary())._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "EvalPython" not in plan


def test_last_stage_returns_ids_and_decoded_text(docs, spark):
    tokenizer = Tokenizer.from_str(bpe.read_vocabulary())
    rows = docs(ODD + [(10, prose(40, 1))])
    found = corpus_pipeline.tokens(spark, rows, "")
    assert found.columns == [*rows.columns, "ids", "decoded"]
    for r in found.collect():
        assert r.ids == tokenizer.encode(r.text or "").ids
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)


def test_repeated_words_counts_every_covered_word():
    text = prose(30, 1).split()
    assert quality.repeated_words([w.encode() for w in text]) == 0
    twice = [w.encode() for w in text[:9] + ["q"] + text[:9]]
    assert quality.repeated_words(twice) == 18


def test_binomial_tail_is_exact():
    from math import comb
    for k, n, p in ((0, 10, 0.1), (3, 40, 0.05), (12, 30, 0.4), (30, 30, 0.2)):
        assert quality.binomial_tail(k, n, p) == pytest.approx(
            sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_cutoffs_need_proof_and_spare_good_documents(docs, spark):
    good = [(i, prose(40, i)) for i in range(900)]
    bad = [(1000 + i, re.sub(" ", "### ", prose(40, i))) for i in range(100)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs(good + bad + [(5000 + i, t) for i, t in ODD]), labels).collect()}
    assert kept == {i for i, _ in good}
    few = quality.keep_good(docs(good[:20] + bad[:20]), labels)
    assert few.count() == 40 and few.columns == ["doc_id", "text", "lang", "row"]


def test_phrases_and_templates(docs):
    text = "The GNU General-Public license, v3. MIT license " + licences.TEMPLATES["mit"].replace("copy", "dup")
    found = {r.doc_id: r for r in licences.scan_licences(docs(ODD + [(9, text)])).collect()}
    assert [(p.start, p.label) for p in found[9].places] == [(1, "gpl"), (6, "mit")]
    assert [s.label for s in found[9].spans] == ["mit"] and found[9].spans[0].covered > 0.9
    assert all(not found[i].places and not found[i].spans for i, _ in ODD)


def test_secrets_are_scanned_once_per_content(docs, spark):
    text = "ü password = 'abcdef12' AKIA" + "Q" * 16 + " Token:abc " + "0f" * 12
    first = docs(ODD + [(10, text), (11, text)])
    addressed = secrets.address(first)
    ledger = secrets.new_entries(first, addressed)
    spans = {r.path: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in secrets.findings(addressed, ledger).collect()}
    want = [("assign", "password = 'abcdef12"), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    assert spans[10] == spans[11] == want and all(spans[i] == [] for i, _ in ODD)
    later = docs([(12, text), (13, "new api_key=secret99")])
    assert secrets.new_entries(later, secrets.address(later), ledger).count() == 1
    assert secrets.new_entries(first, addressed, ledger, secrets.RULES[:1]).count() == ledger.count()


def test_url_rules_and_models(spark):
    rows = [(i, f"https://w{i % 9}.good.org/en/{i}") for i in range(200)]
    rows += [(1000 + i, f"http://casino{i % 9}.example.com/de/{i}") for i in range(200)]
    odd = [(1, None, "", "", None), (2, "no scheme", "", "", None), (3, "HTTP://A.Example.ORG", "a.example.org", "", None),
           (4, "x://EXAMPLE.org/es/1?q", "example.org", "/es/1", "example.org/es/"), (5, "x://notorg/", "notorg", "/", None),
           (6, "x://example.org/en/19#a", "example.org", "/en/19", "example.org/en/1"), (7, "x://casino3.net/de/1", "casino3.net", "/de/1", None)]
    pages = spark.createDataFrame(rows + [(5000 + r[0], r[1]) for r in odd], "page_id long, url string")
    found = {r.row.page_id: r for r in urls.judge_urls(pages).collect()}
    for number, _url, host, path, rule in odd:
        r = found[5000 + number]
        assert (r.host, r.path, r.rule) == (host, path, rule)
    assert found[5001].verdict == "allow" and found[5004].verdict == "block" and found[5007].verdict == "block"


def test_url_models_count_every_labelled_url(spark):
    pages = spark.range(50_000).select(
        F.concat(F.lit("x://Site"), "id", F.when(F.col("id") == 8, F.repeat(F.lit("/long"), 1000)).otherwise("")).alias("url"),
        F.when(F.col("id") % 2 == 0, "allow").otherwise("block").alias("verdict"), (F.col("id") % 5 == 0).alias("held_out"))
    counted = urls.count_grams(pages).agg(F.sum("allow"), F.sum("block")).first()
    sizes = pages.filter("NOT held_out").groupBy("verdict").agg(F.sum(F.length("url"))).orderBy("verdict").collect()
    assert list(counted) == [size for _verdict, size in sizes]


def test_url_scores_equal_a_plain_model(spark):
    rows = [(f"x://{'good' if i % 2 else 'bad'}{i % 7}.org/{i * i}", "allow" if i % 2 else "block", i % 5 == 0) for i in range(60)]
    rows += [("x://Other.net/é", None, False)]
    texts = {verdict: [bytes(5) + u.lower().encode() for u, v, held in rows if v == verdict and not held]
             for verdict in ("allow", "block")}

    def likelihood(verdict, before, byte):
        p = 1 / 256
        for order in range(6):
            context = before[5 - order:]
            after = [t[i] for t in texts[verdict] for i in range(5, len(t)) if t[i - order:i] == context]
            if len(after) > (order > 0):
                p = (after.count(byte) + len(set(after)) * p) / (len(after) + len(set(after)))
        return math.log(p)

    got = {r.url: r.score for r in urls.score_urls(spark.createDataFrame(rows, "url string, verdict string, held_out boolean")).collect()}
    assert len(got) == len(rows)
    for url, _verdict, _held in rows[::6]:
        text = bytes(5) + url.lower().encode()
        gains = [likelihood("allow", text[i - 5:i], text[i]) - likelihood("block", text[i - 5:i], text[i]) for i in range(5, len(text))]
        assert got[url] == pytest.approx(sum(gains) / len(gains), abs=1e-4)


def test_overlaps_tolerate_changed_words(docs, spark):
    item = prose(30, 3)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    texts = ODD + [(10, f"{prose(20, 4)} {changed(changed(item, 9), 17)} {prose(9, 5)}"), (11, prose(300, 6)), (12, item[:40])]
    found = decontaminate.find_overlaps(docs(texts), benchmark, pass_words=5).collect()
    assert [(r.doc_id, r.item_id, r.start_word, r.end_word, r.n_agree) for r in found] == [(10, 1, 20, 50, 28)]
    left = decontaminate.drop_contaminated(docs(texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {i for i, _ in texts} - {10}


def test_overlaps_are_found_wherever_words_changed():
    for n in range(13, 21):
        item = prose(n, n)
        index = decontaminate.SeedIndex([(1, item.encode())])
        for places in (c for k in range(n // 5 + 1) for c in combinations(range(n), k)):
            text = item
            for at in places:
                text = changed(text, at)
            found = list(index.overlaps(f"{prose(9, 4)} {text} {prose(9, 5)}".encode()))
            assert found == [(1, 9, 9 + n, n - len(places))], (n, places)


def test_overlaps_ignore_the_case_of_accented_letters():
    item = " ".join(f"é{w}ü" for w in prose(14, 3).split())
    found = decontaminate.SeedIndex([(1, item.encode())]).overlaps(item.upper().encode())
    assert list(found) == [(1, 0, 14, 14)]


def test_short_and_unspaced_benchmark_texts_are_found_whole():
    items = [(1, "What is the capital of France?"), (2, "法国的首都是哪座城市？"), (3, "Yes, of course")]
    index = decontaminate.SeedIndex([(i, t.encode()) for i, t in items])
    find = lambda text: [o[0] for o in index.overlaps(text.encode())]
    assert find("Q: what is the capital of france? A: Paris") == [1]
    assert find("请问，法国的首都是哪座城市？谢谢。") == [2]
    assert find("what is the capital of Spain? Yes, of course. What is the capital") == []
    assert find("capital of France?") == [] and find("法国的首都") == []


def test_nearest_examples_are_exact():
    r = random.Random(1)
    vectors = []
    for _ in range(400):
        v = {t: r.random() for t in r.sample(range(30), 4)}
        norm = sum(x * x for x in v.values()) ** 0.5
        vectors.append({t: x / norm for t, x in v.items()})
    index = toxicity.Neighbours(vectors, [0] * 400, 30)
    for query in vectors[:40]:
        cosines = [sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors]
        best, values = index.nearest(query)
        assert values.tolist() == pytest.approx(sorted(cosines, reverse=True)[:toxicity.NEIGHBOURS])


def test_toxic_words_are_learnt(docs, spark):
    texts = [(i, prose(30, i) + (" nastyword" if i % 4 == 0 else "")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_model(docs(texts), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs(texts + [(900 + i, t) for i, t in ODD]), model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 300))
    assert all(0 <= scores[900 + i] < 0.5 for i, _ in ODD)


def test_lines_one_word_apart_are_dropped(docs):
    line, other = prose(9, 1), prose(9, 2)
    words = line.split()
    texts = ODD + [(10, f"{line}\nshort line\n{other}"), (11, f"short line\n{changed(line, 3)}"),
                   (12, " ".join(words[:4] + words[5:]) + f"\n{changed(changed(other, 2), 5)}"), (13, f"{other} more\n\n{prose(9, 3)}")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs(texts)).collect()}
    assert got == dict(ODD) | {6: "", 10: texts[-4][1], 11: "", 12: changed(changed(other, 2), 5),
                               13: f"\n{prose(9, 3)}"}


def test_a_chain_of_small_changes_keeps_what_is_unlike_the_kept_lines(docs):
    chain = [prose(8, 5)]
    for at in (1, 3, 5, 7):
        chain.append(changed(chain[-1], at, f"new{at}"))
    texts = list(enumerate(chain, 1))
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs(texts)).collect()}
    assert got == dict(texts) | {2: "", 4: ""}


def test_short_lines_go_only_as_exact_repeats(docs):
    texts = [(1, "Home | About\n無空白的一行文字\n\nred green blue"), (2, "無空白的一行文字\nHome  |  About\n\nred green grey\nHome")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs(texts)).collect()}
    assert got == {1: texts[0][1], 2: "\nred green grey\nHome"}


def test_groups_equal_brute_force(docs):
    texts = ODD + [(8, "ONE")]
    for i in range(40):
        base = prose(80, i % 5)
        for k in range(i // 5):
            base = changed(base, (7 * k * i + k) % 80, f"c{i}")
        texts.append((100 + i, base))
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w and i != 5 else ({("é",)} if i == 5 else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in jaccard.group_documents(docs(texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("crowd_bytes, hot_stretches", [
    (repeats.CROWD_BYTES, repeats.HOT_STRETCHES), (1000, 5), (0, repeats.HOT_STRETCHES), (repeats.CROWD_BYTES, 2)])
def test_repeated_strings_equal_brute_force(docs, crowd_bytes, hot_stretches):
    a, b = prose(120, 1), prose(120, 2)
    texts = ODD + [(10, a), (11, "é" + a[100:420] + b), (12, b[50:260] + a[300:480]), (13, "ab" * 150)]
    texts += [(20 + i, f"{prose(60, 20 + i)} {a[:120 + 20 * i]} {prose(60, 40 + i)}") for i in range(8)]
    data = {i: (t or "").encode() for i, t in texts}
    places = {}
    for i, t in data.items():
        for k in range(len(t) - 199):
            places.setdefault(t[k:k + 200], []).append((i, k))
    gone = {(i, p) for found in places.values() if len(found) > 1 for i, k in found for p in range(k, k + 200)}
    want = {i: bytes(c for p, c in enumerate(t) if (i, p) not in gone) for i, t in data.items()}
    left = repeats.drop_repeats(docs(texts), crowd_bytes=crowd_bytes, hot_stretches=hot_stretches)
    assert {r.doc_id: bytes(r.kept) for r in left.collect()} == want


def test_empty_tables(docs, spark):
    none = docs([]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert jaccard.group_documents(none).count() == repeats.drop_repeats(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == bpe.encode(none, bpe.read_vocabulary()).count() == 0
    assert quality.keep_good(none, labels).count() == 0 and toxicity.fit_model(none, labels) is None
