"""Listing jobs against a plain-Python walk over the same pages.

The page parser is shared (it is checked on hand-written pages elsewhere);
everything after it — page rejection, pager totals, crawl checks, numbering,
change detection and the merge — is recomputed here without Spark.
"""

import math
from collections import Counter

import duckdb
import pytest

from fraglens import runs
from fraglens.sources import pages as P

from .conftest import data_dir, norm

STEP = {"results": 100, "events": 50}
COLS = ["matchid", "timestamp", "name1", "id1", "name2", "id2", "score", "eventname", "eventid", "extra"]


def _int(s):
    try:
        return int(s) if s is not None and s.strip().lstrip("+-").isdigit() else None
    except ValueError:
        return None


def _result_row(b):
    need = [b[k] for k in ("unix", "href", "name1", "src1", "name2", "src2", "score", "event_title",
                           "event_src", "extra")]
    parts = b["href"].split("/") if b["href"] is not None else []
    if any(x is None for x in need) or _int(b["unix"]) is None or len(parts) < 3:
        return None
    ev = b["event_src"].split("/")[-1][:-4]
    return (parts[2], _int(b["unix"]) // 1000, b["name1"].strip(), b["src1"].split("/")[-1],
            b["name2"].strip(), b["src2"].split("/")[-1], b["score"], b["event_title"],
            None if ev == "noLogo" else ev, b["extra"].strip())


def walk(base):
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, kind, crawl_id, page_offset, html FROM '{base}/listing_pages.parquet'").fetchall()
    info = {}
    for page_id, kind, crawl, offset, html in pages:
        doc = P.parse(html)
        text = P.pager_text(doc)
        tok = text.strip().split(" ") if text is not None else []
        vals = [_int(tok[i]) if len(tok) > i else None for i in (0, 2, 4)]
        total = vals[2] if all(v is not None for v in vals) else None
        rows = None
        if kind == "results":
            rows = [_result_row(b) for b in P.result_blocks(doc)]
            rows = None if any(r is None for r in rows) else rows
        info[page_id] = dict(kind=kind, crawl=crawl, offset=offset, total=total, rows=rows)
    crawls = {}
    for pid, p in info.items():
        crawls.setdefault((p["kind"], p["crawl"]), []).append(pid)
    passing = set()
    for (kind, crawl), pids in crawls.items():
        firsts = [pid for pid in pids if info[pid]["offset"] == 0]
        total = info[min(firsts)]["total"] if firsts else None
        step = STEP[kind]
        expected = 1 if total is None or total <= 0 else math.ceil(total / step)
        present = {info[pid]["offset"] for pid in pids
                   if info[pid]["offset"] % step == 0 and 0 <= info[pid]["offset"] < expected * step}
        stable = all(info[pid]["total"] == total for pid in pids)
        if total is not None and stable and expected - len(present) == 0:
            passing.add((kind, crawl))
    listed = []
    for (kind, crawl) in sorted(passing):
        if kind != "results":
            continue
        seq = 0
        for pid in sorted(crawls[(kind, crawl)], key=lambda x: (info[x]["offset"], x)):
            for row in info[pid]["rows"] or []:
                seq += 1
                listed.append((crawl, seq) + row)
    return listed


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_collect_listing(spark, folder):
    base = data_dir(folder)
    want = Counter(walk(base))
    got = Counter(tuple(norm(x) for x in r) for r in runs.collect_listing(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_diff_and_refresh(spark, folder):
    base = data_dir(folder)
    listed = walk(base)
    con = duckdb.connect()
    stored = con.execute(f"SELECT {', '.join(COLS)}, seq FROM '{base}/match_results.parquet'").fetchall()
    blocked = {k for k, in con.execute(f"SELECT key FROM '{base}/blocklist.parquet' WHERE kind = 'result'").fetchall()}
    latest = {}
    for row in stored:
        if row[0] not in latest or row[-1] > latest[row[0]][-1]:
            latest[row[0]] = row
    per = {}
    for crawl, seq, *row in listed:
        if (crawl, row[0]) not in per or seq > per[(crawl, row[0])][0]:
            per[(crawl, row[0])] = (seq, tuple(row))
    want = set()
    for (crawl, mid), (_seq, row) in per.items():
        if mid not in latest:
            want.add((crawl, mid, "new", ()))
            continue
        diff = tuple(c for c, a, b in zip(COLS, row, latest[mid][:-1]) if a != b)
        want.add((crawl, mid, "changed" if diff else "unchanged", diff))
    got = {(r.crawl_id, r.matchid, r.status, tuple(r.changed_columns))
           for r in runs.crawl_diff(spark, base).collect()}
    assert got == want
    top = max(r[-1] for r in stored)
    batch = [tuple(row) + (top + i + 1,) for i, (crawl, seq, *row) in enumerate(sorted(listed))]
    if not any(r[0] not in latest for r in batch):
        expect = Counter(stored)
    else:
        merged = {}
        for row in list(stored) + batch:
            if row[0] not in merged or row[-1] > merged[row[0]][-1]:
                merged[row[0]] = row
        expect = Counter(r for k, r in merged.items() if k not in blocked)
    got = Counter(tuple(r) for r in runs.refresh_results(spark, base).collect())
    assert got == Counter(tuple(norm(x) for x in r) for r in expect)
