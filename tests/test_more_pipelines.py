"""Tournament refresh, crawl checks, fetch work list and clusters against plain Python."""

import math
from collections import Counter

import duckdb
import pytest

from fraglens import runs
from fraglens.sources import pages as P

from .conftest import data_dir, norm
from .test_listing_pipeline import STEP, _int
from .test_match_pages import assemble

TCOLS = ["id", "name", "teams", "prize", "type", "flag", "loc", "timestamp"]


def _event_row(b):
    cells = b["cells"]
    parts = b["href"].split("/") if b["href"] is not None else []
    if len(parts) < 2 or len(cells) < 5 or b["spans"] < 5 or b["flag"] is None or b["loc"] is None \
            or _int(b["unix"]) is None:
        return None
    prize_text = cells[2].strip().replace("$", "").replace(",", "")
    prize = -1 if prize_text == "Other" else _int(prize_text)
    if prize is None:
        return None
    loc = b["loc"].strip()
    return (parts[-2], cells[0].strip(), cells[1].strip(), prize, cells[3].strip(), b["flag"],
            loc[:-2] if len(loc) >= 2 else "", _int(b["unix"]) // 1000)


def crawl_walk(base):
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, kind, crawl_id, page_offset, url, html FROM '{base}/listing_pages.parquet'").fetchall()
    info, crawls = {}, {}
    for page_id, kind, crawl, offset, url, html in pages:
        doc = P.parse(html)
        text = P.pager_text(doc)
        tok = text.strip().split(" ") if text is not None else []
        vals = [_int(tok[i]) if len(tok) > i else None for i in (0, 2, 4)]
        rows = None
        if kind == "events":
            rows = [_event_row(b) for b in P.event_blocks(doc)]
            rows = None if any(r is None for r in rows) else rows
        info[page_id] = dict(kind=kind, crawl=crawl, offset=offset, url=url, rows=rows,
                             total=vals[2] if None not in vals else None)
        crawls.setdefault((kind, crawl), []).append(page_id)
    verdict = {}
    for (kind, crawl), pids in crawls.items():
        firsts = [p for p in pids if info[p]["offset"] == 0]
        total = info[min(firsts)]["total"] if firsts else None
        step = STEP[kind]
        expected = 1 if total is None or total <= 0 else math.ceil(total / step)
        present = {info[p]["offset"] for p in pids
                   if info[p]["offset"] % step == 0 and 0 <= info[p]["offset"] < expected * step}
        missing = expected - len(present)
        passes = total is not None and all(info[p]["total"] == total for p in pids) and missing == 0
        verdict[(kind, crawl)] = (total, len(pids), expected, missing, passes)
    return info, crawls, verdict


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_listing_consistency(spark, folder):
    base = data_dir(folder)
    _, _, verdict = crawl_walk(base)
    got = {(r.kind, r.crawl_id): (r.total, r.pages, r.expected, r.missing, r.passes)
           for r in runs.listing_consistency(spark, base).collect()}
    assert got == verdict


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_refresh_tournaments(spark, folder):
    base = data_dir(folder)
    info, crawls, verdict = crawl_walk(base)
    batch = []
    for (kind, crawl) in sorted(crawls):
        if kind != "events" or not verdict[(kind, crawl)][4]:
            continue
        for pid in sorted(crawls[(kind, crawl)], key=lambda p: (info[p]["offset"], p)):
            batch += info[pid]["rows"] or []
    con = duckdb.connect()
    stored = con.execute(f"SELECT {', '.join(TCOLS)}, seq FROM '{base}/tournaments.parquet'").fetchall()
    blocked = {k for k, in con.execute(f"SELECT key FROM '{base}/blocklist.parquet' WHERE kind = 'event'").fetchall()}
    top = max(r[-1] for r in stored)
    batch = [row + (top + i + 1,) for i, row in enumerate(batch)]
    known = {r[0] for r in stored}
    if not any(r[0] not in known for r in batch):
        want = Counter(stored)
    else:
        merged = {}
        for row in stored + batch:
            if row[0] not in merged or row[-1] > merged[row[0]][-1]:
                merged[row[0]] = row
        want = Counter(r for k, r in merged.items() if k not in blocked)
    got = Counter(tuple(r) for r in runs.refresh_tournaments(spark, base).collect())
    assert got == Counter(tuple(norm(x) for x in r) for r in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_fetch_worklist(spark, folder):
    base = data_dir(folder)
    con = duckdb.connect()
    missing = [m for m, in con.execute(f"""
        SELECT DISTINCT matchid FROM '{base}/match_results.parquet' r
        WHERE NOT EXISTS (SELECT 1 FROM '{base}/match_maps.parquet' m WHERE m.mid = r.matchid)""").fetchall()]
    fetches = con.execute(f"SELECT fetch_id, mid, fetched_at, status, html FROM '{base}/match_pages.parquet'").fetchall()
    want = {}
    for mid in missing:
        mine = [f for f in fetches if f[1] == mid]
        last = max(mine, key=lambda f: (f[2], f[0])) if mine else None
        usable = any(assemble(f[0], f[1], f[4])[0] is None for f in mine)
        want[mid] = (f"https://www.esports-archive.invalid/matches/{mid}/aaaa", len(mine),
                     last[3] if last else None, usable)
    got = {r.matchid: (r.url, r.fetches, r.last_status, r.usable)
           for r in runs.match_fetch_worklist(spark, base).collect()}
    assert got == want


def test_role_clusters_cover_every_player_with_a_complete_line(spark):
    base = data_dir("sf0.01")
    rows = runs.player_role_clusters(spark, base).collect()
    assert rows and all(0 <= r.cluster < 4 and r.maps >= 1 for r in rows)
    assert any(r.maps < 5 for r in rows)
    assert len({r.pid for r in rows}) == len(rows)
