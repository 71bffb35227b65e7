"""Match-page jobs against a plain-Python assembly of the same parsed pages.

The page parser is shared; the rules applied to its output — quarantine
reasons, series facts, kept map rows and their player lines — are recomputed
here without Spark.
"""

from collections import Counter

import duckdb
import pytest

from fraglens import runs
from fraglens.sources import pages as P

from .conftest import data_dir, norm

FIELDS = {"players": "players", "kd": "kd", "plus-minus": "plus_minus", "adr": "adr",
          "kast": "kast", "rating": "rating"}


def seg(s, i):
    if s is None:
        return None
    parts = s.split("/")
    return parts[i] if -len(parts) <= i < len(parts) else None


def to_int(s):
    s = s.strip() if s is not None else None
    return int(s) if s and s.lstrip("+-").isdigit() and s[0] in "+-0123456789" else None


def lines(block):
    out = []
    for t in block["tables"][:2]:
        for r in t["rows"]:
            cells = dict(r["cells"])
            out.append((block["id"], seg(t["team_href"], -2), seg(r["pid_href"], -2),
                        *[cells[k].strip() if cells.get(k) is not None else None for k in FIELDS],
                        tuple(sorted((k, v.strip()) for k, v in cells.items() if k not in FIELDS))))
    return tuple(out)


def table_ok(t):
    return (t["header"] and seg(t["team_href"], -2) is not None and None not in t["names"]
            and all(seg(r["pid_href"], -2) is not None and all(v is not None for _, v in r["cells"])
                    for r in t["rows"]))


def assemble(fetch_id, mid, html):
    p = P.match_page(html)
    if p is None:
        return "download_failed", []
    if p["error500"]:
        return "server_error", []
    if not p["content"] or p["first_div_class"] != "match-page":
        return "not_match_page", []
    teams = p["teams"]
    unix = to_int(p["time_unix"])
    if (any(not t["found"] or seg(t["href"], -2) is None or t["alt"] is None or t["finish"] is None
            or t["score"] is None for t in teams) or unix is None or seg(p["event_href"], -2) is None):
        return "parse_error", []
    blocks = {b["id"]: b for b in reversed(p["blocks"])}
    tabs = {}
    for tab in p["tabs"]:
        if tab["id"] is not None:
            tabs[tab["text"].strip()] = tab["id"]
    kept = []
    if p["matchstats"]:
        for h in p["holders"]:
            name = h["map"].strip() if h["map"] is not None else None
            res = h["results"].strip() if h["results"] is not None else ""
            sid = tabs.get(name)
            if res != "" and sid is not None and sid in blocks:
                items = [f"{s['cls'] or 'ot'}:{s['text']}" for s in h["spans"]
                         if s["text"] != "" and not any(c in s["text"] for c in "():;")]
                kept.append((name, ";".join(items[0::2]), ";".join(items[1::2]), sid, blocks[sid]))
        allb = blocks.get("all")
        used = (allb["tables"][:2] if allb else []) + [t for k in kept for t in k[4]["tables"][:2]]
        if allb is None or len(allb["tables"]) < 2 or not all(table_ok(t) for t in used):
            return "parse_error", []
    veto = p["veto_boxes"]
    base = (mid, teams[0]["alt"], seg(teams[0]["href"], -2), teams[1]["alt"], seg(teams[1]["href"], -2),
            unix // 1000, seg(p["event_href"], -2))
    tail = (seg(p["demo_href"], -1), veto[0].strip() if veto else None,
            veto[1].strip() if len(veto) > 1 else None,
            False if not p["matchstats"] else (True if p["detailed"] else None))
    series = base + ("all", f"{teams[0]['finish']}:{teams[0]['score']}",
                     f"{teams[1]['finish']}:{teams[1]['score']}") + tail + (
        None, lines(blocks["all"]) if p["matchstats"] else ())
    rows = [(fetch_id, 0) + series]
    for i, (name, t1, t2, sid, block) in enumerate(kept, 1):
        rows.append((fetch_id, i) + base + (name, t1, t2) + tail + (sid, lines(block)))
    return None, rows


def line_key(line):
    return tuple(norm(x) for x in line[:9]) + (tuple(sorted((k, v) for k, v in (line[9] or {}).items())),)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assembly_and_quarantine(spark, folder):
    base = data_dir(folder)
    fetches = duckdb.connect().execute(
        f"SELECT fetch_id, mid, html FROM '{base}/match_pages.parquet'").fetchall()
    want_reasons, want_rows = {}, []
    for fetch_id, mid, html in fetches:
        reason, rows = assemble(fetch_id, mid, html)
        if reason:
            want_reasons[fetch_id] = reason
        want_rows += rows
    got_reasons = {r.fetch_id: r.reason for r in runs.quarantine_match_pages(spark, base).collect()}
    assert got_reasons == want_reasons
    got = Counter()
    for r in runs.assemble_matches(spark, base).collect():
        got[tuple(norm(r[c]) for c in r.__fields__[:-1]) + (tuple(line_key(x) for x in r.stats),)] += 1
    want = Counter()
    for row in want_rows:
        want[tuple(norm(x) for x in row[:-1]) + (tuple(tuple(norm(x) for x in ln) for ln in row[-1]),)] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_scores_and_player_lines(spark, folder):
    base = data_dir(folder)
    fetches = duckdb.connect().execute(
        f"SELECT fetch_id, mid, html FROM '{base}/match_pages.parquet'").fetchall()
    want_scores, want_lines = Counter(), Counter()
    for fetch_id, mid, html in fetches:
        if assemble(fetch_id, mid, html)[0] is not None:
            continue
        p = P.match_page(html)
        for pos, h in enumerate(p["holders"]):
            items = [f"{s['cls'] or 'ot'}:{s['text']}" for s in h["spans"]
                     if s["text"] != "" and not any(c in s["text"] for c in "():;")]
            want_scores[(fetch_id, pos, h["map"].strip() if h["map"] is not None else None,
                         h["results"].strip() if h["results"] is not None else "",
                         ";".join(items[0::2]), ";".join(items[1::2]))] += 1
        for b in p["blocks"]:
            if not b["in_stats"]:
                continue
            for t in b["tables"]:
                if not t["header"]:
                    continue
                for i, r in enumerate(t["rows"]):
                    cells = dict(r["cells"])
                    want_lines[(fetch_id, b["id"], seg(t["team_href"], -2), i, seg(r["pid_href"], -2),
                                *[cells[k].strip() if cells.get(k) is not None else None for k in FIELDS],
                                tuple(sorted((k, v.strip()) for k, v in cells.items() if k not in FIELDS)))] += 1
    got_scores = Counter(tuple(norm(x) for x in r) for r in runs.extract_map_scores(spark, base).collect())
    assert got_scores == Counter({tuple(norm(x) for x in k): v for k, v in want_scores.items()})
    got_lines = Counter(tuple(norm(x) for x in r) for r in runs.extract_player_lines(spark, base).collect())
    assert got_lines == Counter({tuple(norm(x) for x in k): v for k, v in want_lines.items()})
