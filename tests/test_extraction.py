"""Page extraction on small hand-written pages; all page content is made up for the test."""

from fraglens.sources import extract as X

LISTING = "page_id long, kind string, crawl_id long, page_offset int, url string, html string"
FETCHES = "fetch_id long, mid string, status int, html string"


def result_block(mid, unix, event_src="/img/event/42.png", star=True):
    cell = '<td class="star-cell"><div> bo3 </div></td>' if star else ""
    return (f'<div class="result-con" data-zonedgrouping-entry-unix="{unix}">'
            f'<a href="/matches/{mid}/a-vs-b"><table><tr>'
            f'<td><div class="line-align team1"><div> Alpha &amp; Co </div><img src="/logo/11"></div></td>'
            f'<td class="result-score">\n 2 - 1 </td>'
            f'<td><div class="line-align team2"><img src="/logo/22"><div>Beta</div></div></td>'
            f'<td class="event"><img title="Cup &quot;X&quot;" src="{event_src}"></td>{cell}'
            f'</tr></table></a></div>')


def listing_page(blocks, total):
    return (f'<html><body><div class="pagination-top">\n 1 - {total} of {total} </div>'
            + "".join(blocks) + "</body></html>")


def test_results_pages(spark):
    good = listing_page([result_block(101, 1562880900999), result_block(102, 1000, "/x/noLogo.png")], 2)
    broken = listing_page([result_block(103, 5000), result_block(104, 5000, star=False)], 2)
    pages = spark.createDataFrame([(1, "results", 7, 0, "u?a", good), (2, "results", 8, 0, "u?a", broken),
                                   (3, "results", 9, 0, "u?a", "<html>no pager</html>")], LISTING)
    raw = X.listing_raw(pages)
    rows = sorted(X.extract_results(raw).collect(), key=lambda r: r.position)
    assert [(r.page_id, r.position, r.matchid, r.timestamp, r.eventid) for r in rows] == \
        [(1, 0, "101", 1562880900, "42"), (1, 1, "102", 1, None)]
    r = rows[0]
    assert (r.name1, r.id1, r.name2, r.id2, r.score, r.eventname, r.extra) == \
        ("Alpha & Co", "11", "Beta", "22", "\n 2 - 1 ", 'Cup "X"', "bo3")
    pager = {p.page_id: (p.first, p.last, p.total) for p in X.pagination(raw).collect()}
    assert pager == {1: (1, 2, 2), 2: (1, 2, 2), 3: (None, None, None)}


def event_block(eid, prize):
    return (f'<a class="small-event" href="/events/{eid}/slug"><table><tr>'
            f'<td> Big Cup </td><td>16</td><td> {prize} </td><td>Intl. LAN</td>'
            f'<td><span><img title="Norway"></span><span> Oslo, Norway | </span>'
            f'<span><span>From</span></span><span data-unix="1562461680000">x</span></td>'
            f'</tr></table></a>')


def test_event_pages(spark):
    good = listing_page([event_block(5, "$250,000"), event_block(6, "Other")], 2)
    bad = listing_page([event_block(7, "TBA")], 1)
    pages = spark.createDataFrame([(1, "events", 1, 0, "u", good), (2, "events", 2, 0, "u", bad)], LISTING)
    rows = sorted(X.extract_tournaments(X.listing_raw(pages)).collect(), key=lambda r: r.position)
    assert [(r.id, r.name, r.teams, r.prize, r.type, r.flag, r.loc, r.timestamp) for r in rows] == [
        ("5", "Big Cup", "16", 250000, "Intl. LAN", "Norway", "Oslo, Norway", 1562461680),
        ("6", "Big Cup", "16", -1, "Intl. LAN", "Norway", "Oslo, Norway", 1562461680)]


def test_consistency_and_worklist(spark):
    p = listing_page([], 250)
    other = listing_page([], 251)
    pages = spark.createDataFrame([
        (1, "results", 1, 0, "h/results?&d=1", p), (2, "results", 1, 100, "u", p),
        (3, "results", 1, 200, "u", p),
        (4, "results", 2, 0, "h/results?&d=1", p), (5, "results", 2, 200, "u", p),
        (6, "results", 3, 0, "h/results?&d=1", p), (7, "results", 3, 100, "u", other),
        (8, "results", 3, 200, "u", p)], LISTING)
    raw = X.listing_raw(pages)
    got = {r.crawl_id: (r.total, r.pages, r.expected, r.missing, r.passes)
           for r in X.listing_consistency(raw).collect()}
    assert got == {1: (250, 3, 3, 0, True), 2: (250, 2, 3, 1, False), 3: (250, 3, 3, 0, False)}
    work = {(r.crawl_id, r.page_offset): (r.url, r.fetched) for r in X.listing_worklist(raw).collect()}
    assert work[(2, 100)] == ("h/results?offset=100&d=1", False)
    assert work[(2, 0)] == ("h/results?&d=1", True)


def team(i, won):
    finish = "won" if won else "lost"
    return (f'<div class="team{i}-gradient"><a href="/team/{i}0/t"><img alt="Team {i}"></a>'
            f'<div class="{finish}">{1 if won else 0}</div></div>')


def stats_table(tid, pids, named_cell=True):
    rows = "".join(
        f'<tr><td class="players"><a href="/player/{p}/n">Name {p}\nnick{p}</a></td>'
        + (f'<td class="kd">10-5</td>' if named_cell else "")
        + '<td class="rating">1.10</td><td class="hs">50%</td></tr>' for p in pids)
    return (f'<table><tr class="header-row"><td class="players"><a class="team" href="/team/{tid}/t">T</a></td>'
            f'<td class="kd">K-D</td><td class="rating">R</td><td class="hs">HS</td></tr>{rows}</table>')


def match_page(stats=True, time=True, named_cell=True):
    holders = ('<div class="mapholder"><div class="mapname"> Nuke </div><div class="results">'
               '<span class="won">16</span><span>:</span><span class="lost">9</span><span>(</span>'
               '<span class="ct">9</span><span>:</span><span class="t">6</span><span>;</span>'
               '<span class="t">7</span><span>:</span><span class="ct">3</span><span>)</span></div></div>'
               '<div class="mapholder"><div class="mapname">Train</div><div class="results"></div></div>')
    ms = ""
    if stats:
        ms = ('<div class="matchstats"><div class="dynamic-map-name-full" id="all">All</div>'
              '<div class="dynamic-map-name-full" id="s1">Nuke</div>'
              '<div class="dynamic-map-name-full" id="s2">Train</div>'
              f'<div id="all-content">{stats_table(10, [1, 2], named_cell)}{stats_table(20, [3])}</div>'
              f'<div id="s1-content">{stats_table(10, [1])}{stats_table(20, [3])}</div></div>')
    t = '<div class="time" data-unix="1500000000123">x</div>' if time else ""
    return ('<html><body><div class="contentCol"><div class="match-page">'
            f'<div class="teamsBox">{team(1, True)}{t}<div class="event"><a href="/events/77/e">E</a></div>'
            f'{team(2, False)}</div><a class="flexbox" href="/download/demo/555">Demo</a>'
            '<div class="veto-box"> Best of 1 </div><div class="veto-box">1. Team 1 picked Nuke</div>'
            f'{holders}{ms}</div></div></body></html>')


def test_match_pages(spark):
    fetches = spark.createDataFrame([
        (1, "m1", 200, match_page()), (2, "m2", None, None),
        (3, "m3", 500, '<html><div class="error-500">oops</div></html>'),
        (4, "m4", 200, '<html><div class="contentCol"><div class="news">x</div></div></html>'),
        (5, "m5", 200, match_page(time=False)), (6, "m6", 200, match_page(named_cell=False)),
        (7, "m7", 200, match_page(stats=False))], FETCHES)
    parsed = X.match_pages_parsed(fetches)
    reasons = {r.fetch_id: r.reason for r in X.quarantine_match_pages(parsed).collect()}
    assert reasons == {2: "download_failed", 3: "server_error", 4: "not_match_page",
                       5: "parse_error", 6: "parse_error"}
    rows = {(r.fetch_id, r.map_no): r for r in X.assemble_matches(parsed).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (7, 0)]
    series, nuke = rows[(1, 0)], rows[(1, 1)]
    assert (series.id1, series.name1, series.t1, series.t2, series.time, series.eventid,
            series.demoid, series.mapinfo, series.advstats) == \
        ("10", "Team 1", "won:1", "lost:0", 1500000000, "77", "555", "Best of 1", None)
    assert [(s.sid, s.tid, s.pid, s.players, s.kd, s.rating, s.other) for s in series.stats] == [
        ("all", "10", "1", "Name 1\nnick1", "10-5", "1.10", {"hs": "50%"}),
        ("all", "10", "2", "Name 2\nnick2", "10-5", "1.10", {"hs": "50%"}),
        ("all", "20", "3", "Name 3\nnick3", "10-5", "1.10", {"hs": "50%"})]
    assert (nuke.map, nuke.t1, nuke.t2, nuke.sid, len(nuke.stats)) == \
        ("Nuke", "won:16;ct:9;t:7", "lost:9;t:6;ct:3", "s1", 2)
    assert rows[(7, 0)].stats == [] and rows[(7, 0)].advstats is False
    scores = {(r.fetch_id, r.position): (r.map, r.results, r.t1, r.t2)
              for r in X.extract_map_scores(parsed).collect()}
    assert scores[(1, 1)] == ("Train", "", "", "")
    lines = X.extract_player_lines(parsed).filter("fetch_id = 1").collect()
    assert sorted((r.block, r.tid, r.row, r.pid) for r in lines) == [
        ("all", "10", 0, "1"), ("all", "10", 1, "2"), ("all", "20", 0, "3"),
        ("s1", "10", 0, "1"), ("s1", "20", 0, "3")]
