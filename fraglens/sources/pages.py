"""Raw structure of crawled pages, read inside Spark tasks.

A page is parsed once with the standard library's ``html.parser`` into a
small element tree; the functions below pull out the raw strings the
extraction jobs need (texts, attribute values, presence flags) and nothing
else. Cleaning, typing, validation and assembly happen afterwards in native
Spark expressions (see ``fraglens.sources.extract``).

Markup is taken as it comes: void elements never nest, a start tag of a
table cell, row, list item or paragraph closes an open one of the same kind,
and stray end tags are ignored, so pages cut off mid-document still yield
what they contain. Entities are decoded in texts and attribute values.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Tags whose start closes an open element of the listed kinds, up to the boundary.
IMPLIED_END = {"td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
               "li": ({"li"}, {"ul", "ol"}), "p": ({"p"}, {"div", "body"}),
               "option": ({"option"}, {"select"})}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def first_class(self) -> str | None:
        c = self.classes
        return c[0] if c else None

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def text(self) -> str:
        """All descendant text in document order."""
        parts: list[str] = []
        stack: list = [self]
        while stack:
            cur = stack.pop()
            if isinstance(cur, str):
                parts.append(cur)
            else:
                stack.extend(reversed(cur.children))
        return "".join(parts)

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if not isinstance(c, str)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if not isinstance(c, str))

    def find_all(self, tag: str | None = None, cls: str | None = None, id_: str | None = None):
        for e in self.elements():
            if tag is not None and e.tag != tag:
                continue
            if cls is not None and cls not in e.classes:
                continue
            if id_ is not None and e.attrs.get("id") != id_:
                continue
            yield e

    def find(self, tag: str | None = None, cls: str | None = None, id_: str | None = None):
        return next(self.find_all(tag, cls, id_), None)

    def prev_element(self) -> Node | None:
        """The element right before this one among its parent's children."""
        if self.parent is None:
            return None
        sibs = [c for c in self.parent.children if not isinstance(c, str)]
        i = next(k for k, c in enumerate(sibs) if c is self)
        return sibs[i - 1] if i > 0 else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def _close_implied(self, tag):
        rule = IMPLIED_END.get(tag)
        if rule is None:
            return
        closes, boundary = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in boundary:
                return
            if t in closes:
                del self.stack[i:]
                return


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _attr_of_first(node: Node | None, tag: str, attr: str) -> str | None:
    if node is None:
        return None
    e = node.find(tag)
    return e.get(attr) if e is not None else None


# --- listing pages -------------------------------------------------------------

def pager_text(doc: Node) -> str | None:
    """Text of the first ``div.pagination-top``."""
    e = doc.find("div", "pagination-top")
    return e.text() if e is not None else None


def result_blocks(doc: Node) -> list[dict]:
    """Raw parts of every ``div.result-con`` block; a missing part is None."""
    out = []
    for block in doc.find_all("div", "result-con"):
        item = {"unix": block.get("data-zonedgrouping-entry-unix"),
                "href": _attr_of_first(block, "a", "href")}
        for i in (1, 2):
            team = next((e for e in block.find_all("div")
                         if "line-align" in e.classes and f"team{i}" in e.classes), None)
            item[f"name{i}"] = team.text() if team is not None else None
            item[f"src{i}"] = _attr_of_first(team, "img", "src")
        score = block.find("td", "result-score")
        item["score"] = score.text() if score is not None else None
        event = block.find("td", "event")
        img = event.find("img") if event is not None else None
        item["event_title"] = img.get("title") if img is not None else None
        item["event_src"] = img.get("src") if img is not None else None
        star = block.find("td", "star-cell")
        item["extra"] = star.text() if star is not None else None
        out.append(item)
    return out


def event_blocks(doc: Node) -> list[dict]:
    """Raw parts of every ``a.small-event`` block: href, cell texts, flag, location, start."""
    out = []
    for block in doc.find_all("a", "small-event"):
        cells = list(block.find_all("td"))
        item = {"href": block.get("href"), "cells": [c.text() for c in cells],
                "flag": None, "loc": None, "unix": None, "spans": 0}
        if len(cells) > 4:
            spans = list(cells[4].find_all("span"))
            item["spans"] = len(spans)
            if spans:
                item["flag"] = _attr_of_first(spans[0], "img", "title")
            if len(spans) > 1:
                item["loc"] = spans[1].text()
            if len(spans) > 4:
                item["unix"] = spans[4].get("data-unix")
        out.append(item)
    return out


# --- match pages ---------------------------------------------------------------------

def _adjacent_div_after_link(root: Node) -> Node | None:
    """First ``div`` that directly follows an ``a`` sibling (CSS ``a + div``)."""
    for e in root.find_all("div"):
        prev = e.prev_element()
        if prev is not None and prev.tag == "a":
            return e
    return None


def _team(box: Node | None, i: int) -> dict:
    grad = box.find("div", f"team{i}-gradient") if box is not None else None
    if grad is None:
        return {"found": False, "href": None, "alt": None, "finish": None, "score": None}
    link = grad.find("a")
    img = link.find("img") if link is not None else None
    score = _adjacent_div_after_link(grad)
    return {"found": True,
            "href": link.get("href") if link is not None else None,
            "alt": img.get("alt") if img is not None else None,
            "finish": score.first_class() if score is not None else None,
            "score": score.text() if score is not None else None}


def _table(table: Node) -> dict:
    header = table.find("tr", "header-row")
    if header is None:
        return {"header": False, "team_href": None, "names": [], "rows": []}
    team = header.find("a", "team")
    names = [td.first_class() for td in header.find_all("td")]
    rows = []
    lines = list(table.find_all("tr"))
    at = next(i for i, tr in enumerate(lines) if tr is header)
    for tr in lines[at + 1:]:
        player = tr.find("td", "players")
        link = player.find("a") if player is not None else None
        cells = []
        for name in names:
            if name is None:
                continue
            hit = tr.find(cls=name)
            cells.append((name, hit.text() if hit is not None else None))
        rows.append({"pid_href": link.get("href") if link is not None else None,
                     "cells": list(dict(cells).items())})
    return {"header": True, "team_href": team.get("href") if team is not None else None,
            "names": names, "rows": rows}


def match_page(html: str | None) -> dict | None:
    """Everything the match-page jobs read from one fetched page (None for no page)."""
    if html is None:
        return None
    doc = parse(html)
    content = doc.find("div", "contentCol")
    page = {"error500": doc.find("div", "error-500") is not None,
            "content": content is not None, "first_div_class": None,
            "teams": [], "time_unix": None, "has_time": False, "event_href": None,
            "demo_href": None, "veto_boxes": [], "matchstats": False, "detailed": False,
            "tabs": [], "blocks": [], "holders": []}
    if content is None:
        return page
    first_div = content.find("div")
    page["first_div_class"] = first_div.first_class() if first_div is not None else None
    box = content.find("div", "teamsBox")
    page["teams"] = [_team(box, 1), _team(box, 2)]
    if box is not None:
        t = box.find("div", "time")
        page["has_time"] = t is not None
        page["time_unix"] = t.get("data-unix") if t is not None else None
        ev = box.find("div", "event")
        page["event_href"] = _attr_of_first(ev, "a", "href")
    demo = content.find("a", "flexbox")
    page["demo_href"] = demo.get("href") if demo is not None else None
    page["veto_boxes"] = [v.text() for v in content.find_all("div", "veto-box")]
    stats = content.find("div", "matchstats")
    if stats is not None:
        page["matchstats"] = True
        page["detailed"] = stats.find(cls="stats-detailed-stats") is not None
    page["tabs"] = [{"id": e.get("id"), "text": e.text()}
                    for holder in content.find_all(cls="matchstats")
                    for e in holder.find_all("div", "dynamic-map-name-full")]
    in_stats = set()
    if stats is not None:
        in_stats = {id(e) for e in stats.elements()}
    seen = set()
    for e in content.elements():
        bid = e.get("id")
        if bid is None or not bid.endswith("-content") or bid in seen:
            continue
        seen.add(bid)
        page["blocks"].append({"id": bid[: -len("-content")], "in_stats": id(e) in in_stats,
                               "tables": [_table(t) for t in e.find_all("table")]})
    for holder in content.find_all("div", "mapholder"):
        name = holder.find(cls="mapname")
        results = holder.find("div", "results")
        page["holders"].append({
            "map": name.text() if name is not None else None,
            "results": results.text() if results is not None else None,
            "spans": [{"cls": s.first_class(), "text": s.text()} for s in holder.find_all("span")]})
    return page
