"""Page-to-table extraction jobs over the crawled page tables.

Each page is parsed once, inside a ``mapInArrow`` task, into an Arrow struct
of raw strings (see ``fraglens.sources.pages``); the page id travels with
it, so no join is needed to get back to the page. Everything after that —
dropping failed pages, trimming, typing, id extraction from paths, map-score
assembly, quarantine reasons — is native Spark expressions over those
structs, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.text import drop_suffix, segment, strip, to_int, to_long
from fraglens.session import ship_package, stored
from fraglens.sources.tables import PLAYER_LINE

# --- raw parse schemas ----------------------------------------------------------------

RESULT_BLOCK = T.StructType([T.StructField(n, T.StringType()) for n in (
    "unix", "href", "name1", "src1", "name2", "src2", "score", "event_title", "event_src", "extra")])
EVENT_BLOCK = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("flag", T.StringType()),
    T.StructField("loc", T.StringType()),
    T.StructField("unix", T.StringType()),
    T.StructField("spans", T.IntegerType()),
])
LISTING_RAW = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("pager", T.StringType()),
    T.StructField("results", T.ArrayType(RESULT_BLOCK)),
    T.StructField("events", T.ArrayType(EVENT_BLOCK)),
])

_TEAM = T.StructType([T.StructField("found", T.BooleanType())]
                     + [T.StructField(n, T.StringType()) for n in ("href", "alt", "finish", "score")])
_ROW = T.StructType([T.StructField("pid_href", T.StringType()),
                     T.StructField("cells", T.MapType(T.StringType(), T.StringType()))])
_TABLE = T.StructType([T.StructField("header", T.BooleanType()),
                       T.StructField("team_href", T.StringType()),
                       T.StructField("names", T.ArrayType(T.StringType())),
                       T.StructField("rows", T.ArrayType(_ROW))])
_BLOCK = T.StructType([T.StructField("id", T.StringType()),
                       T.StructField("in_stats", T.BooleanType()),
                       T.StructField("tables", T.ArrayType(_TABLE))])
_SPAN = T.StructType([T.StructField("cls", T.StringType()), T.StructField("text", T.StringType())])
_HOLDER = T.StructType([T.StructField("map", T.StringType()),
                        T.StructField("results", T.StringType()),
                        T.StructField("spans", T.ArrayType(_SPAN))])
MATCH_PAGE = T.StructType([
    T.StructField("error500", T.BooleanType()),
    T.StructField("content", T.BooleanType()),
    T.StructField("first_div_class", T.StringType()),
    T.StructField("teams", T.ArrayType(_TEAM)),
    T.StructField("time_unix", T.StringType()),
    T.StructField("has_time", T.BooleanType()),
    T.StructField("event_href", T.StringType()),
    T.StructField("demo_href", T.StringType()),
    T.StructField("veto_boxes", T.ArrayType(T.StringType())),
    T.StructField("matchstats", T.BooleanType()),
    T.StructField("detailed", T.BooleanType()),
    T.StructField("tabs", T.ArrayType(T.StructType([T.StructField("id", T.StringType()),
                                                    T.StructField("text", T.StringType())]))),
    T.StructField("blocks", T.ArrayType(_BLOCK)),
    T.StructField("holders", T.ArrayType(_HOLDER)),
])
MATCH_RAW = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("mid", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("page", MATCH_PAGE),
])

RESULT_STEP, EVENT_STEP = 100, 50


def _arrow_schema(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


# Pages converted to Python per step: bounds worker memory whatever the Arrow
# batch size, since one page and its parse tree can be large.
PAGES_PER_SLICE = 256


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_SLICE):
            yield batch.slice(start, PAGES_PER_SLICE)


def _parse_listing_batches(batches):
    import pyarrow as pa
    from fraglens.sources import pages
    out_schema = _arrow_schema(LISTING_RAW)
    for batch in _slices(batches):
        cols = batch.to_pydict()
        rows = []
        for page_id, kind, crawl_id, offset, url, html in zip(
                cols["page_id"], cols["kind"], cols["crawl_id"], cols["page_offset"], cols["url"],
                cols["html"]):
            doc = pages.parse(html) if html is not None else None
            rows.append({
                "page_id": page_id, "kind": kind, "crawl_id": crawl_id, "page_offset": offset,
                "url": url,
                "pager": pages.pager_text(doc) if doc is not None else None,
                "results": pages.result_blocks(doc) if doc is not None and kind == "results" else [],
                "events": pages.event_blocks(doc) if doc is not None and kind == "events" else [],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=out_schema)


def _parse_match_batches(batches):
    import pyarrow as pa
    from fraglens.sources import pages
    out_schema = _arrow_schema(MATCH_RAW)
    for batch in _slices(batches):
        cols = batch.to_pydict()
        rows = [{"fetch_id": f, "mid": m, "status": s, "page": pages.match_page(h)}
                for f, m, s, h in zip(cols["fetch_id"], cols["mid"], cols["status"], cols["html"])]
        yield pa.RecordBatch.from_pylist(rows, schema=out_schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when they come from fewer files than that.

    Parsing is CPU-bound Python work per page; a page table stored as a few
    large files would otherwise be parsed by a few tasks. Pages from enough
    files are left as they are (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def listing_raw(listing_pages: DataFrame) -> DataFrame:
    """Parse listing pages once: page metadata, pager text and raw blocks.

    The page metadata travels through the parse with the page, so no join
    back to the page table is needed.
    """
    ship_package(listing_pages.sparkSession)
    pages = spread(listing_pages.select("page_id", "kind", "crawl_id", "page_offset", "url", "html"))
    return pages.mapInArrow(_parse_listing_batches, LISTING_RAW)


def match_raw(match_pages: DataFrame) -> DataFrame:
    """Parse fetched match pages once: fetch id, match id, status and the raw page struct."""
    ship_package(match_pages.sparkSession)
    pages = spread(match_pages.select("fetch_id", "mid", "status", "html"))
    return pages.mapInArrow(_parse_match_batches, MATCH_RAW)


# --- listing pages --------------------------------------------------------------------------

def _floor_div_1000(c: Column) -> Column:
    return ((c - F.pmod(c, F.lit(1000))) / 1000).cast("bigint")


def pagination(raw: DataFrame) -> DataFrame:
    """Pager of every listing page: first, last and total rows as integers (NULL if unreadable)."""
    tok = F.split(strip("pager"), " ", -1)
    first, last, total = (to_int(F.get(tok, i)) for i in (0, 2, 4))
    ok = first.isNotNull() & last.isNotNull() & total.isNotNull()
    return raw.select("page_id", "kind", "crawl_id", "page_offset",
                      F.when(ok, first).alias("first"), F.when(ok, last).alias("last"),
                      F.when(ok, total).alias("total"))


def _result_row(b) -> Column:
    unix = to_long(b["unix"])
    event_id = drop_suffix(segment(b["event_src"], -1), 4)
    return F.struct(
        segment(b["href"], 2).alias("matchid"),
        _floor_div_1000(unix).alias("timestamp"),
        strip(b["name1"]).alias("name1"), segment(b["src1"], -1).alias("id1"),
        strip(b["name2"]).alias("name2"), segment(b["src2"], -1).alias("id2"),
        b["score"].alias("score"),
        b["event_title"].alias("eventname"),
        F.when(event_id != "noLogo", event_id).alias("eventid"),
        strip(b["extra"]).alias("extra"))


def _result_block_ok(b) -> Column:
    parts = [b[n].isNotNull() for n in RESULT_BLOCK.fieldNames()]
    ok = parts[0]
    for p in parts[1:]:
        ok = ok & p
    return ok & to_long(b["unix"]).isNotNull() & segment(b["href"], 2).isNotNull()


def result_pages(raw: DataFrame) -> DataFrame:
    """Results pages whose every block is complete, with the typed rows as an array."""
    return (raw.filter(F.col("kind") == "results")
            .filter(F.forall("results", _result_block_ok))
            .withColumn("rows", F.transform("results", _result_row)))


RESULT_ROW_COLUMNS = ["matchid", "timestamp", "name1", "id1", "name2", "id2", "score",
                      "eventname", "eventid", "extra"]


def extract_results(raw: DataFrame) -> DataFrame:
    """One result row per block of every complete results page (failed pages give none)."""
    return (result_pages(raw)
            .select("page_id", F.posexplode("rows").alias("position", "r"))
            .select("page_id", F.col("position").cast("int").alias("position"),
                    *[F.col("r." + c).alias(c) for c in RESULT_ROW_COLUMNS]))


def _prize(cell: Column) -> Column:
    p = F.translate(strip(cell), "$,", "")
    return F.when(p == "Other", F.lit(-1).cast("bigint")).otherwise(to_long(p))


def _event_block_ok(b) -> Column:
    return (segment(b["href"], -2).isNotNull() & (F.size(b["cells"]) > 4) & (b["spans"] > 4)
            & b["flag"].isNotNull() & b["loc"].isNotNull() & to_long(b["unix"]).isNotNull()
            & _prize(F.get(b["cells"], 2)).isNotNull())


def _event_row(b) -> Column:
    loc = strip(b["loc"])
    return F.struct(
        segment(b["href"], -2).alias("id"),
        strip(F.get(b["cells"], 0)).alias("name"),
        strip(F.get(b["cells"], 1)).alias("teams"),
        _prize(F.get(b["cells"], 2)).alias("prize"),
        strip(F.get(b["cells"], 3)).alias("type"),
        b["flag"].alias("flag"),
        drop_suffix(loc, 2).alias("loc"),
        _floor_div_1000(to_long(b["unix"])).alias("timestamp"))


TOURNAMENT_ROW_COLUMNS = ["id", "name", "teams", "prize", "type", "flag", "loc", "timestamp"]


def event_pages(raw: DataFrame) -> DataFrame:
    """Event-archive pages whose every block is complete, with typed rows as an array."""
    return (raw.filter(F.col("kind") == "events")
            .filter(F.forall("events", _event_block_ok))
            .withColumn("rows", F.transform("events", _event_row)))


def extract_tournaments(raw: DataFrame) -> DataFrame:
    """One tournament row per block of every complete event-archive page."""
    return (event_pages(raw)
            .select("page_id", F.posexplode("rows").alias("position", "r"))
            .select("page_id", F.col("position").cast("int").alias("position"),
                    *[F.col("r." + c).alias(c) for c in TOURNAMENT_ROW_COLUMNS]))


def _step(kind: Column) -> Column:
    return F.when(kind == "results", F.lit(RESULT_STEP)).when(kind == "events", F.lit(EVENT_STEP))


def _expected(total: Column, step: Column) -> Column:
    return F.when(total.isNull() | (total <= 0), F.lit(1)).otherwise(
        F.ceil(total / step).cast("bigint"))


def crawl_facts(pages: DataFrame) -> DataFrame:
    """One row per crawl: its verdict and what it rests on, from narrow page rows.

    ``total`` is the pager total of the crawl's first-fetched page at offset 0
    and ``url`` that page's address. Missing offsets are counted, not
    enumerated: the expected ones are 0, step, 2*step ... below the total, so
    the present ones are the distinct fetched offsets on that grid.
    """
    pager = F.split(strip("pager"), " ", -1)
    first, last, total = (to_int(F.get(pager, i)) for i in (0, 2, 4))
    page_total = F.when(first.isNotNull() & last.isNotNull() & total.isNotNull(), total)
    first_fetch = F.when(F.col("page_offset") == 0, F.col("page_id"))
    step = _step(F.col("kind"))
    narrow = pages.select("kind", "crawl_id", "page_offset", "page_id", "url", page_total.alias("page_total"))
    crawls = (narrow.groupBy("kind", "crawl_id")
              .agg(F.min_by("page_total", first_fetch).alias("total"), F.min_by("url", first_fetch).alias("url"),
                   F.count(F.lit(1)).alias("pages"), F.count("page_total").alias("with_total"),
                   F.min("page_total").alias("low"), F.max("page_total").alias("high"))
              .withColumn("expected", _expected(F.col("total"), step)))
    present = (narrow.select("kind", "crawl_id", "page_offset").distinct()
               .join(crawls.select("kind", "crawl_id", "expected"), ["kind", "crawl_id"])
               .filter((F.col("page_offset") >= 0) & (F.pmod("page_offset", step) == 0)
                       & (F.col("page_offset") < F.col("expected") * step))
               .groupBy("kind", "crawl_id").agg(F.count(F.lit(1)).alias("present")))
    missing = F.col("expected") - F.coalesce("present", F.lit(0))
    stable = (F.col("with_total") == F.col("pages")) & (F.col("low") == F.col("total")) & (F.col("high") == F.col("total"))
    return crawls.join(present, ["kind", "crawl_id"], "left").select(
        "kind", "crawl_id", "total", "url", "pages", "expected", missing.alias("missing"),
        F.coalesce(F.col("total").isNotNull() & stable & (missing == 0), F.lit(False)).alias("passes"))


def _page_facts(raw: DataFrame) -> DataFrame:
    """What the crawl check reads of each page, stored so that pages are parsed once."""
    return stored(raw.select("kind", "crawl_id", "page_offset", "page_id", "url", "pager"), "page-facts")


def listing_consistency(raw: DataFrame) -> DataFrame:
    """Per crawl: whether its pages form one complete listing with one stable total."""
    return crawl_facts(_page_facts(raw)).select(
        "kind", "crawl_id", F.col("total").cast("int").alias("total"), "pages",
        F.col("expected").cast("bigint").alias("expected"), F.col("missing").cast("bigint").alias("missing"), "passes")


def listing_worklist(raw: DataFrame) -> DataFrame:
    """Every offset a crawl's pager total calls for, whether it was fetched, and its address."""
    pages = _page_facts(raw)
    step = _step(F.col("kind"))
    offsets = crawl_facts(pages).filter(F.col("total").isNotNull()).select(
        "kind", "crawl_id", "url",
        F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col("expected") - 1) * step).cast("bigint"),
                             step.cast("bigint")).cast("array<int>")).alias("page_offset"))
    fetched = pages.select("kind", "crawl_id", "page_offset").distinct().withColumn("fetched", F.lit(True))
    q = F.instr("url", "?")
    with_offset = F.when(q > 0, F.concat(F.left("url", q), F.lit("offset="),
                                         F.col("page_offset").cast("string"),
                                         F.expr("substr(url, instr(url, '?') + 1)")))
    url = F.when(F.col("page_offset") == 0, F.col("url")).otherwise(
        F.coalesce(with_offset, F.concat("url", F.lit("?offset="), F.col("page_offset").cast("string"))))
    return (offsets.join(fetched, ["kind", "crawl_id", "page_offset"], "left")
            .select("kind", "crawl_id", "page_offset", url.alias("url"),
                    F.coalesce("fetched", F.lit(False)).alias("fetched")))


def checked_pages(raw: DataFrame) -> DataFrame:
    """Parsed pages of passing crawls. The parsed form is stored, so each HTML page is parsed once."""
    pages = stored(raw, "parsed-pages")
    passing = crawl_facts(pages).filter("passes").select("kind", "crawl_id")
    return pages.join(passing, ["kind", "crawl_id"], "left_semi")


def numbered_pages(pages: DataFrame) -> DataFrame:
    """Page-level running row counts: ``crawl_start`` (rows of earlier crawls) and
    ``page_start`` (rows of earlier pages of the same crawl), in crawl, offset, page order.

    Numbering runs over page ids and row counts alone; the result joins them
    back, so no task holds a whole crawl's rows.
    """
    counts = pages.select("crawl_id", "page_offset", "page_id", F.size("rows").alias("n"))
    in_crawl = (Window.partitionBy("crawl_id").orderBy("page_offset", "page_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("page_id", F.coalesce(F.sum("n").over(in_crawl), F.lit(0)).alias("page_start"))
    crawls = counts.groupBy("crawl_id").agg(F.sum("n").alias("crawl_rows"))
    # One row per crawl: the running total spans crawls, not rows.
    across = Window.orderBy("crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    crawls = crawls.select("crawl_id", F.coalesce(F.sum("crawl_rows").over(across), F.lit(0)).alias("crawl_start"))
    return pages.join(starts, "page_id").join(crawls, "crawl_id")


def collect_listing(raw: DataFrame) -> DataFrame:
    """Result rows of every passing results crawl, numbered 1, 2 ... within the crawl."""
    pages = result_pages(checked_pages(raw))
    numbered = numbered_pages(pages.select("crawl_id", "page_offset", "page_id", "rows"))
    return (numbered.select("crawl_id", "page_start", F.posexplode("rows").alias("pos", "r"))
            .select("crawl_id", (F.col("page_start") + F.col("pos") + 1).cast("bigint").alias("seq"),
                    *[F.col("r." + c).alias(c) for c in RESULT_ROW_COLUMNS]))


def crawl_batch(raw: DataFrame, kind: str, start_after: Column) -> DataFrame:
    """All extracted rows of passing crawls of one kind, with ``seq`` continuing after
    ``start_after`` in crawl, offset and position order."""
    checked = checked_pages(raw)
    pages = (result_pages(checked) if kind == "results" else event_pages(checked))
    numbered = numbered_pages(pages.select("crawl_id", "page_offset", "page_id", "rows"))
    cols = RESULT_ROW_COLUMNS if kind == "results" else TOURNAMENT_ROW_COLUMNS
    seq = start_after + F.col("crawl_start") + F.col("page_start") + F.col("pos") + 1
    return (numbered.select("crawl_start", "page_start", F.posexplode("rows").alias("pos", "r"))
            .select(*[F.col("r." + c).alias(c) for c in cols], seq.cast("bigint").alias("seq")))


# --- match pages ------------------------------------------------------------------------------

LINE_FIELDS = {"players": "players", "kd": "kd", "plus-minus": "plus_minus", "adr": "adr",
               "kast": "kast", "rating": "rating"}


def _cell(cells: Column, name: str) -> Column:
    return strip(F.try_element_at(cells, F.lit(name)))


def _table_lines(table: Column, block_id: Column) -> Column:
    """Player lines (stored line struct) of one stats table."""
    tid = segment(table["team_href"], -2)

    def line(r):
        other = F.transform_values(
            F.map_filter(r["cells"], lambda k, v: ~k.isin(*LINE_FIELDS)), lambda k, v: strip(v))
        return F.struct(block_id.alias("sid"), tid.alias("tid"),
                        segment(r["pid_href"], -2).alias("pid"),
                        *[_cell(r["cells"], src).alias(dst) for src, dst in LINE_FIELDS.items()],
                        other.alias("other"))

    return F.transform(table["rows"], line)


def _block_lines(block: Column) -> Column:
    """Lines of the first two tables of a stats block."""
    return F.flatten(F.transform(F.slice(block["tables"], 1, 2),
                                 lambda t: _table_lines(t, block["id"])))


def _table_ok(t) -> Column:
    return (t["header"] & segment(t["team_href"], -2).isNotNull()
            & ~F.exists(t["names"], lambda n: n.isNull())
            & F.forall(t["rows"], lambda r: segment(r["pid_href"], -2).isNotNull()
                       & F.forall(F.map_values(r["cells"]), lambda v: v.isNotNull())))


def _block(page: Column, bid: Column) -> Column:
    return F.get(F.filter(page["blocks"], lambda b: b["id"] == bid), 0)


def _holder_rows(page: Column) -> Column:
    """Map holders kept as map rows: results shown, a stats tab of that name, its block present."""
    tabs = F.filter(page["tabs"], lambda t: t["id"].isNotNull())

    def tab_id(name):
        hits = F.filter(tabs, lambda t: strip(t["text"]) == name)
        return F.get(hits, F.size(hits) - 1)["id"]

    def scored(h):
        spans = F.filter(h["spans"], lambda s: (s["text"] != "") & ~s["text"].rlike(r"[():;]"))
        items = F.transform(spans, lambda s: F.concat(F.coalesce(s["cls"], F.lit("ot")), F.lit(":"),
                                                      s["text"]))
        name = strip(h["map"])
        tid = tab_id(name)
        return F.struct(
            name.alias("map"),
            F.coalesce(strip(h["results"]), F.lit("")).alias("results"),
            F.array_join(F.filter(items, lambda x, i: i % 2 == 0), ";").alias("t1"),
            F.array_join(F.filter(items, lambda x, i: i % 2 == 1), ";").alias("t2"),
            tid.alias("sid"),
            _block(page, tid).alias("block"))

    return F.transform(page["holders"], scored)


def _page_columns(df: DataFrame) -> DataFrame:
    """Series facts, kept map rows and quarantine reason for every fetched page."""
    p = F.col("page")
    team = [F.get(p["teams"], i) for i in (0, 1)]
    ids = [segment(t["href"], -2) for t in team]
    unix = to_long(p["time_unix"])
    eventid = segment(p["event_href"], -2)
    teams_ok = F.lit(True)
    for t, i in zip(team, ids):
        teams_ok = teams_ok & F.coalesce(t["found"], F.lit(False)) & i.isNotNull() \
            & t["alt"].isNotNull() & t["finish"].isNotNull() & t["score"].isNotNull()
    holders = _holder_rows(p)
    kept = F.filter(holders, lambda h: (h["results"] != "") & h["sid"].isNotNull()
                    & h["block"].isNotNull())
    all_block = _block(p, F.lit("all"))
    used_tables = F.concat(
        F.coalesce(all_block["tables"], F.array()),
        F.flatten(F.transform(kept, lambda h: h["block"]["tables"])))
    stats_ok = (all_block.isNotNull() & (F.size(all_block["tables"]) >= 2)
                & F.forall(used_tables, _table_ok))
    reason = (F.when(p.isNull(), "download_failed")
              .when(p["error500"], "server_error")
              .when(~p["content"] | ~F.coalesce(p["first_div_class"] == "match-page", F.lit(False)),
                    "not_match_page")
              .when(~teams_ok | unix.isNull() | eventid.isNull(), "parse_error")
              .when(p["matchstats"] & ~stats_ok, "parse_error"))
    veto = p["veto_boxes"]
    series = F.struct(
        F.col("mid"),
        team[0]["alt"].alias("name1"), ids[0].alias("id1"),
        team[1]["alt"].alias("name2"), ids[1].alias("id2"),
        _floor_div_1000(unix).alias("time"), eventid.alias("eventid"),
        F.lit("all").alias("map"),
        F.concat(team[0]["finish"], F.lit(":"), team[0]["score"]).alias("t1"),
        F.concat(team[1]["finish"], F.lit(":"), team[1]["score"]).alias("t2"),
        segment(p["demo_href"], -1).alias("demoid"),
        strip(F.get(veto, 0)).alias("mapinfo"), strip(F.get(veto, 1)).alias("veto"),
        F.when(~p["matchstats"], F.lit(False)).when(p["detailed"], F.lit(True)).alias("advstats"),
        F.lit(None).cast("string").alias("sid"),
        F.when(p["matchstats"], _block_lines(all_block))
        .otherwise(F.array().cast(T.ArrayType(PLAYER_LINE))).alias("stats"))
    return df.select("fetch_id", "mid", "status", "page", reason.alias("reason"),
                     series.alias("series"),
                     F.when(p["matchstats"], kept).otherwise(F.array()).alias("kept"),
                     holders.alias("holders"))


def match_pages_parsed(match_pages: DataFrame) -> DataFrame:
    return _page_columns(match_raw(match_pages))


def quarantine_match_pages(parsed: DataFrame) -> DataFrame:
    """Fetched pages that yield no match rows, with the first reason that applies."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "mid", "status", "reason")


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


SERIES_COLUMNS = ["mid", "name1", "id1", "name2", "id2", "time", "eventid", "t1", "t2", "demoid",
                  "mapinfo", "veto", "advstats"]


def extract_series(parsed: DataFrame) -> DataFrame:
    """Match-level facts of each valid match page."""
    return _valid(parsed).select("fetch_id", *[F.col("series." + c).alias(c) for c in SERIES_COLUMNS])


def extract_map_scores(parsed: DataFrame) -> DataFrame:
    """Each map block of each valid page: map name, results text and both sides' score lines."""
    return (_valid(parsed).select("fetch_id", F.posexplode("holders").alias("position", "h"))
            .select("fetch_id", F.col("position").cast("int").alias("position"),
                    F.col("h.map").alias("map"), F.col("h.results").alias("results"),
                    F.col("h.t1").alias("t1"), F.col("h.t2").alias("t2")))


def extract_player_lines(parsed: DataFrame) -> DataFrame:
    """Every player row of every stats table inside the stats section of valid pages."""
    blocks = (_valid(parsed)
              .select("fetch_id", F.explode(F.filter("page.blocks", lambda b: b["in_stats"])).alias("b"))
              .select("fetch_id", F.col("b.id").alias("block"), F.explode("b.tables").alias("t"))
              .filter(F.col("t.header")))
    lines = blocks.select("fetch_id", "block",
                          F.posexplode(_table_lines(F.col("t"), F.col("block"))).alias("row", "l"))
    return lines.select("fetch_id", "block", F.col("l.tid").alias("tid"),
                        F.col("row").cast("int").alias("row"), F.col("l.pid").alias("pid"),
                        *[F.col("l." + c).alias(c) for c in
                          ("players", "kd", "plus_minus", "adr", "kast", "rating", "other")])


MATCH_ROW_COLUMNS = ["mid", "name1", "id1", "name2", "id2", "time", "eventid", "map", "t1", "t2",
                     "demoid", "mapinfo", "veto", "advstats", "sid", "stats"]


def assemble_matches(parsed: DataFrame) -> DataFrame:
    """Series row (map_no 0) and kept map rows (map_no 1, 2 ...) of every valid page."""
    s = F.col("series")

    def map_row(h):
        return F.struct(*[
            (h["map"] if c == "map" else h["t1"] if c == "t1" else h["t2"] if c == "t2"
             else h["sid"] if c == "sid" else _block_lines(h["block"]) if c == "stats" else s[c]).alias(c)
            for c in MATCH_ROW_COLUMNS])

    rows = F.concat(F.array(F.struct(*[s[c].alias(c) for c in MATCH_ROW_COLUMNS])),
                    F.transform("kept", map_row))
    return (_valid(parsed).select("fetch_id", F.posexplode(rows).alias("map_no", "r"))
            .select("fetch_id", F.col("map_no").cast("int").alias("map_no"),
                    *[F.col("r." + c).alias(c) for c in MATCH_ROW_COLUMNS]))
