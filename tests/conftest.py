import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from fraglens.session import build_session

TABLES = ["match_results", "tournaments", "match_maps", "listing_pages", "match_pages",
          "result_feed", "blocklist"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of one result value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v.get("key"), list):
            return tuple(sorted(zip(map(norm, v["key"]), map(norm, v["value"])), key=repr))
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duck(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert sorted(names) == sorted(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in cur.fetchall())


def _shape(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same(got: Counter, want: Counter):
    """Equal multisets of rows, floats compared to a relative 1e-6."""
    if got == want:
        return
    g, w = sorted(got.elements(), key=repr), sorted(want.elements(), key=repr)
    assert len(g) == len(w), (f"row counts differ: {len(g)} vs {len(w)}\n"
                              f"only got: {list((got - want).items())[:3]}\n"
                              f"only want: {list((want - got).items())[:3]}")
    groups = {}
    for r in w:
        groups.setdefault(_shape(r), []).append(r)
    for r in g:
        cands = groups.get(_shape(r), [])
        hit = next((c for c in cands if all(_close(x, y) for x, y in zip(r, c))), None)
        assert hit is not None, f"no reference row for {r}"
        cands.remove(hit)
