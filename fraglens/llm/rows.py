"""Running per-row Python inside Spark tasks, and the byte tables the operators share.

Texts travel as UTF-8 bytes: ``bytes.translate`` and ``bytes.split`` are the
fastest way to lower-case and split text that plain Python offers, and since
every byte of a non-ASCII character is 0x80 or more, ASCII classes can be
decided byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fraglens.session import prepare, ship_package

#: Rows turned into Python objects at a time; bounds a worker's memory.
SLICE = 256

#: ASCII white space as ``bytes.split`` understands it: space and \x09-\x0D.
SPACE = b" \t\n\r\x0b\x0c"

#: A-Z to a-z, all else unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: A-Z to a-z, and every ASCII character but letters and digits to a space.
WORDS = bytes(b + 32 if 65 <= b <= 90 else
              b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def start(spark: SparkSession) -> None:
    """Apply the session settings and make this package importable in Python workers."""
    prepare(spark)
    ship_package(spark)


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_rows(df: DataFrame, schema: str | T.StructType, begin: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Replace each row of ``df`` by the tuples a Python function yields for it.

    ``begin`` runs once per task and returns that function, which gets the
    row's columns as positional arguments. A function with an attribute
    ``rest`` has it called at the end of the task for the last tuples.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(struct)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(arrow)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = begin()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                columns = [c.to_pylist() for c in batch.slice(at, SLICE).columns]
                rows = [out for row in zip(*columns) for out in one(*row)]
                if rows:
                    yield pack(rows)
        rest = getattr(one, "rest", None)
        if rest:
            rows = []
            for row in rest():
                rows.append(row)
                if len(rows) == 50_000:
                    yield pack(rows)
                    rows = []
            if rows:
                yield pack(rows)

    return df.mapInArrow(run, struct)


def whole(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that added columns cannot clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])
