"""Token ids for every text from a table of distinct words, and texts back from ids.

A word here is a run of characters without ASCII white space. The tokenizer
drops white space and never joins text across it, so a text's ids are its
words' ids one after the other, and each distinct word needs encoding only
once. Documents are dealt into groups of bounded size. Each group deals its
distinct words into buckets by their hash, so that all groups' copies of a
word meet in one bucket, where it is encoded; the group then puts the ids back
by position. Words travel packed, many in a row.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from fraglens.llm.rows import map_rows, start
from fraglens.sources.tables import Tables

VOCABULARY_FILE = "word_bpe_49k.json"
#: Bytes of text in a group of documents; its distinct words fit a worker's memory.
GROUP_BYTES = 16_000_000


@lru_cache(maxsize=1)
def load(vocabulary: str) -> Tokenizer:
    """The tokenizer whose JSON text is ``vocabulary``, without truncation and padding."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(table: pa.Table, vocabulary: str) -> pa.Table:
    """Encodes each word of a bucket once and answers every group that holds it."""
    tokenizer, packer = load(vocabulary), zstandard.ZstdCompressor(level=3)
    known: dict[bytes, bytes] = {}
    lengths, ids = [], []
    for packed in table["words"]:
        words = zstandard.decompress(packed.as_py()).split(b" ")
        for word in words:
            if word not in known:
                found = tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
                known[word] = np.array(found, np.int32).tobytes()
        found = [known[word] for word in words]
        lengths.append(packer.compress(np.array([len(i) // 4 for i in found], np.int32).tobytes()))
        ids.append(packer.compress(b"".join(found)))
    return pa.table({"group": table["group"], "words": table["words"],
                     "lengths": pa.array(lengths, pa.binary()), "ids": pa.array(ids, pa.binary())})


def _unpack(table: pa.Table) -> dict[bytes, bytes]:
    """Each word of a group with its ids as packed integers."""
    found: dict[bytes, bytes] = {}
    for words, lengths, ids in zip(*(table[c].to_pylist() for c in ("words", "lengths", "ids"))):
        ends = (4 * np.cumsum(np.frombuffer(zstandard.decompress(lengths), np.int32))).tolist()
        packed = zstandard.decompress(ids)
        found.update(zip(zstandard.decompress(words).split(b" "),
                         (packed[a:b] for a, b in zip([0, *ends], ends))))
    return found


def _words(packed: bytes | None) -> list[bytes]:
    return zstandard.decompress(packed).split() if packed else []


def _distinct_words(buckets: int) -> Callable:
    """Collects a task's distinct words by group and bucket; a group's documents lie in one task."""
    def begin():
        words: dict[int, set[bytes]] = {}

        def rest() -> Iterator[tuple]:
            packer = zstandard.ZstdCompressor(level=3)
            while words:
                group, found = words.popitem()
                dealt = defaultdict(list)
                for word in sorted(found):
                    dealt[crc32(word) % buckets].append(word)
                for bucket, part in dealt.items():
                    yield bucket, group, packer.compress(b" ".join(part))

        def one(group: int, _row: dict, packed: bytes | None):
            words.setdefault(group, set()).update(_words(packed))
            return ()
        one.rest = rest
        return one
    return begin


def _pack():
    """Texts make up most of what moves between tasks, so they travel compressed."""
    packer = zstandard.ZstdCompressor(level=1)
    return lambda group, row, text: [(group, row, None if text is None else packer.compress(text))]


def _put_back(docs: pa.Table, words: pa.Table, schema: pa.Schema) -> pa.Table:
    """One group's rows with the ids of each text, looked up word by word."""
    ids = _unpack(words)
    packed = docs["text"].to_pylist()
    found = [np.frombuffer(b"".join(map(ids.__getitem__, _words(text))), np.int32) for text in packed]
    lengths = np.cumsum([0, *map(len, found)])
    values = np.concatenate([np.empty(0, np.int32), *found])
    rows = docs["row"].combine_chunks()
    kind = schema.field("row").type
    columns = [pa.array([text and zstandard.decompress(text) for text in packed], pa.binary()).cast(field.type)
               if field.name == "text" else rows.field(field.name) for field in kind]
    return pa.table([pa.StructArray.from_arrays(columns, fields=list(kind)),
                     pa.LargeListArray.from_arrays(lengths, values).cast(schema.field("ids").type)],
                    schema=schema)


def encode(docs: DataFrame, vocabulary: str, keep: list[str] | None = None, key: str = "doc_id",
           group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The columns ``keep`` of ``docs`` (else all) as the struct ``row``, and the text's token ``ids``.

    ``vocabulary`` is the JSON text of a word-level BPE tokenizer. Null and
    empty texts, and texts of white space only, get an empty array. Repeated
    rows stay, each with its ids. ``key`` only spreads the rows over groups.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kept = docs.select(*[F.col(f"`{name}`") for name in keep or docs.columns])
    others = F.struct(F.lit(0).alias("-"), *[F.col(f"`{name}`") for name in kept.columns if name != "text"])
    groups = 1 + size // group_bytes
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(groups)).alias("group"),
                       others.alias("row"), F.col("text").cast("binary").alias("text"))
    schema = T.StructType([T.StructField("group", T.LongType()), *rows.schema.fields[1:]])
    grouped = map_rows(rows, schema, _pack).repartition("group")
    words = map_rows(grouped, "bucket long, group long, words binary", _distinct_words(groups))
    table = words.groupBy("bucket").applyInArrow(
        lambda bucket: _encode_words(bucket, vocabulary), "group long, words binary, lengths binary, ids binary")
    schema = T.StructType([T.StructField("row", kept.schema),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)
    return (grouped.groupBy("group").cogroup(table.groupBy("group"))
            .applyInArrow(lambda left, right: _put_back(left, right, arrow), schema))


def decoder(vocabulary: str) -> Callable[[list[int]], str]:
    """Turns ids into text by looking up each id's piece; pieces are joined by a space."""
    tokenizer = load(vocabulary)
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return lambda ids: " ".join(map(pieces.__getitem__, ids))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The struct ``row`` of encoded rows and ``decoded``, the text their ids stand for.

    The table of pieces has one entry per id of the vocabulary, whatever the
    number of documents, and is part of the expression. So decoding needs no
    second Python worker beside the one that encodes.
    """
    tokenizer = load(vocabulary)
    pieces = F.from_json(F.lit(json.dumps([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])),
                         "array<string>")
    return encoded.select("row", F.array_join(F.transform("ids", lambda i: pieces[i]), " ").alias("decoded"))


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text they decode to."""
    start(spark)
    vocabulary = read_vocabulary()
    encoded = encode(Tables(spark, base).documents, vocabulary, keep=["doc_id"])

    def begin():
        text = decoder(vocabulary)

        def digest(doc_id, ids):
            listed = " ".join(map(str, ids)).encode()
            yield (doc_id, len(ids), hashlib.sha256(listed).hexdigest(),
                   hashlib.sha256(text(ids).encode()).hexdigest())
        return digest
    return map_rows(encoded.select("row.doc_id", "ids"),
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", begin)
