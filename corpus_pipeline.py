"""Turns raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, base), where ``base`` is the folder of the
stored tables, and returns the documents it keeps with the columns they came
with; the last one adds the token ids and the text they decode to. Between
stages the documents are written as Parquet, so a stage that fails can be
repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm import bpe, decontaminate, jaccard, lines, quality
from fraglens.llm.rows import start
from fraglens.session import stored
from fraglens.sources.tables import Tables


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    start(spark)
    return quality.keep_good(docs, Tables(spark, base).labels)


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; those that have no word left are dropped."""
    start(spark)
    return lines.drop_repeated_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    start(spark)
    return jaccard.keep_first(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages."""
    start(spark)
    return decontaminate.drop_contaminated(docs, Tables(spark, base).benchmark)


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The remaining documents with the token ids of their texts and the text these decode to.

    ``ids`` and ``decoded`` replace columns of these names.
    """
    start(spark)
    vocabulary = bpe.read_vocabulary()
    docs = docs.drop("ids", "decoded")
    encoded = bpe.encode(docs, vocabulary).select(F.struct("row", "ids").alias("row"), "ids")
    return bpe.decode(encoded, vocabulary).select("row.row.*", "row.ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents."""
    start(spark)
    docs = Tables(spark, base).documents
    for _name, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs
