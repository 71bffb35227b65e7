"""Stored matches as two flat tables without repeats, linked by a permanent row id.

The nested player lines make up most of a match row, and every analysis of
distinct rows has to read them to tell rows apart. Published once, the flat
tables spare later jobs both: ``match_rows`` holds each distinct row without its
lines, ``match_player_lines`` each line, as stored and with typed values. The id
is computed from the row's content alone, so a row has the same one in every
run, whatever else is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.score import decode_line
from fraglens.operators.reshape import type_player_lines
from fraglens.operators.rows import FP1, FP2, ROW_ID, fingerprint
from fraglens.sources.tables import MATCH_COLUMNS, PLAYER_LINE

FLAT_COLUMNS = [c for c in MATCH_COLUMNS if c != "stats"]
PLAYER_COLUMNS = ["sid", "tid", "pid", "mid", "time", "map", "name", "nick", "k", "d", "adr", "plus_minus",
                  "rating", "kast"]


def _row_id() -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (FP1, FP2)])).alias(ROW_ID)


def match_rows(matches: DataFrame) -> DataFrame:
    """Each distinct match row without its player lines: id, columns as stored, number of lines,
    both sides' decoded result and score, and the winner's team id."""
    rows = (fingerprint(matches.select(*MATCH_COLUMNS))
            .select(_row_id(), *FLAT_COLUMNS, F.size("stats").alias("lines")).distinct())
    first, second = decode_line("t1"), decode_line("t2")
    won1, won2 = (F.coalesce(F.col(c) == "won", F.lit(False)) for c in ("result1", "result2"))
    return (rows.select("*", first["result"].alias("result1"), first["score"].alias("score1"),
                        second["result"].alias("result2"), second["score"].alias("score2"))
            .withColumn("winner", F.when(won1 & ~won2, F.col("id1")).when(won2 & ~won1, F.col("id2"))))


def match_player_lines(matches: DataFrame) -> DataFrame:
    """Every player line of the distinct match rows: row id, position in the row from 0, the fields
    as stored in ``line``, and the typed values of ``player_stats``."""
    rows = (fingerprint(matches.select(*MATCH_COLUMNS))
            .select(_row_id(), "mid", "time", "map", "stats").dropDuplicates([ROW_ID]))
    lines = rows.select(ROW_ID, "mid", "time", "map", F.posexplode("stats").alias("position", "line"))
    return (type_player_lines(lines.select("*", "line.*"), ROW_ID, "position", "line")
            .select(ROW_ID, "position", "line", *PLAYER_COLUMNS))


def whole_rows(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct match rows that the two flat tables were made from."""
    stats = lines.groupBy(ROW_ID).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", F.struct("line").alias("l"))),
                                 lambda a, b: a["position"] - b["position"]),
                    lambda x: x["l"]["line"]).alias("stats"))
    empty = F.when(F.col("lines") == 0, F.array().cast(T.ArrayType(PLAYER_LINE)))
    return rows.join(stats, ROW_ID, "left").select(*FLAT_COLUMNS, F.coalesce("stats", empty).alias("stats"))
