"""Conversations as training text: turns in a fixed layout, with the parts to learn marked.

A ``Template`` says how each role's turns begin and end, which roles are to be
learned, and which role may follow which. A machine with one state per role
reads the turns in order, writes each as segments of text with a loss flag, and
counts the turns that may not stand where they stand. Control strings inside
texts are broken up by a backslash, so that they never occur in a text as
written, and reading it back restores every character.

Turns are sorted over all tasks by conversation and turn number, so even a
conversation that holds a large share of all rows is written by many tasks, as
pieces of bounded size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters of text after which a conversation goes on in a new piece.
PIECE_CHARS = 500_000

PIECES = ("conv_id long, unnumbered boolean, turn long, piece long, first_role string, last_role string, turns long,"
          " misplaced long, segments array<struct<text: string, loss: boolean>>")

REPORT = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
          " formatted_chars long, misplaced_turns long")


@dataclass(frozen=True)
class Template:
    """How a conversation is written.

    ``openings`` holds the text before a turn of each known role; any other
    role is written out between ``other`` and ``other_end``. ``closing`` ends
    every turn. ``learned`` names the roles whose texts count for the loss, and
    ``follows`` the roles that may come after each, with ``None`` for the start.
    """
    openings: dict[str, str] = field(default_factory=lambda: {
        "system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    other: str = "### Role "
    other_end: str = " ###: "
    closing: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def controls(self) -> list[str]:
        """Strings that no text may hold as written."""
        marks = [*self.openings.values(), self.other, self.other_end, self.closing]
        return sorted({m.strip() for m in marks}, key=len, reverse=True)

    def fits(self, before: str | None, role: str) -> bool:
        return role in self.follows.get(before, ())


def escaper(template: Template) -> Callable[[str], str]:
    """Doubles backslashes, and sets one after the first character of each control string."""
    control = re.compile("|".join([r"\\", *map(re.escape, template.controls())]))
    return lambda text: control.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\\\|\\", lambda m: m[0][1:], text)


def segments_of(role: str, text: str, template: Template, escape: Callable[[str], str]) -> list[dict]:
    """A turn as its opening, its text and its closing; only the text can count for the loss."""
    opening = template.openings.get(role)
    if opening is None:
        opening = template.other + escape(role) + template.other_end
    return [{"text": opening, "loss": False}, {"text": escape(text), "loss": role in template.learned},
            {"text": template.closing, "loss": False}]


def _write(template: Template) -> Callable:
    """Runs the machine over a task's sorted turns and gives out pieces of conversations."""
    schema = to_arrow_schema(T.StructType.fromDDL(PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape = escaper(template)
        piece, held, number = None, 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                conv_id, turn, role, text = row
                if piece is None or piece["conv_id"] != conv_id or held >= PIECE_CHARS:
                    if piece:
                        yield pa.RecordBatch.from_pylist([piece], schema=schema)
                    number, held = number + 1, 0
                    piece = {"conv_id": conv_id, "unnumbered": turn is None, "turn": turn, "piece": number,
                             "first_role": role, "last_role": role, "turns": 0, "misplaced": 0, "segments": []}
                elif not template.fits(piece["last_role"], role):
                    piece["misplaced"] += 1
                written = segments_of(role, text, template, escape)
                piece["segments"] += written
                piece["turns"] += 1
                piece["last_role"] = role
                held += sum(len(s["text"]) for s in written)
        if piece:
            yield pa.RecordBatch.from_pylist([piece], schema=schema)
    return run


def _in_order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").isNull(), F.col("turn")]


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Conversations as pieces of formatted text: ``segments`` of text, each with its loss flag.

    The pieces of a conversation, ordered by ``unnumbered``, ``turn`` and
    ``piece``, give its whole text. Turns stand in the order of their numbers,
    those without a number last, and turns of one number by role and text; equal
    rows are all kept. A null role or text counts as empty. ``misplaced``
    counts the turns of a piece, but for its first, that may not follow the one
    before. Without turns there are no pieces.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    spread = rows.repartitionByRange(*_in_order()).sortWithinPartitions(*_in_order(), "role", "text")
    return spread.mapInArrow(_write(template), PIECES)


def read_turns(text: str, template: Template) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that a formatted text was made of."""
    for turn in text.split(template.closing)[:-1]:
        for role, opening in template.openings.items():
            if turn.startswith(opening):
                yield role, unescape(turn.removeprefix(opening))
                break
        else:
            role, _, said = turn.removeprefix(template.other).partition(template.other_end)
            yield unescape(role), unescape(said)


class _Reader:
    """Reads one conversation's pieces back, one at a time."""

    def __init__(self, template: Template):
        self.template = template
        self.turns = self.loss_chars = self.chars = self.misplaced = 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()
        self.last_role: str | None = None

    def add(self, piece: dict) -> None:
        self.misplaced += piece["misplaced"] + (not self.template.fits(self.last_role, piece["first_role"]))
        self.last_role = piece["last_role"]
        text = "".join(s["text"] for s in piece["segments"])
        self.chars += len(text)
        for role, said in read_turns(text, self.template):
            self.turns += 1
            self.said.update(f"{role}\n{said}\n".encode())
        for segment in piece["segments"]:
            if segment["loss"]:
                learned = unescape(segment["text"])
                self.loss_chars += len(learned)
                self.learned.update(learned.encode())

    def row(self) -> tuple:
        return (self.turns, self.said.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars, self.misplaced)


def read_back(pieces: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what its formatted text says: turns, digests and lengths, and misplaced turns.

    ``turns_sha256`` covers each turn's role and text with a line break after
    each, ``loss_sha256`` the texts under the loss flag. Pieces stream through
    in order, so no conversation has to fit memory.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(REPORT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader, done = None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                piece = batch.slice(i, 1).to_pylist()[0]
                if reader is None or piece["conv_id"] != current:
                    if reader:
                        done.append((current, *reader.row()))
                    current, reader = piece["conv_id"], _Reader(template)
                reader.add(piece)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if reader:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, *reader.row())))], schema=schema)

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "unnumbered", "turn", "piece")
    return ordered.mapInArrow(run, REPORT)
