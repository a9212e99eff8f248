"""Chat formatting with schema fingerprints.

Training conversations come as JSON records in many layouts: single messages,
message lists, prompts with a response, instructions with an output.  The nested
field paths of a record, hashed, are its schema fingerprint, which selects a
declarative ``Layout`` that turns the record into canonical turns.

A formatted turn reads ``### role: text</turn>`` and a line end.  Backslashes and the
template's own marks inside a role or a text are escaped with a backslash, so
every conversation can be read back exactly.  The loss mask covers the text of
assistant turns alone.

Defined results for odd input: a null text or role is empty, and a number there counts
as its text; fields that no layout uses are ignored; a null or broken record, one of an
unknown layout, or one whose conversation or position is no whole number gives one row with its fingerprint and null
``conv_id``, ``turn``, ``role`` and ``text``, and is not formatted; turns with the
same number are ordered by role and text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import ship_package

TURNS = "fingerprint string, conv_id long, turn long, role string, text string"
#: Speaker names of other layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


class Layout(NamedTuple):
    """Where a layout keeps its conversation, first turn number and turns.

    ``turns`` lists, for each turn of a record, its role (a path after ``@``, or the
    role itself) and the path of its text; with ``each``, they apply to every entry of that list.
    """

    conv_id: str
    turn: str | None
    turns: list[tuple[str, str]]
    each: str | None = None


#: The known layouts by their field paths; list entries share the path of the list with ``[]``.
LAYOUTS = {
    ("conv_id", "role", "text", "turn"): Layout("conv_id", "turn", [("@role", "text")]),
    ("id", "message", "message.content", "message.role", "position"): Layout(
        "id", "position", [("@message.role", "message.content")]
    ),
    ("id", "position", "prompt"): Layout("id", "position", [("user", "prompt")]),
    ("id", "position", "response"): Layout("id", "position", [("assistant", "response")]),
    ("id", "prompt", "response"): Layout("id", None, [("user", "prompt"), ("assistant", "response")]),
    ("id", "instruction", "output"): Layout("id", None, [("user", "instruction"), ("assistant", "output")]),
    ("id", "messages", "messages[]", "messages[].content", "messages[].role"): Layout(
        "id", None, [("@role", "content")], "messages"
    ),
    ("conversations", "conversations[]", "conversations[].from", "conversations[].value", "id"): Layout(
        "id", None, [("@from", "value")], "conversations"
    ),
}


def field_paths(value: Any, path: str = "") -> set[str]:
    """All nested field paths of a parsed record."""
    if isinstance(value, dict):
        below = {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    elif isinstance(value, list):
        below = {p for v in value for p in field_paths(v, path + "[]")}
    else:
        below = set()
    return below | ({path} if path else set())


#: The fields that any layout uses; others, such as metadata, don't tell layouts apart.
KNOWN_PATHS = set().union(*LAYOUTS)


def fingerprint(paths) -> str:
    """The hash of a record's known field paths."""
    paths = KNOWN_PATHS.intersection(paths)
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(paths): layout for paths, layout in LAYOUTS.items()}


def _at(record: Any, path: str) -> Any:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _text(value: Any) -> str:
    """A role or text; null is empty, and a number or an object counts as its JSON text."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def _number(value: Any) -> bool:
    return value is None or type(value) is int and -(2**63) <= value < 2**63


def read_record(raw: str | None) -> list[tuple]:
    """The canonical turns of one JSON record, each with the record's fingerprint."""
    try:
        record = json.loads(raw or "null")
    except ValueError:
        record = None
    found = fingerprint(field_paths(record))
    layout = BY_FINGERPRINT.get(found)
    first = _at(record, layout.turn) if layout and layout.turn else 0
    conv_id = _at(record, layout.conv_id) if layout else None
    if layout is None or not _number(conv_id) or not _number(first):
        return [(found, None, None, None, None)]
    entries = record[layout.each] if layout.each else [record]
    turns = []
    for entry in entries:
        for role, text in layout.turns:
            role = _at(entry, role[1:]) if role.startswith("@") else role
            turn = None if first is None else first + len(turns)
            role = _text(role)
            turns.append((found, conv_id, turn, ROLES.get(role, role), _text(_at(entry, text))))
    return turns


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Convert JSON records of any known layout to rows ``fingerprint, conv_id, turn, role, text``."""
    ship_package(records.sparkSession)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [turn for raw in batch[record] for turn in read_record(raw)]
            frame = pd.DataFrame(rows, columns=["fingerprint", "conv_id", "turn", "role", "text"], dtype=object)
            yield frame.astype({"conv_id": "Int64", "turn": "Int64"})

    return records.select(record).mapInPandas(convert, TURNS)


def escape(text: Column) -> Column:
    """Put a backslash into every mark of the template, and before every backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("###"), F.lit("\\###")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted`` and the loss mask, ``loss_start`` to ``loss_end`` in characters of it."""
    turns = turns.where(F.col("conv_id").isNotNull())
    header = F.concat(F.lit("### "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    body = escape(F.col("text"))
    start = F.length(header)
    end = F.when(F.col("role") == "assistant", start + F.length(body)).otherwise(start)
    return turns.withColumns(
        {"formatted": F.concat(header, body, F.lit("</turn>\n")), "loss_start": start, "loss_end": end}
    )


def read_turns(running: str) -> tuple[list[tuple[str, str]], str]:
    """Role and text of every turn that ends in a running text, found by the template's marks alone, and the rest."""
    *ended, rest = running.split("</turn>\n")
    turns = [re.fullmatch(r"(?s)### ((?:[^\\:]|\\.)*): (.*)", turn).groups() for turn in ended]
    return [(unescape(role), unescape(text)) for role, text in turns], rest


class _Digest:
    """Running sums over one conversation, read as one text; ``rest`` is the turn that hasn't ended yet."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.rest = ""

    def add(self, formatted: str, start: int, end: int) -> None:
        turns, self.rest = read_turns(self.rest + formatted)
        for role, text in turns:
            self.turns.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode())
        self.n_turns += len(turns)
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self, conv_id: int) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {conv_id} ends inside a turn")
        return (
            conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
        )


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up each one, to prove that formatting lost nothing.

    The turns of a conversation stream through one task in order, so even the
    longest one is never held in memory.
    """
    ship_package(formatted.sparkSession)
    names = [column.split()[0] for column in DIGESTS.split(", ")]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums = None, _Digest()
        for batch in batches:
            rows = []
            for conv_id, text, start, end in batch.itertuples(index=False):
                if conv_id != current:
                    if current is not None:
                        rows.append(sums.row(current))
                    current, sums = conv_id, _Digest()
                sums.add(text, start, end)
            yield pd.DataFrame(rows, columns=names)
        if current is not None:
            yield pd.DataFrame([sums.row(current)], columns=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(digest, DIGESTS)
