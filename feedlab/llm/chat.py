"""Chat formatting: conversations as training texts with the place of every turn.

The template is a black box that turns a list of messages into one text.
Where each turn lies is found by rendering the conversation one turn longer
each time and comparing the outputs: what a turn adds is its span.  If a longer
output does not begin with the one before, the template rewrites history, and
the conversation is marked.  Rendering a turn once more, with a marker instead
of its text, shows where the text lies within the span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Messages = list[tuple[str, str]]

CONTROLS = ("<|turn|>", "<|says|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
"""Strings that steer a model; the default template lets none of them through inside a text."""

_INSIDE = re.compile("|".join(rf"{re.escape(c[0])}(\\*)(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}(\\+)(?={re.escape(c[1:])})" for c in CONTROLS))
_MARKER = "\ue000"
_SPAN = "turn int, role string, start int, stop int, text_start int, text_stop int"


def escape(text: str) -> str:
    r"""Break up control strings with a backslash after their first character: ``</s>`` becomes ``<\/s>``."""
    return _INSIDE.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`, whatever the text was."""
    return _ESCAPED.sub(lambda match: match[0][:-1], text)


def marked_turns(messages: Messages) -> str:
    """The default template."""
    return "".join(f"<|turn|>{escape(role)}<|says|>{escape(text)}<|end|>\n" for role, text in messages)


def format_conversations(
    turns: DataFrame,
    render: Callable[[Messages], str] = marked_turns,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, spans, rewrites_history``.

    ``spans`` has the place of each turn and of its text, in characters from
    0.  A turn whose place cannot be told, because a later turn changed what
    stood before or because the template altered its text, has nulls there.
    Turns are ordered by ``turn``, then role and text; nulls come first, and a
    null role or text is empty.  Repeated rows are turns of their own.  All
    turns of a conversation become one text, so they meet in one task.
    """
    part = F.struct(
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    rows = turns.groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(part)).alias("turns"))
    return rows.mapInArrow(
        lambda batches: _format(batches, render),
        f"conv_id long, formatted string, spans array<struct<{_SPAN.replace(' ', ':').replace(',:', ',')}>>, rewrites_history boolean",
    )


def locate_turns(messages: Messages, render: Callable[[Messages], str]) -> tuple[str, list[dict], bool]:
    """The rendered conversation, the span of each turn, and whether a turn changed what stood before it."""
    spans: list[dict] = []
    before, rewrites = render([]), False
    for number, (role, _) in enumerate(messages):
        after = render(messages[: number + 1])
        span = dict.fromkeys(("start", "stop", "text_start", "text_stop"))
        if after.startswith(before):
            span |= {"start": len(before), "stop": len(after)}
            head, marker, tail = render([*messages[:number], (role, _MARKER)])[len(before) :].partition(_MARKER)
            added = after[len(before) :]
            if marker and len(added) >= len(head) + len(tail) and added.startswith(head) and added.endswith(tail):
                span |= {"text_start": len(before) + len(head), "text_stop": len(after) - len(tail)}
        else:
            rewrites = True
            for old in spans:
                old |= dict.fromkeys(("start", "stop", "text_start", "text_stop"))
        spans.append({"turn": number, "role": role} | span)
        before = after
    return before, spans, rewrites


def _format(batches: Iterator[pa.RecordBatch], render: Callable[[Messages], str]) -> Iterator[pa.RecordBatch]:
    kinds = {"turn": pa.int32(), "role": pa.string()} | dict.fromkeys(("start", "stop", "text_start", "text_stop"), pa.int32())
    for batch in batches:
        found = [locate_turns([(t["role"], t["text"]) for t in row], render) for row in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"),
                pa.array([text for text, _, _ in found], pa.string()),
                pa.array([spans for _, spans, _ in found], pa.list_(pa.struct(list(kinds.items())))),
                pa.array([rewrites for _, _, rewrites in found], pa.bool_()),
            ],
            ["conv_id", "formatted", "spans", "rewrites_history"],
        )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote with the default template, to compare with the source.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline for each turn), ``loss_chars`` and ``loss_sha256`` (all texts of
    the assistant, which a model is trained to write, one after another), and
    ``formatted_chars``.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(_read_back, schema)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        rows = []
        for conv, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            turns, loss = hashlib.sha256(), []
            for span in spans:
                head = text[span["start"] : span["text_start"]]
                role = unescape(head.removeprefix("<|turn|>").removesuffix("<|says|>"))
                said = unescape(text[span["text_start"] : span["text_stop"]])
                turns.update(f"{role}\n{said}\n".encode())
                if role == "assistant":
                    loss.append(said)
            learned = "".join(loss)
            rows.append((conv, len(spans), turns.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
