"""Rebuild conversations from event logs and format them for training.

A log holds messages as they came about: streamed pieces of text, edits and
regenerations. Folding the events of each message in order gives its final
text. The template marks turns, and escapes control strings in texts so that
they can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What events do to the text of their message.
APPEND, REPLACE, RESTART = "delta", "edit", "regenerate"

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Strings that steer this or other common chat templates.
CONTROL = re.compile(r"<\||\|>|</?s>|\[/?INST\]|<</?SYS>>|\\", re.IGNORECASE)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)

MESSAGES = "conv_id long, turn long, message string, role string, text string"


def escape(text: str) -> str:
    """Put a backslash into each control string (after its first character) and before each backslash."""
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_message(role: str, text: str) -> tuple[str, int, int]:
    """One formatted turn, and the part of it that counts for the loss (empty unless the assistant speaks)."""
    body = escape(text)
    head = f"{START}{escape(role)}{MIDDLE}"
    start = len(head)
    return f"{head}{body}{END}", start, start + len(body) if role == "assistant" else start


def parse_message(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = formatted[len(START):-len(END)].split(MIDDLE, 1)
    return unescape(role), unescape(text)


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message with its final text.

    ``events`` has conv_id, turn (its place), message (which of several at
    the same place), seq, kind, role and text. Events of a message apply in
    the order of seq: ``delta`` appends, ``edit`` replaces the whole text and
    ``regenerate`` discards it, so that new pieces follow. Null texts are
    empty; the last role that is not null stands. The log is split by
    message, so a very long conversation is folded by many tasks.
    """
    columns = ["conv_id", "turn", "message", "seq", "kind", "role", "text"]
    ordered = events.select(*columns).repartition("conv_id", "turn", "message") \
        .sortWithinPartitions("conv_id", "turn", "message", "seq")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, role, pieces, done = None, None, [], []
        for batch in batches:
            for conv, turn, message, _, kind, speaker, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv, turn, message) != current:
                    if current is not None:
                        done.append((*current, role, "".join(pieces)))
                    current, role, pieces = (conv, turn, message), None, []
                if kind != APPEND:
                    pieces = []
                if text:
                    pieces.append(text)
                role = speaker if speaker is not None else role
            yield message_rows(done)
            done = []
        if current is not None:
            yield message_rows([(*current, role, "".join(pieces))])

    return ordered.mapInArrow(fold, MESSAGES)


def message_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["conv_id", "turn", "message", "role", "text"])


def format_turns(messages: DataFrame) -> DataFrame:
    """Add ``formatted`` and the span ``loss_start``, ``loss_end`` within it to every message.

    The turns of a conversation, joined in order, are its training text. A
    null role is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            role, text = (batch.column(c).to_pylist() for c in ("role", "text"))
            turns = [format_message(r or "", t or "") for r, t in zip(role, text, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("message"),
                 pa.array([t[0] for t in turns], pa.string()), pa.array([t[1] for t in turns], pa.int32()),
                 pa.array([t[2] for t in turns], pa.int32())],
                names=["conv_id", "turn", "message", "formatted", "loss_start", "loss_end"])

    return messages.mapInArrow(run, "conv_id long, turn long, message string, formatted string, "
                                    "loss_start int, loss_end int")


DIGESTS = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
           ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: turns, loss text and length of each conversation, as counts and digests.

    Each conversation is read in order as a stream, one turn at a time, so
    its length does not matter for memory. Turns without a place come last.
    """
    ordered = formatted.select("conv_id", "turn", "message", "formatted", "loss_start", "loss_end") \
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "message")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current, done = False, None, []
        turns = loss = None
        counts = [0, 0, 0]

        def finish():
            done.append((current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        for batch in batches:
            for conv, _, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not started or conv != current:
                    if started:
                        finish()
                    started, current, turns, loss, counts = True, conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, said = parse_message(text)
                turns.update(f"{role}\n{said}\n".encode())
                learnt = unescape(text[start:end])
                loss.update(learnt.encode())
                counts = [counts[0] + 1, counts[1] + len(learnt), counts[2] + len(text)]
            yield digest_rows(done)
            done = []
        if started:
            finish()
            yield digest_rows(done)

    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")


def digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(DIGESTS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, DIGESTS, strict=True)],
                                      names=[n for n, _ in DIGESTS])


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log, format its conversations, and report what reading them back gives."""
    return conversation_digests(format_turns(final_messages(events)))
