"""Chat logs to training texts: events are folded into final messages, then written with a template.

A log holds what happened in conversations, in order: messages, pieces of
streamed answers, edits, and answers that were begun anew. Events are dealt by
conversation and sorted; each task reads through its share once, folds the
events of a message into its final text, and writes the messages out. It holds
one row of output at a time, however long the log of a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is written as ``<turn role>text</turn>`` and a line break.
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*?)</turn>\n", re.DOTALL)
#: In texts and roles, a backslash follows each of these, so that nothing in them reads as a mark.
_TO_ESCAPE = re.compile(r"\\|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROWS_AT_ONCE = 256


def escape(text: str) -> str:
    """The text without anything that reads as a mark of the template; :func:`unescape` gives it back."""
    return _TO_ESCAPE.sub(lambda m: m.group() + "\\", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a written conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str, str]]:
    """Fold sorted events into ``conv_id, part, role, text`` of every final message."""
    current, last = None, None
    role, pieces = "", []
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("conv_id", "part", "turn", "message", "seq", "event", "role", "text"))
        for conv_id, part, turn, message, seq, event, by, text in zip(*columns, strict=True):
            if (conv_id, turn, message) != current:
                if current is not None:
                    yield *last, role, "".join(pieces)
                current, last, role, pieces, seen = (conv_id, turn, message), (conv_id, part), "", [], None
            if seq is not None and seq == seen:
                continue  # delivered twice
            seen = seq
            if event != "delta":
                pieces.clear()
            pieces.append(text or "")
            role = by or role
    if current is not None:
        yield *last, role, "".join(pieces)


def format_conversations(log: DataFrame, learn_from: str = "assistant", part_turns: int = 4096,
                         together: bool = False) -> DataFrame:
    """Write every conversation of a log as text for training, with the spans to learn from.

    ``log`` has one row per event: ``conv_id``; ``turn``, the place of a
    message in its conversation; ``message``, an id that tells messages of one
    turn apart; ``seq``, the order of events; ``event``; ``role``; ``text``. A
    ``delta`` adds its text to the message. Every other event (a message, an
    edit, an answer begun anew) replaces what the message held so far. A
    message has the last role that an event gives it. Of events of a message
    with the same ``seq``, one counts.

    Returns ``conv_id, part, n_turns, formatted, learn``: the text, and the
    code point offsets ``start`` and ``stop`` of every message by
    ``learn_from``. Backslashes in texts keep the template's marks apart from
    equal text; :func:`read_turns` gives roles and texts back.

    Null texts and roles count as empty, and a null ``turn`` comes first. A
    conversation of more than ``part_turns`` turns goes on in further rows,
    whose ``part`` is the turn divided by that number. Different tasks write
    the parts, unless ``together`` asks for those of a conversation one after
    the other in one partition. Repeated messages with ids of their own stay;
    an empty log gives no rows; other columns are not read.
    """
    order = ["conv_id", "part", "turn", "message", "seq", "event", "text"]
    events = log.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.greatest(F.lit(0), F.floor(F.coalesce("turn", F.lit(0)) / part_turns)).cast("long").alias("part"),
        "turn", "message", "seq", "event", "role", "text")
    sorted_events = events.repartition("conv_id", *([] if together else ["part"])).sortWithinPartitions(*order)
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, pieces, spans, size = None, [], [], 0

        def rows() -> pa.RecordBatch:
            ids, parts, counts, texts, learn = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.int64()), pa.array(counts, pa.int64()), pa.array(texts, pa.string()),
                 pa.array(learn, span)], ["conv_id", "part", "n_turns", "formatted", "learn"])

        for conv_id, part, role, text in messages(batches):
            if (conv_id, part) != current:
                if current is not None:
                    done.append((*current, len(pieces), "".join(pieces), spans))
                    if len(done) == _ROWS_AT_ONCE:
                        yield rows()
                        done = []
                current, pieces, spans, size = (conv_id, part), [], [], 0
            head, body = f"<turn {escape(role).replace('>', chr(92) + '>')}>", escape(text)
            if role == learn_from:
                spans.append({"start": size + len(head), "stop": size + len(head) + len(body)})
            pieces.append(f"{head}{body}</turn>\n")
            size += len(pieces[-1])
        if current is not None:
            done.append((*current, len(pieces), "".join(pieces), spans))
            yield rows()

    return sorted_events.mapInArrow(
        written, "conv_id long, part long, n_turns long, formatted string, learn array<struct<start: long, stop: long>>")


def conversation_checksums(formatted: DataFrame) -> DataFrame:
    """Read written conversations back, to compare them with their source.

    ``formatted`` comes from :func:`format_conversations` with ``together``.
    Returns ``conv_id, n_turns``; ``turns_sha256`` over role, line break, text
    and line break of every turn; ``loss_chars`` and ``loss_sha256`` of all
    text to learn from, as it was before escaping; and ``formatted_chars``.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []

        def rows() -> pa.RecordBatch:
            for row in done:
                row |= {name: row[name].hexdigest() for name in ("turns_sha256", "loss_sha256")}
            return pa.RecordBatch.from_pylist(done)

        for row in (row for batch in batches for row in batch.to_pylist()):
            if not done or done[-1]["conv_id"] != row["conv_id"]:
                if len(done) >= _ROWS_AT_ONCE:
                    yield rows()
                    done = []
                done.append({"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                             "loss_sha256": hashlib.sha256(), "formatted_chars": 0})
            total, text = done[-1], row["formatted"]
            for role, body in read_turns(text):
                total["n_turns"] += 1
                total["turns_sha256"].update(f"{role}\n{body}\n".encode())
            for span in row["learn"]:
                learnt = unescape(text[span["start"]:span["stop"]])
                total["loss_chars"] += len(learnt)
                total["loss_sha256"].update(learnt.encode())
            total["formatted_chars"] += len(text)
        if done:
            yield rows()

    return formatted.mapInArrow(
        summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
