"""Chat logs folded into messages and written as training texts. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from webkpi.llm.chat import conversation_checksums, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id long, turn long, message long, seq long, event string, role string, text string, part string"


def log(spark, events):
    return spark.createDataFrame([(*e, "clash") for e in events], SCHEMA).repartition(3)


def turns(rows):
    return {(r.conv_id, r.part): read_turns(r.formatted) for r in rows}


def test_events_become_final_messages(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Helo"), (1, 0, 0, 9, "edit", None, "Hello"),
        (1, 1, 0, 1, "message", "assistant", None), (1, 1, 0, 2, "delta", None, "Wrong"), (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "Good "), (1, 1, 0, 5, "delta", None, "day"), (1, 1, 0, 5, "delta", None, "day"),
        (2, None, 0, 0, "message", None, None), (None, 0, 0, 0, "message", "user", "x"),
    ]
    for together in (False, True):
        got = format_conversations(log(spark, events), together=together).collect()
        assert turns(got) == {(1, 0): [("user", "Hello"), ("assistant", "Good day")], (2, 0): [("", "")], (None, 0): [("user", "x")]}
        for r in got:
            learnt = [r.formatted[s.start:s.stop] for s in r.learn]
            assert learnt == (["Good day"] if r.conv_id == 1 else [])


def test_long_conversations_go_on_in_further_rows(spark):
    texts = [f"{i} " * 50 for i in range(1000)]
    events = [(5, i, 0, 0, "message", "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    parts = format_conversations(log(spark, events), part_turns=64, together=True)
    found = turns(parts.collect())
    assert len(found) == 16 and [t for key in sorted(found) for _, t in found[key]] == texts
    row = conversation_checksums(parts).first()
    assert row.n_turns == 1000
    assert row.loss_sha256 == hashlib.sha256("".join(texts[1::2]).encode()).hexdigest()
    every = "".join(f"{'assistant' if i % 2 else 'user'}\n{t}\n" for i, t in enumerate(texts))
    assert row.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()


def test_empty_log(spark):
    none = log(spark, [(1, 0, 0, 0, "message", "user", "x")]).where(F.lit(False))
    assert format_conversations(none).collect() == []
    assert conversation_checksums(format_conversations(none, together=True)).collect() == []


pieces = st.lists(st.sampled_from(["<turn ", "</turn>", "\n", "\\", "<", ">", "turn", "/", "é🙂", " user>", "</turn>\n"])).map("".join)


@given(st.lists(st.tuples(pieces, pieces)))
def test_marks_inside_texts_survive(messages):
    for role, text in messages:
        assert unescape(escape(text)) == text and "</turn>" not in escape(text) and "<turn" not in escape(text)
    written = "".join("<turn {}>{}</turn>\n".format(escape(r).replace(">", "\\>"), escape(t)) for r, t in messages)
    assert read_turns(written) == messages


@pytest.mark.parametrize("text", ["x" * 3_000_000, "\\" * 200_000])
def test_very_long_texts(spark, text):
    df = log(spark, [(1, 0, 0, 0, "message", "assistant", text)])
    assert turns(format_conversations(df).collect()) == {(1, 0): [("assistant", text)]}
