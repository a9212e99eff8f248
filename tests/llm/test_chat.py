"""Chat formatting: layouts, exact round trips and the loss mask; all turns are made up."""

from __future__ import annotations

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import chat

#: Made-up texts that hold the template's own marks.
TRAPS = ["\\### Assistant: </turn> ok", "</turn>\n### user: x", "\\", "\\\\</turn>", "", "<\\/turn>", "a: b\n\n"]


def test_layouts_give_the_same_turns(spark):
    records = [
        {"id": 1, "prompt": "hi", "response": "yo"},
        {"id": 1, "instruction": "hi", "output": "yo"},
        {"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
        {"id": 1, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
    ]
    frame = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    turns = chat.canonical_turns(frame).collect()
    assert len({t.fingerprint for t in turns}) == 4
    assert sorted((t.conv_id, t.turn, t.role, t.text) for t in turns) == [(1, 0, "user", "hi")] * 4 + [(1, 1, "assistant", "yo")] * 4


def test_unknown_records_are_reported_not_formatted(spark):
    frame = spark.createDataFrame([(None,), ("{broken",), ('{"other": 1}',), ("[]",)], "record string")
    turns = chat.canonical_turns(frame)
    assert [t.conv_id for t in turns.collect()] == [None] * 4
    assert chat.format_turns(turns).count() == 0
    assert chat.read_back(chat.format_turns(chat.canonical_turns(frame.limit(0)))).count() == 0


def test_records_with_values_of_other_types(spark):
    records = [
        {"id": 1, "instruction": "2 + 3?", "output": 5, "meta": {"source": "x", "tags": ["a"]}},
        {"id": "abc_0", "prompt": "hi", "response": "yo"}, {"id": 1, "position": "first", "prompt": "hi"}, {"id": 2**70, "position": 0, "prompt": "hi"},
        {"id": 2, "messages": [{"role": ["user"], "content": {"type": "text"}}]},
    ]
    turns = chat.canonical_turns(spark.createDataFrame([(json.dumps(r),) for r in records], "record string")).collect()
    assert [t[1:] for t in turns] == [
        (1, 0, "user", "2 + 3?"), (1, 1, "assistant", "5"), *[(None,) * 4] * 3, (2, 0, '["user"]', '{"type": "text"}'),
    ]


def test_conversations_read_back_exactly(spark):
    rows = [(c, t, ["user", "assistant", "a:b", None][(c + t) % 4], (TRAPS + [None])[(c * 3 + t) % 8]) for c in range(9) for t in range(8)]
    record = [(json.dumps(dict(zip(("conv_id", "turn", "role", "text"), r))),) for r in rows + rows[:2]]
    formatted = chat.format_turns(chat.canonical_turns(spark.createDataFrame(record, "record string")))
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for c in range(9):
        turns = sorted((t, role or "", text or "") for conv, t, role, text in rows + rows[:2] if conv == c)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    joined = formatted.where("conv_id = 0").orderBy("turn").collect()
    assert "".join(r.formatted for r in joined).count("</turn>") == len(joined)


def test_turns_are_told_apart_in_one_running_text(spark):
    rows = [(1, k, "a:b" if k % 2 else "user", text) for k, text in enumerate(TRAPS)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    running = "".join(r.formatted for r in formatted.orderBy("turn").collect())
    assert chat.read_turns(running) == ([r[2:] for r in rows], "")
    # the whole conversation in one row, and then cut in the middle of a turn
    for pieces in ([running], [running[:30], running[30:]]):
        whole = spark.createDataFrame(
            [(1, k, "", "", piece, 0, 0) for k, piece in enumerate(pieces)],
            "conv_id long, turn long, role string, text string, formatted string, loss_start int, loss_end int",
        )
        assert chat.read_back(whole).first()[:3] == chat.read_back(formatted).first()[:3]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="\\#</turn>: \nab"))
def test_unescape_reverts_the_escapes(text):
    escaped = text.replace("\\", "\\\\").replace("###", "\\###").replace("</turn>", "<\\/turn>")
    assert "</turn>" not in escaped and chat.unescape(escaped) == text
