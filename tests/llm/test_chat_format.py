"""Chat formatting as an exact round trip. All conversations here are made up for the test."""

import json
from hashlib import sha256

import pytest

from orewatch.llm.chat_format import (canonical_turns, conversation_digests, escape, format_records, format_turns,
                                      read_turns, unescape)

TEXTS = ["", "plain", "</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", "<\\|end|> <\\\\/s> [\\INST]", "<<SYS>> <s><s>", "🙂\r\n\\"]


def test_round_trip_and_mask():
    turns = [(role, text) for text in TEXTS for role in ("system", "user", "assistant", "odd|role>\n%", "")]
    formatted, mask = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask] == TEXTS
    assert all(sign not in escape(text) for text in TEXTS for sign in ("</s>", "<s>", "[INST]", "<|", "[/INST]"))


@pytest.mark.parametrize("record, turns", [
    ({"prompt": "a", "response": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"completion": "b", "prompt": None}, [("user", ""), ("assistant", "b")]),
    ({"instruction": "a", "input": "", "output": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "c", "output": "b"}, [("user", "a\nc"), ("assistant", "b")]),
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, [("user", "a"), ("assistant", "")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    ({"id": 7, "messages": [{"role": "user", "name": "x", "content": "a"}, {"role": "model", "content": 5}]}, [("user", "a"), ("assistant", "5")]),
    ({"turns": [{"turn": 1, "role": "model", "text": "a"}], "meta": {"source": "x"}}, [("model", "a")]),
    ({"messages": [{"role": "user", "content": "a"}, {"role": "tool"}]}, [("user", "a"), ("tool", "")]),
    ({"messages": [{"role": "user", "content": "a"}, "b"]}, None), ({"messages": "a"}, None), ({}, None), (None, None)])
def test_layouts(record, turns):
    assert canonical_turns(record) == turns


def test_unknown_layouts_keep_their_row(spark):
    rows = [(1, json.dumps({"prompt": "a", "response": "b"})), (2, "not json"), (3, None), (4, '{"x": 1}')]
    got = {r.id: r for r in format_records(spark.createDataFrame(rows, "id long, record string"), "id").collect()}
    assert got[1].formatted and [got[i].formatted for i in (2, 3, 4)] == [None] * 3 and got[4].layout


def test_layouts_of_the_caller(spark):
    rows = [(1, json.dumps({"q": "a", "a": "b", "id": 1})), (2, json.dumps({"log": [{"who": "bot", "said": "c"}]}))]
    layouts = [({"q": "", "a": ""}, {"q": "user", "a": "assistant"}), ({"log": [{"who": "", "said": ""}]}, ("log", "who", "said", {"bot": "assistant"}))]
    got = {r.id: read_turns(r.formatted) for r in format_records(spark.createDataFrame(rows, "id long, record string"), "id", layouts).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [("assistant", "c")]}


def test_stored_conversations(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/conversations.parquet")
    expected = {}
    for r in sorted(stored.collect(), key=lambda r: (r.conv_id, r.turn)):
        expected.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    for row in conversation_digests(stored).collect():
        turns = expected.pop(row.conv_id)
        assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256("".join(text for role, text in turns if role == "assistant").encode()).hexdigest()
    assert not expected


def test_conversations(spark):
    rows = [(1, 2, "assistant", "b", 0), (1, 1, "user", None, 0), (1, 3, None, "<s>", 0), (1, 3, None, "<s>", 0), (2, None, "assistant", "x", 0),
            (1, 10, "assistant", "c", 0), (None, 1, "user", "y", 0)]
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, record int")).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (5, 2, digest("bc"))
    assert got[1].turns_sha256 == digest("user\n\nassistant\nb\n\n<s>\n\n<s>\nassistant\nc\n")
    assert got[2].loss_sha256 == digest("x") and set(got) == {1, 2, None}
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
