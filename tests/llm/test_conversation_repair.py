"""Cheapest repairs against a search over all edits. All conversations here are made up for the test."""

import heapq
import random
import re
from hashlib import sha256
from itertools import product

import pytest

from orewatch.llm import conversation_repair
from orewatch.llm.conversation_repair import conversation_repairs, repair

SOUND = re.compile("(s?(ua)+)?")
CODES = {"s": ("s", None), "u": ("u", None), "a": ("a", None), "o": ("x", None), "U": ("u", "truncated"), "A": ("a", "truncated"),
         "S": ("s", "truncated"), "2": ("u", "blank"), "3": ("a", "duplicate")}


def cheapest(turns):
    """The first repair in order of cost, then edits, of (initial, fault) turns: cost, edits, and (initial, turn number) of what remains."""
    waiting, seen = [(0, "", 0, ())], set()
    while waiting:
        cost, edits, at, made = heapq.heappop(waiting)
        roles = "".join(r for r, _ in made)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, made
        if (at, roles) in seen or not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, edits + "I", at, (*made, (role, None))))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, made))
            if fault in (None, "truncated"):
                more = 3 * (fault is not None)
                heapq.heappush(waiting, (cost + more, edits + "K", at + 1, (*made, (role, at))))
                for new in "ua":
                    heapq.heappush(waiting, (cost + more + 3, edits + "R", at + 1, (*made, (new, at))))


def test_every_short_conversation():
    draw = random.Random(1)
    longer = ["".join(draw.choices([*CODES], k=7)) for _ in range(200)]
    for codes in [*longer, *("".join(codes) for length in (1, 2, 3) for codes in product(CODES, repeat=length))]:
        cost, plans = repair([codes])
        edits = "".join(conversation_repair.EDITS[step] for step in plans[0])
        assert (cost, edits) == cheapest([CODES[c] for c in codes])[:2], codes


def test_pieces_make_no_difference():
    turns = "suAua2uao3auuSaoUa" * 7
    cost, (plan,) = repair([turns])
    for size in (1, 2, 5, 60):
        got, plans = repair([turns[i:i + size] for i in range(0, len(turns), size)])
        assert (got, "".join(plans)) == (cost, plan)


def test_work_grows_with_the_length():
    """Twenty thousand turns that all need repair take seconds, as prices start near their final height."""
    assert repair(["a" * 20000])[0] == 30000 and repair(["ua" * 20000])[0] == 0


ODD = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"), (2, 5, "assistant", "No end"), (2, 1, "user", "Go!"), (2, 1, "user", "Go!"), (2, None, "system", "Be. \t"),
       (3, None, None, None), (4, 7, "", ""), (None, 1, "user", "Well."), (None, 2, None, "é."), (5, 1, "assistant", "A."), (5, 2, "assistant", "A."),
       (5, 3, "assistant", "B."), (5, 3, "bot", "B."), (6, 1, "user", "x." * 200000), (7, 1, "user", " "), (7, 9, "assistant", "\x0b\n")]


def by_hand(rows):
    result = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted([(t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id])
        faults, seen = [], set()
        for _, _, role, text in turns:
            body = text.strip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
            seen.add((role, text))
        initials = [role[:1] for _, _, role, _ in turns]
        cost, edits, made = cheapest(list(zip(initials, faults)))
        names, numbers = {"u": "user", "a": "assistant"}, {t[1] for t in turns if t[0]}
        lines = []
        for role, at in made:
            kept = at is not None and turns[at][2][:1] == role
            lines.append(f"{turns[at][2] if kept else names[role]}:{'' if at is None else turns[at][3]}")
        result[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                           sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
                           sha256("\n".join(lines).encode()).hexdigest())
    return result


def repaired(turns, ids):
    return {r[0]: tuple(r)[1:] for r in conversation_repairs(turns, ids).collect()}


def test_odd_conversations(spark):
    docs = spark.createDataFrame([(*row, 1, "x") for row in ODD], "conv_id long, turn long, role string, text string, at int, fault string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 7, 8, 8, None)], "conv_id long")
    assert repaired(docs, ids) == by_hand(ODD) | {8: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    assert repaired(docs.limit(0), ids.limit(0)) == {}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_conversations(spark, folder, request):
    stored = spark.read.parquet(f"{request.getfixturevalue(folder)}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert repaired(stored, stored) == by_hand([tuple(r) for r in stored.collect()])


def test_a_conversation_over_many_tasks(spark):
    rows = [(1, n, "user" if n % 3 else "assistant", f"Line {n % 400}.") for n in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = conversation_repair.number_turns(turns)
        planned = conversation_repair.plan_repairs(conversation_repair.find_faults(numbered)).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    codes = ["ua"[n % 3 == 0] for n in range(3000)]
    seen = set()
    for n, (_, _, role, text) in enumerate(rows):
        codes[n] = {"u": "2", "a": "3"}[codes[n]] if (role, text) in seen else codes[n]
        seen.add((role, text))
    cost, (plan,) = repair(["".join(codes)])
    assert len(planned.plans) > 1 and (planned.cost, "".join(p.plan for p in planned.plans)) == (cost, plan)
