"""Repair of damaged conversations at the least cost, with an account of what was wrong.

A sound conversation may open with a system turn, and then user and assistant take turns, the
assistant last. Repair keeps, re-roles or deletes each turn and inserts empty ones. The
choices form a lattice: a node is a place between turns and what must follow there, an arc is an
edit with its cost. Shortest paths through it are found by auction. Each node has a price, at
first the lowest one turn further on. A path grows from a node along the arc that leads on most cheaply, if its last node's price
admits that; if not, the price rises to what the cheapest arc asks, and the path gives up that node.
Started from the last node to the first, each path ends as soon as it meets a node whose price
is settled. Arcs whose cost equals the difference of their nodes' prices are tight, and exactly the
cheapest repairs consist of them; the one whose edits come first in the alphabet is traced.

Long conversations: turns are sorted across tasks, so one conversation may fill many of them.
Its turns meet in one task only as one character each, which is what its plan of edits takes as well.

Nulls and edge cases: a null role or text counts as one space; a null ``conv_id`` is a conversation
of its own. Turns are sorted by turn (nulls first), then role, then text; repeated rows are turns of their own,
and all but the first count as duplicates. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orewatch.llm.tables import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)  # the role seen last
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
RE_ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
CLOSED = 1 << 60  # a price no path can pay
END = "$"

# A turn is one character: the initial of its role or "o" for others, in upper case if the text is truncated, and a
# digit in its place if the turn must go. A plan has a character for each edit: keep, delete, re-role to user or assistant,
# and in upper case the role of an inserted turn.
MUST_GO = {"s": "1", "u": "2", "a": "3", "o": "0"}
EDITS = {"k": "K", "d": "D", "u": "R", "a": "R", "U": "I", "A": "I"}


def arcs(turn: str, state: int) -> list[tuple[str, str, int, int]]:
    """Edits at a node, in alphabetical order: initial, plan character, cost, and the next node counted from this turn's first."""
    (role, follows), = [(r, s) for r, s in FOLLOWS[state].items() if r != "s"]
    inserted = ("I", role.upper(), INSERT, follows)
    if turn == END:
        return [inserted] + ([("Z", "", 0, 4)] if state in (START, ASSISTANT) else [])
    deleted = ("D", "d", DELETE, 4 + state)
    if turn.isdigit():
        return [deleted, inserted]
    extra = TRUNCATED if turn.isupper() else 0
    kept = FOLLOWS[state].get(turn.lower())
    return [deleted, inserted] + ([("K", "k", extra, 4 + kept)] if kept is not None else []) + [("R", role, RE_ROLE + extra, 4 + follows)]


ARCS = {turn: [arcs(turn, state) for state in range(4)] for turn in "suaoSUAO1230" + END}


def auction(turns: str, after: list[int]) -> list[int]:
    """Prices of the four nodes before each turn, and ``after`` the last: the costs of the cheapest ways on."""
    prices = [0] * (4 * len(turns)) + after
    settled = bytearray(4 * len(turns)) + b"\1" * 4
    for origin in range(4 * len(turns) - 1, -1, -1):
        path = [origin]
        if origin & 3 == 3:  # no way on is cheaper, so long conversations don't raise prices from 0
            prices[origin - 3:origin + 1] = [min(prices[origin + 1:origin + 5])] * 4
        while not settled[path[-1]]:
            node = path[-1]
            first = node & ~3
            asked, best = min([(cost + prices[first + ahead], first + ahead) for _, _, cost, ahead in ARCS[turns[node >> 2]][node & 3]])
            if prices[node] < asked:
                prices[node] = asked
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            settled[node] = 1
    return prices


def trace(turns: str, prices: list[int], state: int) -> tuple[str, int]:
    """The plan along tight arcs from a state before the first turn, and the state after the last."""
    plan, node = [], state
    while node < 4 * len(turns):
        first = node & ~3
        for _, character, cost, ahead in ARCS[turns[node >> 2]][node & 3]:
            if prices[node] == cost + prices[first + ahead]:
                plan.append(character)
                node = first + ahead
                break
    return "".join(plan), node & 3


def repair(pieces: list[str]) -> tuple[int, list[str]]:
    """Cost and plan of the cheapest repair of a conversation whose turns are given in pieces.

    Only the prices between pieces are kept; those inside one are found again when it is traced.
    """
    *pieces, last = pieces
    pieces = [*pieces, last + END]
    after, prices = [[0, CLOSED, CLOSED, CLOSED]], []
    for piece in reversed(pieces):
        prices = auction(piece, after[-1])
        after.append(prices[:4])
    plans, state = [], START
    for piece, ahead in zip(pieces, after[-2::-1]):
        prices = prices if len(pieces) == 1 else auction(piece, ahead)
        plan, state = trace(piece, prices, state)
        plans.append(plan)
    return after[-1][START], plans


def number_turns(turns: DataFrame) -> DataFrame:
    """Roles and texts without nulls, and the place ``at`` of each turn in the order of all conversations."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = (filled.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return materialize(ordered).withColumn("at", F.monotonically_increasing_id())


def find_faults(numbered: DataFrame) -> DataFrame:
    """Each turn's first fault, if any: blank, duplicate (same role and text as an earlier turn) or truncated."""
    said = numbered.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"),
                           F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"))
    repeated = (said.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"))
                .agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return (said.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
            .select("conv_id", "turn", "at", "initial", fault.alias("fault")))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation: gaps in its turn numbers, turns by fault, illegal successions, cost, and the plan in pieces.

    A piece names the place ``at`` of its first turn.
    """
    initial = F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise("o")
    code = (F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), F.translate(initial, "".join(MUST_GO), "".join(MUST_GO.values())))
            .otherwise(initial))
    counted = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    by_turn = faults.groupBy("conv_id", "turn").agg(*counted)
    numbers = by_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    task = F.shiftright("at", 33)
    pieces = (faults.select("conv_id", "at", code.alias("code")).groupBy("conv_id", task)
              .agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("turns"))
              .select("conv_id", F.col("turns")[0]["at"].alias("at"), F.array_join("turns.code", "").alias("turns"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "turns"))).alias("pieces")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("at", pa.int64()), ("plan", pa.string())]))
        for batch in batches:
            illegal, costs, plans = [], [], []
            for pieces in batch.column(1).to_pylist():
                turns = "".join([p["turns"] for p in pieces]).lower().translate(str.maketrans("1230", "suao"))
                illegal.append(len(turns) - 1 - sum(turns.count(pair) for pair in ("su", "ua", "au")))
                cost, plan = repair([p["turns"] for p in pieces])
                costs.append(cost)
                plans.append([{"at": p["at"], "plan": part} for p, part in zip(pieces, plan)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(plans, kind)],
                                             names=["_conv", "illegal", "cost", "plans"])
    conv_type = faults.schema["conv_id"].dataType.simpleString()
    planned = pieces.mapInArrow(run, f"_conv {conv_type}, illegal long, cost long, plans array<struct<at:long,plan:string>>")
    joined = numbers.join(planned, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    return materialize(joined)


def audit(plans: Column) -> Column:
    """Initials of all edits in order: Delete, Insert, Keep, Re-role."""
    return F.translate(F.array_join(plans["plan"], ""), "".join(EDITS), "".join(EDITS.values()))


def repaired_turns(numbered: DataFrame, planned: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, role, text, in the order of ``at`` and ``nth``."""
    pieces = planned.select(F.explode("plans").alias("piece"))
    steps = F.regexp_extract_all("piece.plan", F.lit("[UA]*[kdua](?:[UA]+$)?"), F.lit(0))
    steps = pieces.select("piece.at", F.posexplode(steps).alias("k", "steps")).select((F.col("at") + F.col("k")).alias("at"), "steps")
    role = lambda step: F.when(step == "k", F.col("role")).when(F.lower(step) == "u", ROLES["u"]).otherwise(ROLES["a"])
    turns = F.transform(F.split(F.translate("steps", "d", ""), ""), lambda step: F.struct(
        role(step).alias("role"), F.when(step.isin("U", "A"), "").otherwise(F.col("text")).alias("text")))
    return (numbered.join(steps.where("steps <> 'd'"), "at").select("conv_id", "at", F.posexplode(turns).alias("nth", "made"))
            .select("conv_id", "at", "nth", "made.role", "made.text"))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``. Its turns pass through one task, but aren't held there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def row(conv_id, value: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([value])], names=["conv_id", "sha256"])
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or conv_id != current:
                    if digest is not None:
                        yield row(current, digest.hexdigest())
                    current, digest = conv_id, sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
        if digest is not None:
            yield row(current, digest.hexdigest())
    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(run, f"conv_id {conv_type}, sha256 string")


def conversation_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation in ``ids``, and its cheapest repair. Those without turns need none."""
    numbered = number_turns(turns)
    planned = plan_repairs(find_faults(numbered))
    digests = digest_turns(repaired_turns(numbered, planned)).withColumnRenamed("conv_id", "_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = planned.select(F.col("conv_id").alias("_id"), *counts, audit(F.col("plans")).alias("audit"))
    return (ids.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")))
